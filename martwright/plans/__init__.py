"""Jobs that write to a warehouse: loads, builds, the daily run, merges and backfills."""
