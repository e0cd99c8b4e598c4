"""Dashboard and analyst reports built on the marts and the enriched table."""
