"""Data models: typed staging views, the enriched order-line table, and the marts built on it."""
