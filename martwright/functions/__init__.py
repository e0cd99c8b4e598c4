"""Column expressions: text conversions, UTC calendar arithmetic, ratios and distances."""
