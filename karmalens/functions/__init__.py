"""Column expressions for dump records, text layouts, ratios and calendar months."""
