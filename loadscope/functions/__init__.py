"""Column expressions: calendar parts, seasons, bands, tiers and label codes."""
