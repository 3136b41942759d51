"""Column expressions: strict parsers, UTC calendar arithmetic and text matching."""
