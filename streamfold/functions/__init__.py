"""Column expressions: parsing, tokenising, JSON fields and text rendering."""
