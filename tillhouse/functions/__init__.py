"""Column expressions for CSV, number and date parsing, UTC dates and seeded random values."""
