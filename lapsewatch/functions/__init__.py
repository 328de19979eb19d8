"""Column expressions for dates, ratios, seeded random values, CSV parsing and business rules."""
