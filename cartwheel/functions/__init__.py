"""Column expressions: conform casts, JSON helpers and business rules."""
