"""Column expressions for money, dates, text and raw cell values."""
