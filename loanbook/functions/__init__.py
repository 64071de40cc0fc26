"""Column expressions for dates, exact arithmetic, text and credit-risk definitions."""
