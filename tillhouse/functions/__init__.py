"""Column expressions for order text, monetary amounts, timestamps and rounding."""
