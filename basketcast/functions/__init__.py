"""Column expressions for dates, money, literals and delimited text."""
