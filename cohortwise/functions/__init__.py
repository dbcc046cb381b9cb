"""Column expressions for JSON, text, timestamps, periods, rates and CSV."""
