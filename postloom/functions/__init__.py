"""Column expressions for engagement metrics, text, timestamps, JSON values and field formats."""
