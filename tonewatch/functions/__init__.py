"""Column expressions for text, timestamps, JSON and sentiment metrics."""
