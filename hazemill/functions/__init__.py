"""Column expressions for names, timestamps, measurement values and coordinates."""
