"""Column expressions for timestamps, prices, JSON payloads and display formatting."""
