"""Column expressions: UTC calendar arithmetic, sensor rules, JSON payloads and statistics."""
