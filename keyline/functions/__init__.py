"""Column expressions: event time, codes, rendering, 32-bit arithmetic, JSON."""
