"""Column expressions for text parsing, wall-clock times, coordinates and day arrays."""
