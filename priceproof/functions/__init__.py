"""Column expression helpers. None of them perform I/O or trigger a shuffle."""
