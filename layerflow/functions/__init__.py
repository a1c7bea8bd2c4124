"""Column expressions: text cleaning, JSON shape tests and encoding, run clock, geometry."""
