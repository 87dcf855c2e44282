"""Column expressions: time, units, measures and text parsing."""
