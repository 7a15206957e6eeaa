"""Data profiling: null counts, cart sizes, value frequencies, payload fields and row spot checks."""
