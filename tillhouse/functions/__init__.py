"""Column expressions for type casting, cart and payload parsing, wall-clock time and shared measures."""
