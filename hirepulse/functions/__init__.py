"""Column expressions: the time-UUID codec, text keys and number formatting."""
