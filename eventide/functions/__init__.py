"""Column expressions: payload codec, event time, money text."""
