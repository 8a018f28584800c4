"""Column expressions: text parsing, calendar keys, money and statistics."""
