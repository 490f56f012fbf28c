"""Column expressions: hashes, heights, scripts, addresses and validation rules."""
