"""Data quality checks for landed files, raw loads and versioned tables."""
