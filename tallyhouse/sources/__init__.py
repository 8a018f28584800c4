"""Data sources and storage: landed files, raw loads and stored tables."""
