"""Warehouse layers and the jobs that refresh them."""
