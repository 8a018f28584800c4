"""Queries for the sales dashboard: filters, KPIs and the sales trend."""
