"""Readers and writers for input tables, CSV files, the warehouse, databases and sample data."""
