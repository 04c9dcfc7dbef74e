"""Readers and writers for raw CSV files, committed tables and SQL databases."""
