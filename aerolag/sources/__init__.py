"""Readers that load tables, CSV files and raw API responses as typed DataFrames."""
