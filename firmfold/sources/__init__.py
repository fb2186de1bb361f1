"""Readers and parsers that load tables, files and responses into DataFrames."""
