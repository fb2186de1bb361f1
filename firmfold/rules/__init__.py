"""Data-quality rules over the flat company sheet."""
