"""Transformations from raw API responses and staged files to clean readings."""
