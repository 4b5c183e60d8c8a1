"""Readers and writers for raw API responses, CSV, Parquet tables and relational databases."""
