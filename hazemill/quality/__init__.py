"""Data quality checks for gaps, inconsistencies and faulty sensors."""
