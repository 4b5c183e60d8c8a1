"""Models fitted to the readings: forecasts, trends, calibrations, clusters and maps."""
