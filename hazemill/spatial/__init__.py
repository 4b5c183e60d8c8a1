"""Analyses that relate stations to each other by position."""
