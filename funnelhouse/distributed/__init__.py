"""Utilities for handling data skew and tolerating executor loss."""
