"""Metrics and text rendering for the daily funnel report."""
