"""Test data, comparison helpers, and slow row-by-row reference implementations of the jobs."""
