"""Predefined queries. Each takes a SparkSession and a snapshot folder, and returns a DataFrame.

Queries never modify the snapshot: jobs that write run against copies in scratch space, and their
results are read back from there. The `sql` folder has DuckDB SQL equivalents for many of them.
"""
