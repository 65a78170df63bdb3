"""DuckDB reference queries that compute each job's expected output from the input tables.

The queries use no indexes and share no code with the jobs. The tests compare job output against their results.
"""
