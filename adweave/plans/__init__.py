"""Batch jobs, organised by domain.

Each module defines DataFrame transformations, followed by the jobs that read the input tables,
apply the transformations and output the result. The ``expected_sql`` modules contain DuckDB
reference queries for the tests.
"""
