"""Readers and writers for input tables, reports, keyed tables, CSV, databases, email and HTML."""
