"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive arbitrarily late and duplicates arbitrarily far apart, yet each row must be counted
exactly once, so no job drops rows based on event time. State is partitioned by key and stored on
disk in RocksDB.
"""
