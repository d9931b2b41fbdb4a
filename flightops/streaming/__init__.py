"""Structured Streaming jobs.

Each ``start_*`` function creates its tables and returns the running query. An error stops the
query; restarting it with the same checkpoint resumes processing, with exactly-once guarantees
for Parquet tables.
"""
