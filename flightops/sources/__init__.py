"""Data sources and sinks: raw CSV files, event topics and tables."""
