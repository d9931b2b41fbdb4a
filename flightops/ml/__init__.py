"""Spark MLlib models for flight delays and cancellations, with evaluation utilities."""
