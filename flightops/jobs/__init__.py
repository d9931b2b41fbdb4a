"""Idempotent batch jobs. Each can be rerun, even after an interruption at any point, without duplicating rows."""
