"""Named reports. Each takes a SparkSession and the ``source`` of its tables, and returns a DataFrame.

``source`` is a warehouse directory, a directory of ``<table>.parquet`` exports or a ``jdbc:`` URL. It is
read-only: reports that run a job write its output to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with reference queries in DuckDB SQL, written for clarity
rather than scale. The tests validate the reports against these queries.
"""
