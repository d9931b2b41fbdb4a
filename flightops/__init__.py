"""Flight delay and cancellation analytics on Apache Spark.

``functions``   column expressions: parsing, date and time, flight definitions, labels
``operators``   DataFrame-to-DataFrame transforms
``ml``          delay and cancellation models, their evaluation and tuning
``sources``     raw CSV files, event topics, Parquet and JDBC tables
``jobs``        batch jobs that read and write those sources
``streaming``   Structured Streaming jobs
``plans``       named reports over a set of tables, each with reference SQL for its expected result
"""

__version__ = "0.1.0"
