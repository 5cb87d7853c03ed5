"""quarry: batch and streaming ETL jobs for messy operational data, built on Spark.

The package turns raw exports (CSV lines, API response pages, JSON objects,
workbook rows, hosted-sheet snapshots, device readings) into clean, typed and
deduplicated tables, and delivers them to Parquet folders, databases and
request-based services.

Layout:

- ``functions``: column expressions (text cleaning, number and time parsing,
  hashing, masking).  All are built-in Spark expressions.
- ``sources``: readers that turn files and raw payloads into DataFrames.
- ``sinks``: writers (Parquet landing, JDBC, XML batches, request delivery).
- ``operators``: reusable multi-step DataFrame operators (run compaction,
  latest-version selection, key matching, approximate summaries).
- ``plans``: the end-to-end jobs, one module per data domain.  Every job takes
  ``(spark, data_dir)`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of the incremental jobs.

Any job can be run from the command line: ``python -m quarry <plans.module.job> <data_dir>``.
"""

__version__ = "0.1.0"
