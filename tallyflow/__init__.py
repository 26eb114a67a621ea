"""tallyflow: counting, ranking and filtering jobs for text logs, tables and event streams on Spark.

The package is organised by layer:

* ``functions``  column expressions (token splitting, strict integer parsing, JSON field typing,
  Hive text fields, UTF-8 repair, UTC calendar buckets);
* ``operators``  DataFrame -> DataFrame building blocks (joins, aggregates, top-k, numbering,
  sketches, size-checked broadcast);
* ``sources``    readers and writers for Parquet, JSON Lines, text folders, catalog tables and JDBC;
* ``plans``      the batch jobs, each a function of a DataFrame plus a loader taking a tables folder;
* ``streaming``  Structured Streaming jobs and the helpers that run them to completion.
"""

__version__ = "0.1.0"
