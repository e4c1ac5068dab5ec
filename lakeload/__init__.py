"""lakeload: turn uploaded delimited files into validated, incrementally loaded Spark tables.

The package is organised by role:

* ``functions`` - column expressions (fingerprints, key parsing, CSV and multipart parsing).
* ``sources``   - readers and writers (declared tables, staged batches, uploads, JDBC).
* ``operators`` - DataFrame -> DataFrame building blocks (checks, batch analyses, the
  incremental-load rules, reports, estimates).
* ``plans``     - end-to-end jobs that compose operators and write durable tables.
* ``streaming`` - Structured Streaming versions of ingest, load and notification jobs.
* ``jobs``      - one entry point per job, each taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
