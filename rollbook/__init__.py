"""rollbook: a student register as set-based Spark jobs.

The register keeps one keyed table of students (id, name, age, class). Everything
it can do -- register, edit, remove, look up, search by name, count -- is written
here as DataFrame operations over Parquet, so that one job handles a whole feed of
changes or a whole log of requests at once instead of one row per request.

Subpackages:
  functions  column expressions (name matching, age typing, request parsing)
  sources    reading the tables and the versioned roster store
  operators  DataFrame -> DataFrame building blocks
  plans      jobs of (spark, tables_dir) that read tables and return results
  streaming  Structured Streaming jobs that keep a saved roster current
"""

__version__ = "0.1.0"
