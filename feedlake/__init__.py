"""feedlake: validated, analytics-ready tables from fixed-width member feeds, on Spark.

Subpackages:

``sources``    readers for the feed tables and delivered text files
``functions``  rule predicates and field-cutting Column expressions
``operators``  layout checks, validation, refinement, quality, member and profiling jobs
``sinks``      Parquet layers and document export
``plans``      the load, restarts, the member table and ready-made jobs
``streaming``  the same work as Structured Streaming queries
"""
