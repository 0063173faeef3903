"""tunestar: star-schema and serving-table builds for a music-streaming service, on Spark.

The package turns a song catalog and an app event log into analysis tables with
built-in DataFrame, Spark SQL and Structured Streaming operations:

* ``sources``   readers and writers (JSON trees, CSV exports, Parquet datasets)
* ``functions`` column expressions (epoch milliseconds, calendar parts, strict casts)
* ``operators`` reusable DataFrame operators (joins, merges, checks, ordering, sketches)
* ``plans``     table builders, reports and batch pipelines composed from the operators
* ``streaming`` incremental ingestion and streaming aggregates
"""

__all__ = ["session"]
