"""Named Parquet tables under one root folder.

The raw inputs of the service are kept as Parquet tables named
``song_records``, ``log_events``, ``event_csv`` and ``log_lines``; each is
``<root>/<name>.parquet``.  Reading Parquet lets Spark push filters and the
needed columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path, prepare


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def song_records(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "song_records")


def log_events(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "log_events")


def event_csv(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "event_csv")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "log_lines")
