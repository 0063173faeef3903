"""Parquet dataset writers and typed, path-based tables.

A table here is a Parquet folder with a fixed schema.  Rows are cast to the
schema before an append, so a load cannot silently change a column type.
Partitioned writes rebalance by the partition columns first, so each output
folder gets a few full files instead of one small file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to exactly the columns and types of ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an unpartitioned dataset."""
    df.write.mode(mode).parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, cols: list[str],
                              mode: str = "overwrite") -> None:
    """Write a dataset partitioned by ``cols`` (static overwrite by default)."""
    df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols).parquet(path)


def gathered(df: DataFrame, cols: list[str], small_folders: bool = False) -> DataFrame:
    """Bring the rows of each output folder together.

    Adaptive execution sizes the tasks by their bytes.  A dataset of very many
    ``small_folders`` takes its time by folder, and would end up in a single task,
    so its folders are dealt out to all cores.
    """
    if small_folders:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *cols)
    return df.hint("rebalance", *cols) if cols else df


def write_parquet_counted(df: DataFrame, path: str, cols: list[str], mode: str = "overwrite",
                          small_folders: bool = False) -> int:
    """Write a dataset, partitioned by ``cols`` if there are any, and return its number of rows.

    Rows are counted in the tasks that write them, so a repeated earlier stage
    does not count them again.
    """
    rows = Observation()
    counted = gathered(df, cols, small_folders).observe(rows, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode(mode)
    (writer.partitionBy(*cols) if cols else writer).parquet(path)
    return rows.get["rows"]


def read_parquet_as(spark: SparkSession, path: str, columns: list[str],
                    types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read a dataset back with its original column order and types.

    Partition columns come last on read and are re-typed by inference, so the
    original order and types are restored here.
    """
    df = spark.read.parquet(path)
    types = types or {}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """(Re)create an empty typed table at ``path``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to a typed table, cast to its schema."""
    conform(df, schema).write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a typed table with its declared schema."""
    return spark.read.schema(schema).parquet(path)
