"""Order-dependent operators that stay parallel under skew.

A global ``row_number()`` or a ``lag()`` partitioned by a hot key puts all of
that key's rows into one task.  The operators here split the work by a
*bucket*: a coarse function of the ordering that never decreases along it
(for example the day of an event time, or a file and a block of its lines).
Work inside a bucket is local; only one small summary row per bucket crosses
buckets, and those summaries are tiny compared with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


LINES_PER_BLOCK = 1 << 16


def _cols(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _place(*cols: str | Column) -> Column:
    """The columns as one key, in which nulls are equal.

    Rows that a window spread by such a key can be joined on it where they are.
    """
    return F.struct(*_cols(list(cols)))


def arrival_buckets(file_col: str = "src_file", line_col: str = "line_no",
                    landed_col: str = "landed_at") -> list[Column]:
    """Buckets for arrival order: the landing time, the file and a block of its lines."""
    return [F.col(landed_col), F.col(file_col), F.floor(F.col(line_col) / LINES_PER_BLOCK)]


def assign_sequence(df: DataFrame, order: list[str | Column], buckets: list[Column],
                    id_col: str, start: int | Column = 1, small_buckets: bool = False,
                    counted: DataFrame | None = None, distinct: bool = False) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the total order ``order``.

    ``buckets`` must never decrease along ``order``.  Rows are numbered
    within their bucket; the largest local number of each bucket is its size,
    and a running sum over those sizes (one row per bucket) gives each
    bucket's offset.  The result equals a global ``row_number`` without
    moving all rows into one task.  ``small_buckets`` marks a bucket count
    with a fixed bound, whose offsets are then broadcast.

    By default the bucket sizes are read from the numbered rows, which runs the
    plan of ``df`` twice.  Where ``df`` is costly, such as a join, pass as
    ``counted`` a cheaper frame with the same rows and the columns of the buckets.

    With ``distinct``, copies of a row are dropped first.  They share a bucket, so
    the shuffle that brings the buckets together serves for both.
    """
    place = _place(*[b.alias(f"_{i}") for i, b in enumerate(buckets)]).alias("_place")
    keyed = df.select("*", place)
    if distinct:
        keyed = keyed.repartition("_place").distinct()
    local = Window.partitionBy("_place").orderBy(*_cols(order))
    numbered = keyed.withColumn("_local", F.row_number().over(local))
    if counted is None:
        sizes = numbered.groupBy("_place").agg(F.max("_local").cast("long").alias("_n"))
    else:
        sizes = counted.groupBy(place).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_place", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    if small_buckets:
        offsets = F.broadcast(offsets)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered.join(offsets, "_place")
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local") - 1).cast("long"))
            .drop("_place", "_offset", "_local"))


def number_rows(df: DataFrame, cols: list[str], id_col: str, start: int | Column = 0,
                buckets: int | None = None, distinct: bool = False) -> DataFrame:
    """Give distinct rows the ids ``start .. start+n-1``, each once, in no set order.

    ``distinct`` drops copies of rows first, without a shuffle of its own.

    Rows are spread over hash buckets of all ``cols``, which balances any key
    distribution; within a bucket they are ordered by all columns, so the ids
    are the same every time the plan runs (also after a lost task is re-run).
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n))
    return assign_sequence(df, [F.col(c) for c in cols], [bucket], id_col, start, small_buckets=True, distinct=distinct)


def previous_in_order(df: DataFrame, key: list[str], order: list[str | Column],
                      bucket: Column, values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<value>`` columns: the values of the previous row of the same key.

    Equivalent to ``lag(value) over (partition by key order by order)`` plus a
    ``has_prev`` flag, but a hot key is spread over its buckets.  The first row
    of each bucket takes the last row of the key's previous non-empty bucket.
    """
    ordered = _cols(order)
    local = Window.partitionBy("_place").orderBy(*ordered)
    staged = df.withColumn("_place", _place(*key, bucket.alias("_bucket"))).withColumn("_pos", F.row_number().over(local))
    for v in values:
        staged = staged.withColumn(f"_lag_{v}", F.lag(v).over(local))
    last = staged.groupBy("_place").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*ordered)).alias("_last"))
    by_bucket = Window.partitionBy(*[F.col("_place")[k] for k in key]).orderBy("_place._bucket")
    carry = last.select("_place", F.lag("_last").over(by_bucket).alias("_carry"))
    joined = staged.join(carry, "_place", "left")
    first = F.col("_pos") == 1
    out = joined.withColumn("has_prev", ~first | F.col("_carry").isNotNull())
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(first, F.col(f"_carry.{v}")).otherwise(F.col(f"_lag_{v}")))
    return out.drop("_place", "_pos", "_carry", *[f"_lag_{v}" for v in values])


def running_count_of_starts(df: DataFrame, key: list[str], order: list[str | Column],
                            bucket: Column, flag: str, out_col: str) -> DataFrame:
    """Running count of rows with ``flag`` true, per key in ``order``.

    Used to number islands (sessions, intervals) after ``previous_in_order``
    has marked where each starts.
    """
    return running_total(df, key, order, bucket, flag, out_col)


def running_total(df: DataFrame, key: list[str], order: list[str | Column],
                  bucket: Column, value: str, out_col: str) -> DataFrame:
    """Running sum of a whole-number or true/false column, per key in ``order``, this row included.

    Skew-safe like ``previous_in_order``: a local running sum per bucket plus
    the totals of earlier buckets.  Without a key, the buckets of all rows form
    one sequence.
    """
    ordered = _cols(order)
    local = (Window.partitionBy("_place").orderBy(*ordered)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = df.withColumn("_place", _place(*key, bucket.alias("_bucket"))).withColumn(
        "_run", F.sum(F.col(value).cast("long")).over(local))
    totals = staged.groupBy("_place").agg(F.sum(F.col(value).cast("long")).alias("_tot"))
    before = (Window.partitionBy(*[F.col("_place")[k] for k in key]).orderBy("_place._bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_place", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_base"))
    return (staged.join(offsets, "_place")
            .withColumn(out_col, F.col("_base") + F.col("_run"))
            .drop("_place", "_run", "_base"))


__all__ = [
    "arrival_buckets", "assign_sequence", "number_rows",
    "previous_in_order", "running_count_of_starts", "running_total",
]
