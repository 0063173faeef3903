"""Set-based keyed merges: the effects of a keyed database write, on DataFrames.

Each merge takes the stored table and an incoming batch and returns the new
state of the table.  The batch order is explicit (a list of ordering columns),
so results never depend on partitioning.  Each rule is one grouped aggregate
with ``min_by``/``max_by`` over a struct, which Spark combines partially on
the map side; a key with very many rows is therefore reduced before the
shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key with ``cols`` from the key's first row in ``order``."""
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols]))


def last_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key with ``cols`` from the key's last row in ``order``."""
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols]))


def _tagged(existing: DataFrame, incoming: DataFrame, cols: list[str], order: list[str]) -> DataFrame:
    """Union stored rows (rank 0) and incoming rows (rank 1, then ``order``)."""
    types = dict(incoming.select(*order).dtypes)
    old = existing.select(*cols, F.lit(0).alias("_rank"),
                          *[F.lit(None).cast(types[o]).alias(o) for o in order])
    new = incoming.select(*cols, F.lit(1).alias("_rank"), *order)
    return old.unionByName(new)


def insert_ignore_added(existing: DataFrame, incoming: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows an insert-ignore adds: the first incoming row of each key not yet stored."""
    cols = existing.columns
    fresh = first_per_key(incoming, keys, order, [c for c in cols if c not in keys])
    return fresh.join(existing.select(*keys), keys, "left_anti").select(*cols)


def insert_ignore(existing: DataFrame, incoming: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Insert the first incoming row of each unseen key; stored rows never change."""
    return existing.unionByName(insert_ignore_added(existing, incoming, keys, order))


def upsert_columns(existing: DataFrame, incoming: DataFrame, keys: list[str],
                   last_cols: list[str], order: list[str]) -> DataFrame:
    """``last_cols`` take the latest value; other columns keep the first one seen.

    A stored row counts as seen before every incoming row.
    """
    cols = existing.columns
    first_cols = [c for c in cols if c not in keys and c not in last_cols]
    both = _tagged(existing, incoming, cols, order)
    rank = F.struct("_rank", *order)
    merged = both.groupBy(*keys).agg(
        F.min_by(F.struct(*first_cols), rank).alias("_f"),
        F.max_by(F.struct(*last_cols), rank).alias("_l"),
    )
    return merged.select(*keys, *[F.col(f"_f.{c}").alias(c) for c in first_cols],
                         *[F.col(f"_l.{c}").alias(c) for c in last_cols]).select(*cols)


def upsert_rows(existing: DataFrame, incoming: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row per key replaces earlier ones, nulls included."""
    cols = existing.columns
    both = _tagged(existing, incoming, cols, order)
    return last_per_key(both, keys, ["_rank", *order], [c for c in cols if c not in keys]).select(*cols)
