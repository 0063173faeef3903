"""Helpers shared by the corpus operators: work tables, small-side joins, text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import join_path, work_dir
from ..sources.tables import load_table

SMALL_ROWS = 1_000_000
SMALL_BYTES = 128 << 20
TEXT_BATCH_ROWS = 256

WORD = r"[^\x20\x09-\x0D]+"

__all__ = ["SMALL_ROWS", "WORD", "add_column", "load_table", "held_out", "is_small", "join_small", "new_work_dir", "stored", "text_batches", "unused_name"]


def new_work_dir(df: DataFrame, name: str) -> str:
    """A fresh folder for one job under the session's shared checkpoint folder."""
    return work_dir(df.sparkSession, name)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table of the job and read it back.

    The plan is cut there, so later steps do not repeat it, and a lost
    executor costs only the tasks it ran.
    """
    path = join_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(df: DataFrame, small: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join a stored table of keys without moving ``df`` where the keys are few.

    Tables of up to ``SMALL_ROWS`` rows that take at most ``SMALL_BYTES`` as text are
    broadcast. A larger table takes Spark's ordinary join, which splits skewed keys.
    """
    return df.join(F.broadcast(small) if is_small(small) else small, on, how)


def is_small(df: DataFrame) -> bool:
    """Whether a stored table may be sent to every executor, by its rows and their measured size."""
    if df.count() > SMALL_ROWS:
        return False
    size = F.octet_length(F.to_json(F.struct("*")))
    return (df.agg(F.sum(size)).first()[0] or 0) <= SMALL_BYTES


def text_batches(df: DataFrame) -> DataFrame:
    """Hand texts to Python in small batches, so that long texts do not add up in memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))
    return df


def add_column(df: DataFrame, source: str, target: str, kind: T.DataType, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Add column ``target``, which ``convert`` makes from each Arrow batch of column ``source``.

    Spark bounds the bytes of a batch. An existing column ``target`` is replaced.
    """
    frame = df if target == source else df.drop(target)
    place = frame.columns.index(source)
    kept = [k for k, name in enumerate(frame.columns) if name != target]
    schema = T.StructType([frame.schema[k] for k in kept] + [T.StructField(target, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*(batch.column(k) for k in kept), convert(batch.column(place))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return frame.mapInArrow(run, schema)


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the third of all documents that no model may learn from; a null id counts as held out."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(True))
