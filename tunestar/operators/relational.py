"""Filters, projections, de-duplication and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"
DELIVERY_KEY = ["src_file", "line_no"]
ARRIVAL_ORDER = ["landed_at", "src_file", "line_no"]


def filter_plays(events: DataFrame, page_col: str = "page") -> DataFrame:
    """Song-play events only; the page name is matched exactly."""
    return events.where(F.col(page_col) == PLAY_PAGE)


def known_user(user_col: str = "userId") -> Column:
    """True for a non-blank (logged-in) user id."""
    return F.col(user_col).isNotNull() & (F.col(user_col) != "")


def deliveries_once(df: DataFrame, key: list[str] = DELIVERY_KEY) -> DataFrame:
    """Keep one row per delivery; copies of a delivery are identical rows."""
    return df.dropDuplicates(key)


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(cond)


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose text field is not the empty string (null is dropped too)."""
    return df.where(F.col(col) != "")


def project_by_position(df: DataFrame, positions: list[int], names: list[str],
                        keep: list[str] | None = None) -> DataFrame:
    """Select fields by position and name them, followed by the ``keep`` columns."""
    cols = df.columns
    return df.select(*[F.col(cols[p]).alias(n) for p, n in zip(positions, names)], *(keep or []))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)
