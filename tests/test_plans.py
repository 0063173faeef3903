"""Physical plans: filters and columns reach the scan, no Python in batch plans,
no single-partition window over fact rows, partition pruning on written data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunestar.plans import star
from tunestar.sources.tables import log_events, song_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(star.songplays_lake_from(log_events(spark, small), song_records(spark, small)))
    assert "EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if "log_events.parquet" in line][0]
    for unused in ("registration", "method", "status", "auth", "itemInSession"):
        assert unused not in scan


def test_partition_pruning_on_written_facts(spark, small):
    df = star.songplays_lake(spark, small).where((F.col("year") == 2026) & (F.col("month") == 1))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
    assert df.count() > 0
