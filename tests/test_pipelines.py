"""Batch pipelines: written datasets read back, reruns, resets and rejections."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tunestar.plans import star
from tunestar.schemas import EVENT_FIELDS, SONG_FIELDS
from tunestar.sources.tables import log_events, song_records


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def _json_trees(spark, root, base):
    songs = song_records(spark, root).select(*[n for n, _ in SONG_FIELDS], F.substring("src_file", 11, 1).alias("a"))
    songs.write.partitionBy("a").json(os.path.join(base, "song_data"))
    logs = log_events(spark, root).select(*[n for n, _ in EVENT_FIELDS],
                                          F.substring("src_file", 10, 4).alias("y"))
    logs.write.partitionBy("y").json(os.path.join(base, "log_data"))
    return os.path.join(base, "song_data"), os.path.join(base, "log_data")


def test_keyed_facts_join_the_catalog_once(spark, small):
    """Bucket sizes for the numbering are counted from the log alone."""
    plan = star.songplays_keyed(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1
