"""Listening reports and catalog resolution against SQL, and edge cases made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from tunestar.plans import listening, resolution, star
from tunestar.schemas import DELIVERED_EVENT_SCHEMA, DELIVERED_SONG_SCHEMA
from tests.oracle import duck


def tables(spark, folder, events, songs=()):
    """Store events and songs given as dicts; missing fields are null."""
    base = {"auth": "Logged In", "level": "free", "page": "NextSong", "sessionId": 1, "itemInSession": 0, "src_file": "f", "landed_at": dt.datetime(2026, 1, 9)}
    rows = [{**base, "line_no": k, **e} for k, e in enumerate(events)]
    spark.createDataFrame([tuple(r.get(n) for n in DELIVERED_EVENT_SCHEMA.names) for r in rows], DELIVERED_EVENT_SCHEMA) \
        .write.parquet(os.path.join(folder, "log_events.parquet"))
    rows = [{"src_file": f"s{k}", "line_no": 0, "num_songs": 1, "year": 0, "artist_location": "", **s} for k, s in enumerate(songs)]
    spark.createDataFrame([tuple(r.get(n) for n in DELIVERED_SONG_SCHEMA.names) for r in rows], DELIVERED_SONG_SCHEMA) \
        .write.parquet(os.path.join(folder, "song_records.parquet"))
    return folder


def ms(day, hour, minute=0, second=0):
    return int(dt.datetime(2026, 1, day, hour, minute, second, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_peak_across_midnight(spark, scratch):
    """Carried-over plays give the peak at midnight; a play that ends at midnight does not reach the next day."""
    root = tables(spark, scratch, [
        {"userId": "1", "ts": ms(1, 23, 59), "length": 119.2}, {"userId": "2", "ts": ms(1, 23, 59, 30), "length": 40.0},
        {"userId": "2", "ts": ms(1, 23, 59, 40), "length": 50.0},  # overlaps the user's own play
        {"userId": "3", "ts": ms(2, 0, 0, 59), "length": 60.0},  # user 1 is done at 00:01:00, one second later
        {"userId": "4", "ts": ms(4, 23, 59), "length": 60.0}, {"userId": "5", "ts": ms(6, 12), "length": 2 * 86400.0},
        {"userId": "6", "ts": ms(6, 12), "length": 0.0}, {"userId": "", "ts": ms(6, 12), "length": 9.0}, {"userId": "7", "ts": ms(6, 12), "length": float("inf")}])
    got = {r["day"].day: (r["listeners"], r["peak_ts"]) for r in listening.peak_concurrent_listeners(spark, root).select(
        "day", "listeners", F.unix_millis("peak_ts").alias("peak_ts")).collect()}
    assert got == {1: (2, ms(1, 23, 59, 30)), 2: (2, ms(2, 0)), 4: (1, ms(4, 23, 59)), 6: (1, ms(6, 12)), 7: (1, ms(7, 0)), 8: (1, ms(8, 0))}


def test_resolution_of_spellings_and_lengths(spark, scratch):
    songs = [{"song_id": "S1", "title": "Été  Bleu", "artist_id": "A1", "artist_name": "Zoë & Co", "duration": 200.0},
             {"song_id": "S2", "title": "Été Bleu", "artist_id": "A1", "artist_name": "ZOE & CO ", "duration": 200.9},
             {"song_id": "S0", "title": "Solo", "artist_id": "A2", "artist_name": "One", "duration": 99.99},
             {"song_id": "S9", "title": "solo", "artist_id": "A2", "artist_name": "Uno", "duration": 99.99}]
    logged = [("ete bleu", "zoe & co", 200.2, "S1", False), (" ÉTÉ\tBLEU ", "Zoë & Co", 200.5, "S2", False),
              ("Été Bleu", "Zoë & Co", 200.9, "S2", True), ("Été Bleu", "Zoë & Co", 201.9, "S2", False), ("Été Bleu", "Zoë & Co", 202.0, None, False),
              ("Solo", "One", 99.99, "S0", True), ("solo", "One", 99.99, "S9", True), ("SOLO", "uno", 100.99, "S0", False),
              ("Solo", None, 99.99, None, False), (None, None, None, None, False)]
    root = tables(spark, scratch, [{"song": s, "artist": a, "length": n, "userId": "1", "ts": 1} for s, a, n, *_ in logged], songs)
    got = {(r["song"], r["artist"], r["length"]): (r["song_id"], r["exact"]) for r in resolution.play_catalog_resolution(spark, root).collect()}
    assert got == {(s, a, n): (found, exact) for s, a, n, found, exact in logged}


def test_resolution_finds_every_exact_match(spark, odd):
    """Each fact that the exact lookup resolves has the same song here."""
    found = resolution.play_catalog_resolution(spark, odd)
    keyed = duck(odd).execute(f"SELECT DISTINCT title, name, duration, song_id FROM ({star.KEYED_LOOKUP_SQL})").fetchall()
    got = {(r["song"], r["artist"], r["length"]): r["song_id"] for r in found.collect()}
    shared = [(got[t, a, d], s) for t, a, d, s in keyed if (t, a, d) in got]
    assert shared and all(a == b for a, b in shared)


def test_plans_hold_no_cross_join(spark, small):
    for query in (resolution.play_catalog_resolution, resolution.artist_payout_shares, listening.peak_concurrent_listeners):
        plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
