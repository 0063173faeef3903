"""Operators on hand-made rows: skew-safe ordering equals plain windows, merges keep nulls,
the three fact rules differ where they should, calendar parts are right."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunestar.functions.timeparts import (calendar_parts, epoch_ms_to_timestamp, weekday_monday_zero,
                                          weekday_name, weekday_sunday_zero)
from tunestar.operators.merge import insert_ignore, upsert_columns, upsert_rows
from tunestar.operators.ordering import assign_sequence, number_rows, previous_in_order, running_count_of_starts
from tunestar.plans import star


def _skewed_rows(seed: int, n: int = 3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.02 else f"u{rng.randrange(30)}")
        ts = 1764547200000 + rng.randrange(20 * 86400000)
        rows.append((user, ts, rng.randrange(5), rng.choice(["free", "paid"]), rng.random() < 0.3))
    rows += rows[:50]  # identical copies
    return rows


SCHEMA = "user string, ts long, line long, level string, flag boolean"


def _sorted(rows):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in rows))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_previous_in_order_equals_lag(spark, seed):
    df = spark.createDataFrame(_skewed_rows(seed), SCHEMA)
    order = ["ts", "line"]
    got = previous_in_order(df, ["user"], order, F.to_date(epoch_ms_to_timestamp("ts")), ["level", "ts"])
    w = Window.partitionBy("user").orderBy(*order)
    want = df.withColumn("prev_level", F.lag("level").over(w)).withColumn("prev_ts", F.lag("ts").over(w))
    key = ["user", "ts", "line", "level", "prev_ts"]
    assert _sorted(got.select(*key).collect()) == _sorted(want.select(*key).collect())


@pytest.mark.parametrize("seed", [4, 5])
def test_running_count_equals_cumulative_sum(spark, seed):
    df = spark.createDataFrame(_skewed_rows(seed), SCHEMA).dropDuplicates()
    order = ["ts", "line", "level"]
    got = running_count_of_starts(df, ["user"], order, F.to_date(epoch_ms_to_timestamp("ts")), "flag", "n")
    w = Window.partitionBy("user").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("n", F.sum(F.col("flag").cast("long")).over(w))
    cols = ["user", "ts", "line", "level", "n"]
    assert _sorted(got.select(*cols).collect()) == _sorted(want.select(*cols).collect())


@pytest.mark.parametrize("seed", [6, 7])
def test_assign_sequence_equals_row_number(spark, seed):
    df = spark.createDataFrame(_skewed_rows(seed), SCHEMA).dropDuplicates()
    order = ["ts", "user", "line", "level"]
    day = F.to_date(epoch_ms_to_timestamp("ts"))
    got = assign_sequence(df, order, [day], "id", 1)
    want = df.withColumn("id", F.row_number().over(Window.orderBy(*order)))
    cols = ["id", "user", "ts", "line", "level"]
    assert _sorted(got.select(*cols).collect()) == _sorted(want.select(*cols).collect())


def test_number_rows_is_a_permutation_and_repeatable(spark):
    df = spark.createDataFrame(_skewed_rows(8), SCHEMA).dropDuplicates()
    a = number_rows(df, df.columns, "id", 5, buckets=7)
    ids = sorted(r[0] for r in a.select("id").collect())
    assert ids == list(range(5, 5 + df.count()))
    b = number_rows(df.repartition(3), df.columns, "id", 5, buckets=7)
    assert _sorted(a.collect()) == _sorted(b.collect())


def test_number_rows_drops_copies_in_its_own_shuffle(spark):
    df = spark.createDataFrame(_skewed_rows(9), SCHEMA)
    rows = df.union(df.limit(50))
    once = number_rows(rows, df.columns, "id", 5, buckets=7, distinct=True)
    assert _sorted(once.collect()) == _sorted(number_rows(rows.distinct(), df.columns, "id", 5, buckets=7).collect())
    shuffles = {line.split("hashpartitioning(")[1] for line in once._jdf.queryExecution().executedPlan().toString().splitlines()
                if "hashpartitioning(" in line}
    assert all(s.startswith("_place") for s in shuffles)


def test_merges_keep_nulls_and_order(spark):
    stored = spark.createDataFrame([(1, "Ann", None, "free")], "user_id int, first string, last string, level string")
    # made-up batch for the test: a stored user changes level, a new user arrives with a null name
    incoming = spark.createDataFrame(
        [(1, "Anna", "X", "paid", 1), (2, None, "Bo", "free", 2), (2, "Bea", "Bo", "paid", 3), (1, "A", "Y", "free", 4)],
        "user_id int, first string, last string, level string, seq int")
    got = {r["user_id"]: tuple(r) for r in upsert_columns(stored, incoming, ["user_id"], ["level"], ["seq"]).collect()}
    assert got == {1: (1, "Ann", None, "free"), 2: (2, None, "Bo", "paid")}
    rows = {r["user_id"]: tuple(r) for r in upsert_rows(stored, incoming, ["user_id"], ["seq"]).collect()}
    assert rows == {1: (1, "A", "Y", "free"), 2: (2, "Bea", "Bo", "paid")}
    kept = {r["user_id"]: tuple(r) for r in insert_ignore(stored, incoming, ["user_id"], ["seq"]).collect()}
    assert kept == {1: (1, "Ann", None, "free"), 2: (2, None, "Bo", "free")}


@pytest.mark.parametrize("ts,iso,week,year,name,mon0,sun0", [
    (1541106106796, "2018-11-01 21:01:46.796", 44, 2018, "Thu", "3", 4),
    (1543109954796, "2018-11-25 01:39:14.796", 47, 2018, "Sun", "6", 0),
    (1546214400000, "2018-12-31 00:00:00", 1, 2018, "Mon", "0", 1),
    (1767052800000, "2025-12-30 00:00:00", 1, 2025, "Tue", "1", 2),
])
def test_calendar_parts(spark, ts, iso, week, year, name, mon0, sun0):
    df = spark.createDataFrame([(ts,)], "ts long").select(epoch_ms_to_timestamp("ts").alias("t"))
    p = calendar_parts("t")
    r = df.select("t", p["week"].alias("w"), p["year"].alias("y"), weekday_name("t").alias("n"),
                  weekday_monday_zero("t").alias("m"), weekday_sunday_zero("t").alias("s")).first()
    assert r["t"] == dt.datetime.fromisoformat(iso)
    assert (r["w"], r["y"], r["n"], r["m"], r["s"]) == (week, year, name, mon0, sun0)


# ---------------------------------------------------------------- the three fact rules

SONG_COLS = ("song_id string, num_songs long, artist_id string, artist_latitude double, artist_longitude double, "
             "artist_location string, artist_name string, title string, duration double, year long, "
             "src_file string, line_no long")
EVENT_COLS = ("src_file string, line_no long, artist string, auth string, firstName string, gender string, "
              "itemInSession long, lastName string, length double, level string, location string, method string, "
              "page string, registration double, sessionId long, song string, status long, ts long, "
              "userAgent string, userId string, landed_at timestamp")


def _song(song_id, artist_id, name, title, duration, f, line=0):
    return (song_id, 1, artist_id, None, None, "", name, title, duration, 0, f, line)


def _play(line, user, song, artist, length, ts, level="free", last="L", page="NextSong"):
    return ("log_data/2025/12/2025-12-01-events-000.json", line, artist, "Logged In", "F", "F", line, last,
            length, level, "Loc, ST", "PUT", page, 1.0, 7, song, 200, ts, "UA", user,
            dt.datetime(2025, 12, 2))


@pytest.fixture
def edge_case(spark):
    # made-up catalog and plays for the test
    songs = spark.createDataFrame([
        _song("S1", "A1", "Band", "Hit", 200.0, "song_data/a/1.json"),
        _song("S3", "A3", "Duo", "Twin", 150.0, "song_data/a/3.json"),
        _song("S2", "A3", "Duo", "Twin", 150.0, "song_data/a/2.json"),
        _song("S4", "A4", "Solo", "Alone", 100.0, "song_data/a/4.json"),
        _song("S5", "A4", "Solo Artist", "Other", 90.0, "song_data/a/5.json"),
        _song(None, "A6", "Ghost", "Nothing", 50.0, "song_data/a/6.json"),
    ], SONG_COLS)
    events = spark.createDataFrame([
        _play(0, "1", "Missing", "Nobody", 10.0, 1764547200000),
        _play(1, "1", "Hit", "Band", 201.0, 1764547201000),
        _play(2, "1", "Twin", "Duo", 150.0, 1764547202000),
        _play(3, "2", "Hit", "Band", 200.0, 1764547203000),
        _play(3, "2", "Hit", "Band", 200.0, 1764547203000),
        _play(5, "2", "Other", "Solo Artist", 90.0, 1764547205000, level="paid", last="M"),
        _play(6, "", None, None, None, 1764547206000, page="Home"),
    ], EVENT_COLS)
    return songs, events


def test_fact_rules_differ_as_designed(spark, edge_case):
    songs, events = edge_case
    lake = star.songplays_lake_from(events, songs).toPandas()
    # a miss keeps a null id; two ids for one title, artist and duration give two rows; a repeat collapses
    assert lake.song_id.isna().sum() == 2
    assert set(lake.song_id.dropna()) == {"S1", "S2", "S3", "S5"}
    assert len(lake) == 6
    wh = star.songplays_warehouse_from(star.stage_events_from(events), star.stage_songs_from(songs)).toPandas()
    # duration is ignored, misses are dropped
    assert sorted(wh.song_id) == ["S1", "S1", "S2", "S3", "S5"] and sorted(wh.songplay_id) == list(range(5))
    keyed = star.songplays_keyed_from(events, star.songs_keyed_from(songs), star.artists_keyed_from(songs))
    k = keyed.toPandas().sort_values("songplay_id")
    # one fact per play row (the repeat included), smallest id wins, the later spelling is not matched
    assert list(k.songplay_id) == [1, 2, 3, 4, 5, 6]
    assert list(k.song_id.fillna("-")) == ["-", "-", "S2", "S1", "S1", "-"]


def test_user_rules_differ_as_designed(spark, edge_case):
    _, events = edge_case
    assert star.users_lake_from(events).count() == 3
    keyed = {r["user_id"]: tuple(r) for r in star.users_keyed_from(events).collect()}
    assert keyed[2] == (2, "F", "L", "F", "paid")
    assert star.users_warehouse_from(star.stage_events_from(events)).where("user_id IS NULL").count() == 0


def test_results_do_not_depend_on_partition_count(spark, small):
    from tests.oracle import rows_of
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of(star.songplays_keyed(spark, small).toPandas()))
            results.append(rows_of(star.users_keyed(spark, small).toPandas()))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
