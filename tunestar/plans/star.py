"""Star schema builders: songs, artists, users, time and songplays.

Three rule sets build the same five tables from the same input and differ on
purpose:

* **lake**: whole-row DISTINCT of raw rows; facts keep unmatched plays and
  match on title, artist name and exact duration.
* **warehouse**: typed staging first; dimensions drop null keys; facts are an
  inner match on title and artist name only, DISTINCT, numbered from 0.
* **keyed**: key-constrained tables: first record wins for songs and artists,
  users keep their first name details and take their latest level, and there
  is exactly one fact per play, numbered from 1 in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casting import registration_text, user_id_int
from ..functions.timeparts import (calendar_parts, epoch_ms_to_timestamp, weekday_monday_zero,
                                   weekday_name, weekday_sunday_zero)
from ..operators.joins import first_match_lookup, join_inner_catalog, join_left_catalog, lookup_first_match
from ..operators.merge import first_per_key
from ..operators.ordering import arrival_buckets, assign_sequence, number_rows
from ..operators.relational import ARRIVAL_ORDER, filter_not_null, filter_plays
from ..session import join_path, work_dir
from ..sources.sinks import write_parquet_partitioned
from ..sources.tables import log_events, song_records

SONG_ORDER = ["src_file", "line_no"]

# ---------------------------------------------------------------- staging


def stage_events_from(events: DataFrame) -> DataFrame:
    """The 18-column typed staging table of the event log (lower-case names)."""
    return events.select(
        "artist", "auth",
        F.col("firstName").alias("firstname"), "gender",
        F.col("itemInSession").cast("int").alias("iteminsession"),
        F.col("lastName").alias("lastname"),
        F.col("length").cast("double").alias("length"),
        "level", "location", "method", "page",
        registration_text(F.col("registration").cast("double")).alias("registration"),
        F.col("sessionId").cast("int").alias("sessionid"),
        "song",
        F.col("status").cast("int").alias("status"),
        epoch_ms_to_timestamp("ts").alias("ts"),
        F.col("userAgent").alias("useragent"),
        user_id_int("userId").alias("userid"),
    )


def stage_songs_from(songs: DataFrame) -> DataFrame:
    """The 10-column typed staging table of the song catalog."""
    return songs.select(
        F.col("num_songs").cast("int").alias("num_songs"), "artist_id",
        "artist_latitude", "artist_longitude", "artist_location", "artist_name",
        "song_id", "title", "duration", F.col("year").cast("int").alias("year"),
    )


# ---------------------------------------------------------------- songs

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def songs_lake_from(songs: DataFrame) -> DataFrame:
    """Distinct song rows; null ids kept."""
    return songs.select(*SONG_COLUMNS).distinct()


def songs_warehouse_from(staged_songs: DataFrame) -> DataFrame:
    """Distinct staged song rows with a non-null id."""
    return staged_songs.where(F.col("song_id").isNotNull()).select(*SONG_COLUMNS).distinct()


def first_file_records(songs: DataFrame) -> DataFrame:
    """Only the first record of each song file."""
    return songs.where(F.col("line_no") == 0)


def songs_keyed_from(songs: DataFrame) -> DataFrame:
    """First valid record per song_id, from the first record of each file."""
    valid = filter_not_null(first_file_records(songs), "song_id", "title", "duration")
    first = first_per_key(valid, ["song_id"], SONG_ORDER, ["title", "artist_id", "year", "duration"])
    return first.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration")


# ---------------------------------------------------------------- artists


def artists_lake_from(songs: DataFrame) -> DataFrame:
    """Distinct artist attribute rows; an id repeats when its attributes differ."""
    return songs.select(*ARTIST_COLUMNS).distinct()


def rename_artist(df: DataFrame) -> DataFrame:
    return df.select("artist_id", F.col("artist_name").alias("name"),
                     F.col("artist_location").alias("location"),
                     F.col("artist_latitude").alias("latitude"),
                     F.col("artist_longitude").alias("longitude"))


def artists_warehouse_from(staged_songs: DataFrame) -> DataFrame:
    """Distinct renamed artist rows with a non-null id."""
    return rename_artist(staged_songs.where(F.col("artist_id").isNotNull())).distinct()


def artists_keyed_from(songs: DataFrame) -> DataFrame:
    """First record per artist_id, from the first record of each file."""
    valid = filter_not_null(first_file_records(songs), "artist_id", "artist_name")
    first = first_per_key(valid, ["artist_id"], SONG_ORDER, ARTIST_COLUMNS[1:])
    return rename_artist(first)


# ---------------------------------------------------------------- users

USER_COLUMNS = ["userId", "firstName", "lastName", "gender", "level"]


def users_lake_from(events: DataFrame) -> DataFrame:
    """Distinct user rows from plays only."""
    return filter_plays(events).select(*USER_COLUMNS).distinct()


def users_warehouse_from(staged_events: DataFrame) -> DataFrame:
    """Distinct user rows from all pages with a known integer id."""
    return (staged_events.where(F.col("userid").isNotNull())
            .select(F.col("userid").alias("user_id"), F.col("firstname").alias("first_name"),
                    F.col("lastname").alias("last_name"), "gender", "level")
            .distinct())


def keyed_user_plays(events: DataFrame) -> DataFrame:
    """Plays of known users with an integer user_id and the arrival-order columns."""
    return (filter_plays(events)
            .select(user_id_int("userId").alias("user_id"),
                    F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                    "gender", "level", *ARRIVAL_ORDER)
            .where(F.col("user_id").isNotNull()))


def users_keyed_from(events: DataFrame) -> DataFrame:
    """One row per playing user: first name details seen, latest level (arrival order)."""
    plays = keyed_user_plays(events)
    agg = plays.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"), F.struct(*ARRIVAL_ORDER)).alias("_f"),
        F.max_by(F.struct("level"), F.struct(*ARRIVAL_ORDER)).alias("_l"),
    )
    return agg.select("user_id", "_f.first_name", "_f.last_name", "_f.gender", "_l.level")


# ---------------------------------------------------------------- time


def play_times(events: DataFrame) -> DataFrame:
    """Distinct play timestamps (de-duplicated on the raw milliseconds first)."""
    return (filter_plays(events).select("ts").distinct()
            .select(epoch_ms_to_timestamp("ts").alias("start_time")))


def time_lake_from(events: DataFrame) -> DataFrame:
    t = play_times(events)
    p = calendar_parts("start_time")
    return t.select("start_time", weekday_name("start_time").alias("weekday"),
                    p["year"].alias("year"), p["month"].alias("month"), p["week"].alias("week"),
                    p["day"].alias("day"), p["hour"].alias("hour"))


def _time_numbered(t: DataFrame, weekday) -> DataFrame:
    p = calendar_parts("start_time")
    return t.select("start_time", p["hour"].alias("hour"), p["day"].alias("day"),
                    p["week"].alias("week"), p["month"].alias("month"), p["year"].alias("year"),
                    weekday.alias("weekday"))


def time_warehouse_from(events: DataFrame) -> DataFrame:
    return _time_numbered(play_times(events), weekday_sunday_zero("start_time"))


def time_keyed_from(events: DataFrame) -> DataFrame:
    return _time_numbered(play_times(events), weekday_monday_zero("start_time"))


# ---------------------------------------------------------------- songplays


def songplays_lake_from(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays left-joined to raw song records; DISTINCT rows with the play's year and month."""
    plays = filter_plays(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"), "userId", "level", "sessionId",
        "location", "userAgent", "song", "artist", "length")
    catalog = songs.select("title", "artist_name", "duration", "song_id", "artist_id").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).distinct()
    joined = join_left_catalog(plays, catalog)
    return joined.select(
        "p.start_time", "p.userId", "p.level", "s.song_id", "s.artist_id", "p.sessionId",
        "p.location", "p.userAgent",
        F.year("p.start_time").alias("year"), F.month("p.start_time").alias("month"),
    ).distinct()


WAREHOUSE_FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id",
                          "session_id", "location", "user_agent"]


def matched_warehouse_plays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Plays with each staged song that they match (title and artist name only); rows may repeat."""
    plays = filter_plays(staged_events).select(
        "ts", "userid", "level", "sessionid", "location", "useragent", "song", "artist")
    catalog = staged_songs.select("title", "artist_name", "song_id", "artist_id").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull()).distinct()
    joined = join_inner_catalog(plays, catalog)
    return joined.select(
        F.col("p.ts").alias("start_time"), F.col("p.userid").alias("user_id"), "p.level",
        "s.song_id", "s.artist_id", F.col("p.sessionid").alias("session_id"),
        "p.location", F.col("p.useragent").alias("user_agent"),
    )


def songplays_warehouse_rows(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Distinct matched plays, before numbering."""
    return matched_warehouse_plays(staged_events, staged_songs).distinct()


def songplays_warehouse_from(staged_events: DataFrame, staged_songs: DataFrame, start=0) -> DataFrame:
    rows = matched_warehouse_plays(staged_events, staged_songs)
    numbered = number_rows(rows, WAREHOUSE_FACT_COLUMNS, "songplay_id", start, distinct=True)
    return numbered.select("songplay_id", *WAREHOUSE_FACT_COLUMNS)


def keyed_fact_rows(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every play row with its looked-up ids and arrival columns, before numbering."""
    plays = filter_plays(events).select(
        "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length",
        *ARRIVAL_ORDER)
    matched = lookup_first_match(plays, lookup)
    return matched.select(
        epoch_ms_to_timestamp("ts").alias("start_time"), user_id_int("userId").alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").cast("int").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"), *ARRIVAL_ORDER)


def songplays_keyed_from(events: DataFrame, songs_keyed: DataFrame, artists_keyed: DataFrame,
                         start=1) -> DataFrame:
    """Exactly one fact per play row, numbered from ``start`` in arrival order."""
    rows = keyed_fact_rows(events, first_match_lookup(songs_keyed, artists_keyed))
    numbered = assign_sequence(rows, ARRIVAL_ORDER, arrival_buckets(), "songplay_id", start, counted=filter_plays(events))
    return numbered.select("songplay_id", *WAREHOUSE_FACT_COLUMNS)


# ---------------------------------------------------------------- queries over the raw tables


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed 18-column staging of the event log."""
    return stage_events_from(log_events(spark, root))


def stage_songs(spark: SparkSession, root: str) -> DataFrame:
    """Typed 10-column staging of the song catalog."""
    return stage_songs_from(song_records(spark, root))


def songs_lake(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension, lake rule."""
    return songs_lake_from(song_records(spark, root))


def songs_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension, warehouse rule."""
    return songs_warehouse_from(stage_songs_from(song_records(spark, root)))


def songs_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension, keyed rule."""
    return songs_keyed_from(song_records(spark, root))


def artists_lake(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension, lake rule."""
    return artists_lake_from(song_records(spark, root))


def artists_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension, warehouse rule."""
    return artists_warehouse_from(stage_songs_from(song_records(spark, root)))


def artists_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension, keyed rule."""
    return artists_keyed_from(song_records(spark, root))


def users_lake(spark: SparkSession, root: str) -> DataFrame:
    """User dimension, lake rule."""
    return users_lake_from(log_events(spark, root))


def users_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """User dimension, warehouse rule."""
    return users_warehouse_from(stage_events_from(log_events(spark, root)))


def users_keyed(spark: SparkSession, root: str) -> DataFrame:
    """User dimension, keyed rule."""
    return users_keyed_from(log_events(spark, root))


def stored_by_month(df: DataFrame, name: str) -> DataFrame:
    """Store a lake table partitioned by year and month, and return what reads back."""
    path = join_path(work_dir(df.sparkSession, name), name)
    write_parquet_partitioned(df, path, ["year", "month"])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def time_lake(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension, lake rule (weekday name), stored by year and month."""
    return stored_by_month(time_lake_from(log_events(spark, root)), "time")


def time_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension, warehouse rule (Sunday is 0)."""
    return time_warehouse_from(log_events(spark, root))


def time_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension, keyed rule (Monday is '0')."""
    return time_keyed_from(log_events(spark, root))


def songplays_lake(spark: SparkSession, root: str) -> DataFrame:
    """Fact table, lake rule, stored by year and month."""
    return stored_by_month(songplays_lake_from(log_events(spark, root), song_records(spark, root)), "songplays")


def songplays_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Fact table, warehouse rule."""
    return songplays_warehouse_from(stage_events_from(log_events(spark, root)),
                                    stage_songs_from(song_records(spark, root)))


def songplays_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Fact table, keyed rule."""
    songs = song_records(spark, root)
    return songplays_keyed_from(log_events(spark, root), songs_keyed_from(songs), artists_keyed_from(songs))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

STAGE_EVENTS_SQL = """
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, length, level, location, method, page,
       CASE WHEN registration IS NULL THEN NULL
            WHEN registration = floor(registration) THEN CAST(CAST(registration AS HUGEINT) AS VARCHAR) || '.0'
            ELSE CAST(registration AS VARCHAR) END AS registration,
       CAST(sessionId AS INTEGER) AS sessionid, song, CAST(status AS INTEGER) AS status,
       epoch_ms(ts) AS ts, userAgent AS useragent,
       CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS userid
FROM log_events
"""

STAGE_SONGS_SQL = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_latitude, artist_longitude,
       artist_location, artist_name, song_id, title, duration, CAST(year AS INTEGER) AS year
FROM song_records
"""

SONGS_LAKE_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records"

SONGS_WAREHOUSE_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL
"""

SONGS_KEYED_SQL = """
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file, line_no) AS rn
  FROM song_records
  WHERE line_no = 0 AND song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL)
WHERE rn = 1
"""

ARTISTS_LAKE_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records
"""

ARTISTS_WAREHOUSE_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

ARTISTS_KEYED_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_file, line_no) AS rn
  FROM song_records WHERE line_no = 0 AND artist_id IS NOT NULL AND artist_name IS NOT NULL)
WHERE rn = 1
"""

USERS_LAKE_SQL = """
SELECT DISTINCT userId, firstName, lastName, gender, level FROM log_events WHERE page = 'NextSong'
"""

USERS_WAREHOUSE_SQL = """
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM log_events WHERE regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL
"""

USERS_KEYED_SQL = """
WITH p AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level,
         landed_at, src_file, line_no
  FROM log_events
  WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY landed_at, src_file, line_no) AS rn FROM p),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rn FROM p)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.user_id = l.user_id WHERE f.rn = 1 AND l.rn = 1
"""

_PLAY_TIMES = "(SELECT DISTINCT epoch_ms(ts) AS start_time FROM log_events WHERE page = 'NextSong')"

TIME_LAKE_SQL = f"""
SELECT start_time, strftime(start_time, '%a') AS weekday, CAST(year(start_time) AS INTEGER) AS year,
       CAST(month(start_time) AS INTEGER) AS month, CAST(week(start_time) AS INTEGER) AS week,
       CAST(day(start_time) AS INTEGER) AS day, CAST(hour(start_time) AS INTEGER) AS hour
FROM {_PLAY_TIMES}
"""

_TIME_PARTS = """start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year"""

TIME_WAREHOUSE_SQL = f"""
SELECT {_TIME_PARTS}, CAST(dayofweek(start_time) AS INTEGER) AS weekday FROM {_PLAY_TIMES}
"""

TIME_KEYED_SQL = f"""
SELECT {_TIME_PARTS}, CAST(isodow(start_time) - 1 AS VARCHAR) AS weekday FROM {_PLAY_TIMES}
"""

SONGPLAYS_LAKE_SQL = """
SELECT DISTINCT epoch_ms(e.ts) AS start_time, e.userId, e.level, s.song_id, s.artist_id, e.sessionId,
       e.location, e.userAgent, CAST(year(epoch_ms(e.ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(e.ts)) AS INTEGER) AS month
FROM log_events e
LEFT JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'
"""

SONGPLAYS_WAREHOUSE_ROWS_SQL = """
SELECT DISTINCT epoch_ms(e.ts) AS start_time,
       CASE WHEN regexp_full_match(e.userId, '[0-9]+') THEN TRY_CAST(e.userId AS INTEGER) END AS user_id,
       e.level, s.song_id, s.artist_id, CAST(e.sessionId AS INTEGER) AS session_id,
       e.location, e.userAgent AS user_agent
FROM log_events e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

KEYED_LOOKUP_SQL = f"""
WITH s AS ({SONGS_KEYED_SQL}), a AS ({ARTISTS_KEYED_SQL}),
m AS (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
      FROM s JOIN a ON s.artist_id = a.artist_id GROUP BY s.title, a.name, s.duration)
SELECT m.title, m.name, m.duration, m.song_id, s.artist_id FROM m JOIN s ON m.song_id = s.song_id
"""

SONGPLAYS_KEYED_SQL = f"""
WITH k AS ({KEYED_LOOKUP_SQL})
SELECT row_number() OVER (ORDER BY e.landed_at, e.src_file, e.line_no) AS songplay_id,
       epoch_ms(e.ts) AS start_time,
       CASE WHEN regexp_full_match(e.userId, '[0-9]+') THEN TRY_CAST(e.userId AS INTEGER) END AS user_id,
       e.level, k.song_id, k.artist_id, CAST(e.sessionId AS INTEGER) AS session_id,
       e.location, e.userAgent AS user_agent
FROM log_events e
LEFT JOIN k ON e.song = k.title AND e.artist = k.name AND e.length = k.duration
WHERE e.page = 'NextSong'
"""
