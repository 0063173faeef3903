"""Listening over time: peaks of concurrent listeners, session lengths and reactions to songs.

Users, days and levels can each hold a large share of all events.  Whatever
needs an order works in buckets of time or value and carries small totals from
bucket to bucket, so no user, day or level is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import epoch_ms_to_timestamp
from ..operators.ordering import running_total
from ..operators.relational import deliveries_once, filter_plays, known_user
from ..sources.tables import log_events

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
INFINITY = float("inf")


def listening_changes(plays: DataFrame) -> DataFrame:
    """When users start (+1) and stop (-1) listening: one row ``at, change`` per moment with a change.

    ``plays`` has ``userId`` and the milliseconds ``start`` (included) and
    ``end`` (excluded).  Overlapping plays of a user count once: only the steps
    of the user's open plays from and to none are changes.
    """
    ends = plays.select("userId", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
    steps = ends.groupBy("userId", "e.at").agg(F.sum("e.step").alias("step")).where("step <> 0")
    opened = running_total(steps, ["userId"], ["at"], F.floor(F.col("at") / HOUR_MS), "step", "open")
    change = F.when(F.col("open") == F.col("step"), 1).when(F.col("open") == 0, -1).otherwise(0)
    return opened.select("at", change.alias("change")).where("change <> 0").groupBy("at").agg(F.sum("change").alias("change"))


def peak_concurrent_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The most users listening at one moment of each UTC day, and the first such moment."""
    plays = filter_plays(log_events(spark, root)).where(known_user() & (F.col("length") > 0) & (F.col("length") < INFINITY))
    plays = deliveries_once(plays.select("src_file", "line_no", "userId", "ts", "length")).select(
        "userId", F.col("ts").alias("start"), (F.col("ts") + F.ceil("length") * 1000).alias("end"))
    # a day can begin with listeners of the day before: look at its first moment too
    day = lambda ms: F.floor(ms / DAY_MS)
    midnights = (plays.select(day(F.col("start")).alias("first"), day(F.col("end") - 1).alias("last")).where("first < last").distinct()
                 .select(F.explode(F.sequence(F.col("first") + 1, "last")).alias("day")).distinct()
                 .select((F.col("day") * DAY_MS).alias("at"), F.lit(0).cast("long").alias("change")))
    changes = listening_changes(plays).unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    levels = running_total(changes, [], ["at"], F.floor(F.col("at") / HOUR_MS), "change", "listeners").where("listeners > 0")
    peak = levels.groupBy(day(F.col("at")).alias("_day")).agg(F.min(F.struct((-F.col("listeners")).alias("fewer"), "at")).alias("peak"))
    return peak.select(F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), (-F.col("peak.fewer")).alias("listeners"),
                       epoch_ms_to_timestamp("peak.at").alias("peak_ts"))


def exact_percentiles(df: DataFrame, group: str, value: str, percents: list[int], bucket: Column) -> DataFrame:
    """Per ``group``, the value at rank ``ceil(p * n / 100)`` of its ``n`` sorted values, for each ``p``.

    Equal values are counted first.  ``bucket`` never decreases with the value;
    counts are summed bucket by bucket.  Returns ``group`` and ``p<percent>``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total(counts, [group], [value], bucket, "_n", "_upto")
    totals = counts.groupBy(F.col(group).alias("_group")).agg(F.sum("_n").alias("_total"))
    rank = lambda p: F.ceil(F.lit(p) * F.col("_total") / 100)
    return ranked.join(totals, F.col(group).eqNullSafe(F.col("_group"))).groupBy(group).agg(
        *[F.min(F.when(F.col("_upto") >= rank(p), F.col(value))).alias(f"p{p}") for p in percents])


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of the duration and of the plays of sessions, by the level at their first event."""
    events = deliveries_once(log_events(spark, root).where(known_user())
                             .select("src_file", "line_no", "landed_at", "userId", "sessionId", "ts", "page", "level"))
    sessions = events.groupBy("userId", "sessionId").agg(
        (F.max("ts") - F.min("ts")).alias("ms"), F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.min(F.struct("ts", "landed_at", "src_file", "line_no", "level")).alias("_first")).select("_first.level", "ms", "plays")
    percents = [50, 90, 99]
    seconds = exact_percentiles(sessions, "level", "ms", percents, F.floor(F.col("ms") / 60_000))
    plays = exact_percentiles(sessions, "level", "plays", percents, F.floor(F.col("plays") / 10_000))
    counts = sessions.groupBy("level").agg(F.count(F.lit(1)).alias("sessions"))
    seconds = seconds.select(F.col("level").alias("_l"), *[(F.col(f"p{p}") / 1000).alias(f"seconds_p{p}") for p in percents])
    plays = plays.select(F.col("level").alias("_m"), *[F.col(f"p{p}").alias(f"plays_p{p}") for p in percents])
    return (counts.join(seconds, F.col("level").eqNullSafe(F.col("_l"))).join(plays, F.col("level").eqNullSafe(F.col("_m")))
            .drop("_l", "_m"))


REACTIONS = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}


def song_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Plays, likes, dislikes and playlist additions per logged song.

    A reaction belongs to the last play before it in its session.  The plays of
    a session are numbered in order, and a reaction takes the number reached.
    """
    order = ["ts", "itemInSession", "landed_at", "src_file", "line_no"]
    events = deliveries_once(log_events(spark, root).where(known_user() & F.col("page").isin("NextSong", *REACTIONS.values()))
                             .select("userId", "sessionId", "page", "song", "artist", *order))
    played = F.col("page") == "NextSong"
    numbered = running_total(events.withColumn("played", played), ["userId", "sessionId"], order,
                             F.floor(F.col("ts") / HOUR_MS), "played", "play_no")
    reactions = [F.count_if(F.col("page") == page).alias(name) for name, page in REACTIONS.items()]
    by_play = numbered.where("play_no > 0").groupBy("userId", "sessionId", "play_no").agg(
        F.max(F.when(played, F.struct("song", "artist"))).alias("play"), *reactions)
    return by_play.groupBy("play.song", "play.artist").agg(
        F.count(F.lit(1)).alias("plays"), *[F.sum(name).alias(name) for name in REACTIONS])


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

PEAK_CONCURRENT_LISTENERS_SQL = f"""
WITH plays AS (
  SELECT DISTINCT src_file, line_no, userId, ts AS begins, ts + CAST(ceil(length) AS BIGINT) * 1000 AS ends
  FROM log_events WHERE page = 'NextSong' AND userId <> '' AND length > 0 AND isfinite(length)),
moments AS (
  SELECT begins AS moment FROM plays
  UNION SELECT unnest(range((begins // {DAY_MS} + 1) * {DAY_MS}, ends, {DAY_MS})) FROM plays),
counted AS (
  SELECT moment, count(DISTINCT userId) AS listeners FROM moments JOIN plays ON begins <= moment AND moment < ends GROUP BY moment)
SELECT CAST(epoch_ms(moment) AS DATE) AS day, listeners, epoch_ms(moment) AS peak_ts
FROM counted QUALIFY row_number() OVER (PARTITION BY moment // {DAY_MS} ORDER BY listeners DESC, moment) = 1
"""

_PERCENTILES = ",\n       ".join(
    f"list_sort(list({value}))[CAST(ceil({p} * count(*) / 100) AS BIGINT)]{scale} AS {name}_p{p}"
    for name, value, scale in [("seconds", "ms", " / 1000"), ("plays", "plays", "")] for p in (50, 90, 99))

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH events AS (
  SELECT DISTINCT src_file, line_no, landed_at, userId, sessionId, ts, page, level FROM log_events WHERE userId <> ''),
sessions AS (
  SELECT max(ts) - min(ts) AS ms, count(*) FILTER (page = 'NextSong') AS plays,
         first(level ORDER BY ts, landed_at, src_file, line_no) AS level
  FROM events GROUP BY userId, sessionId)
SELECT level, count(*) AS sessions,
       {_PERCENTILES}
FROM sessions GROUP BY level
"""

SONG_FEEDBACK_SQL = """
WITH events AS (
  SELECT DISTINCT src_file, line_no, landed_at, userId, sessionId, ts, itemInSession, page, song, artist
  FROM log_events WHERE userId <> ''),
placed AS (
  SELECT *, last_value(CASE WHEN page = 'NextSong' THEN {'song': song, 'artist': artist} END IGNORE NULLS) OVER (
    PARTITION BY userId, sessionId ORDER BY ts, itemInSession, landed_at, src_file, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS play
  FROM events)
SELECT play.song AS song, play.artist AS artist, count(*) FILTER (page = 'NextSong') AS plays,
       count(*) FILTER (page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM placed WHERE play IS NOT NULL GROUP BY ALL
"""
