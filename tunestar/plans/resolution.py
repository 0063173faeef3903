"""Resolve logged songs to catalog songs despite differences in spelling and length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import folded_text
from ..functions.timeparts import epoch_ms_to_timestamp
from ..operators.relational import deliveries_once, filter_plays, known_user
from ..sources.tables import log_events, song_records
from . import star

TOLERANCE = 1.0  # seconds


def folded_names(df: DataFrame, column: str, key: str) -> DataFrame:
    """The distinct non-null texts of ``column`` with their folded form ``key``."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().withColumn(key, folded_text(column))


def resolve_songs(logged: DataFrame, records: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``song_id``, ``artist_id`` and ``exact`` to logged ``song, artist, length`` rows.

    A catalog song is a candidate if its title and any recorded name of its
    artist equal the logged texts, case, accents and spacing aside, and its
    duration differs by ``tolerance`` seconds at most.  The nearest duration
    wins, then an exact match of all three values, then the smallest song id.

    Durations are joined by ranges: a song stands in the range of its duration
    and in both neighbouring ones, so each candidate is met once, under an
    equality key that also holds the range.
    """
    songs = star.songs_keyed_from(records)
    spellings = records.select("artist_id", "artist_name").distinct().join(folded_names(records, "artist_name", "_artist"), "artist_name")
    spellings = spellings.select("artist_id", "_artist").distinct()
    ranges = F.floor(F.col("duration") / tolerance)
    catalog = (songs.join(folded_names(songs, "title", "_title"), "title").join(spellings, "artist_id")
               .join(star.artists_keyed_from(records).select("artist_id", "name"), "artist_id", "left")
               .select("song_id", "artist_id", "title", "name", "duration", "_title", "_artist",
                       F.explode(F.array(ranges - 1, ranges, ranges + 1)).alias("_range")))

    rows = (logged.join(folded_names(logged, "song", "_title"), "song", "left").join(folded_names(logged, "artist", "_artist"), "artist", "left")
            .withColumn("_range", F.floor(F.col("length") / tolerance)))
    rows = rows.select(*logged.columns, "_title", "_artist", "_range")
    apart = F.abs(F.col("duration") - F.col("length"))
    same = (F.col("title") == F.col("song")) & (F.col("name") == F.col("artist")) & (F.col("duration") == F.col("length"))
    candidates = rows.join(catalog, ["_title", "_artist", "_range"]).where(apart <= tolerance)
    best = candidates.groupBy("song", "artist", "length").agg(
        F.min(F.struct(apart.alias("apart"), (~F.coalesce(same, F.lit(False))).alias("differs"), "song_id", "artist_id")).alias("_best"))
    return logged.join(best, ["song", "artist", "length"], "left").select(
        *logged.columns, F.col("_best.song_id").alias("song_id"), F.col("_best.artist_id").alias("artist_id"),
        F.coalesce(~F.col("_best.differs"), F.lit(False)).alias("exact"))


def play_catalog_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every logged (song, artist, length) with its plays and the catalog song that it stands for."""
    plays = deliveries_once(filter_plays(log_events(spark, root)).select("src_file", "line_no", "song", "artist", "length"))
    logged = plays.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    return resolve_songs(logged, song_records(spark, root))


def artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each paying listener's month, worth 1, split over the artists of their plays.

    Plays are first counted per month, user and logged song, so a user or song
    with very many plays is small before any join.
    """
    records = song_records(spark, root)
    paid = filter_plays(log_events(spark, root)).where((F.col("level") == "paid") & known_user())
    plays = deliveries_once(paid.select("src_file", "line_no", "ts", "userId", "song", "artist", "length"))
    month = F.trunc(epoch_ms_to_timestamp("ts").cast("date"), "month").alias("month")
    counted = plays.groupBy(month, "userId", "song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    found = resolve_songs(counted.select("song", "artist", "length").distinct(), records)
    known = found.where("artist_id is not null").select("song", "artist", "length", "artist_id")
    by_artist = (counted.join(known, ["song", "artist", "length"], "left")
                 .groupBy("month", "userId", "artist_id").agg(F.sum("plays").alias("plays")))
    totals = counted.groupBy("month", "userId").agg(F.sum("plays").alias("total"))
    shares = by_artist.join(totals, ["month", "userId"]).groupBy("month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum(F.col("plays") / F.col("total")).alias("share"))
    names = star.artists_keyed_from(records).select("artist_id", "name")
    return shares.join(names, "artist_id", "left").select("month", "artist_id", "name", "plays", "listeners", "share")


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

_FOLDED = r"trim(regexp_replace(strip_accents(lower({0})), '\s+', ' ', 'g'))"

PLAY_CATALOG_RESOLUTION_SQL = f"""
WITH logged AS (
  SELECT song, artist, length, count(*) AS plays
  FROM (SELECT DISTINCT src_file, line_no, song, artist, length FROM log_events WHERE page = 'NextSong') GROUP BY ALL),
candidates AS (
  SELECT l.song, l.artist, l.length, s.song_id, s.artist_id,
         coalesce(s.title = l.song AND a.name = l.artist AND s.duration = l.length, false) AS exact,
         row_number() OVER (PARTITION BY l.song, l.artist, l.length
                            ORDER BY abs(s.duration - l.length), NOT coalesce(s.title = l.song AND a.name = l.artist AND s.duration = l.length, false), s.song_id) AS place
  FROM logged l
  JOIN ({star.SONGS_KEYED_SQL}) s ON {_FOLDED.format("s.title")} = {_FOLDED.format("l.song")} AND abs(s.duration - l.length) <= 1
  JOIN (SELECT DISTINCT artist_id, {_FOLDED.format("artist_name")} AS folded FROM song_records) n
    ON n.artist_id = s.artist_id AND n.folded = {_FOLDED.format("l.artist")}
  LEFT JOIN ({star.ARTISTS_KEYED_SQL}) a ON a.artist_id = s.artist_id)
SELECT l.song, l.artist, l.length, l.plays, c.song_id, c.artist_id, coalesce(c.exact, false) AS exact
FROM logged l LEFT JOIN candidates c ON c.place = 1 AND c.song = l.song AND c.artist = l.artist AND c.length = l.length
"""

ARTIST_PAYOUT_SHARES_SQL = f"""
WITH plays AS (
  SELECT DISTINCT src_file, line_no, CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, userId, song, artist, length
  FROM log_events WHERE page = 'NextSong' AND level = 'paid' AND userId <> ''),
worth AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, userId) AS part FROM plays)
SELECT w.month, r.artist_id, any_value(a.name) AS name, count(*) AS plays, count(DISTINCT w.userId) AS listeners, sum(w.part) AS share
FROM worth w
LEFT JOIN ({PLAY_CATALOG_RESOLUTION_SQL}) r ON r.song = w.song AND r.artist = w.artist AND r.length = w.length
LEFT JOIN ({star.ARTISTS_KEYED_SQL}) a ON a.artist_id = r.artist_id
GROUP BY w.month, r.artist_id
"""
