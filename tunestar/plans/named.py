"""The keyed star as named, typed tables in a database, and a report that reads them by name.

Table definitions live in the session's catalog; the rows lie in a new folder
for each run.  A rerun drops the definitions and creates the tables anew, so it
ends with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import ARTISTS_SCHEMA, SONGPLAYS_SCHEMA, SONGS_SCHEMA, TIME_KEYED_SCHEMA, USERS_SCHEMA
from ..session import join_path, prepare, work_dir
from ..sources.tables import log_events, song_records
from . import star

STAR_TABLES = {"songs": SONGS_SCHEMA, "artists": ARTISTS_SCHEMA, "users": USERS_SCHEMA,
               "time": TIME_KEYED_SCHEMA, "songplays": SONGPLAYS_SCHEMA}


def recreate_tables(spark: SparkSession, database: str, folder: str, tables: dict[str, T.StructType] = STAR_TABLES) -> None:
    """Create ``database`` if needed, and in it each table, typed and empty, with its rows under ``folder``.

    Earlier tables of these names are dropped.  Their files stay where they are:
    the tables are external, so dropping one only ends its name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{join_path(folder, 'database')}'")
    for name, schema in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet LOCATION '{join_path(folder, name)}'")


def insert_rows(rows: DataFrame, database: str, name: str) -> None:
    """Add rows to a named table; columns are matched by name and take the table's types."""
    rows.sparkSession.sql(f"INSERT INTO `{database}`.`{name}` BY NAME SELECT * FROM {{rows}}", rows=rows)


def fill_star(spark: SparkSession, database: str, events: DataFrame, records: DataFrame) -> None:
    """Fill the named tables by the keyed rules; facts are matched against the stored catalog."""
    insert_rows(star.songs_keyed_from(records), database, "songs")
    insert_rows(star.artists_keyed_from(records), database, "artists")
    insert_rows(star.users_keyed_from(events), database, "users")
    insert_rows(star.time_keyed_from(events), database, "time")
    songs, artists = spark.table(f"{database}.songs"), spark.table(f"{database}.artists")
    insert_rows(star.songplays_keyed_from(events, songs, artists), database, "songplays")


def monthly_artists(spark: SparkSession, database: str) -> DataFrame:
    """Each month's artists from the named tables: plays, songs, top title and listeners.

    Plays are first counted per artist, song and user of a month, which Spark
    combines before the shuffle, so a very popular artist is spread over tasks.
    """
    table = lambda name: spark.table(f"{database}.{name}")
    month = ["year", "month", "artist_id"]
    counted = (table("songplays").where("artist_id is not null").join(table("time").select("start_time", "year", "month"), "start_time")
               .groupBy(*month, "song_id", "user_id").agg(F.count(F.lit(1)).alias("plays")))

    songs = counted.groupBy(*month, "song_id").agg(F.sum("plays").alias("plays"))
    by_song = songs.groupBy(*month).agg(F.sum("plays").alias("plays"), F.count("song_id").alias("songs"),
                                        F.min_by("song_id", F.struct(-F.col("plays"), "song_id")).alias("song_id"))
    users = counted.where("user_id is not null").select(*month, "user_id").distinct().join(table("users").select("user_id", "level"), "user_id", "left")
    by_user = users.groupBy(*month).agg(F.count(F.lit(1)).alias("listeners"), F.count_if(F.col("level") == "paid").alias("paid_listeners"))
    return (by_song.join(by_user, month, "left").join(table("songs").select("song_id", F.col("title").alias("top_title")), "song_id", "left")
            .join(table("artists").select("artist_id", "name"), "artist_id", "left")
            .select(*month, "name", "plays", "songs", "top_title", F.coalesce("listeners", F.lit(0)).alias("listeners"),
                    F.coalesce("paid_listeners", F.lit(0)).alias("paid_listeners")))


def named_star_report(spark: SparkSession, root: str, database: str = "tunestar_keyed") -> DataFrame:
    """Rebuild the named star from the raw tables and report each month's artists."""
    prepare(spark)
    recreate_tables(spark, database, work_dir(spark, "named-star"))
    fill_star(spark, database, log_events(spark, root), song_records(spark, root))
    return monthly_artists(spark, database)


# ---------------------------------------------------------------- SQL statement of the result (DuckDB)

NAMED_STAR_REPORT_SQL = f"""
WITH facts AS (
  SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, *
  FROM ({star.SONGPLAYS_KEYED_SQL}) WHERE artist_id IS NOT NULL),
ranked AS (
  SELECT year, month, artist_id, song_id,
         row_number() OVER (PARTITION BY year, month, artist_id ORDER BY count(*) DESC, song_id) AS place
  FROM facts GROUP BY year, month, artist_id, song_id)
SELECT f.year, f.month, f.artist_id, any_value(a.name) AS name, count(*) AS plays, count(DISTINCT f.song_id) AS songs,
       any_value(s.title) AS top_title, count(DISTINCT f.user_id) AS listeners,
       count(DISTINCT f.user_id) FILTER (u.level = 'paid') AS paid_listeners
FROM facts f
JOIN ranked r ON r.place = 1 AND f.year = r.year AND f.month = r.month AND f.artist_id = r.artist_id
LEFT JOIN ({star.SONGS_KEYED_SQL}) s ON s.song_id = r.song_id
LEFT JOIN ({star.ARTISTS_KEYED_SQL}) a ON a.artist_id = f.artist_id
LEFT JOIN ({star.USERS_KEYED_SQL}) u ON u.user_id = f.user_id
GROUP BY f.year, f.month, f.artist_id
"""
