"""Catalog matching joins.

Plays name songs by text only, so plays are matched to catalog records on
title and artist name (and, for two of the rules, the exact duration).  The
catalog is the small side: Spark broadcasts it when its measured size is
under the broadcast threshold and otherwise plans a sort-merge join, where
adaptive execution splits partitions of very popular songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_condition(plays: DataFrame, songs: DataFrame, with_duration: bool = True,
                    song="song", artist="artist", length="length",
                    title="title", artist_name="artist_name", duration="duration"):
    cond = (plays[song] == songs[title]) & (plays[artist] == songs[artist_name])
    if with_duration:
        cond = cond & (plays[length] == songs[duration])
    return cond


def join_left_catalog(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays left-joined to raw song records on title, artist name and exact duration.

    A miss keeps the play with null catalog columns; several matching records
    give one row each.
    """
    p, s = plays.alias("p"), songs.alias("s")
    return p.join(s, match_condition(p, s, True), "left")


def join_inner_catalog(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays inner-joined to song records on title and artist name only."""
    p, s = plays.alias("p"), songs.alias("s")
    return p.join(s, match_condition(p, s, False), "inner")


def join_song_artist(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's attributes (inner join on artist_id)."""
    return songs.join(artists, "artist_id")


def first_match_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One (song_id, artist_id) per (title, name, duration): the smallest song_id.

    The result has one row per lookup key, so joining plays to it never
    multiplies plays.
    """
    return (
        join_song_artist(songs, artists)
        .groupBy("title", "name", "duration")
        .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
        .select("title", "name", "duration",
                F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id"))
    )


def lookup_first_match(plays: DataFrame, lookup: DataFrame) -> DataFrame:
    """Plays with song_id and artist_id from ``first_match_lookup``, or nulls."""
    p, k = plays.alias("p"), lookup.alias("k")
    cond = ((p["song"] == k["title"]) & (p["artist"] == k["name"]) & (p["length"] == k["duration"]))
    return p.join(k, cond, "left").select("p.*", k["song_id"], k["artist_id"])


def semi_join_membership(df: DataFrame, probes: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Keep rows of ``df`` whose column values each occur in some probe column.

    ``probes`` is a list of ``(column of df, probe frame, probe column)``; each
    is an independent ``left_semi`` join, so the matches may come from
    different probe rows.
    """
    out = df
    for col, frame, probe_col in probes:
        keys = frame.select(F.col(probe_col).alias("_probe")).where(F.col("_probe").isNotNull()).distinct()
        out = out.join(keys, out[col] == keys["_probe"], "left_semi")
    return out
