"""Artist transition graph: which artist listeners move to next within a session.

Within each (user, session), plays are ordered by time, item number and
delivery; each consecutive pair naming two different artists is a directed
transition.  The previous play is found per (user, session, day), with the
last play of the previous day carried over, so one very long session does
not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import event_date
from ..operators.graph import connected_components, pagerank
from ..operators.ordering import previous_in_order
from ..operators.relational import deliveries_once, filter_plays, known_user
from ..session import join_path, work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import log_events

PLAY_ORDER = ["ts", "itemInSession", "landed_at", "src_file", "line_no"]


def played_artists(events: DataFrame) -> DataFrame:
    return filter_plays(events).where(known_user() & F.col("artist").isNotNull())


def artist_plays(events: DataFrame) -> DataFrame:
    return deliveries_once(played_artists(events).select("userId", "sessionId", "artist", *PLAY_ORDER))


def artist_transitions(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: every played artist, and weighted directed transitions.

    The transitions are stored once, as graph algorithms read them many times.
    """
    plays = artist_plays(events)
    marked = previous_in_order(plays, ["userId", "sessionId"], PLAY_ORDER, event_date("ts"), ["artist"])
    moves = marked.where(F.col("has_prev") & (F.col("prev_artist") != F.col("artist")))
    edges = moves.groupBy(F.col("prev_artist").alias("src"), F.col("artist").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))
    path = join_path(work_dir(events.sparkSession, "transitions"), "edges")
    write_parquet(edges, path)
    nodes = played_artists(events).select(F.col("artist").alias("node")).distinct()
    return nodes, events.sparkSession.read.schema(edges.schema).parquet(path)


def artist_transition_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the undirected transition graph, named by their smallest artist."""
    nodes, edges = artist_transitions(log_events(spark, root))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("artist"), "component", "size")


def artist_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """Stationary score of listeners moving between artists (damping 0.85, dangling mass spread evenly)."""
    nodes, edges = artist_transitions(log_events(spark, root))
    return pagerank(nodes, edges).select(F.col("node").alias("artist"), "score")


ARTIST_TRANSITION_COMPONENTS_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT src_file, line_no, userId, sessionId, ts, itemInSession, landed_at, artist
  FROM log_events WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL),
o AS (SELECT artist, lag(artist) OVER (PARTITION BY userId, sessionId
                                       ORDER BY ts, itemInSession, landed_at, src_file, line_no) AS prev FROM p),
e AS (SELECT DISTINCT prev AS a, artist AS b FROM o WHERE prev IS NOT NULL AND prev <> artist),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
n AS (SELECT DISTINCT artist FROM p),
r(node, reach) AS (SELECT artist, artist FROM n UNION SELECT r.node, u.b FROM r JOIN u ON r.reach = u.a),
c AS (SELECT node, min(reach) AS component FROM r GROUP BY node)
SELECT node AS artist, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""
