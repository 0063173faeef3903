"""Iterative graph algorithms on DataFrames.

Both algorithms keep one row per node and one row per edge in DataFrames
and run a fixed small number of joins and aggregations per round.  Rounds
are cut from their lineage with ``checkpoint()`` into the session's
checkpoint directory, so the plan does not grow with the number of rounds
and a lost executor re-reads the last checkpoint instead of replaying every
round.  Only a convergence figure (one number) reaches the driver per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each node with the smallest node of its (undirected) component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.  Each
    round takes the smallest label among a node and its neighbours, then
    jumps to the label of that label, which halves long chains; labels only
    decrease and stay inside the component, so the fixed point is the
    component minimum.  Returns ``node, component``.
    """
    checkpoint_root(nodes.sparkSession)
    links = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        seen = links.join(labels.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("_nl"))
        step = labels.join(seen.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("_nl", "label")).alias("label"))
        target = step.select(F.col("node").alias("_t"), F.col("label").alias("_tl"))
        jumped = step.join(target, step["label"] == target["_t"], "left").select(
            "node", F.least("label", F.coalesce("_tl", "label")).alias("label")).checkpoint()
        old = labels.withColumnRenamed("label", "_old")
        changed = jumped.join(old, "node").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_rounds: int = 500) -> DataFrame:
    """Stationary scores of a weighted directed graph; scores sum to 1.

    ``score(v) = (1-d)/N + d * (sum over u->v of score(u) * w(u,v) / out(u)
    + sum over nodes u without out-edges of score(u) / N)``.  Power iteration
    from the uniform vector stops when no score changes by more than ``tol``
    relative in one round; the remaining error is then at most about
    ``tol * damping / (1 - damping)`` relative.  Returns ``node, score``.
    """
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    shares = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w")).join(out, "src").select(
        "src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint()
    sinks = nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti").checkpoint()
    scores = nodes.select("node", F.lit(1.0 / n).alias("score")).checkpoint()
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        flow = shares.join(scores.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("score")).alias("_in"))
        spill = scores.join(sinks, "node").agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        step = scores.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", F.col("score").alias("_prev"),
            (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + spill / F.lit(n))).alias("score")).checkpoint()
        delta = step.agg(F.max(F.abs(F.col("score") - F.col("_prev")) / F.col("score"))).first()[0]
        scores = step.select("node", "score")
        if delta is None or delta < tol:
            return scores
    raise RuntimeError(f"scores did not settle in {max_rounds} rounds")
