"""Mix sources to target weights and deal the mix out over shards.

Documents fall into blocks by source, size class and a hash of their id, so
there are only a few hundred blocks per source whatever the corpus holds.
Blocks are drawn whole. Walking a source's blocks from long to short documents,
each draw makes up for the error of the draws before it, so that the words
taken end within a few short documents of the target.

How many drawn blocks of each source a shard gets is settled by a tree: the sources'
quotas are split between two halves of the shards, then between their halves, and
so on. Each split is a multivariate hypergeometric draw, so quotas add up exactly
and all shards hold as many blocks. Each source then deals its blocks, in random
order, to the shards by these quotas, and no draw is dealt twice. Inside a shard
documents are put in random order. All random choices are hashes, so a rerun
gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import assign_sequence
from .tables import WORD, join_small, new_work_dir, stored, unused_name

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
BUCKETS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Targets of all sources from ``source, source_size`` rows, one per source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size. A source gives at most ``max_copies`` times its size; the rest
    is shared again among the others by weight, until no source is above.
    """
    initial = [F.col("source").isNull(), F.substring("source", 1, 6)]
    ranked = assign_sequence(sizes, [F.col("source").asc_nulls_last()], initial, "place", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("long")
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_copies).alias("cap")),
                    new_work_dir(sizes, "targets"), "weights")

    total, share, full = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:  # each pass finds more sources that give all they can, or ends
        at_cap = F.col("cap") <= F.col("weight") * share
        given, weight_left, now_full = ranked.agg(F.sum(F.when(at_cap, F.col("cap"))), F.sum(F.when(~at_cap, F.col("weight"))), F.count_if(at_cap)).first()
        if now_full == full or not weight_left:
            return ranked.select("source", "source_size", F.when(at_cap, F.col("cap")).otherwise(F.col("weight") * share).cast("double").alias("target"))
        share, full = (total - (given or 0)) / weight_left, now_full


def split_quotas(quotas: DataFrame, shards: int, seed: int, folder: str) -> DataFrame:
    """Split ``source, n`` among ``shards`` (a power of two): rows ``source, shard, n`` without zeros.

    At each node of the tree every unit of quota draws a random number, and the lower
    half goes to the first half of the node's shards. Units are numbered in buckets,
    so no task holds a whole node.
    """
    drawn = quotas.agg(F.sum("n")).first()[0] or 0
    nodes = quotas.select("source", F.lit(0).alias("shard"), "n").where("n > 0")
    for depth in range(1, shards.bit_length()):
        units = nodes.select("source", "shard", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("unit"))
        units = units.withColumn("random", F.xxhash64(F.lit(seed), F.lit(depth), "shard", "source", "unit"))
        placed = assign_sequence(units, ["shard", "random", "source", "unit"], [F.col("shard"), F.shiftright("random", 58)], "place", start=0, small_buckets=True)
        middle = F.floor((F.col("shard") * 2 + 1) * F.lit(drawn) / 2 ** depth)
        half = (F.col("shard") * 2 + (F.col("place") >= middle).cast("int")).alias("shard")
        nodes = stored(placed.groupBy("source", half).agg(F.count(F.lit(1)).alias("n")), folder, f"quotas-{depth}")
    return nodes


def plan_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             shards: int = 16, seed: int = 7) -> DataFrame:
    """One row per block: ``block``, ``source_size``, ``target`` and the array ``shards``.

    The mix takes a block once for each entry of ``shards`` (a power of two in
    number), which names the shard that the copy goes to.
    """
    folder = new_work_dir(docs, "mixing")
    sized = docs.select(F.col(source_column).alias("source"), _size(text_column).alias("size"), F.col(id_column).alias("id"))
    blocks = stored(sized.select("source", "size", _level(F.col("size")).alias("level"), _bucket(F.col("id"), F.col("size"), seed).alias("bucket"))
                    .groupBy("source", "level", "bucket").agg(F.sum("size").alias("size")), folder, "blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size")))

    ordered = F.sort_array(F.collect_list(F.struct((-F.col("level")).alias("order"), F.xxhash64("bucket", F.lit(seed)).alias("random"), "bucket", "size")))
    lists = blocks.groupBy("source").agg(ordered.alias("blocks")).join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    drawn = F.expr(f"""
        aggregate(blocks, named_struct('due', 0D, 'copies', cast(array() as array<int>)),
            (a, b) -> transform(
                array(cast(coalesce(least({MAX_COPIES}, greatest(0, round(try_divide(a.due + try_divide(b.size * target, source_size), b.size)))), 0) as int)),
                n -> named_struct('due', a.due + coalesce(try_divide(b.size * target, source_size), 0D) - n * b.size, 'copies', concat(a.copies, array(n))))[0]
        ).copies""")
    copies = lists.select("source", "source_size", "target", F.explode(F.arrays_zip("blocks", drawn.alias("copies"))).alias("b")).select(
        "source", _block(F.col("source"), -F.col("b.blocks.order"), F.col("b.blocks.bucket")).alias("block"), "source_size", "target", F.col("b.copies").alias("copies"))
    copies = stored(copies, folder, "copies")

    quotas = split_quotas(copies.groupBy("source").agg(F.sum("copies").alias("n")), shards, seed, folder)
    places = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("shard", "n"))), lambda q: F.array_repeat(q["shard"], q["n"].cast("int"))))
    quotas = quotas.groupBy(F.col("source").alias("name")).agg(places.alias("shards"))
    tickets = copies.where("copies > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    permuted = F.sort_array(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "block", "copy").alias("random"), "block", "copy")))
    dealt = (tickets.groupBy("source").agg(permuted.alias("tickets")).join(quotas, F.col("source").eqNullSafe(F.col("name")))
             .select(F.explode(F.arrays_zip("tickets", "shards")).alias("t")).groupBy(F.col("t.tickets.block").alias("block"))
             .agg(F.sort_array(F.collect_list("t.shards")).alias("shards")))
    return stored(copies.join(dealt, "block", "left").select(
        "block", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards")), folder, "plan")


def mixed_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 7) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts words; null and wordless texts have none and are never taken.
    ``taken`` counts the words of all copies taken.
    """
    plan = plan_mix(docs, id_column, text_column, source_column, seed=seed)
    sized = docs.select(F.col(id_column).alias("doc_id"), _size(text_column).alias("size"), F.col(source_column).alias("source"))
    placed = sized.select("doc_id", "size", _block(F.col("source"), _level(F.col("size")), _bucket(F.col("doc_id"), F.col("size"), seed)).alias("block"))
    return join_small(placed, plan, "block", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def mix_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                  shards: int = 16, seed: int = 7, shard_column: str = "shard") -> DataFrame:
    """The mixed corpus: a row per copy taken, in random order within each shard.

    Columns are those of ``docs`` and ``shard_column``, which replaces a column of that
    name. Null and wordless texts add nothing to a mix and are left out. Shards follow
    each other in range partitions, so a shard may be larger than a task.
    """
    block, places, order = (unused_name(docs, name) for name in ("block", "places", "order"))
    plan = plan_mix(docs, id_column, text_column, source_column, shards, seed).select(F.col("block").alias(block), F.col("shards").alias(places))
    size = _size(text_column)
    placed = docs.withColumn(block, _block(F.col(source_column), _level(size), _bucket(F.col(id_column), size, seed)))
    columns = [F.col(c) for c in docs.columns if c != shard_column]
    taken = join_small(placed, plan, block, "inner").select(*columns, F.posexplode(places).alias(order, shard_column))
    return (taken.withColumn(order, F.xxhash64(F.lit(seed), F.col(id_column), F.col(order)))
            .repartitionByRange(F.col(shard_column), F.col(order)).sortWithinPartitions(shard_column, order).drop(order))


def _size(text_column: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")


def _level(size: Column) -> Column:
    """Size class: the number of binary digits of the size."""
    return F.when(size > 0, F.length(F.bin(size))).otherwise(0)


def _bucket(doc_id: Column, size: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, size), F.lit(BUCKETS)).cast("int")


def _block(source: Column, level: Column, bucket: Column) -> Column:
    return F.concat_ws("/", level.cast("string"), bucket.cast("string"), source.cast("string"))
