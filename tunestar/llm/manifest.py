"""Merkle manifest of a dataset: a digest of every row, source and the whole, with a proof per row.

The rows of a source are the leaves of its tree, in the order of their ids. To
place them without sorting, each source keeps a compressed bitmap of its ids
(only 64-bit words with a set bit are stored) and a directory of the bits before
each word. The rank of an id in the bitmap is its leaf's coordinate.

Nodes are put into slot arrays by coordinate. An array of 256 slots holds two
levels of runs of 16, so a tree shrinks by 256 with each pass. The roots of all
sources are the leaves of one last tree. On the way back down, each array hands
the siblings met on the way to the root to the nodes below it, until every leaf
has its proof. No task ever holds more than one array of a large source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import assign_sequence
from .tables import new_work_dir, stored

RUN = 16
SLOTS = RUN * RUN
BLOCK_BITS = 12
NO_ID = -(1 << 60)  # the word of rows without an id, before all others
PATH = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256."""
    return F.sha2(text, 256)


def row_digest(*values: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def bits_before(words: DataFrame, folder: str, level: int = 0) -> DataFrame:
    """The directory of ``words`` (``tree``, ``word``, ``n`` set bits): adds ``before``, the bits of smaller words.

    A tree of many words is summed in blocks of neighbouring words, and the
    blocks' sums are summed in the same way.
    """
    earlier = lambda *keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    largest = words.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    if largest <= 1 << BLOCK_BITS:
        return words.withColumn("before", earlier("tree"))
    blocks = words.withColumn("block", F.shiftright("word", BLOCK_BITS))
    sums = stored(blocks.groupBy("tree", F.col("block").alias("word")).agg(F.sum("n").alias("n")), folder, f"directory-{level}")
    outer = bits_before(sums, folder, level + 1).select("tree", F.col("word").alias("block"), F.col("before").alias("outer"))
    return (blocks.withColumn("inner", earlier("tree", "block")).join(outer, ["tree", "block"])
            .select(*words.columns, (F.col("inner") + F.col("outer")).alias("before")))


def leaf_coordinates(leaves: DataFrame, folder: str) -> DataFrame:
    """Add ``index``, the number of smaller ids in the same ``tree``; each ``id`` stands once in its tree, null first."""
    keyed = leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(NO_ID))).withColumn(
        "place", F.coalesce(F.expr("cast(id & 63 as int)"), F.lit(0)))
    bitmaps = keyed.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits")).withColumn("n", F.bit_count("bits").cast("long"))
    directory = stored(bits_before(stored(bitmaps, folder, "bitmaps"), folder), folder, "directory")
    below = F.bit_count(F.expr("shiftleft(shiftleft(bits, 63 - place), 1)"))
    return keyed.join(directory, ["tree", "word"]).select(*leaves.columns, (F.col("before") + below).alias("index"))


def climb(nodes: DataFrame, folder: str, name: str) -> list[DataFrame]:
    """Reduce each ``tree`` of nodes (``index``, ``node``, ``item``) to its root, 256 nodes at a time.

    Returns the slot arrays of every pass; ``top`` is the node that an array becomes.
    """
    passes: list[DataFrame] = []
    while not passes or not passes[-1].where("place > 0").isEmpty():
        slot = F.struct((F.col("index") % SLOTS).cast("int").alias("slot"), "node", "item")
        arrays = nodes.groupBy("tree", F.floor(F.col("index") / SLOTS).alias("place")).agg(F.array_sort(F.collect_list(slot)).alias("slots"))
        run = lambda r: digest(F.array_join(F.slice(F.transform("slots", lambda s: s["node"]), r * RUN + 1, F.lit(RUN)), ""))
        arrays = arrays.withColumn("runs", F.transform(F.sequence(F.lit(0), F.floor((F.size("slots") - 1) / RUN).cast("int")), run))
        # a whole tree in one array may need fewer than two levels
        levels = F.when((F.col("place") > 0) | (F.size("slots") > RUN), 2).when(F.size("slots") > 1, 1).otherwise(0)
        top = F.when(F.col("levels") == 2, digest(F.array_join("runs", ""))).when(F.col("levels") == 1, F.col("runs")[0]).otherwise(F.col("slots")[0]["node"])
        passes.append(stored(arrays.withColumn("levels", levels).withColumn("top", top), folder, f"{name}-{len(passes)}"))
        nodes = passes[-1].select("tree", F.col("place").alias("index"), F.col("top").alias("node"), F.lit(None).cast("string").alias("item"))
    return passes


def descend(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with its ``path``: the siblings left and right of it at each level, up to the last root.

    ``roots`` has ``tree``, the ``path`` above the tree's root, and ``root``, which is handed down.
    """
    above = roots.withColumn("place", F.lit(0).cast("long"))
    joined = lambda part: F.array_join(part, "")
    for arrays in reversed(passes):
        def siblings(k: Column) -> Column:
            run, nodes = F.floor(k / RUN).cast("int"), F.transform("slots", lambda s: s["node"])
            first = F.struct(joined(F.slice(nodes, run * RUN + 1, k % RUN)).alias("left"),
                             joined(F.slice(nodes, k + 2, F.lit(RUN - 1) - k % RUN)).alias("right"))
            second = F.struct(joined(F.slice("runs", F.lit(1), run)).alias("left"), joined(F.slice("runs", run + 2, F.lit(RUN))).alias("right"))
            return F.concat(F.slice(F.array(first, second), F.lit(1), F.col("levels")), F.col("path"))

        entry = F.transform("slots", lambda s: F.struct(s["slot"].alias("slot"), s["node"].alias("node"), s["item"].alias("item"), siblings(s["slot"]).alias("path")))
        found = arrays.join(above, ["tree", "place"]).select("tree", "root", "place", F.explode(entry).alias("e"))
        above = found.select("tree", "root", (F.col("place") * SLOTS + F.col("e.slot")).alias("place"), "e.node", "e.item", "e.path")
        if arrays is not passes[0]:
            above = above.select("tree", "root", "place", "path")
    return above


def merkle_manifest(rows: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                    leaf_column: str = "leaf", found_column: str | None = None) -> DataFrame:
    """Build the tree over row digests and check each row against its root.

    ``leaf_column`` holds the digests (see ``row_digest``) that the manifest
    records; ``found_column``, if given, those of the rows as they are found now
    (null where a row is unchanged). Returns per source and id: the id, ``leaf``,
    ``subroot`` of its source, ``root``, ``proof`` (digest of all siblings on the
    way to the root), ``folded_root`` (the root that the found digest leads to)
    and ``verified``, whether both roots are equal.

    The null source comes first, and a row without an id is the first leaf of its
    source. Rows that repeat an id of their source are one leaf, the smallest digest.
    """
    folder = new_work_dir(rows, "manifest")
    found = F.lit(None).cast("string") if found_column is None else F.col(found_column)
    leaves = (rows.select(F.coalesce(F.concat(F.lit("s"), source_column), F.lit("-")).alias("tree"), F.col(id_column).cast("long").alias("id"),
                          F.struct(F.col(leaf_column).alias("node"), found.alias("found")).alias("l"))
              .groupBy("tree", "id").agg(F.min("l").alias("l")).select("tree", "id", "l.node", "l.found"))
    placed = leaf_coordinates(stored(leaves, folder, "leaves"), folder)
    sources = climb(placed.select("tree", "index", "node", F.struct("id", "found").alias("item")), folder, "source")

    subroots = sources[-1].select("tree", F.col("top").alias("node")).repartitionByRange("tree").withColumn("part", F.spark_partition_id())
    numbered = assign_sequence(stored(subroots, folder, "subroots"), ["tree"], [F.col("part")], "index", 0)
    whole = climb(numbered.select(F.lit("").alias("tree"), "index", "node", F.col("tree").alias("item")), folder, "whole")

    top = whole[-1].select("tree", F.array().cast(PATH).alias("path"), F.col("top").alias("root"))
    roots = descend(whole, top).select(F.col("item").alias("tree"), "path", F.struct(F.col("node").alias("subroot"), "root").alias("root"))
    proven = descend(sources, stored(roots, folder, "roots"))
    folded = F.aggregate("path", F.coalesce("item.found", "node"), lambda node, step: digest(F.concat(step["left"], node, step["right"])))
    return proven.select(
        F.col("item.id").alias(id_column), F.col("node").alias("leaf"), "root.subroot", "root.root",
        digest(F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")).alias("proof"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
