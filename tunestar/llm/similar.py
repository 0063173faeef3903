"""Exact Jaccard join of documents on word shingles, reported as link components.

A document is the set of its distinct word shingles. Two documents link when
``100 * intersection >= percent * union``. The join never emits the pairs of a
group of copies:

1. Documents with equal sets are one node.
2. Each node is indexed under its segment signatures (see ``segments``);
   linked nodes share at least one key.
3. Every node of a group that shares a key is compared exactly with the
   group's first document only, which settles groups of copies in linear work.
4. Only groups whose nodes are then still in different components are joined
   with themselves. Parity sketches bound the difference of two sets from
   below, so the join emits just the pairs that may link across components,
   and these are compared exactly as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .segments import signatures
from .tables import join_small, new_work_dir, stored, text_batches
from .words import mix, shingle_set

SKETCH_BITS = 2048
SKETCH = [f"s{k}" for k in range(SKETCH_BITS // 64)]


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """Find each document's component of linked documents.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest id reachable by links, itself
    included. Texts of fewer than ``words`` words are one shingle. Null and
    wordless texts have no shingle and link with nothing, and rows without an id
    have a null component. Rows that repeat an id stand for one document.
    """
    folder = new_work_dir(docs, "similar")
    texts = text_batches(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")))
    members = stored(texts.mapInArrow(_describe(words), "id long, n long, node long"), folder, "members")
    nodes = stored(members.where("node is not null and id is not null").groupBy("node").agg(F.min("id").alias("first")),
                   folder, "nodes")
    repeated = (members.join(nodes, "node").groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("b"))
                .where("a < b or id > a").selectExpr("a as src", "b as dst").where("src < dst"))
    components = stored(_linked_components(texts.where("id is not null and text is not null"), nodes, repeated, words, percent, folder), folder, "components")
    named = stored(nodes.join(components, "first", "left")
                   .select("node", F.coalesce("component", "first").alias("component")), folder, "named")
    return members.join(named, "node", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           words: int = 5, percent: int = 80) -> DataFrame:
    """Drop every document but the first of each component; columns stay as they are.

    Documents without words or without an id are kept. Of rows that repeat a
    kept id, one stays.
    """
    folder = new_work_dir(docs, "keep-one")
    found = stored(similar_documents(docs, id_column, text_column, words, percent).where("doc_id is not null"), folder, "found")
    extra = stored(found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component"))
                   .where("component < doc_id or rows > 1"), folder, "extra")
    dropped = extra.where("component < doc_id").select(F.col("doc_id").alias(id_column))
    repeated = extra.where("component = doc_id").select(F.col("doc_id").alias(id_column))
    kept = join_small(docs, extra.select(F.col("doc_id").alias(id_column)), id_column, "left_anti")
    if repeated.isEmpty():
        return join_small(docs, dropped, id_column, "left_anti")
    once = join_small(docs, repeated, id_column, "left_semi").dropDuplicates([id_column])
    return kept.unionByName(once)


def _node(elements: np.ndarray) -> int | None:
    """A number for a set: equal sets have equal numbers."""
    if not len(elements):
        return None
    return int(mix(np.array([mix(elements).sum() + np.uint64(len(elements))]))[0].view(np.int64))


def _shingles(text: bytes | None, words: int) -> np.ndarray:
    return shingle_set(np.frombuffer(text or b"", np.uint8), words)


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_shingles(text, words) for text in _texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_node(s) for s in sets], pa.int64())],
                ["id", "n", "node"])
    return run


def _index(words: int, percent: int):
    """Segment signatures of each set, once per task for equal sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in _texts(batch.column(0)):
                elements = _shingles(text, words)
                node = _node(elements)
                if node is not None and node not in seen:
                    seen.add(node)
                    keys.append(signatures(elements, percent))
                    nodes.append(np.full(len(keys[-1]), node, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["key", "node"])
    return run


def _prepare(words: int):
    """Node, set size and parity sketch of each text.

    An element flips one of the sketch's bits. Shared elements cancel in the
    exclusive or of two sketches, so its set bits never outnumber the differing
    elements.
    """
    unused = np.uint64(64 - (SKETCH_BITS.bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_shingles(text, words) for text in _texts(batch.column(0))]
            flips = [np.bincount((mix(s + np.uint64(1)) >> unused).astype(np.int64), minlength=SKETCH_BITS) & 1 for s in sets]
            sketch = np.packbits(np.array(flips, np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in sets], pa.int64()), batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(len(SKETCH)))], ["node", "text", "n", *SKETCH])
    return run


def _compare(words: int, percent: int):
    """Keep the pairs whose sets link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, np.zeros(0, np.uint64)
        for batch in batches:
            near = []
            for name, text, other in zip(batch.column("b").to_pylist(), _texts(batch.column("text_a")), _texts(batch.column("text_b"))):
                if name != last:
                    last, last_set = name, _shingles(other, words)
                elements = _shingles(text, words)
                shared = len(np.intersect1d(elements, last_set, assume_unique=True))
                near.append(100 * shared >= percent * (len(elements) + len(last_set) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("first_a"), batch.column("first_b")], ["src", "dst"]).filter(pa.array(near, pa.bool_()))
    return run


def _verified(pairs: DataFrame, known: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``src, dst`` among candidate pairs of nodes ``a, b``, by their first documents."""
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(tasks).sortWithinPartitions("b")
    side = lambda x: known.select(F.col("node").alias(x), F.col("first").alias(f"first_{x}"), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_compare(words, percent), "src long, dst long")


def _components(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return connected_components(ends, edges).withColumnRenamed("node", "first")


def _linked_components(texts: DataFrame, nodes: DataFrame, repeated: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """``first, component`` of every first document that links with another."""
    by_key = Window.partitionBy("key")
    index = texts.select("text").mapInArrow(_index(words, percent), "key long, node long")
    shared = stored(index.withColumn("low", F.min("node").over(by_key)).withColumn("high", F.max("node").over(by_key))
                    .where("low < high").select("key", "node"), folder, "shared")
    groups = stored(shared.join(nodes, "node"), folder, "groups")
    ids = stored(groups.select(F.col("first").alias("id")).distinct(), folder, "ids")
    schema = "node long, text string, n long, " + ", ".join(f"{name} long" for name in SKETCH)
    known = stored(join_small(texts, ids, "id", "left_semi").select("text").mapInArrow(_prepare(words), schema)
                   .dropDuplicates(["node"]).join(nodes, "node"), folder, "known")

    pairs = (groups.withColumn("b", F.min_by("node", "first").over(by_key)).where("node <> b")
             .select(F.col("node").alias("a"), "b").distinct())
    links = stored(_verified(pairs, known, words, percent).unionByName(repeated), folder, "links")
    components = _components(links)

    placed = groups.join(components, "first", "left").select("key", "node", F.coalesce("component", "first").alias("component"))
    open_groups = (placed.withColumn("low", F.min("component").over(by_key)).withColumn("high", F.max("component").over(by_key))
                   .where("low < high").select("key", "node", "component").join(known.select("node", "n", *SKETCH), "node"))
    open_groups = stored(open_groups, folder, "open-groups")
    x, y = open_groups.alias("x"), open_groups.alias("y")
    differing = sum((F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in SKETCH), F.lit(0))
    both = F.col("x.n") + F.col("y.n")
    across = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
                     & (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
                     & (differing * (100 + percent) <= both * (100 - percent)))
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    more = stored(_verified(across, known, words, percent), folder, "more-links")
    return components if more.isEmpty() else _components(links.unionByName(more))
