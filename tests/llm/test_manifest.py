"""The Merkle manifest against a plain construction of the same trees."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from tunestar.llm import manifest, queries


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][k : k + 16])) for k in range(0, len(levels[-1]), 16)])
    return levels


def path(levels, k):
    steps = []
    for nodes in levels[:-1]:
        run = k // 16 * 16
        steps.append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 16])))
        k //= 16
    return steps


def plain_manifest(rows):
    """``(source, id, leaf, found)`` rows to ``id: (leaf, subroot, root, proof, folded root, verified)``."""
    sources = {}
    for source, key, leaf, found in rows:
        sources.setdefault(source, []).append((key is not None, key or 0, leaf, found))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        sources[source].sort()
    trees = [levels_of([leaf for _, _, leaf, _ in sources[s]]) for s in order]
    whole = levels_of([t[-1][0] for t in trees])
    result = {}
    for number, source in enumerate(order):
        for k, (known, key, leaf, found) in enumerate(sources[source]):
            steps, node = path(trees[number], k) + path(whole, number), found or leaf
            for left, right in steps:
                node = digest(left + node + right)
            result[source, key if known else None] = (leaf, trees[number][-1][0], whole[-1][0], digest("".join(a + b for a, b in steps)), node, node == whole[-1][0])
    return result


def check(spark, rows):
    """Equal ids in different sources are told apart by their leaves."""
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, found string")
    got = sorted(tuple(r) for r in manifest.merkle_manifest(table, found_column="found").collect()) if all(r[1] is not None for r in rows) else \
        sorted((tuple(r) for r in manifest.merkle_manifest(table, found_column="found").collect()), key=str)
    want = [(key, *values) for (_, key), values in plain_manifest(rows).items()]
    assert got == sorted(want, key=None if all(r[1] is not None for r in rows) else str)


def row(source, key, changed=False):
    return source, key, digest(f"{source} {key}"), digest("changed") if changed else None


@pytest.mark.parametrize("block_bits", [12, 1])
def test_trees_of_all_sizes(spark, monkeypatch, block_bits):
    """One leaf, full and nearly full runs, several slot arrays, and ids of any size; small blocks give a deep directory."""
    monkeypatch.setattr(manifest, "BLOCK_BITS", block_bits)
    rows = [row(f"n{n}", k, k % 7 == 3) for n in (1, 2, 16, 17, 256, 257, 600) for k in range(n)]
    rows += [row(None, None), row("", 5), row("é", -1), row("é", None), row("é", 63), row("é", 64)]
    rows += [row("sparse", k) for k in (-(1 << 63), -(1 << 40), -65, -64, -1, 0, 1 << 20, 1 << 45, (1 << 63) - 1)]
    check(spark, rows)


def test_many_sources(spark):
    check(spark, [row(f"host{k}", k) for k in range(300)])


def test_single_row_and_empty_table(spark):
    check(spark, [row("a", 1)])
    assert manifest.merkle_manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0


def test_rows_that_repeat_an_id_are_one_leaf(spark):
    rows = [row("a", 1), row("a", 1), ("a", 2, "b" * 64, None), ("a", 2, "a" * 64, None), row("b", 1)]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, tree string")
    got = sorted(tuple(r) for r in manifest.merkle_manifest(table).collect())
    want = plain_manifest([row("a", 1), ("a", 2, "a" * 64, None), row("b", 1)])
    assert got == sorted((key, *values) for (_, key), values in want.items())


def test_manifest_of_documents(spark, odd):
    def leaf(r, text):
        values = [r["doc_id"], r["source"], r["lang"], r["n_chars"], text]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    rows = []
    for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect():
        found = None
        if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0:
            found = leaf(r, r["text"] and "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r["text"]))
        rows.append((r["source"], r["doc_id"], leaf(r, r["text"]), found))
    want = {(key, *values) for (_, key), values in plain_manifest(rows).items()}
    assert {tuple(r) for r in queries.dataset_manifest(spark, odd).collect()} == want
