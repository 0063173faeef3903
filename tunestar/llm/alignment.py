"""Alignment of the tokens of two tokenizers over the same bytes.

Each tokenizer cuts a text at its token ends. Merging the two sorted lists of
ends gives every overlap of a token of A with a token of B (a link), and the
places where both have an end cut the tokens into groups.

The merge is divided like a merge path: binary searches along evenly spaced
diagonals find where each piece of equal work begins in both lists. The pieces
are then merged side by side, one step of all pieces at a time, and each one
emits its links. A piece knows the last end before it, so a group or an end
that lies across two pieces is stitched together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import byte_pairs
from .chunks import ChunkTable, slices
from .tables import new_work_dir, stored

PIECE_WORK = 64
FREQUENT_PAIRS = 1 << 19
SPACES_CUT = re.compile(r" *[^ ]+| +")
_FAR = np.iinfo(np.int64).max


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` merged values come from ``a``, for each ``d`` of ``diagonals``.

    Both lists are sorted; of equal values, that of ``a`` comes first.
    """
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        earlier = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)]
        low, high = np.where((low < high) & earlier, middle + 1, low), np.where((low < high) & ~earlier, middle, high)
    return low


def links(a_ends: np.ndarray, b_ends: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token numbers of A and of B of every link in text order, and whether the link ends a group.

    Ends are byte offsets, ascending, and both lists have the same last end.
    """
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    diagonals = np.arange(0, len(a_ends) + len(b_ends), work)
    i = merge_path(a_ends, b_ends, diagonals)
    j = diagonals - i
    before = np.maximum(np.where(i > 0, a_ends[i - 1], 0), np.where(j > 0, b_ends[j - 1], 0))
    a, b = np.append(a_ends, _FAR), np.append(b_ends, _FAR)
    left, right = np.empty((work, len(i)), np.int64), np.empty((work, len(i)), np.int64)
    fresh, closing = np.empty((work, len(i)), bool), np.empty((work, len(i)), bool)
    for step in range(work):
        next_a, next_b = a[i], b[j]
        end = np.minimum(next_a, next_b)
        left[step], right[step] = i, j
        fresh[step], closing[step] = (end > before) & (end < _FAR), next_a == next_b
        from_a, rest = next_a <= next_b, end < _FAR
        i, j, before = i + (from_a & rest), j + (~from_a & rest), end
    kept = fresh.T
    return left.T[kept], right.T[kept], closing.T[kept]


class Pieces:
    """A sentencepiece model without text normalisation, whose pieces hold spaces at their start only.

    Texts are given with the space that the model itself puts before them.
    """

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self._model.get_piece_size()
        self.sizes = np.array([1 if self._model.is_byte(k) else len(self._model.id_to_piece(k).replace("▁", " ").encode())
                               for k in range(self.size)], np.int64)
        self._space = self._model.piece_to_id("▁")
        self.encode = ChunkTable(self._encode_chunks, SPACES_CUT)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._model.encode([chunk[1:] for chunk in chunks], num_threads=1)
        found = [[self._space] if chunk == " " else ids for chunk, ids in zip(chunks, found)]
        return np.array([k for ids in found for k in ids], np.int32), np.array([len(ids) for ids in found], np.int64)


@cache
def pieces(path: str) -> Pieces:
    """The model of a file, read once per process."""
    return Pieces(path)


@cache
def _labels(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to ``size - 1``, padded to the same width plus one byte, and their number."""
    text = np.arange(size).astype(f"S{len(str(size)) + 1}")
    return text.view(np.uint8).reshape(size, -1), np.char.str_len(text).astype(np.int64)


def groups_text(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
                last_groups: np.ndarray, size: int) -> tuple[bytes, np.ndarray]:
    """The groups of many texts, written ``a1,a2|b1;a3|b2,b3``, and where the part of each text ends.

    ``last_groups`` holds the last group of each text; all ids are below ``size``.
    """
    in_a, in_b = np.cumsum(np.bincount(group_a)), np.cumsum(np.bincount(group_b))
    b_before, last_b = np.concatenate([[0], in_b[:-1]]), in_a + in_b - 1
    tokens, mark = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    tokens[np.arange(len(ids_a)) + b_before[group_a]] = ids_a
    tokens[np.arange(len(ids_b)) + in_a[group_b]] = ids_b
    mark[b_before + in_a - 1] = ord("|")
    mark[last_b] = ord(";")
    labels, digits = _labels(size)
    shown, length = labels[tokens], digits[tokens]
    shown[np.arange(len(tokens)), length] = mark
    length = length + 1
    length[last_b[last_groups]] -= 1
    return shown[np.arange(shown.shape[1]) < length[:, None]].tobytes(), np.cumsum(length)[last_b[last_groups]]


def _ragged(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


def align(texts: list[str], file_a: str, file_b: str) -> list[pa.Array]:
    """Token counts, groups and linked id pairs of each text; see ``align_texts``."""
    model_a, model_b, rows = byte_pairs(file_a), pieces(file_b), len(texts)
    spaced = [" " + text for text in texts]
    (ids_a, n_a), (ids_b, n_b) = model_a.encode(spaced, special=False), model_b.encode(spaced)
    owner_a, owner_b = np.repeat(np.arange(rows), n_a), np.repeat(np.arange(rows), n_b)
    bytes_a = np.bincount(owner_a, weights=model_a.sizes[ids_a], minlength=rows)
    used = (bytes_a == np.bincount(owner_b, weights=model_b.sizes[ids_b], minlength=rows)) & np.array([text != "" for text in texts], bool)
    ids_a, owner_a, ids_b, owner_b = ids_a[used[owner_a]], owner_a[used[owner_a]], ids_b[used[owner_b]], owner_b[used[owner_b]]

    left, right, closing = links(np.cumsum(model_a.sizes[ids_a]), np.cumsum(model_b.sizes[ids_b]))
    group = np.cumsum(closing) - closing
    group_a, group_b = np.empty(len(ids_a), np.int64), np.empty(len(ids_b), np.int64)
    group_a[left], group_b[right] = group, group
    owner = owner_a[left]
    n_groups = np.bincount(owner[closing], minlength=rows)
    written, ends = [""] * rows, [0]
    if used.any():
        data, ends = groups_text(ids_a, ids_b, group_a, group_b, np.cumsum(n_groups)[used] - 1, max(model_a.size, model_b.size))
        for row, start, end in zip(np.flatnonzero(used), [0, *ends[:-1]], ends):
            written[row] = data[start:end].decode()

    every = model_a.size * model_b.size
    pairs, times = np.unique(owner * every + ids_a[left].astype(np.int64) * model_b.size + ids_b[right], return_counts=True)
    distinct = np.bincount(pairs // every, minlength=rows)
    counts = [np.where(used, n_a, 0), np.where(used, n_b, 0), n_groups, np.bincount(owner, minlength=rows)]
    return [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(written, pa.string()),
            *(_ragged(v, distinct) for v in (pairs % every // model_b.size, pairs % model_b.size, times))]


def align_texts(docs: DataFrame, file_a: str, file_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of each whole text, with a space put before it, under two tokenizers.

    ``file_a`` is a byte-level BPE of the ``tokenizers`` library, ``file_b`` a
    sentencepiece model; special tokens inside texts are plain text. Returns per
    row of ``docs`` its id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    the ``groups`` as text, and the distinct linked pairs of ids (``pair_a``,
    ``pair_b``) with the number of their links (``pair_links``). A null or empty
    text, or one whose bytes a tokenizer changes, has no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for part in slices(texts):
                ids = batch.column(0).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([ids, *align(texts[part], file_a, file_b)], names=names)

    rows = docs.select(F.col(id_column), F.col(text_column))
    schema = (f"`{id_column}` {rows.schema[0].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "groups string, pair_a array<int>, pair_b array<int>, pair_links array<int>")
    names = [id_column, "n_a", "n_b", "n_groups", "n_links", "groups", "pair_a", "pair_b", "pair_links"]
    return rows.mapInArrow(run, schema)


def link_agreement(aligned: DataFrame) -> DataFrame:
    """How common the links of each text are in the whole corpus.

    Takes the result of ``align_texts`` and replaces its pairs by ``n_best``, the
    links whose pair is the most frequent one of its B id (ties included), and
    ``count_sum``, the sum over all links of their pair's links in the corpus.

    Pairs that hold a fair share of all links are few, whatever the corpus, and
    are broadcast. Only links of rarer pairs are shuffled, so no key is hot.
    """
    folder = new_work_dir(aligned, "link-agreement")
    texts = stored(aligned.withColumn("row", F.monotonically_increasing_id()), folder, "texts")
    found = (texts.select("row", F.explode(F.arrays_zip("pair_a", "pair_b", "pair_links")).alias("p"))
             .select("row", (F.col("p.pair_a").cast("long") * (1 << 32) + F.col("p.pair_b")).alias("pair"), F.col("p.pair_links").alias("n")))
    counts = stored(found.groupBy("pair").agg(F.sum("n").alias("total")), folder, "counts").withColumn("b", F.col("pair") % (1 << 32))
    highest = counts.groupBy("b").agg(F.max("total").alias("highest"))
    counts = stored(counts.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best")), folder, "ranked")

    every = texts.agg(F.sum("n_links")).first()[0] or 0
    often = F.col("total") * FREQUENT_PAIRS >= every  # holds for FREQUENT_PAIRS pairs at most
    frequent, rare = F.broadcast(counts.where(often)), counts.where(~often)
    scored = found.join(frequent, "pair")
    if not rare.isEmpty():
        scored = scored.unionByName(found.join(frequent, "pair", "left_anti").join(rare, "pair").select(*scored.columns))
    sums = scored.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    kept = [name for name in aligned.columns if name not in ("pair_a", "pair_b", "pair_links")]
    return texts.join(sums, "row", "left").select(*kept, zero("n_best"), zero("count_sum"))
