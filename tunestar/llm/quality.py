"""Document quality from repetition counts and compression bands.

Repetitive text compresses far better than prose, and random text hardly at
all. How well prose compresses depends on its length, so each length band has
its own limits on the zstandard ratio (text bytes per compressed byte). Fixed
chunks are measured as well, the last one up to the end of the text, which finds
repetitive or random stretches that the rest of a long document hides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from .tables import text_batches
from .words import IS_SPACE, word_hashes, windows

#: From so many bytes on: lowest ratio of acceptable text, the same for text outside ASCII, and highest ratio.
#: The lowest ratios lie between those of prose and those of base64 lines and random words. Scripts of many
#: characters, as Chinese, compress no better than random ASCII, so they have limits of their own.
DOCUMENT_LIMITS = [(0, 0.0, 0.0, 3.0), (256, 1.19, 1.0, 3.0), (384, 1.25, 1.0, 3.0), (512, 1.32, 1.05, 3.0), (1024, 1.45, 1.2, 3.5),
                   (2048, 1.6, 1.2, 3.5), (4096, 1.8, 1.25, 4.0), (16384, 1.8, 1.3, 4.5)]
#: Share of bytes outside ASCII from which on the second limit holds.
OTHER_SCRIPT = 0.1
CHUNK_BYTES = 4096
CHUNK_LIMITS = (1.8, 1.2, 5.0)
MAX_BAD_CHUNKS = 0.2

SYMBOLS = list(b"#*$%&|<>")
COUNTS_CHARACTERS = (np.arange(256) & 0xC0 != 0x80) & ~IS_SPACE

QUALITY_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "compression_ratio double, bad_chunks double, base_failed boolean, kept boolean")


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every whole text: ``doc_id`` and the columns of ``QUALITY_FIELDS``.

    A document fails the base rules with fewer than 10 words, or with more than
    20% of its words in five-word windows that occur twice. It is kept if it
    passes those and its compression ratios lie within the limits. Null and
    empty texts have no words and fail.
    """
    ids = docs.schema[id_column].dataType.simpleString()
    texts = text_batches(docs.selectExpr(f"`{id_column}` as doc_id", f"`{text_column}` as text"))
    return texts.mapInArrow(_score, f"doc_id {ids}, {QUALITY_FIELDS}")


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([measure(text)[-1] for text in texts], pa.bool_()))

    place = docs.columns.index(text_column)
    return text_batches(docs).mapInArrow(run, docs.schema)


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", *(field.split()[0] for field in QUALITY_FIELDS.split(", "))]
    for batch in batches:
        rows = [measure(text) for text in batch.column(1).cast(pa.binary()).to_pylist()]
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)


def measure(text: bytes | None) -> tuple:
    """The values of ``QUALITY_FIELDS`` for one UTF-8 text."""
    text = text or b""
    data = np.frombuffer(text, np.uint8)
    words = word_hashes(data)
    n_words = len(words)
    counts = np.bincount(data, minlength=256)
    repeated = _repeated_words(words)
    ratio, bad_chunks, in_band = compression(text)
    failed = n_words < 10 or 100 * repeated > 20 * n_words
    return (n_words, int(counts[COUNTS_CHARACTERS].sum()), int(counts[SYMBOLS].sum()), _repeated_lines(text), repeated,
            ratio, bad_chunks, failed, not failed and in_band)


def _repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur at least twice in the text."""
    if len(words) <= size:
        return 0
    keys = windows(words, size)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(keys, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def compression(text: bytes) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside the limits, and whether both are acceptable."""
    if not text:
        return 0.0, 0.0, True
    pack = zstandard.ZstdCompressor(level=3)

    def measured(part: bytes, low: float, low_other: float, high: float) -> tuple[float, bool]:
        ratio = len(part) / len(pack.compress(part))
        other = np.count_nonzero(np.frombuffer(part, np.int8) < 0) >= OTHER_SCRIPT * len(part)
        return ratio, (low_other if other else low) <= ratio <= high

    ratio, in_band = measured(text, *next(limits for start, *limits in reversed(DOCUMENT_LIMITS) if len(text) >= start))
    ends = list(range(CHUNK_BYTES, len(text) + 1, CHUNK_BYTES))
    if ends and ends[-1] < len(text):
        ends.append(len(text))
    bad = sum(not measured(text[end - CHUNK_BYTES : end], *CHUNK_LIMITS)[1] for end in ends) / max(1, len(ends))
    return ratio, bad, in_band and bad <= MAX_BAD_CHUNKS
