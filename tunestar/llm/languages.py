"""Identify languages by compression.

Text compresses best with a dictionary of its own language. Each language gets a
zstandard raw-content dictionary of sample text; a document is cut into fixed
chunks that are compressed with every dictionary, and the language with the
smallest total wins. Chunks keep a long text from becoming its own dictionary.
Only lower-case letters are compared, so that capitals and symbols do not count.
Where the two best languages are close, a slower and more thorough search decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import held_out, join_small, new_work_dir, stored, text_batches

DICTIONARY_BYTES = 64 * 1024
SAMPLE_DOCUMENTS = 400
PLACES = 1 << 31
CHUNK_BYTES = 8192
CLOSE_MARGIN = 0.03
UNDETERMINED = "und"


def language_dictionaries(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary per language, the most common first, from at most ``documents`` labelled texts each, held-out ones never.

    The texts share the ``size`` bytes of a dictionary equally; a hash of the id picks them.
    Rows are first thinned to about twice the number wanted of each language, so
    that ranking them costs the same for a corpus of any size.
    """
    folder = new_work_dir(docs, "languages")
    labelled = docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)).alias("place"))
    counts = stored(labelled.groupBy("lang").agg(F.count("*").alias("n")), folder, "counts")
    narrowed = join_small(labelled, counts, "lang", "inner").where(F.col("place") * F.col("n") < 2.0 * documents * PLACES).select("doc_id", "lang", "place").distinct()
    chosen = stored(narrowed.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id")))
                    .where(F.col("rank") <= documents).select("doc_id", "lang"), folder, "sample")
    share = max(64, size // documents)
    rows = join_small(docs.where("text is not null").select("doc_id", "lang", "text"), chosen, ["doc_id", "lang"], "inner")
    samples: dict[str, list[bytes]] = {row.lang: [] for row in counts.orderBy(F.desc("n"), "lang").toLocalIterator()}
    for row in rows.select("lang", "doc_id", F.substring(_letters(F.col("text")), 1, 8 * share).alias("text")).orderBy("lang", "doc_id").toLocalIterator():
        samples[row.lang].append(row.text.encode())
    return {lang: b" ".join(text[: max(share, size // len(texts))] for text in texts)[-size:] for lang, texts in samples.items() if texts}


def _letters(text: Column) -> Column:
    """Lower-case words of letters only, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def identify_languages(docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
    """Predict every whole text's language: ``doc_id, held_out, lang_pred, score, reliable``.

    ``score`` rises from one half with the margin between the two best languages,
    and ``reliable`` is false where the margin is under ``min_margin`` of the
    compressed size. Null texts and texts without a letter are ``und``, with score 0.
    """
    dictionaries = language_dictionaries(docs)
    rows = text_batches(docs.select("doc_id", held_out().alias("held_out"), _letters(F.col("text")).alias("text")))
    return rows.mapInArrow(_identify(dictionaries, min_margin), "doc_id long, held_out boolean, lang_pred string, score double, reliable boolean")


def _identify(dictionaries: dict[str, bytes], min_margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [_packers(dictionaries, zstandard.STRATEGY_GREEDY), _packers(dictionaries, zstandard.STRATEGY_BTLAZY2)]
        for batch in batches:
            found = [classify(text, searches, min_margin) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())],
                ["doc_id", "held_out", "lang_pred", "score", "reliable"])
    return run


def _packers(dictionaries: dict[str, bytes], strategy: int) -> dict[str, zstandard.ZstdCompressor]:
    packers = {}
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=3, strategy=strategy, write_checksum=0, write_content_size=0, write_dict_id=0)
    for lang, data in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        packers[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
    return packers


def classify(text: str | None, searches: list[dict[str, zstandard.ZstdCompressor]], min_margin: float) -> tuple[str, float, bool]:
    """Language, score and reliability of one text of letters; ties go to the more common language."""
    if not text or not searches[0]:
        return UNDETERMINED, 0.0, False
    data = text.encode()
    chunks = [data[k : k + CHUNK_BYTES] for k in range(0, len(data), CHUNK_BYTES)]
    for packers in searches:
        sizes = sorted((sum(len(packer.compress(chunk)) for chunk in chunks), place, lang) for place, (lang, packer) in enumerate(packers.items()))
        margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
        if margin >= CLOSE_MARGIN:
            break
    return sizes[0][2], 1 / (1 + exp(-40 * margin)), margin >= min_margin
