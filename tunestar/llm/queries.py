"""The corpus operators applied to whole tables.

Each function takes a session and the folder of the tables ``documents``,
``pages``, ``benchmark``, ``labels`` and ``conversations``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, boilerplate, bpe, languages, leaks, manifest, mixing, private, quality, similar, toxicity, webpages
from .tables import load_table


def benchmark_leaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """Which documents contain a benchmark item, also with changed numbers, units or names?"""
    return leaks.find_leaks(load_table(spark, tables_root, "documents"), load_table(spark, tables_root, "benchmark"))


def site_line_cleanup(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document without the lines that are boilerplate of its source."""
    docs = load_table(spark, tables_root, "documents")
    return boilerplate.drop_boilerplate_lines(docs, count_column="n_dropped").select("doc_id", "source", "text", "n_dropped")


def weighted_mix(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words of each document does the mix by source weights take?"""
    return mixing.mixed_sizes(load_table(spark, tables_root, "documents"))


def document_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """Repetition counts, compression ratios and verdict of every document."""
    return quality.score_quality(load_table(spark, tables_root, "documents"))


def near_duplicate_components(spark: SparkSession, tables_root: str) -> DataFrame:
    """The component of documents that share at least 85% of their four-word shingles."""
    return similar.similar_documents(load_table(spark, tables_root, "documents"), words=4, percent=85)


def personal_data_spans(spark: SparkSession, tables_root: str) -> DataFrame:
    """Counts and places of personal data in every document, and of words that disclose it."""
    docs = private.personal_data(load_table(spark, tables_root, "documents").select("doc_id", "text"))
    kinds = list(private.PATTERNS)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return docs.select("doc_id", *map(count, kinds), F.sha2(private.span_text(base), 256).alias("base_sha256"),
                       private.span_text(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    """How likely is each document toxic?"""
    return toxicity.score_toxicity(load_table(spark, tables_root, "documents"), load_table(spark, tables_root, "labels"))


def document_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """The language of every document, by compression."""
    return languages.identify_languages(load_table(spark, tables_root, "documents"))


def page_main_text(spark: SparkSession, tables_root: str) -> DataFrame:
    """The main text of every web page."""
    found = webpages.extract_main_text(load_table(spark, tables_root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, tables_root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text that they decode to."""
    file = tokenizer_file("byte_bpe_50k.json", tokenizers)
    tokens = bpe.encode_texts(load_table(spark, tables_root, "documents").select("doc_id", "text"), file).drop("text")
    decoded = bpe.decode_ids(tokens, file)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, tables_root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common these overlaps are in the corpus."""
    aligned = alignment.align_texts(load_table(spark, tables_root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers),
                                    tokenizer_file("piece_bpe_32k.model", tokenizers))
    digests = aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    return alignment.link_agreement(digests).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def dataset_manifest(spark: SparkSession, tables_root: str) -> DataFrame:
    """Merkle proof of every document, checked against a corpus in which a fifth of the texts lost their capitals."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    capitals = string.ascii_uppercase
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = load_table(spark, tables_root, "documents").withColumn("leaf", manifest.row_digest(*columns, "text")).withColumn(
        "found", F.when(changed, manifest.row_digest(*columns, F.translate("text", capitals, capitals.lower()))))
    found = manifest.merkle_manifest(docs, found_column="found")
    return found.select("doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified")
