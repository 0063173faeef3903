"""Clean, de-duplicate, decontaminate and mix a text corpus.

Each stage takes ``(spark, docs, tables_root)`` and returns documents; its
output is written as Parquet and read back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.boilerplate import drop_boilerplate_lines
from tunestar.llm.leaks import drop_leaking_documents
from tunestar.llm.mixing import mix_documents
from tunestar.llm.quality import keep_good_documents
from tunestar.llm.similar import keep_one_of_each_group
from tunestar.llm.tables import load_table, new_work_dir, stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Remove lines that are boilerplate of their source."""
    cleaned = drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each_group(docs, words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaking_documents(docs, load_table(spark, tables_root, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Take documents by source weights and deal them out over shuffled shards."""
    return mix_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the last stage's result is returned."""
    docs = load_table(spark, tables_root, "documents")
    folder = new_work_dir(docs, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_root), folder, f"{number}-{name.replace(' ', '-')}")
    return docs
