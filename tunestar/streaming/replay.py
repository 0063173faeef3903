"""Replay quarantined landing lines: undo drift that has one reading, keep the rest.

The validated ingest leaves, under its job folder, clean events in ``valid`` and
rejected lines in ``quarantine``, each by micro-batch.  A replay adds for every
batch of the quarantine the events it recovers to ``recovered`` and the lines
that stay to ``remaining``, and then records the batch in ``replayed``.  Clean
events are those of ``valid`` and ``recovered``.  A replay skips recorded batches
and overwrites unrecorded ones, so no event is lost or added twice, also after
a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casting import one_json_value
from ..schemas import EVENT_FIELDS
from ..session import join_path, prepare
from .files import read_partials
from .ingest import INTEGER_FIELDS, VALID_SCHEMA, typed_events, validate_lines

QUARANTINE_SCHEMA = T.StructType([T.StructField("src_file", T.StringType()), T.StructField("line_no", T.LongType()),
                                  T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
                                  T.StructField("batch_id", T.LongType())])
NAMES = [name for name, _ in EVENT_FIELDS]


def repaired_line(line: str | Column) -> Column:
    """The JSON object with event fields under their exact names and numbers of the right kind.

    A missing field is taken from the only key that equals its name when case is
    ignored.  Where an integer is required, a string of digits counts as that
    number; an integer ``userId`` counts as its text.  Any other value, and any
    line that is not exactly one JSON object, stays as it is.
    """
    line = F.col(line) if isinstance(line, str) else line
    fields = F.from_json(line, T.MapType(T.StringType(), T.VariantType()))
    keys = F.map_keys(fields)

    def exact_name(key: Column) -> Column:
        unique = F.size(F.filter(keys, lambda k: F.lower(k) == F.lower(key))) == 1
        return F.coalesce(*[F.when((F.lower(key) == name.lower()) & unique, F.lit(name)) for name in NAMES], key)

    def right_kind(name: Column, value: Column) -> Column:
        kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
        digits = (kind == "STRING") & text.rlike(r"^-?[0-9]+\z")
        number = F.when(name.isin(INTEGER_FIELDS) & digits, text.try_cast("long"))
        return (F.when(number.isNotNull(), F.parse_json(number.cast("string")))
                .when((name == "userId") & (kind == "BIGINT"), F.parse_json(F.concat(F.lit('"'), text, F.lit('"')))).otherwise(value))

    named = F.transform(F.map_entries(fields), lambda e: F.struct(exact_name(e["key"]).alias("key"), e["value"].alias("value")))
    mended = F.transform(named, lambda e: F.struct(e["key"], right_kind(e["key"], e["value"])))
    return F.when(one_json_value(line) & fields.isNotNull(), F.to_json(F.map_from_entries(mended))).otherwise(line)


def replay_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Recover events from the quarantine under the job folder ``work``; return all recovered events."""
    prepare(spark)
    done = read_partials(spark, join_path(work, "replayed"), T.StructType([T.StructField("batch_id", T.LongType())]))
    pending = read_partials(spark, join_path(work, "quarantine"), QUARANTINE_SCHEMA).join(done, "batch_id", "left_anti")
    checked = validate_lines(pending.select("batch_id", "src_file", "line_no", F.col("line").alias("raw"), repaired_line("line").alias("line"))).persist()
    for name, rows in (("recovered", typed_events(checked, "batch_id")),
                       ("remaining", checked.where("reason is not null").select("batch_id", "src_file", "line_no", F.col("raw").alias("line"), "reason"))):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(join_path(work, name)))
    checked.unpersist()
    pending.select("batch_id").distinct().write.mode("append").parquet(join_path(work, "replayed"))
    return read_partials(spark, join_path(work, "recovered"), VALID_SCHEMA).drop("batch_id")


def clean_events(spark: SparkSession, work: str) -> DataFrame:
    """All clean events of the job: valid as they landed, or recovered."""
    return read_partials(spark, join_path(work, "valid"), VALID_SCHEMA).unionByName(
        read_partials(spark, join_path(work, "recovered"), VALID_SCHEMA)).drop("batch_id")


def open_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Lines that no replay could recover yet, with their raw text and a reason."""
    done = read_partials(spark, join_path(work, "replayed"), T.StructType([T.StructField("batch_id", T.LongType())]))
    waiting = read_partials(spark, join_path(work, "quarantine"), QUARANTINE_SCHEMA).join(done, "batch_id", "left_anti")
    return waiting.unionByName(read_partials(spark, join_path(work, "remaining"), QUARANTINE_SCHEMA)).drop("batch_id")
