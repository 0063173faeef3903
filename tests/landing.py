"""Replay a table as landing files: one file per delivery, stamped with its landing time."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land(df: DataFrame, dest: str, fmt: str = "json") -> str:
    out = df.withColumn("_delivery", F.col("src_file")).repartition("_delivery").sortWithinPartitions(
        "_delivery", "line_no")
    out.write.mode("overwrite").partitionBy("_delivery").format(fmt).save(dest)
    landed = {r[0]: r[1] for r in df.groupBy("src_file").agg(F.min("landed_at")).collect()}
    for entry in os.listdir(dest):
        if entry.startswith("_delivery="):
            stamp = landed[unquote(entry[len("_delivery="):])].timestamp()
            folder = os.path.join(dest, entry)
            for f in os.listdir(folder):
                os.utime(os.path.join(folder, f), (stamp, stamp))
    return dest
