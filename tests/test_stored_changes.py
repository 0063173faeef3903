"""Changes to stored data: erased users, refreshed lakes, named tables, raw files and replayed lines."""

from __future__ import annotations

import json
import os

import pytest

from tunestar.plans import named
from tunestar.schemas import EVENT_FIELDS, SONG_FIELDS
from tunestar.sources.tables import log_events, song_records
from tests.oracle import assert_same, duck


def files_of(lake):
    found = {}
    for folder, _, names in os.walk(lake):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


@pytest.mark.parametrize("which", ["small", "odd"])
def test_named_star_report(spark, request, which):
    root = request.getfixturevalue(which)
    for _ in range(2):  # a rerun drops and recreates the tables
        assert_same(named.named_star_report(spark, root, "star_report_test"), duck(root), named.NAMED_STAR_REPORT_SQL)
    types = dict(spark.table("star_report_test.songplays").dtypes)
    assert types["user_id"] == "int" and types["start_time"] == "timestamp"


def raw_files(root, base):
    """The tables as the files that they came from, written without Spark."""
    con = duck(root)
    for table, fields in (("song_records", SONG_FIELDS), ("log_events", EVENT_FIELDS)):
        names = [n for n, _ in fields]
        rows = con.execute(f"SELECT DISTINCT src_file, line_no, {', '.join(names)} FROM {table} ORDER BY src_file, line_no").fetchall()
        for file, _, *values in rows:
            path = os.path.join(base, file)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "a", encoding="utf-8") as out:
                out.write(json.dumps(dict(zip(names, values)), ensure_ascii=False) + "\n")
    return base
