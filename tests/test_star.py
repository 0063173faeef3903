"""Star builders against their SQL statements, on the small and the odd table sets."""

from __future__ import annotations

import pytest

from tunestar.plans import star
from tests.oracle import assert_same, duck

CASES = [
    (star.stage_events, star.STAGE_EVENTS_SQL),
    (star.stage_songs, star.STAGE_SONGS_SQL),
    (star.songs_lake, star.SONGS_LAKE_SQL),
    (star.songs_warehouse, star.SONGS_WAREHOUSE_SQL),
    (star.songs_keyed, star.SONGS_KEYED_SQL),
    (star.artists_lake, star.ARTISTS_LAKE_SQL),
    (star.artists_warehouse, star.ARTISTS_WAREHOUSE_SQL),
    (star.artists_keyed, star.ARTISTS_KEYED_SQL),
    (star.users_lake, star.USERS_LAKE_SQL),
    (star.users_warehouse, star.USERS_WAREHOUSE_SQL),
    (star.users_keyed, star.USERS_KEYED_SQL),
    (star.time_lake, star.TIME_LAKE_SQL),
    (star.time_warehouse, star.TIME_WAREHOUSE_SQL),
    (star.time_keyed, star.TIME_KEYED_SQL),
    (star.songplays_lake, star.SONGPLAYS_LAKE_SQL),
    (star.songplays_keyed, star.SONGPLAYS_KEYED_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_builder_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_songplays_warehouse_ids(spark, request, which):
    root = request.getfixturevalue(which)
    df = star.songplays_warehouse(spark, root)
    got = assert_same(df.drop("songplay_id"), duck(root), star.SONGPLAYS_WAREHOUSE_ROWS_SQL)
    ids = sorted(df.select("songplay_id").toPandas()["songplay_id"])
    assert ids == list(range(len(got)))
