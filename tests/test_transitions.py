"""Transition graph: components and scores against brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest

from tunestar.plans import transitions
from tunestar.sources.tables import log_events
from tests.oracle import assert_same, duck

EDGES_SQL = """
WITH p AS (SELECT DISTINCT src_file, line_no, userId, sessionId, ts, itemInSession, landed_at, artist
           FROM log_events WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL),
o AS (SELECT artist, lag(artist) OVER (PARTITION BY userId, sessionId
                                       ORDER BY ts, itemInSession, landed_at, src_file, line_no) AS prev FROM p)
SELECT prev, artist, count(*) FROM o WHERE prev IS NOT NULL AND prev <> artist GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_components_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(transitions.artist_transition_components(spark, root), duck(root),
                transitions.ARTIST_TRANSITION_COMPONENTS_SQL)


def test_rank_matches_linear_solution(spark, small):
    con = duck(small)
    nodes = sorted(a for (a,) in con.execute(
        "SELECT DISTINCT artist FROM log_events WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL"
    ).fetchall())
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in con.execute(EDGES_SQL).fetchall():
        w[index[a], index[b]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r["artist"]: r["score"] for r in transitions.artist_transition_rank(spark, small).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[a] - exact[index[a]]) / exact[index[a]] for a in nodes) < 1e-4


def test_transitions_are_stored_once(spark, small):
    _, edges = transitions.artist_transitions(log_events(spark, small))
    assert edges.inputFiles() and not any("log_events" in f for f in edges.inputFiles())
