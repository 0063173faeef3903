"""Reports against their SQL statements, plus error bounds for the approximate ones."""

from __future__ import annotations

import pytest

from tunestar.plans import reports
from tests.oracle import assert_same, duck

CASES = [
    (reports.top_songs, reports.TOP_SONGS_SQL),
    (reports.top_artists, reports.TOP_ARTISTS_SQL),
    (reports.plays_by_hour_level, reports.PLAYS_BY_HOUR_LEVEL_SQL),
    (reports.daily_activity, reports.DAILY_ACTIVITY_SQL),
    (reports.user_activity_summary, reports.USER_ACTIVITY_SUMMARY_SQL),
    (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    (reports.unmatched_plays, reports.UNMATCHED_PLAYS_SQL),
    (reports.user_level_history, reports.USER_LEVEL_HISTORY_SQL),
    (reports.artist_name_variants, reports.ARTIST_NAME_VARIANTS_SQL),
    (reports.duplicate_song_releases, reports.DUPLICATE_SONG_RELEASES_SQL),
    (reports.churned_users, reports.CHURNED_USERS_SQL),
    (reports.page_counts, reports.PAGE_COUNTS_SQL),
    (reports.late_arrivals_report, reports.LATE_ARRIVALS_REPORT_SQL),
    (reports.repeated_events_report, reports.REPEATED_EVENTS_REPORT_SQL),
    (reports.catalog_profile, reports.CATALOG_PROFILE_SQL),
    (reports.catalog_join_fanout, reports.CATALOG_JOIN_FANOUT_SQL),
    (reports.catalog_log_overlap, reports.CATALOG_LOG_OVERLAP_SQL),
    (reports.catalog_coverage_by_day, reports.CATALOG_COVERAGE_BY_DAY_SQL),
    (reports.upgrade_funnel, reports.UPGRADE_FUNNEL_SQL),
    (reports.weekly_retention_cohorts, reports.WEEKLY_RETENTION_COHORTS_SQL),
    (reports.log_lines_key_profile, reports.LOG_LINES_KEY_PROFILE_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


def test_page_counts_order(spark, small):
    rows = reports.page_counts(spark, small).collect()
    keys = [(-r["events"], r["page"]) for r in rows]
    assert keys == sorted(keys)


def test_approx_song_listeners_error(spark, odd):
    got = {(r["song"], r["artist"]): r["listeners"] for r in reports.approx_song_listeners(spark, odd).collect()}
    exact = duck(odd).execute(
        "SELECT song, artist, count(DISTINCT userId) FROM log_events "
        "WHERE page = 'NextSong' AND userId <> '' GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    errs = [abs(got[(s, a)] - n) / n for s, a, n in exact]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_daily_listeners_error(spark, odd):
    got = {r["day"]: r["listeners"] for r in reports.approx_daily_listeners(spark, odd).collect()}
    exact = duck(odd).execute(
        "SELECT CAST(epoch_ms(ts) AS DATE), count(DISTINCT userId) FROM log_events "
        "WHERE page = 'NextSong' AND userId <> '' GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact)


def test_approx_quantiles_rank_error(spark, odd):
    import math
    con = duck(odd)
    for r in reports.approx_play_length_quantiles(spark, odd).collect():
        lengths = [x for (x,) in con.execute(
            "SELECT length FROM (SELECT DISTINCT src_file, line_no, level, length FROM log_events "
            "WHERE page = 'NextSong' AND length IS NOT NULL) WHERE level = ? ORDER BY length", [r["level"]]).fetchall()]
        n = len(lengths)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            exact = lengths[target - 1]
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks and (min(abs(k - target) for k in ranks) <= 0.01 * n or abs(v - exact) <= 0.02 * exact)


def test_approx_heavy_songs(spark, odd):
    got = {(r["song"], r["artist"]): r["plays"] for r in reports.approx_heavy_songs(spark, odd).collect()}
    con = duck(odd)
    (n,) = con.execute("SELECT count(*) FROM (SELECT DISTINCT src_file, line_no FROM log_events "
                       "WHERE page = 'NextSong')").fetchone()
    exact = con.execute("SELECT song, artist, count(*) FROM (SELECT DISTINCT src_file, line_no, song, artist "
                        "FROM log_events WHERE page = 'NextSong') GROUP BY ALL").fetchall()
    for s, a, c in exact:
        if c >= 0.001 * n:
            assert abs(got[(s, a)] - c) <= 0.0001 * n
        if c < 0.0005 * n:
            assert (s, a) not in got
