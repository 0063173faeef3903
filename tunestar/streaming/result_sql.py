"""DuckDB SQL stating the final result of each streaming job over the whole log."""

from ..plans import star
from ..schemas import EVENT_FIELDS

DEDUP_EVENTS_STREAM_SQL = "SELECT DISTINCT * FROM log_events"

HOURLY_PLAYS_STREAM_SQL = """
SELECT date_trunc('hour', epoch_ms(ts)) AS window_start,
       date_trunc('hour', epoch_ms(ts)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT DISTINCT src_file, line_no, ts, userId FROM log_events WHERE page = 'NextSong')
GROUP BY 1, 2
"""

DAILY_LISTENERS_STREAM_SQL = """
WITH ud AS (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day, userId FROM log_events
            WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(day) AS first_day FROM ud GROUP BY userId)
SELECT ud.day, count(*) AS listeners, count(*) FILTER (WHERE ud.day = f.first_day) AS new_listeners
FROM ud JOIN f ON ud.userId = f.userId GROUP BY ud.day
"""

TRENDING_SONGS_STREAM_SQL = """
WITH p AS (SELECT DISTINCT src_file, line_no, ts, song, artist FROM log_events WHERE page = 'NextSong'),
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, epoch_ms(p.ts)) - to_minutes(CAST(k.range * 15 AS BIGINT)) AS window_start,
             p.song, p.artist
      FROM p CROSS JOIN range(4) AS k),
c AS (SELECT window_start, song, artist, count(*) AS plays FROM w GROUP BY ALL)
SELECT window_start, CAST(rn AS INTEGER) AS rank, song, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY plays DESC, song NULLS FIRST, artist NULLS FIRST) AS rn FROM c)
WHERE rn <= 10
"""

SESSION_WINDOWS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT src_file, line_no, userId, ts, page FROM log_events WHERE userId <> ''),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                      OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) >= 1800000 THEN 1 ELSE 0 END AS s
      FROM r),
n AS (SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId, epoch_ms(min(ts)) AS window_start, epoch_ms(max(ts) + 1800000) AS window_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY userId, sid
"""

LEVEL_CHANGES_STREAM_SQL = """
WITH r AS (SELECT DISTINCT src_file, line_no, userId, ts, level, landed_at FROM log_events WHERE userId <> ''),
l AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY landed_at, src_file, line_no) AS prev FROM r)
SELECT userId, src_file, line_no, epoch_ms(ts) AS ts, prev AS from_level, level AS to_level
FROM l WHERE prev IS NOT NULL AND prev <> level
"""

SONGPLAYS_STREAM_ENRICH_SQL = f"""
WITH k AS ({star.KEYED_LOOKUP_SQL}),
p AS (SELECT DISTINCT src_file, line_no, ts, userId, level, sessionId, song, artist, length
      FROM log_events WHERE page = 'NextSong')
SELECT p.src_file, p.line_no, epoch_ms(p.ts) AS start_time, p.userId, p.level, k.song_id, k.artist_id,
       p.sessionId, CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM p LEFT JOIN k ON p.song = k.title AND p.artist = k.name AND p.length = k.duration
"""

INCREMENTAL_LOG_INGEST_SQL = star.SONGPLAYS_KEYED_SQL

_INTS = ["ts", "itemInSession", "sessionId", "status"]
_NUMS = ["length", "registration"]
_TEXT = [n for n, _ in EVENT_FIELDS if n not in _INTS + _NUMS + ["userId"]]


def _field(name: str) -> str:
    if name in _INTS:
        return f"CAST(v->>'{name}' AS BIGINT) AS {name}"
    if name in _NUMS:
        return f"CAST(v->>'{name}' AS DOUBLE) AS {name}"
    return f"v->>'{name}' AS {name}"


LOG_LINES_INGEST_SQL = f"""
WITH j AS (SELECT src_file, line_no,
                  CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS v
           FROM log_lines),
k AS (SELECT *, json_keys(v) AS ks FROM j WHERE v IS NOT NULL)
SELECT src_file, line_no, {', '.join(_field(n) for n, _ in EVENT_FIELDS)}
FROM k
WHERE list_has_all(ks, [{', '.join(repr(n) for n, _ in EVENT_FIELDS)}])
  AND {' AND '.join(f"json_type(v, '$.{n}') IN ('BIGINT', 'UBIGINT')" for n in _INTS)}
  AND {' AND '.join(f"json_type(v, '$.{n}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')" for n in _NUMS)}
  AND {' AND '.join(f"json_type(v, '$.{n}') IN ('VARCHAR', 'NULL')" for n in _TEXT)}
  AND json_type(v, '$.userId') = 'VARCHAR' AND regexp_full_match(v->>'userId', '[0-9]*')
"""
