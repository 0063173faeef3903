"""Reports over the event log and the catalog.

Every report that counts plays or events counts each delivery once: a
delivery is identified by ``(src_file, line_no)`` and its copies are
identical rows.  De-duplication projects the needed columns first, so the
shuffle carries only those.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casting import one_json_value
from ..functions.timeparts import epoch_ms_to_timestamp, event_date, file_date, iso_week_start
from ..operators.ordering import previous_in_order
from ..operators.relational import DELIVERY_KEY, deliveries_once, filter_plays, known_user
from ..sources.tables import log_events, log_lines, song_records
from . import star


def _listeners(user_col: str = "userId"):
    return F.count_distinct(F.when(known_user(user_col), F.col(user_col)))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows in ``order`` with a 1-based ``rank``; only k rows are ranked."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most played (song, artist) pairs as logged, with listeners."""
    plays = deliveries_once(filter_plays(log_events(spark, root)).select(*DELIVERY_KEY, "song", "artist", "userId"))
    per_song = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"))
    ranked = _ranked(per_song, [F.desc("plays"), F.asc("song"), F.asc("artist")], k)
    return ranked.select("rank", "song", "artist", "plays", "listeners")


def top_artists(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k artists with most distinct listeners, with play counts."""
    plays = deliveries_once(filter_plays(log_events(spark, root)).select(*DELIVERY_KEY, "artist", "userId"))
    per_artist = plays.groupBy("artist").agg(_listeners().alias("listeners"), F.count(F.lit(1)).alias("plays"))
    ranked = _ranked(per_artist, [F.desc("listeners"), F.desc("plays"), F.asc("artist")], k)
    return ranked.select("rank", "artist", "listeners", "plays")


def plays_by_hour_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per UTC hour of day and subscription level."""
    plays = deliveries_once(filter_plays(log_events(spark, root)).select(*DELIVERY_KEY, "ts", "level", "userId"))
    return (plays.groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active users, paying users, plays and events per UTC day."""
    rows = deliveries_once(log_events(spark, root).select(*DELIVERY_KEY, "ts", "userId", "level", "page"))
    known = known_user()
    return rows.groupBy(event_date("ts").alias("day")).agg(
        F.count_distinct(F.when(known, F.col("userId"))).alias("active_users"),
        F.count_distinct(F.when(known & (F.col("level") == "paid"), F.col("userId"))).alias("paid_users"),
        F.count_if(F.col("page") == "NextSong").cast("long").alias("plays"),
        F.count(F.lit(1)).alias("events"),
    )


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: events, plays, sessions, distinct songs and artists, first and last activity."""
    rows = deliveries_once(log_events(spark, root).where(known_user()).select(
        *DELIVERY_KEY, "userId", "page", "sessionId", "song", "artist", "ts"))
    play = F.col("page") == "NextSong"
    return rows.groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).cast("long").alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(F.when(play, F.struct("song", "artist"))).alias("songs"),
        F.count_distinct(F.when(play, F.col("artist"))).alias("artists"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_ts"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_ts"),
    )


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per logged sessionId: users, events, plays, start and end, duration, logged-out events."""
    rows = deliveries_once(log_events(spark, root).select(*DELIVERY_KEY, "sessionId", "userId", "page", "ts", "auth"))
    agg = rows.groupBy("sessionId").agg(
        _listeners().alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").cast("long").alias("plays"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.count_if(F.col("auth") == "Logged Out").cast("long").alias("logged_out_events"),
    )
    return agg.select("sessionId", "users", "events", "plays",
                      epoch_ms_to_timestamp("_first").alias("start_ts"),
                      epoch_ms_to_timestamp("_last").alias("end_ts"),
                      ((F.col("_last") - F.col("_first")) / 1000.0).alias("seconds"),
                      "logged_out_events")


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Logged songs matching no catalog record exactly, by play count.

    Plays are first reduced to one row per (song, artist, length), so the
    catalog join sees each distinct key once however popular it is.
    """
    per_key = filter_plays(log_events(spark, root)).groupBy("song", "artist", "length").agg(
        F.count(F.lit(1)).alias("n"))
    songs = song_records(spark, root)
    exact = songs.select("title", "artist_name", "duration").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()).distinct()
    cond = ((per_key["song"] == exact["title"]) & (per_key["artist"] == exact["artist_name"])
            & (per_key["length"] == exact["duration"]))
    missed = per_key.join(exact, cond, "left_anti").groupBy("song", "artist").agg(F.sum("n").alias("plays"))
    named = songs.select("title", "artist_name").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull()).distinct()
    m, t = missed.alias("m"), named.alias("t")
    joined = m.join(t, (F.col("m.song") == F.col("t.title")) & (F.col("m.artist") == F.col("t.artist_name")), "left")
    return joined.select("m.song", "m.artist", F.col("m.plays").cast("long").alias("plays"),
                         F.col("t.title").isNotNull().alias("title_artist_match"))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's subscription level as validity intervals in event-time order.

    The previous row of a user is found per (user, day), with the last row of
    the previous active day carried over, so a very active user is spread
    over many tasks.
    """
    rows = log_events(spark, root).where(known_user()).select(
        "userId", "level", "ts", "landed_at", "src_file", "line_no")
    order = ["ts", "landed_at", "src_file", "line_no"]
    marked = previous_in_order(rows, ["userId"], order, event_date("ts"), ["level"])
    starts = marked.where(~F.col("has_prev") | ~F.col("prev_level").eqNullSafe(F.col("level")))
    w = Window.partitionBy("userId").orderBy(*order)
    nxt = F.lead(epoch_ms_to_timestamp("ts")).over(w)
    return starts.select("userId", "level", epoch_ms_to_timestamp("ts").alias("valid_from"),
                         nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Catalog artist ids recorded under two or more name spellings."""
    songs = song_records(spark, root).where(F.col("artist_id").isNotNull())
    per_name = songs.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    per_artist = per_name.groupBy("artist_id").agg(
        F.sort_array(F.collect_list("artist_name")).alias("names"), F.sum("n").cast("long").alias("records"))
    return per_artist.where(F.size("names") >= 2)


def duplicate_song_releases(spark: SparkSession, root: str) -> DataFrame:
    """(title, artist name, duration) groups published under two or more song ids."""
    songs = song_records(spark, root).where(F.col("song_id").isNotNull() & F.col("duration").isNotNull())
    ids = songs.select("title", "artist_name", "duration", "song_id").distinct()
    grouped = ids.groupBy("title", "artist_name", "duration").agg(
        F.sort_array(F.collect_list("song_id")).alias("song_ids"), F.count(F.lit(1)).alias("ids"))
    return grouped.where(F.col("ids") >= 2)


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    """Users who confirmed a cancellation: when, their level then, and prior activity."""
    rows = deliveries_once(log_events(spark, root).where(known_user()).select(
        *DELIVERY_KEY, "userId", "page", "level", "ts", "landed_at"))
    churn = rows.where(F.col("page") == "Cancellation Confirmation").groupBy("userId").agg(
        F.min_by(F.struct("ts", "level"), F.struct("ts", "landed_at", *DELIVERY_KEY)).alias("_c")
    ).select("userId", F.col("_c.ts").alias("churn_ms"), F.col("_c.level").alias("level"))
    r = rows.select("userId", "page", "ts")
    joined = r.join(churn, "userId")
    return joined.groupBy("userId", "churn_ms", "level").agg(
        F.count_if((F.col("page") == "NextSong") & (F.col("ts") < F.col("churn_ms"))).cast("long").alias("plays_before"),
        F.count_distinct(F.when(F.col("ts") <= F.col("churn_ms"), event_date("ts"))).alias("days_active"),
    ).select("userId", epoch_ms_to_timestamp("churn_ms").alias("churn_ts"), "level", "plays_before", "days_active")


def page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per page before the play filter, largest first."""
    counts = log_events(spark, root).groupBy("page").agg(F.count(F.lit(1)).alias("events"))
    return counts.orderBy(F.desc("events"), F.asc("page"))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: rows, rows dated before the file's date, and the largest delay in days."""
    ev = log_events(spark, root).select("src_file", "ts")
    fd, ed = file_date("src_file"), event_date("ts")
    late = ed < fd
    return ev.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff(fd, ed))), F.lit(0)).cast("int").alias("max_days_late"),
    )


def repeated_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that arrived more than once, with their number of copies."""
    counts = log_events(spark, root).groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the raw catalog's gaps and repeats."""
    songs = song_records(spark, root)
    repeated = (songs.where(F.col("song_id").isNotNull()).groupBy("song_id").count()
                .where(F.col("count") > 1).agg(F.count(F.lit(1))))
    multi = songs.groupBy("src_file").count().where(F.col("count") > 1).agg(F.count(F.lit(1)))
    base = songs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("song_id").isNull()).cast("long").alias("null_song_id"),
        F.count_if(F.col("year") == 0).cast("long").alias("unknown_year"),
        F.count_if(F.col("artist_location") == "").cast("long").alias("empty_location"),
        F.count_if(F.col("artist_latitude").isNull() | F.col("artist_longitude").isNull()).cast("long")
        .alias("null_coordinates"),
        F.count_if(F.col("duration").isNull()).cast("long").alias("null_duration"),
    )
    return base.select("records", "null_song_id", repeated.scalar().alias("repeated_song_ids"),
                       "unknown_year", "empty_location", "null_coordinates", "null_duration",
                       multi.scalar().alias("multi_record_files"))


def catalog_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """How the lake catalog join multiplies and misses plays.

    The catalog is reduced to a match count per (title, artist name,
    duration); plays join that without fan-out, and one aggregate yields
    every figure.
    """
    matches = song_records(spark, root).groupBy("title", "artist_name", "duration").agg(
        F.count(F.lit(1)).alias("k"))
    plays = filter_plays(log_events(spark, root)).select("song", "artist", "length")
    p, c = plays.alias("p"), matches.alias("c")
    cond = ((F.col("p.song") == F.col("c.title")) & (F.col("p.artist") == F.col("c.artist_name"))
            & (F.col("p.length") == F.col("c.duration")))
    k = F.coalesce(F.col("c.k"), F.lit(0))
    agg = p.join(c, cond, "left").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.greatest(k, F.lit(1))).cast("long").alias("joined_rows"),
        F.count_if(k >= 1).cast("long").alias("matched_plays"),
        F.count_if(k >= 2).cast("long").alias("multi_match_plays"),
    )
    return agg.select("plays", "joined_rows", (F.col("joined_rows") - F.col("plays")).alias("extra_rows"),
                      "matched_plays", "multi_match_plays")


def catalog_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: plays, plays matching a catalog record exactly, and their share.

    Tracks how complete the catalog is for what people actually play; the
    catalog is reduced to its distinct match keys, so the join never
    multiplies plays.
    """
    plays = deliveries_once(filter_plays(log_events(spark, root)).select(
        *DELIVERY_KEY, "ts", "song", "artist", "length"))
    keys = song_records(spark, root).select("title", "artist_name", "duration").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).distinct().withColumn("_hit", F.lit(True))
    p, k = plays.alias("p"), keys.alias("k")
    cond = ((F.col("p.song") == F.col("k.title")) & (F.col("p.artist") == F.col("k.artist_name"))
            & (F.col("p.length") == F.col("k.duration")))
    joined = p.join(k, cond, "left")
    daily = joined.groupBy(event_date("p.ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("k._hit").isNotNull()).cast("long").alias("matched_plays"))
    return daily.withColumn("coverage", F.col("matched_plays") / F.col("plays"))


def catalog_log_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Keyed catalog songs whose name, duration and title each occur in some play."""
    from ..operators.joins import join_song_artist, semi_join_membership
    songs = song_records(spark, root)
    catalog = join_song_artist(star.songs_keyed_from(songs), star.artists_keyed_from(songs))
    plays = filter_plays(log_events(spark, root)).select("song", "artist", "length")
    kept = semi_join_membership(catalog, [("name", plays, "artist"), ("duration", plays, "length"),
                                          ("title", plays, "song")])
    return kept.select("song_id", "title", "artist_id", "name", "duration")


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users who saw the upgrade page, then submitted an upgrade, then played as paid."""
    rows = log_events(spark, root).where(known_user()).select("userId", "page", "level", "ts")
    per_user = rows.groupBy("userId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("v"),
        F.max(F.when(F.col("level") == "paid", F.col("ts"))).alias("last_paid"),
    )
    visited = per_user.where(F.col("v").isNotNull())
    subs = rows.where(F.col("page") == "Submit Upgrade").select("userId", F.col("ts").alias("sub_ts"))
    submitted = (subs.join(visited.select("userId", "v"), "userId").where(F.col("sub_ts") >= F.col("v"))
                 .groupBy("userId").agg(F.min("sub_ts").alias("s")))
    funnel = per_user.join(submitted, "userId", "left").agg(
        F.count_if(F.col("v").isNotNull()).cast("long").alias("visited"),
        F.count_if(F.col("s").isNotNull()).cast("long").alias("submitted"),
        F.count_if(F.col("last_paid") > F.col("s")).cast("long").alias("paid"),
    )
    return funnel.select(F.expr(
        "stack(3, 1, 'visited', visited, 2, 'submitted', submitted, 3, 'paid', paid) as (step_no, step, users)"))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Users of each first-play ISO week who played again in each later week."""
    plays = filter_plays(log_events(spark, root)).where(known_user())
    user_weeks = plays.select("userId", iso_week_start(event_date("ts")).alias("week")).distinct()
    first = user_weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = user_weeks.join(first, "userId").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("users"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")


def log_lines_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Key sets of raw JSON lines and how often each occurs (schema drift check).

    Lines that are not exactly one JSON object share a null key set.
    """
    lines = log_lines(spark, root)
    keys = F.expr("json_object_keys(line)")
    key_set = F.when(keys.isNotNull() & one_json_value("line"), F.array_join(F.array_sort(F.array_distinct(keys)), ","))
    return lines.groupBy(key_set.alias("key_set")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("src_file").alias("files"),
        F.min("landed_at").alias("first_landed"))


# ---------------------------------------------------------------- approximate aggregates


def approx_song_listeners(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct listeners per song by HyperLogLog sketches (relative error about ``rsd``).

    A sketch starts as a short list and grows with its listeners, so the many
    songs with few listeners take little memory and shuffle.
    """
    bits = min(21, max(4, ceil(2 * log2(1.04 / rsd))))
    plays = filter_plays(log_events(spark, root)).where(known_user()).select("song", "artist", "userId")
    return plays.groupBy("song", "artist").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", bits)).cast("double").alias("listeners"))


def approx_daily_listeners(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct listeners per UTC day by HyperLogLog++."""
    plays = filter_plays(log_events(spark, root)).where(known_user()).select("ts", "userId")
    return plays.groupBy(event_date("ts").alias("day")).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("listeners"))


def approx_play_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of play length per level (rank error 1/accuracy)."""
    plays = deliveries_once(filter_plays(log_events(spark, root)).where(F.col("length").isNotNull())
                            .select(*DELIVERY_KEY, "level", "length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return plays.groupBy("level").agg(q.alias("_q")).select(
        "level", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_songs(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Songs taking at least ``share`` of all plays.

    Counting per song is a partial (map-side) aggregate, so memory per task
    is bounded by the songs in that task, and the reported counts are exact.
    """
    plays = deliveries_once(filter_plays(log_events(spark, root)).select(*DELIVERY_KEY, "song", "artist"))
    per_song = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    total = plays.agg(F.count(F.lit(1))).scalar()
    return per_song.where(F.col("n") >= F.lit(share) * total).select(
        "song", "artist", F.col("n").cast("double").alias("plays"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

_PLAY_DELIVERIES = "(SELECT DISTINCT src_file, line_no, song, artist, userId, ts, level, length FROM log_events WHERE page = 'NextSong')"

TOP_SONGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song NULLS FIRST, artist NULLS FIRST) AS INTEGER) AS rank,
       song, artist, plays, listeners
FROM (SELECT song, artist, count(*) AS plays,
             count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
      FROM {_PLAY_DELIVERIES} GROUP BY song, artist)
ORDER BY rank LIMIT 20
"""

TOP_ARTISTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, plays DESC, artist NULLS FIRST) AS INTEGER) AS rank,
       artist, listeners, plays
FROM (SELECT artist, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners, count(*) AS plays
      FROM {_PLAY_DELIVERIES} GROUP BY artist)
ORDER BY rank LIMIT 20
"""

PLAYS_BY_HOUR_LEVEL_SQL = f"""
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM {_PLAY_DELIVERIES} GROUP BY 1, 2
"""

DAILY_ACTIVITY_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN userId <> '' AND level = 'paid' THEN userId END) AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) AS events
FROM (SELECT DISTINCT src_file, line_no, ts, userId, level, page FROM log_events) GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT userId, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS sessions,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(song := song, artist := artist) END) AS songs,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN artist END) AS artists,
       epoch_ms(min(ts)) AS first_ts, epoch_ms(max(ts)) AS last_ts
FROM (SELECT DISTINCT src_file, line_no, userId, page, sessionId, song, artist, ts FROM log_events WHERE userId <> '')
GROUP BY userId
"""

SESSION_SUMMARY_SQL = """
SELECT sessionId, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, epoch_ms(min(ts)) AS start_ts, epoch_ms(max(ts)) AS end_ts,
       (max(ts) - min(ts)) / 1000.0 AS seconds, count(*) FILTER (WHERE auth = 'Logged Out') AS logged_out_events
FROM (SELECT DISTINCT src_file, line_no, sessionId, userId, page, ts, auth FROM log_events) GROUP BY sessionId
"""

UNMATCHED_PLAYS_SQL = """
WITH p AS (SELECT song, artist, length FROM log_events WHERE page = 'NextSong'),
u AS (SELECT song, artist, count(*) AS plays FROM p
      WHERE NOT EXISTS (SELECT 1 FROM song_records s
                        WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
      GROUP BY song, artist)
SELECT song, artist, plays,
       EXISTS (SELECT 1 FROM song_records s WHERE s.title = u.song AND s.artist_name = u.artist) AS title_artist_match
FROM u
"""

USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT userId, level, ts, landed_at, src_file, line_no,
                  lag(level) OVER (PARTITION BY userId ORDER BY ts, landed_at, src_file, line_no) AS prev,
                  row_number() OVER (PARTITION BY userId ORDER BY ts, landed_at, src_file, line_no) AS rn
           FROM log_events WHERE userId <> ''),
s AS (SELECT * FROM r WHERE rn = 1 OR prev IS DISTINCT FROM level)
SELECT userId, level, epoch_ms(ts) AS valid_from,
       lead(epoch_ms(ts)) OVER (PARTITION BY userId ORDER BY ts, landed_at, src_file, line_no) AS valid_to,
       lead(epoch_ms(ts)) OVER (PARTITION BY userId ORDER BY ts, landed_at, src_file, line_no) IS NULL AS is_current
FROM s
"""

ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, list_sort(list(DISTINCT artist_name)) AS names, count(*) AS records
FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2
"""

DUPLICATE_SONG_RELEASES_SQL = """
SELECT title, artist_name, duration, list_sort(list(DISTINCT song_id)) AS song_ids, count(DISTINCT song_id) AS ids
FROM song_records WHERE song_id IS NOT NULL AND duration IS NOT NULL
GROUP BY title, artist_name, duration HAVING count(DISTINCT song_id) >= 2
"""

CHURNED_USERS_SQL = """
WITH r AS (SELECT DISTINCT src_file, line_no, userId, page, level, ts, landed_at FROM log_events WHERE userId <> ''),
c AS (SELECT userId, ts AS churn_ms, level FROM (
        SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, landed_at, src_file, line_no) AS rn
        FROM r WHERE page = 'Cancellation Confirmation') WHERE rn = 1)
SELECT c.userId, epoch_ms(c.churn_ms) AS churn_ts, c.level,
       count(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < c.churn_ms) AS plays_before,
       count(DISTINCT CASE WHEN r.ts <= c.churn_ms THEN CAST(epoch_ms(r.ts) AS DATE) END) AS days_active
FROM c JOIN r ON c.userId = r.userId GROUP BY c.userId, c.churn_ms, c.level
"""

PAGE_COUNTS_SQL = "SELECT page, count(*) AS events FROM log_events GROUP BY page ORDER BY events DESC, page"

LATE_ARRIVALS_REPORT_SQL = """
WITH e AS (SELECT src_file, CAST(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS fd,
                  CAST(epoch_ms(ts) AS DATE) AS ed FROM log_events)
SELECT src_file, count(*) AS rows, count(*) FILTER (WHERE ed < fd) AS late_rows,
       CAST(coalesce(max(fd - ed) FILTER (WHERE ed < fd), 0) AS INTEGER) AS max_days_late
FROM e GROUP BY src_file
"""

REPEATED_EVENTS_REPORT_SQL = """
SELECT src_file, line_no, count(*) AS copies FROM log_events GROUP BY src_file, line_no HAVING count(*) > 1
"""

CATALOG_PROFILE_SQL = """
SELECT count(*) AS records, count(*) FILTER (WHERE song_id IS NULL) AS null_song_id,
       (SELECT count(*) FROM (SELECT song_id FROM song_records WHERE song_id IS NOT NULL
                              GROUP BY song_id HAVING count(*) > 1)) AS repeated_song_ids,
       count(*) FILTER (WHERE year = 0) AS unknown_year,
       count(*) FILTER (WHERE artist_location = '') AS empty_location,
       count(*) FILTER (WHERE artist_latitude IS NULL OR artist_longitude IS NULL) AS null_coordinates,
       count(*) FILTER (WHERE duration IS NULL) AS null_duration,
       (SELECT count(*) FROM (SELECT src_file FROM song_records GROUP BY src_file HAVING count(*) > 1)) AS multi_record_files
FROM song_records
"""

CATALOG_JOIN_FANOUT_SQL = """
WITH c AS (SELECT title, artist_name, duration, count(*) AS k FROM song_records GROUP BY title, artist_name, duration),
p AS (SELECT coalesce(c.k, 0) AS k FROM log_events e
      LEFT JOIN c ON e.song = c.title AND e.artist = c.artist_name AND e.length = c.duration
      WHERE e.page = 'NextSong')
SELECT count(*) AS plays, CAST(sum(greatest(k, 1)) AS BIGINT) AS joined_rows,
       CAST(sum(greatest(k, 1)) - count(*) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE k >= 1) AS matched_plays, count(*) FILTER (WHERE k >= 2) AS multi_match_plays
FROM p
"""

CATALOG_COVERAGE_BY_DAY_SQL = """
WITH p AS (SELECT DISTINCT src_file, line_no, ts, song, artist, length FROM log_events WHERE page = 'NextSong'),
k AS (SELECT DISTINCT title, artist_name, duration FROM song_records)
SELECT CAST(epoch_ms(p.ts) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE k.title IS NOT NULL) AS matched_plays,
       count(*) FILTER (WHERE k.title IS NOT NULL) / count(*) AS coverage
FROM p LEFT JOIN k ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration
GROUP BY 1
"""

CATALOG_LOG_OVERLAP_SQL = f"""
WITH s AS ({star.SONGS_KEYED_SQL}), a AS ({star.ARTISTS_KEYED_SQL}),
p AS (SELECT song, artist, length FROM log_events WHERE page = 'NextSong')
SELECT s.song_id, s.title, s.artist_id, a.name, s.duration
FROM s JOIN a ON s.artist_id = a.artist_id
WHERE a.name IN (SELECT artist FROM p) AND s.duration IN (SELECT length FROM p)
  AND s.title IN (SELECT song FROM p)
"""

UPGRADE_FUNNEL_SQL = """
WITH r AS (SELECT userId, page, level, ts FROM log_events WHERE userId <> ''),
v AS (SELECT userId, min(ts) AS v FROM r WHERE page = 'Upgrade' GROUP BY userId),
s AS (SELECT r.userId, min(r.ts) AS s FROM r JOIN v ON r.userId = v.userId
      WHERE r.page = 'Submit Upgrade' AND r.ts >= v.v GROUP BY r.userId),
p AS (SELECT DISTINCT r.userId FROM r JOIN s ON r.userId = s.userId WHERE r.level = 'paid' AND r.ts > s.s)
SELECT 1 AS step_no, 'visited' AS step, (SELECT count(*) FROM v) AS users
UNION ALL SELECT 2, 'submitted', (SELECT count(*) FROM s)
UNION ALL SELECT 3, 'paid', (SELECT count(*) FROM p)
"""

WEEKLY_RETENTION_COHORTS_SQL = """
WITH uw AS (SELECT DISTINCT userId, CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS week
            FROM log_events WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(week) AS cohort_week FROM uw GROUP BY userId),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST((uw.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users, sz.cohort_size
FROM uw JOIN f ON uw.userId = f.userId JOIN sz ON sz.cohort_week = f.cohort_week
GROUP BY f.cohort_week, week_offset, sz.cohort_size
"""

LOG_LINES_KEY_PROFILE_SQL = """
SELECT CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT'
            THEN array_to_string(list_sort(list_distinct(json_keys(line::JSON))), ',') END AS key_set,
       count(*) AS lines, count(DISTINCT src_file) AS files, min(landed_at) AS first_landed
FROM log_lines GROUP BY 1
"""
