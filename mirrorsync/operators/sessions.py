"""Sync session bookkeeping: counters, progress, the current session, resume ranges.

Progress is derived from committed outcome rows rather than a checkpoint
written ahead of the work, so a resumed run never skips a page that was not
finished.  Replayed output batches repeat whole outcome rows; those count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.operators.redirects import listed_pages
from mirrorsync.session import broadcast_if_small

# Resume points are one row per site.  Up to this many are shipped to every
# task, so the listing is range-filtered where it lies instead of being
# shuffled by site (which would put a large site's pages in one task).
MAX_BROADCAST_POINTS = 200_000

OUTCOMES = ["new", "updated", "up_to_date", "not_found", "failed_redirect", "error"]
OUTCOME_COLUMNS = [
    "session_id",
    "site",
    "title",
    "target",
    "outcome",
    "reason",
    "stored_revid",
    "source_revid",
    "processed_at",
]


def dedupe_outcomes(outcomes: DataFrame) -> DataFrame:
    """Distinct outcome rows (nulls equal) with how many copies were written."""
    return outcomes.groupBy(*OUTCOME_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(*OUTCOME_COLUMNS).distinct()


def session_counters(outcomes: DataFrame) -> DataFrame:
    """The six outcome counts per session, adding up across resumes."""
    rows = distinct_outcomes(outcomes)
    return rows.groupBy("session_id").agg(
        F.min("site").alias("site"),
        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in OUTCOMES],
    )


def updated_counters(
    counters: DataFrame | None, outcomes: DataFrame, sessions: str | DataFrame
) -> DataFrame:
    """Stored ``counters`` with those of ``sessions`` counted anew from the outcome log.

    ``sessions`` is one session id, or a table of them.  The log's other sessions are
    not read where files' statistics tell them apart, as each run adds its own files.  Counting a
    session whole, and not adding to its old numbers, keeps replayed outcomes from counting
    twice.  Without stored counters every session is counted.
    """
    if counters is None:
        return session_counters(outcomes)
    if isinstance(sessions, str):
        own = outcomes.where(F.col("session_id") == sessions)
        kept = counters.where(F.col("session_id") != sessions)
    else:
        ids = broadcast_if_small(sessions.select("session_id").distinct(), MAX_BROADCAST_POINTS)
        own = outcomes.join(ids, "session_id", "left_semi")
        kept = counters.join(ids, "session_id", "left_anti")
    return kept.unionByName(session_counters(own))


def sync_throughput(outcomes: DataFrame) -> DataFrame:
    """Per session: pages processed, time span, pace and error share.

    Replayed outcome rows count once.  ``pages_per_minute`` is null when all
    of a session's outcomes carry one timestamp.  One grouped aggregation,
    combined map-side, so a session with a large share of all outcomes is
    not gathered in one task.
    """
    rows = distinct_outcomes(outcomes)
    per_session = rows.groupBy("session_id").agg(
        F.min("site").alias("site"),
        F.count(F.lit(1)).alias("n_processed"),
        F.count_if(F.col("outcome") == "error").alias("_errors"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
    span = F.unix_micros("last_processed_at") - F.unix_micros("first_processed_at")
    return per_session.select(
        "session_id",
        "site",
        "n_processed",
        "first_processed_at",
        "last_processed_at",
        F.floor(span / F.lit(1_000_000)).cast("long").alias("span_seconds"),
        F.when(
            span > 0,
            F.col("n_processed").cast("double") * F.lit(60_000_000.0) / span.cast("double"),
        ).alias("pages_per_minute"),
        (F.col("_errors").cast("double") / F.col("n_processed").cast("double")).alias(
            "error_share"
        ),
    )


def _current_id(sessions: DataFrame) -> DataFrame:
    """One row: the id of the latest-created session (ties: highest id)."""
    return sessions.agg(
        F.max(F.struct("created_at", "session_id"))["session_id"].alias("current_id")
    )


def current_session(sessions: DataFrame) -> DataFrame:
    """The most recently started session across all sites (resumes do not count)."""
    latest = sessions.agg(F.max(F.struct("created_at", "session_id", "site")).alias("s"))
    return latest.where(F.col("s").isNotNull()).select(
        F.col("s.session_id").alias("session_id"),
        F.col("s.site").alias("site"),
        F.col("s.created_at").alias("created_at"),
    )


def session_progress(sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One record per session: settings, times, last committed title, current flag."""
    done = distinct_outcomes(outcomes).groupBy("session_id").agg(
        F.max("processed_at").alias("updated_at"),
        F.max("title").alias("_hi"),
        F.min("title").alias("_lo"),
        F.count(F.lit(1)).alias("n_done"),
    )
    current = F.broadcast(_current_id(sessions))
    joined = sessions.join(done, "session_id", "left").join(
        current, F.col("session_id") == F.col("current_id"), "left"
    )
    return joined.select(
        "session_id",
        "site",
        "mode",
        "namespace",
        "descending",
        "created_at",
        "resumed_at",
        "updated_at",
        F.when(F.col("descending"), F.col("_lo")).otherwise(F.col("_hi")).alias("last_title"),
        F.coalesce("n_done", F.lit(0)).alias("n_done"),
        F.col("current_id").isNotNull().alias("is_current"),
    )


def resume_points(sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per session: site, namespace (0 if unknown), direction and last committed title."""
    marks = outcomes.groupBy("session_id").agg(
        F.max("title").alias("_hi"), F.min("title").alias("_lo")
    )
    joined = sessions.join(marks, "session_id", "left")
    return joined.select(
        "session_id",
        "site",
        F.coalesce("namespace", F.lit(0)).alias("namespace"),
        F.coalesce("descending", F.lit(False)).alias("descending"),
        F.when(F.col("descending"), F.col("_lo")).otherwise(F.col("_hi")).alias("last_title"),
    )


def pages_from(source_pages: DataFrame, points: DataFrame) -> DataFrame:
    """Listing pages at or after each point's last title (at or before if descending).

    ``points`` has one row per site (site, namespace, descending, last_title,
    session_id).  The listing is cut to the titles that are left before its
    repeated rows are removed, so finished titles are not shuffled.
    """
    left = F.col("last_title").isNull() | F.when(
        F.col("descending"), F.col("title") <= F.col("last_title")
    ).otherwise(F.col("title") >= F.col("last_title"))
    bounds = points.select(F.col("site").alias("_site"), "last_title", "descending")
    ahead = source_pages.join(bounds, (F.col("site") == F.col("_site")) & left, "left_semi")
    joined = listed_pages(ahead).join(points, "site")
    return joined.where(F.col("namespace") == F.col("_ns"))


def resume_scan(
    sessions: DataFrame, outcomes: DataFrame, source_pages: DataFrame
) -> DataFrame:
    """Listing pages left for the current session, its last committed title included."""
    current = _current_id(sessions)
    point = resume_points(
        sessions.join(current, F.col("session_id") == F.col("current_id"), "left_semi"),
        outcomes,
    ).withColumnRenamed("namespace", "_ns")
    # The resume point is a single row, so broadcasting it is always safe.
    rows = pages_from(source_pages, F.broadcast(point))
    return rows.select("site", "title", "revid", "is_redirect")


def latest_listing_sessions(sessions: DataFrame) -> DataFrame:
    """Per site, the latest-created listing session (mode 'listing' or unknown).

    Ties on created_at go to the highest session_id.
    """
    listing = sessions.where(F.col("mode").isNull() | (F.col("mode") == "listing"))
    best = listing.groupBy("site").agg(
        F.max(F.struct("created_at", "session_id")).alias("s")
    )
    return best.select("site", F.col("s.session_id").alias("session_id"))


def resumed_sessions(sessions: DataFrame, session_id: str | None = None) -> DataFrame:
    """The sessions to resume: the named one, or each site's latest listing session."""
    if session_id is not None:
        return sessions.where(F.col("session_id") == session_id)
    latest = latest_listing_sessions(sessions).select("session_id")
    return sessions.join(latest, "session_id", "left_semi")


def resume_requests(
    sessions: DataFrame,
    outcomes: DataFrame,
    source_pages: DataFrame,
    session_id: str | None = None,
    start: str | None = None,
    descending: bool | None = None,
) -> DataFrame:
    """Titles left for the :func:`resumed_sessions`: site, title, session_id.

    They go on from the last committed title, or from ``start``, in the
    session's direction unless ``descending`` says otherwise.

    The resume point table has one row per site.  When its measured size is
    within :data:`MAX_BROADCAST_POINTS` it is broadcast into the range join
    with the listing, so the listing is never shuffled for it.
    """
    chosen = resumed_sessions(sessions, session_id)
    points = resume_points(chosen, outcomes).withColumnRenamed("namespace", "_ns")
    if start is not None:
        points = points.withColumn("last_title", F.lit(start))
    if descending is not None:
        points = points.withColumn("descending", F.lit(descending))
    rows = pages_from(source_pages, broadcast_if_small(points, MAX_BROADCAST_POINTS))
    return rows.select("site", "title", "session_id").distinct()


def with_retries(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``requests`` (site, title) and every title whose latest outcome in any session is a failure.

    ``is_retry`` marks the failed ones, which are taken as they are, also where they were requested.
    """
    failed = F.col("outcome").isin("error", "failed_redirect")
    latest = outcomes.groupBy("site", "title").agg(F.max(F.struct("processed_at", failed.alias("failed"))).alias("last"))
    again = latest.where("last.failed").select("site", "title", F.lit(True).alias("is_retry"))
    both = again.unionByName(requests.select("site", "title", F.lit(False).alias("is_retry")))
    return both.groupBy("site", "title").agg(F.bool_or("is_retry").alias("is_retry"))
