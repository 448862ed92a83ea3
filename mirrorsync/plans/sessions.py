"""Sync sessions of many wikis in one run: starting them and going on with earlier ones."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.operators import sessions as ss
from mirrorsync.plans import sync as sy
from mirrorsync.sources.sites import normalize_sites

COUNTS = [f"n_{o}" for o in ss.OUTCOMES]


def new_sessions(wikis: DataFrame, created_at: datetime) -> DataFrame:
    """A listing session for each configured wiki, as rows of the sessions table.

    Wikis with the same corpus name share one, with the address of the lowest ``wiki_id``.
    """
    run = uuid.uuid4().hex
    named = normalize_sites(wikis).select("wiki_id", F.col("name").alias("site")).join(wikis, "wiki_id")
    return named.groupBy("site").agg(F.min_by("address", "wiki_id").alias("address")).select(
        F.concat(F.lit(f"{run}-"), "site").alias("session_id"),
        "site",
        "address",
        F.lit(False).alias("descending"),
        F.lit(0).alias("namespace"),
        F.lit("listing").alias("mode"),
        F.lit(created_at).alias("created_at"),
        F.lit(None).cast("timestamp").alias("resumed_at"),
    )


def session_requests(sessions: DataFrame, source_pages: DataFrame) -> DataFrame:
    """(site, title, session_id): the whole listing of every session's site and namespace."""
    points = sessions.select("site", "session_id", F.col("namespace").alias("_ns"))
    pages = source_pages.join(points, "site").where(F.col("namespace") == F.col("_ns"))
    return pages.select(*sy.KEY, "session_id").distinct()


def _counted(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per session: this run's outcome counts, its requests, and the first and last title."""
    rows = outcomes.join(requests, sy.KEY)
    return rows.groupBy("session_id").agg(
        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in ss.OUTCOMES],
        F.count("*").alias("n_requested"),
        F.min("title").alias("lowest"),
        F.max("title").alias("highest"),
    )


def started_sessions(sessions: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The records of new ``sessions`` once their ``requests`` have ``outcomes``; wikis without pages included."""
    found = sessions.join(_counted(outcomes, requests), "session_id", "left")
    return found.select(
        "session_id", "site", "address", "mode", "namespace", "descending",
        F.col("highest").alias("last_title"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in COUNTS],
    )


def first_sessions(sessions: DataFrame) -> DataFrame:
    """Each site's earliest listing session."""
    listing = sessions.where(F.coalesce("mode", F.lit("listing")) == "listing")
    first = listing.groupBy("site").agg(F.min(F.struct("created_at", "session_id"))["session_id"].alias("session_id"))
    return sessions.join(first.select("session_id"), "session_id", "left_semi")


def continued_sessions(sessions: DataFrame, earlier: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The records of ``sessions`` after a descending run: counts add to those of ``earlier`` outcomes.

    ``last_title`` is the lowest title of this run, or where the session stood if nothing was left.
    """
    own = earlier.join(sessions.select("session_id"), "session_id", "left_semi")
    before = ss.session_counters(own).select("session_id", *[F.col(n).alias(f"_{n}") for n in COUNTS])
    stood = ss.resume_points(sessions, own).select("session_id", "site", "last_title")
    found = stood.join(before, "session_id", "left").join(_counted(outcomes, requests), "session_id", "left")
    none = F.lit(0)
    return found.select(
        "session_id",
        "site",
        F.coalesce("n_requested", none).alias("n_requested"),
        F.coalesce("lowest", "last_title").alias("last_title"),
        *[(F.coalesce(n, none) + F.coalesce(f"_{n}", none)).alias(n) for n in COUNTS],
    )
