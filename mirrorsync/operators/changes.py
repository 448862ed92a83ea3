"""Change-feed operators.

The feed may repeat rows (the same ``rcid`` delivered twice), deliver rows
late (an older ``ts`` after newer ones), and concentrate on one hot page.
"Newest change per page" is computed as a max over a (ts, rcid, ...) struct in
a grouped aggregation rather than a window, so Spark combines it on the map
side and a page with a huge share of the feed never lands whole in one task.
Repeats need no extra pass there: a max over identical copies is the same.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorsync.functions.timestamps import utc_date, wiki_cutoff

PAGE_CHANGE_TYPES = ["edit", "new"]
_CHANGE_FIELDS = [
    "ts",
    "rcid",
    "revid",
    "change_type",
    "namespace",
    "is_minor",
    "is_anon",
    "is_bot",
    "is_redirect",
]
# rcid blocks of this many ids bound the rows one task sorts in late_changes.
LATE_BLOCK = 1 << 16


def dedupe_feed(changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop repeated deliveries: one row per rcid (repeats are whole-row copies)."""
    if columns:
        changes = changes.select(*dict.fromkeys(["rcid", *columns]))
    return changes.dropDuplicates(["rcid"])


def scan_changes(
    changes: DataFrame,
    since: str | None = None,
    recent_days: float | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Distinct changes at or after a cut-off (see :func:`wiki_cutoff`)."""
    cutoff = wiki_cutoff(since=since, recent_days=recent_days, now=now)
    return dedupe_feed(changes.where(F.col("ts") >= F.lit(cutoff)))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each page's newest 'edit' or 'new' change: latest ts, then highest rcid."""
    page_changes = changes.where(
        F.col("change_type").isin(PAGE_CHANGE_TYPES) & F.col("title").isNotNull()
    )
    newest = page_changes.groupBy("site", "title").agg(
        F.max(F.struct(*_CHANGE_FIELDS)).alias("c")
    )
    return newest.select("site", "title", *[F.col("c")[f].alias(f) for f in _CHANGE_FIELDS])


def qualifying(namespace: int = 0):
    """A change that warrants a refresh: in ``namespace``, not minor, anonymous,
    by a bot or on a redirect."""
    return (
        (F.col("namespace") == namespace)
        & ~F.col("is_minor")
        & ~F.col("is_anon")
        & ~F.col("is_bot")
        & ~F.col("is_redirect")
    )


def filter_changes(latest: DataFrame, namespace: int = 0) -> DataFrame:
    """Keep newest changes that qualify.  Applied after :func:`latest_changes`,
    so a page whose newest edit is minor drops out even if an older edit
    qualified."""
    return latest.where(qualifying(namespace))


def unseen_changes(filtered: DataFrame, articles: DataFrame) -> DataFrame:
    """Drop changes whose revid is already stored (null and missing count as equal).

    Only the key and revid of the corpus are read; the HTML never enters the
    join.  Adds ``stored_revid``.
    """
    stored = articles.select("site", "title", F.col("revid").alias("stored_revid"))
    joined = filtered.join(stored, ["site", "title"], "left")
    return joined.where(~F.col("revid").eqNullSafe(F.col("stored_revid")))


def nominated_titles(
    changes: DataFrame, articles: DataFrame, namespace: int = 0
) -> DataFrame:
    """Titles a change feed asks to refresh: latest, qualifying and not yet stored."""
    return unseen_changes(filter_changes(latest_changes(changes), namespace), articles)


def change_replays(changes: DataFrame) -> DataFrame:
    """rcids delivered more than once, with copy count and whether copies agree.

    Finding repeats takes a shuffle on rcid; it carries only the id, and only
    the repeated ids (a small share) come back for the whole-row comparison.
    """
    repeated = (
        changes.groupBy("rcid")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where("n_copies > 1")
    )
    rows = changes.join(repeated.select("rcid"), "rcid", "left_semi")
    row = F.struct(*[F.col(c) for c in changes.columns])
    compared = rows.groupBy("rcid").agg(
        F.min("site").alias("site"),
        F.min(row).eqNullSafe(F.max(row)).alias("identical"),
    )
    return repeated.join(compared, "rcid").select("rcid", "site", "n_copies", "identical")


def late_changes(changes: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Changes that arrived after a change of the same site with a later ts.

    The running "latest ts seen so far" per site is computed in two levels so
    that no task sorts a whole site: rcids are cut into blocks, each block's
    max ts is combined into a per-site prefix over the small block table, and
    only one block at a time is sorted to finish the prefix row by row.
    """
    feed = dedupe_feed(changes, ["site", "ts"]).withColumn(
        "block", F.floor(F.col("rcid") / block)
    )
    blocks = feed.groupBy("site", "block").agg(F.max("ts").alias("block_max"))
    before = Window.partitionBy("site").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = blocks.select("site", "block", F.max("block_max").over(before).alias("prior"))
    inner = Window.partitionBy("site", "block").orderBy("rcid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = feed.withColumn("inner", F.max("ts").over(inner))
    joined = within.join(prefix, ["site", "block"], "left")
    seen = F.greatest("inner", "prior")
    return joined.where(seen > F.col("ts")).select(
        "rcid",
        "site",
        "ts",
        F.floor(
            (F.unix_micros(seen) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000)
        )
        .cast("long")
        .alias("lag_seconds"),
    )


def daily_change_activity(changes: DataFrame) -> DataFrame:
    """Per site, UTC day and change type: changes, distinct titles and flag counts."""
    feed = dedupe_feed(
        changes, ["site", "ts", "change_type", "title", "is_minor", "is_bot", "is_anon"]
    )
    return feed.groupBy("site", utc_date(F.col("ts")).alias("day"), "change_type").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("title").alias("n_titles"),
        F.count_if("is_minor").alias("n_minor"),
        F.count_if("is_bot").alias("n_bot"),
        F.count_if("is_anon").alias("n_anon"),
    )


def most_edited_pages(changes: DataFrame, top: int = 20) -> DataFrame:
    """Each site's ``top`` pages by edit and creation count (ties by title).

    The per-site ranking is a row_number filter, which Spark turns into a
    group limit applied before the shuffle, so each task forwards at most
    ``top`` rows per site.
    """
    feed = dedupe_feed(changes, ["site", "title", "change_type"]).where(
        F.col("change_type").isin(PAGE_CHANGE_TYPES) & F.col("title").isNotNull()
    )
    counts = feed.groupBy("site", "title").agg(F.count(F.lit(1)).alias("n_edits"))
    w = Window.partitionBy("site").orderBy(F.desc("n_edits"), F.asc("title"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("site", "rank", "title", "n_edits")


def approx_daily_changed_titles(changes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct titles changed per site and UTC day.

    Uses an HLL sketch with 2**14 buckets (relative standard error about
    0.8%).  Below a few thousand distinct titles the sketch still holds the
    hashed titles themselves, so small days come out practically exact.
    Sketches are built per task and merged after the shuffle, so a site-day
    with a large share of all changes is combined map-side like any other.
    """
    sketches = changes.groupBy("site", utc_date(F.col("ts")).alias("day")).agg(
        F.hll_sketch_agg("title", lg_config_k).alias("sketch")
    )
    return sketches.select(
        "site", "day", F.hll_sketch_estimate("sketch").cast("double").alias("n_titles")
    )
