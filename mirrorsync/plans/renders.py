"""Reports on landed renders: revision mismatches, coverage and size quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.operators.redirects import listed_pages
from mirrorsync.sources.renders import parse_renders

# percentile_approx accuracy: the rank error is at most 1/ACCURACY of the
# group's count, well inside a 1% rank tolerance.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def render_revision_mismatch(render_log: DataFrame, source_pages: DataFrame) -> DataFrame:
    """Usable renders whose revid is not the page's listed revid (or page unlisted).

    One row per usable render_log row; repeated rows repeat.
    """
    renders = parse_renders(render_log).select(
        "fetch_id", "site", "title", F.col("revid").alias("render_revid")
    )
    listed = listed_pages(source_pages).select(
        "site", "title", F.col("revid").alias("listed_revid")
    )
    joined = renders.join(listed, ["site", "title"], "left")
    return joined.where(
        F.col("listed_revid").isNull() | (F.col("listed_revid") != F.col("render_revid"))
    ).select("fetch_id", "site", "title", "render_revid", "listed_revid")


def approx_html_size_quantiles(render_log: DataFrame) -> DataFrame:
    """Per site, approximate p50, p90 and p99 of render HTML size in UTF-8 bytes.

    Each fetch counts once (repeated rows are copies).  percentile_approx
    keeps a bounded summary per group and merges partial summaries, so a site
    with a third of all renders is still combined map-side.
    """
    sizes = (
        parse_renders(render_log)
        .select("fetch_id", "site", F.octet_length("html").alias("size"))
        .dropDuplicates(["fetch_id"])
    )
    q = sizes.groupBy("site").agg(
        F.percentile_approx("size", QUANTILES, QUANTILE_ACCURACY).alias("q")
    )
    return q.select(
        "site",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def render_coverage(
    render_log: DataFrame, source_pages: DataFrame, namespace: int = 0
) -> DataFrame:
    """Per site, how far the landed renders cover the listed article pages.

    Article pages are the distinct listed pages of ``namespace`` that are not
    redirects.  Each is counted once as having a usable render of its
    current revision (``n_current``), only of other revisions
    (``n_other_revision``) or none at all (``n_missing``).  A full sync would
    end in 'missing render' for the stale or new pages among the last two.
    Only render keys are read, never their HTML; the per-page step runs on the
    join's own partitioning.
    """
    pages = listed_pages(source_pages).where(
        (F.col("namespace") == namespace) & ~F.col("is_redirect")
    ).select("site", "title", "revid")
    keys = parse_renders(render_log).select(
        "site", "title", F.col("revid").alias("_rendered")
    ).distinct()
    per_page = pages.join(keys, ["site", "title"], "left").groupBy("site", "title").agg(
        F.bool_or(F.coalesce(F.col("_rendered") == F.col("revid"), F.lit(False))).alias(
            "current"
        ),
        F.bool_or(F.col("_rendered").isNotNull()).alias("any"),
    )
    return per_page.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if("current").alias("n_current"),
        F.count_if(F.col("any") & ~F.col("current")).alias("n_other_revision"),
        F.count_if(~F.col("any")).alias("n_missing"),
    )
