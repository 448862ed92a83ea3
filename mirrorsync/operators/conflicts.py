"""Replica versions: collapse copies, find conflicts, pick winners, merge aliases.

A version is identified by (site, title, version_id); the same version held
by several replicas counts once, at its lowest ``replica_rank``.  The winner
of a title has the highest revid (null last), then the lowest replica_rank,
then the lowest version_id.  The default version is the one at the lowest
replica_rank (then lowest version_id).  A title has one version per replica
at most, so per-title groups are small and bounded.

Decisions are made on keys, revids and aliases; HTML is read only for the
versions whose content is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.aliases import normalize_aliases
from mirrorsync.sources.tables import write_by_site

VERSION_KEY = ["site", "title", "version_id"]
TITLE_KEY = ["site", "title"]


def _lowest_copy(*content: str) -> Column:
    """The copy of a version to take: lowest rank, then highest revid (null last).

    Copies that tie there are equal in practice; smaller aliases, then ``content``,
    settle the rest, so that the choice never depends on row order.
    """
    revid = F.col("revid")
    return F.min(
        F.struct("replica_rank", revid.isNull().alias("no_revid"), (-revid).alias("neg_revid"), "aliases", *content)
    )


def _versions(rows: DataFrame, *content: str) -> DataFrame:
    found = rows.groupBy(*VERSION_KEY).agg(
        _lowest_copy(*content).alias("v"), F.count(F.lit(1)).alias("n_replicas")
    )
    return found.select(
        *VERSION_KEY,
        "v.replica_rank",
        (-F.col("v.neg_revid")).alias("revid"),
        *[f"v.{c}" for c in content],
        "v.aliases",
        "n_replicas",
    )


def union_replicas(*replicas: DataFrame) -> DataFrame:
    """One row per distinct version, taken from its lowest-ranked replica.

    Several replica tables may be given; their rows are unioned first.
    Columns: site, title, version_id, replica_rank, revid, html, aliases,
    n_replicas.
    """
    rows = replicas[0]
    for other in replicas[1:]:
        rows = rows.unionByName(other)
    return _versions(rows, "html")


def distinct_versions(versions: DataFrame) -> DataFrame:
    """:func:`union_replicas` without the HTML, which is then never read."""
    return _versions(versions)


def _winner_order():
    """Sort key whose minimum is the winner."""
    return F.struct(
        F.col("revid").isNull().alias("no_revid"),
        (-F.col("revid")).alias("neg_revid"),
        F.col("replica_rank").alias("rank"),
        F.col("version_id").alias("vid"),
    )


def _default_order():
    return F.struct(F.col("replica_rank").alias("rank"), F.col("version_id").alias("vid"))


def title_summary(versions: DataFrame) -> DataFrame:
    """Per title: winner, default version, counts and the alias union."""
    norm = versions.withColumn("aliases", normalize_aliases(F.col("aliases")))
    return norm.groupBy(*TITLE_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("revid").alias("n_revids"),
        F.min_by(F.struct("version_id", "revid"), _winner_order()).alias("winner"),
        F.min_by(F.struct("version_id", "aliases"), _default_order()).alias("default"),
        F.array_distinct(F.flatten(F.collect_list("aliases"))).alias("all_aliases"),
    ).withColumn("all_aliases", F.array_sort("all_aliases"))


def find_conflicts(versions: DataFrame) -> DataFrame:
    """Titles with two or more distinct versions, even with equal revids."""
    distinct = distinct_versions(versions)
    counts = distinct.groupBy(*TITLE_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"), F.count_distinct("revid").alias("n_revids")
    )
    return counts.where("n_versions > 1")


def rank_versions(versions: DataFrame) -> DataFrame:
    """Every distinct version marked 'keep' (the winner) or 'discard'."""
    distinct = distinct_versions(versions)
    winners = distinct.groupBy(*TITLE_KEY).agg(
        F.min_by("version_id", _winner_order()).alias("winner_id")
    )
    joined = distinct.join(winners, TITLE_KEY)
    decision = F.when(F.col("version_id") == F.col("winner_id"), "keep").otherwise("discard")
    return joined.select(
        *TITLE_KEY, "version_id", "replica_rank", "revid", decision.alias("decision")
    )


def discarded_versions(versions: DataFrame) -> DataFrame:
    """The versions a reconciliation drops, each with the winner that replaces it.

    Columns: site, title, version_id, replica_rank, revid, winner_version_id,
    winner_revid.  Titles with a single version drop nothing.  HTML is not
    carried: the list says what goes, and the winner's content is in the
    clean corpus.
    """
    distinct = distinct_versions(versions)
    winners = distinct.groupBy(*TITLE_KEY).agg(
        F.min_by(F.struct("version_id", "revid"), _winner_order()).alias("w")
    )
    joined = distinct.join(winners, TITLE_KEY)
    return joined.where(F.col("version_id") != F.col("w.version_id")).select(
        *TITLE_KEY,
        "version_id",
        "replica_rank",
        "revid",
        F.col("w.version_id").alias("winner_version_id"),
        F.col("w.revid").alias("winner_revid"),
    )


def union_conflict_aliases(versions: DataFrame) -> DataFrame:
    """Alias union of every conflicted title (bare aliases are not pruned here)."""
    summary = title_summary(distinct_versions(versions)).where("n_versions > 1")
    return summary.select(*TITLE_KEY, F.col("all_aliases").alias("aliases"))


def conflict_report(versions: DataFrame) -> DataFrame:
    """Per conflicted title: extra versions and revids, aliases gained, default win."""
    return _report(title_summary(distinct_versions(versions)))


def _report(summary: DataFrame) -> DataFrame:
    return summary.where("n_versions > 1").select(
        *TITLE_KEY,
        (F.col("n_versions") - 1).alias("extra_versions"),
        F.greatest(F.col("n_revids") - 1, F.lit(0)).cast("long").alias("extra_revids"),
        (F.size("all_aliases") - F.size("default.aliases")).cast("long").alias("aliases_gained"),
        (F.col("winner.version_id") == F.col("default.version_id")).alias("won_by_default"),
    )


def reconcile(
    versions: DataFrame, start: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve replica conflicts, of titles from ``start`` on if it is given.

    Returns (clean, discarded, report): one clean row per title with the
    winner's content and the union of all versions' aliases; the versions that
    lost; and the per-title conflict report.  Unconflicted titles pass through
    with ``discarded`` 0.  So do titles before ``start``, with one row for each of
    their versions; they are left for another run.
    """
    earlier = None
    if start is not None:
        earlier = versions.where(F.col("title") < start)
        versions = versions.where(F.col("title") >= start)
    distinct = distinct_versions(versions)
    summary = title_summary(distinct)
    winners = summary.select(
        *TITLE_KEY,
        F.col("winner.version_id").alias("version_id"),
        F.struct("winner.revid", "all_aliases", "n_versions").alias("title_facts"),
    )
    # Grouping by the join's keys keeps the winners' HTML where the join put it.
    copies = versions.join(winners, VERSION_KEY)
    clean = copies.groupBy(*VERSION_KEY).agg(
        _lowest_copy("html").alias("v"), F.any_value("title_facts").alias("t")
    ).select(
        *VERSION_KEY,
        "t.revid",
        "v.html",
        F.col("t.all_aliases").alias("aliases"),
        "t.n_versions",
        (F.col("t.n_versions") - 1).alias("discarded"),
    )
    if earlier is not None:
        left = union_replicas(earlier).select(
            *VERSION_KEY,
            "revid",
            "html",
            normalize_aliases(F.col("aliases")).alias("aliases"),
            F.lit(1).cast("long").alias("n_versions"),
            F.lit(0).cast("long").alias("discarded"),
        )
        clean = clean.unionByName(left)
    losers = distinct.select(*VERSION_KEY).join(winners, VERSION_KEY, "left_anti")
    lost = union_replicas(versions.join(losers, VERSION_KEY, "left_semi"))
    return clean, lost, _report(summary)


def reconcile_replicas(versions: DataFrame) -> DataFrame:
    """The clean corpus of :func:`reconcile`."""
    return reconcile(versions)[0]


def reconcile_from_start(versions: DataFrame, start: str) -> DataFrame:
    """The clean corpus from ``start`` on, and the versions of earlier titles as they are."""
    return reconcile(versions, start)[0]


def write_reconciled(versions: DataFrame, out: str, start: str | None = None) -> dict[str, str]:
    """Write the clean corpus, the discarded versions and the report under ``out``.

    ``start`` is the first title to reconcile, to go on after an earlier run; the versions
    of earlier titles are in the clean corpus too.
    """
    clean, lost, report = reconcile(versions, start)
    paths = {
        "clean": f"{out}/clean",
        "discarded": f"{out}/discarded",
        "report": f"{out}/report",
    }
    write_by_site(clean, paths["clean"])
    lost.write.mode("errorifexists").parquet(paths["discarded"])
    report.write.mode("errorifexists").parquet(paths["report"])
    return paths
