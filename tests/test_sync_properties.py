"""Properties a sync and a reconciliation must have, whatever the data.

* A second sync over the corpus the first one wrote changes no content.
* Every distinct request gets exactly one outcome.
* Results do not depend on how many shuffle partitions there are.
* Sites never affect each other.
* Syncing the listing in two title ranges, one after the other (as a resumed
  session does), leaves the same corpus as one full run.
* Reconciling an already reconciled table changes nothing.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.operators import conflicts as cf
from mirrorsync.plans import sync as sy
from mirrorsync.sources.tables import Tables

T1 = datetime(2024, 4, 1, tzinfo=timezone.utc)
T2 = datetime(2024, 4, 2, tzinfo=timezone.utc)


def _inputs(t: Tables, articles: DataFrame | None = None) -> sy.SyncInputs:
    return sy.SyncInputs(
        source_pages=t.source_pages,
        redirect_edges=t.redirect_edges,
        articles=t.articles if articles is None else articles,
        render_log=t.render_log,
    )


def _rows(df: DataFrame, drop: tuple[str, ...] = ()) -> Counter:
    cols = [c for c in df.columns if c not in drop]
    shown = df.select(
        *[
            F.to_json(c).alias(c) if c in ("aliases", "payload") else F.col(c)
            for c in cols
        ]
    )
    return Counter(map(tuple, shown.collect()))


def _write_corpus(result: sy.SyncResult, stored_at: datetime) -> DataFrame:
    folder = tempfile.mkdtemp(prefix="corpus-")
    sy.next_corpus(result, stored_at=stored_at).write.mode("overwrite").parquet(folder)
    return result.inputs.articles.sparkSession.read.parquet(folder)


@pytest.fixture(scope="module")
def tables(spark, sf001) -> Tables:
    return Tables(spark, sf001)


@pytest.fixture(scope="module")
def first_run(tables):
    result = sy.plan_sync(sy.listing_requests(tables.source_pages), _inputs(tables))
    return result, _write_corpus(result, T1)


def test_second_sync_changes_no_content(tables, first_run):
    _result, corpus = first_run
    again = sy.plan_sync(sy.listing_requests(tables.source_pages), _inputs(tables, corpus))
    outcomes = Counter(r.outcome for r in sy.outcomes_of(again).collect())
    assert outcomes["new"] == 0 and outcomes["updated"] == 0
    # Content is unchanged.  Write times may move: an incoming bare alias that
    # a stored fragment alias shadows still counts as new, so that article is
    # written again with the same aliases.
    assert _rows(sy.next_corpus(again, stored_at=T2), drop=("stored_at",)) == _rows(
        corpus, drop=("stored_at",)
    )


def test_every_distinct_request_gets_one_outcome(tables, first_run):
    result, _corpus = first_run
    requests = sy.listing_requests(tables.source_pages)
    per_site = {r.site: r.n for r in requests.groupBy("site").agg(F.count("*").alias("n")).collect()}
    totals: Counter = Counter()
    for r in sy.sync_totals(result).collect():
        totals[r.site] += r.n
    assert dict(totals) == per_site
    keys = sy.outcomes_of(result).groupBy("site", "title").count().where("count > 1")
    assert keys.count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, tables):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    seen = []
    try:
        for n in ("3", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            result = sy.plan_sync(sy.listing_requests(tables.source_pages), _inputs(tables))
            seen.append(_rows(sy.outcomes_of(result)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert seen[0] == seen[1]


def test_sites_do_not_affect_each_other(spark, tables, first_run):
    result, _corpus = first_run
    site = (
        tables.source_pages.groupBy("site").count().orderBy(F.desc("count"), "site").first().site
    )
    alone = sy.SyncInputs(
        *[
            df.where(F.col("site") == site)
            for df in (
                tables.source_pages,
                tables.redirect_edges,
                tables.articles,
                tables.render_log,
            )
        ]
    )
    requests = sy.listing_requests(alone.source_pages)
    by_itself = sy.outcomes_of(sy.plan_sync(requests, alone))
    together = sy.outcomes_of(result).where(F.col("site") == site)
    assert _rows(by_itself) == _rows(together)


def test_two_title_ranges_in_turn_equal_one_full_run(tables, first_run):
    _result, full_corpus = first_run
    requests = sy.listing_requests(tables.source_pages)
    low = requests.where(F.col("title") < "M")
    high = requests.where(F.col("title") >= "M")
    first = sy.plan_sync(low, _inputs(tables))
    middle = _write_corpus(first, T1)
    second = sy.plan_sync(high, _inputs(tables, middle))
    final = _write_corpus(second, T1)
    assert _rows(final, drop=("stored_at",)) == _rows(full_corpus, drop=("stored_at",))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciling_twice_equals_reconciling_once(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    versions = spark.read.parquet(os.path.join(base, "article_versions.parquet"))
    clean, _lost, _report = cf.reconcile(versions)
    as_versions = clean.select(
        "site",
        "title",
        "version_id",
        F.lit(0).cast("int").alias("replica_rank"),
        "revid",
        "html",
        "aliases",
    )
    again, lost_again, report_again = cf.reconcile(as_versions)
    key = ("site", "title", "version_id", "revid", "html", "aliases")
    assert _rows(again.select(*key)) == _rows(clean.select(*key))
    assert lost_again.count() == 0 and report_again.count() == 0
