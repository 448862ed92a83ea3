"""Physical plans of every named job stay on the JVM and avoid all-pairs joins.

Each job is planned over the smallest table folder and its physical plan is
searched for Python evaluation nodes and for joins that pair every row with
every other.  The revision diff must not read article HTML at all.
"""

from __future__ import annotations

import inspect
import os
import re
from dataclasses import replace

import pytest

from mirrorsync import jobs
from mirrorsync.operators.redirects import redirect_closure, redirect_nodes, requested_nodes, resolve_all
from mirrorsync.plans import sync as sy
from mirrorsync.plans.writers import write_render_ingest
from mirrorsync.sources.renders import latest_renders, parse_renders
from mirrorsync.sources.tables import Tables

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)
FORBIDDEN = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def smallest() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_all_pairs_nodes(spark, smallest, name):
    plan = _plan(getattr(jobs, name)(spark, smallest))
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}\n{plan}"


def test_revision_diff_reads_no_html(spark, smallest):
    plan = _plan(jobs.diff_revisions(spark, smallest))
    scans = [line for line in plan.splitlines() if "articles.parquet" in line]
    assert scans
    assert all("html" not in line for line in scans), scans


def test_full_sync_outcomes_read_no_html_from_the_corpus(spark, smallest):
    plan = _plan(jobs.full_sync(spark, smallest))
    scans = [line for line in plan.splitlines() if "articles.parquet" in line]
    assert scans
    assert all("html" not in line for line in scans), scans


def test_sync_with_typed_renders_parses_no_json_and_reads_no_html(spark, smallest, scratch):
    t = Tables(spark, smallest)
    paths = write_render_ingest(t.render_log, f"{scratch}/ingest")
    inputs = sy.SyncInputs(t.source_pages, t.redirect_edges, t.articles, t.render_log)
    typed = replace(inputs, renders=spark.read.parquet(paths["renders"]))
    requests = sy.listing_requests(t.source_pages)
    outcomes = sy.outcomes_of(sy.plan_sync(requests, typed))
    plan = _plan(outcomes)
    assert "parse_json" not in plan.lower() and "html" not in plan, plan
    want = sy.outcomes_of(sy.plan_sync(requests, inputs))
    assert sorted(map(repr, outcomes.collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize(
    "name",
    ["find_conflicts", "rank_versions", "discarded_versions", "conflict_report", "union_conflict_aliases"],
)
def test_replica_decisions_read_no_html(spark, smallest, name):
    plan = _plan(getattr(jobs, name)(spark, smallest))
    scans = [line for line in plan.splitlines() if "article_versions.parquet" in line]
    assert scans
    assert all("html" not in line for line in scans), scans


def test_corpus_rewrite_keeps_untouched_html_in_place(spark, smallest):
    # The changed keys are few here, so untouched articles must be filtered
    # against broadcast keys rather than shuffled with their HTML.
    plan = _plan(jobs.upsert_articles(spark, smallest))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan, plan
    anti = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert all("BroadcastHashJoin" in line for line in anti), anti


@pytest.mark.parametrize("stored", [False, True])
def test_render_content_is_fetched_by_id_in_ranges(spark, sf001, scratch, monkeypatch, stored):
    """However many revisions change, only the chosen renders' HTML leaves the task that reads it."""
    t = Tables(spark, sf001)
    inputs = sy.SyncInputs(t.source_pages, t.redirect_edges, t.articles, t.render_log)
    if stored:
        inputs = replace(inputs, renders=spark.read.parquet(write_render_ingest(t.render_log, scratch + "/in")["renders"]))
    want = latest_renders(parse_renders(t.render_log)).select("site", "title", "revid", "fetch_id", "html")
    monkeypatch.setattr(sy, "FETCH_LIMIT", 100)
    found = sy.renders_for(inputs, want.select("site", "title", "revid")).select(want.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    plan = _plan(found)
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert len(semi) > 3 and all("BroadcastHashJoin" in line for line in semi), plan
    assert "SortMergeJoin" not in plan, plan


@pytest.mark.parametrize("name", ["rebuild_corpus", "attach_renders"])
def test_render_content_is_never_broadcast(spark, smallest, capsys, name):
    """However small Spark takes the content to be, it does not pass through the driver."""
    getattr(jobs, name)(spark, smallest).explain("formatted")
    sent = re.findall(r"^\(\d+\) BroadcastExchange\n.*", capsys.readouterr().out, re.M)
    assert sent and all("html" not in part for part in sent), sent


def test_keys_of_landed_renders_are_not_broadcast(spark, smallest):
    """There is one for each render, and Spark takes what it parses from JSON for far smaller than it is."""
    lines = _plan(jobs.fetch_manifest(spark, smallest)).splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    sent = [i for i, line in enumerate(lines) if "BroadcastExchange" in line]
    assert sent
    for i in sent:
        end = next((k for k in range(i + 1, len(lines)) if depths[k] <= depths[i]), len(lines))
        assert "parseJson" not in "".join(lines[i:end]), lines[i:end]


def test_a_sync_looks_up_only_what_its_requests_lead_to(spark, sf001):
    t = Tables(spark, sf001)
    walked = resolve_all(t.source_pages, t.redirect_edges).where("status = 'resolved' AND hops > 1").orderBy("title").limit(5).collect()
    requests = spark.createDataFrame([(r.site, r.title) for r in walked], "site string, title string")
    nodes = requested_nodes(requests, t.source_pages, t.redirect_edges).collect()
    passed = {(r.site, a.title) for r in walked for a in r.path} | {(r.site, r.target) for r in walked}
    assert sorted((n.site, n.title) for n in nodes) == sorted(passed)


def _kept(monkeypatch, frame) -> list:
    """The plan and the number of rows of each checkpoint made from now on."""
    kept, checkpoint = [], frame.checkpoint

    def noted(df, eager=True):
        out = checkpoint(df, eager)
        kept.append((_plan(df), out.count()))
        return out

    monkeypatch.setattr(frame, "checkpoint", noted)
    return kept


def test_redirect_rounds_leave_out_what_no_redirect_leads_to(spark, monkeypatch):
    rows = [("s", "Page", False, None, None), ("s", "A", True, "B", None), ("s", "B", True, "C", "x"), ("s", "C", True, "Page", None)]
    rows += [("s", f"Direct {i}", True, "Page", None) for i in range(20)] + [("s", "Lost", True, "Gone", None), ("s", "Loop", True, "Loop", None)]
    rows += [("s", None, True, None, None), (None, "A", True, "B", None), (None, "B", False, None, None)]
    nodes = spark.createDataFrame(rows, "site string, title string, is_redirect boolean, to_title string, fragment string")
    kept = _kept(monkeypatch, type(nodes))
    found = {(r.site, r.title): (r.status, r.target, r.hops, r.path and [tuple(a) for a in r.path]) for r in redirect_closure(nodes).collect()}
    assert [n for _, n in kept] == [27, 4, 4, 4, 4]  # A, B, C and Loop go on
    assert len(found) == 27
    assert found["s", "A"] == ("resolved", "Page", 3, [("A", None), ("B", "x"), ("C", None)])
    assert found["s", "Direct 7"] == ("resolved", "Page", 1, [("Direct 7", None)])
    assert found["s", "Lost"][0] == "dangling" and found["s", "Loop"][0] == "failed"
    assert found["s", None][0] == "no_edge" and found[None, "A"][0] == "dangling"


def test_redirects_are_resolved_with_two_shuffles_of_the_listing(spark, smallest, monkeypatch):
    t = Tables(spark, smallest)
    nodes = redirect_nodes(t.source_pages, t.redirect_edges)
    kept = _kept(monkeypatch, type(nodes))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        redirect_closure(nodes)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    reads = [line for plan, _ in kept for line in plan.splitlines() if "FileScan" in line and "source_pages.parquet" in line]
    assert len(reads) == 2
