"""Corpus upkeep, retried and descending syncs, and sessions of many wikis.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mirrorsync import jobs
from mirrorsync.operators.sessions import with_retries
from mirrorsync.plans import sync as sy
from mirrorsync.plans import writers
from mirrorsync.plans.upkeep import apply_renders, discarded_in_merge, merge_mirror_dump, repair_corpus
from mirrorsync.sources.tables import Tables
from mirrorsync.streaming.renders import apply_landed_renders

ARTICLES = (
    "site string, title string, revid long, html string, aliases array<struct<title string, fragment string>>, "
    "payload map<string, string>, stored_at timestamp"
)
PAGES = "site string, title string, namespace int, is_redirect boolean, revid long"
EDGES = "site string, from_title string, to_title string, fragment string"
NOW = datetime(2024, 4, 1, tzinfo=timezone.utc)
both_folders = pytest.mark.parametrize("folder", ["sf001", "odd"])


def pairs(aliases) -> set:
    return {(a.title, a.fragment or None) for a in aliases or []}


def in_order(aliases: set) -> list:
    return sorted(aliases, key=lambda a: (a[0], a[1] is not None, a[1] or ""))


def parsed(text: str) -> dict:
    try:
        found = json.loads(text)
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def usable_renders(t: Tables) -> dict:
    """(site, title) -> revid, fetched_at, fetch_id and HTML of each usable render."""
    found = defaultdict(list)
    for r in t.render_log.collect():
        page = parsed(r.response).get("parse")
        if isinstance(page, dict) and isinstance(page.get("title"), str) and type(page.get("revid")) is int:
            html = page["text"].get("*") if isinstance(page.get("text"), dict) else None
            if isinstance(html, str):
                found[r.site, page["title"]].append((page["revid"], r.fetched_at, r.fetch_id, html))
    return found


def article_pages(t: Tables) -> dict:
    return {(r.site, r.title): r.revid for r in t.source_pages.collect() if not r.is_redirect}


@both_folders
def test_repaired_corpora_hold_only_pages_and_current_aliases(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    current = {(r.site, r.title): pairs(r.aliases) for r in jobs.collect_aliases(spark, base).collect()}
    pages, want = article_pages(t), {}
    for a in t.articles.collect():
        key = a.site, a.title
        if key in pages:
            now, before = current.get(key, set()), pairs(a.aliases)
            want[key] = (a.revid, in_order(now), len(now - before), len(before - now))
    repaired = repair_corpus(t.articles, t.source_pages, t.redirect_edges)
    found = {(r.site, r.title): (r.revid, [tuple(a) for a in r.aliases], r.n_added, r.n_removed) for r in repaired.collect()}
    assert found == want
    again = repair_corpus(repaired.drop("n_added", "n_removed"), t.source_pages, t.redirect_edges)
    assert again.count() == len(found) and again.where("n_added + n_removed > 0").count() == 0


@both_folders
def test_rebuilt_corpora_take_the_highest_rendered_revision(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    current = {(r.site, r.title): in_order(pairs(r.aliases)) for r in jobs.collect_aliases(spark, base).collect()}
    pages = article_pages(t)
    best = {k: max(v) for k, v in usable_renders(t).items() if k in pages}
    want = {k: (b[0], b[3], current.get(k, []), b[0] == pages[k]) for k, b in best.items()}
    found = jobs.rebuild_corpus(spark, base).collect()
    assert len(found) == len(want)
    assert {(r.site, r.title): (r.revid, r.html, [tuple(a) for a in r.aliases], r.is_current) for r in found} == want


@both_folders
def test_merged_dumps_keep_the_highest_revision_and_all_aliases(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    versions = defaultdict(list)
    for a in t.articles.collect():
        rank = (a.revid is None, -(a.revid or 0), 0)
        versions[a.site, a.title].append((rank, a.revid, a.html, pairs(a.aliases), "corpus"))
    for site, line in {(r.site, r.line) for r in t.doc_dump.collect()}:
        doc = parsed(line)
        title = doc.get("_id")
        if isinstance(title, str) and not title.startswith("_design/"):
            parse = doc.get("parse") or {}
            aliases = {(a, None) if isinstance(a, str) else (a[0], a[1] or None) for a in doc.get("aliases") or []}
            revid, rev = parse.get("revid"), doc.get("_rev")
            rank = (revid is None, -(revid or 0), 1, rev is None, rev or "", line)
            versions[site, title].append((rank, revid, (parse.get("text") or {}).get("*"), aliases, "dump"))
    want = {}
    for key, all_of in versions.items():
        _, revid, html, _, origin = min(all_of, key=lambda v: v[0])
        want[key] = (revid, html, in_order(set().union(*(v[3] for v in all_of))), origin, len(all_of))
    found = jobs.merge_mirror_dump(spark, base).collect()
    assert len(found) == len(want)
    assert {(r.site, r.title): (r.revid, r.html, [tuple(a) for a in r.aliases], r.origin, r.n_versions) for r in found} == want
    merged = merge_mirror_dump(t.articles, t.doc_dump, NOW)
    assert discarded_in_merge(merged, t.articles, t.doc_dump).count() == sum(len(v) - 1 for v in versions.values())


@both_folders
def test_landed_renders_complete_the_corpus(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    pages = article_pages(t)
    fitting = {k: [r for r in v if r[0] == pages.get(k)] for k, v in usable_renders(t).items()}
    want = {(r.site, r.title): (r.revid, r.html, False) for r in t.articles.collect()}
    for key, renders in fitting.items():
        if renders and want.get(key, (None,))[0] != pages[key]:
            want[key] = (max(renders)[0], max(renders)[3], True)
    found = jobs.apply_landed_renders(spark, base).collect()
    assert len(found) == len(want) and {(r.site, r.title): (r.revid, r.html, r.applied) for r in found} == want


def test_renders_may_land_in_any_order_and_apply_once(spark, scratch):
    def response(title: str, revid: int, html: str, **more) -> str:
        return json.dumps({"parse": {"title": title, "revid": revid, "text": {"*": html}} | more})

    log = [
        (1, response("A", 2, "early")), (2, response("A", 2, "late", new="x")), (3, response("A", 3, "other revision")),
        (4, response("B", 1, "b")), (5, '{"error": {"code": "gone"}}'), (6, "{"), (7, response("R", 1, "redirect")), (8, response("C", 1, "c")),
    ]
    rows = spark.createDataFrame([(i, "s", "asked", text) for i, text in log], "fetch_id long, site string, requested_title string, response string")
    rows = rows.withColumn("fetched_at", F.timestamp_seconds("fetch_id"))
    articles = spark.createDataFrame(
        [("s", "A", 9, "old", [("x", None)], {"new": "1", "kept": "2"}, NOW), ("s", "B", 1, None, None, None, NOW), ("s", "D", None, None, None, None, NOW)], ARTICLES
    )
    pages = spark.createDataFrame([("s", "A", 0, False, 2), ("s", "B", 0, False, 1), ("s", "R", 0, True, 1), ("s", "C", 4, False, 1)], PAGES)
    inputs = sy.SyncInputs(pages, spark.createDataFrame([], EDGES), articles)
    path = f"{scratch}/log"
    rows.where("fetch_id IN (2, 5)").coalesce(1).write.parquet(path)
    first = apply_landed_renders(spark, path, inputs, f"{scratch}/stream")
    assert [r.title for r in first.where("applied").collect()] == ["A"]
    rows.where("fetch_id NOT IN (2, 5)").repartition(3).write.mode("append").parquet(path)
    corpus = apply_landed_renders(spark, path, inputs, f"{scratch}/stream", max_files_per_trigger=1)
    found = {r.title: (r.revid, r.html, r.applied) for r in corpus.collect()}
    assert found == {"A": (2, "late", True), "B": (1, None, False), "C": (1, "c", True), "D": (None, None, False)}
    a = corpus.where("title = 'A'").first()
    assert pairs(a.aliases) == {("x", None)} and a.payload == {"new": '"x"', "kept": "2"}
    rejects = spark.read.parquet(f"{scratch}/stream/rejects")
    assert sorted((r.fetch_id, r.reason) for r in rejects.collect()) == [(5, "error"), (6, "malformed")]
    done = sy.SyncInputs(pages, inputs.redirect_edges, corpus.drop("applied"), render_log=rows)
    assert apply_renders(done).where("applied").count() == 0


def test_a_descending_sync_takes_the_highest_title_first(spark, sf001):
    pages = spark.createDataFrame([("s", t, 0, t != "M", 1) for t in ("K", "L", "M", "N")], PAGES)
    edges = spark.createDataFrame([("s", t, "M", None) for t in ("K", "L", "N")], EDGES)
    text = json.dumps({"parse": {"title": "M", "revid": 1, "text": {"*": ""}}})
    log = spark.createDataFrame([(1, "s", "M", text, NOW)], "fetch_id long, site string, requested_title string, response string, fetched_at timestamp")
    inputs = sy.SyncInputs(pages, edges, spark.createDataFrame([], ARTICLES), log)
    requests = sy.listing_requests(pages, start="M", descending=True)
    for descending, first in (True, "M"), (False, "K"):
        found = {r.title: r.outcome for r in sy.plan_sync(requests, inputs, descending=descending).outcomes.collect()}
        assert found == dict.fromkeys("KLM", "up_to_date") | {first: "new"}
    full = jobs.full_sync(spark, sf001).where(F.col("title") <= "M")
    down = jobs.descending_sync(spark, sf001)
    decided = ["site", "title", "target", "reason", "stored_revid", "source_revid"]
    assert sorted(map(repr, down.select(decided).collect())) == sorted(map(repr, full.select(decided).collect()))


def test_titles_are_tried_again_if_their_last_outcome_was_a_failure(spark, sf001):
    rows = [("A", 1, "error"), ("A", 2, "new"), ("B", 1, "new"), ("B", 2, "failed_redirect"), (" C ", 1, "error"), ("D", 1, "not_found"), ("E", 1, "new"), ("E", 1, "error")]
    outcomes = spark.createDataFrame([("s", *r) for r in rows], "site string, title string, at long, outcome string")
    outcomes = outcomes.withColumn("processed_at", F.timestamp_seconds("at"))
    requests = spark.createDataFrame([("s", "A"), ("s", "B"), ("t", "E")], "site string, title string")
    found = {(r.site, r.title): r.is_retry for r in with_retries(requests, outcomes).collect()}
    assert found == {("s", "A"): False, ("s", "B"): True, ("s", " C "): True, ("s", "E"): True, ("t", "E"): False}
    listed = {(r.site, r.title): r.outcome for r in jobs.title_list_sync(spark, sf001).collect()}
    tried = {(r.site, r.title): r.outcome for r in jobs.retry_failed_sync(spark, sf001).collect()}
    assert listed.keys() < tried.keys()


def test_a_sync_that_deletes_leaves_unrequested_articles(spark, sf001):
    t = Tables(spark, sf001)
    gone = {(r.site, r.title) for r in jobs.title_list_sync(spark, sf001).where("outcome = 'not_found'").collect()}
    new = {(r.site, r.target) for r in jobs.title_list_sync(spark, sf001).where("outcome = 'new'").collect()}
    stored = {(r.site, r.title) for r in t.articles.select("site", "title").collect()}
    found = [(r.site, r.title) for r in jobs.delete_missing_sync(spark, sf001).collect()]
    assert gone & stored and len(found) == len(set(found)) and set(found) == stored - gone | new


def test_session_records_count_every_outcome_once(spark, sf001):
    t = Tables(spark, sf001)
    totals = defaultdict(dict)
    for r in jobs.sync_totals(spark, sf001).collect():
        totals[r.site][f"n_{r.outcome}"] = r.n
    started = jobs.start_sync_sessions(spark, sf001).collect()
    assert sorted(r.site for r in started) == sorted({r.name for r in jobs.normalize_sites(spark, sf001).collect()})
    for r in started:
        assert {k: v for k, v in r.asDict().items() if k.startswith("n_") and v} == totals.get(r.site, {})
        assert (r.last_title is None) == (r.site not in totals)

    down = defaultdict(set)
    for r in t.source_pages.where("namespace = 0 AND title <= 'M'").collect():
        down[r.site].add(r.title)
    before = {r.session_id: r for r in jobs.session_counters(spark, sf001).collect()}
    for r in jobs.resume_named_sessions(spark, sf001).collect():
        counts = {k: v for k, v in r.asDict().items() if k.startswith("n_") and k != "n_requested"}
        earlier = sum(before[r.session_id][k] for k in counts) if r.session_id in before else 0
        assert sum(counts.values()) == r.n_requested + earlier
        namespace = t.sync_sessions.where(F.col("session_id") == r.session_id).first().namespace
        if not namespace:
            assert r.n_requested == len(down[r.site]) and (not down[r.site] or r.last_title == min(down[r.site]))


def test_upkeep_is_written_so_that_syncs_can_go_on(spark, sf001, scratch):
    t = Tables(spark, sf001)
    inputs = sy.SyncInputs(t.source_pages, t.redirect_edges, t.articles, t.render_log)
    read = spark.read.parquet
    columns = set(t.articles.columns)

    repaired = writers.write_repaired_corpus(t.articles, t.source_pages, t.redirect_edges, f"{scratch}/repair")
    kept, dropped = read(repaired["corpus"]), read(repaired["dropped"])
    assert set(kept.columns) == columns and kept.count() + dropped.count() == t.articles.count()
    assert {r.reason for r in dropped.collect()} == {"missing", "redirect"}

    merged = writers.write_merged_dump(t.articles, t.doc_dump, f"{scratch}/merge", NOW)
    assert set(read(merged["corpus"]).columns) == columns
    assert read(merged["rejects"]).count() == jobs.dump_rejects(spark, sf001).count()
    assert read(merged["discarded"]).count() > 0

    rebuilt = read(writers.write_rebuilt_corpus(inputs, f"{scratch}/rebuild"))
    assert set(rebuilt.columns) == columns
    after = sy.plan_sync(sy.listing_requests(t.source_pages), sy.SyncInputs(t.source_pages, t.redirect_edges, rebuilt, t.render_log), whole_listing=True)
    assert after.outcomes.where("outcome IN ('new', 'updated')").count() == 0

    log = f"{scratch}/outcomes"
    first = writers.write_first_syncs(t.wikis, t.sync_sessions, inputs, f"{scratch}/first", log, NOW)
    sessions = read(first["sessions"])
    added = sessions.join(t.sync_sessions, "session_id", "left_anti")
    assert sessions.schema.names == t.sync_sessions.columns and added.count() == jobs.start_sync_sessions(spark, sf001).count()
    assert read(log).join(added, "session_id", "left_anti").count() == 0
    assert read(log).count() == read(log).select("site", "title").distinct().count() > 0
