"""Small hand-built cases for each operator's edge behaviour.

Every input here is made up for the test: a handful of rows per table, with
the odd cases (cycles, missing pages, shadowed aliases, ties) spelled out.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mirrorsync.functions.text import rewrite_links
from mirrorsync.functions.timestamps import wiki_cutoff
from mirrorsync.operators import changes as ch
from mirrorsync.operators import conflicts as cf
from mirrorsync.operators import corpus as co
from mirrorsync.operators import redirects as rd
from mirrorsync.plans import sync as sy
from mirrorsync.sources import siteinfo as si
from mirrorsync.sources import sites as st

SITE = "wiki-test"
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)

PAGES = (
    "page_id BIGINT, site STRING, title STRING, namespace INT, revid BIGINT, "
    "is_redirect BOOLEAN, touched TIMESTAMP"
)
EDGES = "site STRING, from_title STRING, to_title STRING, fragment STRING"
ALIASES = "ARRAY<STRUCT<title: STRING, fragment: STRING>>"
ARTICLES = (
    f"site STRING, title STRING, revid BIGINT, html STRING, aliases {ALIASES}, "
    "payload MAP<STRING, STRING>, stored_at TIMESTAMP"
)
RENDERS = "fetch_id BIGINT, site STRING, requested_title STRING, fetched_at TIMESTAMP, response STRING"
CHANGES = (
    "rcid BIGINT, site STRING, ts TIMESTAMP, title STRING, namespace INT, revid BIGINT, "
    "old_revid BIGINT, change_type STRING, is_minor BOOLEAN, is_anon BOOLEAN, "
    "is_bot BOOLEAN, is_redirect BOOLEAN, comment STRING"
)
VERSIONS = (
    f"site STRING, title STRING, version_id STRING, replica_rank INT, revid BIGINT, "
    f"html STRING, aliases {ALIASES}"
)


def pages(spark, rows):
    """rows: (title, revid, is_redirect)."""
    data = [(i, SITE, t, 0, r, red, T0) for i, (t, r, red) in enumerate(rows)]
    return spark.createDataFrame(data, PAGES)


def edges(spark, rows):
    """rows: (from, to, fragment)."""
    return spark.createDataFrame([(SITE, a, b, f) for a, b, f in rows], EDGES)


def articles(spark, rows):
    """rows: (title, revid, aliases as [(title, fragment)])."""
    data = [(SITE, t, r, f"<p>{t}</p>", a, {}, T0) for t, r, a in rows]
    return spark.createDataFrame(data, ARTICLES)


def renders(spark, rows):
    """rows: (title, revid) of landed parse responses."""
    data = [
        (
            i,
            SITE,
            t,
            T0,
            json.dumps({"parse": {"title": t, "revid": r, "text": {"*": f"<p>{t} {r}</p>"}}}),
        )
        for i, (t, r) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RENDERS)


def alias_set(row_aliases):
    return {(a["title"], a["fragment"]) for a in row_aliases}


# Site info and site addresses --------------------------------------------------


@pytest.mark.parametrize(
    "general, want",
    [
        ({"server": "//simple.wikipedia.org"}, "http://simple.wikipedia.org"),
        ({"server": "https://en.wikipedia.org"}, "https://en.wikipedia.org"),
        ({}, ""),
        ({"server": "localhost:8080"}, "http://localhost:8080"),
    ],
)
def test_server_url_is_made_absolute(spark, general, want):
    df = spark.createDataFrame([(json.dumps(general),)], "g STRING")
    assert df.select(si.normalize_server(F.col("g"))).first()[0] == want


def test_site_addresses_get_scheme_host_and_name(spark):
    wikis = spark.createDataFrame(
        [(1, "wiki.example.org", None, T0), (2, "http://a.org:8080/w", None, T0),
         (3, "https://b.org", "custom", T0)],
        "wiki_id INT, address STRING, name_override STRING, added_at TIMESTAMP",
    )
    got = {r.wiki_id: (r.scheme, r.host, r.name) for r in st.normalize_sites(wikis).collect()}
    assert got == {
        1: ("https", "wiki.example.org", "wiki-example-org"),
        2: ("http", "a.org:8080", "a-org:8080"),
        3: ("https", "b.org", "custom"),
    }


def test_incoming_site_info_sections_replace_stored_ones_whole(spark):
    schema = "site STRING, sections MAP<STRING, STRING>"
    stored = spark.createDataFrame([(SITE, {"general": '{"a":1}', "note": "{}"})], schema)
    incoming = spark.createDataFrame([(SITE, {"general": '{"b":2}'})], schema)
    row = si.upsert_siteinfo(stored, incoming).first()
    assert row.sections == {"general": '{"b":2}', "note": "{}"}


def test_unusable_site_info_responses_are_rejected_with_a_reason(spark):
    # Made-up responses: one usable, one truncated, one not an object, one
    # without a query object.
    log = spark.createDataFrame(
        [
            (1, SITE, T0, '{"query": {"general": {"server": "//w.org"}}}'),
            (2, SITE, T0, '{"query": {"general": '),
            (3, SITE, T0, '["query"]'),
            (4, SITE, T0, '{"error": {"code": "x"}}'),
        ],
        "fetch_id BIGINT, site STRING, fetched_at TIMESTAMP, response STRING",
    )
    got = {r.fetch_id: r.reason for r in si.siteinfo_rejects(log).collect()}
    assert got == {2: "malformed", 3: "malformed", 4: "no_query"}
    assert [r.fetch_id for r in si.read_siteinfo(log).collect()] == [1]


# Change feed ------------------------------------------------------------------


def test_partial_wiki_timestamps_are_padded_and_checked():
    assert wiki_cutoff(since="20240102") == datetime(2024, 1, 2, tzinfo=timezone.utc)
    assert wiki_cutoff(since="202401021") == datetime(2024, 1, 2, 10, tzinfo=timezone.utc)
    for bad in ("2024", "20241302", "2024-01-02"):
        with pytest.raises(ValueError):
            wiki_cutoff(since=bad)


def _change(rcid, title, ts_hour, revid, minor=False, ctype="edit"):
    ts = datetime(2024, 1, 2, ts_hour, tzinfo=timezone.utc)
    return (rcid, SITE, ts, title, 0, revid, None, ctype, minor, False, False, False, "")


def test_a_minor_edit_after_a_normal_one_hides_the_page(spark):
    feed = spark.createDataFrame(
        [_change(1, "A", 1, 10), _change(2, "A", 2, 11, minor=True), _change(3, "B", 1, 20)],
        CHANGES,
    )
    kept = ch.filter_changes(ch.latest_changes(feed))
    assert [r.title for r in kept.collect()] == ["B"]


def test_a_change_without_revid_on_an_unstored_title_is_dropped(spark):
    feed = spark.createDataFrame([_change(1, "A", 1, None), _change(2, "B", 1, 5)], CHANGES)
    stored = articles(spark, [("B", 4, [])])
    unseen = ch.unseen_changes(ch.filter_changes(ch.latest_changes(feed)), stored)
    assert [r.title for r in unseen.collect()] == ["B"]


# Redirects ------------------------------------------------------------------------


def test_each_alias_keeps_the_fragment_of_its_own_edge(spark):
    src = pages(spark, [("A", 1, True), ("B", 2, True), ("C", 3, False)])
    e = edges(spark, [("A", "B", "x"), ("B", "C", "")])
    walked = {r.title: r for r in rd.resolve_redirects(src, e).collect()}
    assert walked["A"].target == "C" and walked["A"].hops == 2
    assert walked["B"].target == "C" and walked["B"].hops == 1
    (row,) = rd.collect_aliases(src, e).collect()
    assert row.title == "C" and alias_set(row.aliases) == {("A", "x"), ("B", None)}


def test_chains_of_nine_and_ten_hops_resolve_and_eleven_fail(spark):
    rows, links = [], []
    for length, name in ((9, "n"), (10, "t"), (11, "e")):
        chain = [f"{name}{i}" for i in range(length + 1)]
        rows += [(t, 1, True) for t in chain[:-1]] + [(chain[-1], 1, False)]
        links += [(a, b, None) for a, b in zip(chain, chain[1:])]
    got = {r.title: r for r in rd.resolve_redirects(pages(spark, rows), edges(spark, links)).collect()}
    assert (got["n0"].status, got["n0"].hops, got["n0"].target) == ("resolved", 9, "n9")
    assert (got["t0"].status, got["t0"].hops, got["t0"].target) == ("resolved", 10, "t10")
    assert got["e0"].status == "failed" and got["e0"].target is None
    assert got["e1"].status == "resolved" and got["e1"].hops == 10


def test_cycles_and_self_loops_fail_and_give_no_aliases(spark):
    src = pages(spark, [("A", 1, True), ("B", 1, True), ("S", 1, True), ("M", 1, True)])
    e = edges(spark, [("A", "B", None), ("B", "A", None), ("S", "S", None)])
    got = {r.title: r.status for r in rd.resolve_redirects(src, e).collect()}
    assert got == {"A": "failed", "B": "failed", "S": "failed", "M": "no_edge"}
    assert rd.collect_aliases(src, e).count() == 0


def test_several_edges_take_the_smallest_target(spark):
    src = pages(spark, [("A", 1, True), ("B", 1, False), ("C", 1, False)])
    e = edges(spark, [("A", "C", None), ("A", "B", "z")])
    (row,) = rd.redirect_targets(src, e).collect()
    assert (row.to_title, row.fragment) == ("B", "z")


# Revisions and the sync ------------------------------------------------------------


def test_a_page_reached_twice_in_one_run_is_written_once(spark):
    src = pages(spark, [("A", 1, True), ("C", 7, False)])
    inputs = sy.SyncInputs(
        source_pages=src,
        redirect_edges=edges(spark, [("A", "C", None)]),
        articles=articles(spark, []),
        render_log=renders(spark, [("C", 7)]),
    )
    requests = spark.createDataFrame([(SITE, "C"), (SITE, "A")], "site STRING, title STRING")
    result = sy.plan_sync(requests, inputs)
    got = {r.title: r.outcome for r in sy.outcomes_of(result).collect()}
    assert got == {"A": "new", "C": "up_to_date"}
    (row,) = sy.next_corpus(result, stored_at=T0).collect()
    assert (row.title, row.revid, alias_set(row.aliases)) == ("C", 7, {("A", None)})


def test_each_outcome_rule(spark):
    src = pages(
        spark,
        [
            ("Fresh", 5, False), ("Stale", 6, False), ("NoRender", 9, False), ("Brand", 3, False),
            ("ToMissing", 1, True), ("NoEdge", 1, True), ("Loop", 1, True),
        ],
    )
    inputs = sy.SyncInputs(
        source_pages=src,
        redirect_edges=edges(spark, [("ToMissing", "Nowhere", None), ("Loop", "Loop", None)]),
        articles=articles(spark, [("Fresh", 5, []), ("Stale", 4, []), ("NoRender", 8, [])]),
        render_log=renders(spark, [("Stale", 6), ("Brand", 3), ("NoRender", 8)]),
    )
    titles = ["Fresh", "Stale", "NoRender", "Brand", "ToMissing", "NoEdge", "Loop", "Gone"]
    requests = spark.createDataFrame([(SITE, t) for t in titles], "site STRING, title STRING")
    got = {
        r.title: (r.outcome, r.reason)
        for r in sy.outcomes_of(sy.plan_sync(requests, inputs)).collect()
    }
    assert got == {
        "Fresh": ("up_to_date", None),
        "Stale": ("updated", None),
        "NoRender": ("error", "missing render"),
        "Brand": ("new", None),
        "ToMissing": ("error", "dangling redirect"),
        "NoEdge": ("error", "redirect without edge"),
        "Loop": ("failed_redirect", None),
        "Gone": ("not_found", None),
    }


# Aliases and deletions --------------------------------------------------------------


@pytest.mark.parametrize(
    "stored, incoming, want, changed",
    [
        ([("A", None)], [("A", "x")], {("A", "x")}, True),
        ([("A", "x")], [("A", None)], {("A", "x")}, True),
        ([("A", "x")], [("A", "y")], {("A", "x"), ("A", "y")}, True),
        ([("A", None), ("A", "x")], [("A", None)], {("A", None), ("A", "x")}, False),
        ([("A", "")], [], {("A", None)}, False),
    ],
)
def test_alias_merge_rules(spark, stored, incoming, want, changed):
    corpus = articles(spark, [("T", 1, stored)]).select("site", "title", "aliases")
    inc = spark.createDataFrame([(SITE, "T", incoming)], f"site STRING, title STRING, aliases {ALIASES}")
    (row,) = co.apply_incoming_aliases(corpus, inc).collect()
    assert alias_set(row.aliases) == want and row.changed is changed


def test_only_requested_missing_titles_are_deleted(spark):
    stored = articles(spark, [("X", 1, []), ("Y", 1, []), ("Z", 1, [])])
    src = pages(spark, [("Z", 1, False)])
    requests = spark.createDataFrame([(SITE, "X"), (SITE, "Z")], "site STRING, title STRING")
    kept, deleted = co.delete_not_found(stored, requests, src)
    assert sorted(r.title for r in kept.collect()) == ["Y", "Z"]
    assert [r.title for r in deleted.collect()] == ["X"]


# Replicas ---------------------------------------------------------------------------


def test_equal_highest_revids_go_to_the_lower_rank(spark):
    versions = spark.createDataFrame(
        [(SITE, "T", "v0", 0, 5, "a", []), (SITE, "T", "v1", 1, 7, "b", []),
         (SITE, "T", "v2", 2, 7, "c", [])],
        VERSIONS,
    )
    got = {r.version_id: r.decision for r in cf.rank_versions(versions).collect()}
    assert got == {"v0": "discard", "v1": "keep", "v2": "discard"}


def test_conflict_report_counts_against_the_default_version(spark):
    versions = spark.createDataFrame(
        [(SITE, "T", "v0", 0, 5, "a", [("A", None)]), (SITE, "T", "v1", 1, 6, "b", [("B", None)]),
         (SITE, "T", "v2", 2, 6, "c", [("A", "x")])],
        VERSIONS,
    )
    (union,) = cf.union_conflict_aliases(versions).collect()
    assert alias_set(union.aliases) == {("A", None), ("A", "x"), ("B", None)}
    (report,) = cf.conflict_report(versions).collect()
    assert (report.extra_versions, report.extra_revids, report.aliases_gained) == (2, 1, 2)


def test_a_version_held_by_two_replicas_counts_once(spark):
    versions = spark.createDataFrame(
        [(SITE, "T", "v0", 1, 5, "a", []), (SITE, "T", "v0", 0, 5, "a", [])], VERSIONS
    )
    (row,) = cf.union_replicas(versions).collect()
    assert (row.replica_rank, row.n_replicas) == (0, 2)
    assert cf.find_conflicts(versions).count() == 0


def test_reconciling_writes_winners_losers_and_a_report_from_the_start_title(spark, scratch):
    versions = spark.createDataFrame(
        [(SITE, "A", "v0", 0, 1, "early", []), (SITE, "A", "v9", 1, 4, "later", []),
         (SITE, "M", "v1", 0, None, "default", [("B", "")]), (SITE, "M", "v2", 1, 3, "newer", [("A", "x")]),
         (SITE, "M", "v2", 2, 3, "newer", [("A", "x")]), (SITE, "Z", "v3", 2, None, "alone", [])],
        VERSIONS,
    )
    paths = cf.write_reconciled(versions, f"{scratch}/reconciled", start="M")
    clean, lost, report = (spark.read.parquet(paths[p]) for p in ("clean", "discarded", "report"))
    assert sorted((r.title, r.version_id, r.revid, r.html, r.n_versions, r.discarded) for r in clean.collect()) == [
        ("A", "v0", 1, "early", 1, 0), ("A", "v9", 4, "later", 1, 0), ("M", "v2", 3, "newer", 2, 1), ("Z", "v3", None, "alone", 1, 0)
    ]
    assert alias_set(clean.where("title = 'M'").first().aliases) == {("A", "x"), ("B", None)}
    assert [(r.version_id, r.html, r.n_replicas) for r in lost.collect()] == [("v1", "default", 1)]
    assert [(r.title, r.extra_versions, r.aliases_gained, r.won_by_default) for r in report.collect()] == [
        ("M", 1, 1, False)
    ]


# Link rewrite -----------------------------------------------------------------------


@pytest.mark.parametrize(
    "html, want",
    [
        ('<a href="/wiki/New_York">a_b</a>', '<a href="New York">a_b</a>'),
        ('<a HREF="/WIKI/A_b#C_d">', '<a href="A b#C d">'),
        ('<a href="/wiki/A%5Fb">', '<a href="A%5Fb">'),
        ('<a data-href="/wiki/A_b">', '<a data-href="A b">'),
        ('<a href="https://x.org/wiki/A_b">', '<a href="https://x.org/wiki/A_b">'),
        ("<a href='/wiki/A_b'>", "<a href='/wiki/A_b'>"),
        ('<a href="/wiki/A\nb">', '<a href="/wiki/A\nb">'),
        ('x <a href="/wiki/A_1">1</a> y <a href="/wiki/B_2">2</a> z',
         'x <a href="A 1">1</a> y <a href="B 2">2</a> z'),
        ("", ""),
    ],
)
def test_wiki_links_become_bare_titles(spark, html, want):
    df = spark.createDataFrame([(html,)], "html STRING")
    assert df.select(rewrite_links(F.col("html"))).first()[0] == want
