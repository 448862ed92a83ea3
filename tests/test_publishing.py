"""Exported dumps, article ranks, site-info changes and continued reconciliation.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorsync import jobs
from mirrorsync.functions.aliases import normalize_aliases
from mirrorsync.operators import conflicts as cf
from mirrorsync.operators.corpus import scan_articles
from mirrorsync.operators.rank import article_rank, links_among_articles
from mirrorsync.plans.writers import write_export_dump
from mirrorsync.sources.dump import export_dump, import_dump
from mirrorsync.sources.siteinfo import merge_siteinfo, siteinfo_refresh
from mirrorsync.sources.tables import Tables
from mirrorsync.sources.titles import read_title_items, read_titles

ARTICLES = (
    "site string, title string, revid long, html string, "
    "aliases array<struct<title string, fragment string>>, payload map<string, string>"
)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_importing_an_exported_dump_gives_every_article_back(spark, request, folder, scratch):
    articles = Tables(spark, request.getfixturevalue(folder)).articles
    path = write_export_dump(articles, scratch)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    columns = ["site", "title", "revid", "html", "aliases"]
    want = articles.withColumn("aliases", normalize_aliases(F.col("aliases"))).select(columns)
    found = import_dump(lines).select(columns)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))


def test_exported_lines_hold_the_payload_as_json(spark):
    rows = [
        ("s", 'A "b"\n', 7, "<p>\\é ", [("r", None), ("r", ""), ("q", "x")], {"n": "1.50", "o": '{"b": [1,\n2], "a": null}', "t": "not json", "z": None, "revid": "3"}),
        ("s", "B", None, None, None, None),
        ("s", "C", 1, "", [], {}),
    ]
    lines = [r.line for r in export_dump(spark.createDataFrame(rows, ARTICLES)).orderBy("title").collect()]
    assert all("\n" not in line for line in lines) and '"n":1.50' in lines[0]
    assert [json.loads(line) for line in lines] == [
        {
            "_id": 'A "b"\n',
            "parse": {"title": 'A "b"\n', "revid": 7, "text": {"*": "<p>\\é "}, "n": 1.5, "o": {"a": None, "b": [1, 2]}, "t": "not json", "z": None},
            "aliases": [["q", "x"], "r"],
        },
        {"_id": "B", "parse": {"title": "B", "text": {"*": None}}, "aliases": []},
        {"_id": "C", "parse": {"title": "C", "revid": 1, "text": {"*": ""}}, "aliases": []},
    ]


def solved(titles: list, links: list) -> dict:
    """The ranks of one site's articles, from the linear equations."""
    place, n = {t: i for i, t in enumerate(titles)}, len(titles)
    moves = np.zeros((n, n))
    for source, target in links:
        moves[place[target], place[source]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    return dict(zip(titles, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n)), strict=True))


def test_ranks_solve_the_equations_of_every_site(spark, sf001):
    t = Tables(spark, sf001)
    found = article_rank(t.articles, t.source_pages, t.redirect_edges).collect()
    titles, links = defaultdict(list), defaultdict(list)
    for r in t.articles.select("site", "title").collect():
        titles[r.site].append(r.title)
    for r in links_among_articles(t.articles, t.source_pages, t.redirect_edges).collect():
        links[r.site].append((r.title, r.target))
    want = {(s, k): v for s in titles for k, v in solved(titles[s], links[s]).items()}
    assert len(found) == len(want)
    np.testing.assert_allclose([r.rank for r in found], [want[r.site, r.title] for r in found], rtol=5e-4)
    assert {(r.site, r.title): r.n_in for r in found if r.n_in} == {
        (s, k): sum(b == k for _, b in links[s]) for s in titles for k in {b for _, b in links[s]}
    }


def test_links_count_once_through_redirects_and_never_to_oneself(spark):
    link = '<a href="/wiki/{}">'.format
    html = {"A": link("B") + link("B#x") + link("R") + link("A"), "B": link("Loop") + link("Gone"), "C": link("B") + link("Unlisted_one"), "Unlisted one": None}
    articles = spark.createDataFrame([("s", t, 1, h, None, None) for t, h in html.items()] + [("other", "B", 1, link("A"), None, None)], ARTICLES)
    pages = spark.createDataFrame(
        [("s", t, t in ("R", "Loop"), 1) for t in ("A", "B", "C", "R", "Loop")], "site string, title string, is_redirect boolean, revid long"
    )
    edges = spark.createDataFrame([("s", "R", "C", None), ("s", "Loop", "Loop", None)], "site string, from_title string, to_title string, fragment string")
    links = links_among_articles(articles, pages, edges)
    assert sorted((r.title, r.target) for r in links.collect()) == [("A", "B"), ("A", "C"), ("C", "B"), ("C", "Unlisted one")]
    assert article_rank(articles.limit(0), pages, edges).count() == 0


def test_site_info_changes_ignore_the_order_of_keys(spark):
    def response(**sections) -> str:
        return json.dumps({"query": sections | {"userinfo": {"id": 1}}})

    log = [
        (1, "s", 1, response(general={"a": 1, "b": {"x": [1, 2], "y": None}}, rights={"u": "old"}, gone={"k": 1})),
        (2, "s", 2, response(rights={"u": "mid"})),
        (3, "s", 3, response(general={"b": {"y": None, "x": [1, 2]}, "a": 1}, rights={"u": "old"}, new=[])),
        (3, "s", 3, response(general={"b": {"y": None, "x": [1, 2]}, "a": 1}, rights={"u": "old"}, new=[])),
        (4, "s", 4, "{"),
        (5, "t", 1, response(general={})),
    ]
    rows = spark.createDataFrame(log, "fetch_id long, site string, at long, response string").withColumn("fetched_at", F.timestamp_seconds("at"))
    found = merge_siteinfo(rows)
    assert sorted((r.site, r.section, r.change, json.loads(r.content)) for r in found.where("section != 'general'").collect()) == [
        ("s", "gone", "kept", {"k": 1}), ("s", "new", "added", []), ("s", "rights", "replaced", {"u": "old"})
    ]
    assert sorted((r.site, r.change) for r in found.where("section = 'general'").collect()) == [("s", "same"), ("t", "added")]


def test_merged_site_info_is_the_refreshed_one(spark, sf001):
    log = Tables(spark, sf001).siteinfo_log
    merged = {(r.site, r.section): r.content for r in merge_siteinfo(log).collect()}
    assert merged == {(r.site, k): v for r in siteinfo_refresh(log).collect() for k, v in r.sections.items()}


def test_continued_reconciliation_keeps_earlier_titles_and_changes_nothing_twice(spark, sf001):
    versions = Tables(spark, sf001).article_versions
    once = jobs.reconcile_from_start(spark, sf001)
    early = F.col("title") < jobs.SCAN_START
    assert once.where(early).count() == versions.where(early).select(*cf.VERSION_KEY).distinct().count() > 0
    assert once.where(~early).count() == versions.where(~early).select("site", "title").distinct().count() > 0
    again = cf.reconcile_from_start(once.withColumn("replica_rank", F.lit(0)), jobs.SCAN_START).select(once.columns)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))


def test_titles_given_one_by_one_are_not_stripped(spark, scratch):
    with open(f"{scratch}/titles.txt", "w", encoding="utf-8") as out:
        out.write(" From file \n\n")
    found = read_titles(read_title_items(spark, "s", [" As given ", f"@{scratch}/titles.txt"]))
    assert sorted(r.title for r in found.collect()) == [" As given ", "From file"]


def test_the_corpus_is_read_from_a_start_title(spark):
    articles = spark.createDataFrame([("s", t, 1, None, None, None) for t in ("L", "M", "m", "É")], ARTICLES)
    asked = articles.where("title != 'm'")
    assert sorted(r.title for r in scan_articles(articles, start="M").collect()) == ["M", "m", "É"]
    assert sorted(r.title for r in scan_articles(articles, asked, start="M").collect()) == ["M", "É"]
