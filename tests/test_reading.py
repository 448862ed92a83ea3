"""Offline editions, the search index and topic manifests, compared with plain Python.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
import regex

from mirrorsync import jobs
from mirrorsync.operators.edition import offline_edition
from mirrorsync.operators.redirects import final_pages
from mirrorsync.operators.search import articles_with, search_index, write_index
from mirrorsync.operators.topics import topic_manifest
from mirrorsync.sources.tables import Tables

ARTICLES = "site string, title string, revid long, html string, aliases array<struct<title string, fragment string>>"
PAGES = "site string, title string, is_redirect boolean, revid long"
EDGES = "site string, from_title string, to_title string, fragment string"
LINK = re.compile(r'(href)="/wiki/([^"\n\r\u2028\u2029]*)"', re.IGNORECASE)


def edition(articles: list, servers: dict) -> dict:
    readable = [a for a in articles if a.html is not None]
    titles = {(a.site, a.title) for a in readable}
    aliases = defaultdict(list)
    for a in readable:
        for x in a.aliases or []:
            aliases[a.site, x.title].append((a.title, not x.fragment, x.fragment or ""))

    def page(a) -> str | None:
        def led(link: re.Match) -> str:
            name, _, anchor = link[2].replace("_", " ").partition("#")
            if (a.site, name) in titles:
                to = name
            elif (a.site, name) in aliases:
                to, _, fragment = min(aliases[a.site, name])
                anchor = anchor or fragment
            else:
                server = servers.get(a.site)
                return f'href="{server}/wiki/{link[2]}"' if server else link[0]
            return 'href="{}"'.format((to + ("#" + anchor if anchor else "")).replace('"', "&quot;"))

        return a.html if a.html is None else LINK.sub(led, a.html)

    return {(a.site, a.title): page(a) for a in articles}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_link_of_the_edition_opens_what_it_should(spark, request, folder):
    base = request.getfixturevalue(folder)
    servers = {r.site: r.server for r in jobs.siteinfo_refresh(spark, base).collect()}
    want = edition(Tables(spark, base).articles.collect(), servers)
    assert {(r.site, r.title): r.html for r in jobs.offline_edition(spark, base).collect()} == want


def test_links_go_to_titles_then_aliases_then_the_source(spark):
    html = "".join(f'<a HREF="/wiki/{x}">' for x in ("B_b#x_y", "Old", "Old#z", "Both", "Gone#q", "#top", "Empty"))
    rows = [
        ("s", "A", 1, html, None),
        ("s", "B b", 1, "", [("Old", 'say "hi"'), ("Old", None), ("Both", "")]),
        ("s", "Both", 1, "no links", None),
        ("s", "Empty", 1, None, [("Gone", None)]),
        ("t", "A", 1, '<a HREF="/wiki/B_b">', None),
    ]
    info = spark.createDataFrame([("s", "http://s.test"), ("t", "")], "site string, server string")
    found = {(r.site, r.title): r.html for r in offline_edition(spark.createDataFrame(rows, ARTICLES), info).collect()}
    links = ["B b#x y", "B b#say &quot;hi&quot;", "B b#z", "Both", "http://s.test/wiki/Gone#q", "http://s.test/wiki/#top", "http://s.test/wiki/Empty"]
    assert found == {
        ("s", "A"): "".join(f'<a href="{x}">' for x in links),
        ("s", "B b"): "",
        ("s", "Both"): "no links",
        ("s", "Empty"): None,
        ("t", "A"): '<a HREF="/wiki/B_b">',
    }


def words(text: str) -> list[str]:
    return [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)]


def shown(html: str) -> str:
    html = regex.sub(r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*>.*?</\1\s*>", " ", html)
    html = re.sub("<[^>]*>", " ", html)

    def character(ref: re.Match) -> str:
        if ref[1][0] != "#":
            return " "
        number = int(ref[1][2:], 16) if ref[1][1] in "xX" else int(ref[1][1:])
        return chr(number) if number < 0x110000 and not 0xD800 <= number < 0xE000 else " "

    return re.sub("&(#[0-9]+|#[xX][0-9a-fA-F]+|amp|lt|gt|quot|nbsp);", character, html)


def indexed(articles: list) -> dict:
    found = {}
    for a in articles:
        text = Counter(words(shown(a.html or "")))
        names = {w for name in [a.title, *(x.title for x in a.aliases or [])] for w in words(name)}
        found |= {(a.site, w, a.title): (text[w], w in names) for w in text.keys() | names}
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_the_index_holds_every_word_of_every_article(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = jobs.search_index(spark, base).collect()
    want = indexed(Tables(spark, base).articles.collect())
    assert len(found) == len(want)
    assert {(r.site, r.term, r.title): (r.n_text, r.in_name) for r in found} == want


def test_markup_and_character_references_in_the_index(spark, scratch):
    html = (
        "<p>Caf&#233; CAF&#xC9; caf&#00233;s x&amp;#65;y a&#65279;b a&#99999999999;b a&#0;b &#x1D7CE;1 1 &lt;b&gt;</p>"
        "<SCRIPT type='x'>hidden <b></script ><style>hidden</style><!-- hidden <b> --><scripts>seen</scripts> 3 < 4 &eacute; ΟΔΟΣ"
    )
    rows = [("s", "Café-Haus", 1, html, [("Bar", "part"), ("Bar", None)]), ("s", "No text", 1, None, None), ("t", "Bar", 1, "bar bar", [])]
    articles = spark.createDataFrame(rows, ARTICLES)
    index = search_index(articles)
    found = {(r.site, r.term, r.title): (r.n_text, r.in_name) for r in index.collect()}
    assert found == indexed(articles.collect())
    assert found["s", "café", "Café-Haus"] == (2, True) and found["s", "bar", "Café-Haus"] == (0, True)
    assert found["s", "οδος", "Café-Haus"] == (1, False) and not any("hidden" in k or "part" in k for k in found)
    write_index(index, f"{scratch}/index")
    stored = spark.read.parquet(f"{scratch}/index")
    assert [tuple(r) for r in articles_with(stored, "s", ["bar", "café", "bar"]).collect()] == [("Café-Haus", 2, 2)]
    assert articles_with(stored, "s", ["bar", "text"]).count() == 0


def test_words_are_counted_within_each_article_and_added_up_for_repeated_titles(spark):
    tide = ("s", "Tide", 1, "<p>Tide tidal TIDAL tides</p>", [("Tidal", None)])
    rows = [tide, ("s", "Sea+side", 1, "a " * 20_000 + "+ a+b", None), ("t", "Tide", 1, "tide", None)]
    index = search_index(spark.createDataFrame(rows, ARTICLES))
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan  # no task holds the words of all its articles
    once = {(r.site, r.term, r.title): (r.n_text, r.in_name) for r in index.collect()}
    assert once["s", "tidal", "Tide"] == (2, True) and once["s", "a", "Sea+side"] == (20_001, False)
    assert once["s", "side", "Sea+side"] == (0, True) and once["s", "tides", "Tide"] == (1, False)

    again = [tide, ("s", "Tide", 2, "tidal sea", None), ("s", None, 1, "sea", [("Bay", "")]), ("s", None, 1, "sea", None)]
    found = search_index(spark.createDataFrame(rows + again, ARTICLES)).collect()
    want = once | {("s", "tide", "Tide"): (2, True), ("s", "tidal", "Tide"): (5, True), ("s", "tides", "Tide"): (2, False)}
    want |= {("s", "sea", "Tide"): (1, False), ("s", "sea", None): (2, False), ("s", "bay", None): (0, True)}
    assert len(found) == len(want)
    assert {(r.site, r.term, r.title): (r.n_text, r.in_name) for r in found} == want


def walked(start: set, links: dict) -> dict:
    clicks, found, step = {}, start, 0
    while found:
        clicks |= dict.fromkeys(found, step)
        found = {b for a in found for b in links[a]} - clicks.keys()
        step += 1
    return clicks


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_topics_hold_all_pages_within_reach(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    finals = {(r.site, r.title): r.final for r in final_pages(t.source_pages, t.redirect_edges).collect()}
    links = defaultdict(set)
    for r in jobs.article_links(spark, base).collect():
        if (r.site, r.target) in finals:
            links[r.site, r.title].add((r.site, finals[r.site, r.target]))
    asked = {(r.site, r.title) for r in jobs.dedupe_titles(spark, base).collect()} & finals.keys()
    want = walked({(s, finals[s, k]) for s, k in asked}, links)
    stored = {(r.site, r.title): r.revid for r in t.articles.collect()}
    found = jobs.topic_manifest(spark, base).collect()
    assert len(found) == len(want) and {(r.site, r.title): r.clicks for r in found} == want
    assert all(r.needs_fetch == (stored.get((r.site, r.title)) != r.revid) for r in found)


def test_long_ways_loops_and_redirects_in_a_topic(spark):
    n = 45  # more steps than are kept apart
    link = '<a href="/wiki/{}">'.format
    rows = [("s", f"P{i}", 1, link(f"P{i + 1}") * 2 + link("P0"), None) for i in range(n)]
    rows += [("s", f"P{n}", 2, link("R#x") + link("Loop"), None), ("s", "Far", None, None, None), ("t", "P1", 1, link("P2"), None)]
    pages = [("s", f"P{i}", False, 1) for i in range(n + 1)] + [("s", "Far", False, 1), ("s", "R", True, 1), ("s", "Loop", True, 1), ("t", "P2", False, 1)]
    edges = spark.createDataFrame([("s", "R", "Far", None), ("s", "Loop", "Loop", None)], EDGES)
    asked = spark.createDataFrame([("s", "P0"), ("s", "P0"), ("s", "Nowhere"), ("t", "P1")], "site string, title string")
    found = topic_manifest(asked, spark.createDataFrame(rows, ARTICLES), spark.createDataFrame(pages, PAGES), edges)
    got = {r.title: (r.clicks, r.needs_fetch) for r in found.collect()}
    assert got == {f"P{i}": (i, i == n) for i in range(n + 1)} | {"Far": (n + 1, True)}
