"""Jobs whose output is an estimate or a free-form view, checked by brute force.

The estimates are compared with exact values computed outside Spark (DuckDB
or plain Python over the same Parquet files), within the error each job
promises.  The site-info history is recomputed row by row in Python.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mirrorsync.functions.timestamps import utc_date
from mirrorsync import jobs
from mirrorsync.operators import links as ln


def _table(base: str, name: str):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_changed_titles_estimate_is_close(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = duckdb.sql(
        f"""
        SELECT site, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
               count(DISTINCT title) AS n
        FROM read_parquet('{base}/recent_changes.parquet')
        GROUP BY ALL
        """
    ).fetchall()
    want = {(s, d): n for s, d, n in exact}
    got = {
        (r.site, r.day): r.n_titles
        for r in jobs.approx_daily_changed_titles(spark, base).collect()
    }
    assert set(got) == set(want)
    for key, n in want.items():
        est = got[key]
        tolerance = 0.02 if n <= 1000 else 0.05
        assert abs(est - n) <= max(tolerance * n, 0.0), (key, est, n)


def _usable_sizes(base: str) -> dict[str, list[int]]:
    """UTF-8 HTML sizes of usable renders per site, one per fetch_id."""
    seen: dict[int, tuple[str, int]] = {}
    for row in _table(base, "render_log"):
        try:
            doc = json.loads(row["response"])
        except (TypeError, ValueError):
            continue
        parse = doc.get("parse") if isinstance(doc, dict) else None
        if not isinstance(parse, dict):
            continue
        text = parse.get("text")
        html = text.get("*") if isinstance(text, dict) else None
        revid = parse.get("revid")
        if not (
            isinstance(parse.get("title"), str)
            and isinstance(revid, int)
            and not isinstance(revid, bool)
            and isinstance(html, str)
        ):
            continue
        seen[row["fetch_id"]] = (row["site"], len(html.encode("utf-8")))
    sizes: dict[str, list[int]] = defaultdict(list)
    for site, size in seen.values():
        sizes[site].append(size)
    return sizes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_html_size_quantiles_have_true_rank_within_one_percent(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sizes = _usable_sizes(base)
    rows = jobs.approx_html_size_quantiles(spark, base).collect()
    assert {r.site for r in rows} == set(sizes)
    for r in rows:
        values = sorted(sizes[r.site])
        n = len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # The ranks an estimate can stand for: every position it occupies.
            below = sum(1 for v in values if v < est)
            upto = sum(1 for v in values if v <= est)
            assert upto > 0, (r.site, q, est)
            wanted = q * n
            lo, hi = below + 1, upto
            gap = 0 if lo <= wanted <= hi else min(abs(wanted - lo), abs(wanted - hi))
            assert gap <= math.ceil(0.01 * n), (r.site, q, est, lo, hi, wanted)


def _history_by_hand(base: str) -> dict[tuple[str, str], tuple[int, int, object]]:
    rows = []
    for row in _table(base, "siteinfo_log"):
        try:
            doc = json.loads(row["response"])
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("query"), dict):
            continue
        rows.append((row["site"], row["fetched_at"], row["fetch_id"], doc["query"]))
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    out: dict[tuple[str, str], list] = {}
    previous: dict[tuple[str, str], object] = {}
    for site, fetched_at, _fid, query in rows:
        for section, value in query.items():
            if section == "userinfo":
                continue
            key = (site, section)
            entry = out.setdefault(key, [0, 0, None])
            entry[0] += 1
            if key in previous and previous[key] != value:
                entry[1] += 1
            previous[key] = value
            entry[2] = fetched_at if entry[2] is None else max(entry[2], fetched_at)
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_siteinfo_history_matches_a_row_by_row_replay(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = _history_by_hand(base)
    got = {
        (r.site, r.section): (r.n_fetches, r.n_changes, r.last_fetched_at)
        for r in jobs.siteinfo_history(spark, base).collect()
    }
    assert set(got) == set(want)
    for key, (n_fetches, n_changes, last) in want.items():
        utc_last = last.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert got[key] == (n_fetches, n_changes, utc_last), key


def test_html_view_applies_the_default_link_rewrite(spark, sf001):
    view = jobs.html_view(spark, sf001)
    assert view.columns == ["site", "title", "html"]
    leftover = view.where(F.lower("html").contains('href="/wiki/')).count()
    assert leftover == 0
    assert view.count() == spark.read.parquet(f"{sf001}/articles.parquet").count()


def test_html_view_keeps_an_installed_transform_unless_forced(spark, sf001):
    articles = spark.read.parquet(f"{sf001}/articles.parquet")
    name = "html_view_transform_test"
    upper = ln.html_view(articles, name=name, transform=F.upper, force=True)
    again = ln.html_view(articles, name=name)
    first = upper.where(F.col("html").isNotNull()).orderBy("site", "title").first()
    kept = spark.table(name).where(
        (F.col("site") == first.site) & (F.col("title") == first.title)
    ).first()
    assert kept.html == first.html == first.html.upper()
    assert again.count() == upper.count()
    replaced = ln.html_view(articles, name=name, force=True)
    key = (F.col("site") == first.site) & (F.col("title") == first.title)
    want = articles.where(key).select(ln.rewrite_links(F.col("html")).alias("h")).first().h
    assert replaced.where(key).first().html == want
    assert spark.table(name).where(key).first().html == want


def test_days_are_utc_in_any_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql(
        "SELECT explode(array(timestamp'2024-01-02 00:00:00Z', timestamp'2024-01-02 23:59:59.999999Z',"
        " timestamp'1969-12-31 23:00:00Z')) AS ts"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = [str(r[0]) for r in times.select(utc_date(times["ts"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == ["2024-01-02", "2024-01-02", "1969-12-31"]
