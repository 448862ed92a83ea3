"""Persisted outputs: fresh folders, round trips and a second sync that changes nothing."""

from __future__ import annotations

import glob
import os
import uuid
from dataclasses import replace
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mirrorsync.operators import sessions as ss
from mirrorsync.plans import sync as sy
from mirrorsync.plans import writers as wr
from mirrorsync.sources import tables
from mirrorsync.sources.tables import Tables
from mirrorsync.sources.titles import read_title_items, read_titles, requested_titles

WHEN = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _inputs(t: Tables, articles=None) -> sy.SyncInputs:
    return sy.SyncInputs(
        source_pages=t.source_pages,
        redirect_edges=t.redirect_edges,
        articles=articles if articles is not None else t.articles,
        render_log=t.render_log,
    )


def _comparable(corpus):
    """Corpus rows without the write time, with the payload map as sorted JSON."""
    return corpus.drop("stored_at").withColumn(
        "payload", F.to_json(F.array_sort(F.map_entries("payload")))
    )


def test_full_sync_writes_and_second_run_changes_nothing(spark, sf001, scratch):
    t = Tables(spark, sf001)
    first = sy.plan_sync(sy.listing_requests(t.source_pages), _inputs(t))
    paths = sy.write_sync(first, f"{scratch}/run1", "s1", WHEN)
    corpus = spark.read.parquet(paths["corpus"])
    assert corpus.count() == sy.next_corpus(first).count()
    assert corpus.select("site", "title").distinct().count() == corpus.count()

    second = sy.plan_sync(sy.listing_requests(t.source_pages), _inputs(t, corpus))
    totals = {r["outcome"]: r["n"] for r in sy.sync_totals(second).groupBy("outcome")
              .agg(F.sum("n").alias("n")).collect()}
    assert totals.get("new", 0) == 0 and totals.get("updated", 0) == 0
    paths2 = sy.write_sync(second, f"{scratch}/run2", "s2", WHEN)
    again = _comparable(spark.read.parquet(paths2["corpus"]))
    assert again.exceptAll(_comparable(corpus).select(*again.columns)).count() == 0

    counters = spark.read.parquet(paths["counters"]).collect()
    assert len(counters) == 1
    row = counters[0]
    n_requests = sy.listing_requests(t.source_pages).count()
    assert sum(row[f"n_{o}"] for o in ss.OUTCOMES) == n_requests


def test_sync_refuses_to_overwrite_the_corpus_it_reads(spark, sf001, scratch):
    t = Tables(spark, sf001)
    first = sy.plan_sync(sy.listing_requests(t.source_pages), _inputs(t))
    paths = sy.write_sync(first, f"{scratch}/run", "s1", WHEN)
    corpus = spark.read.parquet(paths["corpus"])
    again = sy.plan_sync(sy.listing_requests(t.source_pages), _inputs(t, corpus))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sy.write_sync(again, f"{scratch}/run", "s2", WHEN)


def test_outcomes_are_appended_and_counted_across_runs(spark, sf001, scratch):
    t = Tables(spark, sf001)
    requests = requested_titles(t.title_requests)
    result = sy.plan_sync(requests, _inputs(t))
    shared = f"{scratch}/outcomes"
    sy.write_sync(result, f"{scratch}/a", "same", WHEN, outcomes_path=shared)
    paths = sy.write_sync(result, f"{scratch}/b", "same", WHEN, outcomes_path=shared)
    n = requests.count()
    assert spark.read.parquet(shared).count() == 2 * n
    # Identical replayed rows count once.
    row = spark.read.parquet(paths["counters"]).collect()[0]
    assert sum(row[f"n_{o}"] for o in ss.OUTCOMES) == n


def test_two_resumes_in_a_row_grow_one_log(spark, sf001, scratch):
    t = Tables(spark, sf001)
    log = f"{scratch}/log"
    t.sync_outcomes.write.parquet(log)
    latest = {r["session_id"] for r in ss.latest_listing_sessions(t.sync_sessions).collect()}
    sessions, size = t.sync_sessions, t.sync_outcomes.count()
    ends = {r["session_id"]: r for r in ss.resume_points(sessions, t.sync_outcomes).collect()}
    for run in (1, 2):
        left = ss.resume_requests(sessions, spark.read.parquet(log), t.source_pages).count()
        paths = wr.write_resumed_sync(sessions, log, _inputs(t), f"{scratch}/resume{run}", WHEN)
        assert paths["outcomes"] == log
        written = spark.read.parquet(log)
        assert written.count() == size + left
        size += left
        sessions = spark.read.parquet(paths["sessions"])
        marked = sessions.where(F.col("resumed_at") == F.lit(WHEN)).select("session_id").collect()
        assert {r["session_id"] for r in marked} == latest
        if run == 1:
            for r in ss.resume_points(sessions, written).collect():
                before = ends[r["session_id"]]["last_title"]
                if before is not None and r["session_id"] in latest:
                    ahead = r["last_title"] <= before if r["descending"] else r["last_title"] >= before
                    assert ahead
    # All that is left for a second resume is each session's last title.
    assert left <= len(latest)


def test_a_new_session_is_recorded_and_resumed_by_name(spark, sf001, scratch):
    t = Tables(spark, sf001)
    site = t.source_pages.groupBy("site").count().orderBy(F.desc("count"), "site").first()["site"]
    titles = sorted(
        r["title"] for r in sy.listing_requests(t.source_pages.where(F.col("site") == site)).collect()
    )
    middle = titles[len(titles) // 2]
    log = f"{scratch}/log"
    first = wr.write_listing_sync(
        t.sync_sessions, site, "http://wiki.test", _inputs(t), f"{scratch}/new", log, WHEN, start=middle, descending=True
    )
    done = spark.read.parquet(log)
    assert sorted(r["title"] for r in done.collect()) == [x for x in titles if x <= middle]
    sessions = spark.read.parquet(first["sessions"])
    (session,) = sessions.join(t.sync_sessions, "session_id", "left_anti").collect()
    assert (session["site"], session["mode"], session["descending"]) == (site, "listing", True)
    assert [r["session_id"] for r in done.select("session_id").distinct().collect()] == [session["session_id"]]

    wr.write_resumed_sync(
        sessions, log, _inputs(t), f"{scratch}/rest", WHEN, session["session_id"], start=middle, descending=False
    )
    counted = spark.read.parquet(f"{scratch}/rest/counters").collect()
    assert [r["session_id"] for r in counted] == [session["session_id"]]
    assert {r["title"] for r in spark.read.parquet(log).collect()} == set(titles)


def test_a_sync_deletes_requested_titles_that_are_gone(spark, sf001, scratch):
    t = Tables(spark, sf001)
    stored = t.articles.select("site", "title").orderBy("site", "title").limit(3).collect()
    gone, unasked = stored[0], stored[1]
    missing = F.struct("site", "title").isin([F.struct(F.lit(r["site"]), F.lit(r["title"])) for r in (gone, unasked)])
    inputs = replace(_inputs(t), source_pages=t.source_pages.where(~missing))
    requests = spark.createDataFrame([tuple(gone), tuple(stored[2])], "site string, title string")
    paths = sy.write_sync(
        sy.plan_sync(requests, inputs), f"{scratch}/gone", "s1", WHEN, delete_not_found=True
    )
    keys = {(r["site"], r["title"]) for r in spark.read.parquet(paths["corpus"]).collect()}
    assert tuple(gone) not in keys and tuple(unasked) in keys
    deleted = spark.read.parquet(paths["deleted"]).collect()
    assert [(r["site"], r["title"]) for r in deleted] == [tuple(gone)]


def test_delete_not_found_writes_corpus_and_deleted_keys(spark, sf001, scratch):
    t = Tables(spark, sf001)
    requests = requested_titles(t.title_requests)
    paths = wr.write_delete_not_found(t.articles, requests, t.source_pages, f"{scratch}/del")
    kept = spark.read.parquet(paths["corpus"])
    deleted = spark.read.parquet(paths["deleted"])
    assert kept.count() + deleted.count() == t.articles.count()
    assert deleted.join(t.source_pages, ["site", "title"], "left_semi").count() == 0


def test_site_info_is_merged_into_the_stored_table(spark, scratch):
    def log(*responses):
        rows = [(i, "w", datetime(2024, 1, 1 + i), r) for i, r in enumerate(responses)]
        return spark.createDataFrame(rows, "fetch_id long, site string, fetched_at timestamp, response string")

    first = wr.write_siteinfo(log('{"query": {"general": {"server": "//w.test"}, "skins": [1]}}'), f"{scratch}/1")
    stored = spark.read.parquet(first["siteinfo"])
    second = wr.write_siteinfo(log('{"query": {"skins": [2]}}', "[]"), f"{scratch}/2", stored)
    (row,) = spark.read.parquet(second["siteinfo"]).collect()
    assert (row["site"], row["server"], second["skipped"]) == ("w", "http://w.test", 1)
    assert row["sections"] == {"general": '{"server":"//w.test"}', "skins": "[2]"}


def test_titles_and_title_files_are_read_together(spark, scratch):
    with open(f"{scratch}/list.txt", "w", encoding="utf-8") as out:
        out.write(" Ärger \n\nZoo\n")
    items = read_title_items(spark, "w", ["One", f"@{scratch}/list.txt", "Zoo"])
    rows = read_titles(items).collect()
    assert sorted((r["title"], r["list_name"] or "") for r in rows) == [
        ("One", ""), ("Zoo", ""), ("Zoo", "list.txt"), ("Ärger", "list.txt")
    ]
    assert len({r["request_id"] for r in rows}) == 4
    assert read_title_items(spark, "w", []).count() == 0


def test_reject_tables_are_written(spark, sf001, scratch):
    t = Tables(spark, sf001)
    renders = wr.write_render_ingest(t.render_log, f"{scratch}/renders")
    n_ok = spark.read.parquet(renders["renders"]).count()
    n_bad = spark.read.parquet(renders["rejects"]).count()
    assert n_ok + n_bad == t.render_log.count()

    dump = wr.write_import_dump(t.doc_dump, f"{scratch}/dump")
    n_docs = spark.read.parquet(dump["versions"]).count()
    n_rejects = spark.read.parquet(dump["rejects"]).count()
    n_design = t.doc_dump.where(F.col("line").contains('"_design/')).count()
    assert n_docs + n_rejects + n_design == t.doc_dump.count()

    info = wr.write_siteinfo(t.siteinfo_log, f"{scratch}/siteinfo")
    assert os.path.isdir(info["siteinfo"])
    assert info["skipped"] == spark.read.parquet(info["rejects"]).count()

    html = wr.write_html_export(t.articles, f"{scratch}/export")
    assert spark.read.parquet(html).count() == t.articles.count()


def test_written_corpus_files_are_title_sorted_and_range_scans_push_down(spark, sf001, scratch):
    t = Tables(spark, sf001)
    result = sy.plan_sync(sy.listing_requests(t.source_pages), _inputs(t))
    paths = sy.write_sync(result, f"{scratch}/sorted", "s1", WHEN)
    files = glob.glob(f"{paths['corpus']}/site=*/*.parquet")
    assert files
    for path in files:
        titles = pq.read_table(path, columns=["title"]).column("title").to_pylist()
        assert titles == sorted(titles), path
    ranged = spark.read.parquet(paths["corpus"]).where(F.col("title") >= "M")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(title,M)" in plan


def test_a_sync_never_replaces_an_existing_output(spark, sf001, scratch):
    t = Tables(spark, sf001)
    result = sy.plan_sync(sy.listing_requests(t.source_pages), _inputs(t))
    paths = sy.write_sync(result, f"{scratch}/once", "s1", WHEN)
    before = spark.read.parquet(paths["corpus"]).count()
    with pytest.raises(Exception, match="already exists"):
        sy.write_sync(result, f"{scratch}/once", "s2", WHEN)
    assert spark.read.parquet(paths["corpus"]).count() == before


def test_only_the_sessions_of_a_run_are_counted_again(spark, sf001):
    log = Tables(spark, sf001).sync_outcomes
    whole = {r["session_id"]: r for r in ss.session_counters(log).collect()}
    first, second, *others = sorted(whole)
    # Made-up old numbers: they stay for sessions that the run does not touch.
    old = ss.session_counters(log).withColumn("n_new", F.lit(-1).cast("long")).where(F.col("session_id") != second)
    replayed = log.unionByName(log.where(F.col("session_id") == first))
    for sessions in (first, spark.createDataFrame([(first,), (second,), (first,)], "session_id string")):
        found = {r["session_id"]: r for r in ss.updated_counters(old, replayed, sessions).collect()}
        assert found[first] == whole[first]
        assert all(found[s]["n_new"] == -1 for s in others)
        assert found.get(second) == (None if isinstance(sessions, str) else whole[second])
    assert ss.updated_counters(None, log, first).count() == len(whole)


def _above_scan(plan: str, table: str) -> list[str]:
    """The nodes between the scan of a table and the join that reads it."""
    lines = plan.splitlines()

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    at = next(i for i, line in enumerate(lines) if "FileScan" in line and table in line)
    found, limit = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < limit:
            found.append(line.strip(" :+-"))
            limit = depth(line)
            if "Join" in line:
                break
    return found


def test_a_bucketed_corpus_is_not_shuffled_by_the_next_sync(spark, sf001, scratch, monkeypatch):
    t, table = Tables(spark, sf001), f"corpus_{uuid.uuid4().hex}"
    monkeypatch.setattr(tables, "BUCKETS", 16)
    requests = t.articles.select("site", "title").limit(200)
    result = sy.plan_sync(requests, _inputs(t))
    paths = sy.write_sync(result, f"{scratch}/run", "s1", WHEN, corpus_table=table)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        corpus = spark.table(paths["corpus"])
        again = sy.outcomes_of(sy.plan_sync(requests, _inputs(t, corpus)))
        above = _above_scan(again._jdf.queryExecution().executedPlan().toString(), table)
        assert "SortMergeJoin" in above[-1] and not any("Exchange" in node for node in above), above
        assert again.where("outcome IN ('new', 'updated')").count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql(f"DROP TABLE {table}")
