"""The change-feed streams: restart from a checkpoint, late files, replays.

The feed is cut into several Parquet files that arrive one after another in a
folder the stream watches.  The newest changes land first and the oldest
last, so every later file is late with respect to the ones before it.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from dataclasses import replace

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mirrorsync import jobs
from mirrorsync.plans import sync as sy
from mirrorsync.reference_sql import reference_sql
from mirrorsync.sources.tables import Tables
from mirrorsync.streaming import changes as sc


def _feed_parts(base: str, n_parts: int) -> list:
    """The feed cut by ts into ``n_parts`` Arrow tables, newest part first."""
    feed = pq.read_table(os.path.join(base, "recent_changes.parquet"))
    order = pc.sort_indices(feed, sort_keys=[("ts", "descending"), ("rcid", "descending")])
    feed = feed.take(order)
    size = -(-feed.num_rows // n_parts)
    return [feed.slice(i * size, size) for i in range(n_parts)]


def _land(folder: str, part, index: int) -> None:
    pq.write_table(part, os.path.join(folder, f"part-{index:03d}.parquet"))


def _oracle_pending(base: str, feed_folder: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(
        f"CREATE VIEW recent_changes AS SELECT * FROM read_parquet('{feed_folder}/*.parquet')"
    )
    con.execute(
        f"CREATE VIEW articles AS SELECT * FROM read_parquet('{base}/articles.parquet')"
    )
    rows = con.execute(reference_sql()["pending_refresh_stream"]).fetchall()
    return Counter(
        (s, t, r, ts.astimezone(dt.timezone.utc).replace(tzinfo=None))
        for s, t, r, ts in rows
    )


def test_pending_refresh_resumes_and_applies_late_files(spark, sf001):
    feed_folder = tempfile.mkdtemp(prefix="feed-")
    state = sc.new_stream_folder(spark, "pending-refresh-test")
    articles = spark.read.parquet(os.path.join(sf001, "articles.parquet"))
    parts = _feed_parts(sf001, 3)
    for i, part in enumerate(parts):
        _land(feed_folder, part, i)
        # A fresh query each time: it must resume from the checkpoint and
        # read only the file that arrived since.
        sc.run_pending_refresh(spark, feed_folder, state)
    batches = sorted(os.listdir(state.removeprefix("file:") + "/updates"))
    assert batches == ["batch_id=0", "batch_id=1", "batch_id=2"]
    got = Counter(
        tuple(r) for r in sc.pending_from_updates(spark, state, articles).collect()
    )
    assert got == _oracle_pending(sf001, feed_folder)


def test_pending_refresh_does_not_depend_on_batch_sizes(spark, sf001):
    feed_folder = tempfile.mkdtemp(prefix="feed-")
    for i, part in enumerate(_feed_parts(sf001, 4)):
        _land(feed_folder, part, i)
    articles = spark.read.parquet(os.path.join(sf001, "articles.parquet"))
    one_by_one = sc.pending_refresh(spark, feed_folder, articles, max_files_per_trigger=1)
    all_at_once = sc.pending_refresh(spark, feed_folder, articles)
    assert Counter(map(tuple, one_by_one.collect())) == Counter(
        map(tuple, all_at_once.collect())
    )


def _inputs(spark, base: str) -> sy.SyncInputs:
    t = Tables(spark, base)
    return sy.SyncInputs(t.source_pages, t.redirect_edges, t.articles, t.render_log)


def _result(spark, base: str, folder: str) -> tuple[Counter, Counter]:
    """The outcomes and the corpus that a streaming sync left."""
    corpus = sc.current_corpus(spark, _inputs(spark, base).articles, folder).select(
        "site", "title", "revid", F.md5("html"), F.to_json("aliases"), F.to_json("payload")
    )
    return tuple(Counter(map(tuple, df.collect())) for df in (sc.stream_outcomes(spark, folder), corpus))


def test_sync_does_not_depend_on_how_the_feed_is_cut(spark, sf001):
    """One file, many files in one run, and files that arrive between runs, latest first."""
    inputs, found = _inputs(spark, sf001), []
    for parts, runs in ((1, 1), (6, 1), (3, 3)):
        feed_folder, folder = tempfile.mkdtemp(prefix="feed-"), sc.new_stream_folder(spark, "cut")
        for i, part in enumerate(_feed_parts(sf001, parts)):
            _land(feed_folder, part, i)
            if runs > 1 or i == parts - 1:
                sc.run_change_stream_sync(spark, feed_folder, inputs, folder, max_files_per_trigger=1)
        assert len(sc.committed_batches(spark, f"{folder}/outcomes")) == runs
        found.append(_result(spark, sf001, folder))
    assert found[0] == found[1] == found[2] and found[0][0]


def test_a_page_is_withdrawn_when_a_later_batch_brings_a_minor_edit(spark, sf001, scratch):
    feed = pq.read_table(os.path.join(sf001, "recent_changes.parquet"))
    _land(scratch, feed, 0)
    inputs, folder = _inputs(spark, sf001), sc.new_stream_folder(spark, "withdrawn")
    sc.run_change_stream_sync(spark, scratch, inputs, folder)
    before = {(r.site, r.title): r for r in sc.stream_outcomes(spark, folder).collect()}
    site, title = next(k for k, r in sorted(before.items()) if r.outcome == "updated" and r.target == r.title)
    # A made-up minor edit of this page, newer than all others.
    last = feed.sort_by([("ts", "descending")]).slice(0, 1).to_pylist()[0]
    edit = last | {
        "rcid": 10**9, "site": site, "title": title, "change_type": "edit", "is_minor": True, "ts": last["ts"] + dt.timedelta(days=1)
    }
    _land(scratch, type(feed).from_pylist([edit], feed.schema), 1)
    sc.run_change_stream_sync(spark, scratch, inputs, folder)
    after = {(r.site, r.title) for r in sc.stream_outcomes(spark, folder).collect()}
    assert after == before.keys() - {(site, title)}
    one = (F.col("site") == site) & (F.col("title") == title)
    corpus = sc.current_corpus(spark, inputs.articles, folder)
    assert corpus.where(one).first().revid == inputs.articles.where(one).first().revid


def test_a_run_that_failed_before_its_outcomes_is_finished_by_the_next(spark, sf001, scratch):
    _land(scratch, _feed_parts(sf001, 1)[0], 0)
    inputs, folder = _inputs(spark, sf001), sc.new_stream_folder(spark, "failed")
    sc.run_change_stream_sync(spark, scratch, inputs, folder)
    before = _result(spark, sf001, folder)
    # As if it had stopped after the corpus delta: the outcomes lack their success marker.
    (path,) = sc.committed_batches(spark, f"{folder}/outcomes").values()
    os.remove(path.removeprefix("file:") + "/_SUCCESS")
    assert sc.stream_outcomes(spark, folder).count() == 0
    for _ in range(2):
        sc.run_change_stream_sync(spark, scratch, inputs, folder)
        assert len([a for a in os.listdir(os.path.dirname(path.removeprefix("file:"))) if a.startswith("attempt=")]) == 2
    assert _result(spark, sf001, folder) == before


def test_a_written_corpus_is_the_base_of_later_runs(spark, sf001, scratch):
    _land(scratch, _feed_parts(sf001, 1)[0], 0)
    inputs, folder = _inputs(spark, sf001), sc.new_stream_folder(spark, "folded")
    sc.run_change_stream_sync(spark, scratch, inputs, folder)
    sc.write_current_corpus(spark, inputs.articles, folder, f"{scratch}-corpus")
    base = replace(inputs, articles=spark.read.parquet(f"{scratch}-corpus"))
    again = sc.change_stream_sync(spark, scratch, base)
    assert again.where("outcome IN ('new', 'updated')").count() == 0


def test_a_job_goes_on_from_its_folder(spark, sf001):
    folder = sc.new_stream_folder(spark, "pending-refresh-job")
    first = jobs.pending_refresh_stream(spark, sf001, folder).collect()
    batches = sc.committed_batches(spark, f"{folder}/updates")
    again = jobs.pending_refresh_stream(spark, sf001, folder).collect()
    assert first and sorted(first) == sorted(again)
    assert sc.committed_batches(spark, f"{folder}/updates") == batches


def test_a_batch_without_commit_marker_is_an_error(spark, scratch):
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(setting, "false")
    try:
        with pytest.raises(RuntimeError, match="_SUCCESS"):
            sc.write_batch_output(spark, spark.range(3), f"{scratch}/out", 0)
    finally:
        spark.conf.unset(setting)
