"""Results written out by hand for small made-up tables: ties, nulls, repeats and bad lines."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from mirrorsync.operators import changes as ch
from mirrorsync.operators import sessions as ss
from mirrorsync.sources import dump as dm
from mirrorsync.sources import renders as rn

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def values(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def changes(spark, rows):
    """rows: (rcid, minutes, title, change_type)."""
    data = [(i, "w", at(m), title, kind) for i, m, title, kind in rows]
    return spark.createDataFrame(
        data, "rcid long, site string, ts timestamp, title string, change_type string"
    )


def test_dump_lines_are_imported_skipped_or_rejected(spark):
    # Made-up documents; the last four lines are damaged on purpose.
    good = (
        '{"_id": "A", "_rev": "1-x", "parse": {"revid": 7, "text": {"*": "<p>"}},'
        ' "aliases": ["B", ["C", "top"], ["D", ""], "B"]}'
    )
    bad = ['{"_id": "A", "_re', "", "[1]", '{"_id": 5}']
    lines = [good, '{"_id": "Bare"}', '{"_id": "_design/views"}', *bad]
    table = spark.createDataFrame([("w", line) for line in lines], "site string, line string")
    a, bare = sorted(dm.import_dump(table).collect(), key=lambda r: r["title"])
    assert tuple(a)[:5] == ("w", "A", "1-x", 7, "<p>")
    assert [tuple(x) for x in a["aliases"]] == [("B", None), ("C", "top"), ("D", None)]
    assert tuple(bare)[:5] == ("w", "Bare", None, None, None)
    assert values(dm.dump_rejects(table)) == sorted((("w", b, "malformed") for b in bad), key=repr)


def test_the_latest_render_of_a_revision_wins_and_ties_go_to_the_higher_fetch(spark):
    rows = [(1, "A", 5, 0, "old"), (2, "A", 5, 9, "tie"), (3, "A", 5, 9, "last"), (4, "A", 6, 1, "next")]
    table = spark.createDataFrame(
        [(i, "w", t, r, at(m), h) for i, t, r, m, h in rows],
        "fetch_id long, site string, title string, revid long, fetched_at timestamp, html string",
    )
    chosen = rn.latest_renders(table).select("title", "revid", "fetch_id", "html")
    assert values(chosen) == [("A", 5, 3, "last"), ("A", 6, 4, "next")]


def test_late_changes_are_measured_against_the_latest_one_seen(spark):
    feed = changes(
        spark,
        [(1, 10, "A", "edit"), (2, 5, "B", "edit"), (3, 10, "C", "edit"), (4, 20, "D", "edit"), (5, 11, "E", "edit")],
    )
    for block in (1, 2, 1000):
        late = ch.late_changes(feed, block).select("rcid", "lag_seconds")
        assert values(late) == [(2, 300), (5, 540)]


def test_replays_tell_equal_copies_from_differing_ones(spark):
    feed = changes(
        spark,
        [(1, 0, "A", "edit"), (1, 0, "A", "edit"), (2, 0, None, "log"), (2, 0, None, "log"), (2, 0, "B", "log"),
         (3, 0, "C", "edit")],
    )
    assert values(ch.change_replays(feed)) == [(1, "w", 2, True), (2, "w", 3, False)]


def test_most_edited_pages_rank_ties_by_title_and_count_replays_once(spark):
    feed = changes(
        spark,
        [(1, 0, "B", "edit"), (2, 1, "A", "new"), (3, 2, "C", "edit"), (4, 3, "C", "edit"), (4, 3, "C", "edit"),
         (5, 4, "A", "log"), (6, 5, None, "edit")],
    )
    assert values(ch.most_edited_pages(feed, top=2)) == [("w", 1, "C", 2), ("w", 2, "A", 1)]


def test_progress_of_ascending_descending_and_empty_sessions(spark):
    sessions = spark.createDataFrame(
        [("up", "w", "a", False, 0, "listing", at(0), None), ("down", "w", "a", True, 0, "listing", at(1), None),
         ("none", "w", "a", None, None, None, at(1), None)],
        "session_id string, site string, address string, descending boolean, namespace int, mode string, "
        "created_at timestamp, resumed_at timestamp",
    )
    done = [(s, "w", t, t, "new", None, None, 1, at(5)) for s in ("up", "down") for t in ("A", "M", "M")]
    outcomes = spark.createDataFrame(
        done,
        "session_id string, site string, title string, target string, outcome string, reason string, "
        "stored_revid long, source_revid long, processed_at timestamp",
    )
    progress = ss.session_progress(sessions, outcomes).select("session_id", "last_title", "n_done", "is_current")
    assert values(progress) == [("down", "A", 2, False), ("none", None, 0, True), ("up", "M", 2, False)]
