"""The trie of conversation beginnings against a plain Python trie.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from mirrorsync.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, owner string"


def brute_force(rows: list, ids: list) -> dict:
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *ids} - {None}}
    members = defaultdict(list)
    for c in sorted(whole):
        for depth in range(len(whole[c]) + 1):
            members[whole[c][:depth]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [sums[c] for c in children[node]]
        sums[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    ends = {n: ",".join(str(c) for c in cs if len(whole[c]) == len(n)) for n, cs in members.items()}
    return {
        (cs[0], len(n)): (members[n[:-1]][0] if n else None, len(cs), len(children[n]), *sums[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, cs in members.items()
    }


@pytest.fixture(scope="module")
def rows():
    """Shared beginnings, equal conversations, a long one and its twin, missing and repeated turn numbers, nulls."""
    rng = np.random.default_rng(4)
    found = []
    for conv_id in range(200):
        shared, size = rng.integers(0, 4), rng.integers(1, 9)
        found += [(conv_id, t, "user", f"héllo {t % 3 if t < shared * 2 else rng.integers(3)}") for t in range(size)]
    for conv_id, size in ((300, 70), (301, 70), (302, 41)):
        found += [(conv_id, 10 * t, "user", f"step {t}") for t in range(size)]
    found += [(c, t, "user", "same") for c in range(5000, 9400, 20) for t in (1, 2)]
    found += [(400, None, None, "b"), (400, None, "user", None), (400, 3, "x", "c"), (400, 3, "x", "c"), (400, 3, "a", "z"), (None, 1, "user", "a")]
    rng.shuffle(found)
    return [(None if r[0] is None else int(r[0]), None if r[1] is None else int(r[1]), *r[2:], 5, "o") for r in found]


@pytest.mark.parametrize(("band", "block"), [(16, 4096), (2, 7)])
def test_nodes_match_a_plain_trie(spark, rows, band, block, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    ids = [1, 300, 777, 778, None]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    named = turns.select("conv_id").union(spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    found = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in prefix_trie.prefix_trie(turns, named).collect()}
    assert found == brute_force(rows, ids)


def test_no_conversations_no_nodes(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(turns).count() == 0
    alone = prefix_trie.prefix_trie(turns, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]
