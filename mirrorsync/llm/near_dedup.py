"""Near-duplicate documents: every pair whose shingle sets are at least 75 % alike is linked.

One hash function orders all shingles, and a document's sketch is the ``SKETCH`` smallest.

1. Documents with equal sets become one class, so copies never meet each other.
2. Inverted lists of retained values bring classes together.  Two alike classes share at
   least about half of their ``LISTED`` smallest values, so each enters only the
   lists of its rarest values, just enough that alike classes still meet.  A passage that
   many documents share makes no list for documents with enough text of their own.
3. A list is not turned into all its pairs.  Its most typical class, the one with the most
   widespread values, is compared with the others; for copies of one text that
   is usually the original.
4. Classes of a list that are not connected to its typical class after that are compared with all
   others of the list, packed in blocks.
5. Candidates pass if the union of both sketches puts them near the threshold, and are
   linked if the full sets say so.

Components of the links are the groups of near duplicates.  Nothing limits their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import BROADCAST_ROWS, map_batches, row_key, slices, stored, text_of, without
from mirrorsync.llm.components import components
from mirrorsync.llm.shingles import digest, shingle_sets
from mirrorsync.session import broadcast_if_small

PERCENT = 75
SKETCH = 128
LISTED = 32
#: Least estimate that is confirmed on full sets: 3.5 standard errors below the threshold.
NEAR = PERCENT / 100 - 3.5 * (0.75 * 0.25 / SKETCH) ** 0.5
BLOCK = 256  # classes that are compared with each other at once


def _hashed(docs: DataFrame, keep: int | None) -> DataFrame:
    """``doc_id``, ``digest`` and size ``n`` of the shingle set, and its ``keep`` smallest ``hashes`` (None: all)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in slices(batch):
                sets = list(shingle_sets(texts))
                kept = [s[:keep] for s in sets]
                offsets = np.cumsum([0, *map(len, kept)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array([digest(s) for s in sets], pa.binary()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(offsets, np.concatenate(kept)),
                    ],
                    ["doc_id", "digest", "n", "hashes"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.encode(text_of(), "utf-8").alias("text"))
    return map_batches(rows, run, f"doc_id {kind}, digest binary, n long, hashes array<long>")


def _postings(classes: DataFrame) -> DataFrame:
    """The inverted lists: ``value``, ``digest`` and ``typical``, how widespread the class's values are."""
    listed = F.slice("hashes", 1, LISTED)
    values = classes.select("digest", "n", F.explode(listed).alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1")
    # Sets of up to 24 shingles only resemble sets that are listed whole, which share
    # three quarters; larger ones share half of what is listed, or more.
    size = F.least("n", F.lit(LISTED))
    common = F.when(F.col("n") <= PERCENT * LISTED // 100, F.ceil(size * PERCENT / 100)).otherwise(F.ceil(size / 2))
    entry = F.struct("classes", "value")
    spread = F.floor(1000 * F.log2("classes"))
    found = values.join(shared, "value").groupBy("digest", "n").agg(
        F.array_sort(F.collect_list(entry)).alias("shared"),  # at most LISTED entries
        (F.sum(spread) / size).cast("long").alias("typical"),
    )
    # Values of this class alone are its rarest, and take the first places.
    places = F.greatest(F.lit(0), F.size("shared") - common + 1).cast("int")
    rarest = F.slice("shared", F.lit(1), places)
    return found.select("digest", "typical", F.explode(rarest["value"]).alias("value"))


def _estimate(one: Column, other: Column) -> Column:
    """Similarity of two sets from their sketches: what both retain below the lower of both limits."""
    limit = F.least(*(F.when(F.size(s) == SKETCH, F.element_at(s, -1)) for s in (one, other)))
    limit = F.coalesce(limit, F.lit(2**63 - 1))
    both = F.size(F.array_intersect(one, other))
    below = sum(F.size(F.filter(s, lambda h: h <= limit)) for s in (one, other))
    return both / (below - both)


def _full_sets(digests: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``digest`` and all ``hashes`` of the classes named, from one document of each."""
    needed = stored(classes.join(digests, "digest", "left_semi").select("digest", "doc_id"))
    wanted = broadcast_if_small(needed.select(F.col("doc_id").alias("wanted")).distinct(), BROADCAST_ROWS)
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = _hashed(texts, None).join(needed.select("digest"), "digest", "left_semi")
    return stored(sets.dropDuplicates(["digest"]).select("digest", "hashes"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of digests ``a``, ``b`` whose full shingle sets are alike."""
    both = F.size(F.array_intersect("one.hashes", "other.hashes"))
    alike = 100 * both >= PERCENT * (F.size("one.hashes") + F.size("other.hashes") - both)
    return stored(_with_both(pairs, sets).where(alike).select("a", "b"))


def _with_both(pairs: DataFrame, hashed: DataFrame) -> DataFrame:
    """Pairs of digests ``a``, ``b`` with their rows of ``hashed`` (digest, hashes) as ``one`` and ``other``.

    No column of ``hashed`` is renamed before the joins, so Spark shuffles it once for both.
    """
    one, other = hashed.alias("one"), hashed.alias("other")
    found = pairs.join(one, F.col("a") == F.col("one.digest"))
    return found.join(other, F.col("b") == F.col("other.digest"))


def _unconnected(stars: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of each hub's lists, if the hub left several components among them.

    Returns ``hub``, ``digest``, ``root`` (its component), ``away`` (not the hub's
    component) and ``block``.
    """
    own = roots.select(F.col("node").alias("digest"), "root")
    hubs = roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    found = stars.join(own, "digest", "left").join(hubs, "hub", "left")
    root, hub_root = F.coalesce("root", "digest"), F.coalesce("hub_root", "hub")
    found = stored(found.select("hub", "digest", root.alias("root"), (root != hub_root).alias("away")))
    sizes = found.groupBy("hub").agg(F.count("*").alias("members"), F.max("away").alias("open"))
    blocks = F.ceil(F.col("members") / BLOCK)
    return found.join(sizes.where("open and members > 1"), "hub").select(
        "hub", "digest", "root", "away", F.pmod(F.xxhash64("digest"), blocks).alias("block")
    )


def _linked_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of one hub that are in different components, from full sets.

    Members are packed in blocks of about ``BLOCK``, and two blocks at a time are compared
    by one matrix product.  Of the links found, those that connect are returned.
    """
    member = F.struct("digest", "root", "away", "hashes")
    packs = members.join(sets, "digest").groupBy("hub", "block").agg(
        F.collect_list(member).alias("pack"), F.max("away").alias("open")
    )
    packs = stored(packs)
    others = packs.select("hub", F.col("block").alias("block2"), F.col("pack").alias("pack2"), F.col("open").alias("open2"))
    pairs = packs.join(others, "hub").where("block <= block2 and (open or open2)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                links = connecting(*(batch[c][i].values for c in ("pack", "pack2")))
                ends = [pa.array([link[k] for link in links], pa.binary()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return map_batches(pairs.select("pack", "pack2"), run, "a binary, b binary")


def connecting(one: pa.StructArray, other: pa.StructArray) -> list[tuple[bytes, bytes]]:
    """Links between the members of two packs that join different components."""
    digests, roots, away = ([p.field(c).to_pylist() for p in (one, other)] for c in ("digest", "root", "away"))
    shared = _intersections(one.field("hashes"), other.field("hashes"))
    sizes = [np.diff(p.field("hashes").offsets.to_numpy()) for p in (one, other)]
    union = sizes[0][:, None] + sizes[1] - shared
    alike = (100 * shared >= PERCENT * union) & (np.array(away[0])[:, None] | np.array(away[1]))
    parent: dict[bytes, bytes] = {}

    def top(node: bytes) -> bytes:
        while node in parent:
            node = parent[node]
        return node

    links = []
    for i, j in zip(*np.nonzero(alike), strict=True):
        a, b = top(roots[0][i]), top(roots[1][j])
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((digests[0][i], digests[1][j]))
    return links


def _intersections(one: pa.ListArray, other: pa.ListArray, columns: int = 8192) -> np.ndarray:
    """How many hashes each set of ``one`` shares with each of ``other``."""
    values = [s.flatten().to_numpy() for s in (one, other)]
    owner = [np.repeat(np.arange(len(s)), np.diff(s.offsets.to_numpy())) for s in (one, other)]
    common = np.intersect1d(*values)
    at = [np.searchsorted(common, v) for v in values]
    kept = [(a < len(common)) & (common[np.minimum(a, len(common) - 1)] == v) if len(common) else np.zeros(len(v), bool) for a, v in zip(at, values, strict=True)]
    total = np.zeros((len(one), len(other)), np.int64)
    for start in range(0, len(common), columns):
        width = min(columns, len(common) - start)
        sides = []
        for n, a, o, k in zip((len(one), len(other)), at, owner, kept, strict=True):
            inside = k & (a >= start) & (a < start + width)
            side = np.zeros((n, width), np.float32)
            side[o[inside], a[inside] - start] = 1
            sides.append(side)
        total += (sides[0] @ sides[1].T).astype(np.int64)
    return total


def group_near_copies(docs: DataFrame) -> DataFrame:
    """For every document, the group of near duplicates that it is in.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links lead
    to, itself included) and ``kept`` (whether that is this document).  Null and empty
    texts have no shingles and are linked with nothing.  Rows that repeat an id
    with its text are in one group, and null ids are ignored for ``component_id``.
    """
    docs = docs.select("doc_id", "text")
    base = stored(_hashed(docs, SKETCH))
    classes = stored(
        base.where("n > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("hashes").alias("hashes"))
    )
    lists = stored(_postings(classes))
    hubs = lists.groupBy("value").agg(F.max(F.struct("typical", "digest")).alias("top"), F.count("*").alias("size"))
    hubs = hubs.where("size > 1").select("value", F.col("top.digest").alias("hub"))
    stars = stored(lists.join(hubs, "value").where("digest != hub").select("hub", "digest").distinct())

    pairs = stars.select(F.col("digest").alias("a"), F.col("hub").alias("b"))
    near = _estimate(F.col("one.hashes"), F.col("other.hashes")) >= NEAR
    pairs = stored(_with_both(pairs, classes.select("digest", "hashes")).where(near).select("a", "b"))
    links = _linked(pairs, _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("digest")), classes, docs))
    members = stored(_unconnected(stars, components(links)))
    more = stored(_linked_in_blocks(members, _full_sets(members.select("digest"), classes, docs)))
    roots = components(links.unionByName(more))

    smallest = base.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("least"))
    named = smallest.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    named = named.withColumn("root", F.coalesce("root", "digest"))
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(groups, "root").select("digest", "component_id")
    found = base.select("doc_id", "digest", "n").join(named, "digest", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged.

    The one with the smallest ``doc_id`` stays, one without an id only if none has any.  Its text
    decides nothing else: documents without words all stay.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), *row_key())
    found = group_near_copies(docs.select(row.alias("doc_id"), "text"))
    return without(docs, stored(found.where("not kept").select("doc_id._id", "doc_id._hash").distinct()))
