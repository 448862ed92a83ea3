"""The trie of conversation beginnings: which turns many conversations share, and what sharing saves.

A node is a distinct sequence of first turns; its members are the conversations that begin with
it.  A node is named by its smallest member and its depth, which no other node has.

* The sequence up to a turn is known by the exclusive or of its turns' hashes, each made with
  the turn's place.  That is a running total, so blocks of a long conversation are summed apart.
* Totals over subtrees are gathered in bands of ``BAND`` levels.  A node is added only to its
  ancestors within its band.  The tops of the bands form a smaller trie, which is
  treated in the same way, and the completed totals of these tops are then added to the nodes of the band above.
  A trie of depth d takes about log(d) / log(``BAND``) rounds, and no node is copied
  more than ``BAND`` times in each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorsync.llm.common import map_batches, stored

BAND = 16
#: Turn numbers that are sorted together, and ids that are joined to one text.
BLOCK = 4096
NO_TURN = -(1 << 62)
NODE = ["conv_id", "depth"]


def _before(total: Column, block: str = "block") -> Column:
    """The total over a conversation's earlier blocks."""
    return total.over(Window.partitionBy("conv_id").orderBy(block).rowsBetween(Window.unboundedPreceding, -1))


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (1, 2, ...), ``role`` and ``text`` of the turns in order.

    Turns are ordered by ``turn``, null first, and where that is equal by role and text.  Null roles and texts
    count as empty.  Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(NO_TURN)).alias("block"),
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")),
    )
    sizes = rows.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    offsets = sizes.select("conv_id", "block", F.coalesce(_before(F.sum("size")), F.lit(0)).alias("offset"))
    order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.withColumn("place", F.row_number().over(order)).join(offsets, ["conv_id", "block"]).select(
        "conv_id", (F.col("offset") + F.col("place")).alias("depth"), "role", "text"
    )


def _sequences(turns: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns: ``conv_id``, ``depth``, ``bytes`` of
    the last text, and ``a``, ``b``, which are equal for equal sequences."""
    hashes = (F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in enumerate("xy"))
    size = F.octet_length("text").cast("long").alias("bytes")
    rows = stored(numbered(turns).select(*NODE, size, *hashes)).withColumn("block", F.floor(F.col("depth") / BLOCK))
    blocks = rows.groupBy("conv_id", "block").agg(*(F.bit_xor(c).alias(c) for c in "xy"))
    earlier = blocks.select(
        "conv_id", "block", *(F.coalesce(_before(F.bit_xor(c)), F.lit(0)).alias(f"before_{c}") for c in "xy")
    )
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    sums = {f"sum_{c}": F.bit_xor(c).over(within) for c in "xy"}
    known = (F.col(f"sum_{c}").bitwiseXOR(F.col(f"before_{c}")).alias(k) for c, k in zip("xy", "ab", strict=True))
    return rows.withColumns(sums).join(earlier, ["conv_id", "block"]).select(*NODE, "bytes", *known)


def _at(paths: DataFrame, rows: DataFrame, root: int) -> DataFrame:
    """``rows`` (conv_id, depth, ...) with ``conv_id`` replaced by that of the node at this place in the conversation."""
    found = rows.join(paths, NODE, "left").withColumn("conv_id", F.when(F.col("depth") == 0, F.lit(root)).otherwise(F.col("owner")))
    return found.drop("owner")


def _subtree_sums(values: DataFrame, paths: DataFrame, root: int, deepest: int) -> DataFrame:
    """The sums of all columns of ``values`` (one row for each node) over every node's subtree."""
    sums = [F.sum(c).alias(c) for c in values.columns if c not in NODE]

    def gathered(rows: DataFrame) -> DataFrame:
        return stored(_at(paths, rows, root).groupBy(*NODE).agg(*sums))

    depth, steps, levels = F.col("depth"), [1], [values]
    while steps[-1] <= deepest:  # each level holds the tops of the last one's bands, with their bands' sums
        band = steps[-1] * BAND
        levels.append(gathered(levels[-1].withColumn("depth", depth - depth % band)))
        steps.append(band)
    done = levels.pop()  # the root alone
    while levels:
        band, step, own = steps.pop(), steps[-1], levels.pop()
        inside = F.sequence(depth - depth % band, depth, F.lit(step))
        above = F.sequence(depth - band, depth - step, F.lit(step))
        done = gathered(
            own.withColumn("depth", F.explode(inside)).unionByName(
                done.where("depth > 0").withColumn("depth", F.explode(above))
            )
        )
    return done


def _ends(last: DataFrame) -> DataFrame:
    """``ends_sha256`` for every node at which conversations end: the digest of their ids in order.

    ``last`` has ``conv_id`` and ``depth`` of the node, and ``member``.  Ids are joined in blocks, and
    the digest is updated block by block, so that a node's ids are never held together.
    """
    ids = F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",")
    blocks = last.groupBy(*NODE, F.floor(F.col("member") / BLOCK).alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*NODE, "ends_sha256"]
        node, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv_id, depth) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest()), strict=True))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    return map_batches(ordered, run, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) may name conversations without turns too; they belong to the
    root, a node without text at depth 0.  Without any conversation there is no root.

    Returns ``conv_id`` (the smallest member) and ``depth``, which name the node; ``parent_conv_id``; ``n_convs``, its
    members; ``n_children``; ``n_leaves``, the nodes without children in its subtree, itself included; ``saved_tokens``,
    the bytes that the subtree saves by keeping each node's last text once; and ``ends_sha256``, the digest of the
    ids, in order and joined by commas, of the members that end here.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    named = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).distinct()
    rows = stored(_sequences(turns.withColumn("conv_id", F.col("conv_id").cast("long"))))
    lengths = stored(
        named.where("conv_id IS NOT NULL").join(rows.groupBy("conv_id").agg(F.max("depth").alias("depth")), "conv_id", "left").fillna(0, "depth")
    )
    root, members, deepest = lengths.agg(F.min("conv_id"), F.count("*"), F.max("depth")).first()
    same = ["depth", "a", "b"]
    shared = rows.groupBy(*same).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.any_value("bytes").alias("bytes")
    )
    shared = stored(shared)
    paths = stored(rows.join(shared.select(*same, "owner"), same).select(*NODE, "owner"))

    top = lengths.sparkSession.createDataFrame(
        [(root, 0, members, 0)] if members else [], "conv_id long, depth long, n_convs long, bytes long"
    )
    nodes = shared.select(F.col("owner").alias("conv_id"), "depth", "n_convs", "bytes").unionByName(top)
    above = nodes.where("depth > 0").select("conv_id", F.col("depth") - 1, F.col("conv_id").alias("child")).toDF(*NODE, "child")
    parents = stored(_at(paths, above, root))
    children = parents.groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = parents.select(F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, NODE, "left").join(children, NODE, "left").fillna(0, "n_children")
    nodes = stored(nodes)
    values = nodes.select(
        *NODE,
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    )
    sums = _subtree_sums(values, paths, root, deepest or 0)
    ends = _ends(_at(paths, lengths.withColumn("member", F.col("conv_id")), root))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(sums, NODE).join(ends, NODE, "left").select(
        *NODE,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
