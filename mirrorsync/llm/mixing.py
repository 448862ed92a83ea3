"""Mixing sources to target weights.

Each source's documents are dealt into ``BLOCKS`` blocks by their hashes.  A target
becomes a quota of blocks: every block once for each whole time that the target covers the
source, and for the rest as many blocks of a random permutation as fit, the last one in part.

The quotas are then divided among output shards by a splitting tree.  Each node
deals its blocks to two halves as if drawn blindly from an urn with all sources'
blocks (a multivariate hypergeometric draw), so every shard is a fair sample of the
mix and the quotas add up exactly.  A source's blocks, in permuted order, fill its
shards' quotas without overlap.  Within a shard documents are shuffled locally.

Only sums for blocks are ever gathered.  Which documents are taken follows from a
document's hash and its block's entry, so texts are not moved for the decision.
Everything is built from Spark's own functions and repeats exactly for equal input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorsync.llm.common import BROADCAST_ROWS, stored, text_of
from mirrorsync.session import broadcast_if_small

BLOCKS = 4096
MOST = 3  # times that a document may be taken
WEIGHTS = (1, 2, 3)
SHARDS_LOG2 = 4
WORD = r"[^\x20\x09-\x0D]+"


def _keyed(docs: DataFrame, kept: Column | str) -> DataFrame:
    """``kept`` with ``_source`` (never null; sorts by code point, null last), ``_size``, ``_hash``, ``_block``."""
    source = F.when(F.col("source").isNull(), "b").otherwise(F.concat(F.lit("a"), "source"))
    mark = F.xxhash64("doc_id", text_of())
    return docs.select(
        kept,
        source.alias("_source"),
        F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("_size"),
        mark.alias("_hash"),
        F.pmod(F.xxhash64(mark), F.lit(BLOCKS)).cast("int").alias("_block"),
    )


def targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to a table of ``_source`` and ``source_size``, a row for each source.

    Sources in order weigh 1, 2, 3, 1, ... and share the sum of all sizes by weight.
    A target stops at ``MOST`` times its source's size, and what is over goes to the others by weight.
    """
    weight = F.element_at(
        F.array(*map(F.lit, WEIGHTS)),
        (F.row_number().over(Window.orderBy("_source")) - 1) % len(WEIGHTS) + 1,
    )
    # In order of size for their weight, sources reach their caps one after the other.
    rows = sizes.withColumn("_weight", weight).withColumn("_cap", MOST * F.col("source_size"))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    # Words for each unit of weight if the sources before stop at their caps.  It rises
    # from source to source until one has room for it, and falls from there on.
    rows = rows.withColumn("_level", left / F.sum("_weight").over(onward))
    rows = rows.withColumn("_level", F.max("_level").over(everything))
    target = F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("_weight"))
    return rows.select("_source", "source_size", target.alias("target"))


def _uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / float(1 << 30)


STATE = "struct<open:int,left:int,drawn:int>"


def _blocks_in(urn: Column) -> Column:
    return F.aggregate(urn, F.lit(0), lambda total, entry: total + entry["n"])


def _drawn(urn: Column, shard: Column, level: int) -> Column:
    """How many blocks of each entry of ``urn`` are in a blind draw of half of them, rounded down."""

    def source(so_far: Column, entry: Column) -> Column:
        def block(state: Column, i: Column) -> Column:
            chance = _uniform(F.lit(level), shard, entry["_source"], i)
            hit = (chance * state["left"] < state["open"]).cast("int")
            return F.struct(state["open"] - hit, state["left"] - 1, state["drawn"] + hit).cast(STATE)

        start = F.struct(so_far["open"], so_far["left"], F.lit(0)).cast(STATE)
        numbers = F.filter(F.sequence(F.lit(0), entry["n"]), lambda i: i > 0)
        end = F.aggregate(numbers, start, block)
        return F.aggregate(
            F.array(end),
            so_far,
            lambda _, e: F.struct(
                e["open"].alias("open"),
                e["left"].alias("left"),
                F.concat(so_far["drawn"], F.array(e["drawn"])).alias("drawn"),
            ),
        )

    begin = F.struct(
        F.floor(_blocks_in(urn) / 2).cast("int").alias("open"),
        _blocks_in(urn).alias("left"),
        F.array().cast("array<int>").alias("drawn"),
    )
    return F.aggregate(urn, begin, source, lambda end: end["drawn"])


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Divide ``_quota`` blocks of each ``_source`` among 2^levels shards.

    Returns ``_source``, ``_shard``, ``_quota``.  A node of the tree is one row with all
    sources' quotas; each level of the tree turns every node into its two halves.
    """
    entry = F.struct("_source", F.col("_quota").cast("int").alias("n"))
    node = quotas.agg(F.array_sort(F.collect_list(entry)).alias("urn")).withColumn("_shard", F.lit(0))
    for level in range(levels):
        node = node.withColumn("drawn", _drawn(F.col("urn"), F.col("_shard"), level))
        first = F.zip_with("urn", "drawn", lambda u, d: F.struct(u["_source"].alias("_source"), d.alias("n")))
        second = F.zip_with(
            "urn", "drawn", lambda u, d: F.struct(u["_source"].alias("_source"), (u["n"] - d).alias("n"))
        )
        node = node.select("_shard", F.posexplode(F.array(first, second)).alias("half", "urn"))
        node = node.select((2 * F.col("_shard") + F.col("half")).alias("_shard"), "urn")
    return node.select("_shard", F.inline("urn")).withColumnRenamed("n", "_quota")


def _draws(sized: DataFrame, aims: DataFrame, levels: int) -> DataFrame:
    """The blocks that the mix takes: ``_source``, ``_block`` and ``draws``, an entry for each time.

    An entry has the ``shard``, and for a block that is taken in part either the
    largest hash that is taken (``limit``) or the only one (``only``).
    """
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    aims = aims.withColumn("_times", times.cast("int"))
    aims = aims.withColumn("_rest", F.col("target") - F.col("_times") * F.col("source_size"))
    permuted = Window.partitionBy("_source").orderBy(F.xxhash64("_source", "_block"), "_block")
    blocks = sized.groupBy("_source", "_block").agg(F.sum("_size").alias("_words"))
    blocks = blocks.withColumn("_end", F.sum("_words").over(permuted)).join(F.broadcast(aims), "_source")
    blocks = stored(blocks.withColumn("_room", F.col("_rest") - F.col("_end") + F.col("_words")))

    # The first block that does not fit is taken up to a hash.
    partly = blocks.where("_room > 0 and _end > _rest").select("_source", "_block", "_room")
    by_hash = Window.partitionBy("_source").orderBy("_hash")
    inside = sized.join(F.broadcast(partly), ["_source", "_block"])
    inside = inside.withColumn("_sum", F.sum("_size").over(by_hash)).where("_sum <= _room")
    cut = inside.groupBy("_source", "_block").agg(
        F.max("_hash").alias("limit"), F.max("_sum").alias("_taken")
    )
    # One more document, the one that comes nearest to filling what is still missing.
    gaps = partly.join(cut, ["_source", "_block"], "left").select(
        "_source",
        F.col("_block").alias("_cut_block"),
        "limit",
        (F.col("_room") - F.coalesce("_taken", F.lit(0))).alias("_gap"),
    )
    gaps = stored(gaps)
    later = blocks.where("_end > _rest").select("_source", "_block")
    free = sized.join(F.broadcast(gaps), "_source").where(
        "_size > 0 and _size < 2 * _gap and (_block != _cut_block or limit is null or _hash > limit)"
    )
    free = free.join(broadcast_if_small(later, BROADCAST_ROWS), ["_source", "_block"], "left_semi")
    nearest = F.struct(F.abs(F.col("_size") - F.col("_gap")), "_hash")
    last = free.groupBy("_source").agg(F.min_by(F.struct("_block", "_hash"), nearest).alias("last"))

    nothing = F.lit(None).cast("long")
    passes = F.filter(F.sequence(F.lit(0), F.col("_times")), lambda i: (i > 0) | (F.col("_end") <= F.col("_rest")))
    whole = blocks.select("_source", "_block", F.explode(passes).alias("_pass"), nothing.alias("limit"), nothing.alias("only"))
    part = gaps.where("limit is not null").select("_source", F.col("_cut_block").alias("_block"), F.lit(0).alias("_pass"), "limit", nothing.alias("only"))
    single = last.select("_source", "last._block", F.lit(0).alias("_pass"), nothing.alias("limit"), F.col("last._hash").alias("only"))
    drawn = whole.unionByName(part).unionByName(single)

    order = Window.partitionBy("_source").orderBy(F.xxhash64("_block", "_pass", F.lit("draw")), "_block", "_pass", "only")
    drawn = stored(drawn.withColumn("_place", F.row_number().over(order)))
    quotas = split_quotas(drawn.groupBy("_source").agg(F.count("*").alias("_quota")), levels)
    filled = F.sum("_quota").over(Window.partitionBy("_source").orderBy("_shard"))
    places = F.explode(F.sequence(F.col("_filled") - F.col("_quota") + 1, F.col("_filled")))
    shards = quotas.where("_quota > 0").withColumn("_filled", filled).select("_source", "_shard", places.alias("_place"))
    placed = drawn.join(shards, ["_source", "_place"])
    return placed.groupBy("_source", "_block").agg(
        F.collect_list(F.struct(F.col("_shard").alias("shard"), "limit", "only")).alias("draws")
    )


def _copies() -> Column:
    """The shards that take the document, one entry for each copy."""
    taken = F.filter(
        "draws",
        lambda d: (d["limit"].isNull() | (F.col("_hash") <= d["limit"]))
        & (d["only"].isNull() | (F.col("_hash") == d["only"])),
    )
    return F.coalesce(F.transform(taken, lambda d: d["shard"]), F.array().cast("array<int>"))


def _plan(docs: DataFrame, levels: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    sized = stored(_keyed(docs, "doc_id"))
    sizes = sized.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    aims = stored(targets(sizes))
    draws = broadcast_if_small(stored(_draws(sized, aims, levels)), BROADCAST_ROWS)
    return sized, aims, draws


def mix_report(docs: DataFrame, levels: int = SHARDS_LOG2) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id``, ``size`` (words, null text 0), ``source_size``, ``target`` (of the
    source) and ``taken``: the document's words times the copies that the mix has of it.  A null source
    is a source of its own.  Rows that repeat an id with its text are taken together.
    """
    sized, aims, draws = _plan(docs, levels)
    found = sized.join(draws, ["_source", "_block"], "left").join(F.broadcast(aims), "_source")
    taken = (F.col("_size") * F.size(_copies())).alias("taken")
    return found.select("doc_id", F.col("_size").alias("size"), "source_size", "target", taken)


def mix(docs: DataFrame, levels: int = SHARDS_LOG2, shard_col: str | None = "shard") -> DataFrame:
    """The mixed documents with all their columns, and their shard; a document may come up to ``MOST`` times.

    ``shard_col`` names the shard's column and takes the place of one of that name; None leaves it out.

    Partitions hold pieces of one shard each or of a few, and their rows are in random order.
    """
    _, _, draws = _plan(docs, levels)
    keyed = _keyed(docs, F.struct("*").alias("doc"))  # so that no column can have the name of one used here
    copies = keyed.join(draws, ["_source", "_block"]).select("doc", "_hash", F.explode(_copies()).alias("shard"))
    spread = copies.repartition(F.col("shard"), F.pmod("_hash", F.lit(64)))
    mixed = spread.sortWithinPartitions("shard", F.xxhash64("_hash", "shard"))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c != shard_col]
    return mixed.select(*own, *([F.col("shard").alias(shard_col)] if shard_col else []))
