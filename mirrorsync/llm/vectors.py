"""Near-duplicate vectors: every pair with a cosine of ``SIMILAR`` or more is linked.

1. Equal directions become one class, so copies never meet each other.
2. Reference points (pivots) are chosen from a bounded sample, far apart.  A class is described by
   its ``NEAREST`` pivots, and stands in one inverted list for every ``SHARED`` of them.  Classes that
   share as many pivots, as alike vectors do, meet in a list.
3. Classes of one dense region form a ball around their mean direction, if they are within ``WIDEST`` of it.
   A list holds the ball once, however many members it has.
4. Balls that meet and are close enough are compared by rings, members at a similar angle from the
   centre.  The triangle inequality mostly says at once that all members of two rings are linked, or none.
   Only where it does not are vectors compared, in packs, by matrix products that
   return counts and not pairs.

So a group of near copies that holds a third of all rows costs little more than its rows.  Links below the
threshold are never made; a pair is missed if its vectors share fewer than ``SHARED`` pivots.  With random
vectors of 64 components and a cosine of just 0.95 that is 1 in 90 with 1,024 pivots, and 1 in 35 with 4,096.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import map_batches, sampled, stored
from mirrorsync.llm.components import components

SIMILAR = 0.95
REACH = float(np.arccos(SIMILAR))  # the angle up to which vectors are linked
NEAREST, SHARED = 8, 3
#: Pivots are four times the square root of the number of classes, so that lists grow slowly.
PIVOTS = (64, 4096)
WIDEST = 0.75 * REACH
RING = REACH / 32
PACK = 512
SURE = 1e-7  # rounding of angles: what is closer to a limit is compared
#: Vectors that a worker handles at once.
ROWS = 1024


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(batch), ROWS):
        yield batch.slice(start, ROWS)


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column without nulls, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def angles(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Angles between unit vectors, row by row; small ones are exact too."""
    return 2 * np.arcsin(np.minimum(1, np.linalg.norm(one - other, axis=1) / 2))


def _units(rows: DataFrame, width: int) -> DataFrame:
    """Add ``digest`` and ``unit``, the direction in double precision; null for vectors that have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch):
                ids, vectors = part.columns
                usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
                values = matrix(vectors.filter(usable)).astype(np.float64).reshape(-1, width)
                largest = np.abs(values).max(axis=1, initial=0)
                good = np.isfinite(largest) & (largest > 0)
                values = values[good] / largest[good, None]
                values = values / np.linalg.norm(values, axis=1, keepdims=True) + 0.0  # no -0.0
                place = np.full(len(part), -1)
                place[np.flatnonzero(usable.to_numpy(zero_copy_only=False))[good]] = np.arange(len(values))
                at = pa.array(place, mask=place < 0)
                digests = pa.array([hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in values], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, digests.take(at), _lists(values).take(at)], ["vec_id", "digest", "unit"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return map_batches(rows, run, f"vec_id {kind}, digest binary, unit array<double>")


def _lists(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values).ravel())


def choose_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` vectors of ``sample``, each as far as possible from those before it.

    It ends when all others are alike to a chosen one: a group of near copies gives few pivots.
    """
    chosen, closest, at = [], np.full(len(sample), -1.0), 0
    while len(sample) and len(chosen) < most and closest[at] < SIMILAR:
        chosen.append(at)
        closest = np.maximum(closest, sample @ sample[at])
        at = int(closest.argmin())
    return sample[chosen]


def pivot_keys(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The inverted lists of each vector: a number for every ``SHARED`` of its ``NEAREST`` pivots."""
    near = min(NEAREST, len(pivots))
    similar = vectors @ pivots.T
    nearest = np.sort(np.argpartition(-similar, near - 1, axis=1)[:, :near], axis=1).astype(np.int64)
    keys = np.zeros((len(vectors), 1), np.int64)
    if near >= SHARED:
        groups = np.array(list(combinations(range(near), SHARED)))
        keys = nearest[:, groups] @ (len(pivots) ** np.arange(SHARED))
    return keys


def _listed(classes: DataFrame) -> DataFrame:
    """``digest``, ``key`` for each inverted list that holds several classes, and their number ``size``."""
    count = classes.count()
    most = int(np.clip(4 * count**0.5, *PIVOTS))
    sample = sampled(classes.select("digest", "unit"), 2 * most, "digest").toArrow()
    pivots = choose_pivots(matrix(sample["unit"].combine_chunks()), most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch):
                keys = _lists(pivot_keys(matrix(part["unit"]), pivots))
                yield pa.RecordBatch.from_arrays([part["digest"], keys], ["digest", "keys"])

    keys = map_batches(classes.select("digest", "unit"), run, "digest binary, keys array<long>")
    keys = stored(keys.select("digest", F.explode("keys").alias("key")))
    return keys.join(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")


def _in_balls(classes: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every class with its ``ball`` and ``off``, its angle from the centre; and the balls.

    A class joins the ball of its longest list, if it is near enough to that list's mean; else it is
    a ball of its own.
    """
    homes = listed.groupBy("digest").agg(F.max(F.struct("size", "key")).alias("top")).select("digest", F.col("top.key").alias("home"))
    housed = stored(classes.join(homes, "digest"))
    mean = Summarizer.mean(array_to_vector("unit"))
    centres = stored(housed.groupBy("home").agg(vector_to_array(mean).alias("mean")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch):
                means = matrix(part["mean"])
                means = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-300)
                off = angles(matrix(part["unit"]), means)
                inside = off <= WIDEST
                homes = [int(h).to_bytes(8, "big") for h in part["home"].to_numpy()]
                own = part["digest"].to_pylist()
                balls = pa.array([h if i else d for h, d, i in zip(homes, own, inside, strict=True)], pa.binary())
                centre = np.where(inside[:, None], means, matrix(part["unit"]))
                columns = [part["digest"], part["n"], part["unit"], balls, pa.array(np.where(inside, off, 0.0)), _lists(centre)]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "n", "unit", "ball", "off", "centre"])

    fields = "digest binary, n long, unit array<double>, ball binary, off double, centre array<double>"
    members = map_batches(housed.join(centres, "home").select("digest", "n", "unit", "home", "mean"), run, fields)
    members = stored(members.withColumn("ring", F.floor(F.col("off") / RING)))
    balls = members.groupBy("ball").agg(F.max("off").alias("radius"), F.any_value("centre").alias("centre"))
    return members.drop("centre"), stored(balls)


def _close_balls(balls: DataFrame, listed: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of balls ``one``, ``other`` that share a list and may hold linked vectors, with the ``angle`` between them.

    Each ball also meets itself.
    """
    entries = stored(listed.select("digest", "key").join(members.select("digest", "ball"), "digest").select("key", "ball").distinct())
    met = entries.withColumnRenamed("ball", "one").join(entries.withColumnRenamed("ball", "other"), "key").where("one < other")
    sides = [
        balls.select(F.col("ball").alias(name), F.col("radius").alias(f"radius_{name}"), F.col("centre").alias(f"at_{name}"))
        for name in ("one", "other")
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch):
                angle = angles(matrix(part["at_one"]), matrix(part["at_other"]))
                limit = REACH + SURE + part["radius_one"].to_numpy() + part["radius_other"].to_numpy()
                found = pa.RecordBatch.from_arrays([part["one"], part["other"], pa.array(angle)], ["one", "other", "angle"])
                yield found.filter(pa.array(angle <= limit))

    pairs = met.select("one", "other").distinct().join(sides[0], "one").join(sides[1], "other")
    close = map_batches(pairs, run, "one binary, other binary, angle double")
    return close.unionByName(balls.select(F.col("ball").alias("one"), F.col("ball").alias("other"), F.lit(0.0).alias("angle")))


def _meetings(close: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of rings that may hold linked vectors.  ``sure``: all their members are linked; ``same``: it is one ring."""
    rings = stored(
        members.groupBy("ball", "ring").agg(
            F.min("off").alias("low"),
            F.max("off").alias("high"),
            F.count("*").alias("classes"),
            F.sum("n").alias("rows"),
            F.min("digest").alias("first"),
        )
    )
    one, other = (
        rings.select(F.col("ball").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in rings.columns if c != "ball"))
        for name in ("one", "other")
    )
    met = close.join(one, "one").join(other, "other").where("one < other OR ring_one <= ring_other")
    same = (F.col("one") == F.col("other")) & (F.col("ring_one") == F.col("ring_other"))
    apart = F.greatest(
        F.col("angle") - F.col("high_one") - F.col("high_other"),
        F.col("low_one") - F.col("angle") - F.col("high_other"),
        F.col("low_other") - F.col("angle") - F.col("high_one"),
    )
    sure = F.col("angle") + F.col("high_one") + F.col("high_other") <= REACH - SURE
    return met.where(apart <= REACH + SURE).withColumns({"same": same, "sure": sure | (same & (F.col("classes_one") == 1))})


def compare(one: pa.StructArray, other: pa.StructArray, same: bool) -> tuple[np.ndarray, np.ndarray, list[tuple[bytes, bytes]]]:
    """Linked rows of each member of both packs, and links that connect the members' nodes.

    ``same``: both are one pack, whose second counts are then left out.
    """
    alike = matrix(one.field("unit")) @ matrix(other.field("unit")).T >= SIMILAR
    counts = [alike @ other.field("n").to_numpy(), one.field("n").to_numpy() @ alike]
    if same:
        counts[1] = counts[1] * 0
    # Every member takes the smallest place that its links lead to, until nothing changes.
    far = len(one)
    left, right = np.where(alike.any(axis=1), np.arange(far), far), None
    while True:
        right = np.where(alike, left[:, None], far).min(axis=0, initial=far)
        again = np.minimum(left, np.where(alike, right, far).min(axis=1, initial=far))
        if (again == left).all():
            break
        left = again
    nodes = one.field("node").to_pylist()
    ends = [*zip(nodes, left, strict=True), *zip(other.field("node").to_pylist(), right, strict=True)]
    return *counts, list({(node, nodes[at]) for node, at in ends if at < far and node != nodes[at]})


def _compared(meetings: DataFrame, members: DataFrame) -> DataFrame:
    """What the vectors of unsure meetings say: ``digest`` and linked ``rows``, or two connected nodes ``a``, ``b``."""
    unsure = stored(meetings.where("NOT sure"))
    sizes = unsure.select(
        F.inline(F.array(*(F.struct(F.col(s).alias("ball"), F.col(f"ring_{s}").alias("ring"), F.col(f"classes_{s}").alias("classes")) for s in ("one", "other"))))
    ).distinct()
    pack = F.pmod(F.xxhash64("digest"), F.ceil(F.col("classes") / PACK)).alias("pack")
    packs = members.join(sizes, ["ball", "ring"]).groupBy("ball", "ring", pack).agg(
        F.collect_list(F.struct("digest", "n", "unit", "node")).alias("members")  # about PACK, by hash
    )
    packs = stored(packs)
    jobs = unsure.select("one", "ring_one", "other", "ring_other", "same")
    for side in ("one", "other"):
        found = packs.select(*(F.col(c).alias(f"{c}_{side}" if c != "ball" else side) for c in packs.columns))
        jobs = jobs.join(found, [side, f"ring_{side}"])
    jobs = jobs.where("NOT same OR pack_one <= pack_other")
    jobs = jobs.select("members_one", "members_other", (F.col("same") & (F.col("pack_one") == F.col("pack_other"))).alias("same"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one, other = batch["members_one"][i].values, batch["members_other"][i].values
                *counts, links = compare(one, other, batch["same"][i].as_py())
                digests = pa.concat_arrays([one.field("digest"), other.field("digest")])
                rows = pa.array(np.concatenate(counts).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [digests, rows, *[pa.nulls(len(rows), pa.binary())] * 2], ["digest", "rows", "a", "b"]
                )
                ends = [pa.array([link[k] for link in links], pa.binary()) for k in (0, 1)]
                empty = [pa.nulls(len(links), pa.binary()), pa.nulls(len(links), pa.int64())]
                yield pa.RecordBatch.from_arrays([*empty, *ends], ["digest", "rows", "a", "b"])

    return stored(map_batches(jobs, run, "digest binary, rows long, a binary, b binary"))


def link_alike(vectors: DataFrame) -> DataFrame:
    """For every row of ``vectors`` (``vec_id``, ``embedding``), its links and its component.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest ``vec_id`` that
    links lead to, itself included) and ``kept`` (whether that is this row's).  Vectors that are null or zero, hold
    null or non-finite components, or are not as long as most, link with nothing.  Null ids are ignored for
    ``component_id``, and rows that repeat an id count as rows of their own.
    """
    rows = vectors.select("vec_id", "embedding")
    lengths = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), "width").first()
    units = stored(_units(rows, usual["width"] if usual else 1))
    classes = stored(
        units.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.min("vec_id").alias("least"), F.any_value("unit").alias("unit"))
    )
    totals, roots = _linked(classes) if not classes.isEmpty() else (None, None)
    named = classes.select("digest", "n", "least")
    if totals is None:
        named = named.withColumns({"rows": F.lit(None).cast("long"), "root": F.col("digest")})
    else:
        named = named.join(totals, "digest", "left").join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    named = stored(named)
    groups = stored(named.groupBy("root").agg(F.min("least").alias("component_id")))
    # A class counts its own rows too, so one is taken off.
    named = named.join(groups, "root").select("digest", (F.coalesce("rows", "n") - 1).alias("n_links"), "component_id")
    found = units.select("vec_id", "digest").join(stored(named), "digest", "left")
    component = F.when(F.col("n_links") > 0, F.col("component_id")).otherwise(F.col("vec_id"))
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _linked(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of each class that shares a list: linked ``rows``, its own included; and the ``root`` of its component."""
    listed = stored(_listed(classes))
    members, balls = _in_balls(classes.select("digest", "n", "unit"), listed)
    meetings = stored(_meetings(_close_balls(balls, listed, members), members))

    # All members of a ring that is surely linked are one node, named by the first of them.
    sides = [("one", "other"), ("other", "one")]
    sure = meetings.where("sure").select(
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.col(a).alias("ball"),
                        F.col(f"ring_{a}").alias("ring"),
                        F.when(~F.col("same") | F.lit(a == "one"), F.col(f"rows_{b}")).otherwise(0).alias("rows"),
                        (~F.col("same") | (F.col("classes_one") > 1)).alias("whole"),
                    )
                    for a, b in sides
                )
            )
        )
    )
    sure = stored(sure.groupBy("ball", "ring").agg(F.sum("rows").alias("sure_rows"), F.max("whole").alias("whole")))
    first = stored(members.groupBy("ball", "ring").agg(F.min("digest").alias("first")))
    members = members.join(sure, ["ball", "ring"], "left").join(first, ["ball", "ring"])
    members = stored(members.withColumn("node", F.when(F.col("whole"), F.col("first")).otherwise(F.col("digest"))).drop("first", "whole"))

    compared = _compared(meetings, members)
    more = compared.where("digest IS NOT NULL").groupBy("digest").agg(F.sum("rows").alias("more"))
    total = F.coalesce("sure_rows", F.lit(0)) + F.coalesce("more", F.lit(0))
    totals = members.join(more, "digest", "left").select("digest", total.alias("rows"))
    links = meetings.where("sure AND NOT same").select(F.col("first_one").alias("a"), F.col("first_other").alias("b"))
    links = links.unionByName(compared.where("a IS NOT NULL").select("a", "b"))
    roots = members.select("digest", "node").join(components(links), "node", "left")
    return totals, roots.select("digest", F.coalesce("root", "node").alias("root"))
