"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import mirrorsync
from mirrorsync.session import broadcast_if_small, checkpoint_dir

#: Rows of an id table up to which a filter broadcasts it (16 to 24 bytes a row).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that it ran, not the
    steps before this one, and two readers share one computation.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """What tells a document's row from others, also where an id is null or repeated."""
    return [F.col(id_col).alias("_id"), F.xxhash64(text_of(text_col)).alias("_hash")]


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in ``dropped`` (columns _id, _hash).

    The texts stay in the tasks that read them if the dropped keys are few
    enough to broadcast; their number is counted first.
    """
    gone = broadcast_if_small(dropped, BROADCAST_ROWS)
    match = F.col(id_col).eqNullSafe(gone["_id"]) & (F.xxhash64(text_of()) == gone["_hash"])
    return docs.join(gone, match, "left_anti")


def slices(
    batch: pa.RecordBatch, most: int = 1 << 19
) -> Iterator[tuple[pa.Array, list[memoryview]]]:
    """Cut a batch of (id, binary text) rows so that a slice holds about ``most`` bytes.

    Arrays over all texts of a slice then stay small; one longer text is a slice
    of its own.  Yields the ids and the texts.
    """
    texts = [memoryview(t.as_buffer()) for t in batch.column(1)]
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield batch.column(0).slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield batch.column(0).slice(start), texts[start:]


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers of a session, once, so that none needs it installed."""
    context = spark.sparkContext
    if any(f.endswith("/mirrorsync.zip") for f in context.listFiles):
        return
    root = Path(mirrorsync.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="mirrorsync-package-")) / "mirrorsync.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(root.rglob("*.py")):
            out.write(module, module.relative_to(root.parent))
    context.addPyFile(str(archive))


def map_batches(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def sampled(rows: DataFrame, most: int, key: str) -> DataFrame:
    """About ``most`` rows, never more, and the same ones on every run: those with the smallest hashed ``key``.

    Rows are counted first and thinned where they are read, so that no task
    sends more than its share to the final choice.
    """
    share = min(1.0, 1.1 * most / max(1, rows.count()))
    order = F.pmod(F.xxhash64(key), F.lit(1 << 40))
    return rows.where(order < int(share * (1 << 40))).orderBy(order, key).limit(most)


class Remembered:
    """What ``compute`` gave for the words met so far, as bytes, within a bound of memory.

    When half the bound is reached, a new generation begins and the one before the last is
    forgotten.  A word that is still in use moves along, so common words are computed once.
    """

    def __init__(self, compute: Callable[[list], list[bytes]], most: int = 192 << 20):
        self.compute, self.most = compute, most
        self.now, self.before, self.size = {}, {}, 0

    def __call__(self, texts: Sequence[list]) -> Iterator[bytes]:
        """For each text, a list of words, its words' bytes joined."""
        self._learn(set().union(*texts))
        return (b"".join(map(self.now.__getitem__, words)) for words in texts)

    def each(self, words: list) -> list[bytes]:
        """The bytes of each of these distinct words."""
        self._learn(words)
        return list(map(self.now.__getitem__, words))

    def _learn(self, words: Iterable) -> None:
        if self.size > self.most // 2:
            self.now, self.before, self.size = {}, self.now, 0
        missing = [w for w in words if w not in self.now]
        found = {w: self.before[w] for w in missing if w in self.before}
        new = [w for w in missing if w not in found]
        found.update(zip(new, self.compute(new), strict=True))
        self.now.update(found)
        self.size += sum(map(len, found)) + sum(map(len, found.values())) + 180 * len(found)  # 180: the objects
