"""Token ids in compact files, and reading them back.

Ids are replaced by their frequency rank over the whole corpus, so that common
tokens have small numbers, and ranks are stored in as few whole bytes as they
need.  The byte lengths stand apart from the data, in control bytes: two bits for
each number (length - 1), four numbers to a control byte, the first in the lowest bits.

A token folder holds two Parquet tables, so Spark's committer makes each file
complete or absent when an executor is lost:

* ``ranks``: ``token``, ``rank`` - the code book;
* ``documents``: ``shard``, ``doc_id``, ``n_tokens``, ``control``, ``data`` - in
  ascending id order, within a file and from shard to shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorsync.llm.common import map_batches, slices, stored, text_of
from mirrorsync.llm.words import id_limit, word_tokens

#: Bytes of text that a worker encodes at a time: it looks up each of their distinct words once.
TEXT_BYTES = 8 << 20

#: Which of the 16 bytes of four numbers are stored, for each control byte.
STORED = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[..., None]
STORED = STORED.reshape(256, 16)


def _stored_bytes(control: np.ndarray, count: int) -> np.ndarray:
    return STORED.take(control, axis=0).ravel()[: 4 * count]


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    for bits in (8, 16, 24):
        codes[: len(numbers)] += numbers >= 1 << bits
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = numbers.view(np.uint8).compress(_stored_bytes(control, len(numbers)))
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` stored."""
    numbers = np.zeros(count, "<u4")
    places = np.flatnonzero(_stored_bytes(np.frombuffer(control, np.uint8), count))
    numbers.view(np.uint8)[places] = np.frombuffer(data, np.uint8)
    return numbers


def encode_once(docs: DataFrame, tokenizer_file: str, end_token: int, width: str) -> DataFrame:
    """Every text's token ids, and how often each task met each token.

    A row holds a document's ``doc_id`` and ``ids`` (little-endian integers of numpy type
    ``width``), or a task's ``counts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(max(id_limit(tokenizer_file), end_token + 1), np.int64)
        end = np.array([end_token], np.uint32)
        counts_type = pa.map_(pa.int64(), pa.int64())
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_ids, texts in slices(batch, TEXT_BYTES):
                rows = [np.r_[t, end] for t in word_tokens(tokenizer_file).encode(texts)]
                met += np.bincount(np.concatenate(rows), minlength=len(met))
                ids = pa.array([r.astype(width).tobytes() for r in rows], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, ids, pa.nulls(len(rows), counts_type)], ["doc_id", "ids", "counts"]
                )
        if id_type is not None:
            tokens = np.flatnonzero(met)
            counts = pa.MapArray.from_arrays([0, len(tokens)], pa.array(tokens), pa.array(met[tokens]))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, id_type), pa.nulls(1, pa.binary()), counts], ["doc_id", "ids", "counts"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.encode(text_of(), "utf-8").alias("text"))
    return map_batches(texts, run, f"doc_id {kind}, ids binary, counts map<long, long>")


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_token: int) -> None:
    """Encode every whole text and write a token folder at ``path``, which must be new.

    Texts are encoded without added special tokens and end with ``end_token``.
    Null counts as empty: such a document holds the end token only.  Rows with one
    id stand next to each other in the order of their tokens; null ids come first.

    Texts are encoded where they are read, once; only their ids are sorted.
    """
    spark = docs.sparkSession
    width = "<u2" if max(id_limit(tokenizer_file), end_token + 1) <= 1 << 16 else "<u4"
    encoded = stored(encode_once(docs, tokenizer_file, end_token, width))
    met = encoded.where("counts IS NOT NULL").select(F.explode("counts").alias("token", "n"))
    counts = met.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token")
    by_rank = [r["token"] for r in counts.collect()]  # at most one row for each vocabulary entry
    by_rank = by_rank or [end_token]
    book = list(enumerate(by_rank))
    spark.createDataFrame(book, "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(max(by_rank) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, rows in slices(batch):
                numbers = [ranks[np.frombuffer(r, width)] for r in rows]
                packed = [pack(n) for n in numbers]
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids,
                        pa.array([len(n) for n in numbers], pa.int64()),
                        pa.array([c for c, _ in packed], pa.binary()),
                        pa.array([d for _, d in packed], pa.binary()),
                    ],
                    ["doc_id", "n_tokens", "control", "data"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = encoded.where("ids IS NOT NULL").select("doc_id", "ids")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    coded = map_batches(
        ordered, run, f"doc_id {kind}, n_tokens long, control binary, data binary"
    )
    coded.select(F.spark_partition_id().alias("shard"), "*").write.parquet(f"{path}/documents")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token folder, decoded from its files.

    ``start`` is the number of ids in all documents before it, ``n_tokens`` its own
    with the end token, ``ids_crc32`` the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()
    tokens = book["token"].to_numpy("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("control", "data", "n_tokens"))
            sums = [zlib.crc32(tokens[unpack(*row)]) for row in zip(*columns, strict=True)]
            kept = [batch[c] for c in ("shard", "doc_id", "n_tokens", "place")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sums, pa.int64())],
                ["shard", "doc_id", "n_tokens", "place", "ids_crc32"],
            )

    files = spark.read.parquet(f"{path}/documents")
    kind = files.schema["doc_id"].dataType.simpleString()
    place = F.monotonically_increasing_id().alias("place")
    decoded = map_batches(
        files.select("*", place), run, f"shard int, doc_id {kind}, n_tokens long, place long, ids_crc32 long"
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("shard").orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    offsets = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return decoded.join(F.broadcast(offsets), "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "ids_crc32"
    )
