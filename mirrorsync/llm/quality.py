"""Quality classifier: a small byte-level convolutional network in numpy.

A text's UTF-8 bytes become cells of ``CELL`` bytes.  A cell has one channel for
each class of byte (how many of its bytes are capitals, digits, brackets, ...)
and one for repetition (how well the bytes around it match those a word earlier).
Learned filters run over chunks of ``SPAN`` neighbouring cells, one chunk starting at every
cell, so chunks overlap and cover the whole text.  Each filter keeps its largest
response, and a logistic layer turns these into one probability.

The network is trained on a bounded sample of labelled documents and then scores
every document in the task that reads it, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import map_batches, sampled, slices, text_of

CELL, SPAN = 16, 4
#: Classes of bytes; what is in none of them (control characters) has no channel.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n\r",
    b".,;:",
    b"!?",
    b"'\"-",
    b"()[]{}",
    b"<>/\\=_",
    b"|",
    b"#$%&*@^~+`",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
)
LAGS = range(2, 34)
CHANNELS = len(CLASSES) + 1


def channels(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all texts in one array, each 0 to 1, and where each text's cells begin.

    ``SPAN`` empty cells follow each text, so that no chunk sees two texts.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(np.maximum(1, -(-lengths // CELL)) + SPAN)
    n, starts = int(ends[-1]), np.r_[0, ends[:-1]]
    data = np.zeros(n * CELL, np.uint8)
    for at, text in zip(starts * CELL, texts, strict=True):
        data[at : at + len(text)] = np.frombuffer(text, np.uint8)

    def per_cell(hits: np.ndarray) -> np.ndarray:
        halves = np.bitwise_count(hits.view(np.uint64))
        return halves[::2] + halves[1::2]

    out = np.empty((n, CHANNELS), np.float32)
    kinds = _KIND[data]
    for i in range(len(CLASSES)):
        out[:, i] = per_cell(kinds == i + 1)
    repeated = np.zeros(n, np.uint8)
    same, filled = np.zeros(len(data), bool), data != 0
    for lag in LAGS:
        same[:lag] = False
        np.equal(data[lag:], data[:-lag], out=same[lag:])
        same &= filled
        count = per_cell(same)
        wide = count.copy()
        wide[1:] += count[:-1]
        wide[:-1] += count[1:]
        np.maximum(repeated, wide, out=repeated)
    out[:, -1] = repeated / np.float32(3)
    return out / np.float32(CELL), starts


_KIND = np.zeros(256, np.uint8)
for _i, _bytes in enumerate(CLASSES):
    _KIND[list(_bytes)] = _i + 1


@dataclass
class Network:
    """Filters (SPAN, CHANNELS, k) with biases (k), and the logistic layer's weights (k + 1)."""

    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray

    def responses(self, cells: np.ndarray) -> np.ndarray:
        """Each filter's response to the chunk that starts at each cell (the last ones excepted)."""
        chunks = len(cells) - SPAN + 1
        return sum(cells[i : i + chunks] @ self.filters[i] for i in range(SPAN))

    def probability(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(found @ self.weights[:-1] + self.weights[-1])))

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        cells, starts = channels(texts)
        ends = np.r_[starts[1:], len(cells)] - SPAN
        between = np.stack([starts, ends], 1).ravel()
        largest = np.maximum.reduceat(self.responses(cells), between)[::2]
        return self.probability(np.maximum(largest + self.biases, 0)).astype(float)


def train(
    texts: list[bytes], labels: list[int], filters: int = 16, epochs: int = 40, seed: int = 7
) -> Network:
    """Fit the network with Adam on the logistic loss; the same input gives the same network.

    With no texts, or only one kind of label, the network gives the share of
    label 1 (0.5 with no texts) to every text.
    """
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, np.float32)
    share = float(y.mean()) if len(y) else 0.5
    prior = np.log(np.clip(share, 1e-3, 0.999) / np.clip(1 - share, 1e-3, 0.999))
    parts = [
        rng.normal(0, 0.5, (SPAN, CHANNELS, filters)).astype(np.float32),
        np.zeros(filters, np.float32),
        np.r_[rng.normal(0, 0.1, filters), prior].astype(np.float32),
    ]
    net = Network(*parts)
    if share in (0.0, 0.5, 1.0) and len(set(labels)) < 2:
        net.weights[:-1] = 0
        return net
    cells = [channels([t])[0][:-1] for t in texts]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step, size = 0, 64
    for epoch in range(epochs):
        order = rng.permutation(len(cells))
        for at in range(0, len(order), size):
            grads = [np.zeros_like(p) for p in parts]
            batch = order[at : at + size]
            for i in batch:
                response = net.responses(cells[i])
                where = response.argmax(0)
                found = np.maximum(response[where, np.arange(filters)] + net.biases, 0)
                error = net.probability(found) - y[i]
                grads[2] += error * np.r_[found, 1].astype(np.float32)
                back = error * net.weights[:-1] * (found > 0)
                grads[1] += back
                chunk = cells[i][where[:, None] + np.arange(SPAN)]
                grads[0] += np.einsum("k,ksc->sck", back, chunk)
            step += 1
            rate = 0.02 * (1 - epoch / epochs) + 0.001
            for p, g, m, v in zip(parts, grads, mean, spread, strict=True):
                g = g / len(batch) + 1e-4 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    label_col: str = "quality",
    sample_rows: int = 3000,
    longest: int = 50_000,
) -> Network:
    """Train on at most ``sample_rows`` labelled documents of at most ``longest`` characters.

    ``usable`` says which rows of ``labels`` may be learned from.  The sample is
    the same on every run: the rows with the smallest hashed ids, and of texts that
    share an id the first in order.  Both bounds
    hold for training only, and keep what reaches Spark's driver under 150 MB.
    """
    chosen = labels.where(usable & F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = sampled(
        chosen.select("doc_id", F.col(label_col).cast("int").alias("label")), sample_rows, "doc_id"
    )
    found = (
        docs.select("doc_id", text_of().alias("text"))
        .where(F.length("text") <= longest)
        .join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .toPandas()
        .sort_values(["doc_id", "label", "text"])
    )
    return train([t.encode() for t in found["text"]], found["label"].tolist())


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row and its whole text.

    Null counts as empty; an empty text has a score too.  Only ``doc_id`` and
    ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in slices(batch):
                scores = pa.array(network.score(texts), pa.float64())
                yield pa.RecordBatch.from_arrays([ids, scores], ["doc_id", "score"])

    rows = docs.select("doc_id", F.encode(text_of(), "utf-8").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, score double")
