"""SentencePiece encoding that keeps each piece's place in the original text.

The model's compiled character map is a trie from byte strings to replacements.
Normalising takes the longest entry that begins at each position and records
which source byte every normalised byte comes from.  A piece covers a known
number of normalised bytes, so its end projects back to a byte of the source.

Ids are always the library's own.  Where no piece of the model joins a space to
what stands before it, and the map is empty, words are encoded once and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import Remembered, map_batches, slices, text_of

SPACE = "▁"  # stands for a space in pieces

#: Bytes of words and ids that a worker remembers, beside the model and the offsets of whole texts.
WORD_MEMORY = 64 << 20


def character_map(blob: bytes) -> dict[bytes, bytes]:
    """The entries of a compiled character map.

    Layout: the trie's size in bytes (uint32), its units (uint32, a double array),
    then the replacements, each ended by a zero byte.  In a unit, bits 0-7 and 31
    are the label, bit 8 says that a value follows, and bits 10-30, shifted left
    by 8 if bit 9 is set, lead to the children.
    """
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units = np.frombuffer(blob[4 : 4 + size], "<u4").astype(np.int64)
    targets = blob[4 + size :]

    def children(at: np.ndarray) -> np.ndarray:
        shift = np.where(units[at] >> 9 & 1, 8, 0)
        return at ^ ((units[at] >> 10 & 0x1FFFFF) << shift)

    entries, labels = {}, np.arange(1, 256)
    nodes, keys = children(np.zeros(1, np.int64)), [b""]
    while len(nodes):
        reached = nodes[:, None] ^ labels
        inside = reached < len(units)
        hit = inside & ((units[np.where(inside, reached, 0)] & 0x800000FF) == labels)
        parent, label = np.nonzero(hit)
        at = reached[parent, label]
        keys = [keys[p] + bytes([labels[b]]) for p, b in zip(parent, label, strict=True)]
        nodes = children(at)
        for i in np.flatnonzero(units[at] >> 8 & 1):
            start = int(units[nodes[i]] & 0x7FFFFFFF)
            entries[keys[i]] = targets[start : targets.index(0, start)]
    return entries


class Normaliser:
    """The normalisation that a model's settings ask for, with the source of every byte."""

    def __init__(self, spec):
        self.entries = character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.entries), default=0)
        heads = {k.decode(errors="replace")[0] for k in self.entries}
        self.heads = re.compile("[" + "".join(map(re.escape, sorted(heads))) + "]") if heads else None
        self.prefix = spec.add_dummy_prefix
        self.squeeze = spec.remove_extra_whitespaces

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each (and the end) the source offset it begins at."""
        data, origin = np.frombuffer(source, np.uint8), np.arange(len(source) + 1)
        if self.heads:
            data, origin = self._mapped(source)
        if self.squeeze:
            space = data == 32
            keep = ~(space & np.r_[True, space[:-1]]) if len(data) else space
            if len(data) and keep.any() and space[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            data, origin = data[keep], np.r_[origin[:-1][keep], len(source)]
        if not len(data):
            return b"", np.array([len(source)])
        width = np.where(data == 32, len(SPACE.encode()), 1)
        origin = np.r_[np.repeat(origin[:-1], width), len(source)]
        text = data.tobytes().replace(b" ", SPACE.encode())
        if self.prefix:
            text, origin = SPACE.encode() + text, np.r_[[0] * len(SPACE.encode()), origin]
        return text, origin

    def _mapped(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        out, origin, done = bytearray(), [], 0
        text, at, place = source.decode(), 0, 0
        for hit in self.heads.finditer(text):
            if hit.start() < at:
                continue
            place += len(text[at : hit.start()].encode())
            at = hit.start()
            for size in range(min(self.longest, len(source) - place), 0, -1):
                new = self.entries.get(source[place : place + size])
                if new is not None:
                    out += source[done:place] + new
                    origin += [*range(done, place), *[place] * len(new)]
                    at += len(source[place : place + size].decode())
                    place = done = place + size
                    break
        out += source[done:]
        origin += range(done, len(source) + 1)
        return np.frombuffer(bytes(out), np.uint8), np.array(origin)


class Encoder:
    """A SentencePiece model with byte fallback, and the offsets of its pieces."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("offsets need a model with byte fallback and spaces before words")
        self.normalise = Normaliser(proto.normalizer_spec)
        byte = proto.SentencePiece.BYTE
        self.widths = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces])
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        plain = self.normalise.prefix and not self.normalise.squeeze and not self.normalise.entries
        self.by_word = plain and not any(crossing.search(p.piece) for p in proto.pieces)
        self.known = Remembered(
            lambda words: [array("i", ids).tobytes() for ids in self.model.encode(words, num_threads=1)], WORD_MEMORY
        )

    def ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The library's ids of each text."""
        if not self.by_word:
            return [np.array(i, np.int32) for i in self.model.encode(list(texts), num_threads=1)]
        return [np.frombuffer(ids, np.int32) for ids in self.known([_words(t) for t in texts])]

    def ends(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """Where each piece ends in ``text``, in bytes; a piece begins where the last one ended."""
        _, origin = self.normalise(text)
        return origin[np.cumsum(self.widths[ids])].astype(np.int32)


def _words(text: str) -> list[str]:
    """Cut before the last of the spaces that precede a word; that space is left out.

    The library puts a space before each text that it encodes, and so restores it.
    Further spaces stay with the word after them, or with the last word.
    """
    words = text.split(" ")
    if "" not in words:
        return words
    found = re.findall(r" ( *[^ ]+(?: +\Z)?)", " " + text)
    return found or [text] * bool(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's own ``Encoder`` for a file; it outlives the task."""
    return Encoder(path)


def encode(docs: DataFrame, model_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and ``ends`` for every row and its whole text.

    ``ids`` are the library's, without begin and end ids.  ``ends`` holds the byte
    offset in the UTF-8 text at which each piece ends; pieces tile the text, and one
    that only completes a replaced character has its bytes.  Null counts as empty,
    with no ids.

    With ``decoded``, a column of this name holds the text that the library makes of the ids.  That
    takes one worker and one model, where :func:`decode` after this takes two.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        for batch in batches:
            for keys, texts in slices(batch):
                ids = model.ids([str(t, "utf-8") for t in texts])
                ends = [model.ends(bytes(t), i) for t, i in zip(texts, ids, strict=True)]
                columns = {"doc_id": keys, "ids": _lists(ids), "ends": _lists(ends)}
                if decoded:
                    columns["decoded"] = _decoded(model.model, ids)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.encode(text_of(), "utf-8").alias("text"))
    return map_batches(rows, run, f"doc_id {kind}, ids array<int>, ends array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the library makes of ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = _decoded(model, [i.values.to_numpy() for i in batch["ids"]])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_batches(encoded, run, f"{fields}, decoded string")


def _decoded(model, rows: list[np.ndarray]) -> pa.Array:
    return pa.array([model.decode(ids.tolist()) if len(ids) else "" for ids in rows], pa.string())


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).astype(np.int32))
