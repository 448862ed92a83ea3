"""Tokenising word by word, for tokenizers that never merge across white space.

Such a tokenizer gives a text the tokens of its words, one after the other, and
parts letters from punctuation.  A word here ends at ASCII white space, and where a letter of
``A-Za-z`` meets one of ``.,;:!?$%&*#``.  These are boundaries for every split pattern of this kind;
all else stays inside a word, where the tokenizer itself handles it, special strings too.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import Remembered, map_batches, text_of

LETTER_END = r"(?<=[A-Za-z])(?=[.,;:!?$%&*#])"
_LETTER_END = re.compile(LETTER_END.encode())

#: Words that the library encodes in one call; what it returns for a word takes far more memory than the ids.
AT_ONCE = 1 << 13

#: What each byte is to these boundaries.
SPACE, LETTER, MARK = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t\n\v\f\r")] = SPACE
KINDS[list(string.ascii_letters.encode())] = LETTER
KINDS[list(b".,;:!?$%&*#")] = MARK


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def words(text_col: str = "text") -> Column:
    """The text's words, as an array."""
    parts = F.split(text_of(text_col), r"[\x20\x09-\x0D]+|" + LETTER_END)
    return F.filter(parts, lambda w: w != "")


def split_words(text: bytes) -> list[bytes]:
    """The same words in Python."""
    return _LETTER_END.sub(b" ", text).split()


def word_array(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The same words of all texts as one array, and how many of them come before each text's end."""
    data = np.frombuffer(b" ".join([b"", *texts]), np.uint8)
    kinds = KINDS[data]
    before, kinds = kinds[:-1], kinds[1:]
    inside = kinds != SPACE
    first = inside & (before == SPACE) | (before == LETTER) & (kinds == MARK)
    letters = data[1:][inside]
    offsets = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    )
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words, np.searchsorted(np.flatnonzero(first), ends)


def word_counts(docs: DataFrame) -> DataFrame:
    """Every distinct word of all texts and how often it occurs: ``word``, ``n``."""
    return docs.select(F.explode(words()).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


@lru_cache(maxsize=2)
def id_limit(path: str) -> int:
    """One more than the highest token id."""
    return 1 + max(tokenizer(path).get_vocab().values())


class WordTokens:
    """Token ids of whole texts, encoding a word only when it is new to this worker."""

    def __init__(self, path: str):
        library = tokenizer(path)

        def ids(words: list[bytes]) -> list[bytes]:
            found = []
            for i in range(0, len(words), AT_ONCE):
                part = [w.decode() for w in words[i : i + AT_ONCE]]
                encoded = library.encode_batch_fast(part, add_special_tokens=False)
                found += [array("I", e.ids).tobytes() for e in encoded]
            return found

        self.known = Remembered(ids)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Every text's token ids.

        Each distinct word of ``texts`` is looked up once, so many texts at a time take less work.
        """
        words, before = word_array(texts)
        coded = words.dictionary_encode()
        ids = pa.array(self.known.each(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, offsets, data = ids.take(coded.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[before] // 4
        return np.split(np.frombuffer(data, np.uint32), ends)[:-1]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The worker's own ``WordTokens`` for a file; it outlives the task."""
    return WordTokens(path)


def with_pieces(counts: DataFrame, path: str) -> DataFrame:
    """Add ``pieces``, the number of tokens of each ``word``; ``n`` is passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = tokenizer(path).encode_batch_fast(
                batch["word"].to_pylist(), add_special_tokens=False
            )
            pieces = pa.array([len(e) for e in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["n"], pieces], ["word", "n", "pieces"]
            )

    return map_batches(counts.select("word", "n"), run, "word string, n long, pieces long")
