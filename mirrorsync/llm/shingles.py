"""Word shingles of texts as 63-bit hashes, in numpy.

Words are what stands between white space, with A-Z in lower case.  A text's set holds the
hash of every run of ``SIZE`` neighbouring words; a shorter text has one, of all its words,
and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np

SIZE = 5
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    for factor in (_U(0xD6E8FEB86659FD93), _U(0xA0761D6478BD642F)):
        x = (x ^ (x >> _U(32))) * factor
    return x ^ (x >> _U(32))


def shingle_sets(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending, as int64 (never negative)."""
    data = np.frombuffer(b"".join(b" " + bytes(t) for t in texts) + b" ", np.uint8)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    change = np.diff(blank.view(np.int8))
    starts, ends = np.flatnonzero(change == -1) + 1, np.flatnonzero(change == 1) + 1
    words = np.empty(0, _U)
    if len(starts):
        sizes = ends - starts
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first, sizes)
        letters = data[~blank].astype(np.int64)
        letters += 32 * ((letters >= 65) & (letters <= 90)) + 256 * (place + 1)
        words = _mixed(np.add.reduceat(_mixed(letters.view(_U)), first))
    of_text = np.searchsorted(starts, np.r_[0, np.cumsum(lengths)])
    runs = _runs(words, SIZE)
    for begin, end in zip(of_text[:-1], of_text[1:], strict=True):
        found = runs[begin : end - SIZE + 1] if end - begin >= SIZE else _runs(words[begin:end], end - begin)
        yield np.unique(found).view(np.int64)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    count = len(words) - size + 1
    if size == 0 or count <= 0:
        return np.empty(0, _U)
    total = np.full(count, size, _U)
    for i in range(size):
        total = total * _U(0x9E3779B97F4A7C15) + words[i : i + count]
    return _mixed(total) >> _U(1)


def digest(hashes: np.ndarray) -> bytes:
    """16 bytes that name a set."""
    return blake2b(hashes.tobytes(), digest_size=16).digest()
