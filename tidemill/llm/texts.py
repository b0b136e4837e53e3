"""Helpers shared by the text operators: bounded slices of Arrow batches and vectorised word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = b" \t\n\v\f\r"

_IS_WHITE = np.isin(np.arange(256), list(WHITE))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_BYTE_CODES[list(WHITE)] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut every batch into runs of rows whose texts hold about ``size`` bytes; one text is never cut."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def powers(factor: np.uint64, n: int) -> np.ndarray:
    """factor**0 to factor**(n-1), modulo 2**64."""
    out = np.full(n, factor, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class WordHashes:
    """64-bit hashes of the white-space separated words of many texts at once.

    A word's hash is a polynomial over random codes of its bytes, taken from
    one running sum over the joined texts, so no word is handled in Python.
    ``fold`` reads A-Z as a-z.
    """

    def __init__(self, fold: bool = False):
        self.codes = _FOLDED_CODES if fold else _BYTE_CODES
        self.up = self.down = np.ones(0, np.uint64)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all words, where each text's words begin in them (and their end), and each word's byte range in the texts joined by a space."""
        joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        if len(joined) > len(self.up):
            self.up, self.down = powers(_FACTOR, len(joined)), powers(_INVERSE, len(joined))
        white = _IS_WHITE[joined]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        total = np.cumsum(self.codes[joined] * self.up[: len(joined)])
        hashes = mixed((total[ends - 1] - total[starts - 1]) * self.down[starts])
        begins = np.cumsum([1, *(len(x) + 1 for x in texts)])
        return hashes, np.searchsorted(starts, begins), starts - 1, ends - 1


def window_hashes(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes, by doubling."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    n, part, width, done, out = len(words) - size + 1, words, 1, 0, None
    while True:
        if size & width:
            piece = part[done : done + n]
            out = piece.copy() if out is None else out * np.uint64(pow(factor, width, 1 << 64)) + piece
            done += width
        if done == size:
            return mixed(out)
        part = part[:-width] * np.uint64(pow(factor, width, 1 << 64)) + part[width:]
        width *= 2
