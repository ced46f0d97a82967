"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than the space and U+0009 to U+000D.
Those separators are single bytes in UTF-8, so words are found and hashed
on the bytes of a whole Arrow column without a Python loop over texts.

Equality of words, lines and word sequences is decided on 64-bit
polynomial hashes; two different ones agree with a chance of about 2**-55.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes handled at a time; one longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for reuse."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """Words of a column of texts; a null text has none.

    ``text[k]`` is the number of the text that word k stands in, ``start``
    and ``end`` its bytes, and the words of text i are ``first[i]`` up to
    ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        n = len(self.bytes)
        self.space = SPACES[self.bytes]
        before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
        before[1:], after[:n] = self.space, self.space
        before[self.offsets] = True
        ends = after[1:].copy()
        ends[self.offsets[1:][self.offsets[1:] > 0] - 1] = True
        self.start = np.flatnonzero(~self.space & before[:n])
        self.end = np.flatnonzero(~self.space & ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._sums = None

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """A hash for each byte range, by default for each word."""
        if self._sums is None:
            self._sums = np.zeros(len(self.bytes) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.bytes] * powers(_BASE, len(self.bytes)), out=self._sums[1:])
        start, end = (self.start, self.end) if start is None else (start, end)
        return mix((self._sums[end] - self._sums[start]) * powers(_INVERSE, len(self._sums))[start])

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``n`` consecutive words, and the number of the first
        word of each; none reaches over the end of a text."""
        at = np.arange(max(0, len(hashes) - n + 1))
        at = at[self.text[at] == self.text[at + n - 1]]
        out = hashes[at]
        for k in range(1, n):
            out = out * np.uint64(_BASE) + hashes[at + k]
        return mix(out), at

    def sequences(self, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash for the words from each ``start`` up to its ``end``."""
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(_BASE, len(hashes)), out=sums[1:])
        return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])

    def per_text(self, at: np.ndarray) -> np.ndarray:
        """How many of the text numbers ``at`` name each text."""
        return np.bincount(at, minlength=len(self.offsets) - 1).astype(np.int64)


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about CHUNK_BYTES of text in ``column``."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            until = np.searchsorted(size, (size[at - 1] if at else 0) + CHUNK_BYTES, side="right")
            until = max(int(until), at + 1)
            yield batch.slice(at, until - at)
            at = until


def carried(docs: DataFrame, columns: list[str] | None = None, **values) -> DataFrame:
    """``docs`` as a struct column ``row`` (all columns, or ``columns``) next
    to the named ``values``, so that no column of the caller's can clash
    with those an operator adds."""
    row = F.struct(*(columns if columns is not None else docs.columns))
    return docs.select(row.alias("row"), *[v.alias(k) for k, v in values.items()])
