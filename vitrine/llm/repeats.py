"""Removing passages that repeat across documents, by recompression.

Texts are compressed in rounds.  A round names runs of one symbol and pairs
of symbols anew, where a symbol's own name decides whether it opens a pair,
closes one or gathers its run.  Names are fingerprints of what they stand
for, so the same passage gets the same names wherever it is, on any
executor, except near its ends, where it may pair with what surrounds it.

For every window of words, the symbols that cannot depend on its
surroundings follow from the window alone.  It is known by two neighbours
among them in the last round that leaves any: those with the least name, so
that the next windows mostly share them.  A window can only repeat if these
do, which one shuffle of the symbols reveals.  Neighbouring windows known by
the same symbol are compared together: where all their words are alike, only
the first stretch in the corpus stays.  Where only the symbol is, windows are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Words, carried, chunks, mix

WINDOW_WORDS = 20
ROUNDS = 3
# Rows that a task combines before it sends them on.
COMBINED_ROWS = 1_000_000
_OPENS, _CLOSES = np.uint64(115), np.uint64(230)   # of 256; the rest gather runs
_PAIR, _RUN = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def _least_between(value: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Where the least of value[lo:hi] is, for every range; none is empty."""
    found, least, size = np.empty_like(lo), np.arange(len(value)), 1
    while True:   # least[i] is the place of the least of value[i:i + size]
        fits = np.flatnonzero((hi - lo >= size) & (hi - lo < 2 * size))
        left, right = least[lo[fits]], least[hi[fits] - size]
        found[fits] = np.where(value[left] <= value[right], left, right)
        if not (hi - lo >= 2 * size).any():
            return found
        left, right = least[:-size], least[size:]
        least, size = np.where(value[left] <= value[right], left, right), 2 * size


def window_symbols(names: np.ndarray, text: np.ndarray, window: int = WINDOW_WORDS,
                   rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every window, with the name and first word of the
    symbols that the window is known by.  ``names`` are hashes of words and
    ``text`` the number of the text that each stands in."""
    at = np.arange(max(0, len(names) - window + 1))
    at = at[text[at] == text[at + window - 1]]
    known, known_at = np.zeros(len(at), np.uint64), np.zeros(len(at), np.int64)
    # Symbols lo to hi - 1 of the current round do not depend on what surrounds the window.
    lo, hi, open_windows = at, at + window, np.arange(len(at))
    start = np.arange(len(names))

    def know(which: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> None:
        one = hi - lo == 1
        pairs = names.copy()
        pairs[:-1] = mix(names[:-1] * _PAIR + names[1:])
        best = _least_between(pairs, lo, hi - ~one)
        known[which], known_at[which] = np.where(one, names[best], pairs[best]), start[best]

    for turn in range(rounds):
        if not len(open_windows):
            break
        kind = mix(names + np.uint64((turn + 1) << 40)) >> np.uint64(56)
        opens, closes = kind < _OPENS, (kind >= _OPENS) & (kind < _CLOSES)
        runs = ~opens & ~closes
        joins = np.zeros(len(names), bool)
        joins[1:] = (text[1:] == text[:-1]) & ((opens[:-1] & closes[1:]) | (runs[1:] & (names[1:] == names[:-1])))
        group = np.cumsum(~joins) - 1
        first = np.flatnonzero(~joins)
        size = np.diff(first, append=len(names))
        # An end symbol may belong to a pair or run that reaches out of the window.
        left, right = lo, hi - 1
        inner_lo, inner_hi = group[left] + ~opens[left], group[right] + closes[right]
        left_over = inner_lo < inner_hi
        if not left_over.all():
            know(open_windows[~left_over], lo[~left_over], hi[~left_over])
        lo, hi, open_windows = inner_lo[left_over], inner_hi[left_over], open_windows[left_over]
        named = names[first]
        pair, run = (size > 1) & opens[first], (size > 1) & runs[first]
        named[pair] = mix(named[pair] * _PAIR + names[first[pair] + 1])
        named[run] = mix(named[run] * _RUN + size[run].astype(np.uint64))
        names, text, start = named, text[first], start[first]
    if len(open_windows):
        know(open_windows, lo, hi)
    return at, known, known_at


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches start, given whether each element starts one, and their lengths."""
    first = np.flatnonzero(flags)
    return first, np.diff(first, append=len(flags))


def _joined(kind: np.ndarray, doc: np.ndarray, tag: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows left after stretches of windows that follow one another and
    are of one ``kind`` are joined (but for kind 0), and the windows in each."""
    new = np.ones(len(kind), bool)
    new[1:] = ((kind[1:] == 0) | (kind[1:] != kind[:-1]) | (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])
               | (at[1:] != at[:-1] + size[:-1]))
    first = np.flatnonzero(new)
    return first, np.add.reduceat(size, first, dtype=np.int32) if len(first) else size


def _later(by: np.ndarray, new: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each row stands later in the corpus than the first of its
    group; ``by`` sorts rows by group and place, ``new`` marks group starts."""
    start = np.flatnonzero(new)
    least = np.empty_like(by)
    least[by] = np.repeat(by[start], np.diff(start, append=len(by)))
    return (doc != doc[least]) | (at != at[least])


def _differs(x: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it; the first does."""
    out = np.ones(len(x), bool)
    out[1:] = x[1:] != x[:-1]
    return out


def _combined(parts: Iterator[tuple[np.ndarray, ...]], send: Callable[..., pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the arrays of ``parts`` up to COMBINED_ROWS rows and ``send`` them."""
    held: list[tuple[np.ndarray, ...]] = []
    for part in parts:
        held.append(part)
        if sum(len(x[0]) for x in held) >= COMBINED_ROWS:
            yield send(*map(np.concatenate, zip(*held)))
            held = []
    if held:
        yield send(*map(np.concatenate, zip(*held)))


def _own(value: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes that no other place shares, for rows that need not meet others."""
    return mix(value ^ mix(doc.view(np.uint64) + (at.astype(np.uint64) << np.uint64(40))))


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each stretch of windows known by one symbol, with a hash of
    all its words.

    Stretches whose words a task has met earlier in the corpus repeat for
    certain (``later``).  Of the others with one symbol, one row carries its
    name on; the rest are ``repeated`` symbols.  Both kinds are joined where
    they follow one another and get a name of their own, so that no symbol,
    however frequent, gathers more than a row of each task.
    """
    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in chunks(batches, "text"):
            w = Words(batch.column("text"))
            hashes = w.hashes()
            at, name, symbol = window_symbols(hashes, w.text)
            text = w.text[at]
            first, size = _spans(_differs(symbol) | _differs(name) | _differs(text))
            words = w.sequences(hashes, at[first], at[first] + size + WINDOW_WORDS - 1)
            yield (name[first], words, batch.column("order").to_numpy()[text[first]], batch.column("tag").to_numpy()[text[first]],
                   (at[first] - w.first[text[first]]).astype(np.int32), size.astype(np.int32))

    def send(name: np.ndarray, words: np.ndarray, doc: np.ndarray, tag: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        by = np.lexsort((at, doc, words, name))
        new_name = _differs(name[by])
        later = _later(by, new_name | _differs(words[by]), doc, at)
        carries = np.zeros(len(name), bool)
        carries[by[new_name]] = True
        again = ~later & ~carries
        repeated = again.copy()
        if len(name):
            repeated[by[new_name]] = np.logical_or.reduceat(again[by], np.flatnonzero(new_name))
        name = np.where(carries, name, _own(name, doc, at))
        rows, size = _joined(later + 2 * again, doc, tag, at, size)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (name[rows].view(np.int64), np.where(carries, words, 0).astype(np.uint64)[rows].view(np.int64),
                                   doc[rows], tag[rows], at[rows], size, repeated[rows], later[rows])],
            ["name", "words", "order", "tag", "at", "size", "repeated", "later"])

    yield from _combined(parts(), send)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The content hash and place of windows that may repeat.

    Of equal windows that a task meets, only the first in the corpus order
    is sent under its hash; the others, and those known to be ``later``, are
    sent as stretches.
    """
    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in chunks(batches, "text"):
            w = Words(batch.column("text"))
            spans = batch.column("spans")
            text = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy(False))
            flat = spans.flatten()
            first, size, later = (flat.field(c).to_numpy(False) for c in ("at", "size", "later"))
            order = np.lexsort((first, text))
            text, first, size, later = text[order], first[order] + w.first[text[order]], size[order].astype(np.int64), later[order]
            rows = np.where(later, 1, size)
            at = np.repeat(first - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
            value = w.sequences(w.hashes(), at, at + WINDOW_WORDS)
            text = np.repeat(text, rows)
            yield (value, batch.column("order").to_numpy()[text], batch.column("tag").to_numpy()[text],
                   (at - w.first[text]).astype(np.int32), np.repeat(np.where(later, size, 1), rows).astype(np.int32), np.repeat(later, rows))

    def send(value: np.ndarray, doc: np.ndarray, tag: np.ndarray, at: np.ndarray, size: np.ndarray, later: np.ndarray) -> pa.RecordBatch:
        value = np.where(later, _own(value, doc, at), value)
        by = np.lexsort((at, doc, value))
        later = later | _later(by, _differs(value[by]), doc, at)
        value = np.where(later, _own(value, doc, at), value)
        rows, size = _joined(later.astype(int), doc, tag, at, size)
        return pa.RecordBatch.from_arrays([*map(pa.array, (value[rows].view(np.int64), doc[rows], tag[rows], at[rows], size, later[rows]))],
                                          ["value", "order", "tag", "at", "size", "later"])

    yield from _combined(parts(), send)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that repeated windows cover."""
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, starts in zip(batch.column("text"), batch.column("starts")):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if starts.is_valid:
                edges = np.zeros(len(words) + 1, np.int32)
                at, size = (starts.values.field(c).to_numpy() for c in ("at", "size"))
                np.add.at(edges, at, 1)
                np.add.at(edges, at + size - 1 + WINDOW_WORDS, -1)
                keep = np.cumsum(edges[:-1]) == 0
                words = [word for word, stays in zip(words, keep.tolist()) if stays]
            kept.append(b" ".join(words).decode())
            n_removed.append(n_words[-1] - len(words))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                          pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (as the struct ``row``; ``keep`` names fewer
    columns) with ``n_words``, ``n_removed`` and ``kept``: the words, joined
    by spaces, that no window covers whose words also start earlier.

    Earlier is a smaller id, or the same id and an earlier word; rows
    without an id come last.  Rows that share an id are not earlier than one
    another at the same word, so exact repeats of a row keep their text.  A
    null text has no words.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    # A document is named by its id, which packs well in sorted tables, and a
    # hash of its text, which tells apart texts that share an id.
    tag = F.xxhash64(F.col(id_col).isNull(), text).bitwiseAND((1 << 31) - 1).cast("int")
    rows = carried(docs, keep, order=order, tag=tag, text=F.col(text).cast("string"))
    name = ["order", "tag"]

    place = "struct(order, at)"
    symbols = rows.select(*name, "text").mapInArrow(
        _symbols, "name long, words long, order long, tag int, at int, size int, repeated boolean, later boolean")
    # The shuffle by name also brings stretches of equal words together.
    by_name = "OVER (PARTITION BY name)"
    spans = (symbols.selectExpr("*", f"max(repeated) {by_name} OR min(words) {by_name} < max(words) {by_name} AS again")
             .selectExpr(*name, "at", "size", "again", f"later OR {place} > min({place}) OVER (PARTITION BY name, words) AS later")
             .where("again OR later").groupBy(*name).agg(F.collect_list(F.struct("at", "size", "later")).alias("spans")))
    # Both joins read one shuffle of the texts.
    windows = rows.join(spans, name).mapInArrow(_windows, "value long, order long, tag int, at int, size int, later boolean")
    least = f"min({place}) OVER (PARTITION BY value)"
    repeats = (windows.selectExpr(*name, "at", "size", f"later OR {place} > {least} AS later")
               .where("later").groupBy(*name).agg(F.collect_set(F.struct("at", "size")).alias("starts")))
    schema = rows.select("row").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return rows.join(repeats, name, "left").mapInArrow(_cut, schema)
