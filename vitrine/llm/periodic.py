"""Stretches of text that say the same words over and over.

A run is a stretch of consecutive words in which each word equals the one
``period`` words before it, with the smallest such period, and which no
neighbouring word prolongs.

A text is read once, word by word, along its diagonals: the pairs of a word
and an earlier word at one distance (lag).  Where a word stood before after
the same words, its lag stays active and the match grows by a word; when
the next word breaks the match, the diagonal ends and gives a run if it is
long enough.

Only few earlier places of a word matter.  A match of a run is at least
``gram`` words long, for a power of two that its period does not exceed, and
within the run the nearest earlier place of the last ``gram`` words lies one
period back: a nearer one would mean a smaller period.  So each word has at
most one active lag for each power of two, also in a text of one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import carried

MIN_WORDS = 24
MIN_REPEATS = 3

RUNS = "array<struct<start: long, length: long, period: long>>"


def earlier_places(names: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ``gram`` = ``least`` and each larger power of two: the words that
    end ``gram`` words which also stand earlier, and how far back these lie.

    ``names`` are the numbers of the words.  Two grams are equal if their
    halves are, so names of longer grams come from pairs of names; grams
    that stand only once are dropped (-1) and cost nothing further on.
    """
    gram = 1
    while len(names) > gram:
        if gram >= least:
            at = np.flatnonzero(names >= 0)
            at = at[np.argsort(names[at], kind="stable")]
            again = np.flatnonzero(names[at[1:]] == names[at[:-1]])
            if not len(again):
                return
            words, lags = at[again + 1], at[again + 1] - at[again]
            order = np.argsort(words)
            yield gram, words[order], lags[order]
        at = np.flatnonzero((names[:-gram] >= 0) & (names[gram:] >= 0)) + gram
        pairs = names[at - gram] * (names.max() + 1) + names[at]
        _, pair, count = np.unique(pairs, return_inverse=True, return_counts=True)
        names = np.full(len(names), -1)
        names[at] = np.where(count[pair] > 1, pair, -1)
        gram *= 2
        if not len(at):
            return


def find_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """The (start, length, period) of every run of ``words`` that has at least
    ``min_words`` words and ``min_repeats`` periods, by start, then period."""
    if min_repeats < 3 or min_words < min_repeats:
        raise ValueError("a run needs three repeats and a word for each at least")
    if len(words) < min_words or len(set(words)) == len(words):
        return []
    number: dict = {}
    names = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    # No match is shorter: it has the words of the run less one period.
    least = 1 << (min_words * (min_repeats - 1) // min_repeats).bit_length() - 1
    runs = []
    for gram, at, lags in earlier_places(names, least):
        # Longer periods belong to longer grams, shorter ones are done.
        fits = (lags <= gram) & ((lags > gram // 2) | (gram == least))
        lag = matched = last = 0
        for word, back in [*zip(at[fits].tolist(), lags[fits].tolist()), (0, 0)]:
            if back == lag and word == last + 1:
                matched += 1
            else:
                if lag and matched + lag >= max(min_words, min_repeats * lag):
                    runs.append((last + 1 - matched - lag, matched + lag, lag))
                lag, matched = back, gram
            last = word
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_returns(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of every run."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [word for word, stays in zip(words, keep.tolist()) if stays] if runs else words


def periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                  min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The rows of ``docs`` (as the struct ``row``; ``keep`` names fewer
    columns) with ``runs``, by start, then period, and ``collapsed``: the
    words that are left, joined by spaces, when of each run only the first
    period stays.

    Each text is read on its own, so equal rows get equal results.  A null
    or empty text has no runs and collapses to an empty one.
    """
    rows = carried(docs, keep, text=F.col(text).cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            found, collapsed = [], []
            for value in batch.column("text"):
                # Of bytes, exactly U+0009 to U+000D and the space are white.
                words = (value.as_py() or "").encode().split()
                runs = find_runs(words, min_words, min_repeats)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                collapsed.append(b" ".join(without_returns(words, runs)).decode())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind), pa.array(collapsed, pa.string())],
                                             ["row", "runs", "collapsed"])

    schema = rows.select("row", F.array().cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    return rows.mapInArrow(run, schema)
