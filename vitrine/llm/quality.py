"""Quality rules whose cut-offs follow the corpus.

Every document is measured once.  For each language and source, mergeable
quantile sketches of the measures (counts per narrow bin, which add up over
any split of the data) give the quartiles, and a document is rejected when
a measure lies far outside those of its own group.  Junk widens the quartiles
on its side of the median only, so the spread is taken from the other side,
and the limits hold while less than half of a group is junk.  A junk-heavy forum and
a tidy encyclopedia thereby get limits of their own, and a group of clean
documents loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import Words, carried, chunks

MIN_WORDS = 50             # a document with fewer words is rejected
MAX_REPEAT_PERCENT = 50    # so is one with more of its words in repeated windows
REPEAT_WINDOW = 3          # words
BINS_PER_UNIT = 1000       # resolution of the sketches
LANGUAGE_WEIGHT = 100      # documents that the language's merged sketch counts for in each group's

# Measure: the least distance between quartile and limit, in its own unit.
# The limit lies FENCE inter-quartile ranges beyond the quartile, or that far;
# both quartiles are taken to lie as far from the median as the nearer one.
FENCE = 6.0
MEASURES = {
    "mark_share": 0.065,      # ASCII punctuation and symbols, per word character
    "upper_share": 0.30,      # capitals A-Z, per word character
    "word_length": 4.0,       # mean characters of a word
    "dup_line_share": 0.60,   # repeated lines, per line
    "repeat_share": 0.40,     # words in repeated windows, per word
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_LETTERS_START = (np.arange(256) & 0xC0) != 0x80   # first byte of a character
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_marks", "n_upper"]


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the rules use, for every text of a column."""
    w = Words(texts)

    def bytes_where(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[w.offsets])

    # Lines: from a text's start or a line feed to the next one or the text's end.
    feeds = np.flatnonzero(w.bytes == 10)
    starts = np.sort(np.concatenate([w.offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([w.offsets[1:], feeds]))
    has_word = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_text = np.searchsorted(w.offsets, starts, side="right") - 1
    salt = np.arange(len(texts), dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
    _, kinds = np.unique(w.hashes(starts, ends) + salt[line_text], return_index=True)
    n_lines = w.per_text(line_text)

    grams, at = w.grams(w.hashes(), REPEAT_WINDOW)
    grams += salt[w.text[at]]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    twice = np.zeros(len(w.text), bool)
    for k in range(REPEAT_WINDOW):
        twice[at[order[1:][same]] + k] = True
        twice[at[order[:-1][same]] + k] = True
    return dict(zip(_COUNTS, (
        np.diff(w.first), bytes_where(_LETTERS_START[w.bytes] & ~w.space),
        bytes_where(_SYMBOLS[w.bytes]), n_lines - w.per_text(line_text[kinds]), w.per_text(w.text[twice]),
        n_lines, bytes_where(_MARKS[w.bytes]), bytes_where(_UPPER[w.bytes]))))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        counts = count(batch.column("text"))
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in rest] + [pa.array(counts[c], pa.int64()) for c in _COUNTS],
            rest + _COUNTS)


def _limits(measured: DataFrame) -> DataFrame:
    """Per language and source, the lowest and highest value allowed for
    each measure, from sketches over all documents with enough words."""
    names = list(MEASURES)
    bins = (measured.where(~F.col("base_failed"))
            .select("lang", "source", F.explode(F.array(*[
                F.struct(F.lit(m).alias("measure"),
                         F.round(F.col(m) * BINS_PER_UNIT).cast("long").alias("bin"))
                for m in names])).alias("m"))
            .groupBy("lang", "source", "m.measure", "m.bin").agg(F.count(F.lit(1)).alias("n")))
    group = ["lang", "source", "measure"]
    # The sketch of a language is the sum of those of its sources.
    whole = bins.groupBy("lang", "measure", "bin").agg(F.sum("n").alias("n"))

    def quartiles(sketch: DataFrame, keys: list[str]) -> DataFrame:
        by = Window.partitionBy(*keys)
        ranked = sketch.withColumns({
            "upto": F.sum("n").over(by.orderBy("bin")), "total": F.sum("n").over(by)})
        at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("bin"))) / BINS_PER_UNIT
        return ranked.groupBy(*keys).agg(F.max("total").alias("total"), at(0.25).alias("q1"), at(0.5).alias("q2"), at(0.75).alias("q3"))

    own = quartiles(bins, group)
    lang = quartiles(whole, ["lang", "measure"]).select(
        F.col("lang").alias("l"), F.col("measure").alias("m"), *[F.col(f"q{k}").alias(f"l{k}") for k in (1, 2, 3)])
    least = F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])[F.col("measure")]
    # The smaller a group, the more it is judged like its language.
    weight = F.col("total") / (F.col("total") + LANGUAGE_WEIGHT)
    both = (own.join(lang, F.col("lang").eqNullSafe(F.col("l")) & (F.col("measure") == F.col("m")))
            .withColumns({f"q{k}": weight * F.col(f"q{k}") + (1 - weight) * F.col(f"l{k}") for k in (1, 2, 3)})
            .withColumn("half", F.least(F.col("q2") - F.col("q1"), F.col("q3") - F.col("q2")))
            .withColumn("gap", F.col("half") + F.greatest(FENCE * 2 * F.col("half"), least)))
    return both.groupBy("lang", "source").agg(F.map_from_entries(F.collect_list(F.struct(
        "measure", F.struct((F.col("q2") - F.col("gap")).alias("low"),
                            (F.col("q2") + F.col("gap")).alias("high"))))).alias("limits"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          keep: list[str] | None = None) -> DataFrame:
    """Measure and judge every document.

    Returns one row per row of ``docs``: its columns (or those in ``keep``)
    as the struct ``row``, the counts, ``base_failed``, and ``kept``.

    A null or empty text has no words and fails.  Null languages and
    sources form groups of their own; repeated rows count and are judged
    each.  An empty table gives an empty result.
    """
    rows = carried(docs, keep, text=F.col(text).cast("string"), lang=F.col(lang), source=F.col(source))
    schema = rows.drop("text").schema
    for c in _COUNTS:
        schema = schema.add(c, "long")
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    measured = rows.mapInArrow(_count_batches, schema).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "mark_share": share("n_marks", "word_chars"), "upper_share": share("n_upper", "word_chars"),
        "word_length": share("word_chars", "n_words"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words")})
    limits = _limits(measured).select(F.col("lang").alias("l"), F.col("source").alias("s"), "limits")
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m).between(F.col("limits")[m]["low"], F.col("limits")[m]["high"])
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
            .select("row", *_COUNTS, *MEASURES, "base_failed", "kept"))
