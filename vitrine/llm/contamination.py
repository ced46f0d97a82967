"""Benchmark passages in training documents, by spaced seeds.

A seed hashes the words under the ones of a fixed mask and ignores those
under its zeros, so a passage with a few words replaced still shares seeds
with the original.  Seeds of both sides are joined.  Where a document and a
benchmark item share one, they are laid over each other there and compared
word by word.

With these masks no leak is missed: of ten words with two replaced, or of
five to nine with one replaced, some five in a row have at most one
replaced, and one of the masks ignores just that word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import written
from vitrine.llm.words import Words, carried, chunks, mix

MASKS = ("1111", "11011", "10111", "11101")
OVERLAP_WORDS = 10       # a leak has a window of so many words (or the whole item, if shorter)
LEAST_SAME = 0.8         # with so many of them equal
SALTS = 16               # tasks that share the documents with one seed or one text
MOST_FILTER_BITS = 28    # the filter of benchmark seeds takes at most 32 MB
BROADCAST_LEAKS = 200_000

LEAK = "struct<item_id: string, first_word: long, n_words: long, n_same: long>"
_PART = "first int, words array<long>, seeds array<struct<seed: long, at: int>>"


def _seeds(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All seeds of the texts, and the word that each starts at, in order."""
    seeds, places = [], []
    for kind, mask in enumerate(MASKS):
        at = np.arange(max(0, len(hashes) - len(mask) + 1))
        at = at[words.text[at] == words.text[at + len(mask) - 1]]
        out = np.full(len(at), kind, np.uint64)
        for k, bit in enumerate(mask):
            if bit == "1":
                out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k]
        seeds.append(mix(out))
        places.append(at)
    seed, at = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(at, kind="stable")
    return seed[order], at[order]


def _parts(known: np.ndarray | None = None, bits: int = 0):
    """A function for batches with ``text``: the word hashes and seeds of each
    text, or only of its parts around seeds that the filter ``known`` has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = Words(pc.ascii_lower(batch.column("text")))
            hashes = words.hashes()
            seed, at = _seeds(words, hashes)
            if known is None:
                text = np.flatnonzero(np.diff(words.first))
                start, end = words.first[text], words.first[text + 1]
            else:
                slot = seed >> np.uint64(64 - bits)
                maybe = (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                seed, at = seed[maybe], at[maybe]
                # Each window with a seed lies within OVERLAP_WORDS words of it.
                inside = words.text[at]
                new = np.ones(len(at), bool)
                new[1:] = (inside[1:] != inside[:-1]) | (at[1:] - at[:-1] > 2 * OVERLAP_WORDS)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(at))[:len(first)] - 1
                text = inside[first]
                start = np.maximum(at[first] - OVERLAP_WORDS, words.first[text])
                end = np.minimum(at[last] + OVERLAP_WORDS, words.first[text + 1])
            sizes = end - start
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            taken = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sizes)
            of_part = np.searchsorted(at, np.append(start, len(hashes)))
            places = at - np.repeat(start, np.diff(of_part))
            lists = lambda cuts, values: pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), values)
            found = pa.StructArray.from_arrays([pa.array(seed.view(np.int64)), pa.array(places.astype(np.int32))], ["seed", "at"])
            columns = {name: batch.column(name).take(pa.array(text)) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict({
                **columns, "first": pa.array((start - words.first[text]).astype(np.int32)),
                "words": lists(offsets, pa.array(hashes[taken].view(np.int64))), "seeds": lists(of_part, found)})
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the windows of an item that a document's part repeats begin and
    end, with the item's first word laid on word ``shift`` of the part."""
    for batch in batches:
        rows, begins, ends, equal = [], [], [], []
        for k, (part, item, shift) in enumerate(zip(batch.column("words"), batch.column("item_words"), batch.column("shift").to_pylist())):
            part, item = part.values.to_numpy(), item.values.to_numpy()
            start, end = max(0, -shift), min(len(item), len(part) - shift)
            need = min(OVERLAP_WORDS, len(item))
            if end - start < need:
                continue
            sums = np.concatenate([[0], np.cumsum(part[start + shift:end + shift] == item[start:end])])
            good = np.flatnonzero(sums[need:] - sums[:-need] >= LEAST_SAME * need)
            if len(good):
                a, b = int(good[0]), int(good[-1]) + need
                rows.append(k)
                begins.append(start + shift + a)
                ends.append(start + shift + b)
                equal.append(int(sums[b] - sums[a]))
        kept = batch.select(["a", "b", "item", "item_id", "first", "shift"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(x, pa.int64()) for x in (begins, ends, equal))],
                                         [*kept.schema.names, "begin", "stop", "n_same"])


def _filter(items: DataFrame) -> tuple[np.ndarray, int]:
    """One bit for each leading part that a seed of ``items`` has, and how
    many bits such a part has.  Its size is bounded, whatever the benchmark's."""
    n = items.agg(F.sum(F.size("seeds"))).first()[0] or 0
    bits = min(MOST_FILTER_BITS, max(16, n.bit_length() + 9))
    slot = items.select(F.explode("seeds.seed").alias("seed")).select(F.shiftrightunsigned("seed", 64 - bits).alias("slot"))
    known = np.zeros(1 << bits - 3, np.uint8)
    rows = slot.groupBy(F.shiftright("slot", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    for block, used in rows.collect():
        known[block * 4096:(block + 1) * 4096] = np.frombuffer(used, np.uint8)
    return known, bits


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The ``leaks`` of each different text of ``docs`` (a, b, text; a and b
    name the text) that has any.  ``benchmark`` has item_id and text."""
    items = benchmark.where("text is not null").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    items = written(items.mapInArrow(_parts(), "item_id string, item long, " + _PART), "benchmark_seeds")
    # Copies of a text have the same parts, which count once from here on.
    parts = written(docs.mapInArrow(_parts(*_filter(items)), "a long, b long, " + _PART).dropDuplicates(["a", "b", "first"]), "document_seeds")

    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    theirs = items.select("item", F.explode("seeds").alias("s")).select("item", "s.seed", F.col("s.at").alias("item_at"), salts)
    ours = parts.select("a", "b", "first", F.pmod(F.xxhash64("a", "first"), F.lit(SALTS)).cast("int").alias("salt"),
                        F.explode("seeds").alias("s")).select("a", "b", "first", "salt", "s.seed", "s.at")
    laid = (ours.join(theirs, ["seed", "salt"])
            .select("a", "b", "first", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    pairs = (laid.join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
             .join(parts.select("a", "b", "first", "words"), ["a", "b", "first"]))
    found = pairs.select("a", "b", "item", "item_id", "first", "shift", "words", "item_words").mapInArrow(
        _compare, "a long, b long, item long, item_id string, first int, shift int, begin long, stop long, n_same long")
    # Parts of a text that hold one item at the same place are one leak.
    begin = F.min(F.col("first") + F.col("begin"))
    leaks = found.groupBy("a", "b", "item", "item_id", F.col("first") + F.col("shift")).agg(
        begin.alias("first_word"), (F.max(F.col("first") + F.col("stop")) - begin).alias("n_words"), F.sum("n_same").alias("n_same"))
    return leaks.groupBy("a", "b").agg(F.array_sort(F.collect_list(F.struct("item_id", "first_word", "n_words", "n_same"))).alias("leaks"))


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (as the struct ``row``; ``keep`` names fewer
    columns) with ``leaks``: benchmark items found in the text, and where.

    Letters A-Z are compared without case.  Null texts have no leaks; null
    items are left out; items with under four words are too common to be told
    from chance and never match.  Every repeated row gets its leaks; an item
    listed twice counts once.  An empty table on either side gives no leaks.
    """
    content = F.col(text).cast("string")
    rows = carried(docs, keep, a=F.xxhash64(content), b=F.xxhash64(F.lit(1), content), text=content)
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).cast("string").alias("text"))
    leaks = written(find_leaks(rows.select("a", "b", "text"), items), "leaks")
    rows = rows.select("row", "a", "b")
    if (leaks.agg(F.sum(F.size("leaks"))).first()[0] or 0) <= BROADCAST_LEAKS:
        joined = rows.join(F.broadcast(leaks), ["a", "b"], "left")
    else:
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
        salted = rows.withColumn("salt", (F.monotonically_increasing_id() % SALTS).cast("int"))
        joined = salted.join(leaks.select("*", salts), ["a", "b", "salt"], "left")
    return joined.select("row", F.coalesce("leaks", F.array().cast(f"array<{LEAK}>")).alias("leaks"))
