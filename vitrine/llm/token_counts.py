"""Token counts of byte-level byte-pair encodings, without encoding.

The count of a word is its number of bytes less the merges that apply to
it.  Merges are found with a heap of adjacent pairs over a linked list of
symbols, lowest rank first; no token ids are made.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import carried

CONTEXT_TOKENS = 512
CACHED_WORDS = 400_000   # counts of words kept by each Python worker

# The split of byte-level encodings: contractions, words, numbers, marks, spaces.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def count_symbols(word: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Symbols left of ``word`` when no pair in ``ranks`` is adjacent."""
    n = left = len(word)
    symbols: list[bytes | None] = [word[i:i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i) for i in range(n - 1)
            if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        # A pair whose symbols have changed meanwhile has another rank.
        if symbols[i] is None or j == n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        left -= 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (rank := ranks.get((symbols[a], symbols[b]))) is not None:
                heapq.heappush(heap, (rank, a))
    return left


def _byte_letters() -> dict[str, int]:
    """The letters that tokenizer files write for bytes: printable ones stand
    for themselves, the others for U+0100 onwards in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def counter(definition: str):
    """A function from a text to its token count, for the tokenizer whose
    JSON ``definition`` is given."""
    spec = json.loads(definition)
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("only plain byte-level encodings are supported")
    letters = _byte_letters()
    decode = lambda s: bytes(letters[c] for c in s)
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    ranks = {(decode(a), decode(b)): rank for rank, (a, b) in enumerate(pairs)}
    special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
    # A special string anywhere in a text is one token and ends words.
    special_at = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
    split = regex.compile(WORDS).findall
    of_word = lru_cache(CACHED_WORDS)(lambda word: count_symbols(word.encode(), ranks))

    def count(text: str) -> int:
        parts = special_at.split(text)
        return len(parts) - 1 + sum(sum(map(of_word, split(part))) for part in parts)

    return count


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (as the struct ``row``; ``keep`` names fewer
    columns) with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a tokenizer's JSON file on the driver.  A
    null text counts as empty and has no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = carried(docs, keep, text=F.coalesce(F.col(text).cast("string"), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(definition)
        for batch in batches:
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(np.fromiter((count(t.as_py()) for t in texts), np.int64, len(texts)))],
                ["row", "n_bytes", "n_tokens"])

    schema = rows.drop("text").schema.add("n_bytes", "long").add("n_tokens", "long")
    return rows.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
