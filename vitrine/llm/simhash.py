"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set when more than half of the document's shingle
hashes have it set, so documents that share most shingles differ in few
bits.  Fingerprints within ``max_bits`` of each other are found by a
self-join of binary tries: pairs of trie nodes are followed down together,
differing bits are counted on the way, and a pair is given up as soon as
it has too many.

The tries are spread over the cluster by blocks of bits.  With ``max_bits``
+ 2 blocks, two fingerprints within the limit agree on two blocks at least,
so one trie for each value of each pair of blocks finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.tables import written
from vitrine.llm.words import carried

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Node pairs followed at a time, which bounds the memory of a join.
MOST_PAIRS = 1 << 18

_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, 0 if it has no words.

    Letters A-Z are lower-cased; shingles are hashed by XXH64 with every
    repeat counted; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    n = min(shingle_words, len(words))
    start = (end - length)[:len(words) - n + 1].tolist()
    shingles = map(joined.__getitem__, map(slice, start, end[n - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(start))
    # Bits k, k + 8, k + 16, ... are counted in the bytes of one integer,
    # 255 hashes at a time, since more could overflow a byte.
    starts = np.arange(0, len(hashes), 255)
    counts = np.zeros(64, np.int64)
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & _EACH_BYTE, starts)
        counts[k::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return sum(1 << int(k) for k in np.flatnonzero(2 * counts > len(hashes)))


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                 keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (as the struct ``row``; ``keep`` names fewer
    columns) with their ``fingerprint``, as a signed 64-bit integer."""
    rows = carried(docs, keep, text=F.col(text).cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found.view(np.int64))], ["row", "fingerprint"])

    return rows.mapInArrow(run, rows.drop("text").schema.add("fingerprint", "long"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest known member of each one's group) after the
    groups of a[i] and b[i] are joined for every i."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        root[np.maximum(x, y)[apart]] = np.minimum(x, y)[apart]
        while not np.array_equal(up := root[root], root):
            root = up


def trie_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket which can reach each
    other in steps of at most ``max_bits`` differing bits.

    ``prints`` are distinct in each bucket and sorted by bucket and value; a
    trie node is a range of them that agree on the bits above its depth.
    Pairs within a node come before pairs across two, so that by the time
    two large alike nodes meet they are mostly linked already: nodes that
    lie in one group need not be compared, and a dense group costs about its
    size, not its square.
    """
    n = len(prints)
    root, run_end = np.arange(n), np.arange(1, n + 1)
    ones: dict[int, np.ndarray] = {}

    def middle(depth: int, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Where the values with the bit at ``depth`` set begin in each node."""
        if depth not in ones:
            ones[depth] = np.zeros(n + 1, np.int32)
            np.cumsum((prints >> np.uint64(depth)) & np.uint64(1), out=ones[depth][1:])
        return hi - (ones[depth][hi] - ones[depth][lo])

    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    lo, hi = edges[:-1], edges[1:]
    stack = []
    for depth in range(63, -1, -1):
        lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
        if not len(lo):
            break
        mid = middle(depth, lo, hi)
        stack.append((depth - 1, lo, mid, mid, hi, np.ones(len(lo), np.int8)))
        lo, hi = np.concatenate([lo, mid]), np.concatenate([mid, hi])
    while stack:  # the deepest pairs come first
        depth, alo, ahi, blo, bhi, bits = stack.pop()
        if len(alo) > MOST_PAIRS:
            half = len(alo) // 2
            stack += [(depth, *(x[half:] for x in (alo, ahi, blo, bhi, bits))),
                      (depth, *(x[:half] for x in (alo, ahi, blo, bhi, bits)))]
            continue
        keep = np.flatnonzero((ahi > alo) & (bhi > blo) & (bits <= max_bits))
        alo, ahi, blo, bhi, bits = (x[keep] for x in (alo, ahi, blo, bhi, bits))
        one_group = (root[alo] == root[blo]) & (run_end[alo] >= ahi) & (run_end[blo] >= bhi)
        single = (ahi - alo == 1) & (bhi - blo == 1)
        a, b = alo[single & ~one_group], blo[single & ~one_group]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        if near.any():
            root = _merge(root, a[near], b[near])
            breaks = np.flatnonzero(np.concatenate([root[1:] != root[:-1], [True]])) + 1
            run_end = np.repeat(breaks, np.diff(breaks, prepend=0))
        go = np.flatnonzero(~single & ~one_group)
        if len(go):
            alo, ahi, blo, bhi, bits = (x[go] for x in (alo, ahi, blo, bhi, bits))
            amid, bmid = middle(depth, alo, ahi), middle(depth, blo, bhi)
            stack.append((depth - 1, np.concatenate([alo, amid, alo, amid]), np.concatenate([amid, ahi, amid, ahi]),
                          np.concatenate([blo, bmid, bmid, blo]), np.concatenate([bmid, bhi, bhi, bmid]),
                          np.concatenate([bits, bits, bits + np.int8(1), bits + np.int8(1)])))
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values in the column
    ``fingerprint`` as all pairs within ``max_bits`` would."""
    blocks = [sum(1 << b for b in part.tolist()) for part in np.array_split(np.arange(64), max_bits + 2)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    tries = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(m)).cast("long")))
        for k, m in enumerate(masks)])).alias("bucket"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in _with_end(batches):
            last = batch is None
            if not last:
                left = (np.concatenate([left[0], batch.column("bucket").to_numpy()]),
                        np.concatenate([left[1], batch.column("fingerprint").to_numpy().view(np.uint64)]))
            if not len(left[0]):
                continue
            # The last bucket may go on in the next batch.
            until = len(left[0]) if last else int(np.searchsorted(left[0], left[0][-1]))
            bucket, value = left[0][:until], left[1][:until]
            left = (left[0][until:], left[1][until:])
            order = np.lexsort((value, bucket))
            bucket, value = bucket[order], value[order]
            if until:
                a, b = trie_links(bucket, value, max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[a].view(np.int64)), pa.array(value[b].view(np.int64))], ["a", "b"])

    return tries.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(join, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` (the smallest id that
    links of at most ``max_bits`` differing bits can reach) for every row.

    Texts that are null, empty or blank have fingerprint zero and are linked
    like any other.  A row with a null id takes part; its component's id is
    null only if no member has one.  Repeated rows are returned each.
    """
    rows = written(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), "text",
                                shingle_words, ["id"]).select("row.id", "fingerprint"), "fingerprints")
    # Copies meet here, so what follows handles each fingerprint once.
    least = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = components(near_links(least.select("fingerprint"), max_bits))
    known = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = known.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(known.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: that with
    the smallest id.  Of rows that share this id one stays; of a component
    without any ids, one with the smallest fingerprint."""
    key = lambda: F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), key().alias("key"), F.col(id_col).alias("id"), F.col(text).alias("text"))
    marked = written(fingerprints(keyed.select("key", "id", "text"), "text", shingle_words, ["key", "id"])
                     .select("row.*", "fingerprint"), "fingerprints")
    groups = components(near_links(marked.select("fingerprint").distinct(), max_bits))
    best = (marked.join(groups, F.col("fingerprint") == F.col("node"), "left")
            .groupBy(F.coalesce("root", "fingerprint").alias("root"))
            .agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "fingerprint", "key")).alias("best"))
            .select("best.key").distinct())
    return keyed.select("key", "row").join(best, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
