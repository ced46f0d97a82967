"""Short codes for vectors.

A vector is cut into equal parts, and each part is replaced by the number
of the nearest entry of a codebook for its place.  The codebooks start from
the vectors with the smallest ids and move to the means of the parts that
they stand for.

The nearest entry is found by a walk over the codebook: every entry has a
list of the others by distance.  The search compares the vector with the
entries on the list of the nearest one so far, jumps to the list of any
that is nearer, and marks those it has seen.  It ends at an entry more than
twice as far from the present one as the vector is, since all that follow
must be farther from the vector.

Components are rounded down to whole steps first, so distances are exact,
and ties go to the entry with the smaller number at any size of cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import carried

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS = 256               # whole steps in a component of 1
LARGEST = 1 << 20         # steps; sums of their squares stay exact in floats
LOOKAHEAD = 8             # list entries compared between two decisions
BATCH = 1 << 11           # vectors searched at a time, to stay in cache


class Codebooks:
    """Codebooks ``books`` (place, entry, component) with their sorted lists."""

    def __init__(self, books: np.ndarray):
        self.shape = places, entries, width = books.shape
        if entries > 64:
            raise ValueError("a codebook has 64 entries at most")
        apart = ((books[:, :, None, :] - books[:, None, :, :]) ** 2).sum(-1)
        lists = np.argsort(apart, axis=2, kind="stable")
        apart = np.take_along_axis(apart, lists, 2).astype(np.float64)
        # Every list starts with its own entry.  Behind its end stand
        # entries that are too far for any search to reach.
        past = ((0, 0), (0, 0), (0, LOOKAHEAD))
        self.lists = np.pad(lists, past)
        self.apart = np.pad(apart, past, constant_values=np.inf)
        # Floats multiply faster, and hold whole numbers of this size exactly.
        self.components = np.ascontiguousarray(books.reshape(-1, width).T, np.float64)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each part of ``vectors``, and its squared distance.

        All parts walk at once, each LOOKAHEAD entries of its list at a time.
        """
        places, entries, width = self.shape
        parts = np.ascontiguousarray(vectors.reshape(-1, width).T, np.float64)
        place = np.tile(np.arange(places) * entries, len(vectors))
        best = np.zeros(len(place), np.int64)
        least = sum((x - c[place]) ** 2 for x, c in zip(parts, self.components))
        seen = np.ones(len(place), np.uint64)
        lists, apart = self.lists.reshape(-1), self.apart.reshape(-1)
        length = self.lists.shape[2]
        rows, at = np.arange(len(place)), np.ones(len(place), np.int64)
        while len(rows):
            step = (place[rows] + best[rows]) * length + at
            near = apart[step] <= 4 * least[rows]
            rows, at, step = rows[near], at[near] + LOOKAHEAD, step[near]
            found, distance = best[rows], least[rows]
            before, marks = found.copy(), seen[rows]
            mine, here = parts[:, rows], place[rows]
            for k in range(LOOKAHEAD):
                other = lists[step + k]
                bit = np.uint64(1) << other.astype(np.uint64)
                far = sum((x - c[here + other]) ** 2 for x, c in zip(mine, self.components))
                nearer = (marks & bit == 0) & ((far < distance) | ((far == distance) & (other < found)))
                marks |= bit
                found, distance = np.where(nearer, other, found), np.where(nearer, far, distance)
            best[rows], least[rows], seen[rows] = found, distance, marks
            at[found != before] = 1
            more = at < entries
            rows, at = rows[more], at[more]
        return best.reshape(-1, places), least.astype(np.int64).reshape(-1, places)


def _steps(vectors: pa.Array) -> np.ndarray:
    """The components of a column of equally long vectors, in whole steps."""
    flat = vectors.flatten().to_numpy(False).astype(np.float64)
    steps = np.floor(flat * STEPS)
    if len(steps) and np.abs(steps).max() >= LARGEST:
        raise OverflowError(f"vector components must be below {LARGEST // STEPS} in size")
    return steps.astype(np.int64).reshape(len(vectors), -1)


def _batches(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            some = batch.slice(at, BATCH)
            vectors = _steps(some.column("vector"))
            yield some, vectors, *books.nearest(vectors)


def _means(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every used entry moved to the mean of its parts.

    Each task sends one row of sums for an entry, so what is shuffled
    depends on the size of the codebooks alone.
    """
    places, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Codebooks(books)
        total, count = np.zeros((places * entries, width), np.int64), np.zeros(places * entries, np.int64)
        for _, steps, entry, _ in _batches(batches, search):
            slot = (entry + np.arange(places) * entries).reshape(-1)
            count += np.bincount(slot, minlength=len(count))
            for k, column in enumerate(steps.reshape(-1, width).T):
                # Sums of whole numbers below 2**53 are exact in floats.
                total[:, k] += np.bincount(slot, column, len(count)).astype(np.int64)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, count[used], *total[used].T)],
                                         ["slot", "n", *[f"s{k}" for k in range(width)]])

    names = ["n", *[f"s{k}" for k in range(width)]]
    rows = (vectors.select("vector").mapInArrow(sums, ", ".join(f"{c} long" for c in ["slot", *names]))
            .groupBy("slot").agg(*[F.sum(c).alias(c) for c in names]).collect())
    moved = books.copy().reshape(-1, width)
    for row in rows:
        moved[row["slot"]] = [row[f"s{k}"] // row["n"] for k in range(width)]
    return moved.reshape(books.shape)


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (place, entry, component) for rows of ``id`` and ``vector``."""
    # Rows with one id are told apart by their vectors.
    first = [row["vector"] for row in vectors.select("id", "vector").orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = _steps(pa.array(first)).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _means(vectors, books)
    return books


def usable(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """The rows whose ``vector`` can be coded: neither it nor a component is
    null, all are finite, and it is as long as that of the smallest id."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    whole = vectors.where(F.col("vector").isNotNull() & F.forall("vector", finite) & (F.size("vector") > 0))
    first = whole.select("id", F.size("vector").alias("size")).orderBy("id", "size").first()
    if first is not None and first["size"] % parts:
        raise ValueError(f"vectors of {first['size']} components cannot be cut into {parts} equal parts")
    return whole.where(F.size("vector") == (first["size"] if first else 0))


def compressed(table: DataFrame, id_col: str = "vec_id", vector: str = "embedding", keep: list[str] | None = None,
               parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The usable rows of ``table`` (as the struct ``row``; ``keep`` names
    fewer columns) with ``code``, an entry number in a byte for each part,
    and ``error``, their squared distance in steps from the vector; and the
    codebooks, in steps.

    Rows without a usable vector (see ``usable``) are left out, rows without
    an id stay, and equal vectors get equal codes.  An empty table gives no
    rows and codebooks without entries.  With fewer vectors than ``entries``
    there are fewer entries.
    """
    rows = usable(carried(table, keep, id=F.col(id_col), vector=F.col(vector)), parts)
    books = learn(rows, parts, entries, rounds)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not books.size:
            return
        for batch, _, entry, distance in _batches(batches, Codebooks(books)):
            codes = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(parts), len(entry), [None, pa.py_buffer(entry.astype(np.uint8).tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("row"), codes.cast(pa.binary()), pa.array(distance.sum(1))],
                                             ["row", "code", "error"])

    schema = rows.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return rows.select("row", "vector").mapInArrow(code, schema), books
