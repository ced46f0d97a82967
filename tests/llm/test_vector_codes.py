"""Vector codes, against a comparison with every entry."""

import numpy as np

from vitrine.llm.tables import with_group_sum
from vitrine.llm.vector_codes import Codebooks, compressed

SCHEMA = "vec_id long, embedding array<float>, label int, vector int, id string"


def test_the_walk_finds_the_nearest_entry_with_ties():
    rng = np.random.default_rng(3)
    for entries, size in ((64, 3), (64, 90), (1, 5), (7, 1)):
        books, vectors = rng.integers(-size, size + 1, (8, entries, 3)), rng.integers(-size, size + 1, (3000, 24))
        entry, distance = Codebooks(books).nearest(vectors)
        every = ((vectors.reshape(-1, 8, 1, 3) - books) ** 2).sum(-1)
        assert (entry == every.argmin(2)).all() and (distance == every.min(2)).all()


def test_codes_follow_the_means_of_their_parts(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in rng.normal(size=8)], int(i % 3), 0, "x") for i in rng.permutation(300)]
    odd = [(1000, None, 1, 0, "x"), (1001, [None] * 8, 1, 0, "x"), (1002, [float("nan")] * 8, 1, 0, "x"), (1003, [float("inf")] * 8, 1, 0, "x"),
           (1004, [], 1, 0, "x"), (1005, [0.5], 1, 0, "x")]
    codes, books = compressed(spark.createDataFrame(rows + odd, SCHEMA), parts=4, entries=16)
    vectors = np.floor(256 * np.array([r[1] for r in sorted(rows)], np.float32)).astype(int).reshape(-1, 4, 2)
    expected = vectors[:16].copy()
    for last in (False, False, True):
        every = ((vectors[:, None] - expected) ** 2).sum(-1)
        entry = every.argmin(1)
        for part in range(4):
            for k in range(16):
                mine = vectors[entry[:, part] == k, part]
                if len(mine) and not last:
                    expected[k, part] = mine.sum(0) // len(mine)
    assert (books == expected.transpose(1, 0, 2)).all()
    got = {r.row.vec_id: (list(r.code), r.error) for r in codes.collect()}
    assert got == {i: (entry[i].tolist(), every.min(1)[i].sum()) for i in range(300)}


def test_equal_vectors_and_an_empty_table(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None, 0, "x"), (1, [1.0, 2.0], None, 0, "x"), (None, [1.0, 2.0], 2, 0, "x")], SCHEMA)
    codes, books = compressed(same, parts=2)
    assert {(bytes(r.code), r.error) for r in codes.collect()} == {(b"\0\0", 0)} and books.shape == (2, 3, 1)
    codes, books = compressed(same.limit(0), parts=2)
    assert codes.count() == 0 and books.size == 0


def test_group_sums_count_every_row_once(spark):
    rows = [(i, None if i % 3 == 0 else i % 3 if i % 50 else 1000 + i) for i in range(5000)]
    got = with_group_sum(spark.createDataFrame(rows, "id long, kind long"), "kind", "id", "total").collect()
    totals = {}
    for i, kind in rows:
        totals[kind] = totals.get(kind, 0) + i
    assert sorted((r.id, r.total) for r in got) == [(i, totals[kind]) for i, kind in rows]
