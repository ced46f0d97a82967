"""Runs of repeated words, against a search over all periods."""

import random

import pytest

from vitrine.llm.periodic import find_runs, periodic_runs


def all_runs(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i - period
            elif not equal and start is not None:
                part = words[start:i]
                smaller = any(part[q:] == part[:-q] for q in range(1, period))
                if len(part) >= max(min_words, min_repeats * period) and not smaller:
                    found.append((start, len(part), period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (3, 3), (9, 3), (50, 4)])
def test_runs_match_a_search_over_all_periods(min_words, min_repeats):
    rng, total = random.Random(min_words), 0
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(8)):
            passage = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randrange(1, 40))]
            words += (passage * rng.randrange(1, 9))[:rng.randrange(1, 150)]
        expected = all_runs(words, min_words, min_repeats)
        assert find_runs(words, min_words, min_repeats) == expected
        total += len(expected)
    assert total > 20


def test_a_long_text_of_one_word_is_one_run():
    assert find_runs(["a"] * 200_000) == [(0, 200_000, 1)]


def test_collapsed_texts_and_odd_rows(documents):
    rows = [(1, "x " + "a b\tc\n" * 9 + "y"), (2, None), (3, ""), (4, " \t"), (5, "a " * 23), (None, "b " * 24), (7, "b " * 24), (7, "b " * 24)]
    got = periodic_runs(documents(*rows), keep=["doc_id"]).collect()
    key = lambda x: (x[0] is None, x[0] or 0)
    found = sorted(((r.row.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=key)
    one = [(0, 24, 1)]
    assert found == [(1, [(1, 27, 3)], "x a b c y"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], " ".join("a" * 23)),
                     (7, one, "b"), (7, one, "b"), (None, one, "b")]
    assert periodic_runs(documents().limit(0)).count() == 0
