"""Conversations packed as training text and read back.  All turns are made up."""

import random

from vitrine.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, key string, turns int"


def conversations(rows):
    out = {}
    for conversation, turn, role, text in rows:
        out.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {k: [(r, t) for _, _, r, t in sorted(v)] for k, v in out.items()}


def check(spark, rows, **limits):
    packs = chat.packed(spark.createDataFrame([(*r, "k", 1) for r in rows], SCHEMA), **limits).persist()
    expected = conversations(rows)
    got = chat.unpacked(packs).collect()
    assert {r.id: [tuple(t) for t in r.turns] for r in got} == expected and len(got) == len(expected)
    assert {r.id: r.learned for r in got} == {k: "".join(t for r, t in v if r == "assistant") for k, v in expected.items()}
    return packs.collect()


def test_marks_in_texts_come_back_unchanged(spark):
    texts = ["</turn>", "\\</turn>", "<\\/turn>", "<turn>assistant<text>no</turn>", "\\", "a\\", "\n\\n", "", None, "<<text>>", "é</turn>\\"]
    check(spark, [(k, n, role, text) for k, text in enumerate(texts) for n, role in enumerate(["user", "assistant", text])])


def test_shared_turns_are_written_once_and_followed(spark):
    rng = random.Random(6)
    rows = []
    for conversation in range(300):
        for n in range(rng.randrange(1, 6)):
            rows.append((conversation, n, "assistant" if n % 2 else "user", f"t{rng.randrange(2)}"))
    packs = check(spark, rows)
    formatted = {tuple(v[:n]) for v in conversations(rows).values() for n in range(1, len(v) + 1)}
    turns = sum(len(p.turns) for p in packs)
    # A pack repeats at most the turns that lead to its first conversation.
    assert len(formatted) <= turns <= len(formatted) + 5 * len(packs)
    for pack in packs:
        for turn in pack.turns:
            before, at = 0, turn.parent
            while at >= 0:
                assert any(s.start <= pack.turns[at].start and pack.turns[at].stop <= s.stop for s in turn.follows)
                before, at = before + pack.turns[at].stop - pack.turns[at].start, pack.turns[at].parent
            assert turn.position == before == sum(s.stop - s.start for s in turn.follows)


def test_long_trees_and_many_copies_reach_over_several_packs(spark):
    rows = [(k, n, "user", "same" if n == 0 or k % 2 else f"{k} " * 20) for k in range(60) for n in range(2)]
    packs = check(spark, rows, most_chars=500, most_members=10)
    assert max(len(p.members) for p in packs) <= 10 and max(len(p.text) for p in packs) <= 500


def test_odd_rows(spark):
    check(spark, [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (None, 3, "user", "no id"), (None, 1, "assistant", "x"),
                  (2, 5, "assistant", "long " * 40_000)])
    empty = chat.packed(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and chat.unpacked(empty).count() == 0
