"""The operators on documents, on small rows made up for each test."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import contamination, language, mixing, privacy, quality, repeats, simhash, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "a " * 90), (5, "a b " * 70), (6, prose(1, 5000)),
       (7, prose(1, 5000)), (None, prose(2, 60)), (8, prose(3, 30)), (8, prose(3, 30))]


def test_repeats_match_brute_force(spark, documents):
    base, rng = prose(4, 600, 50).split(), random.Random(5)
    cuts = []
    for k in range(40):
        at = rng.randrange(500)
        cuts.append((100 + k, " ".join([f"q{k}", *base[at:at + rng.randrange(15, 70)]])))
    rows = ODD + cuts
    order = lambda i: (i is None, i or 0)
    first, words = {}, [WORD.findall(t or "") for _, t in rows]
    for (i, _), w in zip(rows, words):
        for p in range(len(w) - 19):
            gram, place = tuple(w[p:p + 20]), (order(i), p)
            first[gram] = min(first.get(gram, place), place)
    expected = []
    for (i, _), w in zip(rows, words):
        gone = {p + k for p in range(len(w) - 19) if first[tuple(w[p:p + 20])] < (order(i), p) for k in range(20)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = repeats.without_repeats(documents(*rows)).select("row.doc_id", "n_words", "n_removed", F.col("kept"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_fingerprints_link_as_all_pairs_would(documents):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = centres[rng.integers(0, 40, 900)]
    for _ in range(5):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64))
    prints = np.unique(prints)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    expected = simhash._merge(np.arange(len(prints)), *np.nonzero(near))
    got = simhash._merge(np.arange(len(prints)), *simhash.trie_links(np.zeros(len(prints), int), prints, 4))
    assert (got == expected).all()


def test_near_duplicates_and_their_representatives(documents):
    text = prose(6, 400)
    rows = ODD + [(20, text), (21, text.replace("w", "W", 3)), (22, text + " end")]
    docs = documents(*rows)
    found = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[1].component_id == found[2].component_id == found[3].component_id == 1
    assert found[1].fingerprint == 0 and found[7].component_id == 6
    assert found[21].component_id == 20 and found[22].component_id == 20
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 20]


def test_quality_counts_and_verdicts(documents):
    clean = [(100 + k, prose(k, 200), "en", "s") for k in range(150)]
    junk = [(900, " ".join(f"w{k}$$$" for k in range(200)), "en", "s"), (901, prose(9, 20), "en", "s"), (902, "x y z " * 40, None, None)]
    rows = {r.doc_id: r for r in quality.judge(documents(*clean, *junk, (903, None), (904, "a b\n\na b\n \na b")))
            .select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.col("kept")).collect()}
    assert all(rows[i].kept for i, *_ in clean)
    assert not any(rows[i].kept for i in (900, 901, 902, 903))
    assert not rows[900].base_failed and rows[900].n_symbols == 600
    assert tuple(rows[904])[1:6] == (6, 6, 0, 2, 6) and tuple(rows[903])[1:6] == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("n_junk", [60, 90])
def test_common_junk_does_not_widen_the_limits(documents, n_junk):
    # Symbol junk made up for the test: 30 and 45 % of the source.
    clean = [(k, prose(k, 200) + "." * (k % 9), "en", "s") for k in range(200 - n_junk)]
    junk = [(900 + k, " ".join(f"w{i}" + "$" * (1 + (i + k) % (2 + k % 4)) for i in range(200)), "en", "s") for k in range(n_junk)]
    kept = {r[0] for r in quality.judge(documents(*clean, *junk)).where("kept").select("row.doc_id").collect()}
    assert kept == {i for i, *_ in clean}


def test_leaks_survive_replaced_words(spark, documents):
    item = prose(7, 30)
    changed = item.split()
    changed[7], changed[19] = "new", "words"
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short")], "item_id long, text string")
    docs = documents((1, prose(8, 50) + " " + item.upper()), (2, prose(9, 50) + " " + " ".join(changed) + " x"), (3, prose(10, 90)), (4, None), (5, "too short"))
    leaks = {r.doc_id: r.leaks for r in contamination.with_leaks(docs, bench).select("row.doc_id", "leaks").collect()}
    assert [len(leaks[i]) for i in (1, 2, 3, 4, 5)] == [1, 1, 0, 0, 0]
    assert leaks[1][0].asDict() == {"item_id": "1", "first_word": 50, "n_words": 30, "n_same": 30}
    assert leaks[2][0].n_same == 28


@pytest.mark.parametrize("broadcast", [200_000, 0])
def test_leaks_match_brute_force_at_every_length(spark, documents, monkeypatch, broadcast):
    monkeypatch.setattr(contamination, "BROADCAST_LEAKS", broadcast)
    rng = random.Random(9)
    items = [(n, prose(500 + n, n)) for n in (*range(1, 16), 40)] + [(99, None), (98, ""), (97, "w1 " * 30)]
    rows = [(1, None), (2, ""), (3, "w1 " * 50), (4, items[1][1].upper())]
    for k in range(300):
        words = items[rng.randrange(16)][1].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "other"
        rows.append((10 + k, " ".join([prose(k, rng.randrange(30)), *words[rng.randrange(3):], prose(900 + k, rng.randrange(30))])))
    rows += rows[-40:]

    def leaks(text, item):
        a, b = (text or "").lower().split(), (item or "").lower().split()
        need = min(10, len(b))
        return need >= 4 and any(sum(x == y for x, y in zip(a[i:i + need], b[j:j + need])) >= 0.8 * need
                   for i in range(len(a) - need + 1) for j in range(len(b) - need + 1))

    expected = sorted((i, str([str(n) for n, item in sorted(items, key=lambda x: str(x[0])) if leaks(t, item)])) for i, t in rows)
    bench = spark.createDataFrame(items + items[:5], "item_id long, text string")
    found = contamination.with_leaks(documents(*rows), bench).select("row.doc_id", "leaks").collect()
    assert sorted((r.doc_id, str(sorted({x.item_id for x in r.leaks}))) for r in found) == expected
    assert sum(len(r.leaks) > 0 for r in found) > 100


def test_leaks_of_empty_tables(spark, documents):
    bench = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    assert contamination.with_leaks(documents(), bench).collect() == []
    assert [r.leaks for r in contamination.with_leaks(documents((1, prose(1, 20))), bench.limit(0)).collect()] == [[]]


def test_limits_change_little_with_a_few_more_documents(spark):
    # A source with longer words than the rest of its language.
    names = list(quality.MEASURES)
    def limits(n):
        rows = [("xa", "own", False, *[8.0] * len(names))] * n + [("xa", "other", False, *[4.0] * len(names))] * 1000
        found = quality._limits(spark.createDataFrame(rows, ["lang", "source", "base_failed", *names])).collect()
        return next(r.limits["word_length"].high for r in found if r.source == "own")
    sizes = [limits(n) for n in (1, 90, 99, 100, 101, 110, 5000)]
    assert sizes == sorted(sizes) and sizes[5] - sizes[1] < 0.3 < sizes[6] - sizes[0]


def test_token_counts_equal_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [t for _, t in ODD] + ["<|endoftext|> it's we'll <|endoftext|", "naïve 日本語 😀😀", "\x1c \x85  x\n\n", " " * 3000]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = token_counts.token_counts(documents(*enumerate(texts)), path).select("row.doc_id", "n_tokens", "n_bytes", "over_limit").collect()
    assert [r.n_tokens for r in sorted(rows)] == expected
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 512) for r in rows)


def test_entities_and_words_that_reveal_them(documents):
    # Invented people, addresses and numbers.
    rows = [(k, f"{prose(k, 30)} write to Zebulon at zeb@mail.example or +49 170 1234567 soon") for k in range(5)]
    rows += [(50 + k, prose(60 + k, 30) + " write to us or call soon at once") for k in range(60)]
    rows += [(200, "4111 1111 1111 1111, 4111 1111 1111 1112 and 10.0.0.1 or 999.1.2.3.4 😀 a@b.c"), (201, None), (202, ""),
             (203, "4111111111111111@b.example")]
    docs = documents(*rows)
    found = {r.doc_id: r for r in privacy.find_private(docs).select("row.doc_id", "spans", "terms").collect()}
    assert [(s.start, s.stop, privacy.KINDS[s.kind]) for s in found[200].spans] == [(0, 19, "card"), (45, 53, "ip"), (71, 76, "email")]
    assert [privacy.KINDS[s.kind] for s in found[203].spans] == ["email", "card"]   # by start, then kind
    assert {t.value for t in found[0].terms} == {"zebulon"}
    assert found[50].terms is None and found[201].spans == []
    clean = {r.doc_id: r.text for r in privacy.sanitised(docs).collect()}
    assert clean[0].endswith("write to  at [email] or [phone] soon") and clean[50] == rows[5][1] and clean[201] is None


def test_names_beside_rare_entities_are_hidden(documents):
    # Invented people and addresses, which stand in one and in two documents.
    rows = [(1, "please write to Zebulon at zeb@mail.example soon"),
            (2, "please write to Quillon at qui@mail.example soon"), (3, "please call Quillon or qui@mail.example soon")]
    rows += [(50 + k, "please call or write to them at once or soon") for k in range(60)]
    docs = documents(*rows)
    found = {r.doc_id: r.terms for r in privacy.find_private(docs).select("row.doc_id", "terms").collect()}
    assert [[t.value for t in found[k]] for k in (1, 2, 3)] == [["zebulon"], ["quillon"], ["quillon"]]
    assert all(found[50 + k] is None for k in range(60))
    assert privacy.sanitised(documents(rows[0])).first().text == "please write to Zebulon at [email] soon"


def test_entities_alone_change_nothing_else(documents):
    # Invented addresses.  Every ordinary word stands in many documents, or
    # is one of several rare ones in its own.
    rows = [(1, "12 - 34: a@b.co"), (2, "call or write to ann@mail.example soon"), (3, prose(3, 40, 10 ** 6) + " bob@mail.example 1.2.3.4")]
    rows += [(50 + k, "please call or write to them soon") for k in range(20)]
    unrelated = [(1000 + k, prose(1000 + k, 5)) for k in range(3000)]
    for more in ([], unrelated):
        clean = {r.doc_id: r.text for r in privacy.sanitised(documents(*rows, *more)).collect() if r.doc_id < 4}
        assert clean == {1: "12 - 34: [email]", 2: "call or write to [email] soon", 3: prose(3, 40, 10 ** 6) + " [email] [ip]"}


def test_revealing_words_are_hidden_all_over_a_document(documents):
    # Invented people and addresses.
    far = " please call or write to them at once" * 5
    rows = [(1, f"Dear Zebulon,{far} zeb@mail.example{far} ZEBULON"), (2, f"Quillon{far} or{far} qui@mail.example, lee@mail.example"),
            (3, "Quillonby or quillon")]
    rows += [(50 + k, f"dear mail{far}") for k in range(60)]
    clean = {r.doc_id: r.text for r in privacy.sanitised(documents(*rows, rows[1])).collect()}
    assert clean[1] == f"Dear [term],{far} [email]{far} [term]"
    assert clean[2] == f"[term]{far} or{far} [email], [email]"
    assert clean[3] == rows[2][1] and clean[50] == rows[3][1]


def test_language_on_held_out_texts(documents):
    # Two invented languages with syllables of their own.
    rng = random.Random(1)
    word = lambda syllables: "".join(rng.choice(syllables) for _ in range(3))
    sets = {"xa": ["ba", "lo", "mi", "re"], "xb": ["sch", "ung", "keit", "er"]}
    rows = [(k, " ".join(word(sets[lang]) for _ in range(40)), lang) for k in range(200) for lang in [("xa", "xb")[k % 2]]]
    docs = documents(*rows, (900, None, "xa"), (901, "123 !?", "xa"), (902, rows[0][1], None))
    usable = F.col("doc_id") % 5 != 0
    found = {r.doc_id: r for r in language.learn_and_identify(docs, usable).select("row.doc_id", "row.lang", "lang_pred", "score").collect()}
    assert all(r.lang_pred == r.lang for r in found.values() if r.doc_id < 900)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "xa"
    assert all(0 <= r.score <= 1 for r in found.values())
    none = language.learn_and_identify(docs.limit(0), usable)
    assert none.collect() == []


def test_mix_meets_its_targets(documents):
    rows = [(k, prose(k, 20 + k % 50), None, ["a", "a", "a", "b", "c", None][k % 6]) for k in range(600)] + [(999, None, None, "a")]
    docs = documents(*rows)
    mix = lambda: mixing.mixed(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").toPandas()
    found = mix()
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6
    assert (by["target"] <= 2 * by["size"]).all() and (found["taken"] <= 2 * found["size"]).all()
    assert ((by["taken"] - by["target"]).abs() <= 2 * mixing.BLOCK_WORDS).all()
    again = mix()
    assert found.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    texts = mixing.mixed_texts(docs)
    assert texts.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in texts.collect()) == found["taken"].sum()


def test_highest_quotients_get_the_seats(spark):
    votes = [53, 24, 23, 1, 0]
    seats = [0] * 5
    for _ in range(17):
        seats[max(range(5), key=lambda i: votes[i] / (2 * seats[i] + 1))] += 1
    table = spark.createDataFrame([(i, float(v), 17) for i, v in enumerate(votes)], "k int, votes double, n long")
    assert [r.won for r in sorted(mixing.apportion(table, [], "k", "n", "won").collect())] == seats


@pytest.mark.parametrize("run", [
    repeats.without_repeats, simhash.near_duplicates, simhash.one_of_each, quality.judge,
    privacy.find_private, privacy.sanitised, mixing.mixed, mixing.mixed_texts])
def test_empty_tables_give_empty_results(documents, run):
    assert run(documents((1, "x")).limit(0)).collect() == []
