"""Language identification with string kernels.

Two texts are alike by the character sequences of one to three bytes that
both have (a blended spectrum of presences), scaled to one for equal sets.
Labelled texts are compared with a few landmark texts only (the Nyström
method); on these similarities, kernel ridge regression fits one scorer for
each language against the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import Words, carried, chunks

MOST_BYTES = 3                 # of a sequence
TRAINING_PER_LANGUAGE = 300    # labelled texts used, at most
LANDMARKS_PER_LANGUAGE = 24    # of them
RIDGE = 1e-2
UNKNOWN = "und"
ROWS_AT_ONCE = 128


@dataclass
class Model:
    """Landmarks as rows of presences of the known sequences."""

    languages: list[str]
    known: list[np.ndarray]    # for each length, the codes of known sequences
    landmarks: np.ndarray
    weights: np.ndarray        # landmarks x languages

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _alike(_presences(texts, self.known), self.landmarks) @ self.weights


def _codes(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of ``n`` bytes in the lower-cased texts as integers,
    and the number of the text each stands in."""
    size = max(0, len(w.bytes) - n + 1)
    text = np.repeat(np.arange(len(w.offsets) - 1, dtype=np.int32), np.diff(w.offsets))
    code = np.zeros(size, np.int32)
    for k in range(n):
        code = (code << 8) | w.bytes[k:k + size]
    inside = text[:size] == text[n - 1:n - 1 + size]
    return code[inside], text[:size][inside]


_tables: dict[int, tuple] = {}


def _presences(texts: pa.Array, known: list[np.ndarray]) -> np.ndarray:
    """A row for each text with a one for each known sequence that it has."""
    if id(known) not in _tables:
        _tables.clear()
        tables, at = [], 1
        for n, codes in enumerate(known, 1):
            tables.append(np.zeros(1 << 8 * n, np.uint16))
            tables[-1][codes] = np.arange(at, at + len(codes))
            at += len(codes)
        _tables[id(known)] = (known, tables, at)
    _, tables, width = _tables[id(known)]
    words = Words(pc.utf8_lower(texts))
    out = np.zeros((len(texts), width), np.float32)
    for n, table in enumerate(tables, 1):
        code, text = _codes(words, n)
        out[text, table[code]] = 1
    return out[:, 1:]   # the first column gathers unknown sequences


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    norm = lambda x: np.sqrt(np.maximum(x.sum(1), 1))
    return (a @ b.T) / norm(a)[:, None] / norm(b)


def fit(texts: list[str], languages: list[str]) -> Model:
    """A model from labelled texts.  Of each language, the first
    LANDMARKS_PER_LANGUAGE are landmarks."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    is_landmark = np.zeros(len(texts), bool)
    for k in range(len(names)):
        is_landmark[np.flatnonzero(label == k)[:LANDMARKS_PER_LANGUAGE]] = True
    array = pa.array(texts, pa.large_string())
    marks = Words(pc.utf8_lower(array.filter(pa.array(is_landmark))))
    known = []
    for n in range(1, MOST_BYTES + 1):
        code, text = _codes(marks, n)
        pairs = np.unique(code.astype(np.int64) << 32 | text, return_index=True)[0] >> 32
        codes, times = np.unique(pairs, return_counts=True)
        known.append(codes[times > 1])   # a sequence of one landmark compares it with nothing
    rows = np.concatenate([_presences(array[i:i + ROWS_AT_ONCE], known) for i in range(0, len(array), ROWS_AT_ONCE)])
    landmarks = rows[is_landmark]
    across, within = _alike(rows, landmarks).astype(float), _alike(landmarks, landmarks).astype(float)
    goal = (label[:, None] == np.arange(len(names))).astype(float)
    ridge = across.T @ across + RIDGE * len(texts) * within / len(landmarks) + 1e-6 * np.eye(len(landmarks))
    return Model(names, known, landmarks, np.linalg.solve(ridge, across.T @ goal).astype(np.float32))


def training_rows(docs: DataFrame, id_col: str, text: str, lang: str, usable: Column) -> DataFrame:
    """At most TRAINING_PER_LANGUAGE texts of each language among the
    ``usable`` rows, those whose hashed ids come first."""
    order = Window.partitionBy("lang").orderBy("hash", "id")
    chosen = (docs.where(usable & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
              .select(F.col(lang).alias("lang"), F.col(id_col).alias("id"), F.xxhash64(id_col).alias("hash"))
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= TRAINING_PER_LANGUAGE))
    texts = docs.where(usable).select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    # The chosen rows are bounded by the number of languages.
    return texts.join(F.broadcast(chosen), "id").orderBy("nth", "lang", "text").select("text", "lang")


def identify(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (as the struct ``row``; ``keep`` names fewer
    columns) with ``lang_pred`` and its ``score`` from 0 to 1.

    Texts that are null or have no letters get ``und`` and score 0.
    """
    rows = carried(docs, keep, text=F.col(text).cast("string"), letters=F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                scores = model.scores(part.column("text"))
                best = scores.argmax(1)
                letters = part.column("letters").to_numpy(False)
                names = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
                score = np.where(letters, np.clip(scores[np.arange(len(best)), best], 0, 1), 0).astype(float)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(names, pa.string()), pa.array(score)],
                                                 ["row", "lang_pred", "score"])

    return rows.mapInArrow(run, rows.drop("text", "letters").schema.add("lang_pred", "string").add("score", "double"))


def learn_and_identify(docs: DataFrame, usable: Column, id_col: str = "doc_id", text: str = "text",
                       lang: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Fit a model on ``usable`` labelled rows of ``docs``, then ``identify``
    the language of all.  Without labelled rows every text gets ``und``."""
    sample = training_rows(docs, id_col, text, lang, usable).toPandas()
    if sample.empty:
        rows = carried(docs, keep)
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return identify(docs, fit(sample["text"].tolist(), sample["lang"].tolist()), text, keep)
