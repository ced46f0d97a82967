"""The operators applied to the tables of a folder.

Functions of a session and a folder read ``documents``, ``pages``,
``benchmark`` and ``embeddings`` there as Parquet; the others take their
table.  All cover whole tables and texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (archives, chat, contamination, language, mixing, periodic, privacy, quality, repeats, simhash, token_counts,
                         vector_codes, web_pages)
from vitrine.llm.tables import with_group_sum

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = web_pages.main_texts(_table(spark, folder, "pages"), keep=["page_id", "url"])
    return pages.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths."""
    docs = _table(spark, folder, "documents")
    held = held_out(F.col("doc_id"))
    found = language.learn_and_identify(docs, ~held, keep=["doc_id"])
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of the rest."""
    docs = repeats.without_repeats(_table(spark, folder, "documents"), keep=["doc_id"])
    return docs.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data, and of words that reveal it, in every document."""
    found = privacy.find_private(_table(spark, folder, "documents").select("doc_id", "text"), keep=["doc_id"])
    kinds = F.array(*map(F.lit, privacy.KINDS))
    place = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["stop"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == privacy.KINDS.index(kind))).cast("long")
    parts = lambda name: F.transform(name, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    every = F.array_sort(F.concat(parts("spans"), F.coalesce(parts("terms"), F.array())))
    return found.select(
        "row.doc_id", *[count(kind).alias(f"n_{kind}") for kind in privacy.PATTERNS],
        F.sha2(F.array_join(F.transform("spans", place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(every, place), ",").alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents: a row for each document and item."""
    found = contamination.with_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all web pages, read back from the archives they are written to."""
    return archives.archived(_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document, for the tokenizer in TOKENIZER_DIR."""
    docs = token_counts.token_counts(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), keep=["doc_id"])
    return docs.select("row.doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in."""
    rows = simhash.near_duplicates(_table(spark, folder, "documents"))
    return rows.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    rows = quality.judge(_table(spark, folder, "documents"), keep=["doc_id"])
    return rows.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources to their target weights takes from every document."""
    rows = mixing.mixed(_table(spark, folder, "documents"), keep=["doc_id"])
    return rows.select("row.doc_id", "size", "source_size", "target", "taken")


def periodic_documents(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document: their number, the one
    that repeats most often, and digests of all runs and of the text without
    the repeats."""
    found = periodic.periodic_runs(docs, keep=["doc_id"])
    # Runs are sorted, so the first of equally periodic ones stays.
    top = F.reduce("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(
        run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "top.*", F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, how far it lies from the vector, and from all
    vectors with its label."""
    codes, books = vector_codes.compressed(_table(spark, folder, "embeddings"), keep=["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    rows = codes.select("row.*", F.lower(F.hex("code")).alias("code"), "error")
    return with_group_sum(rows, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """What every conversation reads like when taken back from the training
    text, and what a model learns of it."""
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return chat.unpacked(chat.packed(rows)).select(
        F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
