"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words of the mix are dealt in blocks of equal size.  Each block goes to
the source with the highest quotient of its target by one more than twice
the blocks it has, and a source's blocks are dealt to its shards in the
same way.  A shard then reads its documents in a seeded order, from the
start again if need be, until its blocks are full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import written
from vitrine.llm.words import carried

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)        # of the sources in order, repeating
MIX_SHARE = 1.5            # words of the mix, per word of the corpus
MOST_REPEATS = 2           # how often a source may be used in full
BLOCK_WORDS = 16
SHARD_WORDS = 2_000_000    # about so many words are ordered in one task
SEED = 11


def apportion(votes: DataFrame, by: list[str], key: str, seats: str, out: str) -> DataFrame:
    """``votes`` with ``out``: how many of the group's ``seats`` each row
    gets by its ``votes``, the highest quotient first.

    A row's share of all seats can be off by half a seat for each row of the
    group at most, scaled by the row's votes, so only quotients within that
    range are ranked; their number follows that of the rows, not the seats.
    """
    group = Window.partitionBy(*by)
    total, rows = F.sum("votes").over(group), F.count(F.lit(1)).over(group)
    share = lambda n: F.when(F.col("total") > 0, F.col("votes") * n / F.col("total")).otherwise(0.0)
    ranged = votes.withColumns({"total": total, "rows": rows}).withColumns({
        "low": F.greatest(F.lit(0), F.floor(share(F.col(seats) - F.col("rows") / 2) - 0.5)).cast("long"),
        "high": F.ceil(share(F.col(seats) + F.col("rows") / 2) + 0.5).cast("long")}).withColumn(
        "open", F.col(seats) - F.sum("low").over(group))
    ranks = ranged.withColumn("nth", F.explode(F.sequence("low", "high"))).withColumn(
        "rank", F.row_number().over(group.orderBy((F.col("votes") / (2 * F.col("nth") + 1)).desc(), F.col(key).asc_nulls_last())))
    won = (F.col("rank") <= F.col("open")) & (F.col("votes") > 0)
    rest = [c for c in votes.columns]
    return ranks.groupBy(*rest).agg((F.first("low") + F.sum(won.cast("long"))).alias(out))


def targets(sources: DataFrame) -> DataFrame:
    """``source``, ``source_size`` with the ``target`` words of each source:
    its weight's part of the mix, but MOST_REPEATS times its size at most;
    what exceeds that is shared among the others by weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    everything = Window.partitionBy()
    most = F.col("source_size") * MOST_REPEATS
    # In order of the share at which they are full, a source is full if its
    # part of what the fuller ones leave would exceed its size.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    weighed = sources.withColumns({"weight": weight, "most": most, "words": F.sum("source_size").over(everything) * MIX_SHARE})
    ranked = weighed.withColumns({
        "before": F.sum("most").over(by_room) - F.col("most"),
        "weights": F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")})
    full = F.col("most") * F.col("weights") <= (F.col("words") - F.col("before")) * F.col("weight")
    marked = ranked.withColumn("full", full)
    left = F.col("words") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0)).over(everything)
    return marked.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(
        left * F.col("weight") / open_weight).cast("double")).select("source", "source_size", "target", "words")


def mixed(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
          keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (as the struct ``row``; ``keep`` names fewer
    columns) with their ``size`` in words, ``source_size``, the source's
    ``target``, and ``taken``, the words that the mix takes from the row.

    A null text has size 0, null sources are one source, and repeated rows
    count each.  The same rows always give the same mix, unless rows share
    an id: these may swap what is taken from them.
    """
    rows = carried(docs, keep, id=F.col(id_col), source=F.col(source),
                   size=F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))
    if keep is not None:
        rows = written(rows, "sizes")   # narrow, so cheaper to keep than to count again
    sources = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    seats = apportion(sources.withColumns({"votes": F.col("target"), "blocks": F.round(F.col("words") / BLOCK_WORDS).cast("long")}),
                      [], "source", "blocks", "source_blocks").select("source", "source_size", "target", "source_blocks")
    seats = written(seats.withColumn("n_shards", F.ceil((F.col("source_size") + 1) / SHARD_WORDS)), "quotas")

    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    dealt = rows.join(seats.withColumnRenamed("source", "s"), same("source", "s")).withColumn(
        "shard", F.pmod(F.xxhash64("id", F.lit(SEED)), F.col("n_shards"))).drop("s")
    shards = dealt.groupBy("source", "source_blocks", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shards.withColumn("votes", F.col("shard_size").cast("double")), ["source"], "shard", "source_blocks", "quota").select(
        F.col("source").alias("s"), F.col("shard").alias("k"), "shard_size",
        F.least(F.col("quota") * BLOCK_WORDS, MOST_REPEATS * F.col("shard_size")).alias("quota"))
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(SEED + 1)), "id", "size")
    before: Column = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0).cast("long")
    rest = F.col("quota") - passes * F.col("shard_size") - F.col("before")
    return (dealt.withColumn("before", before)
            .join(quotas, same("source", "s") & (F.col("shard") == F.col("k")))
            .select("row", "size", "source_size", "target",
                    (passes * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))).cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the columns of ``docs`` with a row for each time that
    a document is used.  One that is used in part has its first words only;
    one that is not used is left out."""
    rows = mixed(docs, id_col, text, source)
    words = F.col("taken") % F.col("size")
    part = F.array_join(F.slice(F.regexp_extract_all(F.col(f"row.{text}"), F.lit(WORD), F.lit(0)), F.lit(1), words.cast("int")), " ")
    uses = rows.where("taken > 0").withColumn("use", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    used = F.when(F.col("use") * F.col("size") > F.col("taken"), part).otherwise(F.col(f"row.{text}"))
    return uses.select(*[used.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
