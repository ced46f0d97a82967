"""Personal data and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by
pattern.  Words in the same document may reveal one of them as well: a name
that is seen only where an address is, is as good as the address.
What a word discloses of an entity is what is left to guess when the word is
known, in bits: how few of the documents with the word hold the entity, by
counts over the whole corpus, and how many other words point to it as
clearly.  An ordinary rare word is one of many in its document, so it
discloses little.  Words that leave less than a threshold are generalised,
those that leave less than a lower one removed.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import written
from vitrine.llm.words import carried

# Kinds in order, with their patterns.  Possessive quantifiers and guards in
# front keep the search linear; the matches are those of the plain patterns
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card  [0-9]([ -]?[0-9])+  with 12 to 19 digits
#   phone \+[0-9][ ().0-9-]+[0-9]
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
TERM = r"\p{L}{3,}+"
UNSEEN = 0.5             # documents without the entity, added to those seen with a word
GENERALISE = 1.75        # bits left to guess at which a word becomes [term]
REMOVE = 0.5             # bits at which it goes
LIFT = 1.0               # bits that a word must tell beyond how common the entity is

# The order of the fields is that in which spans are sorted.
SPANS = "array<struct<start: int, kind: int, stop: int, value: string>>"


def _matches(text: Column, pattern: Column, kind: int) -> Column:
    """All matches of a pattern with their places in characters.

    The pieces between the matches and the matches, in turn, make up the
    text, so adding up their lengths gives each match's place.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        stop = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), pair["value"].alias("value"))
        return F.struct(stop.alias("at"), F.when(pair["value"].isNull(), done["spans"]).otherwise(
            F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step, lambda x: x["spans"])


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """The test that a match of ``kind`` has to pass."""
    digits = lambda span: F.regexp_replace(span["value"], "[^0-9]", "")
    # Leading zeros aside, a part over 255 has over three digits or is larger.
    small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) < 4) & (F.right(part, F.lit(3)).cast("int") <= 255)
    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: F.forall(F.split(span["value"], r"\."), small),
        "card": lambda span: _luhn(digits(span)),
        "phone": lambda span: F.length(digits(span)).between(9, 15),
    }[kind]


def entities(text: Column) -> Column:
    """The pattern matches in ``text``, by place, then kind."""
    # A character that every match has spares most texts the search.
    has = {"email": text.contains("@"), "phone": text.contains("+")}
    found = [F.when(has.get(kind, F.lit(True)), F.filter(_matches(text, F.lit(pattern), k), _valid(kind))).otherwise(
                 F.array().cast(SPANS)) for k, (kind, pattern) in enumerate(PATTERNS.items())]
    return F.array_sort(F.concat(*found))


def _terms(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0))), F.lower))


def _bits_left(both: Column, with_term: Column) -> Column:
    """What is left to guess of an entity when a term is known, from the
    numbers of documents that hold both, and the term."""
    return F.log2((with_term + UNSEEN) / both)


def disclosures(holders: DataFrame, texts: DataFrame, n_docs: int) -> DataFrame:
    """For each ``key`` of ``holders`` (the documents with entities), the map
    ``risky`` from the terms that reveal one of its entities to the fewest
    bits that they leave to guess.  Counts are of documents, over the whole
    corpus."""
    name = lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"]))
    entity = (holders.select("key", F.explode(F.array_distinct(F.transform("spans", name))).alias("entity"))
              .groupBy("key", "entity").agg(F.count(F.lit(1)).alias("n")))
    # Entities that stand in the same documents are revealed by the same
    # words, so a list of addresses counts as one.
    places = entity.groupBy("entity").agg(F.sum("n").alias("with_entity"), F.bit_xor(F.xxhash64("key")).alias("place"))
    entity = entity.join(places, "entity").select("key", "n", "with_entity", "place").distinct()
    with_term = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    # The words of an address itself need no hiding beside it.
    outside = F.regexp_replace("text", PATTERNS["email"], " ")
    term = holders.select("key", F.explode(_terms(outside)).alias("term")).distinct().join(with_term, "term")
    # A word too common to reveal the entity, even if it stood in each of its
    # documents, needs no counting.
    hopeful = _bits_left(F.least("with_entity", "with_term"), F.col("with_term")) <= GENERALISE
    pairs = written(term.join(entity, "key").where(hopeful), "pairs")
    bits = _bits_left(F.col("both"), F.col("with_term"))
    clear = (pairs.groupBy("place", "with_entity", "term", "with_term").agg(F.sum("n").alias("both")).withColumn("bits", bits)
             .where((F.col("bits") <= GENERALISE) & (F.log2(n_docs / F.col("with_entity")) - F.col("bits") >= LIFT)))
    # Terms that point to the same entity as clearly share what they tell.
    # More of them than the threshold allows need no counting either.
    enough = int(2 ** GENERALISE) + 1
    best = Window.partitionBy("place", "with_entity").orderBy("bits")
    first = clear.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= enough)
    sharing = F.count(F.lit(1)).over(best.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    risky = (first.withColumn("bits", F.col("bits") + F.log2(sharing)).where(F.col("bits") <= GENERALISE)
             .select("place", "with_entity", "term", "bits"))
    return (pairs.join(risky, ["place", "with_entity", "term"]).groupBy("key", "term").agg(F.min("bits").alias("bits"))
            .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("term", "bits"))).alias("risky")))


def _any_of(words: Column) -> Column:
    """A pattern for any of ``words``, which are letters only.  Gathering them
    by first letter spares most comparisons."""
    first = F.array_distinct(F.transform(words, lambda w: F.left(w, F.lit(1))))
    rest = lambda c: F.transform(F.filter(words, lambda w: F.startswith(w, c)), lambda w: F.substring(w, F.lit(2), F.length(w)))
    return F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.transform(
        first, lambda c: F.concat(c, F.lit("(?:"), F.array_join(rest(c), "|"), F.lit(")"))), "|"), F.lit(r")(?!\p{L})"))


def _places(holders: DataFrame, risky: DataFrame) -> DataFrame:
    """``key``, ``spans`` and ``terms``: every place of its risky terms in a document."""
    forms = F.filter(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))), lambda w: F.map_contains_key("risky", F.lower(w)))
    found = holders.join(risky, "key", "left").withColumn("forms", forms).withColumn("pattern", F.when(F.size("forms") > 0, _any_of(F.col("forms"))))
    words = F.transform(_matches(F.col("text"), F.col("pattern"), len(PATTERNS)), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), F.lower(s["value"]).alias("value"),
        F.col("risky")[F.lower(s["value"])].alias("bits")))
    # Words within an entity go with it.
    apart = F.filter(words, lambda w: ~F.exists("spans", lambda s: (s["start"] < w["stop"]) & (s["stop"] > w["start"])))
    return found.select("key", "spans", apart.alias("terms")).dropDuplicates(["key"])


def find_private(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (as the struct ``row``; ``keep`` names fewer
    columns) with ``spans`` (the entities) and ``terms`` (words that reveal
    them): start and stop in characters, kind (a place in KINDS), value.

    A null text counts as empty.  Rows with equal columns are told apart by
    nothing, so they share what is found, which is the same for each.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    whole = F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith("map")])
    rows = carried(docs, keep, key=whole, text=body)
    holders = written(rows.select("key", "text", entities(F.col("text")).alias("spans")).where("size(spans) > 0"), "with_entities")
    found = _places(holders, disclosures(holders, rows, max(docs.count(), 1)))
    return rows.select("row", "key").join(found, "key", "left").select(
        "row", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"), F.when(F.size("terms") > 0, F.col("terms")).alias("terms"))


def sanitised(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with entities in ``text`` replaced by their kind, as in
    ``[email]``, and revealing words by ``[term]`` or nothing."""
    found = find_private(docs, text)
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    cuts = F.array_sort(F.concat(
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.get(names, s["kind"]).alias("by"))),
        F.coalesce(F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.when(
            s["bits"] <= REMOVE, "").otherwise("[term]").alias("by"))), F.array())))
    body = F.col("row")[text]

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(body, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), F.when(
            span["start"] >= done["at"], F.concat(done["text"], gap, span["by"])).otherwise(done["text"]).alias("text"))

    clean = F.aggregate(cuts, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda x: F.concat(x["text"], F.substring(body, x["at"] + 1, F.length(body))))
    clean = F.when(F.size(cuts) > 0, clean).otherwise(body)
    return found.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
