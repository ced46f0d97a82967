r"""Conversations as training text, with shared beginnings written once.

A turn is formatted as ``<turn>role<text>text</turn>``.  A backslash in a role
or text is doubled, and a mark gets one behind its ``<``, so no text can end
its turn, and taking the backslashes out again gives the text back.

Conversations that begin with the same turns form a prefix tree.  A pack is
one stretch of training text: the turns of its trees, depth first, each
once.  Every turn has the position of its first character in its
conversation and the stretches before it in the pack that it follows, which
attention must be limited to, so a model sees each conversation as if it
stood alone.  Places are counted in characters, for a tokenizer to map.

Packs have a limit of length, so a tree may reach over several, each of
which repeats the turns it needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm.tables import with_group_sum

TURN, TEXT, END = MARKS = "<turn>", "<text>", "</turn>"
LEARNED = "assistant"     # the role whose texts a model learns to write
PACK_CHARS = 1 << 16      # only a longer conversation makes a longer pack
PACK_MEMBERS = 1 << 12    # conversations in a pack; copies take no characters
ORDER_TURNS = 16          # turns that decide which task packs a conversation

STRETCH = "struct<start: int, stop: int>"
PACK = (f"text string, turns array<struct<start: int, stop: int, position: int, parent: int, follows: array<{STRETCH}>, "
        f"learned: {STRETCH}>>")


def escaped(text: Column) -> Column:
    """``text`` without marks; a null text counts as empty."""
    text = F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for mark in MARKS:
        text = F.replace(text, F.lit(mark), F.lit("<\\" + mark[1:]))
    return text


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class Pack:
    """The turns and conversations of one stretch of training text."""

    def __init__(self):
        self.parts, self.size, self.turns, self.members = [], 0, [], []
        self.path = []          # the turns of the latest conversation: text, number

    def shared(self, turns: list[str]) -> int:
        """How many first turns stand in the pack for the latest conversation."""
        n = 0
        while n < min(len(turns), len(self.path)) and turns[n] == self.path[n][0]:
            n += 1
        return n

    def add(self, conversation, turns: list[str]) -> None:
        del self.path[self.shared(turns):]
        for turn in turns[len(self.path):]:
            start, stop = self.size, self.size + len(turn)
            parent, position, follows = -1, 0, []
            if self.path:
                parent = self.path[-1][1]
                before = self.turns[parent]
                position = before["position"] + before["stop"] - before["start"]
                follows = [*before["follows"], {"start": before["start"], "stop": before["stop"]}]
                if len(follows) > 1 and follows[-2]["stop"] == follows[-1]["start"]:
                    follows[-2:] = [{"start": follows[-2]["start"], "stop": follows[-1]["stop"]}]
            learned = None
            if turn.startswith(TURN + LEARNED + TEXT):
                learned = {"start": start + len(TURN + LEARNED + TEXT), "stop": stop - len(END)}
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": start, "stop": stop, "position": position, "parent": parent, "follows": follows, "learned": learned})
            self.parts.append(turn)
            self.size = stop
        self.members.append({"id": conversation, "turn": self.path[-1][1]})

    def full(self, turns: list[str], most_chars: int, most_members: int) -> bool:
        """Whether a further conversation needs a new pack."""
        return bool(self.members) and (len(self.members) >= most_members
                                       or self.size + sum(map(len, turns[self.shared(turns):])) > most_chars)


def packed(rows: DataFrame, id_col: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           most_chars: int = PACK_CHARS, most_members: int = PACK_MEMBERS) -> DataFrame:
    """The conversations of ``rows``, one row a turn, as packs.

    A pack has its ``text``; its ``turns`` in the order of the text, with
    ``start`` and ``stop``, ``position``, the number of the turn before
    (``parent``, or -1), the stretches it ``follows`` and the one to be
    ``learned`` (null unless it is an assistant's text); and its ``members``:
    each conversation's ``id`` and last turn.

    Turns without a number come first, those with equal numbers in the order
    of role and text; repeated rows are repeated turns.  A null role or text
    counts as empty, rows without an id are one conversation, and other
    columns are ignored.  An empty table gives no packs.  Which
    conversations share a pack may differ between runs.
    """
    formatted = F.concat(F.lit(TURN), escaped(F.col(role)), F.lit(TEXT), escaped(F.col(text)), F.lit(END))
    # In a struct, a missing id is a key like any other.
    rows = rows.select(F.struct(F.col(id_col).alias("id")).alias("key"), F.col(turn).alias("turn"), formatted.alias("said"))
    conversations = rows.groupBy("key").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("turn", "said"))), lambda x: x["said"]).alias("turns"))
    first = rows.groupBy("key").agg(F.min(F.struct("turn", F.xxhash64("said").alias("said")))["said"].alias("first"))
    company = with_group_sum(first.withColumn("one", F.lit(1)), "first", "one", "n").select("key", "n")
    # Only conversations that share their first turn have to meet, so the
    # texts of all others are shuffled once.
    known = conversations.join(company, "key")
    order = F.slice(F.transform("turns", lambda x: F.xxhash64(x)), 1, ORDER_TURNS)
    trees = known.where("n > 1").repartitionByRange(order, "key").sortWithinPartitions("turns", "key")
    schema = StructType.fromDDL(f"{PACK}, members array<struct<id: {known.select('key.id').dtypes[0][1]}, turn: int>>")
    kind = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(done: Pack) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"text": "".join(done.parts), "turns": done.turns, "members": done.members}], kind)

        now = Pack()
        for batch in batches:
            for key, turns in zip(batch.column("key"), batch.column("turns")):
                key, turns = key.as_py()["id"], turns.as_py()
                if now.full(turns, most_chars, most_members):
                    yield row(now)
                    now = Pack()
                now.add(key, turns)
        if now.members:
            yield row(now)

    return known.where("n = 1").select("key", "turns").mapInArrow(pack, schema).unionByName(
        trees.select("key", "turns").mapInArrow(pack, schema))


def unpacked(packs: DataFrame) -> DataFrame:
    """The conversations read back from ``packs``: ``id``, ``turns`` (role and
    text), the text to be ``learned``, and the length ``formatted_chars``."""
    id_type = packs.select(F.col("members")[0]["id"]).dtypes[0][1]
    schema = StructType.fromDDL(f"id {id_type}, turns array<struct<role: string, text: string>>, learned string, formatted_chars long")
    kind = to_arrow_schema(schema)

    def read(text: str, turns: list[dict], member: dict) -> dict:
        last = turns[member["turn"]]
        seen = "".join(text[s["start"]:s["stop"]] for s in [*last["follows"], last])
        learned, at = [], member["turn"]
        while at >= 0:
            if turns[at]["learned"] is not None:
                learned.append(text[turns[at]["learned"]["start"]:turns[at]["learned"]["stop"]])
            at = turns[at]["parent"]
        halves = [turn.removeprefix(TURN).split(TEXT) for turn in seen.split(END)[:-1]]
        return {"id": member["id"], "turns": [{"role": unescaped(r), "text": unescaped(t)} for r, t in halves],
                "learned": unescaped("".join(reversed(learned))), "formatted_chars": len(seen)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row, done, size = batch.slice(at, 1).to_pylist()[0], [], 0
                for member in row["members"]:
                    done.append(read(row["text"], row["turns"], member))
                    size += done[-1]["formatted_chars"]
                    if size > PACK_CHARS:
                        yield pa.RecordBatch.from_pylist(done, kind)
                        done, size = [], 0
                if done:
                    yield pa.RecordBatch.from_pylist(done, kind)

    return packs.select("text", "turns", "members").mapInArrow(run, schema)
