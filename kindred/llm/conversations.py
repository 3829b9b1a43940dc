"""Repairing the turn order of conversations at the least cost.

A repaired conversation may begin with one system turn, and then a user turn and an
assistant turn follow each other in pairs. Turns can be kept, get another role, be deleted
or be inserted. Blank and repeated turns must go.

The cost depends only on the roles and faults of the turns, so each conversation becomes a
short signature, one letter a turn. Signatures with the same end share the rest of the work:
they are sorted from their end, and what a suffix costs from each state of the turn order is
worked out once for all conversations that end in it. Suffixes that cost alike from every state
are one node of an automaton, of which there are few, and each signature then reads its edits
from the front.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.llm.mixing import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: States of the turn order: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the user or assistant turn that each state allows next.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The letter of a turn that must go. Others have the first letter of their role, or x; a capital if truncated.
GONE = "-"
WHITE = " \t\n\x0b\f\r"

#: What the rest of a conversation costs from each state, less the cheapest; and per state the
#: edits up to the next turn, that turn included, with the state after it.
Costs = tuple[int, int, int, int]
Edits = tuple[tuple[str, int], ...]


def with_inserts(options: list[tuple[int, str, int]]) -> tuple[int, Costs, Edits]:
    """The best of each state's own option ``(cost, edit, next state)`` and inserting turns before it."""
    best = list(options)
    for _ in NEXT:  # every insertion costs something, so no chain visits a state twice
        for state, after in enumerate(NEXT):
            cost, edits, to = best[after]
            best[state] = min(best[state], (cost + INSERT_COST, INSERT + edits, to))
    least = min(cost for cost, _, _ in best)
    return least, tuple(cost - least for cost, _, _ in best), tuple((edits, to) for _, edits, to in best)


@lru_cache(maxsize=None)
def end_node() -> tuple[int, Costs, Edits]:
    """Nothing follows: an empty conversation and one after an assistant turn are complete."""
    never = 1 << 30
    return with_inserts([(0, "", START), (never, "", SYSTEM), (never, "", USER), (0, "", ASSISTANT)])


@lru_cache(maxsize=None)
def node_before(letter: str, rest: Costs) -> tuple[int, Costs, Edits]:
    """The node of a suffix that begins with ``letter``, before a suffix with the costs ``rest``."""
    options = []
    for state, after in enumerate(NEXT):
        found = [(DELETE_COST + rest[state], DELETE, state)]
        if letter != GONE:
            extra = TRUNCATED_COST if letter.isupper() else 0
            role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(letter.lower())
            if role == after or (role == SYSTEM and state == START):
                found.append((extra + rest[role], KEEP, role))
            found.append((extra + REROLE_COST + rest[after], REROLE, after))
        options.append(min(found))
    return with_inserts(options)


class SharedEnds:
    """Cheapest edits of signatures that come in the order of their reversed letters.

    ``path`` holds the nodes of all suffixes of the last signature, the shortest first, with
    the cheapest cost of each. The next signature goes on from the longest that it shares.
    """

    def __init__(self):
        self.last, self.path = "", [(0, end_node())]

    def edits(self, signature: str) -> tuple[int, str]:
        """Cost and edits of a signature; of several cheapest ones the first in ASCII order.

        Edits at one turn differ in their first letter, so the least letter at every step gives
        the least text.
        """
        backwards = signature[::-1]
        shared = len(os.path.commonprefix([self.last, backwards]))
        del self.path[shared + 1 :]
        for letter in backwards[shared:]:
            below, (_, rest, _) = self.path[-1]
            node = node_before(letter, rest)
            self.path.append((below + node[0], node))
        self.last, state, edits = backwards, START, []
        for _, node in reversed(self.path):
            part, state = node[2][state]
            edits.append(part)
        cost, node = self.path[-1]
        return cost + node[1][START], "".join(edits)


def judged_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) with their place and first fault.

    Everything that has to be sorted is sorted inside the partitions of ``conv_id``.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(turns[c].cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    initial = F.substring("role", 1, 1)
    placed = turns.repartition("conv_id").withColumn("place", F.row_number().over(in_order)).withColumn(
        "illegal", ~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au"))
    return placed.withColumn("fault", F.when(last == "", "blank").when(seen, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))


def letter() -> Column:
    """The letter of a turn in the signature of its conversation."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault").isNotNull(), F.upper(known)).otherwise(known)


def audits(judged: DataFrame) -> DataFrame:
    """One row per conversation of ``judged_turns``: its faults, and the cheapest edits with their cost.

    ``gaps`` counts the turn numbers that are missing between the first and the last.
    """
    listed = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter().alias("letter")))), lambda t: t.letter), "")
    faults = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    found = judged.groupBy("conv_id").agg(gaps.alias("gaps"), *faults, F.count_if("illegal").alias("illegal"), listed.alias("signature"))
    found = saved(found, "conversations/signatures")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = SharedEnds()
        for batch in batches:
            found = [ends.edits(name) for name in batch["name"].to_pylist()]
            costs, edits = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(costs, pa.int64()), pa.array(edits, pa.string())], names=["name", "cost", "audit"])

    # neighbours in this order share the longest ends
    ends = found.select(F.col("signature").alias("name")).distinct().withColumn("end", F.reverse("name"))
    edits = ends.repartitionByRange("end").sortWithinPartitions("end").select("name").mapInArrow(edited, "name string, cost long, audit string")
    return found.join(edits, F.col("signature") == F.col("name")).drop("name", "signature")


def repaired_turns(judged: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns after the edits: ``(conv_id, place, role, text, edit)``, in order within each partition.

    A conversation passes through one task turn by turn and is never held as a whole.
    """
    edits = audited.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = judged.select("conv_id", "place", "role", "text").unionByName(edits)
    schema = T.StructType([judged.schema["conv_id"], T.StructField("place", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in ("role", "text", "edit")]])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, START, 0
        for batch in batches:
            out = []
            for conv_id, number, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if number == 0:
                    audit, at, state, place = text, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        state = SYSTEM if edit == KEEP and role[:1] == "s" else NEXT[state]
                        place += 1
                        out.append((conv_id, place, role if edit == KEEP else ROLES[state], text, edit))
                while audit[at : at + 1] == INSERT:
                    at, state, place = at + 1, NEXT[state], place + 1
                    out.append((conv_id, place, ROLES[state], "", INSERT))
            columns = zip(*out) if out else [()] * 5
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=schema.names)

    return both.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(repaired, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the turns of each conversation as ``role:text``, joined by newlines.

    ``repaired`` comes straight from ``repaired_turns``, whose order it needs.
    """
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current, kind = None, None, pa.int64()
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for conv_id, place, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")]):
                if place == 1:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    digest, current = hashlib.sha256(), conv_id
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=schema.names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names=schema.names)

    return repaired.mapInArrow(hashed, schema)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(audits, repaired turns)`` of conversations with ``conv_id, turn, role, text``.

    Turns are taken by ``turn``, NULL first, then by role and text. A NULL role or text is a
    single space. The first fault of a turn counts: ``blank``, ``duplicate`` (role and text
    seen earlier in the conversation) or ``truncated`` (no final full stop, exclamation or
    question mark). ``illegal`` counts neighbours that are not system-user, user-assistant or
    assistant-user. Other columns are left out. Conversations without turns have no rows.
    """
    judged = saved(judged_turns(turns), "conversations/judged")
    audited = saved(audits(judged), "conversations/audits")
    return audited, repaired_turns(judged, audited)
