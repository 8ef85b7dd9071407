"""Repair of damaged chat transcripts by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Damaged ones have blank, repeated or cut-off
turns, lost turns and wrong roles.  Each turn is kept, given the role that is
due (user or assistant), or deleted, and turns without text are inserted.

The cheapest edits are found by iterative-deepening A*: a depth-first search
tries edits in the order of their initials under a bound on the total cost.
Where it fails, the bound rises to the least cost that is still possible.  A
table of failed states remembers how much each costs at least.  The first path
that is accepted is therefore the cheapest, and the first in ASCII order among
equals.

A long conversation is searched block by block.  Between blocks, only the best
path to each possible last role goes on, so neither time nor the search's
depth grows faster than the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clickscope.llm.common import stored

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
BLOCK = 64
NEVER = float("inf")
# Roles (by initial; "" before the first turn) after which a conversation may end.
COMPLETE = ("", "a")
# Roles from which a block can still end with a given one.
BEFORE = {"": ("",), "s": ("", "s"), "u": ("", "s", "u", "a"), "a": ("", "s", "u", "a")}
ROWS = 10_000

WHITE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")
# The part of a string of edits that belongs to one turn; insertions stand before the next turn's edit or at the end.
OWN_EDITS = re.compile("I*[DKR](?:I+$)?")


def due(role: str) -> str:
    return "a" if role == "u" else "u"


def cheapest(turns: list[tuple[str, str]], role: str, ends: tuple[str, ...], last: bool) -> tuple[float, str]:
    """Cost and initials of the cheapest edits of a block of (role initial, fault) that starts after ``role``.

    ``ends`` are the roles that may come last.  Only the last block may end
    with insertions, so that every string of edits has one cut into blocks.
    """
    n = len(turns)
    allowed = {r for end in ends for r in BEFORE[end]}
    rest = [0] * (n + 1)  # faults alone cost this much from each turn on
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + {"": 0, "truncated": CUT_OFF}.get(turns[i][1], DELETE)
    failed: dict[tuple[int, str], float] = {}

    def edits(i: int, role: str) -> Iterator[tuple[str, int, int, str]]:
        if i < n:
            yield "D", DELETE, i + 1, role
        if i < n or last:
            yield "I", INSERT, i, due(role)
        if i < n and turns[i][1] in ("", "truncated"):
            own, extra = turns[i][0], CUT_OFF if turns[i][1] else 0
            if own == due(role) or own == "s" and not role:
                yield "K", extra, i + 1, own
            yield "R", REROLE + extra, i + 1, due(role)

    def search(i: int, role: str, left: float) -> str | None:
        if i == n and role in ends:
            return ""
        least = NEVER
        for edit, cost, then, after in edits(i, role):
            if after in allowed:
                needed = cost + failed.get((then, after), rest[then])
                if needed <= left:
                    found = search(then, after, left - cost)
                    if found is not None:
                        return edit + found
                    needed = cost + failed[then, after]
                least = min(least, needed)
        failed[i, role] = least
        return None

    bound: float = rest[0]
    while bound < NEVER:
        found = search(0, role, bound)
        if found is not None:
            return bound, found
        bound = failed[0, role]
    return NEVER, ""


def repair(turns: Iterable[tuple[str, str]]) -> str:
    """Initials of the cheapest edits of a whole conversation, given as (role initial, fault) in order."""
    paths = {"": (0.0, 0, None)}  # last role: cost, place in ASCII order, edits so far as a linked list
    block: list[tuple[str, str]] = []
    for turn in turns:
        if len(block) == BLOCK:
            found = []
            for end in BEFORE["a"]:
                tried = [(cost + more, order, edits, (before, edits)) for role, (cost, order, before) in paths.items()
                         for more, edits in [cheapest(block, role, (end,), False)] if more < NEVER]
                if tried:
                    found.append((end, min(tried, key=itemgetter(0, 1, 2))))
            found.sort(key=lambda f: f[1][1:3])
            paths = {end: (best[0], order, best[3]) for order, (end, best) in enumerate(found)}
            block = []
        block.append(turn)
    *_, path = min((cost + more, order, edits, (before, edits)) for role, (cost, order, before) in paths.items()
                   for more, edits in [cheapest(block, role, COMPLETE, True)])
    parts = []
    while path:
        path, edits = path
        parts.append(edits)
    return "".join(reversed(parts))


def placed_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the conversation, and null roles and texts as one space."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return stored(turns.select("conv_id", "turn", text("role"), text("text")).withColumn(
        "place", F.row_number().over(order)), "turns")


def faults(placed: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, role ``initial`` and first ``fault`` ("" if none) of each turn."""
    said = placed.select(
        "conv_id", "place", F.substring("role", 1, 1).alias("initial"),
        F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("end"),
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256).alias("said"))
    first = said.groupBy(F.col("conv_id").alias("id"), F.col("said").alias("same")).agg(F.min("place").alias("first"))
    return said.join(first, F.expr("said = same and conv_id <=> id")).select(
        "conv_id", "place", "initial",
        F.when(F.col("end") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("").alias("fault"))


def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """The rows of sorted batches by conversation, one row at a time."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=itemgetter("conv_id"))


def to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, ROWS):
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def planned(marked: DataFrame) -> DataFrame:
    """``fault`` and ``edits`` of each turn, by ``conv_id`` and ``place``; edits include the insertions beside a turn."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, conversation in conversations_of(batches):
            turns = [(row["initial"], row["fault"]) for row in conversation]
            for place, own in enumerate(OWN_EDITS.finditer(repair(turns)), 1):
                yield conv_id, place, turns[place - 1][1], own[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(rows(batches), pa.schema(
            [("conv_id", pa.int64()), ("place", pa.int32()), ("fault", pa.string()), ("edits", pa.string())]))

    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        run, "conv_id bigint, place int, fault string, edits string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of each conversation with the cheapest edits that make it sound.

    Columns: ``conv_id``, ``place`` (order in the conversation: by ``turn``,
    null first, then role and text), ``turn``, ``role``, ``text``, ``fault``
    (``blank``, ``duplicate``, ``truncated`` or empty) and ``edits``: ``K``
    for a turn that is kept, ``R`` for one that gets the role due, ``D`` for
    one that is deleted, and an ``I`` for each turn inserted before it, or
    after the last one.  Keeping costs nothing, the other edits 3, 4 and 3,
    and a cut-off turn that stays 3 more.  Blank and repeated turns are always
    deleted.

    A null role or text counts as one space.  Rows without ``conv_id`` form one
    conversation.  Texts of any length are read whole, other columns are
    ignored, and an empty table gives an empty result.
    """
    placed = placed_turns(turns)
    edits = planned(faults(placed)).withColumnsRenamed({"conv_id": "id", "place": "at"})
    return placed.join(edits, F.expr("place = at and conv_id <=> id")).drop("id", "at")


class Report:
    """Counts and digests of one conversation, turn by turn."""

    SCHEMA = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
              "cost bigint, audit string, repaired_sha256 string")

    def __init__(self):
        self.faults = dict.fromkeys(FAULTS, 0)
        self.first = self.turn = self.initial = None
        self.distinct = self.illegal = self.cost = 0
        self.role, self.audit, self.digest = "", [], hashlib.sha256()

    def say(self, role: str, text: str) -> None:
        self.digest.update(f"{'\n' if self.role else ''}{role}:{text}".encode())
        self.role = role[0]

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.turn:
            self.first = row["turn"] if self.first is None else self.first
            self.turn, self.distinct = row["turn"], self.distinct + 1
        if self.initial is not None and self.initial + row["role"][:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = row["role"][:1]
        if row["fault"]:
            self.faults[row["fault"]] += 1
        for edit in row["edits"]:
            role = {"u": "user", "a": "assistant"}[due(self.role)]
            if edit == "D":
                self.cost += DELETE
            elif edit == "I":
                self.cost += INSERT
                self.say(role, "")
            else:
                self.cost += (REROLE if edit == "R" else 0) + (CUT_OFF if row["fault"] else 0)
                self.say(role if edit == "R" else row["role"], row["text"])
        self.audit.append(row["edits"])

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def conversation_report(turns: DataFrame, listed: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``listed`` (``conv_id``), and a digest of its repaired form.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles may not follow each other, ``blank``,
    ``duplicate`` and ``truncated`` the faulty turns; ``cost`` and ``audit``
    are those of the edits.  The digest is over ``role:text`` lines.  A
    conversation passes through one task, turn by turn, as its digest needs
    the order.  One without turns has zeros and the digest of nothing.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, conversation in conversations_of(batches):
            report = Report()
            for row in conversation:
                report.add(row)
            yield conv_id, *report.row()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(rows(batches), schema)

    schema = to_arrow_schema(T._parse_datatype_string(Report.SCHEMA))
    found = (repair_conversations(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
             .mapInArrow(run, Report.SCHEMA))
    ids = listed.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    nothing = dict(zip(schema.names[1:], Report().row(), strict=True))
    return ids.join(found, ids["id"].eqNullSafe(found["conv_id"]), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(n, F.lit(v)).alias(n) for n, v in nothing.items()))
