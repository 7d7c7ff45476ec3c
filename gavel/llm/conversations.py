"""Find the cheapest edits that bring damaged conversations back into order.

A conversation is in order if it is empty, or holds an optional system turn and
then pairs of a user and an assistant turn.  Turns can be kept, given another
role or deleted, and empty turns can be inserted.  The cheapest edits come from a
dynamic program over the turns: after each turn it keeps, for each last role, the
best edits so far.

Edits so far are linked nodes that share what they have in common, so a step costs
the same however long the conversation is.  Each node knows its ancestors 1, 2, 4,
... edits back and a rolling hash of its letters.  Two equally dear ways are
compared at the first edit where they differ, found by search over the ancestors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.tables import with_known_size
from gavel.operators.blocked import dense_positions

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns whose faults are gathered at a time, before those of a whole conversation are joined.
TURNS = 1 << 12

_BLANK = r"[^ \t-\r]"
_MASK = (1 << 61) - 1
#: The roles that may follow, by the initial of the last one; the first of them is given to changed and inserted turns.
_NEXT = {"": "us", "s": "u", "u": "a", "a": "u"}


class Edits:
    """The last of a series of edits; ``up`` holds the series that are 1, 2, 4, ... edits shorter."""

    __slots__ = ("up", "letter", "size", "hash")

    def __init__(self, before: Edits | None = None, letter: str = "") -> None:
        self.letter = letter
        self.size = before.size + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(letter)) & _MASK if before else 7
        up = [before] if before else []
        while up and len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = tuple(up)

    def first(self, size: int) -> Edits:
        """The series of the first ``size`` edits."""
        node = self
        while node.size > size:
            node = node.up[(node.size - size).bit_length() - 1]
        return node

    def same(self, other: Edits) -> bool:
        """Whether the letters are equal: differing hashes show that they are not, equal ones are checked back to a shared node."""
        if self.size != other.size or self.hash != other.hash:
            return False
        a, b = self, other
        while a is not b:
            if a.letter != b.letter:
                return False
            a, b = a.up[0], b.up[0]
        return True

    def __lt__(self, other: Edits) -> bool:
        """Compare as strings, at the first letter that differs."""
        size = min(self.size, other.size)
        a, b = self.first(size), other.first(size)
        if a.same(b):
            return self.size < other.size
        for i in reversed(range(len(a.up))):
            if i < len(a.up) and not a.up[i].same(b.up[i]):
                a, b = a.up[i], b.up[i]
        return a.letter < b.letter

    def __str__(self) -> str:
        letters, node = [], self
        while node.size:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def _offer(best: dict[str, tuple[int, Edits]], role: str, cost: int, before: Edits, letter: str) -> None:
    if role not in best or cost <= best[role][0]:
        way = cost, Edits(before, letter)
        if role not in best or way < best[role]:
            best[role] = way


def _with_inserted(best: dict[str, tuple[int, Edits]]) -> None:
    """Also consider one or two inserted turns; more come back to the same role."""
    for _ in range(2):
        for role, (cost, edits) in list(best.items()):
            _offer(best, _NEXT[role][0], cost + INSERT, edits, "I")


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (K, R, D, I) of the cheapest edits; the least string among equally dear ones.

    ``turns`` holds two characters a turn: the initial of its role, and ``x`` if it has
    to go, ``t`` if it is truncated, or ``.``.
    """
    best = {"": (0, Edits())}
    for initial, fault in zip(turns[::2], turns[1::2]):
        _with_inserted(best)
        after: dict[str, tuple[int, Edits]] = {}
        for role, (cost, edits) in best.items():
            _offer(after, role, cost + DELETE, edits, "D")
            if fault != "x":
                left = cost + (TRUNCATED if fault == "t" else 0)
                if initial in _NEXT[role]:
                    _offer(after, initial, left, edits, "K")
                _offer(after, _NEXT[role][0], left + REROLE, edits, "R")
        best = after
    _with_inserted(best)
    cost, edits = min(best[role] for role in ("", "a") if role in best)
    return cost, str(edits)


def final_roles(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation, the number of its row (None if inserted) and its new role (None if kept)."""
    row, last = 0, ""
    for letter in edits:
        if letter in "KRD":
            row += 1
        if letter == "K":
            last = turns[2 * row - 2]
            yield row, None
        elif letter != "D":
            last = _NEXT[last][0]
            yield row if letter == "R" else None, "user" if last == "u" else "assistant"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 1 (``row``) and name their ``fault``.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as one
    space, and rows without conv_id are left out.  Turns are ordered by turn, nulls first, then by role and text, so repeated
    rows lie side by side.  The first fault counts: ``blank`` text, ``duplicate`` of the role
    and text of an earlier row, or ``truncated``, that is without closing ``. ! ?``.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    part = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(-(1 << 62)))
    rows = with_known_size(dense_positions(rows, ["conv_id"], part, ["turn", "role", "text"], "row"), "numbered_turns")
    said = rows.select("conv_id", "row", F.sha2(F.to_json(F.struct("role", "text")), 256).alias("said"))
    repeated = said.groupBy("conv_id", "said").agg(F.min("row").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    later = said.join(repeated, ["conv_id", "said"]).where("row > _first").select("conv_id", "row", F.lit(True).alias("_later"))
    fault = (F.when(~F.col("text").rlike(_BLANK), "blank").when(F.col("_later"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated"))
    return rows.join(later, ["conv_id", "row"], "left").select(*rows.columns, fault.alias("fault"))


def _joined(key: str, value: str) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda x: x[value]), "")


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for turns in batch.column("turns").to_pylist():
            roles = turns[::2]
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
            out.append((illegal, *cheapest_edits(turns)))
        illegal, cost, audit = zip(*out) if out else ((), (), ())
        added = [pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "illegal", "cost", "audit"])


def audit_conversations(numbered: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest edits, from :func:`numbered_turns`.

    Returns conv_id, ``gaps`` (turn numbers missing between the first and the last),
    the rows with each fault, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` (a letter per edit: Keep, Rerole, Delete, Insert) and
    ``turns``, the roles and faults that the edits rest on.  Only two characters of
    each row are gathered per conversation, first by groups of rows.
    """
    initial = F.coalesce(F.nullif(F.substring("role", 1, 1), F.lit("")), F.lit(" "))
    code = F.concat(initial, F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("."))
    parts = (numbered.select("*", code.alias("code"), F.floor((F.col("row") - 1) / TURNS).alias("part")).groupBy("conv_id", "part")
             .agg(_joined("row", "code").alias("turns"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated"))))
    numbers = numbered.where("turn IS NOT NULL").select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    whole = parts.groupBy("conv_id").agg(_joined("part", "turns").alias("turns"), *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")))
    whole = whole.join(numbers, "conv_id", "left").fillna(0, ["gaps"]).select("conv_id", "gaps", "blank", "duplicate", "truncated", "turns")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema)
    return whole.mapInArrow(_audit, f"{schema}, illegal long, cost long, audit string")


def repaired_turns(numbered: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply the edits: (conv_id, place, role, text), the turns of each conversation in their new order, from 0.

    Inserted turns have an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (turns, audit) in enumerate(zip(batch.column("turns").to_pylist(), batch.column("audit").to_pylist())):
                roles = list(final_roles(turns, audit))
                conv = pa.repeat(batch.column("conv_id")[i], len(roles))
                yield pa.RecordBatch.from_arrays(
                    [conv, pa.array(range(len(roles)), pa.int64()), pa.array([r for r, _ in roles], pa.int64()), pa.array([r for _, r in roles], pa.string())],
                    ["conv_id", "place", "row", "new_role"])

    kind = numbered.schema["conv_id"].dataType.simpleString()
    places = audits.select("conv_id", "turns", "audit").mapInArrow(run, f"conv_id {kind}, place long, row long, new_role string")
    return places.join(numbered.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
