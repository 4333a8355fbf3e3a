"""Repair of damaged conversations with the cheapest edits, streamed turn by turn.

A conversation is in order when its roles read ``(system? (user assistant)+)?``.
Every row can be kept, given the other role or deleted, and empty turns can be
inserted. A table over the four places where a repaired conversation can stand
finds the cheapest edits; rows of one kind move it alike, so each move is worked
out once and then looked up.

Rows are dealt by conversation and sorted, each conversation twice over: first
its rows without their texts, which give the edits, then the rows themselves,
which are edited as they pass. So the longest conversation needs no more memory
than one byte or two a turn, and those are compressed.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WHITE_SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
#: Where a repaired conversation can stand: nothing yet, or the role of its last turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = (None, "system", "user", "assistant")
#: From any place, a deletion and two insertions reach every other one, so a dearer place cannot win.
_SLACK = DELETE + 2 * INSERT
_BLOCK = 1 << 20
_FAULTS = (None, "blank", "duplicate", "truncated")


def _after(place: int) -> int:
    """The role that an inserted or changed turn has here."""
    return _ASSISTANT if place == _USER else _USER


def _moves(initial: str, fault: str | None) -> Iterator[tuple[int, int, int, str]]:
    """(place before, place after, cost, edits) of every way to treat a row; insertions come right before a row that stays."""
    for place in range(4):
        yield place, place, DELETE, "D"
        if fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED if fault == "truncated" else 0
        if place == _EMPTY and initial == "s":
            yield place, _SYSTEM, extra, "K"
        at = place
        for inserted in range(3):
            to = _after(at)
            keep = initial == _ROLES[to][0]
            yield place, to, inserted * INSERT + extra + (0 if keep else REROLE), "I" * inserted + ("K" if keep else "R")
            at = to


class _Moves(dict):
    """For a front and a kind of row: the next front, the cost that all its places share and the number of the move.

    A front holds for each place the cost above the cheapest one and the rank of
    its edits among those of all places, or None.
    """

    def __init__(self):
        self.back: list[tuple] = []

    def __missing__(self, key):
        front, (initial, fault) = key
        best: dict[int, tuple] = {}
        for place, to, cost, edits in _moves(initial, fault):
            if front[place]:
                option = (front[place][0] + cost, front[place][1], edits, place)
                best[to] = min(best.get(to, option), option)
        low = min(best.values())[0]
        best = {to: o for to, o in best.items() if o[0] <= low + _SLACK}
        order = sorted(o[1:3] for o in best.values())
        moved = tuple((best[to][0] - low, order.index(best[to][1:3])) if to in best else None for to in range(4))
        self.back.append(tuple((best[to][3], best[to][2]) if to in best else None for to in range(4)))
        self[key] = moved, low, len(self.back) - 1
        return self[key]


_START = ((0, 0), None, None, None)
_EDITS = [(edits, to) for edits in ("D", "K", "R", "IK", "IR", "IIK", "IIR") for to in range(4)]
_NUMBERS = {edit: i for i, edit in enumerate(_EDITS)}


class Repair:
    """The cheapest edits of one conversation; equal costs are settled by the edits' letters in order."""

    def __init__(self, moves: _Moves):
        self.moves, self.front, self.cost = moves, _START, 0
        self.trail, self.packed = array("H"), []

    def add(self, kinds: Iterable[tuple[str, str | None]]) -> None:
        """Take the next rows, each as the first letter of its role and its fault."""
        for kind in kinds:
            self.front, low, move = self.moves[self.front, kind]
            self.cost += low
            self.trail.append(move)
            if len(self.trail) == _BLOCK:
                self.packed.append(zlib.compress(self.trail, 1))
                self.trail = array("H")

    def finish(self) -> tuple[Iterator[tuple[str, int]], int]:
        """The edits of every row with the place after it, in order, and how many turns to insert at the end."""
        ends = ((_EMPTY, 0), (_ASSISTANT, 0), (_USER, 1), (_SYSTEM, 2))
        cost, _, inserted, place = min((self.front[p][0] + n * INSERT, self.front[p][1], n, p) for p, n in ends if self.front[p])
        self.cost += cost
        blocks, trail = [], self.trail
        while True:
            edits = bytearray(len(trail))
            for i in range(len(trail) - 1, -1, -1):
                before, letters = self.moves.back[trail[i]][place]
                edits[i] = _NUMBERS[letters, place]
                place = before
            blocks.append(zlib.compress(edits, 1) if self.packed else edits)
            if not self.packed:
                break
            trail = array("H", zlib.decompress(self.packed.pop()))
        # Only the last block taken, the conversation's first one, is not compressed.
        def forward() -> Iterator[tuple[str, int]]:
            first = blocks.pop()
            yield from map(_EDITS.__getitem__, first)
            while blocks:
                yield from map(_EDITS.__getitem__, zlib.decompress(blocks.pop()))
        return forward(), inserted


def _inserted(number: int, following: int) -> list[str]:
    """Roles of the turns put before one with the role ``following``."""
    other = _USER if following == _ASSISTANT else _ASSISTANT
    return [_ROLES[other if n % 2 else following] for n in range(number, 0, -1)]


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edit conversations whose rows come in order, each conversation first without texts and then with them."""
    moves = _Moves()
    for conversation, turns in groupby(rows, itemgetter(0)):
        plan = Repair(moves)
        for _, edited, turn, role, text, fault in turns:
            if edited:
                break
            plan.add([(role, _FAULTS[fault])])
        edits, missing = plan.finish()
        position = count()
        for _, _, turn, role, text, fault in chain([(conversation, edited, turn, role, text, fault)], turns):
            letters, place = next(edits)
            for new in _inserted(len(letters) - 1, place):
                yield conversation, next(position), None, new, "", "I", None, None
            edit = letters[-1]
            yield conversation, next(position), turn, _ROLES[place] if edit == "R" else role, text, edit, _FAULTS[fault], role
        for new in _inserted(missing, _USER):
            yield conversation, next(position), None, new, "", "I", None, None


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 4096):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _struct(conversations: DataFrame, columns: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", conversations.schema["conv_id"].dataType), *T.StructType.fromDDL(columns).fields])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Turns of all conversations with the edits that put them in order.

    Takes conv_id, turn (a whole number), role and text; other columns are ignored. The result has
    one row per given or inserted turn: conv_id, ``position`` in the
    conversation, turn, role, text, ``edit`` (K kept, R role changed, D deleted, I
    inserted), ``fault`` and ``given_role``. Without the rows marked D it is the
    repaired conversation.

    A fault is the first that holds of: blank (nothing but white space),
    duplicate (role and text occur earlier in the conversation), truncated (does not
    end in ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted (4), truncated ones may
    stay (3); a changed role costs 3 and so does an inserted turn. Of equally
    cheap repairs, that with the first edits in the alphabet is taken.

    Turns are ordered by number, NULL first, then by role and text. A NULL text
    is blank, a NULL role is no known one; rows without conv_id are one
    conversation. An empty table gives an empty result. The rows of a
    conversation come in order and in one partition.
    """
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    sort = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
            .withColumn("again", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(sort[0])) > 1)
            .withColumn("fault", F.when(F.coalesce(text, F.lit("")) == "", 1).when(F.col("again"), 2)
                        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0))
            .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort, "again"))))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    light = F.struct(F.lit(False).alias("edited"), F.lit(None).cast("long").alias("turn"), initial.alias("role"),
                     F.lit(None).cast("string").alias("text"))
    twice = (rows.select("conv_id", "place", "fault", F.explode(F.array(light, F.struct(F.lit(True).alias("edited"), "turn", "role", "text"))).alias("row"))
             .select("conv_id", "row.*", "fault", "place").sortWithinPartitions("conv_id", "edited", "place").drop("place"))
    schema = _struct(conversations, "position long, turn long, role string, text string, edit string, fault string, given_role string")
    return twice.mapInArrow(lambda batches: _in_batches(_repaired(_rows(batches)), to_arrow_schema(schema)), schema)


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, itemgetter(0)):
        faults, audit, repaired = Counter(), bytearray(), hashlib.sha256()
        first = last = before = None
        distinct = illegal = cost = written = 0
        for _, _, turn, role, text, edit, fault, given in turns:
            audit += edit.encode()
            cost += _COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                repaired.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                written += 1
            if edit == "I":
                continue
            faults[fault] += 1
            initial = (given or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        gaps = last - first + 1 - distinct if distinct else 0
        yield (conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit.decode(), repaired.hexdigest())


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the rows that :func:`repair_conversations` returns, in their order.

    ``gaps`` counts missing turn numbers, blank, duplicate and truncated the faulty turns, ``illegal`` the neighbouring
    turns that do not alternate, ``cost`` and ``audit`` the price and the letters of all edits. ``repaired_sha256`` is the
    hash of the repaired turns as lines ``role:text``. An empty table gives an empty result.
    """
    schema = _struct(repaired, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    return repaired.mapInArrow(lambda batches: _in_batches(_summaries(_rows(batches)), to_arrow_schema(schema)), schema)
