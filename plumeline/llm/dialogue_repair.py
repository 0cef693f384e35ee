"""Repairs the structure of dialogues with the cheapest edits.

A sound dialogue may begin with a system message and then alternates between user
and assistant, ending with the assistant: ``(s?(ua)+)?`` in role initials. Each
message is kept, given the role that fits, or deleted, and empty messages may be
inserted. Of equally cheap repairs the one whose edits come first in the alphabet wins.

A Viterbi search reads each dialogue once. For each role that may have come last it
keeps the best edits so far, as a path in a tree of shared beginnings. The tree counts
how many paths use each edit. Once all paths share a beginning, its edits are certain:
they are carried out and forgotten. So memory holds what is still undecided, not the
dialogue. Two paths of equal cost are compared from where they part.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline.llm.tables import SLICE_ROWS
from plumeline.sources.tables import materialize

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Role initials that may follow each initial; nothing comes before the first.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
GIVEN_ROLES = {"u": "user", "a": "assistant"}
NEIGHBOURS = {"su", "ua", "au"}
WHITE_SPACE, ENDINGS = " \t\n\v\f\r", ".!?"
#: Undecided edits after which certain ones are looked for.
_PATIENCE = 32


class _Edit:
    """An edit in the tree, and how many edits and best paths build on it."""

    __slots__ = ("before", "kind", "depth", "uses")

    def __init__(self, before: _Edit | None, kind: str):
        self.before, self.kind, self.uses = before, kind, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.uses += 1


def _release(edit: _Edit) -> None:
    """Take back one use, and those of edits that nothing builds on any more."""
    edit.uses -= 1
    while not edit.uses and edit.before:
        edit = edit.before
        edit.uses -= 1


def _comes_first(one: _Edit, other: _Edit) -> bool:
    """Whether the first path's edits come before the other's, read from where the two part."""
    ones, others = [], []
    while one is not other:
        if one.depth >= other.depth:
            ones.append(one.kind)
            one = one.before
        else:
            others.append(other.kind)
            other = other.before
    return ones[::-1] < others[::-1]


class EditSearch:
    """The cheapest edits of one dialogue, handed out as soon as they are certain."""

    def __init__(self):
        self._certain = _Edit(None, "")
        self._best: dict[str, tuple[int, _Edit]] = {}
        self._patience = _PATIENCE
        self._offer(self._best, "", 0, self._certain, None)
        self._insert(self._best)

    def _offer(self, best: dict, role: str, cost: int, before: _Edit, kind: str | None) -> None:
        """Take a path as the best one that ends with ``role``, if it is."""
        known = best.get(role)
        if known and known[0] < cost:
            return
        edit = _Edit(before, kind) if kind else before
        edit.uses += 1
        if known and known[0] == cost and not _comes_first(edit, known[1]):
            _release(edit)
            return
        if known:
            _release(known[1])
        best[role] = cost, edit

    def _insert(self, best: dict) -> None:
        for role, given in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if role in best:
                cost, edit = best[role]
                self._offer(best, given, cost + INSERT_COST, edit, INSERT)

    def add(self, initial: str, must_go: bool, truncated: bool) -> str:
        """Take in a message; returns the initials of edits that have become certain."""
        best: dict[str, tuple[int, _Edit]] = {}
        for role, (cost, edit) in self._best.items():
            self._offer(best, role, cost + DELETE_COST, edit, DELETE)
            if not must_go:
                kept = cost + TRUNCATED_COST * truncated
                for given in FOLLOWS[role]:
                    if given == initial:
                        self._offer(best, given, kept, edit, KEEP)
                    elif given in GIVEN_ROLES:
                        self._offer(best, given, kept + REROLE_COST, edit, REROLE)
        self._insert(best)
        # After an assistant everything can follow that follows these, but for a system message.
        for role, more in (("", DELETE_COST), ("s", 0)):
            if role in best and best[role][0] > best["a"][0] + more:
                _release(best.pop(role)[1])
        for _, edit in self._best.values():
            _release(edit)
        self._best = best
        if best["a"][1].depth - self._certain.depth < self._patience:
            return ""
        found = self._settle(best["a"][1])
        self._patience = _PATIENCE + 2 * (best["a"][1].depth - self._certain.depth)
        return found

    def _settle(self, last: _Edit) -> str:
        """The edits on the way to ``last`` that all paths share."""
        path = []
        while last is not self._certain:
            path.append(last)
            last = last.before
        found = []
        while path and self._certain.uses == 1:
            self._certain = path.pop()
            self._certain.before = None
            found.append(self._certain.kind)
        return "".join(found)

    def finish(self) -> tuple[int, str]:
        """The total cost, and the edits that were not certain before the end."""
        ends = [self._best[role] for role in ("", "a") if role in self._best]
        cost, edit = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and _comes_first(other, edit):
                cost, edit = other_cost, other
        rest = []
        while edit is not self._certain:
            rest.append(edit.kind)
            edit = edit.before
        return cost, "".join(reversed(rest))


class Dialogue:
    """Reads one dialogue's messages in order, notes their faults and hands out repaired messages."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.turns = 0
        self.first_turn = self.last_turn = None
        self.audit: list[str] = []
        self.repaired, self.digest = 0, sha256()
        self._search, self._waiting = EditSearch(), deque()
        self._previous, self._last = None, ""

    @property
    def gaps(self) -> int:
        """Numbers between the first and the last turn that no message has."""
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0

    def read(self, turn: int | None, role: str, text: str, seen: bool) -> Iterator[tuple]:
        """Take the next message; ``seen`` says that an earlier turn has the same."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        end = text.rstrip(WHITE_SPACE)[-1:]
        blank, duplicate = not end, seen or self._previous == (role, text)
        truncated = not blank and not duplicate and end not in ENDINGS
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += truncated
        if self._previous:
            self.illegal += self._previous[0][:1] + role[:1] not in NEIGHBOURS
        self._previous = role, text
        self._waiting.append((turn, role, None if blank or duplicate else text))
        yield from self._carry_out(self._search.add(role[:1], blank or duplicate, truncated))

    def close(self) -> Iterator[tuple]:
        self.cost, rest = self._search.finish()
        yield from self._carry_out(rest)

    def _carry_out(self, edits: str) -> Iterator[tuple]:
        """Dialogue, place, turn, role, text and edit of each message that the edits leave."""
        if edits:
            self.audit.append(edits)
        for edit in edits:
            turn, role, text = (None, "", "") if edit == INSERT else self._waiting.popleft()
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = GIVEN_ROLES["a" if self._last == "u" else "u"]
            self._last = role[:1]
            self.digest.update(f"{'\n' if self.repaired else ''}{role}:{text}".encode())
            self.repaired += 1
            yield self.conv_id, self.repaired, turn, role, text, edit


def _in_order(messages: DataFrame) -> DataFrame:
    """Each dialogue's messages one after another in one task, told whether an earlier turn has the same."""
    lowest = -(1 << 63)
    said = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("at", F.coalesce("turn", F.lit(lowest)))
    # Few messages recur in later turns, so this table is small beside the texts.
    again = materialize(
        said.groupBy(F.col("conv_id").alias("conv"), F.col("role").alias("by"), F.md5("text").alias("digest"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last"), "recurring-messages")
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("role") == F.col("by")) & (F.md5("text") == F.col("digest"))
    return (said.join(again, same, "left")
            .select("conv_id", "turn", "role", "text", F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("seen"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))


def _dialogues(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Dialogue, Iterator[tuple], bool]]:
    """After each message and at each end: the dialogue, its messages repaired since, whether it is over."""
    dialogue = None
    for batch in batches:
        for conv_id, *message in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if dialogue and conv_id != dialogue.conv_id:
                yield dialogue, dialogue.close(), True
                dialogue = None
            dialogue = dialogue or Dialogue(conv_id)
            yield dialogue, dialogue.read(*message), False
    if dialogue:
        yield dialogue, dialogue.close(), True


def _made_of(messages: DataFrame, columns: str, rows: Callable[[Dialogue, Iterator[tuple], bool], Iterator[tuple]]) -> DataFrame:
    """A table of the rows that ``rows`` makes of :func:`_dialogues`."""
    schema = StructType.fromDDL(f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, {columns}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (row for step in _dialogues(batches) for row in rows(*step))
        while some := list(islice(made, SLICE_ROWS)):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return _in_order(messages).mapInArrow(run, schema)


def repair_dialogues(messages: DataFrame) -> DataFrame:
    """The messages of all dialogues after their repair: ``conv_id``, ``place``, ``turn``, ``role``, ``text``, ``edit``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Messages without a turn come first, those of one turn by role and text.
    A null role or text counts as one space. Blank messages and those said before,
    repeated rows too, are deleted. ``place`` numbers a dialogue's messages from 1;
    inserted ones have no turn. A dialogue that is deleted whole, like an empty table,
    gives no rows.
    """
    return _made_of(messages, "place long, turn long, role string, text string, edit string",
                    lambda dialogue, repaired, over: repaired)


def repair_reports(messages: DataFrame) -> DataFrame:
    """A row for each dialogue: its faults, and what :func:`repair_dialogues` does about them.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow
    each other. A message counts as ``blank``, else as ``duplicate``, else as ``truncated``
    if it does not end a sentence. ``cost`` and ``audit`` are the edits' total cost and
    initials; ``repaired_sha256`` is a digest of the repaired ``role:text`` lines.
    """
    def report(dialogue: Dialogue, repaired: Iterator[tuple], over: bool) -> Iterator[tuple]:
        for _ in repaired:
            pass
        if over:
            yield (dialogue.conv_id, dialogue.gaps, dialogue.blank, dialogue.duplicate, dialogue.truncated,
                   dialogue.illegal, dialogue.cost, "".join(dialogue.audit), dialogue.digest.hexdigest())

    return _made_of(
        messages, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string", report)
