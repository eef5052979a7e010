"""Repair of conversations whose turns are lost, empty, repeated, cut off or out of turn.

A well-formed conversation has an optional system turn and then pairs of user and
assistant turns.  The cheapest edits that give one come from dynamic programming
over the turns with four states: what the last kept turn was.  Costs to the end are
computed backwards, and edits are chosen forwards, so all costs of a long
conversation would be needed at once.  Instead, turns are cut into blocks.  Every
block is first reduced to a matrix: the least cost from each state before it to
each state after it.  A backward pass over these matrices leaves one cost vector at
each block's end.  The forward pass then computes the costs inside one block at a
time, and picks the first edit in alphabetical order that stays on a cheapest way.

Blocks hold one byte for each turn and are found in parallel.  The forward pass
reads a conversation's turns in order and keeps one block in memory, however long
the conversation is; the digest of the repaired text can't be computed otherwise.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.tables import stored

KEEP, RETYPE, DELETE, INSERT = "KRDI"
_RETYPE_COST, _DELETE_COST, _INSERT_COST, _TRUNCATED_COST = 3, 4, 3, 3
BLOCK_TURNS = 1024

# States: nothing kept yet, or the role of the last turn kept.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEVER = 1 << 40
# The role that comes next, as a state; a system turn is never made up.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}

# A turn's code: its role (0 other, 1 system, 2 user, 3 assistant) plus 4 times its fault.
SOUND, TRUNCATED, BLANK, REPEATED = range(4)

_WORD = r"[^\x20\x09-\x0D]"

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """Costs to the end where turns may be inserted first."""
    user = min(costs[_USER], _INSERT_COST + costs[_ASSISTANT])
    assistant = min(costs[_ASSISTANT], _INSERT_COST + costs[_USER])
    return min(costs[_START], _INSERT_COST + user), min(costs[_SYSTEM], _INSERT_COST + user), user, assistant


END_COSTS = _with_inserts([0, _NEVER, _NEVER, 0])


def _ways(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that deal with one turn: letter, cost and the state after it."""
    role, fault = code & 3, code >> 2
    yield DELETE, _DELETE_COST, state
    if fault in (SOUND, TRUNCATED):
        extra = _TRUNCATED_COST if fault == TRUNCATED else 0
        if role and (role == _NEXT[state] or (role == _SYSTEM and state == _START)):
            yield KEEP, extra, role
        yield RETYPE, _RETYPE_COST + extra, _NEXT[state]


@lru_cache(maxsize=1 << 16)
def _costs_before(code: int, after: Costs) -> Costs:
    """Least costs to the end from each state before a turn, given those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _ways(code, state)) for state in range(4)])


def costs_before(code: int, after: Costs) -> Costs:
    # Costs are taken relative to the least one, so few different vectors occur.
    least = min(after)
    return tuple(x + least for x in _costs_before(code, tuple(x - least for x in after)))


def block_matrix(codes: bytes) -> list[int]:
    """Least cost from each state before the turns (rows) to each state after them (columns)."""
    columns = []
    for end in range(4):
        costs = tuple(0 if state == end else _NEVER for state in range(4))
        for code in reversed(codes):
            costs = costs_before(code, costs)
        columns.append(costs)
    return [columns[end][state] for state in range(4) for end in range(4)]


def block_edits(codes: bytes, after: Costs, state: int) -> tuple[list[str], int]:
    """Edits of each turn, inserts before it included, and the state after the block."""
    costs = [after]
    for code in reversed(codes):
        costs.append(costs_before(code, costs[-1]))
    edits = []
    for code in codes:
        now, letters = costs.pop(), ""
        while True:
            left = now[state]
            choices = [(letter, to) for letter, cost, to in _ways(code, state) if cost + costs[-1][to] == left]
            if _INSERT_COST + now[_NEXT[state]] == left:
                choices.append((INSERT, _NEXT[state]))
            letter, state = min(choices)
            letters += letter
            if letter != INSERT:
                break
        edits.append(letters)
    return edits, state


def closing_edits(state: int) -> str:
    """Inserts that complete a conversation after its last turn."""
    letters = ""
    while state not in (_START, _ASSISTANT):
        letters, state = letters + INSERT, _NEXT[state]
    return letters


_BLOCKS = "conv_id bigint, turn bigint, tie binary, number bigint, codes binary, matrix array<bigint>"
_CHECKPOINTS = "conv_id bigint, turn bigint, tie binary, number bigint, codes binary, after array<bigint>"
_REPAIRED = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)
_ORDER = ["conv_id", "turn", "tie", "number"]
_LAST = (1 << 63) - 1


def _cleaned(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit(" ")) for x in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    # Equal only for turns of one conversation with the same role and text.
    content = F.to_json(F.struct("conv_id", "role", "text"))
    return rows.withColumn("tie", F.unhex(F.sha2(content, 256)))


def turn_codes(rows: DataFrame) -> DataFrame:
    """``(conv_id, turn, tie, code, n, repeated)``: equal turns counted, with their role and fault.

    All ``n`` are repeats if ``repeated``, else all but one.
    """
    spoken = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = F.when(spoken == "", BLANK).when(F.right(spoken, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(0)
    counted = rows.select("conv_id", "turn", "tie", (role + 4 * fault).alias("code")).groupBy("conv_id", "turn", "tie", "code").agg(F.count("*").alias("n"))
    first = counted.groupBy("tie").agg(F.min(F.struct("turn")).alias("first"))
    return counted.join(first, "tie").select("conv_id", "turn", "tie", "code", "n", (F.struct("turn") > F.col("first")).alias("repeated"))


def turn_blocks(codes: DataFrame) -> DataFrame:
    """Cut each conversation's turns, in order, into blocks with their cost matrices."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, key, head, waiting = TaskContext.get().partitionId() << 32, None, None, bytearray()
        for batch in batches:
            made = []

            def finish(size: int) -> None:
                nonlocal number
                made.append((*head, number, bytes(waiting[:size]), block_matrix(waiting[:size])))
                del waiting[:size]
                number += 1

            for conv_id, turn, tie, code, n, repeated in zip(*(x.to_pylist() for x in batch.columns)):
                if waiting and key != conv_id:
                    finish(len(waiting))
                key = conv_id
                head = head if waiting else (conv_id, turn, tie)
                again = code if code >> 2 == BLANK else (code & 3) + 4 * REPEATED
                waiting += bytes([again if repeated else code]) + bytes([again]) * (n - 1)
                while len(waiting) >= BLOCK_TURNS:
                    finish(BLOCK_TURNS)
                    head = (conv_id, turn, tie)
            yield _batch(made, _BLOCKS)
        if waiting:
            yield _batch([(*head, number, bytes(waiting), block_matrix(waiting))], _BLOCKS)

    order = ["conv_id", "turn", "tie"]
    return codes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, _BLOCKS)


_ARROW = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(x, _ARROW[kind]) for x, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def checkpoints(blocks: DataFrame) -> DataFrame:
    """Replace each block's matrix by the costs from its end to the end of its conversation."""

    def backward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, costs = None, None
        for batch in batches:
            made = []
            for conv_id, turn, tie, number, codes, matrix in zip(*(x.to_pylist() for x in batch.columns)):
                if costs is None or key != conv_id:
                    key, costs = conv_id, np.array(END_COSTS)
                made.append((conv_id, turn, tie, number, codes, costs.tolist()))
                costs = (np.array(matrix).reshape(4, 4) + costs).min(1)
            yield _batch(made, _CHECKPOINTS)

    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("number")).mapInArrow(backward, _CHECKPOINTS)


class _Conversation:
    """One conversation while its turns pass by."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.blocks, self.edits = conv_id, deque(), deque()
        self.state, self.audit, self.cost, self.digest, self.lines = _START, [], 0, sha256(), 0
        self.faults, self.illegal, self.role = [0, 0, 0, 0], 0, None
        self.first_turn = self.last_turn = None
        self.n_turns = 0

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode(errors="replace"))
        self.lines += 1

    def _apply(self, letters: str, role: str, text: str, truncated: bool) -> None:
        for letter in letters:
            if letter == DELETE:
                self.cost += _DELETE_COST
                continue
            if letter == KEEP:
                self.state = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}[role[0]]
                self._write(role, text)
            else:
                self.state = _NEXT[self.state]
                self.cost += _INSERT_COST if letter == INSERT else _RETYPE_COST
                self._write(_ROLE[self.state], "" if letter == INSERT else text)
            if letter != INSERT and truncated:
                self.cost += _TRUNCATED_COST

    def take(self, turn: int | None, role: str, text: str) -> None:
        if not self.edits:
            codes, after = self.blocks.popleft()
            letters, _ = block_edits(codes, tuple(after), self.state)
            self.audit.append("".join(letters))
            self.edits.extend(zip(codes, letters))
        code, letters = self.edits.popleft()
        self.faults[code >> 2] += 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.n_turns = turn, self.n_turns + 1
        self._apply(letters, role, text, code >> 2 == TRUNCATED)

    def row(self) -> tuple:
        closing = closing_edits(self.state)
        self._apply(closing, "", "", False)
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        return (
            self.conv_id, gaps, self.faults[BLANK], self.faults[REPEATED], self.faults[TRUNCATED], self.illegal, self.cost,
            "".join(self.audit) + closing, self.digest.hexdigest(),
        )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the cheapest repair of each conversation in ``turns(conv_id, turn, role, text)``.

    Turns are taken by number, nulls first; a null role or text counts as one
    space.  A turn is blank without a visible character, a duplicate if the
    conversation had its role and text before, and truncated if it doesn't end with
    ``.``, ``!`` or ``?``.  Keeping a turn costs nothing, giving it another role 3,
    deleting it 4, inserting an empty one 3; keeping a truncated one costs 3 more.
    Blank turns and duplicates must go.  What stays must be an optional system turn
    and pairs of user and assistant turns, or nothing.

    Returns ``conv_id``; ``gaps`` in turn numbers; how many turns are ``blank``,
    ``duplicate`` and ``truncated``; ``illegal`` neighbours; the ``cost``; the edits'
    initials as ``audit`` (of equally cheap ones the first in alphabetical order);
    and the digest of the repaired ``role:text`` lines.  Turns without ``conv_id``
    are one conversation.
    """
    rows = _cleaned(turns)
    blocks = stored(turn_blocks(turn_codes(rows)), "conversations")
    none = F.lit(None)
    plans = checkpoints(blocks).select(*_ORDER, none.cast("string").alias("role"), none.cast("string").alias("text"), "codes", "after")
    texts = rows.select("conv_id", "turn", "tie", F.lit(_LAST).alias("number"), "role", "text", none.cast("binary").alias("codes"), none.cast("array<bigint>").alias("after"))

    def forward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, turn, _, _, role, text, codes, after in zip(*(x.to_pylist() for x in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Conversation(conv_id)
                if codes is not None:
                    now.blocks.append((codes, after))
                else:
                    now.take(turn, role, text)
            yield _batch(done, _REPAIRED)
        if now is not None:
            yield _batch([now.row()], _REPAIRED)

    return plans.union(texts).repartition("conv_id").sortWithinPartitions(*_ORDER).mapInArrow(forward, _REPAIRED)
