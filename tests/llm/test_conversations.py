"""Conversation repair against a search over all edits; the chat turns are made up for the test."""

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from wayline.llm import conversations
from wayline.llm.conversations import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, number int, tie string"
NOTHING = " \t\n\x0b\f\r"


def _rows() -> list:
    rng = random.Random(11)
    rows = []
    for conv in range(300):
        conv_id = conv or None
        for turn in range(rng.choice([1, 2, 4, 7, 40 if conv % 50 == 0 else 9])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice([f"Line {turn}.", f"Line {turn}.", "Yes!", "no end", "", None, " \n\t", "é　", "　?", "Why? \n"])
            rows.append((conv_id, None if rng.random() < 0.03 else turn * rng.choice([1, 1, 1, 2]), role, text, turn, "x"))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


def _plain(rows: list) -> tuple:
    """Faults and the cheapest repair of turns that are in order already."""
    seen, faults, turns = set(), [], [x[1] for x in rows if x[1] is not None]
    rows = [(r if r is not None else " ", t if t is not None else " ") for _, _, r, t in rows]
    for role, text in rows:
        spoken = text.rstrip(NOTHING)
        faults.append("b" if not spoken else "d" if (role, text) in seen else "t" if spoken[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple | None:
        """Least ``(cost, edits, lines)`` from turn ``i`` on, after a turn of role ``last``."""
        following = "user" if last in "sa" else "assistant"
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, letter, line, rest):
            if rest is not None:
                ways.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserted < 3:
            add(3, "I", (f"{following}:",), best(i, following[0], inserted + 1))
        if i < len(rows):
            (role, text), fault = rows[i], faults[i]
            add(4, "D", (), best(i + 1, last, 0))
            if fault not in ("b", "d"):
                more = 3 if fault == "t" else 0
                if role[:1] == following[0] or role[:1] == "s" and not last:
                    add(more, "K", (f"{role}:{text}",), best(i + 1, role[0], 0))
                add(3 + more, "R", (f"{following}:{text}",), best(i + 1, following[0], 0))
        return min(ways, default=None)

    cost, audit, lines = best(0, "", 0)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *(faults.count(x) for x in "bdt"), sum(x not in ("su", "ua", "au") for x in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("block", [3, 1024])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    frame = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    by_conversation = {}
    # Turns with equal numbers come in the order of their digests.
    for row in conversations._cleaned(frame).orderBy("conv_id", "turn", "tie").collect():
        by_conversation.setdefault(row.conv_id, []).append((row.conv_id, row.turn, row.role, row.text))
    found = repair_conversations(frame).collect()
    assert len(found) == len(by_conversation)
    for row in found:
        assert tuple(row)[1:] == _plain(by_conversation[row.conv_id]), row.conv_id


def test_a_long_conversation_of_copies_and_an_empty_table(spark):
    turns = [(1, 0, "user", "Again.")] * 3000 + [(1, 1, "assistant", "Once.")]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    (row,) = repair_conversations(frame).collect()
    assert row.audit.count("D") == 2999 and row.duplicate == 2999 and row.cost == 4 * 2999
    assert row.repaired_sha256 == sha256(b"user:Again.\nassistant:Once.").hexdigest()
    assert repair_conversations(frame.limit(0)).count() == 0
