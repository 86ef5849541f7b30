"""Conversation repair against a search over all edits, on made-up turns with every kind of fault."""

import hashlib
import heapq
import random

import pytest

from quarry.llm.conversations import repair_conversations

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
FIELDS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Cost, least audit string and lines, by trying edits in order of cost and alphabet."""
    seen, gone, cut = set(), [], []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        gone.append(not body or (role, text) in seen)
        cut.append(3 * (not gone[-1] and body[-1] not in ".!?"))
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in (0, 3):
            return cost, audit, "\n".join(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        given = {"u": "user", "a": "assistant"}
        for initial in NEXT[state].keys() & given:
            heapq.heappush(heap, (cost + 3, audit + "I", at, NEXT[state][initial], (*lines, given[initial] + ":")))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, lines))
        if gone[at]:
            continue
        if role[:1] in NEXT[state]:
            heapq.heappush(heap, (cost + cut[at], audit + "K", at + 1, NEXT[state][role[:1]], (*lines, f"{role}:{text}")))
        for initial in NEXT[state].keys() & given:
            heapq.heappush(heap, (cost + 3 + cut[at], audit + "R", at + 1, NEXT[state][initial], (*lines, f"{given[initial]}:{text}")))


@pytest.mark.parametrize("piece", [512, 3])
def test_repairs_are_the_cheapest(spark, piece):
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 4, 9, 30])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            rows.append((conv, rng.choice([turn, turn, None]), role, rng.choice(["Yes.", "No!", "And", " ", None, f"Line {turn}?", f"Line {turn}"])))
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hi."), (1, 0, "user", "Again."), (1, 0, "user", "Again.")]
    turns = spark.createDataFrame(rows, FIELDS).repartition(3)
    got = {r.conv_id: r for r in repair_conversations(turns, piece_rows=piece).collect()}
    wanted = {}
    for conv, turn, role, text in rows:
        wanted.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert len(got) == len(wanted)
    for conv, turns in wanted.items():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        cost, audit, text = cheapest(turns)
        row = got[conv]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns


def test_faults_are_counted_once(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why"), (1, 1, "user", "Why"), (1, 4, "assistant", " \t"), (1, 5, "assistant", " \t"), (1, 5, "assistant", "So.")
    ]
    got = repair_conversations(spark.createDataFrame(rows, FIELDS)).first()
    assert (got.gaps, got.blank, got.duplicate, got.truncated, got.illegal) == (2, 2, 1, 1, 3)
    assert (got.audit, got.cost) == ("KKDDDK", 15)


def test_missing_and_empty_conversations(spark):
    rows = spark.createDataFrame([(1, None, None, None)], FIELDS)
    got = {r.conv_id: r for r in repair_conversations(rows, spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")).collect()}
    empty = hashlib.sha256().hexdigest()
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert tuple(got[1])[1:] == (0, 1, 0, 0, 0, 4, "D", empty)
    assert repair_conversations(rows.limit(0)).count() == 0
