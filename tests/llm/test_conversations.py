"""Conversation repair against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from martforge.llm import conversations as C


def cheapest(turns: list[tuple]) -> tuple[int, str, list]:
    """Cost, edits and result of the best repair, by a search that orders whole edit lists."""
    seen_texts, faults = set(), []
    for role, text in turns:
        blank = not text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if blank else "d" if (role, text) in seen_texts else
                      "" if text.rstrip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "t")
        seen_texts.add((role, text))
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, result = heapq.heappop(heap)
        if (at, roles[-1:], roles == "s") in seen:
            continue
        seen.add((at, roles[-1:], roles == "s"))
        if at == len(turns) and roles[-1:] in ("", "a"):
            return cost, audit, [*result], faults
        due = "a" if roles[-1:] == "u" else "u"
        name = {"a": "assistant", "u": "user"}[due]
        heapq.heappush(heap, (cost + 2, audit + "I", at, roles + due, (*result, (name, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, result))
            if fault not in ("b", "d"):
                late = fault == "t"
                if role[0] == due or (role[0] == "s" and not roles):
                    heapq.heappush(heap, (cost + late, audit + "K", at + 1, roles + role[0], (*result, (role, text))))
                heapq.heappush(heap, (cost + 2 + late, audit + "R", at + 1, roles + due, (*result, (name, text))))


def expected(rows: list[tuple]) -> dict:
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conv))
        turns = [row[2:] for row in own]
        cost, audit, result, faults = cheapest(turns)
        numbers = {row[1] for row in own if row[0]}
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        found[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"),
                       faults.count("t"), illegal, cost, audit,
                       hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest())
    return found


def made_up_turns() -> list[tuple]:
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!", "Why", "ok. ", "", " \n", None, "é?\n", " "]
    rows = [(conv, rng.choice([turn, turn, turn * 2, None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {turn}.")
            for conv in range(120) for turn in range(rng.randrange(1, 12))]
    return [*rows, *rows[:9], (None, 1, "user", "Hi."), (None, 2, "user", "Ho."),
            *((500, turn, "user" if turn % 3 else "assistant", f"Long {turn}.") for turn in range(150))]


@pytest.mark.parametrize("chunk_bits", [16, 2])
def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(C, "CHUNK_BITS", chunk_bits)
    monkeypatch.setattr(C, "BYTES_PER_PART", 2_000)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, place string")
    assert {row[0]: tuple(row)[1:] for row in C.repair_report(turns).collect()} == expected(rows)


def test_an_empty_table_has_no_edits(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.conversation_edits(empty).isEmpty() and C.repair_report(empty).isEmpty()
