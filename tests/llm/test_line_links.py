"""Groups of alike lines against the Jaccard similarity of all pairs, on made-up lines."""

from __future__ import annotations

import importlib
import os
import random
import sys
from itertools import combinations

from martforge.llm import common, line_dedup

sys.path.insert(0, os.path.dirname(__file__))
plain = importlib.import_module("brute_force")


def made_up_lines() -> list[str]:
    """Edited copies, and templates that share two thirds of their words without being alike."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghiklmnoprstuvz") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    lines = []
    for _ in range(60):
        line = [rng.choice(words) for _ in range(rng.randrange(8, 40))]
        lines.append(" ".join(line))
        for _ in range(rng.randrange(4)):
            edited = list(line)
            edited[rng.randrange(len(line))] = rng.choice(words)
            lines.append(" ".join(edited))
    template = [rng.choice(words) for _ in range(16)]
    return [*lines, *(" ".join([*template, *(rng.choice(words) for _ in range(8))]) for _ in range(120))]


def test_groups_join_nearly_all_alike_lines_and_no_others(spark):
    lines = sorted(set(made_up_lines()))
    shingles = [{line[at:at + line_dedup.SHINGLE] for at in range(max(1, len(line) - line_dedup.SHINGLE + 1))} for line in lines]

    def alike(a: int, b: int) -> bool:
        shared = len(shingles[a] & shingles[b])
        return shared >= 0.8 * (len(shingles[a]) + len(shingles[b]) - shared)

    numbers = list(range(len(lines)))
    linked = [(a, b) for a, b in combinations(numbers, 2) if alike(a, b)]
    component = plain.components(numbers, alike)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    group = {row.doc_id: row.group_id for row in line_dedup.line_groups(docs).collect()}
    assert len(linked) > 60 and sum(group[a] == group[b] for a, b in linked) >= 0.98 * len(linked)
    whole: dict = {}
    for number in numbers:
        assert whole.setdefault(group[number], component[number]) == component[number]


def test_only_lines_that_may_be_alike_are_written(spark, monkeypatch):
    """Made-up lines: 200 unlike ones, an edited copy of the first, and the last one three times."""
    written = {}

    def counted(df, label):
        found = common.stored(df, label)
        written[label] = found.count()
        return found

    monkeypatch.setattr(line_dedup, "stored", counted)
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=150)).strip() for _ in range(200)]
    lines += [f"{lines[0]} x", lines[-1], lines[-1]]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    keep = {row.doc_id: row.keep_id for row in line_dedup.line_groups(docs).collect()}
    assert keep == {**{number: number for number in range(200)}, 200: 0, 201: 199, 202: 199}
    assert written["lines"] == 203 and written["texts"] == 2


def test_unlike_lines_are_not_compared_again_and_again(spark, monkeypatch):
    """Made-up lines that share two thirds of their words, so that they meet in bands, without being alike."""
    compared = []
    verify = line_dedup._alike

    def counted(pairs, texts, similarity):
        compared.append(pairs.select("key", "other").distinct().count())
        return verify(pairs, texts, similarity)

    monkeypatch.setattr(line_dedup, "_alike", counted)
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvz", k=6)) for _ in range(400)]
    template = rng.choices(words, k=32)
    lines = [" ".join([*template, *rng.choices(words, k=16)]) for _ in range(240)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    assert len({row.group_id for row in line_dedup.line_groups(docs).collect()}) == len(lines)
    # the first round compares texts with a few lines of each band, later ones only where sketches are close
    assert compared[0] > 0 and sum(compared[2:]) < 10


def test_sketches_rule_out_no_alike_lines(spark):
    lines = sorted(set(made_up_lines()))
    table = spark.createDataFrame(list(enumerate(lines)), "key long, line string")
    sketches = line_dedup._sketches(table)
    others = sketches.toDF("other", "other_size", "other_odd")
    possible = {(r.key, r.other) for r in sketches.join(others, sketches["key"] < others["other"]).where(
        line_dedup._may_be_alike(0.8)).select("key", "other").collect()}
    shingles = [{line[at:at + line_dedup.SHINGLE] for at in range(max(1, len(line) - line_dedup.SHINGLE + 1))} for line in lines]
    alike = {(a, b) for a, b in combinations(range(len(lines)), 2)
             if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])}
    assert len(alike) > 60 and alike <= possible
    assert len(possible) < 3 * len(alike)
