"""Collocations against a plain count of every phrase, on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from martforge.llm import collocations as C


def plain_collocations(docs: list[tuple], min_count: int, top: int = 2000) -> set[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for _, text, lang in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, all_counts in counts.items():
        phrases = {p: a for p, a in all_counts.items() if len(p) > 1 and a >= min_count}
        rows = []
        for phrase, a in phrases.items():
            if any(len(q) > len(phrase) and 100 * b >= 80 * a and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))
                   for q, b in phrases.items()):
                continue
            score, k = min((2_000_000 * a // (all_counts[phrase[:k]] + all_counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), all_counts[phrase[:k]], all_counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


def made_up_documents() -> list[tuple]:
    rng = random.Random(5)
    words = ["new", "York", "city", "of", "the", "and", "café", "x y", "Ärger", "a\x00b", "1", " "]
    docs = [(i, " ".join(rng.choice(["new york city", "state of the art", rng.choice(words)]) + rng.choice(["", "", ". ", ",", "\n", "\t"])
                         for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for i in range(60)]
    return [*docs, (100, None, "en"), (101, "", None), (102, "word " * 3000, "fr"), (102, "word " * 3000, "fr"), (None, "...", "")]


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    docs = made_up_documents()
    monkeypatch.setattr(C, "BYTES_PER_PART", 4_000)
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumnsRenamed({"doc_id": "gram"}).repartition(3)
    for top in (5, 2000):
        found = {tuple(row) for row in C.collocations(df, min_count=5, top=top).collect()}
        assert found == plain_collocations(docs, 5, top)
    assert len(found) > 30


def test_an_empty_table_has_no_collocations(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert C.collocations(empty).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert C.collocations(empty).isEmpty()


def test_filters_keep_every_key_and_count():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 2**63, (3, 5000), dtype=np.uint64)[:, rng.integers(0, 5000, 20_000)]
    assert (C.restored(C.permuted(ids)) == ids).all()
    keys, counts = C.summed(C.permuted(ids), np.ones(20_000, np.int64))
    for part_bits in (0, 3):
        back = [C.unpacked({name: value[0] for name, value in row.items()}, part_bits) for row in C._filters(keys, counts, part_bits)]
        assert (np.concatenate([k for k, _ in back], axis=1) == keys).all()
        assert (np.concatenate([c for _, c in back]) == counts).all()


def test_keys_with_equal_starts_stay_apart():
    keys = np.array([[7, 7, 7, 7], [1, 2, 1, 2]], np.uint64)
    found, counts = C.summed(keys, np.ones(4, np.int64))
    assert found.tolist() == [[7, 7], [1, 2]] and counts.tolist() == [2, 2]
