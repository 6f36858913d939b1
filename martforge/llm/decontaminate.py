"""Removal of benchmark passages, found by a suffix automaton over the benchmark's words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from martforge.llm.common import LETTERS_AND_DIGITS, columns, map_arrow

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A to Z lower-cased."""
    return (text or "").encode().translate(LETTERS_AND_DIGITS).split()


class SuffixAutomaton:
    """All word sequences that occur in a set of items, each as one path from the root.

    ``step`` follows a text word by word and keeps the length of the longest sequence
    that ends there and occurs in an item.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set] = {}
        self.whole: dict[int, set] = {}

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state of its own for the shorter sequences of ``target``, seen now in a new place."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, self.words.setdefault(word, len(self.words)))

    def mark(self, words: list[bytes], item: object) -> None:
        """Note which windows belong to an item; after all items are added."""
        state = 0
        for at, word in enumerate(words, 1):
            state = self.next[state][self.words[word]]
            if at >= self.window:
                state = self.window_state(state)
                self.items.setdefault(state, set()).add(item)
        if 0 < len(words) < self.window:
            self.whole.setdefault(state, set()).add(item)

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def close(self) -> None:
        """Let every state know the nearest whole short item that ends with it."""
        self.short = [-1] * len(self.next)
        if self.whole:
            for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
                self.short[state] = state if state in self.whole else self.short[self.link[state]]

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged spans ``[start, end)`` of words inside item windows, and the items that own them."""
        spans: list[list[int]] = []
        owners: set = set()
        state = length = 0
        following, link, lengths, window, short = self.next, self.link, self.length, self.window, self.short
        for at, word in enumerate(map(self.words.get, words), 1):
            if word is None:
                state = length = 0
                continue
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                length = lengths[state]
                target = following[state].get(word)
            if target is None:
                continue
            state = target
            length += 1
            covered = 0
            if length >= window:
                state = self.window_state(state)
                length = covered = window
                owners |= self.items[state]
            ends = short[state]
            while ends > 0:
                if lengths[ends] <= length:
                    covered = max(covered, lengths[ends])
                    owners |= self.whole[ends]
                ends = short[link[ends]]
            if covered:
                start = at - covered
                while spans and spans[-1][0] >= start:
                    spans.pop()
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = at
                else:
                    spans.append([start, at])
        return spans, owners


def automata(items: Iterable[tuple[object, str | None]], window: int, max_words: int) -> Iterator[SuffixAutomaton]:
    """One automaton for each block of items of about ``max_words`` words."""
    def built(block: list[tuple[object, list[bytes]]]) -> SuffixAutomaton:
        automaton = SuffixAutomaton(window)
        for _, words in block:
            automaton.add(words)
        for item, words in block:
            automaton.mark(words, item)
        automaton.close()
        return automaton

    block, size = [], 0
    for item, text in items:
        block.append((item, words_of(text)))
        size += len(block[-1][1])
        if size >= max_words:
            yield built(block)
            block, size = [], 0
    if block:
        yield built(block)


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  block_words: int = 1_000_000) -> DataFrame:
    """Every document with the benchmark passages in it.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter item.
    Returns the id, ``text``, ``n_words``, ``spans`` (merged pairs of first word and word
    after the last, inside any passage) and ``items`` (ids of the items that own them).
    Items without words match nothing; an item without an id marks words but is not
    listed. A null text has no words.

    Items are read in blocks, so neither the driver nor a task holds more than
    ``block_words`` words of the benchmark in one automaton; each further block is one
    more pass over the documents, without a shuffle.
    """
    schema = columns(id=docs.schema[id_col].dataType, text="string", n_words="bigint", spans="array<array<int>>",
                     items=ArrayType(items.schema[item_id_col].dataType))
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<array<int>>").alias("spans"), F.array().cast(schema["items"].dataType).alias("items"))
    pairs = ((row[0], row[1]) for row in items.select(item_id_col, item_text_col).toLocalIterator())
    blocks = automata(pairs, window, block_words)
    first = next(blocks, None) or next(automata([(None, "")], window, 1))
    for automaton in chain([first], blocks):
        found = _scanned(found, automaton, schema)
    return found.withColumnRenamed("id", id_col)


def _scanned(found: DataFrame, automaton: SuffixAutomaton, schema: StructType) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            counts, spans, owners = [], [], []
            before = zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), batch["items"].to_pylist())
            for text, old_spans, old_items in before:
                words = words_of(text)
                new_spans, new_items = shared.value.matches(words)
                counts.append(len(words))
                spans.append(_merged(old_spans + new_spans) if old_spans else new_spans)
                owners.append(list({*old_items, *(i for i in new_items if i is not None)}))
            yield {"id": batch["id"], "text": batch["text"], "n_words": counts, "spans": spans, "items": owners}

    return map_arrow(found, schema, run)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def cut_words(text: str, spans: list[list[int]]) -> str:
    """The text without the words in ``spans`` and what stands between them."""
    data = text.encode()
    places = [match.span() for match in WORD.finditer(data.translate(LETTERS_AND_DIGITS))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def decontaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, with all its columns.

    Passages are cut out of the text. A document of which they fill more than
    ``max_share`` of the words goes as a whole. Texts without a passage are unchanged.
    """
    carried = docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("row"), F.col(text_col).alias("text"))
    found = contamination(carried, items, "row", "text", window=window)
    hit = F.aggregate("spans", F.lit(0), lambda total, span: total + span[1] - span[0])

    @F.udf("string", useArrow=True)
    def cut(text: str | None, spans: list[list[int]]) -> str | None:
        return cut_words(text, spans) if spans else text

    return found.where(hit <= max_share * F.col("n_words")).withColumn(
        "text", F.when(F.size("spans") > 0, cut("text", "spans")).otherwise(F.col("text"))).select(
        *(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
