"""Plain single-machine versions of the corpus operators, to compare with."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations
from math import log10

import xxhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def space_words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact_duplicates(docs: dict[int, str | None]) -> set[tuple]:
    groups: dict[str, list] = {}
    for doc, text in docs.items():
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), doc))
    return {(doc, min(group)[1], len(group), doc == min(group)[1], sha(content))
            for content, group in groups.items() for _, doc in group}


def components(nodes: list[int], linked) -> dict[int, int]:
    label = {n: n for n in nodes}

    def root(n: int) -> int:
        while label[n] != n:
            n = label[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            a, b = root(a), root(b)
            label[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def simhash(text: str | None, size: int = 4) -> int:
    words = space_words(lower(text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + size]).encode(), 42) for k in range(max(1, len(words) - size + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_duplicates(docs: dict[int, str | None]) -> set[tuple]:
    prints = {doc: simhash(text) for doc, text in docs.items()}
    labels = components(sorted(docs), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    return {(doc, prints[doc], labels[doc]) for doc in docs}


def without_repeats(docs: dict[int, str | None], window: int) -> set[tuple]:
    first: dict[tuple, int] = {}
    for doc in sorted(docs):
        words = space_words(docs[doc])
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), doc)
    result = set()
    for doc, text in docs.items():
        words = space_words(text)
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < doc for j in range(window)}
        result.add((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return result


def contamination(docs: dict[int, str | None], items: list[tuple], window: int = 10) -> set[tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[k:k + window]), set()).add(item)
    result = set()
    for doc, text in docs.items():
        words, hit, owners = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                found = windows.get(tuple(words[k:k + size]))
                if found:
                    owners |= found
                    hit |= set(range(k, k + size))
        result.add((doc, len(words), len(hit), ",".join(sorted(str(i) for i in owners if i is not None))))
    return result


def base_scores(docs: dict[int, str | None], training: set[int]) -> dict[int, tuple]:
    counts: dict[str, int] = {}
    tokens = {doc: [*space_words(lower(text or "")), ""] for doc, text in docs.items()}
    for doc in training:
        for token in tokens[doc]:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values()) + len(counts) + 1
    return {doc: (len(words), sum(w in counts for w in words), sum(log10((counts.get(w, 0) + 1) / total) for w in words))
            for doc, words in tokens.items()}


def context_scores(docs: dict[int, str | None], training: set[int], order: int = 5) -> dict[int, float]:
    """Prediction by partial matching, byte by byte, from the counts of every context."""
    texts = {doc: b"\n" * order + " ".join(space_words(lower(text or ""))).encode() + b"\n" for doc, text in docs.items()}
    seen: dict[bytes, dict[int, int]] = {}
    for doc in training:
        for at in range(order, len(texts[doc])):
            for size in range(order + 1):
                after = seen.setdefault(texts[doc][at - size:at], {})
                after[texts[doc][at]] = after.get(texts[doc][at], 0) + 1

    def log(text: bytes, at: int) -> float:
        result, excluded = 0.0, set()
        for size in range(order, -1, -1):
            left = {byte: n for byte, n in seen.get(text[at - size:at], {}).items() if byte not in excluded}
            if text[at] in left:
                return result + log10((left[text[at]] - 0.5) / sum(left.values()))
            if left:
                result += log10(0.5 * len(left) / sum(left.values()))
            excluded |= left.keys()
        return result - log10(256 - len(excluded))

    return {doc: sum(log(text, at) for at in range(order, len(text))) for doc, text in texts.items()}


def phrase_places(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    words = plain_words(text)
    return sorted((k, label) for phrase, label in phrases.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split())
