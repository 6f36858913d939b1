"""Near-duplicate documents by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import ASCII_LOWER, checkpointed, columns, map_arrow, parts, texts_of
from martforge.llm.components import connected_components

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of the shingle hashes."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 50_000):
        some = words[at:at + 50_000 + shingle_words - 1]
        shingles = [b" ".join(some)] if count == 1 else map(b" ".join, zip(*(some[k:] for k in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every document.

    Words are runs without ASCII white space, A to Z lower-cased. A text with fewer words
    than a shingle is one shingle; a null text or one without words has fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            yield {"id": batch["id"], "fingerprint": [fingerprint(t.as_py(), shingle_words) for t in texts]}

    id_type = docs.schema[id_col].dataType
    return map_arrow(texts_of(docs, id_col, text_col), columns(id=id_type, fingerprint="bigint"), run)


def _links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs that join all fingerprints of one posting list which a chain of near pairs connects.

    Each fingerprint is compared with those not reached yet, so a dense group costs one
    pass, not all of its pairs.
    """
    links, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found = rest[near]
                links += [(int(one), int(other)) for other in found]
                queue += list(found)
                rest = rest[~near]
    return links


def near_fingerprints(prints: DataFrame, max_bits: int = 4, list_rows: int = 2_000_000) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints, enough to connect all that differ in at most ``max_bits`` bits.

    ``max_bits`` differing bits spoil as many of the eight bytes at most, so near
    fingerprints agree in at least ``8 - max_bits`` positions. The index has a posting
    list for every choice of that many positions and their bytes: two fingerprints meet
    in a list exactly when their tally of shared positional bytes reaches the minimum.
    All that meet are verified bit by bit. ``prints`` has one row per ``fingerprint``.
    """
    shared = 8 - max_bits
    if not 1 <= shared <= 7:
        raise ValueError("max_bits must be from 1 to 7")
    masks = [sum(0xFF << (8 * byte) for byte in chosen) for chosen in combinations(range(8), shared)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    postings = prints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed))).alias("positions", "bytes"))
    pieces = parts(len(masks) * prints.count(), list_rows)

    def join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        columns = [[batch[name].to_numpy(zero_copy_only=False) for name in ("positions", "bytes", "fingerprint")]
                   for batch in batches]
        if not columns:
            return
        positions, key, prints_ = (np.concatenate(c) for c in zip(*columns))
        order = np.lexsort((prints_, key, positions))
        positions, key, prints_ = positions[order], key[order], prints_[order].view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (positions[1:] != positions[:-1])])
        ends = np.r_[starts[1:], len(key)]
        long = ends - starts > 1
        # differing bits are counted in unsigned numbers only
        links = [pair for start, end in zip(starts[long], ends[long]) for pair in _links(prints_[start:end], max_bits)]
        for at in range(0, len(links), 100_000):
            ends = np.array(links[at:at + 100_000], np.uint64).view(np.int64)
            yield {"a": ends[:, 0], "b": ends[:, 1]}

    return map_arrow(postings.repartition(pieces, "positions", "bytes"), columns(a="bigint", b="bigint"), join_lists).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document with its ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that a document reaches over links, itself
    included. Documents of one fingerprint are searched once, however many they are.
    Texts without words share fingerprint zero and are linked like any others. Rows that
    repeat an id are each returned. An empty table gives an empty result.
    """
    found = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    classes = checkpointed(found.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    linked = connected_components(near_fingerprints(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay: of each linked group the one with the smallest id."""
    gone = near_duplicates(docs, id_col, text_col, shingle_words, max_bits).where(
        F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__gone"))
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")
