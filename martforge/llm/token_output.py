"""Packed token-id matrices: the binary form that a training job reads."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martforge.llm.common import columns, map_arrow, texts_of
from martforge.llm.tokens import ByteIds, encoder

#: Pieces that are packed together in a task.
CHUNK_PIECES = 20_000


class RoomTree:
    """A segment tree over free room: finds the open sequence with the least room that suffices."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.size + room
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return a sequence and its room."""
        node = self.size + length
        if not self.open[node]:
            while node & 1 or not self.open[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.size:
                node *= 2
                node += not self.open[node]
        room = node - self.size
        self._count(room, -1)
        return self.sequences[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pieces of each sequence: the longest first, each where it leaves the least room."""
    tree, sequences = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda p: -lengths[p]):
        found = tree.take(lengths[piece])
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(piece)
        if room > lengths[piece]:
            tree.put(sequence, room - lengths[piece])
    return sequences


def token_matrix(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
                 length: int = 2048) -> DataFrame:
    """All documents as rows of an id matrix with ``length`` columns.

    One row per sequence. ``input_ids`` and ``position_ids`` are little-endian 16-bit
    integers; positions start again at 0 with each segment. ``cu_seqlens`` has the
    segments' cumulative lengths from 0, ``doc_ids`` and ``starts`` the document of each
    segment and where in its ids the segment begins. The end id, one above the
    vocabulary, closes every document and fills what is free behind the last segment.

    A document longer than a row is split every ``length`` ids and nothing is lost: its
    segments in order of ``starts``, without the end id, decode to the very text. A null
    text is an empty one, which is a segment of the end id alone. Tasks pack what they
    read, so nothing is shuffled and each leaves at most a few rows partly empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        coding = encoder(ByteIds, vocabulary)
        end = coding.size.to_bytes(2, "little")
        steps = np.arange(length, dtype="<u2")
        pieces: list[tuple[object, int, bytes]] = []

        def matrix() -> Iterator[dict]:
            sequences = best_fit_decreasing([len(ids) // 2 for _, _, ids in pieces], length)
            for at in range(0, len(sequences), 1000):
                rows: dict = {name: [] for name in ("input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts")}
                for sequence in sequences[at:at + 1000]:
                    members = [pieces[p] for p in sequence]
                    sizes = [len(ids) // 2 for _, _, ids in members]
                    free = length - sum(sizes)
                    rows["input_ids"].append(b"".join([ids for _, _, ids in members] + [end * free]))
                    rows["position_ids"].append(b"".join(steps[:n].tobytes() for n in [*sizes, free]))
                    rows["cu_seqlens"].append(np.cumsum([0, *sizes], dtype=np.int32))
                    rows["doc_ids"].append([doc for doc, _, _ in members])
                    rows["starts"].append([start for _, start, _ in members])
                yield rows

        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = coding.encode(text) + end
                pieces += [(doc, at // 2, ids[at:at + 2 * length]) for at in range(0, len(ids), 2 * length)]
                if len(pieces) >= CHUNK_PIECES:
                    yield from matrix()
                    pieces.clear()
        if pieces:
            yield from matrix()

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = columns(input_ids="binary", position_ids="binary", cu_seqlens="array<int>",
                     doc_ids=f"array<{id_type}>", starts="array<bigint>")
    return map_arrow(texts_of(docs, id_col, text_col), schema, run)
