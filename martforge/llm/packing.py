"""Packing of tokenised documents into training sequences by vector best-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.llm.common import checkpointed, columns, map_arrow, parts, texts_of
from martforge.llm.tokens import WordIds, encoder


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds: tokens, documents, and attention cost (the sum of squared lengths).

    Without a limit of their own, documents and cost are bounded by the tokens alone.
    ``weights`` say how much each of the three counts when a sequence is chosen.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "norm") -> np.ndarray:
    """The sequence of each piece; longest pieces first, each into the open sequence that suits it best.

    Only sequences with room in all three capacities count. ``norm`` takes the one with
    the smallest weighted norm of what stays free, ``dot`` the one whose free room has the
    largest weighted dot product with the piece. Ties go to the sequence opened first.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)[:, None]
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]) / limits[:, None]
    if len(lengths) and demand.max() > 1:
        raise ValueError("a piece is larger than a sequence")
    free = np.empty((3, len(lengths)))
    names = np.empty(len(lengths), np.int64)
    chosen = np.empty(len(lengths), np.int64)
    used = opened = 0
    smallest = demand.min(axis=1, initial=1) - 1e-12
    for piece in np.argsort(-lengths, kind="stable"):
        need = demand[:, piece]
        left = free[:, :used] - need[:, None]
        fits = np.flatnonzero((left >= -1e-12).all(axis=0))
        if len(fits):
            value = (weights * left[:, fits] ** 2).sum(axis=0) if rule == "norm" else \
                -(weights * free[:, fits] * need[:, None]).sum(axis=0)
            at = fits[value.argmin()]
            free[:, at] -= need
        else:
            at, used = used, used + 1
            free[:, at], names[at] = 1 - need, opened
            opened += 1
        chosen[piece] = names[at]
        if (free[:, at] < smallest).any():  # full: no piece fits any more
            free[:, at:used - 1] = free[:, at + 1:used]
            names[at:used - 1] = names[at + 1:used]
            used -= 1
    return chosen


def token_pieces(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
                 tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as token pieces: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its ids and ``end_id``. Only one that is longer than ``tokens`` is cut,
    every ``tokens`` ids. ``row`` tells rows apart that repeat an id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        coding = encoder(WordIds, vocabulary)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows: dict = {name: [] for name in ("id", "piece", "start", "length", "ids_crc32")}
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary())):
                ids = coding.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at:at + 4 * tokens]
                    for name, value in zip(rows, (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                        rows[name].append(value)
            yield rows

    schema = columns(id=docs.schema[id_col].dataType, piece="int", start="bigint", length="bigint", ids_crc32="bigint")
    return map_arrow(texts_of(docs, id_col, text_col), schema, run)


def packed(pieces: DataFrame, capacity: Capacity = Capacity(), rule: str = "norm", group_pieces: int = 8192) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one stands.

    Pieces are dealt at random into groups of about ``group_pieces``, each packed by one
    task. A group leaves one sequence partly empty, so large groups lose next to nothing
    against packing all at once. Within a sequence, pieces follow each other without gaps.
    """
    pieces = checkpointed(pieces.withColumn("row", F.monotonically_increasing_id()))
    groups = parts(pieces.count(), group_pieces)
    schema = StructType([*pieces.schema, *columns(sequence_id="bigint", offset="bigint")])

    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        local = best_fit(rows["length"].to_numpy(), capacity, rule)
        rows["sequence_id"] = int(group[0]) * 2**32 + local
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows[schema.names]

    return pieces.groupBy(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")).applyInPandas(pack, schema).drop("row")


def pack_documents(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
                   capacity: Capacity = Capacity(), rule: str = "norm") -> DataFrame:
    """Tokenise ``docs`` and pack them into as few sequences as best-fit finds.

    Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the piece's ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset``. A null or empty text
    is a piece of one end id. Rows that repeat an id are each packed. An empty table gives
    an empty result.
    """
    pieces = token_pieces(docs, vocabulary, id_col, text_col, capacity.tokens)
    return packed(pieces, capacity, rule).withColumnRenamed("id", id_col)
