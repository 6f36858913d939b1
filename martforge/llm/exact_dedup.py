"""Exact deduplication by Grace hashing with complete-content comparison."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import columns, map_arrow, parts, stored, text_bytes, texts_of

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _rank(chars: int, doc: object) -> tuple:
    """Of equal texts the one with the smallest rank stays; a row without an id comes last."""
    return -chars, doc is None, doc


class ContentTable:
    """An open-addressing table of contents: a hit means that all bytes are equal.

    Each entry keeps the best copy seen (most characters, then smallest id) and the
    number of copies.
    """

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.slots = [-1] * 1024
        self.digests: list[bytes] = []
        self.contents: list[bytes] = []
        self.best: list[tuple] = []
        self.copies: list[int] = []
        self.bytes = 0

    def _slot(self, digest: bytes, content: bytes) -> int:
        at, mask = int.from_bytes(digest[-8:]), len(self.slots) - 1
        while (entry := self.slots[at & mask]) >= 0 and self.contents[entry] != content:
            at += 1
        return at & mask

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        for entry, digest in enumerate(self.digests):
            self.slots[self._slot(digest, self.contents[entry])] = entry

    def add(self, digest: bytes, content: bytes, rank: tuple, copies: int, limit: int) -> bool:
        """False if the content is new and would take the table beyond ``limit`` bytes."""
        slot = self._slot(digest, content)
        entry = self.slots[slot]
        if entry >= 0:
            self.best[entry] = min(self.best[entry], rank)
            self.copies[entry] += copies
            return True
        if self.contents and self.bytes + len(content) > limit:
            return False
        self.slots[slot] = len(self.contents)
        self.digests.append(digest)
        self.contents.append(content)
        self.best.append(rank)
        self.copies.append(copies)
        self.bytes += len(content) + 200
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return True

    def rows(self, with_content: bool) -> Iterator[dict]:
        for at in range(0, len(self.contents), 1000):
            best = self.best[at:at + 1000]
            yield {
                "digest": self.digests[at:at + 1000],
                "content": self.contents[at:at + 1000] if with_content else [None] * len(best),
                "chars": [-rank[0] for rank in best],
                "keep_id": [rank[-1] for rank in best],
                "copies": self.copies[at:at + 1000],
            }


def _normalised(texts: pa.Array) -> Iterator[tuple[bytes, bytes]]:
    for text in texts.cast(pa.binary()).to_pylist():
        content = text.translate(None, WHITE_SPACE)
        yield hashlib.sha256(content).digest(), content


def content_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    table_bytes: int = 64 << 20) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256), ``keep_id``, ``group_size``.

    Tasks first merge the copies they read themselves, so a text that fills a third of
    the corpus reaches its bucket as one row per task. The rest is partitioned by hash
    into buckets that fit a table of ``table_bytes``. Records that find a table full are
    spilled and partitioned again by the next digits of their hash, until none is left.
    """
    id_type = docs.schema[id_col].dataType
    schema = columns(digest="binary", content="binary", chars="int", keep_id=id_type, copies="bigint")

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        table = ContentTable()
        for batch in batches:
            lengths = batch["chars"].to_pylist()
            for (digest, content), chars, doc in zip(_normalised(batch["text"]), lengths, batch["id"].to_pylist()):
                if not table.add(digest, content, _rank(chars, doc), 1, table_bytes // 2):
                    yield from table.rows(True)
                    table.clear()
                    table.add(digest, content, _rank(chars, doc), 1, table_bytes // 2)
        yield from table.rows(True)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        table = ContentTable()
        for batch in batches:
            spilled = [row for row in batch.to_pylist()
                       if not table.add(row["digest"], row["content"], _rank(row["chars"], row["keep_id"]),
                                        row["copies"], table_bytes)]
            if spilled:
                yield {name: [row[name] for row in spilled] for name in spilled[0]}
        yield from table.rows(False)

    records = map_arrow(texts_of(docs, id_col, text_col).withColumn("chars", F.length("text")), schema, merge_copies)
    total, level, classes = text_bytes(docs, text_col), 0, None
    while True:
        digit = F.substring("digest", 1 + 4 * (level % 6), 4)
        level += 1
        found = stored(map_arrow(records.repartition(parts(total, table_bytes // 4), digit), schema, settle), "contents")
        settled = found.where(F.col("content").isNull()).select(
            "digest", "keep_id", F.col("copies").alias("group_size"))
        classes = settled if classes is None else classes.unionByName(settled)
        records = found.where(F.col("content").isNotNull())
        total = records.agg(F.sum(F.octet_length("content"))).first()[0]
        if total is None:
            return classes


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     table_bytes: int = 64 << 20) -> DataFrame:
    """Every document with the copy that stays for it.

    Texts are equal when they are identical without ASCII white space; a null text is an
    empty one. Of equal texts the longest original stays, then the one with the smallest
    id. Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without white space). Rows that repeat an id each count and share its fate, and
    so do rows without an id, which stay only where no equal text of that length has one.
    An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"id": batch["id"], "digest": [digest for digest, _ in _normalised(batch["text"])]}

    members = map_arrow(texts_of(docs, id_col, text_col), columns(id=id_type, digest="binary"), digests)
    classes = content_classes(docs, id_col, text_col, table_bytes)
    return members.join(classes, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    gone = exact_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("__gone"))
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")
