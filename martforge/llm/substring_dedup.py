"""Removal of long passages that repeat across documents, found by fixed-block anchors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType

from martforge.llm.common import columns, map_arrow, parts, text_bytes, texts_of

#: Random 64-bit weights of the bytes and an odd base: a polynomial hash modulo 2**64.
WEIGHTS = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
#: Windows that are sorted together in a task, and text bytes for each part of the shuffles.
CHUNK_WINDOWS = 2_000_000
BYTES_PER_PART = 16 << 20

PAYLOAD = columns(part=IntegerType(), hashes=BinaryType(), docs=BinaryType(), places=BinaryType(), blocks=BinaryType())


class RollingHash:
    """Hashes of every window of consecutive words, from sums over the bytes before each word."""

    def __init__(self) -> None:
        self._powers(1 << 16)

    def _powers(self, size: int) -> None:
        self.up = np.cumprod(np.full(size, BASE, np.uint64))
        self.down = np.cumprod(np.full(size, pow(BASE, -1, 2**64), np.uint64))

    def windows(self, words: list[bytes], size: int) -> np.ndarray:
        """One hash for each start of ``size`` words; none if there are fewer."""
        count = len(words) - size + 1
        if count < 1:
            return np.empty(0, np.uint64)
        text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        if len(text) > len(self.up):
            self._powers(2 * len(text))
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(WEIGHTS[text] * self.up[:len(text)])])
        bounds = np.concatenate([[0], np.flatnonzero(text == 32) + 1])
        starts = bounds[:count]
        hashes = (before[bounds[size:]] - before[starts]) * self.down[starts]
        return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(BASE)


def _planes(values: np.ndarray) -> bytes:
    """The values' bytes, all lowest ones first: planes of equal bytes compress to nothing in a shuffle."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of each run of equal hashes in a sorted array, and the run of each element."""
    new = np.r_[True, hashes[1:] != hashes[:-1]]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _rows(part: np.ndarray, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None,
          blocks: np.ndarray | None = None) -> dict:
    """Rows of ``PAYLOAD``, one for each part; without ``hashes`` they carry found places."""
    order = np.lexsort((places, docs, part))
    part, docs, places = part[order], docs[order], places[order]
    rows: dict = {name: [] for name in ("part", "hashes", "docs", "places", "blocks")}
    starts = _groups(part)[0] if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        rows["part"].append(int(part[start]))
        rows["docs"].append(_planes(np.diff(docs[start:end], prepend=0)))
        rows["places"].append(_planes(np.diff(places[start:end], prepend=0).astype(np.int32)))
        rows["hashes"].append(None if hashes is None else _planes(hashes[order[start:end]]))
        rows["blocks"].append(None if blocks is None else np.packbits(blocks[order[start:end]]).tobytes())
    return rows


def _dealt(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, blocks: np.ndarray, pieces: int, kind: type) -> dict:
    """The windows of one chunk, dealt out to parts by their highest hash bits."""
    part = (hashes >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)
    return _rows(part.astype(np.int32), docs, places, hashes.astype(kind), blocks)


def _hits(docs: np.ndarray, places: np.ndarray, pieces: int) -> dict:
    """Found places, dealt out to parts by their document."""
    part = (docs.astype(np.uint64) * np.uint64(BASE) >> np.uint64(32)) % np.uint64(pieces)
    return _rows(part.astype(np.int32), docs, places)


def _chunks(batches: Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]], chunk_windows: int) -> Iterator[tuple]:
    """Windows of whole documents, gathered to chunks of about ``chunk_windows``."""
    held, size = [], 0
    for doc, hashes, places, blocks in batches:
        held.append((hashes, np.full(len(hashes), doc, np.int64), places, blocks))
        size += len(hashes)
        if size >= chunk_windows:
            yield tuple(np.concatenate(column) for column in zip(*held))
            held, size = [], 0
    if size:
        yield tuple(np.concatenate(column) for column in zip(*held))


def _read(row: dict, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    docs, places = _read_hits(row)
    return (_values(row["hashes"], kind), docs, places,
            np.unpackbits(np.frombuffer(row["blocks"], np.uint8), count=len(docs)).astype(bool))


def _read_hits(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(_values(row["docs"], np.int64)), np.cumsum(_values(row["places"], np.int32))


def _found_places(payload: DataFrame, pieces: int, kind: type, found) -> DataFrame:
    """Bring equal hashes together and return ``id``, ``places`` of the windows that ``found`` chooses.

    ``found`` gets hashes (sorted), documents and block flags and returns a mask. Places
    travel home in packed rows too, so a document has a single row in the end.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["hashes"] is None:
                    yield {name: [value] for name, value in row.items()}
                else:
                    held.setdefault(row["part"], []).append(row)
        while held:
            hashes, docs, places, blocks = (np.concatenate(c) for c in zip(*(_read(r, kind) for r in held.popitem()[1])))
            order = np.argsort(hashes, kind="stable")
            chosen = order[found(hashes[order], docs[order], blocks[order])]
            yield _hits(docs[chosen], places[chosen], pieces)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["part"], []).append(_read_hits(row))
        while held:
            docs, places = (np.concatenate(c) for c in zip(*held.popitem()[1]))
            order = np.argsort(docs, kind="stable")
            docs, places = docs[order], places[order].astype(np.int32)
            starts, _ = _groups(docs)
            ends = np.r_[starts[1:], len(docs)]
            for at in range(0, len(starts), 10_000):
                some = slice(at, at + 10_000)
                yield {"id": docs[starts[some]], "places": [places[a:b].tobytes() for a, b in zip(starts[some], ends[some])]}

    met = map_arrow(payload.repartition(pieces, "part"), PAYLOAD, compare)
    return map_arrow(met.repartition(pieces, "part"), columns(id="bigint", places="binary"), gather)


def _packed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and the compressed text, so that moving texts to their places costs little."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield {"id": batch["id"], "packed": [pack(t.as_py()) for t in batch["text"].cast(pa.binary())]}

    return map_arrow(texts_of(docs, id_col, text_col), columns(id="bigint", packed="binary"), run)


def _anchors(docs: DataFrame, id_col: str, text_col: str, window: int, pieces: int, chunk_windows: int) -> DataFrame:
    """Places where a block of half a window also occurs in another document, by document.

    Blocks at multiples of their length are the index, every rolling window of the same
    length probes it. Each window of ``window`` words holds a whole block of the document
    that it is compared with, so no repeat is missed. Equal windows of several
    documents in one chunk are found at once and a single one is sent on, so a passage that
    fills the corpus stays small. Those of a single document are all sent on: only another
    chunk can tell whether they are repeats.
    """
    block = (window + 1) // 2

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rolling = RollingHash()
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary())):
                words = text.as_py().split()
                if len(words) >= window:
                    hashes = rolling.windows(words, block)
                    places = np.arange(len(hashes), dtype=np.int32)
                    yield doc, hashes, places, places % block == 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for hashes, ids, places, blocks in _chunks(probes(batches), chunk_windows):
            order = np.argsort(hashes, kind="stable")
            hashes, ids, places, blocks = hashes[order], ids[order], places[order], blocks[order]
            starts, group = _groups(hashes)
            shared = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
            if shared.any():
                yield _hits(ids[shared[group]], places[shared[group]], pieces)
            blocks[starts] = np.where(shared, np.logical_or.reduceat(blocks, starts), blocks[starts])
            sent = ~shared[group]
            sent[starts] = True
            yield _dealt(hashes[sent], ids[sent], places[sent], blocks[sent], pieces, np.uint32)

    def meets(hashes: np.ndarray, ids: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        starts, group = _groups(hashes)
        several = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        return (several & np.logical_or.reduceat(blocks, starts))[group]

    return _found_places(map_arrow(texts_of(docs, id_col, text_col), PAYLOAD, run), pieces, np.uint32, meets)


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
                     chunk_windows: int = CHUNK_WINDOWS) -> DataFrame:
    """``id`` and ``places``: word positions where a window starts that also starts in a document with a smaller id.

    Anchors (see ``_anchors``) are extended to whole windows, and windows are compared by
    64-bit hashes over their complete bytes. ``places`` is a binary of 32-bit integers; documents without such a window have no row. Ids are integers.
    """
    pieces = parts(text_bytes(docs, text_col), BYTES_PER_PART)
    block = (window + 1) // 2

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rolling, unpack = RollingHash(), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, packed, places in zip(batch["id"].to_pylist(), batch["packed"], batch["places"]):
                hashes = rolling.windows(unpack(packed.as_py()).split(), window)
                anchors = np.frombuffer(places.as_py(), np.int32)
                step = np.zeros(len(hashes) + window + 1, np.int32)
                np.add.at(step, np.maximum(anchors - (window - block), 0), 1)
                np.add.at(step, np.minimum(anchors, len(hashes) - 1) + 1, -1)
                starts = np.flatnonzero(np.cumsum(step)[:len(hashes)] > 0).astype(np.int32)
                yield doc, hashes[starts], starts, np.zeros(len(starts), bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for hashes, ids, places, blocks in _chunks(candidates(batches), chunk_windows):
            order = np.argsort(hashes, kind="stable")
            hashes, ids, places = hashes[order], ids[order], places[order]
            starts, group = _groups(hashes)
            later = ids > np.minimum.reduceat(ids, starts)[group]
            if later.any():
                yield _hits(ids[later], places[later], pieces)
            yield _dealt(hashes[~later], ids[~later], places[~later], blocks[~later], pieces, np.uint64)

    def later_copies(hashes: np.ndarray, ids: np.ndarray, _: np.ndarray) -> np.ndarray:
        starts, group = _groups(hashes)
        return ids > np.minimum.reduceat(ids, starts)[group]

    anchored = _packed_texts(docs, id_col, text_col).join(_anchors(docs, id_col, text_col, window, pieces, chunk_windows), "id")
    return _found_places(map_arrow(anchored, PAYLOAD, run), pieces, np.uint64, later_copies)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
                    chunk_windows: int = CHUNK_WINDOWS) -> DataFrame:
    """Every document without the passages that a document with a smaller id holds already.

    A word goes if a window of ``window`` consecutive words covers it whose word sequence
    also starts in a document with a smaller id; windows are judged on the input. Words
    are runs without ASCII white space. Returns the id, ``n_words``, ``n_removed`` and
    ``kept_text`` (kept words, joined by one space). A null text has no words; texts
    shorter than a window stay as they are. Ids are unique integers.
    """
    found = repeated_windows(docs, id_col, text_col, window, chunk_windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            counts, removed, kept = [], [], []
            for packed, places in zip(batch["packed"], batch["places"].to_pylist()):
                words = unpack(packed.as_py()).split()
                counts.append(len(words))
                if places:
                    starts = np.frombuffer(places, np.int32)
                    step = np.zeros(len(words) + 1, np.int64)
                    np.add.at(step, starts, 1)
                    np.add.at(step, starts + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(step)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield {"id": batch["id"], "n_words": counts, "n_removed": removed, "kept_text": kept}

    return map_arrow(_packed_texts(docs, id_col, text_col).join(found, "id", "left"),
                     columns(id="bigint", n_words="bigint", n_removed="bigint", kept_text="string"), run).withColumnRenamed("id", id_col)
