"""Scores of documents under a byte-level language model that is trained on the corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import ASCII_LOWER, columns, map_arrow, parts, stored, texts_of
from martforge.llm.ppm import DISCOUNT, Lookup, Trie, grams, shorter

#: Text bytes whose contexts are counted or scored together.
CHUNK_BYTES = 4 << 20
#: Contexts of so many bytes are known in every task; longer ones are spread over tasks by their last bytes.
SHORT = 2
#: Packed bytes whose trie one task builds.
PACKED_PER_PART = 1 << 19


@dataclass
class LanguageModel:
    """What was learnt: counts of all words and of all bytes after their contexts (``packed``, see ``grams``).

    Both are tables that grow with the corpus. At hand in every task are the frequent
    words, the log10 probabilities of frequent packed bytes, and the counts of short ones.
    """

    order: int
    words: DataFrame
    tokens: int
    distinct: int
    frequent: dict[bytes, int]
    contexts: DataFrame
    short: tuple[np.ndarray, np.ndarray]
    likely: tuple[np.ndarray, np.ndarray]


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_py().translate(ASCII_LOWER).split()


def train(docs: DataFrame, text_col: str = "text", order: int = 5, share: float = 2.0**-20) -> LanguageModel:
    """Count the words and the byte contexts of all ``docs``.

    Words are runs without ASCII white space, A to Z lower-cased; each text has one end
    more, counted as a token. Contexts reach ``order`` bytes back (``SHORT`` at least, 6 at
    most) over the words, joined by one space. Every context counts, however rare, so what
    the model knows grows with the corpus.

    ``share`` only decides what is at hand in every task and never changes a score: words
    of at least ``share`` of all tokens, and packed bytes of at least a quarter of it. So
    these can't outgrow ``4 / share`` entries. An empty corpus gives a model for which all
    bytes are alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        words: Counter = Counter()
        packed, size, keys, seen = [], 0, np.empty(0, np.uint64), np.empty(0, np.int64)

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, times = np.unique(np.concatenate(packed), return_counts=True)
            both, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            return both, np.bincount(place, np.concatenate([seen, times])).astype(np.int64)

        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                found = _words(text)
                words.update(found)
                words[b""] += 1
                packed.append(grams(b" ".join(found), order))
                size += len(packed[-1])
                if size >= CHUNK_BYTES:
                    keys, seen = merged()
                    packed, size = [], 0
        if packed:
            keys, seen = merged()
        for at in range(0, len(keys), 100_000):
            some = keys[at:at + 100_000].view(np.int64)
            yield {"word": [None] * len(some), "packed": some, "seen": seen[at:at + 100_000]}
        known = list(words)
        for at in range(0, len(known), 100_000):
            some = known[at:at + 100_000]
            yield {"word": some, "packed": [None] * len(some), "seen": [words[w] for w in some]}

    counts = stored(
        map_arrow(texts_of(docs, text_col, text_col).select("text"),
                  columns(word="binary", packed="bigint", seen="bigint"), run)
        .groupBy("word", "packed").agg(F.sum("seen").alias("seen")), "counts")
    words = counts.where(F.col("word").isNotNull()).select("word", "seen")
    tokens, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("seen") >= share * tokens).toArrow()
    contexts = counts.where(F.col("packed").isNotNull()).select("packed", "seen")
    total = contexts.agg(F.sum("seen")).first()[0] or 0
    context = F.shiftrightunsigned("packed", 8)
    common = contexts.where(F.col("seen") >= share / 4 * total).withColumn("context", context)
    likely = common.join(contexts.groupBy(context.alias("context")).agg(F.sum("seen").alias("total")), "context").select(
        "packed", F.log10((F.col("seen") - DISCOUNT) / F.col("total")).alias("log")).toArrow()
    ending = F.col("packed").bitwiseAND(F.lit((1 << (8 * (SHORT + 1))) - 1))
    short = contexts.groupBy(ending.alias("packed")).agg(F.sum("seen").alias("seen")).toArrow()
    return LanguageModel(
        order, words, tokens, distinct, dict(zip(frequent["word"].to_pylist(), frequent["seen"].to_pylist())), contexts,
        (short["packed"].to_numpy().astype(np.uint64), short["seen"].to_numpy()),
        (likely["packed"].to_numpy().astype(np.uint64), likely["log"].to_numpy()))


def _log_probabilities(asked: DataFrame, model: LanguageModel) -> DataFrame:
    """``log``, the log10 probability of each different ``packed`` in ``asked``.

    All contexts that a byte can escape to, down to ``SHORT`` bytes, end alike. So they meet
    in one task, which builds the trie of its contexts over the short ones. Only different
    packed bytes are sent there, whatever their number in the texts.
    """
    both = stored(
        model.contexts.withColumn("asked", F.lit(False)).unionByName(
            asked.select("packed", F.lit(0).cast("bigint").alias("seen"), F.lit(True).alias("asked")))
        .groupBy("packed").agg(F.sum("seen").alias("seen"), F.max("asked").alias("asked")), "asked")
    ending = F.shiftrightunsigned("packed", 8).bitwiseAND(F.lit((1 << (8 * (SHORT + 1))) - 1))
    order, shared = model.order, asked.sparkSession.sparkContext.broadcast(model.short)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        packed, seen = table["packed"].to_numpy().astype(np.uint64), table["seen"].to_numpy()
        wanted = packed[table["asked"].to_numpy()]
        if len(wanted):
            trie = Trie([*shorter(*shared.value, range(SHORT + 1)),
                         *shorter(packed[seen > 0], seen[seen > 0], range(SHORT + 1, order + 1))])
        for at in range(0, len(wanted), 100_000):
            some = wanted[at:at + 100_000]
            yield {"packed": some.view(np.int64), "log": trie.log10(some)}

    return map_arrow(both.repartition(parts(both.count(), PACKED_PER_PART), ending), columns(packed="bigint", log="double"), run)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its log10 probability under the model and under plain word counts.

    Returns the id, ``n_tokens`` (words and the end), ``n_known`` (tokens that training
    has seen), ``base_score`` (add-one word counts) and ``score`` (the context trie, over
    the same words joined by one space, and the end). A null text is an empty one and
    scores its end alone. Rows that repeat an id are each scored.

    Frequent words and packed bytes are at hand in every task; the others, whose rows no
    single one of the training texts can dominate, are joined.
    """
    shared = docs.sparkSession.sparkContext.broadcast((Lookup(model.likely[0]), np.append(model.likely[1], 0), model.frequent))
    order = model.order

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        likely, logs, frequent = shared.value
        for batch in batches:
            rows: dict = {name: [] for name in ("n_tokens", "known", "logs", "rare", "score", "escapes")}
            packed, size = [], 0

            def look_up() -> None:
                together, ends = np.concatenate(packed), np.cumsum([len(p) for p in packed])
                found = likely.find(together)
                sums = np.concatenate([[0], np.cumsum(logs[found])])[ends]
                rows["score"] += np.diff(sums, prepend=0).tolist()
                open_ = np.flatnonzero(found < 0)
                rows["escapes"] += np.split(together[open_].view(np.int64), np.searchsorted(open_, ends[:-1]))

            for text in batch["text"].cast(pa.binary()):
                words = [*_words(text), b""]
                counts = list(map(frequent.get, words))
                rare = [w for w, c in zip(words, counts) if c is None]
                rows["n_tokens"].append(len(words))
                rows["known"].append(len(words) - len(rare))
                rows["logs"].append(float(np.log10(np.array([c for c in counts if c is not None], np.float64) + 1).sum()))
                rows["rare"].append(rare)
                packed.append(grams(b" ".join(words[:-1]), order))
                size += len(packed[-1])
                if size >= CHUNK_BYTES:
                    look_up()
                    packed, size = [], 0
            if packed:
                look_up()
            yield {"id": batch["id"], **rows}

    schema = columns(id=docs.schema[id_col].dataType, n_tokens="bigint", known="bigint", logs="double",
                     rare="array<binary>", score="double", escapes="array<bigint>")
    scores = stored(map_arrow(texts_of(docs, id_col, text_col), schema, run)
                    .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scores.select("row", F.explode("rare").alias("word")).join(model.words, "word")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("seen") + 1)).alias("more_logs")))
    escapes = scores.select("row", F.explode("escapes").alias("packed"))
    rest = escapes.join(_log_probabilities(escapes, model), "packed").groupBy("row").agg(F.sum("log").alias("rest"))
    base = (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
            - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1))))
    return scores.join(rare, "row", "left").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        base.alias("base_score"), (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))
