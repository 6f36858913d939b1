"""Phrases whose words belong together, counted exactly in counting quotient filters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType

from martforge.llm.common import columns, map_arrow, parts, stored, text_bytes

#: A-Z become lower case, and what ends a piece becomes a full stop.
PIECES = bytes(ord(".") if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
NO_LANGUAGE = "und"

#: Text bytes that are split into words at once, and for each part of the shuffles.
BLOCK_BYTES = 4 << 20
BYTES_PER_PART = 16 << 20
#: Words that a task counts or remembers at a time, and n-grams that it counts at a time.
KEPT_WORDS = 300_000
KEPT_GRAMS = 2_000_000
#: Bits of a quotient in the map of frequent n-grams: 2**27 bits are 16 MB, however large the corpus.
MAP_BITS = 27
#: Bits of a quotient within a part of the shuffle.
RUN_BITS = 16

FILTER = columns(part=IntegerType(), occupied=BinaryType(), run_ends=BinaryType(), remainders=BinaryType(), counts=BinaryType())


class WordIds(dict):
    """The 64-bit ids of one language's words; the end of a piece is 0."""

    def __init__(self, lang: str, salt: int) -> None:
        super().__init__({b".": 0})
        self.seed = xxhash.xxh3_64_intdigest(lang.encode(), salt)

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word, self.seed)
        if len(self) < KEPT_WORDS:
            self[word] = found
        return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """A language and the words of some of its texts, with a full stop after each piece."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            held.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= BLOCK_BYTES:
                yield lang, _words(held.pop(lang))
                del sizes[lang]
        for lang, texts in held.items():
            yield lang, _words(texts)


def _words(texts: list[bytes]) -> list[bytes]:
    return b".".join([*texts, b""]).translate(PIECES).replace(b".", b" . ").split()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _shift(ids: np.ndarray) -> np.ndarray:
    """What the permutation adds to the first id of each n-gram: it depends on the others alone."""
    rest = np.zeros(ids.shape[1], np.uint64)
    for at in range(1, len(ids)):
        rest = _mixed(rest + ids[at] + np.uint64(at))
    return rest


def permuted(ids: np.ndarray) -> np.ndarray:
    """N-grams (one row for each place, one column for each n-gram) with an even first row.

    Its highest bits are the quotient; the rest of it and the other rows are the remainder.
    """
    return np.vstack([ids[:1] + _shift(ids), ids[1:]])


def restored(keys: np.ndarray) -> np.ndarray:
    """The n-grams that ``permuted`` turned into ``keys``."""
    return np.vstack([keys[:1] - _shift(keys), keys[1:]])


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in ascending order, with the sum of their counts."""
    if not keys.shape[1]:
        return keys, counts
    order = np.argsort(keys[0], kind="stable")
    near = keys[:, order]
    same_start = near[0, 1:] == near[0, :-1]
    if (same_start & (near[1:, 1:] != near[1:, :-1]).any(axis=0)).any():
        order = np.lexsort(keys[::-1])
        near = keys[:, order]
    starts = np.flatnonzero(np.r_[True, (near[:, 1:] != near[:, :-1]).any(axis=0)])
    return near[:, starts], np.add.reduceat(counts[order], starts)


def packed(part: int, part_bits: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """A counting quotient filter of ascending keys that share their first ``part_bits`` bits.

    The quotient, the next bits, isn't stored with the keys: a bit map tells which quotients
    occur, and another where the run of keys of each one ends. Remainders are whole, so
    no two keys are ever taken for each other.
    """
    rest = np.uint64(64 - part_bits - RUN_BITS)
    quotients = (keys[0] >> rest) & np.uint64((1 << RUN_BITS) - 1)
    occupied = np.zeros(1 << RUN_BITS, bool)
    occupied[quotients] = True
    remainders = np.vstack([keys[:1] & ((np.uint64(1) << rest) - np.uint64(1)), keys[1:]])
    return {"part": part, "occupied": np.packbits(occupied).tobytes(),
            "run_ends": np.packbits(np.r_[quotients[1:] != quotients[:-1], True]).tobytes(),
            "remainders": remainders.tobytes(), "counts": counts.astype(np.int64).tobytes()}


def unpacked(row: dict, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a filter."""
    counts = np.frombuffer(row["counts"], np.int64)
    keys = np.frombuffer(row["remainders"], np.uint64).reshape(-1, len(counts)).copy()
    ends = np.unpackbits(np.frombuffer(row["run_ends"], np.uint8), count=len(counts))
    runs = np.cumsum(ends) - ends
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(row["occupied"], np.uint8)))[runs].astype(np.uint64)
    rest = np.uint64(64 - part_bits - RUN_BITS)
    keys[0] |= (quotients << rest) | (np.uint64(row["part"] << (64 - part_bits)) if part_bits else np.uint64(0))
    return keys, counts


def _filters(keys: np.ndarray, counts: np.ndarray, part_bits: int) -> Iterator[dict]:
    """One filter for each part that the ascending ``keys`` reach."""
    of_part = keys[0] >> np.uint64(64 - part_bits) if part_bits else np.zeros(keys.shape[1], np.uint64)
    starts = np.flatnonzero(np.r_[True, of_part[1:] != of_part[:-1]])
    for start, end in zip(starts, [*starts[1:], len(of_part)]):
        row = packed(int(of_part[start]), part_bits, keys[:, start:end], counts[start:end])
        yield {name: [value] for name, value in row.items()}


def count_words(texts: DataFrame) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` of every word.

    Ids are hashes; they are drawn anew until no two words share one, so they stand for
    the words without loss and every task can compute them alone.
    """
    schema = columns(id="bigint", lang="string", word="string", n="bigint")

    def rows(counts: dict[str, Counter], salt: int) -> Iterator[dict]:
        for lang, found in counts.items():
            ids = WordIds(lang, salt)
            words = list(found)
            yield {"id": np.array([ids[w] for w in words], np.uint64).view(np.int64), "lang": [lang] * len(words),
                   "word": pa.array(words, pa.binary()).cast(pa.string()), "n": list(found.values())}

    salt = 0
    while True:
        def count(batches: Iterator[pa.RecordBatch], salt: int = salt) -> Iterator[dict]:
            counts: dict[str, Counter] = {}
            for lang, words in _blocks(batches):
                counts.setdefault(lang, Counter()).update(words)
                del counts[lang][b"."]
                if sum(map(len, counts.values())) > KEPT_WORDS:
                    yield from rows(counts, salt)
                    counts = {}
            yield from rows(counts, salt)

        words = stored(map_arrow(texts, schema, count).groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "words")
        shared = words.groupBy("id").agg(F.count("*").alias("words")).where((F.col("words") > 1) | (F.col("id") == 0))
        if shared.isEmpty():
            return words.withColumn("salt", F.lit(salt))
        salt += 1


def _frequent_map(quotients: DataFrame) -> np.ndarray:
    """Which quotients (column ``quotient``) occur, as a bit map of ``2**MAP_BITS`` bits."""
    at = F.col("quotient") + 1
    slices = quotients.groupBy(F.bitmap_bucket_number(at).alias("slice")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    found = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in slices.toLocalIterator():
        start = (row["slice"] - 1) * len(row["bits"])
        found[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return found


def _set_bits(bits: np.ndarray, first: np.ndarray) -> np.ndarray:
    quotients = first >> np.uint64(64 - MAP_BITS)
    return (bits[quotients >> np.uint64(3)] >> (quotients & np.uint64(7)).astype(np.uint8)) & 1 == 1


def count_phrases(texts: DataFrame, size: int, min_count: int, frequent: np.ndarray, salt: int, part_bits: int) -> DataFrame:
    """``gram`` (ids of ``size`` words), its count ``f`` and ``quotient`` for all that occur often enough.

    ``frequent`` maps the phrases of one word less that do. A phrase can't occur more often
    than its parts, so those with a part outside the map aren't counted. A rare part that
    shares a quotient with a frequent one only costs time: counts are exact.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def grams(ids: np.ndarray) -> np.ndarray:
        shorter = np.lib.stride_tricks.sliding_window_view(ids, size - 1).T
        may = _set_bits(shared.value, shorter[0] + _shift(shorter)) & (shorter != 0).all(axis=0)
        starts = np.flatnonzero(may[:-1] & may[1:])
        return np.vstack([ids[starts + at] for at in range(size)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        known: dict[str, WordIds] = {}
        held, waiting = [], 0
        for lang, words in _blocks(batches):
            if lang not in known and len(known) > 20:
                known.clear()
            ids = known.setdefault(lang, WordIds(lang, salt))
            numbers = np.fromiter(map(ids.__getitem__, words), np.uint64, len(words))
            if len(numbers) < size:
                continue
            keys = permuted(grams(numbers))
            held.append((keys, np.ones(keys.shape[1], np.int64)))
            waiting += keys.shape[1]
            if waiting > KEPT_GRAMS:
                held = [summed(*(np.concatenate(c, axis=-1) for c in zip(*held)))]
                waiting = held[0][0].shape[1]
                if waiting > KEPT_GRAMS // 2:
                    yield from _filters(*held[0], part_bits)
                    held, waiting = [], 0
        if waiting:
            yield from _filters(*summed(*(np.concatenate(c, axis=-1) for c in zip(*held))), part_bits)

    def often(held: list[dict]) -> dict:
        keys, counts = summed(*(np.concatenate(c, axis=-1) for c in zip(*(unpacked(row, part_bits) for row in held))))
        keys, counts = keys[:, counts >= min_count], counts[counts >= min_count]
        return {"gram": list(restored(keys).view(np.int64).T), "f": counts,
                "quotient": (keys[0] >> np.uint64(64 - MAP_BITS)).astype(np.int64)}

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["part"] != row["part"]:
                    yield often(held)
                    held = []
                held.append(row)
        if held:
            yield often(held)

    filters = map_arrow(texts, FILTER, count).repartition(1 << part_bits, "part").sortWithinPartitions("part")
    return stored(map_arrow(filters, columns(gram="array<bigint>", f="bigint", quotient="bigint"), merge), "phrases")


def _scored(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every phrase with its weakest cut: ``gram``, ``f``, ``lang``, ``cut`` (score, k, l, r)."""
    counts = phrases.select("gram", "f", F.lit(None).cast("string").alias("lang")).unionByName(
        words.select(F.array("id").alias("gram"), F.col("n").alias("f"), "lang"))
    cuts = phrases.select("gram", "f", F.explode(F.sequence(F.lit(1), F.size("gram") - 1)).alias("k")).select(
        "gram", "f", "k", F.slice("gram", F.lit(1), F.col("k")).alias("first"),
        F.slice("gram", F.col("k") + 1, F.size("gram") - F.col("k")).alias("rest"))
    both = (cuts.join(counts.select(F.col("gram").alias("first"), F.col("f").alias("l"), "lang"), "first")
            .join(counts.select(F.col("gram").alias("rest"), F.col("f").alias("r")), "rest"))
    score = F.expr("(cast(f as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    return both.groupBy("gram", "f").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.max("lang").alias("lang"))


def _covering(phrases: DataFrame, shortest: int = 2) -> DataFrame:
    """``gram`` and the count of the most frequent longer phrase that holds its words in a row."""
    size = F.size("gram")
    inner = F.flatten(F.transform(F.sequence(F.lit(shortest), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("gram", start, length))))
    return phrases.where(size > shortest).select(F.explode(inner).alias("gram"), "f").groupBy("gram").agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30,
                 longest: int = 4, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` collocations of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; a phrase is
    2 to ``longest`` words in a row within a piece that occur at least ``min_count`` times
    (``a``). It is cut in two where ``2,000,000 a / (l + r)``, rounded down, is least; ``l``
    and ``r`` count the halves and ``n`` all words of the language. A phrase goes if a
    longer one that holds it occurs ``covered_percent`` percent as often. Ranks follow the
    score, then ``a``, then the phrase in byte order.

    A null text is empty, a null language is ``und``. An empty table gives an empty result.
    The texts are read once for each length of phrase. Tasks count n-grams in sorted
    filters, which are split by quotient and merged, so a phrase that fills a third of the
    corpus reaches its part as one counter per filter.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"))
    part_bits = (parts(text_bytes(texts, "text"), BYTES_PER_PART) - 1).bit_length()
    words = count_words(texts)
    salt = words.select("salt").first()
    often = words.where(F.col("n") >= min_count)
    frequent = _frequent_map(often.select(F.shiftrightunsigned("id", 64 - MAP_BITS).alias("quotient")))
    phrases = None
    for size in range(2, longest + 1):
        found = count_phrases(texts, size, min_count, frequent, salt["salt"] if salt else 0, part_bits)
        frequent = _frequent_map(found)
        phrases = found if phrases is None else phrases.unionByName(found)

    covering = _covering(phrases)
    scored = _scored(often, phrases).join(covering, "gram", "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("f").cast("decimal(20, 0)") * covered_percent))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"))
    leading = stored(scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place"), "collocations")
    spelt = (leading.select("gram", F.posexplode("gram").alias("at", "id")).join(words.select("id", "word"), "id")
             .groupBy("gram").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("gram", F.array_join(F.col("words")["word"], " ").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    return leading.join(spelt, "gram").join(totals, "lang").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= top).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("f").alias("a"),
                                     "cut.l", "cut.r", "n", "cut.score")
