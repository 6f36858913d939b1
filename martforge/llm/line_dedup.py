"""Fuzzy line deduplication by MinHash, with DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.common import checkpointed, stored
from martforge.llm.components import connected_components

#: UTF-16 units in a shingle; one starts at every position of a line.
SHINGLE = 5
#: Bits that choose where on the ring of hashes a band starts, and hashes in a band.
START_BITS = 4
BAND = 6
#: Lines of each band that meet all others in the first round, and how that number grows.
LEADERS = 4
GROWTH = 16
#: Words of 64 bits in the sketch of a line, and lines of one band that are compared in one piece.
WORDS = 16
PIECE = 4096
#: Bits of the map that marks lines: 2**27 bits are 16 MB, however large the corpus.
MAP_BITS = 27


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where a lambda needs it for each element."""
    return F.get(F.transform(F.array(value), use), 0)


def _hashes(line: Column) -> Column:
    """A hash of the character shingle at each position of a line. A shorter line is one shingle."""
    return _let(F.encode(line, "UTF-16BE"), lambda units: F.transform(
        F.sequence(F.lit(1), F.greatest(F.octet_length(units) - (2 * SHINGLE - 1), F.lit(1)), F.lit(2)),
        lambda at: F.xxhash64(F.substring(units, at, 2 * SHINGLE))))


def _shingles(line: Column) -> Column:
    """Hashes of the different character shingles of a line, in ascending order."""
    return F.sort_array(F.array_distinct(_hashes(line)))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``line_no`` (from 0), ``line`` of all lines that aren't blank, and ``key``, their hash."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("key", F.xxhash64("line"))


def _with_mark(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``lines`` with ``marked``: true where ``key`` is one of ``keys``, and for few others.

    The keys travel as a bit map of a fixed size. Over very large corpora it fills up and
    marks more of the others.
    """
    bit = F.pmod("key", F.lit(1 << MAP_BITS)) + 1
    piece, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bits = keys.groupBy(piece.alias("piece")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    return lines.join(F.broadcast(bits), piece == F.col("piece"), "left").select(
        *lines.columns, F.coalesce(marked, F.lit(False)).alias("marked"))


def _bands(lines: DataFrame) -> DataFrame:
    """``key`` and ``band``, the MinHash bands of lines: from each of 16 even starts on a line's ring of hashes, the next ``BAND`` shingles.

    Two lines agree in a band if those shingles are common to both: with the similarity to
    the power ``BAND``, whatever the length of the lines. A start without a shingle before
    the next start has the band of that one.
    """
    starts = [start << (64 - START_BITS) for start in range(-(1 << START_BITS - 1), 1 << START_BITS - 1)]
    # generated rows hold the arrays, so that each is computed once
    rings = lines.select("key", F.explode(F.array(_shingles(F.col("line")))).alias("ring"))
    rings = rings.select("key", F.size("ring").alias("n"), F.inline(F.array(F.struct(
        F.concat("ring", F.slice("ring", 1, BAND - 1)).alias("closed"),
        F.sort_array(F.concat("ring", F.array(*(F.lit(start).cast("long") for start in starts)))).alias("merged")))))
    # the shingles before a start are what stands before it in the merged order, without the earlier starts
    before = [F.array_position("merged", F.lit(start).cast("long")) - 1 - earlier for earlier, start in enumerate(starts)]
    at = F.explode(F.array_distinct(F.array(*(F.pmod(count, "n") + 1 for count in before)))).alias("at")
    return rings.select("key", "closed", at).select("key", F.xxhash64(F.slice("closed", F.col("at").cast("int"), BAND)).alias("band"))


def _sketches(texts: DataFrame) -> DataFrame:
    """``key``, ``size`` (number of different shingles) and ``odd``: bits that are 1 where an odd number of them falls.

    The bits in which two sketches differ are never more than the shingles that only one of the lines has.
    """
    shingles = texts.select("key", F.explode(F.array_distinct(_hashes(F.col("line")))).alias("h"))
    word, bit = F.pmod("h", F.lit(WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright("h", 8), F.lit(64)).cast("int"))
    return shingles.groupBy("key").agg(F.count("*").alias("size"), *(
        F.bit_xor(F.when(word == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in range(WORDS))).select(
        "key", "size", F.array(*(f"w{w}" for w in range(WORDS))).alias("odd"))


def _may_be_alike(similarity: float) -> Column:
    """Whether the sketches (``odd``, ``size`` and ``other_odd``, ``other_size``) leave it open that two lines are alike.

    Alike lines differ in at most (1 - s) / (1 + s) of the sum of their shingles, so none of them is ruled out.
    """
    differ = sum((F.bit_count(F.col("odd")[w].bitwiseXOR(F.col("other_odd")[w])) for w in range(WORDS)), F.lit(0))
    return differ <= (F.col("size") + F.col("other_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6


def _shared(members: DataFrame) -> DataFrame:
    """Those members (``band``, ``key``, ``joined``) whose band holds lines that aren't joined yet."""
    several = members.groupBy("band").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low < high")
    return members.join(several.select("band"), "band", "left_semi")


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs of lines (``key``, ``other``) whose shingles are similar enough, as ``a < b``.

    ``joined`` and ``apart``, the groups that the two are in so far, come along as ``low`` and ``high``.
    """
    pairs = pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b"),
                         F.least("joined", "apart").alias("low"), F.greatest("joined", "apart").alias("high")).distinct()
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("left")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("line").alias("right")), "b"))
    # a generated row holds the hashes, so that they are computed once for both counts
    both = both.select("a", "b", "low", "high", F.inline(F.array(F.struct(
        _hashes(F.col("left")).alias("left"), _hashes(F.col("right")).alias("right")))))
    enough = F.size(F.array_intersect("left", "right")) >= similarity * F.size(F.array_union("left", "right"))
    return checkpointed(both.where(enough).select("a", "b", "low", "high"))


def _links(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame | None:
    """Links that join all alike lines which share a band (``members``: ``band``, ``key``); None if there are none.

    In each round a few lines of a band, its leaders, meet all lines that aren't joined to
    them, and so does the line that most leaders resemble: versions of one original join
    through it at once. Leaders then leave the band. It is done when what is left is one
    group; as long as it isn't, there are more leaders each time, in the end all lines. So
    no pair is left out, but few are compared where lines are alike.

    Lines that still share a band after the first round are mostly unlike. From then on their
    sketches are compared first, which rules out most pairs and no alike ones. Very large
    bands are compared in pieces. Groups are carried from round to round: each round joins
    only the groups that its own links connect.
    """
    order = F.xxhash64("key", F.lit(1)).bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE)
    members = members.join(sizes, "band").select(
        "band", "key", (order * F.col("n")).alias("turn"), F.col("key").alias("joined"), pieces.alias("pieces"))
    links, leaders, sketch = None, LEADERS, []
    while True:
        members = _shared(members)
        if links is not None and not sketch:
            members = checkpointed(members)
            sketches = _sketches(texts.join(members.select("key").distinct(), "key", "left_semi"))
            members, sketch = members.join(sketches, "key"), ["size", "odd"]
        members = checkpointed(members)
        if members.isEmpty():
            return links
        others = members.select("band", F.pmod(F.xxhash64("key"), "pieces").alias("piece"), F.col("key").alias("other"),
                                F.col("turn").alias("later"), F.col("joined").alias("apart"), *(F.col(c).alias(f"other_{c}") for c in sketch))
        open_pair = (F.col("joined") != F.col("apart")) & (_may_be_alike(similarity) if sketch else F.lit(True))

        def met(some: DataFrame, others: DataFrame, pair: Column) -> DataFrame:
            some = some.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
            return _alike(some.join(others, ["band", "piece"]).where(open_pair & pair), texts, similarity)

        left = members.where(F.col("turn") >= leaders)
        found = met(members.where(F.col("turn") < leaders), others, F.struct("turn", "key") < F.struct("later", "other"))
        if not left.isEmpty():
            degree = found.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("degree"))
            middle = left.join(degree, "key").groupBy("band").agg(
                F.max_by(F.struct("key", "joined", "pieces", *sketch), F.struct("degree", "key")).alias("m")).select("band", "m.*")
            found = found.unionByName(met(middle, others.where(F.col("later") >= leaders), F.col("key") != F.col("other")))
        links = found.select("a", "b") if links is None else links.unionByName(found.select("a", "b"))
        groups = connected_components(found.select(F.col("low").alias("a"), F.col("high").alias("b")))
        members = left.join(groups, left["joined"] == groups["node"], "left").select(
            "band", "key", "turn", F.coalesce("component", "joined").alias("joined"), "pieces", *sketch)
        leaders *= GROWTH


def line_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Every line that isn't blank, with the line that stays for it.

    Returns the id, ``line_no`` (from 0), ``group_id``, ``group_size`` (distinct lines),
    ``keep_id`` and ``keep_line`` (where the group's first line stands: smallest id, then
    smallest number), and ``kept``.

    Equal lines are one. Others are alike if the Jaccard similarity of their character
    shingles, taken at every position of the whole line, reaches ``similarity``. Lines meet
    in MinHash bands, and each pair that meets is verified on all shingles. Groups are the
    components of alike lines. A null or blank text has no lines. Rows that repeat an id
    count as one document.
    """
    lines = _lines(docs, id_col, text_col)
    placed = stored(lines.select("id", "line_no", "key"), "lines")
    lines = lines.select("key", "line")
    repeated = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    marked = _with_mark(lines, repeated)
    # only lines that may have copies are moved to find them; most are read where they stand
    different = marked.where(~F.col("marked")).unionByName(marked.where("marked").dropDuplicates(["key"]))
    in_band = Window.partitionBy("band")
    members = stored(_bands(different).select("key", "band", F.count("*").over(in_band).alias("lines")).where("lines > 1").select("key", "band"), "bands")
    texts = stored(_with_mark(lines, members).where("marked").select("key", "line").dropDuplicates(["key"]), "texts")
    links = _links(members, texts, similarity)
    if links is None:
        links = members.select(F.col("key").alias("a"), F.col("key").alias("b")).limit(0)
    groups = connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("group_id"))

    first = placed.groupBy("key").agg(F.min(F.struct("id", "line_no")).alias("first")).join(groups, "key", "left").withColumn(
        "group_id", F.coalesce("group_id", "key"))
    kept = first.groupBy("group_id").agg(F.min("first").alias("keep"), F.count("*").alias("group_size"))
    stays = first.select("key", "group_id").join(kept, "group_id")
    return placed.join(stays, "key").select(
        F.col("id").alias(id_col), "line_no", "group_id", "group_size", F.col("keep.id").alias("keep_id"),
        F.col("keep.line_no").alias("keep_line"),
        ((F.col("id") == F.col("keep.id")) & (F.col("line_no") == F.col("keep.line_no"))).alias("kept"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with one line of each group left, where it stands first.

    All columns stay. Blank lines stay where they are in a text of which something is
    left; a document that loses its last line goes.
    """
    gone = line_groups(docs, id_col, text_col, similarity).where(~F.col("kept")).groupBy(F.col(id_col).alias("__id")).agg(
        F.collect_set("line_no").alias("__gone"))
    joined = docs.join(gone, docs[id_col] == gone["__id"], "left")
    left = F.filter(F.split(docs[text_col], "\n"), lambda line, at: ~F.array_contains("__gone", at))
    text = F.when(F.col("__gone").isNull(), docs[text_col]).otherwise(F.array_join(left, "\n"))
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns), "__gone").where(
        F.col("__gone").isNull() | F.col(text_col).rlike(r"\S")).drop("__gone")
