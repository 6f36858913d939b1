"""Repair of broken conversations by the cheapest edits, found by a Viterbi search in parallel chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.common import columns, map_arrow, parts, stored, text_bytes

#: What stands before the next turn: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with the role that is due in each state.
DUE = [USER, USER, ASSISTANT, USER]
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: States that a turn may lead to if it keeps its role, by the role's first letter.
KEEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
DELETE, INSERT, RETITLE, TRUNCATED = 3, 2, 2, 1
#: Costs of ending a conversation in each state: a user turn lacks its answer.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: What a chunk assumes of the turns after it before it knows better.
ASSUMED = (0, 0, 0, 0)

#: Turns of one conversation in a chunk: 2 to this power.
CHUNK_BITS = 16
BYTES_PER_PART = 16 << 20
#: Bytes that may surround a text without being part of it.
SPACES = " \t\n\x0b\x0c\r"


@lru_cache(None)
def _costs(after: tuple, turn: str) -> tuple:
    """The cheapest costs from before a turn to the end, for each state, given those after it.

    ``turn`` is the first letter of its role (``x``: none that is known), in upper case if the
    text breaks off; ``b`` and ``d`` are blank and repeated turns, which have to go.
    """
    keeps, extra = KEEPS.get(turn.lower(), {}), TRUNCATED * turn.isupper()
    own = [DELETE + after[state] for state in range(4)]
    if turn not in "bd":
        for state in range(4):
            own[state] = min(own[state], RETITLE + extra + after[DUE[state]])
            if state in keeps:
                own[state] = min(own[state], extra + after[keeps[state]])
    user, assistant = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
    return min(own[START], INSERT + user), min(own[SYSTEM], INSERT + user), user, assistant


@lru_cache(None)
def _before(after: tuple, turn: str) -> tuple:
    """``_costs`` less their minimum: only differences between states matter to the choice of edits."""
    costs = _costs(after, turn)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(None)
def _edits(after: tuple, turn: str, state: int) -> tuple[str, int]:
    """The cheapest edits up to and including a turn, and the state they lead to.

    Of equally cheap ones the first in the alphabet (Delete, Insert, Keep, Rerole).
    """
    costs, edits, extra = _costs(after, turn), "", TRUNCATED * turn.isupper()
    while True:
        if costs[state] == DELETE + after[state]:
            return edits + "D", state
        if costs[state] == INSERT + costs[DUE[state]]:
            edits, state = edits + "I", DUE[state]
            continue
        kept = KEEPS.get(turn.lower(), {}).get(state)
        if kept is not None and costs[state] == extra + after[kept]:
            return edits + "K", kept
        return edits + "R", DUE[state]


def costs_before(turns: str, after: tuple) -> tuple:
    """The costs before a run of turns, given those after it."""
    for turn in reversed(turns):
        after = _before(after, turn)
    return after


def cheapest_edits(turns: str, after: tuple, state: int, last: bool) -> tuple[str, int]:
    """The edits of a run of turns that starts in ``state``, and the state after it."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(_before(costs[-1], turn))
    edits = []
    for at, turn in enumerate(turns):
        some, state = _edits(costs[-2 - at], turn, state)
        edits.append(some)
    while last and AT_END[state]:
        edits.append("I")
        state = DUE[state]
    return "".join(edits), state


def ordered_turns(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns with ``place``, a number that ascends in the order of each conversation.

    They are ordered by range, so a conversation of any length is spread over tasks.
    Turns with one number are ordered by role and text.
    """
    rows = conversations.select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("copy"))
    order = ["conv", F.asc_nulls_first("turn"), "role", "text", "copy"]
    pieces = parts(text_bytes(rows, "text"), BYTES_PER_PART)
    return stored(rows.repartitionByRange(pieces, *order).sortWithinPartitions(*order).drop("copy").withColumn(
        "place", F.monotonically_increasing_id()), "turns").withColumn("chunk", F.shiftright("place", CHUNK_BITS))


def _chunks(turns: DataFrame) -> DataFrame:
    """``conv``, ``chunk`` and ``turns``, a letter for each turn, with the chunks before and after it."""
    trimmed = F.expr(f"trim(TRAILING '{SPACES}' FROM text)")
    initial = F.when(F.substring("role", 1, 1).isin(*KEEPS), F.substring("role", 1, 1)).otherwise("x")
    letter = F.when(trimmed == "", "b").when(F.substring(trimmed, -1, 1).isin(*".!?"), initial).otherwise(F.upper(initial))
    letters = turns.select("conv", "chunk", "place", letter.alias("letter"))
    first = turns.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select(
        "conv", F.shiftright("place", CHUNK_BITS).alias("chunk"), "place", F.lit("").alias("letter"))
    gathered = letters.unionByName(first).groupBy("conv", "chunk").agg(F.collect_list(F.struct("place", "letter")).alias("found"))

    def join_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            chunks = []
            for found in batch["found"].to_pylist():
                new, text = None, []
                for place, letter in sorted((row["place"], row["letter"]) for row in found):
                    if not letter:
                        new = place
                    else:
                        text.append(letter if letter == "b" or place == new else "d")
                chunks.append("".join(text))
            yield {"conv": batch["conv"], "chunk": batch["chunk"], "turns": chunks}

    schema = columns(conv=turns.schema["conv"].dataType, chunk="bigint", turns="string")
    in_order = Window.partitionBy("conv").orderBy("chunk")
    return stored(map_arrow(gathered, schema, join_letters).withColumns({
        "earlier": F.lag("chunk").over(in_order), "later": F.lead("chunk").over(in_order)}), "turn-chunks")


def _stitched(chunks: DataFrame, neighbour: str, given: str, found: str, run: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run all chunks, and again those that were ``given`` something else than their neighbour ``found``.

    Ends when all agree. A changed chunk reruns its neighbour only if the change reaches
    that far, and costs that differ by a constant are the same; so this mostly takes two passes.
    """
    done = stored(run(chunks), "chunk-pass")
    while True:
        parted = done.where(F.col("earlier").isNotNull() | F.col("later").isNotNull())
        told = parted.select(F.col("conv").alias("of"), F.col("chunk").alias("by"), F.col(found).alias("told"))
        stale = stored(parted.join(told, F.col("conv").eqNullSafe(F.col("of")) & (F.col(neighbour) == F.col("by"))).where(
            F.col("told") != F.col(given)).withColumn(given, F.col("told")).select(chunks.columns), "chunk-stale")
        if stale.isEmpty():
            return done
        old = stale.select(F.col("conv").alias("of"), F.col("chunk").alias("by"))
        left = done.join(old, F.col("conv").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("by")), "left_anti")
        done = stored(left.unionByName(run(stale)), "chunk-pass")


def _chunk_edits(chunks: DataFrame) -> DataFrame:
    """``edits`` of every chunk and the ``state`` it starts in."""
    def backward(some: DataFrame) -> DataFrame:
        names = some.columns

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                yield {name: batch[name] for name in names} | {
                    "before": [costs_before(t, tuple(after)) for t, after in zip(batch["turns"].to_pylist(), batch["after"].to_pylist())]}
        return map_arrow(some, columns(**{f.name: f.dataType for f in some.schema}, before="array<int>"), step)

    def forward(some: DataFrame) -> DataFrame:
        names = some.columns

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                found = [cheapest_edits(t, tuple(after), state, later is None) for t, after, state, later in zip(
                    *(batch[name].to_pylist() for name in ("turns", "after", "state", "later")))]
                yield {name: batch[name] for name in names} | {
                    "edits": [e for e, _ in found], "left_in": [s for _, s in found]}
        return map_arrow(some, columns(**{f.name: f.dataType for f in some.schema}, edits="string", left_in="int"), step)

    ends = F.when(F.col("later").isNull(), F.array(*map(F.lit, AT_END))).otherwise(F.array(*map(F.lit, ASSUMED)))
    costed = _stitched(chunks.withColumn("after", ends), "later", "after", "before", backward).drop("before")
    return _stitched(costed.withColumn("state", F.lit(START)), "earlier", "state", "left_in", forward)


def conversation_edits(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """Every edit that repairs the conversations, in order of ``place``, then ``step``.

    A repaired conversation is empty, or an optional system turn and then user and assistant
    turns in turn. ``edit`` is K (keep, free), R (give the role that is due, 2), D (delete,
    3) or I (insert an empty turn, 2); of the cheapest repairs the first in the alphabet is
    chosen. ``fault`` is the first that applies: ``blank`` (no text), ``duplicate`` (role and text
    occur earlier in the conversation) or ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``);
    the first two have to go, and keeping the third costs 1. ``cost`` is that of the edit.

    ``role`` and ``text`` are those after the edit, ``old_role`` and ``turn`` those before. What isn't
    deleted is the repaired conversation. Null roles and texts count as one space; turns
    without a number come first. Rows with a null id are one conversation; an empty table
    gives an empty result.
    """
    turns = ordered_turns(conversations, id_col, turn_col, role_col, text_col)
    edits = _chunk_edits(_chunks(turns))
    nothing = F.lit(None)
    both = turns.withColumns({"turns": nothing.cast("string"), "edits": nothing.cast("string"), "state": nothing.cast("int")}).unionByName(
        edits.select("conv", "chunk", "turns", "edits", "state"), allowMissingColumns=True)
    schema = columns(conv=turns.schema["conv"].dataType, place="bigint", step="int", edit="string", cost="int", fault="string",
                     turn=turns.schema["turn"].dataType, old_role="string", role="string", text="string")
    faults = {"b": "blank", "d": "duplicate"}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        conv, place, letters, left, at, state = None, 0, iter(""), "", 0, START

        def inserted(until_turn: bool) -> Iterator[tuple]:
            nonlocal left, at, state
            step = 0 if until_turn else 10
            while left[at:at + 1] == "I":
                state, at, step = DUE[state], at + 1, step + 1
                yield conv, place, step, "I", INSERT, None, None, None, ROLES[state], ""

        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                if row["edits"] is not None:
                    out += inserted(False)
                    conv, letters, left, at, state = row["conv"], iter(row["turns"]), row["edits"], 0, row["state"]
                    continue
                place, letter = row["place"], next(letters)
                out += inserted(True)
                edit, at, cost = left[at], at + 1, TRUNCATED * letter.isupper()
                role, text = row["role"], row["text"]
                if edit == "D":
                    cost, role, text = DELETE, None, None
                elif edit == "R":
                    state, cost = DUE[state], cost + RETITLE
                    role = ROLES[state]
                else:
                    state = KEEPS[letter.lower()][state]
                fault = "truncated" if letter.isupper() else faults.get(letter)
                out.append((conv, place, 9, edit, cost, fault, row["turn"], row["role"], role, text))
            if out:
                yield dict(zip(schema.names, zip(*out)))
        if out := list(inserted(False)):
            yield dict(zip(schema.names, zip(*out)))

    return map_arrow(both.repartition("conv", "chunk").sortWithinPartitions("conv", "chunk", F.asc_nulls_first("place")),
                     schema, apply).withColumnRenamed("conv", id_col)


class Summary:
    """What the edits of one conversation, added in their order, amount to."""

    def __init__(self, conv) -> None:
        self.conv, self.faults, self.illegal, self.cost = conv, dict.fromkeys(("blank", "duplicate", "truncated", None), 0), 0, 0
        self.first = self.last = None
        self.numbers = 0
        self.audit: list[str] = []
        self.hash, self.empty, self.role = sha256(), True, None

    def add(self, row: dict) -> None:
        self.audit.append(row["edit"])
        self.cost += row["cost"]
        if row["edit"] != "D":
            self.hash.update(f"{'' if self.empty else '\n'}{row['role']}:{row['text']}".encode())
            self.empty = False
        if row["edit"] == "I":
            return
        self.faults[row["fault"]] += 1
        if self.role is not None:
            self.illegal += self.role[:1] + row["old_role"][:1] not in ("su", "ua", "au")
        self.role = row["old_role"]
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.numbers == 0 else self.first
            self.last, self.numbers = row["turn"], self.numbers + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, "".join(self.audit), self.hash.hexdigest())


def repair_report(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the ``cost`` of its repair and what comes out.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the faulty turns, and
    ``illegal`` neighbours other than system-user, user-assistant and assistant-user.
    ``audit`` lists the edits (see ``conversation_edits``) and ``repaired_sha256`` is the hash of the
    repaired turns as ``role:text`` lines. Edits are summed up one by one as they arrive, so a
    long conversation takes no more memory than its list of edits.
    """
    edits = conversation_edits(conversations, id_col, turn_col, role_col, text_col).withColumnRenamed(id_col, "conv")
    schema = columns(conv=edits.schema["conv"].dataType, gaps="bigint", blank="bigint", duplicate="bigint", truncated="bigint",
                     illegal="bigint", cost="bigint", audit="string", repaired_sha256="string")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current.conv != row["conv"]:
                    if current is not None:
                        done.append(current.row())
                    current = Summary(row["conv"])
                current.add(row)
            if done:
                yield dict(zip(schema.names, zip(*done)))
        if current is not None:
            yield dict(zip(schema.names, zip(current.row())))

    return map_arrow(edits.repartition("conv").sortWithinPartitions("conv", "place", "step"), schema, summarise).withColumnRenamed("conv", id_col)
