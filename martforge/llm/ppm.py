"""Prediction by partial matching: a byte-context trie with escapes and symbol exclusion."""

from __future__ import annotations

import numpy as np

#: Ends a text, and stands before its first byte as context.
END = 10
#: What each byte that a context has seen gives to the escape.
DISCOUNT = 0.5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def grams(text: bytes, order: int) -> np.ndarray:
    """Each byte of ``text`` and of its end, packed with the ``order`` bytes before it (the byte itself lowest)."""
    data = np.frombuffer(bytes([END]) * order + text + bytes([END]), np.uint8)
    packed = np.zeros(len(data) - order, np.uint64)
    for at in range(order + 1):
        packed <<= np.uint64(8)
        packed |= data[at:at + len(packed)]
    return packed


def shorter(packed: np.ndarray, seen: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Packed bytes with only so many bytes of context as ``orders`` says, and how often each was seen."""
    counts = []
    for order in orders:
        keys, place = np.unique(packed & np.uint64((1 << (8 * (order + 1))) - 1), return_inverse=True)
        counts.append((keys, np.bincount(place, seen, len(keys))))
    return counts


class Lookup:
    """An open-addressing table from packed bytes to a row number, searched for whole arrays."""

    def __init__(self, keys: np.ndarray) -> None:
        self.shift = np.uint64(64 - max(4, int(2 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), np.uint64(2**64 - 1))
        self.rows = np.full(len(self.keys), -1, np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.rows[at] < 0
            self.rows[at[free]] = left[free]
            placed = self.rows[at] == left
            self.keys[at[placed]] = keys[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * MULTIPLIER) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where there is none."""
        at = self._slots(keys)
        rows = np.where(self.keys[at] == keys, self.rows[at], -2)
        open_ = np.flatnonzero((rows == -2) & (self.rows[at] >= 0))
        at = at[open_]
        while len(open_):
            at = (at + 1) % len(self.keys)
            hit = self.keys[at] == keys[open_]
            rows[open_[hit]] = self.rows[at[hit]]
            more = ~hit & (self.rows[at] >= 0)
            open_, at = open_[more], at[more]
        return np.maximum(rows, -1)


class Trie:
    """Log10 probabilities of bytes after their contexts, pretrained from counts.

    ``counts[k]`` has packed bytes (``k`` of context, then the byte) and how often each
    was seen. A byte is looked for after the longest context in the trie. If it isn't
    there, the model escapes to the context that is one byte shorter, where the bytes
    seen in the longer one are excluded; what no context holds is uniform. The weight of
    an escape is ``DISCOUNT`` for each different byte seen, taken from its count. Of each
    context all bytes have to be there, and after them the same bytes in shorter contexts.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.order = len(counts) - 1
        self.symbols, self.contexts, self.count_logs, self.first_logs = [], [], [], []
        self.escape, self.parent_total, self.parent_escape = [], [], []
        below_counts = below_lookup = below_totals = below_kinds = None
        for order, (keys, seen) in enumerate(counts):
            sort = np.argsort(keys)
            keys, seen = keys[sort], seen[sort].astype(np.float64)
            context, owner, kinds = np.unique(keys >> np.uint64(8), return_inverse=True, return_counts=True)
            total = np.bincount(owner, seen, len(context))
            if order:
                # the same bytes after the context that is one byte shorter: excluded there after an escape
                same = below_lookup.find(keys & np.uint64((1 << (8 * order)) - 1))
                parent = self.contexts[-1].find(context & np.uint64((1 << (8 * (order - 1))) - 1))
                left = below_totals[parent] - np.bincount(owner, below_counts[same], len(context))
                free = DISCOUNT * (below_kinds[parent] - kinds)
                left, free = (np.where(left > 0, x, 1) for x in (left, free))
                self.parent_total.append(np.log10(left))
                self.parent_escape.append(np.log10(free / left))
            else:
                self.parent_total.append(None)
                self.parent_escape.append(None)
            self.symbols.append(Lookup(keys))
            self.contexts.append(Lookup(context))
            self.count_logs.append(np.log10(seen - DISCOUNT))
            self.first_logs.append(np.append(self.count_logs[-1] - np.log10(total)[owner], 0))
            self.escape.append(np.log10(DISCOUNT * kinds / total))
            below_counts, below_lookup, below_totals, below_kinds = seen, self.symbols[-1], total, kinds
        self.unseen = -np.log10(max(1, 256 - len(counts[0][0])))

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """The log10 probability of each packed byte (see ``grams``)."""
        row = self.symbols[self.order].find(packed)
        result = np.where(row >= 0, self.first_logs[self.order][row], 0).astype(np.float64)
        left = np.flatnonzero(row < 0)
        packed = packed[left]
        above = np.full(len(left), -1)
        for order in range(self.order, -1, -1):
            if order < self.order:
                packed = packed & np.uint64((1 << (8 * (order + 1))) - 1)
                row = self.symbols[order].find(packed)
                hit = row >= 0
                fresh = hit & (above < 0)
                result[left[fresh]] += self.first_logs[order][row[fresh]]
                after = hit & (above >= 0)
                result[left[after]] += self.count_logs[order][row[after]] - self.parent_total[order + 1][above[after]]
                left, packed, above = left[~hit], packed[~hit], above[~hit]
            context = self.contexts[order].find(packed >> np.uint64(8))
            fresh = (context >= 0) & (above < 0)
            result[left[fresh]] += self.escape[order][context[fresh]]
            if order < self.order:
                after = above >= 0
                result[left[after]] += self.parent_escape[order + 1][above[after]]
            above = context
        result[left] += self.unseen
        return result
