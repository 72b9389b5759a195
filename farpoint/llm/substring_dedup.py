"""Remove long repeated byte strings, found by a run-length compressed Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import recurrence as rc
from farpoint.llm import texts as tx

GRAM = 200


class RunIndex:
    """The transform's runs over several texts, with match lengths sampled at the ends of runs.

    Where a run goes on, the suffix one byte further matches its neighbour one
    byte less, so the lengths at the runs' ends give those of all suffixes in one
    pass over the text.
    """

    PACK = 7

    def __init__(self, texts: list[bytes]) -> None:
        lengths = np.array([len(t) for t in texts])
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.starts = np.cumsum(lengths) - lengths
        self.left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(self.data))
        self.packed = self._pack()
        order = self._sort(int(lengths.max()))
        before = self.data[order - 1].astype(np.int16)
        before[self.left[order] == np.repeat(lengths, lengths)[order]] = -1
        ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
        self.run_ends = order[ends], order[ends + 1]
        self.lengths = self._common(*self.run_ends)

    def _pack(self) -> np.ndarray:
        """The next PACK bytes of each suffix in 9 bits each; 0 is the end of its text."""
        out = np.zeros(len(self.data), np.int64)
        for i in range(self.PACK):
            out <<= 9
            out[: len(out) - i] += np.where(self.left[: len(out) - i] > i, self.data[i:].astype(np.int64) + 1, 0)
        return out

    def _sort(self, depth: int) -> np.ndarray:
        """Suffixes in order, by doubling the bytes compared until they reach ``depth``."""
        keys, reach = self.packed, self.PACK
        while True:
            order = np.argsort(keys, kind="stable")
            if reach >= depth:
                return order
            ranked = keys[order]
            ranks = np.empty(len(keys), np.int64)
            ranks[order] = np.cumsum(np.diff(ranked, prepend=ranked[:1] - 1) != 0)
            further = np.zeros(len(keys), np.int64)
            further[: len(keys) - reach] = ranks[reach:]
            keys = ranks << 32 | np.where(self.left > reach, further, 0)
            reach *= 2

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes a[i] and b[i]."""
        out, most = np.zeros(len(a), np.int64), np.minimum(self.left[a], self.left[b])
        open_ = np.arange(len(a))
        while len(open_):
            x, y = self.packed[a[open_] + out[open_]], self.packed[b[open_] + out[open_]]
            same = x == y
            differ = open_[~same]
            bits = np.floor(np.log2((x ^ y)[~same].astype(np.float64))).astype(np.int64)
            out[differ] += (self.PACK * 9 - 1 - np.minimum(bits, self.PACK * 9 - 1)) // 9
            open_ = open_[same]
            out[open_] += self.PACK
            open_ = open_[out[open_] < most[open_]]
        return np.minimum(out, most)

    def matches(self) -> np.ndarray:
        """For each byte, how long the text from there matches another suffix."""
        places = np.arange(len(self.data))
        best = np.zeros(len(self.data), np.int64)
        for ends in self.run_ends:
            reach = np.zeros(len(self.data), np.int64)
            reach[ends] = self.lengths + ends
            best = np.maximum(best, np.maximum.accumulate(reach) - places)
        return best


def remove_repeats(docs: DataFrame, keep: list[str], text: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere in the corpus.

    Texts are UTF-8 bytes; a string lies within one text, may overlap its repeat,
    and is judged on the input.  All copies go, the first one too.  Returns the
    ``keep`` columns, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept`` (binary: the other bytes).  A null text counts as empty; a
    repeated row is a repeat of its text.
    """

    def units(texts: pa.LargeStringArray) -> rc.Units:
        data, offsets = tx.raw(texts)
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        return rc.Units(tx._BYTE_VALUES[data], left, offsets, lambda a, b: data[a:b].tobytes())

    def solve(found: rc.Found) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        index = RunIndex(found.body)
        repeated = (index.left >= length) & (index.matches() >= length)
        edges = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
        # stretches end with windows that don't fit, so no run goes from one into the next
        lo, hi = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
        row = np.searchsorted(index.starts, lo, "right") - 1
        return row, lo - index.starts[row], hi - index.starts[row], found.least[row]

    def start():
        def work(texts: pa.LargeStringArray, starts: pa.Array, ends: pa.Array) -> list[pa.Array]:
            data, offsets = tx.raw(texts)
            gone = tx.covered(offsets, starts, ends)
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            first = offsets[:-1][np.diff(offsets) > 0]
            begins[first] = gone[first]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            return [pa.array(c, pa.int64()) for c in (np.diff(offsets), tx.per_text(gone, offsets), tx.per_text(begins, offsets))] + [pa.array(kept, pa.binary())]

        return work

    rows = docs.select(F.lit(0).cast("long").alias("id"), docs[text].cast("string").alias("text"), tx.text_key(docs[text]).alias("key"))
    spans = rc.recurring_spans(rows, units, GRAM, length, solve, elsewhere=True)
    fields = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]
    return tx.annotate(tx.with_spans(docs, keep, text, tx.text_key(docs[text]), spans), "text", ["row"], start, fields, ["starts", "ends"]).select("row.*", *[f.name for f in fields])
