"""Whole-text processing in Arrow batches, and hashed words and k-grams as NumPy arrays.

Texts are handled as UTF-8 bytes in slices of about one megabyte, so a task's
memory follows its longest text and not the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def annotate(
    frame: DataFrame,
    text: str,
    keep: Sequence[str],
    start: Callable[[], Callable[..., list[pa.Array]]],
    fields: Sequence[T.StructField],
    more: Sequence[str] = (),
) -> DataFrame:
    """Add columns computed from one text column to the ``keep`` columns of ``frame``.

    ``start`` runs once per task and returns the function that turns a slice of
    texts (null read as empty) into one Arrow array per field; it also gets the
    columns named in ``more``.  The kept columns travel in a struct, so their names never clash with those used here; the
    result has them first and then ``fields``, and may repeat a name.
    """
    source = frame.select(F.struct(*[frame[c] for c in keep]).alias("kept"), frame[text].cast("string").alias("text"), *[frame[c].alias(f"more{i}") for i, c in enumerate(more)])
    schema = T.StructType([source.schema["kept"], *[T.StructField(f"out{i}", f.dataType) for i, f in enumerate(fields)]])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = as_texts(batch.column(1))
            for lo, hi in slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *work(texts.slice(lo, hi - lo), *[c.slice(lo, hi - lo) for c in batch.columns[2:]])], names)

    return source.mapInArrow(run, schema).select("kept.*", *[F.col(f"out{i}").alias(f.name) for i, f in enumerate(fields)])


def as_texts(column: pa.Array) -> pa.LargeStringArray:
    """The column with nulls as empty texts and 64-bit offsets."""
    return column.cast(pa.large_string()).fill_null("")


def slices(texts: pa.LargeStringArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes, or of one longer text."""
    offsets = raw(texts)[1]
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


def raw(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts, one after another, and the n + 1 offsets of the texts in them."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16 if have is None else 2 * len(have)), base, np.uint64)
        have[0] = 1
        _powers[int(base)] = have = np.cumprod(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end], equal for equal spans."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    """A number for each byte, to be hashed in spans."""
    return _BYTE_VALUES[data]


def byte_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """The hash of data[i:i + k] for every i."""
    at = np.arange(max(0, len(data) - k + 1))
    return span_hashes(_BYTE_VALUES[data], at, at + k)


class Words:
    """The words of a slice of texts: maximal runs of the bytes that ``table`` marks.

    ``starts`` and ``ends`` are byte positions, ``hashes`` the words' hashes and
    ``first`` the index of each text's first word, with the word count at its end.
    """

    def __init__(self, texts: pa.LargeStringArray, table: np.ndarray, lower: bool = False) -> None:
        self.data, offsets = raw(texts)
        if lower:
            self.data = LOWER[self.data]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = table[self.data]
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edge = offsets[1:-1]
        edge = edge[(edge > 0) & (edge < len(self.data))]
        begins[edge] = inside[edge + 1]
        stops[edge - 1] = inside[edge]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.hashes = span_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)
        self.first = np.searchsorted(self.starts, offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def left(self) -> np.ndarray:
        """How many words each word's text still has from it on."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.starts))


def marks(pattern: str) -> np.ndarray:
    """For each byte whether it belongs to a word; ``pattern`` is ``space`` or ``symbol``: what separates words."""
    table = np.ones(256, bool)
    if pattern == "space":
        table[[0x20, *range(0x09, 0x0E)]] = False
    else:
        table[:128] = [chr(b).isalnum() for b in range(128)]
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def grams(hashes: np.ndarray, left: np.ndarray, k: int) -> np.ndarray:
    """The hash of the k-gram from each position; the largest value where fewer than k are left."""
    out = np.full(len(hashes), np.iinfo(np.uint64).max)
    n = len(hashes) - k + 1
    if n > 0:
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(_BASE, len(hashes)), out=sums[1:])
        out[:n] = mix((sums[k:] - sums[:n]) * powers(_INVERSE, n))
        out[left < k] = np.iinfo(np.uint64).max
    return out


def winnow(hashes: np.ndarray, left: np.ndarray, k: int, span: int) -> np.ndarray:
    """Positions of k-grams that are the least of a window of ``span`` values.

    Every ``span`` consecutive values of one text hold at least one chosen
    k-gram, chosen by their content alone, so equal spans share it.  Equal
    hashes in a window are all chosen.
    """
    width = span - k + 1
    least = _running(hashes, width, np.minimum)
    least[left < span] = 0
    most = _running(least[::-1], width, np.maximum)[::-1]
    return np.flatnonzero((hashes == most) & (left >= k) & (most > 0))


def assigned(hashes: np.ndarray, left: np.ndarray, k: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Divide all windows of ``span`` values among their least k-grams, the first of equal ones.

    Returns the chosen k-grams' positions and, for each, its first window and the
    number of windows.  Equal windows belong to equal k-grams at the same place.
    """
    # the position in the low bits makes the first of equal k-grams the least
    bits = np.uint64(max(1, len(hashes)).bit_length())
    packed = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    chosen = _running(packed, span - k + 1, np.minimum) & ((np.uint64(1) << bits) - np.uint64(1))
    fits = left >= span
    new = fits.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | ~fits[:-1]
    windows = np.flatnonzero(new)
    counts = np.add.reduceat(fits, windows, dtype=np.int64) if len(windows) else windows
    return chosen[windows].astype(np.int64), windows, counts


def _running(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i:i + width], cut off at the end."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        if len(out) > step:
            out[:-step] = pick(out[:-step], out[step:])
        have += step
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All of start .. start + count - 1 for each row, and the row that each comes from."""
    row = np.repeat(np.arange(len(starts)), counts)
    before = np.cumsum(counts) - counts
    return starts[row] + np.arange(len(row)) - before[row], row


def cover(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n positions lie in any of the spans."""
    edges = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(edges)[:n] > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values[first[i]:first[i + 1]]."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def text_key(text: Column) -> Column:
    """Two hashes that stand for a text; null counts as empty."""
    body = F.coalesce(text.cast("string"), F.lit(""))
    return F.struct(F.xxhash64(body).alias("u"), F.xxhash64(F.lit(1), body).alias("v"))


def with_spans(docs: DataFrame, keep: Sequence[str], text: str, key: Column, spans: DataFrame) -> DataFrame:
    """The ``keep`` columns as ``row``, the ``text``, and the ``starts`` and ``ends`` that ``spans`` has for its key."""
    keyed = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs[text].cast("string").alias("text"), key.alias("key"))
    return keyed.join(spans, "key", "left").select("row", "text", "starts", "ends")


def covered(first: np.ndarray, starts: pa.ListArray, ends: pa.ListArray) -> np.ndarray:
    """Which units of a slice of texts lie in their texts' spans."""
    counts = np.array([0 if n is None else n for n in starts.value_lengths().to_pylist()], np.int64)
    offset = np.repeat(first[:-1], counts)
    return cover(int(first[-1]), offset + starts.flatten().to_numpy(), offset + ends.flatten().to_numpy())
