"""Document fingerprints from prefix polynomial hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import texts as tx

MODULI = np.array([[2147483647], [2147483629]], np.int64)
BASES = (911382323, 972663749)


class Powers:
    """Powers of both bases and their inverses, grown by doubling."""

    def __init__(self) -> None:
        self.up = np.ones((2, 1), np.int64)
        self.down = np.ones((2, 1), np.int64)

    def reach(self, n: int) -> None:
        while self.up.shape[1] < n:
            m = self.up.shape[1]
            step = np.array([[pow(b, m, int(p))] for b, p in zip(BASES, MODULI[:, 0], strict=True)], np.int64)
            back = np.array([[pow(int(s), -1, int(p))] for s, p in zip(step[:, 0], MODULI[:, 0], strict=True)], np.int64)
            self.up = np.hstack([self.up, self.up * step % MODULI])
            self.down = np.hstack([self.down, self.down * back % MODULI])


POWERS = Powers()


class PrefixHashes:
    """Hashes of all prefixes of a text modulo two primes.

    Any span's hash follows from two prefixes, so spans compare in constant time
    and a longest common extension takes a binary search.
    """

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        self.n = len(codes)
        POWERS.reach(self.n + 1)
        self.sums = np.zeros((2, self.n + 1), np.int64)
        # every term is below 2 ** 31, so the sum of 2 ** 32 of them still fits
        np.cumsum(codes * POWERS.up[:, : self.n] % MODULI, axis=1, out=self.sums[:, 1:])
        self.sums %= MODULI

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The hash of text[start:end]."""
        a, b = ((self.sums[:, end] - self.sums[:, start]) % MODULI[:, 0] * POWERS.down[:, start] % MODULI[:, 0]).tolist()
        return a, b

    def digest(self) -> str:
        """Length and hash of the whole text."""
        a, b = self.span(0, self.n)
        return f"{self.n:08x}{a:08x}{b:08x}"

    def common_start(self, other: PrefixHashes) -> int:
        """Length of the longest common prefix."""
        return _largest(min(self.n, other.n), lambda m: self.span(0, m) == other.span(0, m))

    def common_end(self, other: PrefixHashes) -> int:
        """Length of the longest common suffix."""
        return _largest(min(self.n, other.n), lambda m: self.span(self.n - m, self.n) == other.span(other.n - m, other.n))

    def likeness(self, other: PrefixHashes) -> float:
        """Share of the longer text that lies in the common prefix and suffix; 1 for equal texts."""
        longer, shorter = max(self.n, other.n), min(self.n, other.n)
        if not longer:
            return 1.0
        start = self.common_start(other)
        return min(shorter, start + self.common_end(other)) / longer if start < shorter else start / longer


def _largest(most: int, holds) -> int:
    """The largest m up to ``most`` for which ``holds``, which holds for all smaller ones."""
    low = 0
    while low < most:
        middle = (low + most + 1) // 2
        low, most = (middle, most) if holds(middle) else (low, middle - 1)
    return low


def edited(text: str, following: str) -> str:
    """The text with its last half (rounded down) replaced by as much of the start of the next one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each whole text, its edited form and the next document.

    Documents follow one another by descending id, and the first follows the
    last.  Among equal ids the order is that of the texts; null ids come last and
    null texts count as empty.  Returns ``id``, ``n_chars``, ``edited``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    The ids are cut into ranges of about equal size.  Each range's first document
    is also sent to the range before it, so texts are shuffled once and no range
    waits for another.
    """
    spark = docs.sparkSession
    least = F.lit(-(1 << 63))
    rows = docs.select(docs[doc_id].cast("long").alias("id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("id", [i / count for i in range(1, count)], 0.1 / count))) if count > 1 else []
    key = F.coalesce("id", least)
    # numbered from the highest ids down
    ranges = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>"), lambda c: c > key)) if cuts else F.lit(0)
    firsts = sorted((r.part, r.top) for r in rows.groupBy(ranges.alias("part")).agg(F.max(key).alias("top")).collect())
    before = spark.createDataFrame([(top, firsts[i - 1][0] if i else firsts[-1][0]) for i, (_, top) in enumerate(firsts)], "top long, earlier int")
    placed = (
        rows.withColumn("part", ranges)
        .join(F.broadcast(before), key == F.col("top"), "left")
        .select("id", "text", F.explode(F.array_compact(F.array(F.struct("part", F.lit(False).alias("guest")), F.when(F.col("earlier").isNotNull(), F.struct(F.col("earlier").alias("part"), F.lit(True).alias("guest")))))).alias("at"))
        .select("at.part", "at.guest", "id", "text")
        .repartition(count, "part")
        .sortWithinPartitions("part", "guest", F.desc_nulls_last("id"), "text")
    )
    fields = "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return placed.mapInArrow(_compare, fields)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    out, size, last = [], 0, None
    for part, guest, doc, text in _rows(batches):
        here = PrefixHashes(text) if last is None or last[3] != text else last[4]
        if last is not None and last[0] == part and not last[1]:
            _, _, before, old, hashes = last
            new = edited(old, text)
            changed = PrefixHashes(new)
            out.append((before, hashes.n, new, hashes.digest(), changed.digest(), hashes.likeness(changed), hashes.likeness(here)))
            size += len(new)
            if size > tx.SLICE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                out, size = [], 0
        last = (part, guest, doc, text, here)
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, int | None, str]]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(lo, 256).columns), strict=True)
