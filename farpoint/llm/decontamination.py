"""Find benchmark passages in documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import texts as tx
from farpoint.session import run_dir

SPAN = 13
GRAM = 5
BLOCK_BYTES = 16 << 20


class ItemIndex:
    """Fingerprints and words of a block of benchmark items."""

    def __init__(self, ids: list[str], items: list[str], span: int, gram: int) -> None:
        words = tx.Words(pa.array(items, pa.large_string()), tx.marks("symbol"), lower=True)
        self.ids, self.span, self.gram = ids, span, gram
        self.words, self.left, counts = words.hashes, words.left(), words.counts()
        self.item = np.repeat(np.arange(len(items)), counts)
        at = tx.winnow(tx.grams(self.words, self.left, gram), self.left, gram, span)
        self.keys, self.at = _sorted(tx.grams(self.words, self.left, gram)[at], at)
        self.short = {}
        for n in np.unique(counts[(counts > 0) & (counts < span)]).tolist():
            at = words.first[:-1][counts == n]
            self.short[n] = _sorted(tx.grams(self.words, self.left, n)[at], at)

    def hits(self, words: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and item of every maximal match around a shared fingerprint, and of every short item."""
        found = []
        if len(self.keys):
            hashes = tx.grams(words, left, self.gram)
            at = tx.winnow(hashes, left, self.gram, self.span)
            row, place = _matches(hashes[at], self.keys, self.at)
            here = at[row]
            before, after = self._extend(words, left, here, place)
            whole = before + self.gram + after >= self.span
            found.append((here[whole] - before[whole], here[whole] + self.gram + after[whole], self.item[place[whole]]))
        for n, (keys, places) in self.short.items():
            here, place = _matches(tx.grams(words, left, n), keys, places)
            fits = left[here] >= n
            found.append((here[fits], here[fits] + n, self.item[place[fits]]))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _extend(self, words: np.ndarray, left: np.ndarray, here: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words on either side of a shared k-gram also agree, as far as one window reaches."""
        reach, sides = self.span - self.gram, []
        for step in (-1, 1):
            same, length = np.ones(len(here), bool), np.zeros(len(here), np.int64)
            a, b = (here, place) if step < 0 else (here + self.gram - 1, place + self.gram - 1)
            for _ in range(reach):
                inside = (a > 0) & (b > 0) if step < 0 else (a < len(words) - 1) & (b < len(self.words) - 1)
                c, d = np.where(inside, a + step, a), np.where(inside, b + step, b)
                # within one text the number of words left changes by one from word to word
                same = same & inside & (left[c] == left[a] - step) & (self.left[d] == self.left[b] - step) & (words[c] == self.words[d])
                length += same
                a, b = c, d
            sides.append(length)
        return sides[0], sides[1]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id", item_text: str = "text", span: int = SPAN, gram: int = GRAM, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Mark the words of each document that lie in a passage shared with a benchmark item.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z lower-cased.  A passage is any ``span`` consecutive words of an item, or
    the whole of a shorter item.  Both sides keep the least k-gram hash of each
    window, which every shared span of ``span`` words therefore has in common;
    each shared fingerprint is extended word by word to the whole match.

    Returns the ``keep`` columns, ``n_words``, ``n_hit`` (words in a passage) and
    ``items`` (ids of the items found, as sorted distinct strings).  A null or
    empty text has no words; items without id or words match nothing; repeated
    rows are each judged alike.

    The benchmark is read in blocks of at most ``block_bytes`` of text (or one
    longer item), each sent to all tasks; every block meets all documents.
    """
    blocks = (ItemIndex(*block, span, gram) for block in _blocks(benchmark, item_id, item_text, block_bytes))
    first, second = next(blocks, ItemIndex([], [], span, gram)), next(blocks, None)
    if second is None:
        return _scan(docs, text, keep, first).select(*keep, "n_words", F.size("places").alias("n_hit"), "items")
    return _merge(docs, text, keep, chain([first, second], blocks))


def _blocks(benchmark: DataFrame, item_id: str, item_text: str, block_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """Ids and texts of the items, a bounded block at a time.

    Each partition is fetched by a job of its own, so the distinct items are stored
    first: their partitions then follow their size and not the number of shuffle partitions.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text")).dropna().distinct()
    spark, folder = benchmark.sparkSession, run_dir(benchmark.sparkSession, "benchmark")
    items.write.parquet(folder)
    ids, texts, size = [], [], 0
    for row in spark.read.schema(items.schema).parquet(folder).toLocalIterator():
        if ids and size + len(row.text) > block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
    if ids:
        yield ids, texts


def _scan(docs: DataFrame, text: str, keep: list[str], index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def start():
        table, index = tx.marks("symbol"), shared.value

        def work(texts: pa.LargeStringArray) -> list[pa.Array]:
            words = tx.Words(texts, table, lower=True)
            begins, ends, item = index.hits(words.hashes, words.left())
            at = np.flatnonzero(tx.cover(len(words.hashes), begins, ends))
            inner = at - np.repeat(words.first[:-1], np.diff(np.searchsorted(at, words.first)))
            pairs = {(d, index.ids[i]) for d, i in set(zip((np.searchsorted(words.first, begins, "right") - 1).tolist(), item.tolist(), strict=True))}
            items = [[] for _ in range(len(texts))]
            for d, i in sorted(pairs):
                items[d].append(i)
            places = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first), pa.int32()), pa.array(inner, pa.int64()))
            return [pa.array(words.counts(), pa.int64()), places, pa.array(items, pa.list_(pa.string()))]

        return work

    fields = [T.StructField("n_words", T.LongType()), T.StructField("places", T.ArrayType(T.LongType())), T.StructField("items", T.ArrayType(T.StringType()))]
    return tx.annotate(docs, text, keep, start, fields)


def _merge(docs: DataFrame, text: str, keep: list[str], indexes: Iterable[ItemIndex]) -> DataFrame:
    """Join what the blocks found by the text's digest; texts without a hit send nothing."""
    keyed = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs[text].cast("string").alias("body")).withColumn("digest", F.sha2(F.coalesce("body", F.lit("")), 256))
    hits = None
    for index in indexes:
        part = _scan(keyed, "body", ["digest"], index).where(F.size("items") > 0).dropDuplicates(["digest"])
        hits = part if hits is None else hits.unionByName(part)
    merged = hits.groupBy("digest").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    counted = _scan(keyed, "body", ["row", "digest"], ItemIndex([], [], index.span, index.gram)).select("row", "digest", "n_words")
    return counted.join(merged, "digest", "left").select(
        "row.*", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def _sorted(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return keys[order], at[order]


def _matches(hashes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``hashes`` found among the sorted keys, with the place of each equal key."""
    high = np.zeros(1 << 16, bool)
    high[keys >> np.uint64(48)] = True
    rows = np.flatnonzero(high[hashes >> np.uint64(48)])
    lo, hi = np.searchsorted(keys, hashes[rows]), np.searchsorted(keys, hashes[rows], "right")
    at, row = tx.ranges(lo, hi - lo)
    return rows[row], places[at]
