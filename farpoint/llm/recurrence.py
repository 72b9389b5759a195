"""Find windows of text that recur across a corpus, with texts shuffled only where they may.

Every window belongs to its least k-gram, its anchor.  Equal windows have equal
anchors, so only the surroundings of recurring anchors need a closer look:

1. count the anchors' hashes, and note in a bitmap which recur (it may say so of
   others too, which costs time only; its size follows their number up to a bound);
2. list the stretches of windows around recurring anchors by their digests; a stretch
   that has several places recurs as a whole;
3. where an anchor has different stretches, send their texts to its partition, once for
   each task that has them, where an index finds the recurring windows in them; if an
   anchor is crowded with them, their windows are counted by digests instead, and no
   partition gathers them;
4. join the findings to the places where the stretches occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import texts as tx
from farpoint.session import run_dir, shared_dir

#: Bits of a bitmap for each hash it marks, and the most words of 64 bits that one has.
MARK_BITS = 16
MARK_WORDS = 1 << 22
CROWD = 4096
BATCH_BYTES = 2 << 20


@dataclass
class Units:
    """A slice of texts as units (bytes or words): hashes, how many each text has left from there, and where each text begins."""

    hashes: np.ndarray
    left: np.ndarray
    first: np.ndarray
    #: The bytes from unit i to unit j.
    body: Callable[[int, int], bytes]


@dataclass
class Found:
    """Columns of a batch of different stretches: anchor, body, least id of the documents that have it."""

    anchor: np.ndarray
    body: list[bytes]
    least: np.ndarray


#: Turns a batch of different stretches into row, first and last window (from 0), and least id of runs of windows that recur.
Solver = Callable[[Found], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def recurring_spans(rows: DataFrame, units: Callable[[pa.LargeStringArray], Units], k: int, span: int, solve: Solver, elsewhere: bool) -> DataFrame:
    """Spans of recurring windows in the texts of ``rows`` (columns ``id``, ``text`` and ``key``, a struct).

    ``key`` tells texts apart and, without ``elsewhere``, holds the ``id``.  With ``elsewhere`` a window recurs if it occurs at another place, in any
    text; otherwise, if it occurs in a text with a smaller id.  Returns ``key``
    and the lists ``starts`` and ``ends`` in units.
    """
    shared_dir(rows.sparkSession)
    anchors = tx.annotate(rows, "text", ["id"], lambda: lambda texts: [_anchors(texts, units, k, span)], [T.StructField("hashes", T.ArrayType(T.LongType()))])
    counted = anchors.select("id", F.explode("hashes").alias("hash")).groupBy("hash")
    counted = counted.agg(F.count("*").alias("n")).where("n > 1") if elsewhere else counted.agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    spark = rows.sparkSession
    folder = run_dir(spark, "recurrence")
    counted.select("hash").write.parquet(f"{folder}/anchors")
    recurring = spark.sparkContext.broadcast(_bitmap(spark.read.parquet(f"{folder}/anchors")))

    def start():
        return lambda texts: [_stretches(texts, units, k, span, recurring.value)]

    item = T.StructType([T.StructField(n, T.LongType()) for n in ("anchor", "digest", "start", "windows")])
    tx.annotate(rows, "text", ["key"], start, [T.StructField("found", T.ArrayType(item))]).select("key", F.explode("found").alias("s")).select("key", "s.*").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places").withColumn("id", F.lit(0).cast("long") if elsewhere else F.col("key.id"))
    places.groupBy("anchor", "digest").agg(F.max("windows").alias("windows"), F.count("*").alias("places"), F.min("id").alias("least")).write.parquet(f"{folder}/stretches")
    each = spark.read.parquet(f"{folder}/stretches")
    each.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/differing")
    differing = spark.read.parquet(f"{folder}/differing")
    few, many = (differing.where(F.col("n") > CROWD if crowded else F.col("n") <= CROWD).select("anchor") for crowded in (False, True))
    marked = [spark.sparkContext.broadcast(_bitmap(a.withColumnRenamed("anchor", "hash"))) for a in (few, many)]

    def sent(crowded: bool, kind: T.DataType) -> DataFrame:
        """What decides about each stretch that is not alone with its anchor."""

        def start():
            seen: set[tuple[int, int]] = set()
            return lambda texts: [_contents(texts, units, k, span, marked[crowded].value, seen, crowded)]

        item = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("digest", T.LongType()), T.StructField("content", kind)])
        return tx.annotate(rows, "text", ["id"], start, [T.StructField("found", T.ArrayType(item))]).select(F.explode("found").alias("s")).select("s.*")

    asked = each.join(few, "anchor", "left_semi").unionByName(sent(False, T.BinaryType()).withColumnRenamed("content", "body"), allowMissingColumns=True)
    solved = asked.repartition("anchor").sortWithinPartitions("anchor", "digest", F.desc_nulls_last("windows")).mapInArrow(_solver(solve), "anchor long, digest long, lo long, hi long, least long")
    solved = solved.union(each.where("places > 1").select("anchor", "digest", F.lit(0).cast("long"), F.col("windows") - 1, "least"))
    if not many.isEmpty():
        windows = sent(True, T.ArrayType(T.LongType())).dropDuplicates(["anchor", "digest"]).join(each, ["anchor", "digest"])
        windows = windows.select("anchor", "digest", "places", "least", F.posexplode("content").alias("at", "window")).checkpoint()
        often = windows.groupBy("anchor", "window").agg(F.sum("places").alias("n"), F.min("least").alias("least")).where("n > 1")
        at = F.col("at").cast("long")
        solved = solved.union(windows.drop("least").join(often, ["anchor", "window"]).select("anchor", "digest", at, at, "least"))
    hits = places.join(solved, ["anchor", "digest"])
    if not elsewhere:
        hits = hits.where("least < id")
    spans = hits.select("key", F.struct((F.col("start") + F.col("lo")).alias("a"), (F.col("start") + F.col("hi") + span).alias("b")).alias("s"))
    return spans.groupBy("key").agg(F.collect_set("s").alias("s")).select("key", F.col("s.a").alias("starts"), F.col("s.b").alias("ends"))


def _grouped(owner: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """Values sorted by owner as one list for each of n texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _anchors(texts: pa.LargeStringArray, units: Callable, k: int, span: int) -> pa.Array:
    u = units(texts)
    hashes = tx.grams(u.hashes, u.left, k)
    at, start, _ = tx.assigned(hashes, u.left, k, span)
    return _grouped(np.searchsorted(u.first, start, "right") - 1, len(texts), pa.array(hashes[at].view(np.int64)))


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the column ``hash``."""
    size = 1 << max(0, hashes.count() * MARK_BITS // 64).bit_length()
    size = min(size, MARK_WORDS)
    # anchors are the least of many hashes, so only their lower bits are evenly spread
    word, bit = F.col("hash").bitwiseAND(size - 1), F.expr("shiftleft(1L, cast(shiftright(hash, 32) & 63 as int))")
    words = hashes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(size, np.uint64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return marks


def _held(anchor: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each anchor."""
    words = marks[(anchor & np.uint64(len(marks) - 1)).astype(np.int64)]
    return (words >> (anchor >> np.uint64(32) & np.uint64(63))) & np.uint64(1) == 1


def _chosen(u: Units, k: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's hash, and the first and the end unit of its stretch of windows."""
    hashes = tx.grams(u.hashes, u.left, k)
    at, start, windows = tx.assigned(hashes, u.left, k, span)
    return hashes[at], start, start + windows + span - 1


def _stretches(texts: pa.LargeStringArray, units: Callable, k: int, span: int, recurring: np.ndarray) -> pa.Array:
    """The stretch of each recurring anchor."""
    u = units(texts)
    anchor, start, end = _chosen(u, k, span)
    use = _held(anchor, recurring)
    anchor, start, end = anchor[use], start[use], end[use]
    owner = np.searchsorted(u.first, start, "right") - 1
    columns = [anchor.view(np.int64), tx.span_hashes(u.hashes, start, end).view(np.int64), start - u.first[owner], end - start - span + 1]
    return _grouped(owner, len(texts), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "digest", "start", "windows"]))


def _contents(texts: pa.LargeStringArray, units: Callable, k: int, span: int, marks: np.ndarray, seen: set[tuple[int, int]], crowded: bool) -> pa.Array:
    """The text, or with ``crowded`` the digests of all windows, of each stretch whose anchor has others, unless the task has sent it."""
    u = units(texts)
    anchor, start, end = _chosen(u, k, span)
    use = np.flatnonzero(_held(anchor, marks))
    digests = tx.span_hashes(u.hashes, start[use], end[use]).view(np.int64)
    new = []
    for i, pair in enumerate(zip(anchor[use].tolist(), digests.tolist(), strict=True)):
        if pair not in seen:
            seen.add(pair)
            new.append(i)
    at = use[new]
    if crowded:
        window, row = tx.ranges(start[at], end[at] - start[at] - span + 1)
        values = pa.array(tx.span_hashes(u.hashes, window, window + span).view(np.int64))
        contents = _grouped(row, len(at), values)
    else:
        contents = pa.array([u.body(a, b) for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)], pa.binary())
    owner = np.searchsorted(u.first, start[at], "right") - 1
    return _grouped(owner, len(texts), pa.StructArray.from_arrays([pa.array(anchor[at].view(np.int64)), pa.array(digests[new]), contents], ["anchor", "digest", "content"]))


def _solver(solve: Solver) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Solve whole anchors, as many at a time as fit a batch."""

    def finish(table: pa.Table) -> pa.RecordBatch:
        # each stretch has a row with its numbers and then rows with its text; the bitmap also let texts of others in
        at = np.flatnonzero(table["windows"].is_valid().to_numpy())
        anchor, digest, least = (table[c].take(at).to_numpy() for c in ("anchor", "digest", "least"))
        rows, lo, hi, first = solve(Found(anchor, table["body"].take(at + 1).to_pylist(), least)) if len(at) else (at,) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (anchor[rows], digest[rows], lo, hi, first)], ["anchor", "digest", "lo", "hi", "least"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for lo in range(0, batch.num_rows, 1024):
                held.append(batch.slice(lo, 1024))
                if sum(b["body"].nbytes for b in held) < BATCH_BYTES:
                    continue
                table = pa.Table.from_batches(held).combine_chunks()
                anchor = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield finish(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield finish(pa.Table.from_batches(held).combine_chunks())

    return run
