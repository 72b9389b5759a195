"""Groups of near-duplicate documents by HyperMinHash sketches and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import texts as tx
from farpoint.llm.components import connected_components
from farpoint.session import run_dir, shared_dir

BANDS, ROWS = 30, 5
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Two different minima agree in a compressed register about this often:
#: a third for the zero count times one in 2 ** MANTISSA for the mantissa.
CHANCE = 1 / 3 / (1 << MANTISSA)
#: Five standard deviations of an estimate from all registers at a similarity of 0.8.
MARGIN = 5 * (0.8 * 0.2 / REGISTERS) ** 0.5
#: Sets in a band up to which all are paired at once; larger crowds are cut into blocks of about so many sets and hashes.
CROWD, BLOCK_SETS, BLOCK_HASHES = 32, 2048, 1 << 20
_SALTS = np.random.default_rng(3).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.LargeStringArray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles; of all its words if they are fewer."""
    words = tx.Words(texts, tx.marks("space"), lower=True)
    left, counts = words.left(), words.counts()
    at = np.flatnonzero(left >= size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.concatenate([at, words.first[short]])
    hashes = tx.span_hashes(words.hashes, starts, np.concatenate([at + size, words.first[short + 1]]))
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.maximum(0, counts - size + 1)), short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return np.split(hashes[new], np.searchsorted(owner[new], np.arange(1, len(texts))))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set: the minimum of one permutation each, as zero count and mantissa.

    Each register has its own permutation of the whole set, so short texts fill
    all registers too.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for lo in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[lo : lo + 4096, None] * _SALTS).min(0), out=least)
    zeros = 63 - np.floor(np.log2(np.maximum(least, 1).astype(np.float64))).astype(np.int64)
    zeros = np.clip(zeros, 0, 63 - MANTISSA)
    mantissa = (least >> (63 - MANTISSA - zeros).astype(np.uint64)) & np.uint64((1 << MANTISSA) - 1)
    return (zeros.astype(np.uint16) << np.uint16(MANTISSA)) | mantissa.astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of sketches, row by row, less the agreements that chance makes."""
    return ((a == b).mean(-1) - CHANCE) / (1 - CHANCE)


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have at least ``percent`` of their union in common.

    Texts are lower-cased (A-Z) and cut at ASCII white space.  Returns ``id``,
    ``n_shingles`` and ``component``, the smallest id reachable over links.
    Texts without words are linked with nothing; equal sets count as one while
    links are sought; rows that share an id count as one
    document, linked as any of them is.  A set that only
    rows with a null id have is linked with nothing else.

    Sets that share a band of registers are candidates.  In a bucket of up to
    ``CROWD`` sets each pair is one.  In a larger one, sets first pair with its most
    central members, which links a crowd around a common origin; then each set that
    is still apart from the crowd's largest component meets all the others, block by
    block.  Estimates rule out what is far from similar enough, and the full sets
    decide.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    folder = run_dir(spark, "near-duplicates")

    def start():
        def work(texts: pa.LargeStringArray) -> list[pa.Array]:
            sets = shingles(texts, size)
            sketches = [sketch(s) if len(s) else np.zeros(0, np.uint16) for s in sets]
            bands = [tx.span_hashes(np.concatenate([k, np.arange(BANDS)]).astype(np.uint64), np.arange(0, REGISTERS, ROWS), np.arange(ROWS, REGISTERS + 1, ROWS)) + np.arange(BANDS, dtype=np.uint64) if len(k) else k for k in sketches]
            whole = [(tx.mix(s).sum(dtype=np.uint64), (tx.mix(s ^ np.uint64(0x5BD1E995)) * np.uint64(3)).sum(dtype=np.uint64)) for s in sets]
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([a.astype(np.int64) for a, _ in whole], pa.int64()),
                pa.array([b.astype(np.int64) for _, b in whole], pa.int64()),
                pa.array([k.tobytes() for k in sketches], pa.binary()),
                pa.array([b.astype(np.int64) for b in bands], pa.list_(pa.int64())),
            ]

        return work

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("u", T.LongType()), T.StructField("v", T.LongType()), T.StructField("sketch", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    rows = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    tx.annotate(rows, "text", ["id"], start, fields).write.parquet(f"{folder}/sketches")
    known = spark.read.parquet(f"{folder}/sketches")
    # equal sets count as one from here on; many steps read these rows, so they are stored
    first = F.min_by(F.struct("n_shingles", "sketch", "bands"), "id").alias("first")
    known.where("n_shingles > 0").groupBy("u", "v").agg(F.min("id").alias("rep"), first).select("u", "v", "rep", "first.*").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    sketches = classes.where("rep is not null").select("rep", "n_shingles", "sketch", "bands")
    entries = _shared_bands(sketches)
    crowds = _crowds(entries)
    pairs = _alike(_candidates(entries, crowds), sketches.select("rep", "sketch"), percent / 100 - MARGIN)
    best = F.row_number().over(W.partitionBy("b").orderBy(F.desc("estimate"), "a")) == 1
    pairs = pairs.select("a", "b", best.alias("best")).checkpoint()
    _store_sets(rows, pairs.select(F.explode(F.array("a", "b")).alias("id")).union(crowds.select("rep")).distinct(), size, f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # first the most similar partner of each, then what could still join two components
    parts = connected_components(_confirmed(pairs.where("best").select("a", "b"), sets, percent))
    left, right = parts.toDF("a", "part_a"), parts.toDF("b", "part_b")
    rest = pairs.where("not best").join(right, "b", "left").join(left, "a", "left")
    rest = rest.select("a", "b", F.coalesce("part_a", "a").alias("part_a"), F.coalesce("part_b", "b").alias("part_b")).where("part_a <> part_b")
    # only links between components are new, so these are the nodes from here on
    between = _confirmed(rest, sets, percent).select("part_a", "part_b").toDF("a", "b").union(_met_in_crowds(crowds, sketches, sets, parts, percent))
    merged = connected_components(between).toDF("part", "whole")
    found = classes.join(parts, classes.rep == parts.node, "left").select("u", "v", F.coalesce("component", "rep").alias("part"))
    found = found.join(merged, "part", "left").select("u", "v", F.coalesce("whole", "part").alias("component"))
    filled = known.where("n_shingles > 0").join(found, ["u", "v"]).select("id", "n_shingles", "component")
    return filled.union(known.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component")))


def _shared_bands(sketches: DataFrame) -> DataFrame:
    """Each ``band`` that several sets have, with each such set and their number ``n``."""
    entries = sketches.select("rep", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return entries.join(shared, "band").checkpoint()


def _crowds(entries: DataFrame) -> DataFrame:
    """For each set in a crowded band, the band's most central and its least member."""
    many = entries.where(F.col("n") > CROWD)
    central = many.groupBy("rep").agg(F.sum("n").alias("weight"))
    ranked = many.join(central, "rep").groupBy("band").agg(F.max_by("rep", F.struct("weight", -F.col("rep"))).alias("centre"), F.min("rep").alias("least"))
    return many.join(ranked, "band").select("rep", "centre", "least").distinct().checkpoint()


def _candidates(entries: DataFrame, crowds: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of sets that share a band; in a crowded one, of each set and the central ones."""
    few = entries.where(F.col("n") <= CROWD).select("band", "rep")
    pairs = few.toDF("band", "a").join(few.toDF("band", "b"), "band").where("a < b").select("a", "b")
    to_centre = crowds.select(F.explode(F.array("centre", "least")).alias("x"), "rep").where("x <> rep")
    return pairs.union(to_centre.select(F.least("x", "rep"), F.greatest("x", "rep"))).distinct()


def _met_in_crowds(crowds: DataFrame, sketches: DataFrame, sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links within crowds between components: pairs of those whose sets are similar enough.

    Sets that share a crowded band share its centre.  One of two such sets is outside
    the largest component around the centre, so those outside meet all members.
    Both sides are cut into blocks of bounded size, and each pair of blocks is one group.
    """
    labels = sketches.join(parts, sketches.rep == parts.node, "left").select("rep", F.coalesce("component", "rep").alias("part"), F.col("n_shingles").alias("size"))
    members = crowds.select("centre", "rep").distinct().join(labels, "rep").checkpoint()
    by_part = members.groupBy("centre", "part").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    around = by_part.groupBy("centre").agg(F.max_by("part", F.struct("n", "part")).alias("most"), F.count("*").alias("parts"), _blocks(F.sum("n"), F.sum("total")).alias("blocks"))
    sized = members.join(around.where("parts > 1"), "centre").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks")).checkpoint()
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["centre", "rep", "part"]
    inner = sized.select(*columns, "block", every.alias("other"), F.lit(False).alias("outside"))
    outer = sized.where("part <> most").select(*columns, every.alias("block"), F.col("block").alias("other"), F.lit(True).alias("outside"))
    # blocks without a set from outside have nothing to compare
    inner = inner.join(outer.select("centre", "other").distinct(), ["centre", "other"], "left_semi").select(outer.columns)
    placed = inner.union(outer).join(sketches.select("rep", "sketch"), "rep").join(sets.toDF("rep", "hashes"), "rep")
    kind = sketches.schema["rep"].dataType

    def meet(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        part, outside = group["part"].to_numpy(), group["outside"].to_numpy()
        sketch_of = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        hashes = [np.frombuffer(h.as_buffer(), np.uint64) for h in group["hashes"]]
        sizes = np.array([len(h) for h in hashes])
        inside, links = np.flatnonzero(~outside), set()
        for x in np.flatnonzero(outside):
            may = (part[inside] != part[x]) & (100 * np.minimum(sizes[inside], sizes[x]) >= percent * np.maximum(sizes[inside], sizes[x]))
            near = inside[may]
            near = near[similarity(sketch_of[near], sketch_of[x]) >= percent / 100 - MARGIN]
            for y in near[_similar(hashes[x], [hashes[y] for y in near], percent)]:
                links.add((min(part[x], part[y]), max(part[x], part[y])))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, group["part"].type), "b": pa.array(b, group["part"].type)})

    return placed.groupBy("centre", "block", "other").applyInArrow(meet, T.StructType([T.StructField("a", kind), T.StructField("b", kind)])).distinct()


def _blocks(sets: Column, hashes: Column) -> Column:
    """How many blocks so many sets with so many hashes are cut into."""
    return F.greatest(F.ceil(sets / BLOCK_SETS), F.ceil(hashes / BLOCK_HASHES))


def _similar(x: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets are similar enough to x."""
    if not others:
        return np.zeros(0, bool)
    sizes = np.array([len(y) for y in others])
    joined = np.concatenate(others)
    same = x[np.minimum(np.searchsorted(x, joined), len(x) - 1)] == joined
    common = np.add.reduceat(same, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * common >= percent * (len(x) + sizes - common)


def _alike(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs whose estimated similarity reaches ``least``, with the ``estimate``."""
    joined = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b").select("a", "b", "x", "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in batch.columns[2:])
            estimate = similarity(x, y)
            keep = pa.array(estimate >= least)
            yield pa.RecordBatch.from_arrays([c.filter(keep) for c in (batch.column(0), batch.column(1), pa.array(estimate))], ["a", "b", "estimate"])

    kind = pairs.schema["a"].dataType
    return joined.mapInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("b", kind), T.StructField("estimate", T.DoubleType())]))


def _store_sets(rows: DataFrame, wanted: DataFrame, size: int, path: str) -> None:
    """Write the full shingle sets of the documents whose ``id`` is wanted."""

    def start():
        return lambda texts: [pa.array([s.tobytes() for s in shingles(texts, size)], pa.binary())]

    tx.annotate(rows.join(wanted, "id"), "text", ["id"], start, [T.StructField("hashes", T.BinaryType())]).write.parquet(path)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""
    joined = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select(*pairs.columns, "x", "y")
    names = pairs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(*batch.columns[-2:], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                keep.append(bool(_similar(x, [y], percent)[0]))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:-2]], names)

    return joined.mapInArrow(run, T.StructType(pairs.schema.fields))
