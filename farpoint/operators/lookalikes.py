"""The rows most like each of some chosen rows, such as known frauds.

Every chosen row is compared with every candidate, in blocks: each task holds one
block of chosen rows and keeps the nearest of its own candidates.  The work grows
with the number of chosen rows times the number of candidates; what leaves a
task is a few rows for each chosen one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.operators.kmeans import matrices, squared_distances
from farpoint.session import ship_package

#: Distances this close count as equal.
SAME = 1e-9
#: Chosen rows that a task holds at a time: some 4 MB for 28 features.
BLOCK = 16384
#: Chosen rows whose distances to a batch of candidates are held at a time.
ROWS = 128
FOUND_SCHEMA = "chosen bigint, candidate bigint, distance double"


def first_of_each(who: np.ndarray, distance: np.ndarray, key: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``count`` nearest entries of each ``who``, and their places from 0; equal ones by key."""
    order = np.lexsort((key, distance, who))
    who, distance = who[order], distance[order]
    other = np.r_[True, who[1:] != who[:-1]]
    # a new group starts with the next chosen row or a larger distance
    group = np.cumsum(other | np.r_[True, np.diff(distance) > SAME])
    order = order[np.lexsort((key[order], group))]
    place = np.arange(len(who)) - np.flatnonzero(other)[np.cumsum(other) - 1]
    return order[place < count], place[place < count]


def _nearest(block: Broadcast, count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chosen, points = block.value
    distances = np.full((len(chosen), count), np.inf)
    keys = np.zeros((len(chosen), count), np.int64)
    for x, batch in matrices(batches, 1):
        candidates = batch.column(0).to_numpy(zero_copy_only=False)
        for lo in range(0, len(chosen), ROWS):
            new = np.sqrt(squared_distances(points[lo : lo + ROWS], x))
            better = lo + np.flatnonzero(new.min(axis=1) <= distances[lo : lo + ROWS, -1] + SAME)
            if not len(better):
                continue
            both = np.hstack([distances[better], new[better - lo]])
            names = np.hstack([keys[better], np.broadcast_to(candidates, (len(better), len(candidates)))])
            last = np.partition(both, count - 1, axis=1)[:, count - 1 : count]
            who, which = np.nonzero((both <= last + SAME) & np.isfinite(both))
            found, place = first_of_each(who, both[who, which], names[who, which], count)
            distances[better[who[found]], place] = both[who[found], which[found]]
            keys[better[who[found]], place] = names[who[found], which[found]]
    who, place = np.nonzero(np.isfinite(distances))
    for lo in range(0, len(who), 1 << 16):
        at = who[lo : lo + (1 << 16)], place[lo : lo + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(chosen[at[0]]), pa.array(keys[at]), pa.array(distances[at])],
                                         ["chosen", "candidate", "distance"])


def nearest_candidates(chosen: DataFrame, candidates: DataFrame, key: str, cols: list[str], count: int = 10,
                       block: int = BLOCK) -> DataFrame:
    """``chosen, rank, candidate, distance``: the ``count`` nearest candidates of each chosen row, or all if fewer.

    Both frames have a whole-number ``key`` and ``cols`` without nulls.  Distance
    is Euclidean; equal distances are ranked by key.
    """
    spark = chosen.sparkSession
    ship_package(spark)
    rows = chosen.select(key, *cols).toLocalIterator()
    found = [spark.createDataFrame([], FOUND_SCHEMA)]
    while held := list(islice(rows, block)):
        table = np.array([r[1:] for r in held], float)
        shared = spark.sparkContext.broadcast((np.array([r[0] for r in held], np.int64), table))
        found.append(candidates.select(key, *cols).mapInArrow(partial(_nearest, shared, count), FOUND_SCHEMA))
    near = Window.partitionBy("chosen").orderBy("distance", "candidate")
    # each task adds at most `count` rows to a chosen one
    gap = F.col("distance") - F.lag("distance").over(near) > SAME
    grouped = reduce(DataFrame.unionByName, found).withColumn("apart", F.coalesce(gap.cast("int"), F.lit(0)))
    grouped = grouped.withColumn("group", F.sum("apart").over(near.rowsBetween(Window.unboundedPreceding, 0)))
    rank = F.row_number().over(Window.partitionBy("chosen").orderBy("group", "candidate"))
    return grouped.withColumn("rank", rank).where(F.col("rank") <= count).select("chosen", "rank", "candidate", "distance")
