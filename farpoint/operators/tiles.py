"""All pairs of a bounded frame's rows, as tiles of distances inside the tasks.

Methods that look at every pair suit samples and study frames.  Such a frame fits
into each task, which compares its share of the rows with all of them, so the
pairs are never stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

from farpoint.operators.kmeans import matrices, squared_distances

#: The most rows of a frame: 10^10 pairs, and some 20 MB for 28 features.
MOST_ROWS = 100_000
#: Distances that a tile holds.
TILE = 1 << 20


@dataclass
class Frame:
    """The rows, spread over tasks, and all of them in the order of their keys."""

    rows: DataFrame
    shared: Broadcast

    @property
    def keys(self) -> np.ndarray:
        return self.shared.value[0]

    @property
    def points(self) -> np.ndarray:
        return self.shared.value[1]

    def distances(self, x: np.ndarray) -> np.ndarray:
        """Euclidean distance of each row of ``x`` to each row of the frame."""
        return np.sqrt(squared_distances(x, self.points))

    def close(self) -> None:
        self.rows.unpersist()
        self.shared.unpersist()

    def __getstate__(self) -> dict:
        # tasks need the shared points, not the handle to the rows
        return {"rows": None, "shared": self.shared}


def bounded_frame(frame: DataFrame, key: str, cols: list[str]) -> Frame:
    """Hold a frame of distinct keys for comparisons of all pairs; refuses more than MOST_ROWS rows."""
    spark = frame.sparkSession
    rows = frame.select(key, *cols).repartition(spark.sparkContext.defaultParallelism).persist()
    n = rows.count()
    if n > MOST_ROWS:
        rows.unpersist()
        raise ValueError(f"{n} rows are too many to compare all pairs; take a sample of up to {MOST_ROWS}")
    held = rows.toPandas().sort_values(key)
    return Frame(rows, spark.sparkContext.broadcast((held[key].to_numpy(), held[cols].to_numpy(float))))


def tiles(frame: Frame, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """The rows' places among the keys, their distances to all rows of the frame, and their keys."""
    height = max(1, TILE // max(len(frame.keys), 1))
    for x, batch in matrices(batches, 1):
        places = np.searchsorted(frame.keys, batch.column(0).to_numpy(zero_copy_only=False))
        for lo in range(0, len(x), height):
            yield places[lo : lo + height], frame.distances(x[lo : lo + height]), batch.column(0).slice(lo, height)
