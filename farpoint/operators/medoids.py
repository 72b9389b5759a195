"""Partitioning around medoids (PAM), for one or many k at once.

Cost is the sum over rows of the unsquared Euclidean distance to the nearest
medoid.  BUILD adds medoids one at a time, each the row that lowers the cost
most (the first: least total distance); the first k medoids of a BUILD to
``max(ks)`` are the BUILD for k, so one BUILD serves a whole sweep.  SWAP then
applies, for every k, the medoid/non-medoid exchange that lowers the cost
most, while one lowers it by more than a relative ``tol``.  Ties go to the
lowest key.

Every step compares all pairs of rows once, in tiles: the frame, which is
bounded, goes to every task, and each task takes a share of the rows as
candidates.  No pair is stored or shuffled; a task returns its best candidates.
The change of cost for replacing medoid m by candidate c is split as in FastPAM1
(Schubert and Rousseeuw, 2019):

    delta(m, c) = sum_r a(r, c) + sum_{r: nearest(r) = m} (b(r, c) - a(r, c))
    a(r, c) = min(d(r, c), d1(r)) - d1(r),   b(r, c) = min(d(r, c), d2(r)) - d1(r)

with d1 and d2 each row's distances to its nearest and second-nearest medoid,
so one tile prices every exchange of its candidates for every k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farpoint.operators.tiles import Frame, bounded_frame, tiles
from farpoint.session import shared_dir, ship_package

#: Best candidates of a tile: model, candidate's place, the medoid's number that it replaces, change of cost.
PICKS = "model int, place long, slot int, delta double"


def pam(frame: DataFrame, key: str, cols: list[str], ks: list[int], tol: float = 1e-9) -> tuple[DataFrame, dict[int, list]]:
    """Medoids for every k in ``ks`` and the labels: ``k, <key>, cluster, dist, is_medoid``.

    Medoids are numbered 0..k-1 in key order; each row's cluster is its
    nearest medoid, ties to the lowest number.
    """
    shared_dir(frame.sparkSession)
    ship_package(frame.sparkSession)
    held = bounded_frame(frame, key, cols)
    try:
        order = _build(held, min(max(ks), len(held.keys)), tol)
        medoids = {k: order[:k] for k in ks}
        active = [k for k in ks if len(medoids[k]) < len(held.keys)]
        while active:
            moves = _swaps(held, [medoids[k] for k in active], tol)
            for k, move in zip(list(active), moves, strict=True):
                if move is None:
                    active.remove(k)
                else:
                    place, slot = move
                    medoids[k] = [place if i == slot else m for i, m in enumerate(medoids[k])]
        # places follow the keys, so sorted places number the medoids in key order
        final = {k: sorted(places) for k, places in medoids.items()}
        return _labels(held, key, final).checkpoint(eager=True), {k: [held.keys[m].item() for m in places] for k, places in final.items()}
    finally:
        held.close()


def _priced(held: Frame, price: Callable[[np.ndarray, np.ndarray], Iterator[tuple[int, int, int, float]]]) -> list[tuple]:
    """What ``price`` picks from every tile of distances and its candidates' places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, distances, _ in tiles(held, batches):
            if picks := list(price(places, distances)):
                columns = list(zip(*picks, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int32(), pa.float64()), strict=True)], ["model", "place", "slot", "delta"])

    return [tuple(r) for r in held.rows.mapInArrow(run, PICKS).collect()]


def _build(held: Frame, count: int, tol: float) -> list[int]:
    """Places of the first ``count`` medoids."""
    order: list[int] = []
    nearest = None
    while len(order) < count:
        scale = 0.0 if nearest is None else float(nearest.sum())

        def price(places: np.ndarray, distances: np.ndarray, nearest=nearest, scale=scale, chosen=tuple(order)):
            change = distances.sum(axis=1) if nearest is None else np.minimum(distances - nearest, 0).sum(axis=1)
            change[np.isin(places, chosen)] = np.inf
            least = change.min()
            for i in np.flatnonzero(change <= least + tol * max(scale, abs(least), 1.0)):
                if np.isfinite(change[i]):
                    yield 0, places[i], 0, change[i]

        picks = _priced(held, price)
        least = min(p[3] for p in picks)
        place = min(p[1] for p in picks if p[3] <= least + tol * max(scale, abs(least), 1.0))
        order.append(place)
        reach = held.distances(held.points[[place]])[0]
        nearest = reach if nearest is None else np.minimum(nearest, reach)
    return order


def _swaps(held: Frame, models: list[list[int]], tol: float) -> list[tuple[int, int] | None]:
    """For each model the best exchange, as the new medoid's place and the number of the one it replaces; None if none helps."""
    states = []
    for medoids in models:
        reach = held.distances(held.points[medoids])
        near = reach.argmin(axis=0)
        two = np.sort(reach, axis=0)[:2]
        second = two[1] if len(medoids) > 1 else np.full(len(near), np.inf)
        states.append((near, two[0], second, np.array(medoids), float(two[0].sum())))
    shared = held.rows.sparkSession.sparkContext.broadcast(states)

    def price(places: np.ndarray, distances: np.ndarray):
        for model, (near, first, second, medoids, cost) in enumerate(shared.value):
            kept = np.minimum(distances, first) - first
            member = (near[:, None] == np.arange(len(medoids))).astype(float)
            delta = kept.sum(axis=1)[:, None] + (np.minimum(distances, second) - first - kept) @ member
            delta[np.isin(places, medoids)] = np.inf
            row, slot = np.nonzero(delta <= min(delta.min(), 0) + tol * cost)
            yield from zip([model] * len(row), places[row], slot, delta[row, slot], strict=True)

    picks: list[list[tuple]] = [[] for _ in models]
    for model, place, slot, delta in _priced(held, price):
        picks[model].append((place, models[model][slot], slot, delta))
    shared.unpersist()
    found: list[tuple[int, int] | None] = []
    for (*_, cost), options in zip(states, picks, strict=True):
        least = min((o[3] for o in options), default=0.0)
        if least >= -tol * cost:
            found.append(None)
        else:
            place, _, slot, _ = min(o for o in options if o[3] <= least + tol * cost)
            found.append((place, slot))
    return found


def _labels(held: Frame, key: str, medoids: dict[int, list[int]]) -> DataFrame:
    """Each row's nearest medoid for every k."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, distances, keys in tiles(held, batches):
            for k, chosen in medoids.items():
                reach = distances[:, chosen]
                cluster = reach.argmin(axis=1).astype(np.int32)
                columns = [np.full(len(places), k, np.int32), keys, cluster, reach.min(axis=1), np.isin(places, chosen)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["k", key, "cluster", "dist", "is_medoid"])

    return held.rows.mapInArrow(run, f"k int, `{key}` {held.rows.schema[key].dataType.simpleString()}, cluster int, dist double, is_medoid boolean")
