"""Distance expressions, written as SQL text.

Distance expressions over many features (28 per row, or a pair of 28-long
arrays) are generated as SQL and parsed once on the JVM; building them call by call
from Python costs thousands of round trips per step.  Every distance is
summed in column order with the same ``(x - y) * (x - y)`` form, so a row's
distance to itself is exactly 0 and distances computed in different queries
agree bit for bit.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return f"`{name}`"


def squared_sql(a: tuple[str, ...], b: tuple[str, ...]) -> str:
    """SQL for the sum over i of (a_i - b_i) * (a_i - b_i)."""
    return " + ".join(f"(({_q(x)} - {_q(y)}) * ({_q(x)} - {_q(y)}))" for x, y in zip(a, b))


@lru_cache(maxsize=64)
def array_squared_sql(a: str, b: str, n: int) -> str:
    """SQL for the sum over i < n of (a[i] - b[i]) * (a[i] - b[i]) for two array columns."""
    return " + ".join(f"(({_q(a)}[{i}] - {_q(b)}[{i}]) * ({_q(a)}[{i}] - {_q(b)}[{i}]))" for i in range(n))


def squared_distance(a: list[str], b: list[str]) -> Column:
    """Squared Euclidean distance between two lists of columns, with no square root."""
    return F.expr(squared_sql(tuple(a), tuple(b)))


def euclidean_distance(a: list[str], b: list[str]) -> Column:
    """Euclidean distance between two lists of columns."""
    return F.expr(f"sqrt({squared_sql(tuple(a), tuple(b))})")
