"""Rows in order, spread over tasks.

Neighbours and running counts usually put a whole group in order in one task.  A
slice is a stretch of the ordered rows that fits into a task, however large the
groups are: a group may fill many slices, and what passes from one slice to the
next is a row or a sum for each slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.session import shared_dir


def in_slices(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with the number of their ``slice``; rows equal in ``order`` share one, and numbers rise with the order.

    The rows are written to the checkpoint folder, since another run of the same
    plan could cut them elsewhere.
    """
    shared_dir(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).checkpoint()
