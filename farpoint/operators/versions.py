"""The versions of each transaction, with the period in which each held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.operators.slices import in_slices
from farpoint.schema import TX_COLUMNS

ORDER = ["msg_ts", "msg_partition", "msg_offset"]
VERSION_COLUMNS = ["id", "version", "valid_from", "valid_to", *TX_COLUMNS[1:]]


def transaction_versions(messages: DataFrame) -> DataFrame:
    """One row per version of each id, from all its valid messages with their envelope.

    A message starts a version if any field differs from the id's message before
    it.  ``valid_to`` is the start of the next version, null for the last.  An id
    sent millions of times is spread over many tasks.
    """
    fields = F.struct(*TX_COLUMNS)
    rows = in_slices(messages.select(*TX_COLUMNS, *ORDER), ["id", *ORDER])
    ends = rows.groupBy("slice").agg(F.max_by(fields, F.struct("id", *ORDER)).alias("end"))
    # one row per slice
    ends = ends.select("slice", F.lag("end").over(Window.orderBy("slice")).alias("end_before"))
    before = F.lag(fields).over(Window.partitionBy("slice").orderBy("id", *ORDER))
    compared = rows.join(F.broadcast(ends), "slice").withColumn("before", F.coalesce(before, "end_before"))
    starts = compared.where(~F.col("before").eqNullSafe(fields)).drop("before", "end_before")
    return _numbered(starts).select(*VERSION_COLUMNS)


def _numbered(starts: DataFrame) -> DataFrame:
    """Add the number and the period of each version."""
    same_id = Window.partitionBy("slice", "id").orderBy(*ORDER)
    starts = starts.withColumns({"number": F.row_number().over(same_id), "next_ts": F.lead("msg_ts").over(same_id)}).checkpoint()
    edges = starts.groupBy("slice").agg(
        F.min(F.struct("id", *ORDER)).alias("first"), F.max(F.struct("id", "number")).alias("last")).select(
        "slice", F.col("first.id").alias("first_id"), F.unix_micros("first.msg_ts").alias("first_ts"),
        F.col("last.id").alias("last_id"), F.col("last.number").alias("n_last")).orderBy("slice").collect()
    carried, earlier = [], 0
    for i, edge in enumerate(edges):
        previous = edges[i - 1] if i else None
        if previous is None or previous.last_id != edge.first_id:
            earlier = 0
        else:
            earlier = previous.n_last + (earlier if previous.first_id == previous.last_id else 0)
        following = edges[i + 1] if i + 1 < len(edges) else None
        goes_on = following is not None and following.first_id == edge.last_id
        carried.append((edge.slice, edge.first_id, earlier, edge.last_id, following.first_ts if goes_on else None))
    schema = "slice int, first_id bigint, earlier bigint, last_id bigint, following bigint"
    joined = starts.join(F.broadcast(starts.sparkSession.createDataFrame(carried, schema)), "slice")
    next_slice = F.when(F.col("id") == F.col("last_id"), F.timestamp_micros("following"))
    return joined.withColumns({
        "version": F.col("number") + F.when(F.col("id") == F.col("first_id"), F.col("earlier")).otherwise(0),
        "valid_from": F.col("msg_ts"), "valid_to": F.coalesce("next_ts", next_slice)})
