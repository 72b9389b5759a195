"""Every version of each streamed transaction, kept in a table that grows with the stream.

The table is filed by ranges of ids.  A micro-batch stores its messages and writes
the history of the ranges that it touched again from all their messages, so a
late message takes its place in the order, and neither the cut of the stream nor
a restart changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farpoint.operators.versions import ORDER, VERSION_COLUMNS, transaction_versions
from farpoint.schema import TX_COLUMNS, TX_TYPES
from farpoint.streaming.jobs import each_valid_batch, read_batches

_FIELDS = ", ".join(f"{c} {TX_TYPES[c].simpleString()}" for c in TX_COLUMNS)
_FOLDERS = "batch_id bigint, id_range bigint"
MESSAGES_SCHEMA = f"{_FIELDS}, msg_ts timestamp, msg_partition int, msg_offset bigint, {_FOLDERS}"
VERSIONS_SCHEMA = f"version bigint, valid_from timestamp, valid_to timestamp, {_FIELDS}, {_FOLDERS}"


def keep_history(stream: DataFrame, out: str, checkpoint: str, range_bits: int = 20,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep the versions of all valid messages under ``out``; invalid values are quarantined.

    A range holds 2^range_bits neighbouring ids.
    """
    id_range = F.shiftright("id", range_bits).alias("id_range")

    def write(valid: DataFrame, batch_id: int) -> None:
        ranges = [r[0] for r in valid.select(id_range).distinct().collect()]
        if not ranges:
            return
        valid.select(*TX_COLUMNS, *ORDER, id_range).write.mode("overwrite").partitionBy("id_range").parquet(
            f"{out}/messages/batch_id={batch_id}")
        messages = read_batches(valid.sparkSession, f"{out}/messages", MESSAGES_SCHEMA).where(F.col("id_range").isin(ranges))
        transaction_versions(messages).select("*", id_range).write.mode("overwrite").partitionBy("id_range").parquet(
            f"{out}/versions/batch_id={batch_id}")

    return each_valid_batch(stream, write, out, checkpoint, trigger)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """The stored versions: for each range of ids those that the last batch with such ids wrote."""
    stored = read_batches(spark, f"{out}/versions", VERSIONS_SCHEMA)
    latest = stored.groupBy("id_range").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(latest, ["id_range", "batch_id"]).select(*VERSION_COLUMNS)
