"""One alert for each id whose messages score above a cut-off that was stored with the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farpoint.operators.saved_model import load_model, score_by_model
from farpoint.sources.keyed import KeyedTable
from farpoint.streaming.jobs import ORDER, each_valid_batch

#: Scores this close to the cut-off don't raise an alert.
MARGIN = 1e-6
_FIRST = [*ORDER, "amount", "class", "umbral"]
ALERTS_SCHEMA = ("id bigint, msg_ts timestamp, msg_partition int, msg_offset bigint, amount double, class int, umbral double, "
                 "n_suspicious bigint, n_before bigint, batch_id bigint")


def raise_alerts(stream: DataFrame, model: str, features: list[str], n: int, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts in a table keyed by id under ``out``; invalid values are quarantined.

    Each alert tells of the id's first suspicious message and counts all of them.
    A model without a cut-off raises none.
    """
    fitted, cutoff = load_model(stream.sparkSession, model, features, n)

    def write(valid: DataFrame, batch_id: int) -> None:
        if cutoff is None:
            return
        suspicious = score_by_model(valid, fitted).where(F.col("umbral") > cutoff + MARGIN)
        table = KeyedTable(valid.sparkSession, f"{out}/alerts")
        table.upsert(merge_alerts(table.read(ALERTS_SCHEMA), suspicious, batch_id))

    return each_valid_batch(stream, write, out, checkpoint, trigger)


def merge_alerts(stored: DataFrame, suspicious: DataFrame, batch_id: int) -> DataFrame:
    """The alerts of the ids in ``suspicious``, with what is stored of them.

    A stored alert also holds the count before its last batch, so a batch that is
    repeated after a failure counts once.
    """
    found = suspicious.groupBy("id").agg(F.min(F.struct(*_FIRST)).alias("found"), F.count("*").alias("n_found"))
    held = stored.select("id", F.struct(*_FIRST).alias("held"), "n_suspicious", "n_before", "batch_id")
    before = F.when(F.col("batch_id") == batch_id, F.col("n_before")).otherwise(F.coalesce("n_suspicious", F.lit(0)))
    merged = found.join(held, "id", "left").select(
        "id", F.least("found", "held").alias("first"), "n_found", before.cast("bigint").alias("n_before"))
    return merged.select("id", "first.*", (F.col("n_found") + F.col("n_before")).alias("n_suspicious"), "n_before",
                         F.lit(batch_id).cast("bigint").alias("batch_id"))


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts raised so far."""
    return KeyedTable(spark, f"{out}/alerts").read(ALERTS_SCHEMA).select(
        "id", F.col("msg_ts").alias("alert_ts"), "amount", "class", "umbral", "n_suspicious")
