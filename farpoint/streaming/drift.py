"""How far the cluster centres of an hour's messages lie from those of the hour before.

A message belongs to the hour in which it arrived at the broker, whatever micro-batch
brings it.  Each micro-batch stores its messages by hour and fits the hours that
it touched again from all their messages, so the result does not depend on how the
stream was cut, and a late message corrects its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farpoint.functions.distance import squared_sql
from farpoint.operators.detector import fit_score
from farpoint.operators.parsing import valid_and_invalid
from farpoint.schema import FEATURES, TX_COLUMNS
from farpoint.streaming.jobs import ENVELOPE, ORDER, _trigger, read_batches, write_batch_partition
from farpoint.streaming.source import once_per_message

CENTRES_SCHEMA = "arrival_hour bigint, cluster int, n_rows bigint, " + ", ".join(f"{v} double" for v in FEATURES) + ", batch_id bigint"


def follow_centres(stream: DataFrame, out: str, checkpoint: str, k: int = 4, n: int = 2,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the centres of every arrival hour under ``out``; invalid values are quarantined."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, valid, invalid = valid_and_invalid(batch, "msg_value", ENVELOPE)
        try:
            write_batch_partition(invalid, f"{out}/quarantine", batch_id)
            hour = F.floor(F.unix_seconds("msg_ts") / 3600).alias("arrival_hour")
            hours = [r[0] for r in valid.select(hour).distinct().collect()]
            if not hours:
                return
            valid.select("*", hour).write.mode("overwrite").partitionBy("arrival_hour").parquet(f"{out}/messages/batch_id={batch_id}")
            whole = batch.sparkSession.read.parquet(f"{out}/messages").where(F.col("arrival_hour").isin(hours))
            whole = whole.withColumn("arrival_hour", F.col("arrival_hour").cast("bigint"))
            write_batch_partition(hour_centres(whole, k, n), f"{out}/centres", batch_id)
        finally:
            parsed.unpersist()

    return _trigger(once_per_message(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger).start()


def hour_centres(messages: DataFrame, k: int, n: int) -> DataFrame:
    """The mean features and the size of each cluster of each hour; an hour with one message has none."""
    scored, _ = fit_score(messages, TX_COLUMNS, "id", k, n, by=["arrival_hour"], keep=["id", *ORDER, *FEATURES], first=ORDER)
    means = [F.avg(v).alias(v) for v in FEATURES]
    return scored.where("cluster is not null").groupBy("arrival_hour", "cluster").agg(F.count("*").alias("n_rows"), *means)


def centre_shifts(spark: SparkSession, out: str) -> DataFrame:
    """One row per hour that has centres: how far each lies from the nearest one of the hour before that has any."""
    stored = read_batches(spark, f"{out}/centres", CENTRES_SCHEMA)
    # the latest fit of an hour has all its messages; there is one row per hour to put in order
    hours = stored.groupBy("arrival_hour").agg(F.max("batch_id").alias("batch_id"))
    hours = hours.withColumn("before", F.lag("arrival_hour").over(Window.orderBy("arrival_hour")))
    centres = stored.join(hours, ["arrival_hour", "batch_id"])
    earlier = centres.select(F.col("arrival_hour").alias("before"), *[F.col(v).alias(f"{v}_before") for v in FEATURES])
    distance = F.expr(f"sqrt({squared_sql(tuple(FEATURES), tuple(f'{v}_before' for v in FEATURES))})")
    shifts = centres.join(earlier, "before", "left").groupBy("arrival_hour", "cluster", "n_rows").agg(F.min(distance).alias("shift"))
    return shifts.groupBy("arrival_hour").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").cast("int").alias("n_centres"),
        F.avg("shift").alias("mean_shift"), F.max("shift").alias("max_shift"),
    ).select(F.timestamp_seconds(F.col("arrival_hour") * 3600).alias("batch_start"), "n_rows", "n_centres", "mean_shift", "max_shift")
