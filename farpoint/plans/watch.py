"""Jobs that compare the live stream with the archived transactions.

Each learns from all valid archived lines of the card-tx topic and looks at the
features ``v1..v28`` and ``amount``, never at a transaction's own label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.feature_shift import feature_shift
from farpoint.operators.fraud_model import fraud_probability, learn_fraud, load_fraud_model, save_fraud_model
from farpoint.operators.parsing import parse_transactions, valid_and_invalid
from farpoint.operators.saved_model import load_model
from farpoint.plans.reporting import valid_card_tx
from farpoint.plans.streams import CARD_TX, MODEL_FEATURES, _run, train_model
from farpoint.schema import LINE_ID_COLUMNS
from farpoint.session import run_dir
from farpoint.sources.landing import read_landing
from farpoint.streaming import alerts, jobs
from farpoint.streaming.source import capture_of_table, read_messages

PROBABILITY_SCHEMA = "msg_partition int, msg_offset bigint, id bigint, fraud_prob double, batch_id bigint"


def card_tx_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, f"{root.rstrip('/')}/landed_lines.parquet").where(F.col("topic") == CARD_TX)


def fraud_alert_job(spark: SparkSession, root: str, percent: int = 99, n: int = 2) -> DataFrame:
    """One alert for each streamed id that scores above the cut-off of the archived transactions."""
    out = run_dir(spark, "alerts")
    train_model(spark, f"{root.rstrip('/')}/landed_lines.parquet", out, n=n, percent=percent)
    stream = read_messages(spark, capture_of_table(root, topics=[CARD_TX]))
    _run(alerts.raise_alerts(stream, f"{out}/model", MODEL_FEATURES, n, out, f"{out}/checkpoint"))
    _, cutoff = load_model(spark, f"{out}/model", MODEL_FEATURES, n)
    return alerts.read_alerts(spark, out).withColumn("cutoff", F.lit(cutoff).cast("double"))


def score_fraud(stream: DataFrame, model: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Give every valid message its probability of fraud by the model stored at ``model``."""
    probability = fraud_probability(load_fraud_model(stream.sparkSession, model)).alias("fraud_prob")

    def write(valid: DataFrame, batch_id: int) -> None:
        scored = valid.select("msg_partition", "msg_offset", "id", probability)
        jobs.write_batch_partition(scored, f"{out}/probabilities", batch_id)

    return jobs.each_valid_batch(stream, write, out, checkpoint, trigger)


def learned_fraud_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """The probability of fraud of each card-tx message, learned from the known frauds of the archive."""
    out = run_dir(spark, "learned-fraud")
    parsed, valid, invalid = valid_and_invalid(card_tx_lines(spark, root), "body", LINE_ID_COLUMNS)
    try:
        invalid.write.parquet(f"{out}/invalid-lines")
        save_fraud_model(spark, learn_fraud(valid, MODEL_FEATURES), f"{out}/model")
    finally:
        parsed.unpersist()
    stream = read_messages(spark, capture_of_table(root, topics=[CARD_TX]))
    _run(score_fraud(stream, f"{out}/model", out, f"{out}/checkpoint"))
    return jobs.read_batches(spark, f"{out}/probabilities", PROBABILITY_SCHEMA).drop("batch_id")


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature of each arrival hour's messages has moved from the archived transactions."""
    archived = parse_transactions(card_tx_lines(spark, root), "body", on_error="quarantine")
    hour = F.floor(F.unix_seconds("msg_ts") / 3600)
    moved = feature_shift(archived, valid_card_tx(spark, root), hour, MODEL_FEATURES)
    return moved.select(F.timestamp_seconds(F.col("part") * 3600).alias("hour_start"), "feature",
                        F.col("n_rows").alias("n_messages"), "distance")
