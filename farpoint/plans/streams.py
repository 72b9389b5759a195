"""Streaming jobs run over a captured topic table until it is fully read.

Each function starts the job on the ``topic_messages`` capture under ``root``
with a fresh checkpoint, waits until every available message is processed,
stops it, and returns what the job stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.detector import fit_score
from farpoint.operators.parsing import valid_and_invalid
from farpoint.operators.saved_model import save_model, score_of_share
from farpoint.plans.jobs import score_archive
from farpoint.schema import FEATURES, MESSAGE_COLUMNS, TX_COLUMNS
from farpoint.session import run_dir
from farpoint.sources.keyed import KeyedTable
from farpoint.sources.landing import read_landing
from farpoint.streaming import drift, history, jobs
from farpoint.streaming.source import capture_of_table, read_messages

CARD_TX = "card-tx"
# What a saved model looks at: the label and the growing id and time would not compare between batches.
MODEL_FEATURES = [*FEATURES, "amount"]


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def stream_source(spark: SparkSession, root: str) -> DataFrame:
    """Each card-tx message once, with string key and value and its envelope."""
    out = run_dir(spark, "subscribe")
    stream = read_messages(spark, capture_of_table(root, topics=[CARD_TX]))
    _run(jobs.subscribe(stream, f"{out}/messages", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/messages").select(*MESSAGE_COLUMNS)


def stream_parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions from card-tx message values; invalid and deleted values are quarantined."""
    out = run_dir(spark, "parse-stream")
    stream = read_messages(spark, capture_of_table(root, topics=[CARD_TX]))
    _run(jobs.parse_stream(stream, out, f"{out}/checkpoint"))
    schema = "msg_partition int, msg_offset bigint, msg_ts timestamp, " + ", ".join(
        f"{c} {'bigint' if c in ('id', 'time') else 'int' if c == 'class' else 'double'}" for c in TX_COLUMNS)
    return jobs.read_batches(spark, f"{out}/valid", schema).drop("batch_id")


def stream_land_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Every message body of both topics archived as text by topic, arrival day and hour."""
    out = run_dir(spark, "landing")
    stream = read_messages(spark, capture_of_table(root))
    _run(jobs.land_hourly(stream, f"{out}/landed", f"{out}/checkpoint"))
    return jobs.read_text_landing(spark, f"{out}/landed")


def archive_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every message body as text by topic and hour, then score each archived hour from that text."""
    out = run_dir(spark, "archive-scoring")
    stream = read_messages(spark, capture_of_table(root))
    _run(jobs.land_hourly(stream, f"{out}/archive", f"{out}/checkpoint", trigger={"availableNow": True}))
    return score_archive(spark, f"{out}/archive", f"{out}/scores")


def stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid card-tx transaction per id, kept in a keyed table across batches."""
    out = run_dir(spark, "upsert-stream")
    stream = read_messages(spark, capture_of_table(root, topics=[CARD_TX]))
    _run(jobs.upsert_stream(stream, f"{out}/table", f"{out}/checkpoint", quarantine=f"{out}/quarantine"))
    return KeyedTable(spark, f"{out}/table").read().select(*TX_COLUMNS)


def train_model(spark: SparkSession, landing_root: str, out: str, topic: str = CARD_TX, k: int = 4, n: int = 2,
                percent: int | None = None) -> None:
    """Fit one model on all valid archived lines of a topic and save it as ``out/model``; invalid lines are quarantined.

    k-means starts from the k smallest ids, each at its first archived line.  With
    ``percent``, the least score that so many percent of the lines don't exceed is
    saved as the model's cut-off.
    """
    lines = read_landing(spark, landing_root).where(F.col("topic") == topic)
    place = ["day", "hour", "file_name", "line_no"]
    parsed, valid, invalid = valid_and_invalid(lines, "body", place)
    try:
        invalid.write.parquet(f"{out}/invalid-lines")
        scored, model = fit_score(valid, MODEL_FEATURES, "id", k, n, keep=["id", *place], first=place)
        save_model(spark, model, f"{out}/model", None if percent is None else score_of_share(scored, percent))
    finally:
        parsed.unpersist()


def saved_model_scoring_job(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Score the card-tx stream by one model of the archived transactions, so that all scores compare."""
    out = run_dir(spark, "saved-model")
    train_model(spark, f"{root.rstrip('/')}/landed_lines.parquet", out, n=n)
    stream = read_messages(spark, capture_of_table(root, topics=[CARD_TX]))
    _run(jobs.score_by_saved_model(stream, f"{out}/model", MODEL_FEATURES, n, out, f"{out}/checkpoint"))
    return jobs.read_batches(spark, f"{out}/scores", jobs.MODEL_SCORES_SCHEMA).select(
        "msg_partition", "msg_offset", "id", "cluster", "umbral")


def transaction_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each card-tx transaction with the period in which it held."""
    out = run_dir(spark, "history")
    stream = read_messages(spark, capture_of_table(root, topics=[CARD_TX]))
    _run(history.keep_history(stream, out, f"{out}/checkpoint"))
    return history.read_history(spark, out)


def stream_batch_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour of card-tx messages, how far its cluster centres moved from the hour before."""
    out = run_dir(spark, "drift")
    stream = read_messages(spark, capture_of_table(root, topics=[CARD_TX]))
    _run(drift.follow_centres(stream, out, f"{out}/checkpoint"))
    return drift.centre_shifts(spark, out)


def run_scoring(spark: SparkSession, root: str) -> jobs.ScoringStream:
    out = run_dir(spark, "scoring-stream")
    job = jobs.ScoringStream(spark, out)
    stream = read_messages(spark, capture_of_table(root, topics=[CARD_TX]))
    _run(job.start(stream, f"{out}/checkpoint"))
    return job


def stream_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """The keyed result table after scoring every card-tx micro-batch on its own fit."""
    return run_scoring(spark, root).stored()


def stream_microbatch_score(spark: SparkSession, root: str) -> DataFrame:
    """Each valid card-tx message scored by the model of its own micro-batch."""
    return run_scoring(spark, root).scores().select("batch_id", "msg_partition", "msg_offset", "id", "cluster",
                                                    "umbral")


def stream_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The ranking and known-fraud reports as the scoring stream left them after its last batch."""
    return run_scoring(spark, root).reports()


def stream_scatter_feed(spark: SparkSession, root: str) -> DataFrame:
    """The growing scatter series of the scoring stream: each batch's points and centres."""
    return run_scoring(spark, root).scatter().select("batch_id", "msg_partition", "msg_offset", "id", "x", "y",
                                                     "grp")
