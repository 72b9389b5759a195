"""Structured Streaming jobs over the message topic.

* ``subscribe``: each message of the subscribed topics once, with its envelope.
* ``parse_stream``: typed transactions from message values; invalid and
  deleted values go to a quarantine table with their offsets.
* ``land_hourly``: every message body archived as text under
  ``topic=/day=/hour=`` folders of its arrival time, a new file per trigger.
* ``upsert_stream``: the latest valid transaction per id in a keyed table.
* ``ScoringStream``: each micro-batch fitted and scored on its own rows,
  upserted into the keyed result table, with the reports rewritten from the
  whole table and the batch's scatter points appended after every batch.

Re-deliveries are dropped by key with checkpointed state, and every sink is
either Spark's exactly-once file sink or a ``foreachBatch`` writer that
overwrites its own ``batch_id`` partition, so a replayed batch replaces its
earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farpoint.operators.detector import centres_frame, fit_score, validate
from farpoint.operators.parsing import valid_and_invalid
from farpoint.operators.ranking import global_rank, score_order
from farpoint.operators.saved_model import load_model, score_by_model
from farpoint.schema import KEYED_COLUMNS, REPORT_COLUMNS, TX_COLUMNS
from farpoint.sources.csv import read_reports, write_csv_report
from farpoint.sources.files import FolderPublisher, exists
from farpoint.sources.keyed import KeyedTable
from farpoint.sources.landing import body_as_line, land_messages, read_landing
from farpoint.streaming.source import once_per_message

ENVELOPE = ["msg_partition", "msg_offset", "msg_ts"]
ORDER = ["msg_ts", "msg_partition", "msg_offset"]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything the batch writers wrote under ``path`` (empty when nothing was written)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def each_valid_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Pass the valid messages of each micro-batch to ``handle``, with its number; invalid values are quarantined.

    After a failure the last batch may be passed again, so ``handle`` replaces what it wrote of it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, valid, bad = valid_and_invalid(batch, "msg_value", ENVELOPE)
        try:
            write_batch_partition(bad, f"{out}/quarantine", batch_id)
            handle(valid, batch_id)
        finally:
            parsed.unpersist()

    return _trigger(once_per_message(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger).start()


def subscribe(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each message once, envelope and all, in a Parquet file sink."""
    return _trigger(once_per_message(stream).writeStream.format("parquet")
                    .option("checkpointLocation", checkpoint), trigger).start(out)


def land_hourly(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive message bodies as text by topic, arrival day and arrival hour (UTC).

    Deleted messages (null body) write nothing; the key is not archived.  A body
    is one line whatever it holds; ``read_landing`` restores it.  The
    default trigger for a running archive is every 5 seconds, which rolls a new
    file in each touched folder per trigger.
    """
    landed = land_messages(once_per_message(stream)).select(
        "topic", "day", "hour", body_as_line(F.col("body")).alias("value"))
    writer = (landed.writeStream.format("text").partitionBy("topic", "day", "hour")
              .option("lineSep", "\n").option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger or {"processingTime": "5 seconds"}).start(out)


def read_text_landing(spark: SparkSession, root: str) -> DataFrame:
    """The archived bodies with their folder: ``topic, day, hour, body``."""
    return read_landing(spark, root, "text").select("topic", "day", "hour", "body")


def parse_stream(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed transactions from each message's value (the key is ignored); invalid values are quarantined."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, valid, bad = valid_and_invalid(batch, "msg_value", ENVELOPE)
        write_batch_partition(valid, f"{out}/valid", batch_id)
        write_batch_partition(bad, f"{out}/quarantine", batch_id)
        parsed.unpersist()
    return _trigger(once_per_message(stream).writeStream.foreachBatch(write)
                    .option("checkpointLocation", checkpoint), trigger).start()


def upsert_stream(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                  quarantine: str | None = None) -> StreamingQuery:
    """Keep the latest valid transaction per id (by message time, partition, offset) in a keyed table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, valid, bad = valid_and_invalid(batch, "msg_value", ENVELOPE)
        if quarantine:
            write_batch_partition(bad, quarantine, batch_id)
        table = KeyedTable(batch.sparkSession, table_path)
        table.upsert(valid, order=ORDER, columns=[*TX_COLUMNS, *ORDER])
        parsed.unpersist()
    return _trigger(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    trigger).start()


def score_by_saved_model(stream: DataFrame, model: str, features: list[str], n: int, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Score every valid message by the model stored at ``model``, without fitting; invalid values are quarantined."""
    fitted, _ = load_model(stream.sparkSession, model, features, n)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, valid, bad = valid_and_invalid(batch, "msg_value", ENVELOPE)
        scored = score_by_model(valid, fitted)
        write_batch_partition(scored.select(*ENVELOPE, "id", "amount", "class", "cluster", "umbral"), f"{out}/scores", batch_id)
        write_batch_partition(bad, f"{out}/quarantine", batch_id)
        parsed.unpersist()

    return _trigger(once_per_message(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger).start()


@dataclass
class ScoringPaths:
    table: str
    scores: str
    quarantine: str
    reports: str
    scatter: str


def scoring_paths(root: str) -> ScoringPaths:
    return ScoringPaths(f"{root}/scored", f"{root}/scores", f"{root}/quarantine", f"{root}/reports", f"{root}/scatter")


SCORES_SCHEMA = ("msg_partition int, msg_offset bigint, msg_ts timestamp, id bigint, cluster int, "
                 "umbral double, batch_id bigint")
MODEL_SCORES_SCHEMA = ("msg_partition int, msg_offset bigint, msg_ts timestamp, id bigint, amount double, class int, "
                       "cluster int, umbral double, batch_id bigint")
SCATTER_SCHEMA = ("msg_partition int, msg_offset bigint, id bigint, x double, y double, grp int, "
                  "batch_id bigint")


class ScoringStream:
    """Score every micro-batch with a model fitted on that batch alone.

    Per non-empty batch: parse (quarantining invalid values), fit scale, PCA
    and k-means on the batch's valid rows and score them; store the scores
    under the batch id; upsert the rows into the keyed result table, where the
    latest message per id wins; rewrite both reports from the whole table; and
    append the batch's points and centres to the scatter series.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 4, n: int = 2, range_bits: int = 20):
        validate(k, n, len(TX_COLUMNS))
        self.spark, self.k, self.n = spark, k, n
        self.paths = scoring_paths(root)
        self.table = KeyedTable(spark, self.paths.table, range_bits=range_bits)
        self.publisher = FolderPublisher(spark)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed, valid, bad = valid_and_invalid(batch, "msg_value", ENVELOPE)
        try:
            write_batch_partition(bad, self.paths.quarantine, batch_id)
            if valid.isEmpty():
                return
            scored, model = fit_score(valid, TX_COLUMNS, "id", self.k, self.n)
            scored = scored.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
            write_batch_partition(scored.select(*ENVELOPE, "id", "cluster", "umbral"), self.paths.scores, batch_id)
            self.table.upsert(scored, order=ORDER, columns=[*KEYED_COLUMNS, *ORDER])
            self.refresh_reports(batch_id)
            pts = scored.select("msg_partition", "msg_offset", "id", F.col("pc1").alias("x"), (F.col("pc2") if "pc2" in scored.columns else F.lit(0.0)).alias("y"),
                                (F.col("cluster") + 1).alias("grp"))
            centres = centres_frame(self.spark, model)
            cen = centres.select(
                F.lit(None).cast("int").alias("msg_partition"), F.lit(None).cast("bigint").alias("msg_offset"),
                F.lit(None).cast("bigint").alias("id"), F.col("c1").alias("x"), (F.col("c2") if "c2" in centres.columns else F.lit(0.0)).alias("y"),
                F.lit(0).alias("grp"))
            write_batch_partition(pts.unionByName(cen), self.paths.scatter, batch_id)
            scored.unpersist()
        finally:
            parsed.unpersist()

    def refresh_reports(self, batch_id: int) -> None:
        """Rewrite the ranking and the known-fraud list from the whole table, each folder swapped whole."""
        whole = self.table.read().select(*REPORT_COLUMNS, "class")
        ranked = global_rank(whole.select(*REPORT_COLUMNS), score_order()).select(*REPORT_COLUMNS)
        fraud = whole.where(F.col("class") == 1).select(*REPORT_COLUMNS)
        for name, df in (("order", ranked), ("real_fraud", fraud)):
            staging = f"{self.paths.reports}/_staging-{name}-{batch_id}"
            write_csv_report(df, staging)
            self.publisher.publish(staging, f"{self.paths.reports}/{name}", str(batch_id))

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return _trigger(once_per_message(stream).writeStream.foreachBatch(self.process)
                        .option("checkpointLocation", checkpoint), trigger or {"processingTime": "2 seconds"}).start()

    # --- results -----------------------------------------------------------------
    def stored(self) -> DataFrame:
        return self.table.read().select(*KEYED_COLUMNS)

    def scores(self) -> DataFrame:
        return read_batches(self.spark, self.paths.scores, SCORES_SCHEMA)

    def scatter(self) -> DataFrame:
        return read_batches(self.spark, self.paths.scatter, SCATTER_SCHEMA)

    def reports(self) -> DataFrame:
        """Both report folders as the last refresh left them."""
        return read_reports(self.spark, self.paths.reports)
