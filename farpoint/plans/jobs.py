"""End-to-end batch jobs over the landing zone.

``score_landed_hour`` is the batch scoring job: one landed hour folder is
parsed, invalid lines are quarantined with their reason, the valid lines are
fitted and scored, the keyed result table is replaced with the scored rows,
and the ranked and known-fraud reports and the scatter data are written.

``score_every_hour`` runs the same scoring for every hour folder of a topic,
each hour fitted on its own lines.  All hours are fitted together: every pass
is one aggregation grouped by (day, hour), so a crowded hour is spread over
many tasks and the number of Spark jobs does not grow with the number of hours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.detector import centres_frame, fit_score, validate
from farpoint.operators.parsing import valid_and_invalid
from farpoint.operators.selection import values_at_ranks
from farpoint.plans.reporting import card_tx_messages, write_reports
from farpoint.plans.reporting import scored as scored_rows
from farpoint.schema import KEYED_COLUMNS, SCORED_COLUMNS, TX_COLUMNS
from farpoint.session import run_dir
from farpoint.sources.keyed import KeyedTable, latest_per_key
from farpoint.sources.landing import landing_hour_scan, read_landing


HOURLY_SCHEMA = "file_name string, line_no int, id bigint, cluster int, umbral double, day string, hour string"
MESSAGE_ORDER = ["msg_ts", "msg_partition", "msg_offset"]
ARCHIVE_SCHEMA = ("id bigint, time bigint, amount double, class int, cluster int, umbral double, "
                  "topic string, day string, hour string")


@dataclass
class BatchOutputs:
    """Where a batch scoring run wrote its results."""

    table: str
    quarantine: str
    reports: str
    scatter: str


def batch_outputs(root: str) -> BatchOutputs:
    return BatchOutputs(f"{root}/scored", f"{root}/quarantine", f"{root}/reports", f"{root}/scatter")


def second(frame: DataFrame, name: str) -> Column:
    """The second coordinate, or 0 where the model has only one."""
    return F.col(name) if name in frame.columns else F.lit(0.0)


def scatter_data(scored: DataFrame, centres: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Points as (id, x, y, cluster + 1) and centres as group 0 with a null id; y is 0 with one component."""
    by = by or []
    pts = scored.select(*by, "id", F.col("pc1").alias("x"), second(scored, "pc2").alias("y"),
                        (F.col("cluster") + 1).alias("grp"))
    cen = centres.select(*by, F.lit(None).cast("bigint").alias("id"), F.col("c1").alias("x"),
                         second(centres, "c2").alias("y"), F.lit(0).alias("grp"))
    return pts.unionByName(cen)


def score_landed_hour(spark: SparkSession, landing_root: str, out_root: str, topic: str, day: str, hour: str,
                      k: int = 4, n: int = 2, fmt: str = "parquet") -> DataFrame:
    """Score one landed hour and store it as the keyed result table; returns the stored rows.

    ``fmt="text"`` scores an hour of the text archive that the landing stream writes.
    """
    validate(k, n, len(TX_COLUMNS))
    out = batch_outputs(out_root)
    lines = landing_hour_scan(spark, landing_root, topic, day, hour, fmt)
    parsed, valid, invalid = valid_and_invalid(lines, "body", ["file_name", "line_no"])
    try:
        invalid.write.mode("overwrite").parquet(out.quarantine)
        scored, model = fit_score(valid, TX_COLUMNS, "id", k, n)
        scored = scored.persist()
        stored = scored.dropDuplicates(["id"]).select(*SCORED_COLUMNS)
        table = KeyedTable(spark, out.table)
        table.replace(stored)
        result = table.read().select(*SCORED_COLUMNS)
        write_reports(result, out.reports, view="scored_batch")
        scatter_data(scored, centres_frame(spark, model)).write.mode("overwrite").parquet(out.scatter)
        scored.unpersist()
        return result
    finally:
        parsed.unpersist()


def score_every_hour(spark: SparkSession, landing_root: str, out_root: str, topic: str = "card-tx",
                     k: int = 4, n: int = 2) -> DataFrame:
    """Score every landed hour of ``topic``, each fitted on its own valid lines.

    Returns one row per valid line: day, hour, file_name, line_no, id,
    cluster, umbral.  Results are written to one folder per hour; invalid
    lines go to a quarantine folder with their reason.
    """
    validate(k, n, len(TX_COLUMNS))
    lines = read_landing(spark, landing_root).where(F.col("topic") == topic)
    return _score_folders(lines, out_root, ["day", "hour"], ["file_name", "line_no", "id"], k, n, HOURLY_SCHEMA)


def score_archive(spark: SparkSession, archive_root: str, out_root: str, k: int = 4, n: int = 2) -> DataFrame:
    """Score every hour of the text archive that the landing stream writes, each topic's hour on its own bodies.

    Returns one row per valid body: topic, day, hour, id, time, amount, class,
    cluster, umbral.  Invalid bodies go to a quarantine folder with their reason.
    """
    validate(k, n, len(TX_COLUMNS))
    return _score_folders(read_landing(spark, archive_root, "text"), out_root, ["topic", "day", "hour"],
                          ["id", "time", "amount", "class"], k, n, ARCHIVE_SCHEMA)


def _score_folders(lines: DataFrame, out_root: str, by: list[str], keep: list[str], k: int, n: int,
                   schema: str) -> DataFrame:
    """Fit and score each landing folder's valid lines, and write one result folder for each."""
    columns = [*by, *[c for c in keep if c not in TX_COLUMNS]]
    parsed, valid, invalid = valid_and_invalid(lines, "body", columns)
    try:
        invalid.write.mode("overwrite").parquet(f"{out_root}/quarantine")
        scored, _ = fit_score(valid, TX_COLUMNS, "id", k, n, by=by, keep=[*by, *keep])
        names = [*by, *keep, "cluster", "umbral"]
        scored.select(*names).write.mode("overwrite").partitionBy(*by).parquet(f"{out_root}/hours")
        return lines.sparkSession.read.schema(schema).parquet(f"{out_root}/hours").select(*names)
    finally:
        parsed.unpersist()


def fraud_recall(scored: DataFrame, by: list[str], share: float = 0.01) -> DataFrame:
    """Per group: rows, known frauds, and how many of these are in the top ``share`` of the group's scores.

    A fraud is found if fewer than that share of the rows score over 1e-6 higher,
    so ties never hide one; a row without a score is not found.
    """
    top = F.ceil(F.col("size") * share)
    least = values_at_ranks(scored.select(*by, "umbral"), by, "umbral", {"least": (1 - share, F.col("size") - top + 1)})
    least = least.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("value").alias("least"))
    same = F.lit(True)
    for c in by:
        same = same & (F.col(c) == F.col(f"_{c}"))
    fraud = F.col("class") == 1
    return scored.join(least, same, "left").groupBy(*by).agg(
        F.count("*").alias("n_lines"), F.count_if(fraud).alias("n_fraud"),
        F.count_if(fraud & (F.col("umbral") + 1e-6 >= F.col("least"))).alias("n_found"))


def hourly_fraud_recall(spark: SparkSession, root: str, topic: str = "card-tx", k: int = 4, n: int = 2) -> DataFrame:
    """Share of each landed hour's known frauds in the top 1% of its scores, with and without the label as a feature."""
    lines = read_landing(spark, f"{root.rstrip('/')}/landed_lines.parquet").where(F.col("topic") == topic)
    by, place = ["day", "hour"], ["file_name", "line_no"]
    parsed, valid, invalid = valid_and_invalid(lines, "body", [*by, *place])
    out = run_dir(spark, "recall")
    invalid.write.parquet(f"{out}/quarantine")
    found = []
    for name, features in (("labelled", TX_COLUMNS), ("unlabelled", [c for c in TX_COLUMNS if c != "class"])):
        scored, _ = fit_score(valid, features, "id", k, n, by=by, keep=[*by, *place, "id", "class"], first=place)
        scored.select(*by, "class", "umbral").write.parquet(f"{out}/{name}")
        found.append(fraud_recall(spark.read.parquet(f"{out}/{name}"), by))
    parsed.unpersist()
    recall = F.try_divide("n_found", "n_fraud")
    unlabelled = found[1].select(*by, recall.alias("recall_unlabelled"))
    return found[0].withColumn("recall", recall).join(unlabelled, by)


def backfill_missed(table: KeyedTable, messages: DataFrame, k: int = 4, n: int = 2) -> DataFrame:
    """Score the latest message of every id that a result table lacks, and add these rows to it.

    ``messages`` are valid messages with their envelope.  The rows are scored
    together, as a batch of their own after the last stored one.  Stored rows stay,
    so a second run adds nothing.  Returns the whole table.
    """
    stored = table.read()
    latest = latest_per_key(messages.select(*TX_COLUMNS, *MESSAGE_ORDER), "id", MESSAGE_ORDER)
    missed = latest.join(stored.select("id"), "id", "left_anti").select(*TX_COLUMNS).persist()
    try:
        if missed.isEmpty():
            return stored
        last = stored.agg(F.max("batch_id")).first()[0]
        scored, _ = fit_score(missed, TX_COLUMNS, "id", k, n, keep=TX_COLUMNS, first=["id"])
        number = F.lit(0 if last is None else last + 1).cast("bigint")
        table.upsert(scored.withColumn("batch_id", number).select(*KEYED_COLUMNS))
        return table.read()
    finally:
        missed.unpersist()


def missed_message_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The result table completed with the card-tx transactions that it missed."""
    out = run_dir(spark, "backfill")
    table = KeyedTable(spark, f"{out}/scored")
    table.replace(scored_rows(spark, root).select(*KEYED_COLUMNS))
    parsed, valid, invalid = valid_and_invalid(card_tx_messages(spark, root), "msg_value", MESSAGE_ORDER)
    invalid.write.parquet(f"{out}/quarantine")
    backfill_missed(table, valid)
    parsed.unpersist()
    return table.read().select(*KEYED_COLUMNS)


def batch_scoring_job(spark: SparkSession, root: str, topic: str = "card-tx", day: str = "26-03-02",
                      hour: str = "14", k: int = 4, n: int = 2) -> DataFrame:
    """Score one landed hour of card transactions into the keyed result table."""
    return score_landed_hour(spark, f"{root.rstrip('/')}/landed_lines.parquet", run_dir(spark, "batch"),
                             topic, day, hour, k, n)


def hourly_landed_scoring(spark: SparkSession, root: str, topic: str = "card-tx", k: int = 4,
                          n: int = 2) -> DataFrame:
    """Score every landed hour folder of the card-tx topic, each hour on its own fit."""
    return score_every_hour(spark, f"{root.rstrip('/')}/landed_lines.parquet", run_dir(spark, "hourly"),
                            topic, k, n)
