"""Reports and table maintenance over the keyed result table (``scored_snapshot``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import reports
from farpoint.operators.parsing import parse_transactions
from farpoint.operators.ranking import global_rank, score_order
from farpoint.schema import KEYED_COLUMNS, REPORT_COLUMNS
from farpoint.session import run_dir, table
from farpoint.sources.csv import read_csv_report, read_reports, write_csv_report
from farpoint.sources.keyed import KeyedTable

REPORT_SCHEMA = "id bigint, amount double, class int, cluster int, umbral double"


def scored(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "scored_snapshot")


def ranked_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row ranked by score ascending, so the most anomalous transactions come last."""
    return reports.ranked_report(scored(spark, root))


def known_fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows labelled as known fraud, with their cluster and score."""
    return reports.known_fraud_report(scored(spark, root))


def known_fraud_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Each known fraud's place in the full score ranking, from the bottom and from the top."""
    return reports.known_fraud_ranked(scored(spark, root))


def report_typed(spark: SparkSession, root: str) -> DataFrame:
    """The report columns in the served narrow types, with the double score kept beside them."""
    return reports.report_typed(scored(spark, root))


def cluster_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each feature per stored batch and cluster."""
    return reports.cluster_means(scored(spark, root))


def cluster_fraud_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, known frauds and score spread per stored batch and cluster."""
    return reports.cluster_fraud_profile(scored(spark, root))


def csv_report_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the report columns as headered CSV (twice, to show overwrite) and read the folder back."""
    path = f"{run_dir(spark, 'report')}/report"
    df = scored(spark, root).select(*REPORT_COLUMNS)
    write_csv_report(df, path)
    write_csv_report(df, path)
    return read_csv_report(spark, path, REPORT_SCHEMA)


def write_reports(table_df: DataFrame, out: str, view: str = "scored") -> None:
    """Register the table for SQL and overwrite the ``order`` and ``real_fraud`` CSV folders."""
    table_df.createOrReplaceTempView(view)
    spark = table_df.sparkSession
    ranked = global_rank(spark.sql(f"SELECT {', '.join(REPORT_COLUMNS)} FROM {view}"), score_order())
    fraud = spark.sql(f"SELECT {', '.join(REPORT_COLUMNS)} FROM {view} WHERE class = 1")
    write_csv_report(ranked.select(*REPORT_COLUMNS), f"{out}/order")
    write_csv_report(fraud, f"{out}/real_fraud")


def batch_report_job(spark: SparkSession, root: str) -> DataFrame:
    """From the stored table, write the full ranking and the known-fraud list as headered CSV folders; returns what these hold."""
    out = run_dir(spark, "reports")
    write_reports(scored(spark, root), out)
    return read_reports(spark, out)


def keyed_table_replace(spark: SparkSession, root: str) -> DataFrame:
    """Build the keyed table from every stored row, then replace it whole with the known-fraud rows."""
    snap = scored(spark, root).select(*KEYED_COLUMNS)
    t = KeyedTable(spark, f"{run_dir(spark, 'keyed')}/scored")
    t.replace(snap)
    t.replace(snap.where(F.col("class") == 1))
    return t.read().select(*KEYED_COLUMNS)


def card_tx_messages(spark: SparkSession, root: str, topic: str = "card-tx") -> DataFrame:
    """Messages of one topic, each (partition, offset) once."""
    return (table(spark, root, "topic_messages").where(F.col("msg_topic") == topic)
            .dropDuplicates(["msg_partition", "msg_offset"]))


def valid_card_tx(spark: SparkSession, root: str) -> DataFrame:
    """The card-tx messages whose value parses, with envelope and typed fields."""
    return parse_transactions(card_tx_messages(spark, root), "msg_value",
                              ["msg_partition", "msg_offset", "msg_ts"], on_error="quarantine")


def keyed_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge valid card-tx messages (with placeholder scores) into the keyed table; latest message wins."""
    updates = valid_card_tx(spark, root).withColumns({
        "cluster": F.pmod(F.col("id"), F.lit(4)).cast("int"),
        "umbral": F.col("v1") * F.col("v1") + F.col("v2") * F.col("v2"),
        "batch_id": F.lit(None).cast("bigint"),
    })
    t = KeyedTable(spark, f"{run_dir(spark, 'keyed')}/scored")
    t.replace(scored(spark, root).select(*KEYED_COLUMNS))
    t.upsert(updates, order=["msg_ts", "msg_partition", "msg_offset"], columns=KEYED_COLUMNS)
    return t.read().select(*KEYED_COLUMNS)


def attach_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stored cluster and score attached to each valid card-tx message whose id is already stored.

    An inner equi-join on ``id``: the stored side has one row per id, and a hot
    id on the message side is split by adaptive skew-join handling.
    """
    msgs = valid_card_tx(spark, root).select("msg_partition", "msg_offset", "id", "amount")
    stored = scored(spark, root).select("id", "cluster", "umbral", "batch_id")
    return msgs.join(stored, "id", "inner").select("msg_partition", "msg_offset", "id", "amount", "cluster",
                                                   "umbral", "batch_id")


def attach_scores_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each stored transaction's latest valid message, how often it was sent, and its stored score.

    Messages are reduced to one row per id on every partition before anything is
    shuffled, so an id that is sent very often costs no more than any other.
    """
    msgs = valid_card_tx(spark, root).groupBy("id").agg(F.max(F.struct("msg_ts", "msg_partition", "msg_offset", "amount")).alias("m"), F.count("*").alias("n_messages"))
    stored = scored(spark, root).select("id", "cluster", "umbral", "batch_id")
    return msgs.join(stored, "id").select("id", "m.msg_partition", "m.msg_offset", "m.msg_ts", "m.amount", "n_messages", "cluster", "umbral", "batch_id")


# Reference SQL for the reports above, run on other engines over the same tables to check them.
_REPORT_COLS = "id, amount, class, cluster, umbral"

RANKED_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY umbral ASC NULLS FIRST, id ASC) AS rank, {_REPORT_COLS}
FROM scored_snapshot
"""

KNOWN_FRAUD_REPORT_SQL = f"SELECT {_REPORT_COLS} FROM scored_snapshot WHERE class = 1"

KNOWN_FRAUD_RANKED_SQL = """
WITH ranked AS (
  SELECT id, amount, class, cluster, umbral,
         row_number() OVER (ORDER BY umbral ASC NULLS FIRST, id ASC) AS rank_asc,
         count(*) OVER () AS total_rows
  FROM scored_snapshot)
SELECT id, amount, cluster, umbral, rank_asc, total_rows + 1 - rank_asc AS rank_from_top, total_rows
FROM ranked WHERE class = 1
"""

CLUSTER_MEANS_SQL = (
    "SELECT batch_id, cluster, count(*) AS n_rows, "
    + ", ".join(f"avg(v{i}) AS mean_v{i}" for i in range(1, 29))
    + ", avg(amount) AS mean_amount FROM scored_snapshot WHERE cluster IS NOT NULL GROUP BY batch_id, cluster"
)

CLUSTER_FRAUD_PROFILE_SQL = """
SELECT batch_id, cluster, count(*) AS n_rows,
       CAST(sum(CASE WHEN class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud,
       sum(CASE WHEN class = 1 THEN 1 ELSE 0 END) / count(*) AS fraud_share,
       avg(umbral) AS mean_umbral, max(umbral) AS max_umbral
FROM scored_snapshot GROUP BY batch_id, cluster
"""

CSV_REPORT_SINK_SQL = f"SELECT {_REPORT_COLS} FROM scored_snapshot"

KEYED_TABLE_REPLACE_SQL = "SELECT * FROM scored_snapshot WHERE class = 1"

BATCH_REPORT_JOB_SQL = f"""
SELECT 'order' AS report, row_number() OVER (ORDER BY umbral ASC NULLS FIRST, id ASC) AS rank, {_REPORT_COLS}
FROM scored_snapshot
UNION ALL
SELECT 'real_fraud' AS report, CAST(NULL AS BIGINT) AS rank, {_REPORT_COLS} FROM scored_snapshot WHERE class = 1
"""
