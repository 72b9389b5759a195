"""Ingest jobs over the landing zone and the message topic capture.

Every function takes ``(spark, root)``: ``root`` is the folder holding the
named Parquet tables (``landed_lines``, ``topic_messages``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.parse import cast_time_int, message_concat, nth_field_text
from farpoint.operators.inference import infer_line_types
from farpoint.operators.parsing import parse_transactions, quarantine
from farpoint.schema import LINE_ID_COLUMNS, TX_COLUMNS
from farpoint.session import run_dir, table
from farpoint.sources.compaction import compact_archive, read_compacted
from farpoint.sources.landing import landing_hour_scan


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "landed_lines")


def parse_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed lines as typed transactions; invalid ones are written to a quarantine folder."""
    lines = landed_lines(spark, root)
    bad = quarantine(lines, "body", LINE_ID_COLUMNS)
    bad.write.mode("overwrite").parquet(f"{run_dir(spark, 'quarantine')}/landed_lines")
    return parse_transactions(lines, "body", LINE_ID_COLUMNS, on_error="quarantine")


def quarantine_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that do not parse, with the first reason each one fails."""
    return quarantine(landed_lines(spark, root), "body", LINE_ID_COLUMNS)


def archive_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    """The archive of both topics as one typed table by event hour, each transaction once."""
    out = run_dir(spark, "compacted")
    compact_archive(landed_lines(spark, root), out)
    return read_compacted(spark, out)


def landed_time_as_int(spark: SparkSession, root: str) -> DataFrame:
    """The time field of every landed line with at least two fields, as written and as a 64-bit integer."""
    lines = landed_lines(spark, root)
    text = nth_field_text(F.col("body"), 2)
    return (lines.select(*LINE_ID_COLUMNS, text.alias("time_text"))
            .where(F.col("time_text").isNotNull())
            .select(*LINE_ID_COLUMNS, "time_text", cast_time_int(F.col("time_text")).alias("time")))


def concat_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each captured message once, as one ``key,value`` line."""
    msgs = table(spark, root, "topic_messages").dropDuplicates(["msg_topic", "msg_partition", "msg_offset"])
    return msgs.select("msg_topic", "msg_partition", "msg_offset",
                       message_concat(F.col("msg_key"), F.col("msg_value")).alias("line"))


def infer_landed_types(spark: SparkSession, root: str) -> DataFrame:
    """The type each of the 32 positions gets when every landed body is read as a headerless line."""
    return infer_line_types(landed_lines(spark, root), "body", TX_COLUMNS)


def scan_one_landed_hour(spark: SparkSession, root: str, topic: str = "card-tx", day: str = "26-03-03",
                         hour: str = "09") -> DataFrame:
    """One landed hour folder of one topic, every line as it was landed."""
    return landing_hour_scan(spark, f"{root.rstrip('/')}/landed_lines.parquet", topic, day, hour)


# Reference SQL for the plain ingest queries.
MESSAGE_CONCAT_SQL = """
SELECT DISTINCT ON (msg_topic, msg_partition, msg_offset) msg_topic, msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL THEN NULL ELSE coalesce(msg_key, '') || ',' || msg_value END AS line
FROM topic_messages
"""

LANDING_HOUR_SCAN_SQL = """
SELECT file_name, line_no, body FROM landed_lines WHERE topic = 'card-tx' AND day = '26-03-03' AND hour = '09'
"""
