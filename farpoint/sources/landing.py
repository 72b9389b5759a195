"""The landing zone: message bodies archived by topic, arrival day and arrival hour.

A landing root is a folder tree partitioned by ``topic/day/hour`` whose rows
carry ``file_name``, ``line_no`` and ``body``, as Parquet or as the text files
that the archiving stream writes.  Selecting one hour is a filter on the
partition columns, which Spark turns into partition pruning: only that hour's
folder is listed and read.

In text files each body is one line.  Line breaks, carriage returns and
backslashes inside a body are written as ``\\n``, ``\\r`` and ``\\\\``, so a body
with any characters stays one record and comes back exactly as it was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.time import hour_bucket

LANDING_COLUMNS = ["topic", "day", "hour", "file_name", "line_no", "body"]
# Partition values such as hour "09" must stay text, so the schema is given rather than inferred.
LANDING_SCHEMA = "file_name string, line_no int, body string, topic string, day string, hour string"


def body_as_line(body: Column) -> Column:
    """A message body as one line of text."""
    for character, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        body = F.replace(body, F.lit(character), F.lit(written))
    return body


def line_as_body(line: Column) -> Column:
    """The message body that :func:`body_as_line` wrote as this line."""
    # between doubled backslashes, a single one begins a written line break
    parts = F.transform(F.split(line, r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def read_landing(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All landed lines under ``root``.

    ``fmt="text"`` reads a tree of text files, as the archiving stream writes
    them; the file name comes from the file metadata and no line number is known.
    """
    if fmt == "text":
        df = spark.read.schema("value string, topic string, day string, hour string").option("lineSep", "\n").text(root)
        return df.select("topic", "day", "hour", F.col("_metadata.file_name").alias("file_name"),
                         F.lit(None).cast("int").alias("line_no"), line_as_body(F.col("value")).alias("body"))
    return spark.read.schema(LANDING_SCHEMA).parquet(root).select(*LANDING_COLUMNS)


def landing_hour_scan(spark: SparkSession, root: str, topic: str, day: str, hour: str, fmt: str = "parquet") -> DataFrame:
    """Exactly one landed hour folder: ``file_name, line_no, body`` of ``topic/day/hour``.

    Values are compared as text, so ``"09"`` and ``"9"`` are different hours.
    Late arrivals of that hour are in the folder and so in the result.
    """
    df = read_landing(spark, root, fmt)
    return (df.where((F.col("topic") == F.lit(topic)) & (F.col("day") == F.lit(day)) & (F.col("hour") == F.lit(hour)))
            .select("file_name", "line_no", "body"))


def land_messages(messages: DataFrame, ts_col: str = "msg_ts", topic_col: str = "msg_topic",
                  value_col: str = "msg_value") -> DataFrame:
    """Message bodies with their landing folder: ``topic, day, hour, body``; deleted (null) bodies are dropped."""
    day, hour = hour_bucket(F.col(ts_col))
    return (messages.where(F.col(value_col).isNotNull())
            .select(F.col(topic_col).alias("topic"), day.alias("day"), hour.alias("hour"), F.col(value_col).alias("body")))
