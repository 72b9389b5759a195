"""The archive's many small text files as one typed table of transactions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.parsing import valid_and_invalid
from farpoint.schema import LINE_ID_COLUMNS, TX_COLUMNS, TX_TYPES
from farpoint.sources.files import FolderPublisher

_FIELDS = ", ".join(f"{c} {TX_TYPES[c].simpleString()}" for c in TX_COLUMNS)
COMPACTED_SCHEMA = f"{_FIELDS}, n_lines bigint, first_day string, first_hour string, topic string, event_hour bigint"


def distinct_transactions(valid: DataFrame) -> DataFrame:
    """One row per topic and distinct transaction: how many lines it has, and the first folder that holds one.

    ``event_hour`` is the hour in which it happened, whenever its lines arrived.
    """
    first = F.min(F.struct("day", "hour"))
    found = valid.groupBy("topic", *TX_COLUMNS).agg(F.count("*").alias("n_lines"), first.alias("first"))
    # whole-number division rounds towards zero
    hour = F.expr("time div 3600 - if(time % 3600 < 0, 1, 0)")
    return found.select("topic", hour.alias("event_hour"), *TX_COLUMNS, "n_lines", F.col("first.day").alias("first_day"),
                        F.col("first.hour").alias("first_hour"))


def compact_archive(lines: DataFrame, out: str) -> None:
    """Write the transactions of landed lines under ``out`` by topic and event hour; invalid lines are quarantined.

    Spark merges small folders' rows into one file each and splits those of a crowded
    hour, so files are few and of like size.  A table that stood there before is
    replaced as a whole and kept aside.
    """
    spark = lines.sparkSession
    parsed, valid, invalid = valid_and_invalid(lines, "body", LINE_ID_COLUMNS)
    publisher, token = FolderPublisher(spark), uuid.uuid4().hex
    try:
        invalid.write.parquet(f"{out}/_quarantine-{token}")
        publisher.publish(f"{out}/_quarantine-{token}", f"{out}/quarantine", token)
        table = distinct_transactions(valid).hint("rebalance", "topic", "event_hour")
        table.write.partitionBy("topic", "event_hour").parquet(f"{out}/_transactions-{token}")
        publisher.publish(f"{out}/_transactions-{token}", f"{out}/transactions", token)
    finally:
        parsed.unpersist()


def read_compacted(spark: SparkSession, out: str) -> DataFrame:
    """The table that :func:`compact_archive` wrote; filters on topic and event hour read only those folders."""
    return spark.read.schema(COMPACTED_SCHEMA).parquet(f"{out}/transactions").select(
        "topic", "event_hour", *TX_COLUMNS, "n_lines", "first_day", "first_hour")
