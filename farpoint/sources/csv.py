"""Delimited text readers and writers: reports out, extracts and raw batches in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.operators.ranking import global_rank
from farpoint.schema import REPORT_COLUMNS, TX_COLUMNS


def write_csv_report(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV: every part file starts with the header, null is empty.

    Doubles are written in the JVM's round-trip text form, so reading them back
    gives the same values.  Part files follow the frame's partition order, so a
    sorted frame reads back in order when part files are taken by name.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", "")
     .csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headered CSV folder with a fixed schema; header lines are never rows."""
    return spark.read.option("header", True).schema(schema).csv(path)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both report folders under ``root`` as they were written: ``report, rank`` and the report columns.

    ``rank`` is a row's place in the ``order`` folder, its part files taken by name;
    rows of ``real_fraud`` have none.
    """
    schema = "id bigint, amount double, class int, cluster int, umbral double"
    # a large part file is read in blocks, which can reach the tasks in any order
    placed = read_csv_report(spark, f"{root}/order", schema).select(
        *REPORT_COLUMNS, F.col("_metadata.file_name").alias("part"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))
    ranked = global_rank(placed, [F.col("part"), F.col("block"), F.col("line")])
    fraud = read_csv_report(spark, f"{root}/real_fraud", schema)
    return ranked.select(F.lit("order").alias("report"), "rank", *REPORT_COLUMNS).unionByName(
        fraud.select(F.lit("real_fraud").alias("report"), F.lit(None).cast("bigint").alias("rank"), *REPORT_COLUMNS))


def csv_scan_header(spark: SparkSession, path: str, widen: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files whose first line names the columns, inferring types from all values.

    ``widen`` casts named columns afterwards (the extract's row number to BIGINT).
    """
    df = spark.read.option("header", True).option("inferSchema", True).option("samplingRatio", 1.0).csv(path)
    for c, kind in (widen or {}).items():
        df = df.withColumn(c, F.col(c).cast(kind))
    return df


def csv_scan_inferred(spark: SparkSession, path: str, names: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Read headerless delimited files, infer types from all values, then name the columns by position."""
    names = names or TX_COLUMNS
    df = (spark.read.option("header", False).option("inferSchema", True).option("samplingRatio", 1.0)
          .option("sep", sep).csv(path))
    have = df.columns[: len(names)]
    out = df.select(*[F.col(c).alias(n) for c, n in zip(have, names)])
    for n in names[len(have):]:
        out = out.withColumn(n, F.lit(None).cast("string"))
    return out
