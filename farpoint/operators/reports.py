"""Reports over the keyed result table: rankings, known fraud, typed views, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators.ranking import global_rank, score_order
from farpoint.schema import FEATURES, REPORT_COLUMNS


def ranked_report(scored: DataFrame, score: str = "umbral", key: str = "id") -> DataFrame:
    """Every row's report columns ranked by score ascending (empty scores first, ties by key); no limit."""
    ranked = global_rank(scored.select(*REPORT_COLUMNS), score_order(score, key))
    return ranked.select("rank", *REPORT_COLUMNS)


def known_fraud_report(scored: DataFrame) -> DataFrame:
    """Report columns of the rows labelled as known fraud (``class`` equal to the integer 1)."""
    return scored.where(F.col("class") == F.lit(1)).select(*REPORT_COLUMNS)


def known_fraud_ranked(scored: DataFrame) -> DataFrame:
    """Where each known fraud falls in the full ranking, counted from the bottom and from the top."""
    ranked = global_rank(scored.select(*REPORT_COLUMNS), score_order(), "rank_asc", "total_rows")
    return ranked.where(F.col("class") == 1).select(
        "id", "amount", "cluster", "umbral", "rank_asc",
        (F.col("total_rows") + 1 - F.col("rank_asc")).alias("rank_from_top"), "total_rows")


def narrow_int(col: F.Column, kind: str, lo: int, hi: int) -> F.Column:
    return F.when(col.between(lo, hi), col.cast(kind))


def report_typed(scored: DataFrame) -> DataFrame:
    """Report columns in the served types; overflow becomes null, and the double score is kept."""
    umbral = F.col("umbral")
    fits = umbral.isNotNull() & (F.abs(umbral) < F.lit(100000.0))
    return scored.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("amount").cast("float").alias("amount"),
        narrow_int(F.col("class"), "tinyint", -128, 127).alias("class"),
        narrow_int(F.col("cluster"), "tinyint", -128, 127).alias("cluster"),
        F.when(fits, umbral.try_cast("decimal(20,15)")).alias("umbral"),
        umbral.alias("umbral_double"),
    )


def cluster_means(scored: DataFrame, by: list[str] | None = None, cols: list[str] | None = None) -> DataFrame:
    """Row count and the mean of every feature per (batch, cluster); unlabelled rows are left out."""
    by = by or ["batch_id", "cluster"]
    cols = cols or [*FEATURES, "amount"]
    return (scored.where(F.col("cluster").isNotNull())
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(f"mean_{c}") for c in cols]))


def cluster_fraud_profile(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per (batch, cluster), unlabelled rows included: rows, known frauds, fraud share and score spread."""
    by = by or ["batch_id", "cluster"]
    n_fraud = F.sum(F.when(F.col("class") == 1, 1).otherwise(0)).cast("bigint")
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"), n_fraud.alias("n_fraud"),
                 F.avg("umbral").alias("mean_umbral"), F.max("umbral").alias("max_umbral"))
            .select(*by, "n_rows", "n_fraud", (F.col("n_fraud") / F.col("n_rows")).alias("fraud_share"),
                    "mean_umbral", "max_umbral"))
