"""Clean a corpus and encode it: language, boilerplate lines, near-duplicates, benchmark passages, tokens.

Every stage takes ``(spark, docs, root)``, where ``docs`` has the columns of the
``documents`` table and ``root`` holds the other tables, and returns a DataFrame
that is written as Parquet before the next stage reads it.  All stages but the
last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from farpoint.llm import decontamination, language, line_templates, near_dedup, pieces
from farpoint.llm.queries import contaminated, tokenizer_path
from farpoint.session import run_dir, table

#: Below this a text fits none of the known languages.
LEAST_LANGUAGE_SCORE = 0.3


def _wrapped(docs: DataFrame) -> DataFrame:
    """The whole row beside its text, so that added columns can't clash with its own."""
    return docs.select(F.struct("*").alias("doc"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language of the corpus."""
    found = language.predict_language(_wrapped(docs), ["doc"], language.learn_languages(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines whose template recurs across documents; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id are one document.  Rows without an id all stay.
    """
    groups = near_dedup.group_near_duplicates(docs)
    kept = groups.where("id = component").select(F.col("id").alias("doc_id")).distinct()
    one = _wrapped(docs).withColumn("doc_id", F.col("doc.doc_id")).join(kept, "doc_id", "left_semi")
    one = one.withColumn("place", F.row_number().over(W.partitionBy("doc_id").orderBy("text"))).where("place = 1")
    return one.select("doc.*").unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.find_benchmark_passages(_wrapped(docs), table(spark, root, "benchmark"), ["doc"])
    return found.where(~contaminated()).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    coded = pieces.encode_and_decode(docs, ["doc_id"], tokenizer_path("piece_bpe_32k.model"))
    return coded.select("doc_id", F.col("decoded").alias("text"), "n_tokens", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before it has written."""
    docs, folder = table(spark, root, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
