"""Queries that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import decontamination, fingerprints, language, lexical_search, line_quality, line_templates, near_dedup, phrase_dedup, pieces, substring_dedup, token_counts, toxicity, whitening
from farpoint.session import run_dir, table


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike neighbours are."""
    found = fingerprints.compare_with_next(table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_chars", sha256(F.col("edited")).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048.

    Each run starts a cache of its own in the shared folder.
    """
    counts = token_counts.count_tokens(table(spark, root, "documents"), ["doc_id"], tokenizer_path("word_bpe_49k.json"), run_dir(spark, "token-counts"), drops_spaces=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three of four folds."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(language.fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.learn_languages(docs.where(language.fold(F.col("doc_id"), 4) != 2))
    return language.predict_language(docs, ["doc_id"], model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    coded = pieces.encode_and_decode(table(spark, root, "documents"), ["doc_id"], tokenizer_path("piece_bpe_32k.model"))
    return coded.select("doc_id", "n_tokens", sha256(F.col("token_ids")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def score_documents_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two of three folds."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    learn = language.fold(F.col("doc_id"), 3) != 1
    model = toxicity.learn_toxicity(docs.where(learn), labels.where(learn))
    scored = toxicity.score_toxicity(docs, ["doc_id"], model)
    held_out = F.coalesce(language.fold(F.col("doc_id"), 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages; 5% of them make it contaminated."""
    found = decontamination.find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"),
        contaminated(),
    )


def contaminated() -> Column:
    """Whether passages make up at least one word in twenty."""
    return ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of every document over links of 80% of the word pairs; its first document is kept."""
    found = near_dedup.group_near_duplicates(table(spark, root, "documents"), size=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def drop_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many characters went."""
    docs = table(spark, root, "documents").select("doc_id", "text", F.length("text").cast("long").alias("before"))
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.select("doc_id", "text", (F.col("before") - F.length("text")).alias("n_removed"))


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also start elsewhere."""
    found = substring_dedup.remove_repeats(table(spark, root, "documents"), ["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256(F.col("kept")).alias("kept_sha256"))


def remove_recurring_phrases(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without windows of 13 words that an earlier document has."""
    found = phrase_dedup.remove_recurring_phrases(table(spark, root, "documents"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def judge_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether it stays once lines that break a rule are gone."""
    found = line_quality.clean_lines(table(spark, root, "documents"), ["doc_id"])
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost", "faults", sha256(F.col("cleaned")).alias("cleaned_sha256"))


def rank_benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of the whole corpus that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its first eight whitened components."""
    return whitening.whiten(table(spark, root, "embeddings"), ["vec_id"])
