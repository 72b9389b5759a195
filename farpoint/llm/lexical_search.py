"""Ranked lexical search: the best documents for each of many queries, by inner products of sparse vectors.

A document's impact vector has a coordinate for each term of the queries that it
holds.  Its score for a query is the weighted sum of the query's coordinates:

1. one pass over the texts counts terms and stores these vectors;
2. each task takes its vectors in order of their length, in buckets.  A bucket whose
   longest vector cannot reach a query's tenth best score, by the Cauchy-Schwarz
   inequality, is passed over for that query;
3. within a bucket the exact part of the query's heaviest coordinates, and the same
   inequality for the rest, bound each vector's score;
4. what is left is scored exactly in integers, and the tasks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import texts as tx
from farpoint.session import run_dir

#: Queries that one pass serves, about, and their terms; more take further passes.
QUERIES = 8192
TERMS = 1 << 21
#: Vectors that a task orders by length at a time, and that a bucket holds.
ORDERED = 1 << 14
BUCKET = 128
#: A query's coordinates that are computed for all vectors of a bucket.
HEAVIEST = 4


@dataclass
class Queries:
    """Queries as rows of term numbers, each row's heaviest terms first."""

    first: np.ndarray
    terms: np.ndarray
    #: Per term.
    weights: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.first)


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``best`` documents for each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII,
    with A-Z lower-cased.  Of N documents with a term, df of which hold this one, a term
    weighs w = floor(1000 ln((2N + 2) / (2df + 1))); it adds w (10^9 tf div (1000 tf + 8m))
    to a document's score, where m = 10 + 90 n N div L for n of all L terms.  Scores are
    above 0; of equal ones the smaller id comes first.

    Null texts have no terms.  Documents without an id count, but are not ranked;
    repeated rows are documents of their own.  Queries with equal id and text are one,
    and those that only share an id are ranked apart.
    """
    spark = docs.sparkSession
    asked = queries.select(queries[query_id].alias("query"), queries[query_text].cast("string").alias("text")).distinct()
    asked = tx.annotate(asked, "text", ["query"], lambda: lambda texts: [_distinct_terms(texts)], [T.StructField("terms", T.ArrayType(T.LongType()))])
    folder = run_dir(spark, "lexical-search")
    asked.where(F.size("terms") > 0).withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    size = asked.agg(F.count("*").alias("n"), F.sum(F.size("terms")).alias("terms")).first()
    passes = max(1, -(-size["n"] // QUERIES), -(-(size["terms"] or 0) // TERMS))
    results = []
    for i in range(passes):
        block = asked.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == i)
        results.append(_search(docs.select(docs[doc_id].cast("long").alias("id"), docs[text].cast("string").alias("text")), block, best, f"{folder}/{i}"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    found = found.join(asked.select("number", "query"), "number")
    return found.select(F.col("query").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def _search(docs: DataFrame, asked: DataFrame, best: int, folder: str) -> DataFrame:
    """Rank all documents for the queries of one pass."""
    spark = docs.sparkSession
    held = asked.select("number", "terms").toArrow()
    vocabulary = np.unique(held["terms"].combine_chunks().flatten().to_numpy()) if held.num_rows else np.zeros(0, np.int64)
    known = spark.sparkContext.broadcast(vocabulary)
    numbers = T.ArrayType(T.IntegerType())
    fields = [T.StructField("n", T.LongType()), T.StructField("terms", numbers), T.StructField("counts", numbers)]
    tx.annotate(docs, "text", ["id"], lambda: lambda texts: _vectors(texts, known.value), fields).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors").where("n > 0")
    documents, total = vectors.agg(F.count("*"), F.sum("n")).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weighed = holding.select("term", F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1))).alias("weight")).toPandas()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[weighed["term"]] = weighed["weight"]
    shared = spark.sparkContext.broadcast((_queries(held, vocabulary, weights), held["number"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, number = shared.value
        ranking = Ranking(queries, best)
        for terms, counts, ids, n in _gathered(batches):
            ranking.add(*_impacts(terms, counts, 10 + 90 * n * documents // total), ids)
        yield pa.RecordBatch.from_arrays([pa.array(number[ranking.query]), pa.array(ranking.ids), pa.array(ranking.scores)], ["number", "id", "score"])

    found = vectors.where("id is not null and size(terms) > 0").mapInArrow(run, "number long, id long, score long").withColumn("share", F.spark_partition_id() % 64)
    order = F.desc("score"), F.asc("id")
    for by in (["number", "share"], ["number"]):
        found = found.withColumn("rank", F.row_number().over(W.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= best)
    return found.select("number", "rank", "id", "score")


def _terms(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text (row and hash, in this order, each once) and how often it has them."""
    words = tx.Words(texts, tx.marks("symbol"), lower=True)
    row = np.repeat(np.arange(len(texts)), words.counts())
    hashes = words.hashes.view(np.int64)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[: len(row)])
    return row[new], hashes[new], np.diff(np.append(new, len(row)))


def _lists(row: np.ndarray, n: int, values: np.ndarray) -> pa.Array:
    """Values sorted by row as one list for each of n rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.array(values))


def _distinct_terms(texts: pa.LargeStringArray) -> pa.Array:
    row, hashes, _ = _terms(texts)
    return _lists(row, len(texts), hashes)


def _vectors(texts: pa.LargeStringArray, vocabulary: np.ndarray) -> list[pa.Array]:
    """How many terms each text has, and the numbers and counts of those in the vocabulary."""
    row, hashes, counts = _terms(texts)
    n = np.bincount(row, counts, len(texts)).astype(np.int64)
    at = np.searchsorted(vocabulary, hashes)
    known = np.flatnonzero(np.append(vocabulary, 0)[at] == hashes) if len(vocabulary) else at[:0]
    known = known[at[known] < len(vocabulary)]
    return [pa.array(n), _lists(row[known], len(texts), at[known].astype(np.int32)), _lists(row[known], len(texts), counts[known].astype(np.int32))]


def _queries(held: pa.Table, vocabulary: np.ndarray, weights: np.ndarray) -> Queries:
    lists = held["terms"].combine_chunks()
    lengths = np.array(lists.value_lengths().to_pylist(), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.searchsorted(vocabulary, lists.flatten().to_numpy())
    order = np.lexsort((-weights[terms], row))
    return Queries(np.concatenate([[0], np.cumsum(lengths)]), terms[order], weights)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Terms, counts, ids and numbers of terms of up to ORDERED documents at a time."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        return table["terms"].combine_chunks(), table["counts"].combine_chunks(), table["id"].to_numpy(), table["n"].to_numpy()

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ORDERED:
            yield joined()
            held = []
    if held:
        yield joined()


def _impacts(terms: pa.Array, counts: pa.Array, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors' boundaries, term numbers (rising in each) and impacts."""
    lengths = terms.value_lengths().to_numpy().astype(np.int64)
    tf = counts.flatten().to_numpy().astype(np.int64)
    return np.concatenate([[0], np.cumsum(lengths)]), terms.flatten().to_numpy().astype(np.int64), 10**9 * tf // (1000 * tf + 8 * np.repeat(norm, lengths))


class Ranking:
    """The best documents so far for each query: ``query`` (row), ``ids`` and ``scores``."""

    def __init__(self, queries: Queries, best: int) -> None:
        self.queries, self.best = queries, best
        self.query, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.zeros(len(queries.first) - 1, np.int64)
        # each weight is shared by both vectors, which makes the bounds tight
        # for a document that has just the query's terms
        self.share = np.sqrt(queries.weights.astype(float))
        row = np.repeat(np.arange(len(self.least)), queries.lengths())
        place = np.arange(len(row)) - queries.first[row]
        squares = self.share[queries.terms] ** 2
        self.length = np.sqrt(np.bincount(row, squares, len(self.least)))
        self.rest = np.sqrt(np.bincount(row, np.where(place < HEAVIEST, 0, squares), len(self.least)))

    def add(self, first: np.ndarray, terms: np.ndarray, impacts: np.ndarray, ids: np.ndarray) -> None:
        """Take in documents, the longest vectors first."""
        row = np.repeat(np.arange(len(ids)), np.diff(first))
        lengths = np.sqrt(np.bincount(row, (self.share[terms] * impacts) ** 2, len(ids)))
        order = np.argsort(-lengths, kind="stable")
        for lo in range(0, len(order), BUCKET):
            rows = order[lo : lo + BUCKET]
            open_ = np.flatnonzero((self.length * lengths[rows[0]] * (1 + 1e-9) >= self.least) & (self.length > 0))
            if len(open_) and lengths[rows[0]] > 0:
                at, row = tx.ranges(first[rows], np.diff(first)[rows])
                self._bucket(open_, row, terms[at], impacts[at], lengths[rows], ids[rows])

    def _bucket(self, open_: np.ndarray, row: np.ndarray, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Score the vectors of a bucket that may be among a query's best."""
        q = self.queries
        by_term = np.argsort(terms, kind="stable")
        listed = terms[by_term]
        term, asker = tx.ranges(q.first[open_], np.minimum(q.lengths()[open_], HEAVIEST))
        term = q.terms[term]
        start = np.searchsorted(listed, term)
        entry, pair = tx.ranges(start, np.searchsorted(listed, term, "right") - start)
        entry = by_term[entry]
        cell = asker[pair] * len(ids) + row[entry]
        squares = (self.share[terms[entry]] * impacts[entry]) ** 2
        exact = np.bincount(cell, self.share[terms[entry]] ** 2 * impacts[entry], len(open_) * len(ids)).reshape(len(open_), -1)
        left = np.maximum(lengths**2 - np.bincount(cell, squares, len(open_) * len(ids)).reshape(len(open_), -1), 0)
        bound = exact + self.rest[open_][:, None] * np.sqrt(left + 1e-9 * lengths**2)
        asker, doc = np.nonzero((bound * (1 + 1e-9) >= self.least[open_][:, None]) & (bound > 0))

        # the entries of row and term in rising order, to look up each candidate's terms
        keys = row * len(q.weights) + terms
        term, pair = tx.ranges(q.first[open_[asker]], q.lengths()[open_[asker]])
        wanted = doc[pair] * len(q.weights) + q.terms[term]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        scores = np.zeros(len(asker), np.int64)
        np.add.at(scores, pair, np.where(keys[at] == wanted, q.weights[q.terms[term]] * impacts[at], 0))
        good = np.flatnonzero((scores > 0) & (scores >= self.least[open_[asker]]))
        self._merge(open_[asker[good]], ids[doc[good]], scores[good])

    def _merge(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(query):
            return
        query, ids, scores = (np.concatenate(pair) for pair in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        use = place < self.best
        self.query, self.ids, self.scores = query[use], ids[use], scores[use]
        last = place == self.best - 1
        self.least[query[last]] = scores[last]
