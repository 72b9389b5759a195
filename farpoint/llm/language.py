"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import texts as tx

BUCKETS = 1 << 16
ORDERS = 3
UNKNOWN = "und"
#: Relative frequencies are small; this brings weighted features near one.
SCALE = 100.0


@dataclass
class LanguageModel:
    """Languages, idf-weighted class weights per n-gram bucket, biases and the calibration's temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, grams: Grams) -> np.ndarray:
        total = np.zeros((len(grams.lengths), len(self.languages)))
        for buckets in grams.orders():
            total += np.add.reduceat(self.weights[buckets], grams.first, axis=0)
        logits = (SCALE * total / np.maximum(1, ORDERS * grams.lengths)[:, None] + self.bias) / self.temperature
        return softmax(logits)


class Grams:
    """Hashed character n-grams of lower-cased texts; two line breaks end each text."""

    def __init__(self, texts: list[str]) -> None:
        lowered = [t.lower() for t in texts]
        self.lengths = np.array([len(t) for t in lowered], np.int64)
        self.codes = np.frombuffer("".join(t + "\n\n" for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.first = np.concatenate([[0], np.cumsum(self.lengths + 2)[:-1]]).astype(np.int64)

    def orders(self) -> Iterator[np.ndarray]:
        """The buckets of the 1-grams, 2-grams and so on from each place; those from a line break at the end are bucket 0."""
        ends = np.concatenate([self.first + self.lengths, self.first + self.lengths + 1])
        mixed = np.zeros(len(self.codes), np.uint32)
        for n in range(ORDERS):
            mixed[: len(mixed) - n] += self.codes[n:]
            mixed = (mixed + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            buckets = (mixed * np.uint32(0x85EBCA6B)) >> np.uint32(16)
            buckets[buckets == 0] = 1
            buckets[ends] = 0
            yield buckets

    def counts(self) -> Iterator[np.ndarray]:
        """Bucket counts of each text."""
        orders = list(self.orders())
        for first, n in zip(self.first.tolist(), self.lengths.tolist(), strict=True):
            yield np.bincount(np.concatenate([o[first : first + n] for o in orders]), minlength=BUCKETS)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 800, seed: int = 11) -> LanguageModel:
    """Train on the rows of ``docs`` with a language.

    Document frequencies cover all these rows.  The classifier is fitted to at
    most about ``per_language`` different whole texts of each language, chosen by a
    hash of their content; a fifth of them sets the temperature.
    """
    rows = docs.select(docs[text].cast("string").alias("text"), docs[lang].cast("string").alias("lang")).where("text is not null and lang is not null")
    found = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(found)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0)
    frequency, total = _document_frequency(rows), sum(found.values())
    idf = np.log((1 + total) / (1 + frequency)) + 1
    idf[0] = 0
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / found[name]))])
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def start():
        def work(texts: pa.LargeStringArray) -> list[pa.Array]:
            counts = [(np.flatnonzero(c), c) for c in Grams(texts.to_pylist()).counts()]
            return [pa.array([i.astype(np.int32).tobytes() for i, _ in counts], pa.binary()), pa.array([c[i].astype(np.float32).tobytes() for i, c in counts], pa.binary())]

        return work

    sample = tx.annotate(chosen, "text", ["lang"], start, [T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())]).collect()
    order = np.random.default_rng(seed).permutation(len(sample))
    examples = []
    for row in (sample[i] for i in sorted(order, key=lambda i: (bytes(sample[i].buckets), sample[i].lang))):
        at, count = np.frombuffer(row.buckets, np.int32), np.frombuffer(row.counts, np.float32)
        if len(at):
            examples.append((at, SCALE * count / count.sum() * idf[at], languages.index(row.lang)))
    examples = [examples[i] for i in np.random.default_rng(seed).permutation(len(examples))]
    held = len(examples) // 5
    weights, bias = follow_the_leader(examples[held:], len(languages))
    logits = np.array([x @ weights[at] + bias for at, x, _ in examples[:held]]).reshape(held, len(languages))
    temperature = calibrate(logits, np.array([y for *_, y in examples[:held]], int))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, temperature)


def _document_frequency(rows: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; every task sends one row for each bucket it met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts = tx.as_texts(batch.column(0))
            for lo, hi in tx.slices(texts):
                for counts in Grams(texts.slice(lo, hi - lo).to_pylist()).counts():
                    seen += counts > 0
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(seen[at], pa.int64())], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for row in rows.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def follow_the_leader(examples: list, classes: int, epochs: int = 3, alpha: float = 0.2, beta: float = 1.0, l1: float = 0.05, l2: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader (proximal) with an elastic net; weights under the l1 threshold are exactly zero."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for at, x, y in examples:
            at, x = np.append(at, BUCKETS), np.append(x, 1.0)
            zs, ns = z[at], n[at]
            w = solved(zs, ns)
            error = softmax((x @ w)[None])[0]
            error[y] -= 1
            gradient = x[:, None] * error
            more = ns + gradient * gradient
            z[at] = zs + gradient - (np.sqrt(more) - np.sqrt(ns)) / alpha * w
            n[at] = more
    weights = solved(z, n)
    return weights[:-1], weights[-1]


def calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on held-out texts."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.2, 5, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def predict_language(docs: DataFrame, keep: list[str], model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score`` to the ``keep`` columns.

    Whole texts are read.  A null text or one without a letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def work(texts: pa.LargeStringArray) -> list[pa.Array]:
            held = texts.to_pylist()
            chances = model.probabilities(Grams(held))
            known = [any(map(str.isalpha, t)) for t in held]
            names = [model.languages[i] if k else UNKNOWN for i, k in zip(chances.argmax(1).tolist(), known, strict=True)]
            return [pa.array(names, pa.string()), pa.array(chances.max(1) * known, pa.float64())]

        return work

    return tx.annotate(docs, text, keep, start, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
