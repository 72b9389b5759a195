"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import texts as tx

BITS = 18
PREFIXES = (4, 5, 6)
FOLDS = 3
#: A toxic text that is missed counts as much as this many false alarms.
MISS_COST = 3.0


@dataclass
class ToxicityModel:
    """Weights of hashed words and word beginnings, the bias, and the scale of the scores."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, sums: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (sums + self.bias) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its first bytes, a column each, and where each text's words begin."""
    words = tx.Words(texts, tx.marks("symbol"), lower=True)
    values = tx._BYTE_VALUES[words.data]
    hashes = [words.hashes] + [tx.span_hashes(values, words.starts, np.minimum(words.starts + k, words.ends)) + np.uint64(k) for k in PREFIXES]
    return np.stack([(tx.mix(h) >> np.uint64(64 - BITS)).astype(np.int32) for h in hashes], 1), words.first


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", positives: int = 4000, unlabelled: int = 8000, checked: int = 4000, seed: int = 5
) -> ToxicityModel:
    """Non-negative positive-unlabelled learning of a sparse linear model.

    ``docs`` and ``labels`` hold only rows to learn from.  The model is fitted to
    at most about ``positives`` confirmed toxic texts and ``unlabelled`` texts of
    any kind; the class prior is the toxic share of all labels; about ``checked``
    labelled texts then set the scale of the scores.  Texts are chosen by a
    hash of their id and read whole.  Without a toxic example every score is 0.
    """
    known = labels.select(labels[doc_id].alias("id"), labels[toxic].alias("toxic")).where("toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
    ids = docs.select(docs[doc_id].alias("id")).dropna().distinct().join(known, "id", "left")
    n, n_known, n_toxic = ids.agg(F.count("*"), F.count("toxic"), F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0))).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(1 << BITS), -30.0)

    def part(salt: int, size: int, of: int):
        return F.pmod(F.xxhash64(F.lit(seed + salt), "id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, size / of))

    scale = F.col("toxic").isNotNull() & part(0, checked, n_known)
    chosen = ids.select("id", "toxic", scale.alias("scale"), ((F.col("toxic") == 1) & part(1, positives, n_toxic)).alias("confirmed"), part(2, unlabelled, n).alias("any")).where("scale or confirmed or any")
    sample = docs.select(docs[doc_id].alias("id"), docs[text].alias("text")).join(F.broadcast(chosen), "id")

    def start():
        def work(texts: pa.LargeStringArray) -> list[pa.Array]:
            buckets, first = features(texts)
            return [pa.array([np.unique(buckets[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())]

        return work

    rows = tx.annotate(sample, "text", ["id", "toxic", "scale", "confirmed", "any"], start, [T.StructField("buckets", T.BinaryType())]).collect()
    rows.sort(key=lambda r: (r.id, bytes(r.buckets)))
    held = [np.frombuffer(r.buckets, np.int32) for r in rows]
    test = [i for i, r in enumerate(rows) if r.scale]
    prior = n_toxic / n_known

    def fitted(left_out: set[int], seed: int) -> ToxicityModel:
        use = [i for i in range(len(rows)) if i not in left_out]
        return fit_positive_unlabelled([held[i] for i in use if rows[i].confirmed], [held[i] for i in use if rows[i].any], prior, seed)

    # texts that set the scale are scored by a model that was fitted without them
    sums = np.zeros(len(test))
    for fold in range(FOLDS):
        model = fitted(set(test[fold::FOLDS]), seed + fold)
        sums[fold::FOLDS] = [model.weights[held[i]].sum() + model.bias for i in test[fold::FOLDS]]
    model = fitted(set(), seed + FOLDS)
    model.slope, model.shift = scaled(sums, np.array([float(rows[i].toxic == 1) for i in test]))
    return model


def fit_positive_unlabelled(confirmed: list[np.ndarray], anything: list[np.ndarray], prior: float, seed: int = 5, fits: int = 3) -> ToxicityModel:
    """The mean of several fits on the buckets that speak for toxicity.

    These are far more common in confirmed texts than in any: four times as common,
    and by four standard errors.
    """
    size = 1 << BITS
    if not confirmed or not anything:
        return ToxicityModel(np.zeros(size), -30.0)
    toxic, all_ = (np.bincount(np.concatenate(texts), minlength=size) / len(texts) for texts in (confirmed, anything))
    either = (len(confirmed) * toxic + len(anything) * all_) / (len(confirmed) + len(anything))
    spread = np.sqrt(either * (1 - either) * (1 / len(confirmed) + 1 / len(anything)))
    chosen = np.flatnonzero((toxic >= 4 * all_) & (toxic - all_ >= 4 * spread) & (toxic > 0))
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    confirmed, anything = ([p[p >= 0] for p in (place[x] for x in texts)] for texts in (confirmed, anything))
    found = [_descend(confirmed, anything, prior, len(chosen), np.random.default_rng(seed * fits + i)) for i in range(fits)]
    weights = np.zeros(size)
    weights[chosen] = np.mean([w for w, _ in found], axis=0)
    return ToxicityModel(weights, float(np.mean([b for _, b in found])))


def _descend(confirmed: list[np.ndarray], anything: list[np.ndarray], prior: float, size: int, rng: np.random.Generator, l1: float = 1e-4, steps: int = 500, batch: int = 128, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Gradient descent on the non-negative risk with an l1 penalty.

    The risk of calling texts clean is that of the unlabelled ones less the
    prior's share of toxic ones among them.  Where a batch makes it negative, the
    model has begun to fit noise, and the step goes the other way.
    """
    weights, squares, bias, bias_squares = np.zeros(size), np.full(size, 1e-8), -2.0, 1e-8

    def batch_of(texts: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        picked = [texts[i] for i in rng.integers(0, len(texts), n)]
        row = np.repeat(np.arange(n), [len(x) for x in picked])
        at = np.concatenate(picked)
        return at, row, bias + np.bincount(row, weights[at], minlength=n)

    for _ in range(steps):
        at_p, row_p, z_p = batch_of(confirmed, batch // 4)
        at_u, row_u, z_u = batch_of(anything, batch)
        clean = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        g_u, g_p = sigmoid(z_u) / len(z_u), -prior * sigmoid(z_p) / len(z_p)
        if clean < 0:
            g_u, g_p = -g_u, -g_p
        else:
            g_p = g_p - prior * sigmoid(-z_p) / len(z_p)
        gradient = np.bincount(at_u, g_u[row_u], minlength=size) + np.bincount(at_p, g_p[row_p], minlength=size)
        squares += gradient**2
        step = rate / np.sqrt(squares)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * l1, 0)
        slope = g_u.sum() + g_p.sum()
        bias_squares += slope**2
        bias -= rate * slope / np.sqrt(bias_squares)
    return weights, float(bias)


def scaled(sums: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the scores, by a slightly damped logistic fit in which toxic texts weigh MISS_COST."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    x, fit = np.stack([sums, np.ones(len(sums))], 1), np.array([1.0, 0.0])
    cost = np.where(labels == 1, MISS_COST, 1.0)
    for _ in range(50):
        p = sigmoid(x @ fit)
        hessian = (x * (cost * (p * (1 - p) + 1e-9))[:, None]).T @ x + np.diag([1e-2, 1e-2])
        fit = fit - np.clip(np.linalg.solve(hessian, x.T @ (cost * (p - labels)) + 1e-2 * (fit - [1.0, 0.0])), -2, 2)
    return (float(fit[0]), float(fit[1])) if fit[0] > 0 else (1.0, 0.0)


def score_toxicity(docs: DataFrame, keep: list[str], model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) to the ``keep`` columns.

    Each bucket counts once however often a text has it.  Whole texts are read; a
    null or empty text has the score of a text without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def work(texts: pa.LargeStringArray) -> list[pa.Array]:
            buckets, first = features(texts)
            word, column = np.nonzero(model.weights[buckets])
            owner = np.searchsorted(first, word, "right") - 1
            pairs = np.unique(owner << BITS | buckets[word, column])
            sums = np.bincount(pairs >> BITS, model.weights[pairs & ((1 << BITS) - 1)], minlength=len(texts))
            return [pa.array(model.scores(sums), pa.float64())]

        return work

    return tx.annotate(docs, text, keep, start, [T.StructField("score", T.DoubleType())])
