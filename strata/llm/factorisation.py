"""Quality classifier: a factorisation machine over hashed words and the structure of the text.

Every text becomes a sparse vector: its distinct hashed words, and one active bin for each
structure statistic (length, letter case, symbols, repetition, and the worst stretch of each). The
machine adds a weight per feature and a low-rank interaction per pair of features,

    score = b + sum w_i x_i + 1/2 sum_f [(sum_i v_if x_i)^2 - sum_i (v_if x_i)^2],

so that all pairs cost one pass over the features. It is fitted to every labelled text and applied
to whole texts, both on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import known_labels, score_texts
from strata.llm.training import fit_shards, in_shards
from strata.llm.words import token_hashes, tokens, word_hashes
from strata.session import ship_library
from strata.sources.tables import read_table

BUCKETS = 1 << 16
BINS = 24
STRETCH = 24
RANK = 8
PASSES = 2
LEAST_STEPS = 300
BATCH = 64


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def structure(texts: pa.Array) -> np.ndarray:
    """One row of statistics from 0 to 1 per text: shares over all tokens, then the worst stretches."""
    letters, starts, counts = tokens(texts)
    n = np.maximum(counts, 1)
    lengths = np.diff(starts, append=len(letters))
    token = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    per_token = lambda mask: np.bincount(token[mask], minlength=len(starts))
    upper = (letters >= 65) & (letters <= 90) | (letters == 0xC3) & (np.append(letters[1:], 0) < 0x9F)
    digit = (letters >= 48) & (letters <= 57)
    plain = (letters >= 97) & (letters <= 122) | (letters >= 65) & (letters <= 90) | (letters >= 128) | digit
    (hashes,) = token_hashes(letters, starts)
    text = np.repeat(np.arange(len(counts)), counts)
    same = np.zeros(len(starts), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    flags = [
        same,
        per_token(upper) > 1,
        per_token(~plain) > 1,
        per_token(~plain & (letters != 44) & (letters != 46)) > 0,
        per_token(digit) > 0,
        lengths > 16,
    ]
    columns = [np.log1p(counts) / 16, np.minimum(_sums(lengths, counts) / n / 32, 1)]

    begin = np.maximum(np.arange(1 - STRETCH, len(starts) + 1 - STRETCH), np.repeat(np.cumsum(counts) - counts, counts))
    for flag in flags:
        columns.append(_sums(flag, counts) / n)
        run = np.concatenate([[0], np.cumsum(flag, dtype=np.int32)])
        stretch = run[1:] - run[begin]
        worst = np.zeros(len(counts))
        if len(starts):
            worst[counts > 0] = np.maximum.reduceat(stretch, (np.cumsum(counts) - counts)[counts > 0])
        columns.append(worst / STRETCH)
    return np.stack(columns, axis=1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in order, and the features in each text."""
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.unique(text * np.uint64(BUCKETS) + words % np.uint64(BUCKETS))
    distinct = np.bincount((keys // np.uint64(BUCKETS)).astype(np.int64), minlength=len(counts))
    stats = structure(texts)
    bins = np.minimum((np.sqrt(stats) * BINS).astype(np.int64), BINS - 1) + BUCKETS + BINS * np.arange(stats.shape[1])
    owner = np.concatenate([np.repeat(np.arange(len(counts)), distinct), np.repeat(np.arange(len(counts)), stats.shape[1])])
    value = np.concatenate([np.repeat(1 / np.sqrt(np.maximum(distinct, 1)), distinct), np.ones(bins.size)])
    order = np.argsort(owner, kind="stable")
    number = np.concatenate([(keys % np.uint64(BUCKETS)).astype(np.int64), bins.ravel()])
    return number[order].astype(np.int32), value[order].astype(np.float32), distinct + stats.shape[1]


@dataclass
class FactorisationMachine:
    bias: np.ndarray
    weight: np.ndarray
    factor: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.bias, self.weight, self.factor]

    def raw(self, number: np.ndarray, value: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the factor sums that gradients reuse."""
        starts = np.cumsum(counts) - counts
        scaled = self.factor[number] * value[:, None]
        total = np.add.reduceat(scaled, starts)
        pairs = (total**2).sum(1) - np.add.reduceat((scaled**2).sum(1), starts)
        return self.bias + np.add.reduceat(self.weight[number] * value, starts) + pairs / 2, total

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.raw(*features(texts))[0].astype(np.float64), -30, 30)))


def learner(model: FactorisationMachine, seed: int, importance: tuple[float, float]):
    """A function that steps ``model`` by AdaGrad on log loss over the texts it is given; ``importance`` weighs labels 0 and 1."""
    rng = np.random.default_rng([7, seed])
    seen_w, seen_v = np.full(model.weight.shape, 1e-2, np.float32), np.full(model.factor.shape, 1e-2, np.float32)

    def step(i: np.ndarray, x: np.ndarray, n: np.ndarray, label: np.ndarray) -> None:
        raw, total = model.raw(i, x, n)
        slope = np.take(importance, label) * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label) / len(n)
        model.bias -= 0.1 * float(slope.sum())
        each = np.repeat(slope, n) * x
        used, place = np.unique(i, return_inverse=True)
        step_w = np.bincount(place, each, len(used)) + 1e-5 * model.weight[used]
        inner = each[:, None] * (np.repeat(total, n, axis=0) - model.factor[i] * x[:, None])
        step_v = np.stack([np.bincount(place, inner[:, f], len(used)) for f in range(RANK)], 1) + 1e-5 * model.factor[used]
        seen_w[used] += step_w**2
        seen_v[used] += step_v**2
        model.weight[used] -= 0.1 * step_w / np.sqrt(seen_w[used])
        model.factor[used] -= 0.02 * step_v / np.sqrt(seen_v[used])

    def learn(texts: pa.Array, label: np.ndarray, rounds: int) -> None:
        number, value, counts = features(texts)
        starts = np.cumsum(counts) - counts
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(label)), max(1, len(label) // BATCH)):
                take = np.concatenate([np.arange(starts[r], starts[r] + counts[r]) for r in rows])
                step(number[take], value[take], counts[rows], label[rows])

    return learn


def train_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, label_col: str = "quality") -> FactorisationMachine:
    """Fit on every labelled text, both classes weighing the same; without any, every score is 0.5.

    ``learn_from`` is a condition on ``doc_id``.
    """
    ship_library(docs.sparkSession)
    known = docs.where(learn_from).select(F.col("doc_id").alias("_id"), "text")
    texts, count, share = in_shards(known, known_labels(labels, label_col, learn_from))
    size = BUCKETS + BINS * 14
    factor = np.random.default_rng(7).normal(0, 0.01, (size, RANK)).astype(np.float32)
    model = FactorisationMachine(np.zeros(1), np.zeros(size, np.float32), factor)
    if not 0 < share < 1 or not count:
        return model
    weighed = partial(learner, importance=(0.5 / (1 - share), 0.5 / share))
    return fit_shards(texts, count, model, weighed, PASSES, LEAST_STEPS * BATCH)


def document_quality(spark, root: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ids.

    ``held_out`` marks the fifth that never trains; ``predicted`` is 1 from a score of 0.3.
    """
    docs, labels = read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_texts(docs, train_quality(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
