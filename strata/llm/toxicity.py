"""Toxicity: a convolutional text classifier with hashed word embeddings, trained in NumPy.

A word's vector is the sum of three hashed embeddings: the whole word and its first bytes, so
inflected forms share what they have in common. Filters of several widths slide over the whole
text, each keeps its maximum, and a logistic layer reads the maxima. The embeddings start from the
smoothed log-odds of each hashed word in the training labels, which gradient steps then refine.
Every labelled text takes part in both. Decision thresholds are set by language on labelled texts held back from training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import class_share, known_labels, score_texts
from strata.llm.training import fit_shards, in_shards, read_slices
from strata.llm.words import word_parts
from strata.session import cut_lineage, ship_library
from strata.sources.tables import read_table

BUCKETS = 1 << 17
PARTS = (None, 4, 6)
WIDTHS = (1, 2, 3)
FILTERS = 4
SIZE = 6
PASSES = 2
LEAST_STEPS = 150
BATCH = 32
PRIOR = 8.0
_PAD = BUCKETS * len(PARTS)
_GAP = max(WIDTHS) - 1


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word of all texts, one column per part, and the rows of each text.

    Blank rows close every text, so no filter reads across two texts and each text has a row.
    """
    parts, counts = word_parts(texts, PARTS)
    rows = np.full((len(parts[0]) + _GAP * len(counts), len(PARTS)), _PAD, np.int32)
    at = np.arange(len(parts[0])) + np.repeat(_GAP * np.arange(len(counts)), counts)
    for i, part in enumerate(parts):
        rows[at, i] = (part % np.uint64(BUCKETS)).astype(np.int32) + i * BUCKETS
    return rows, counts + _GAP


@dataclass
class ConvolutionalClassifier:
    embedding: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    weight: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.shift, self.weight, self.bias]

    def maps(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors side by side for the widest filter, and the response of every filter."""
        vectors = self.embedding[rows[:, 0]]
        for i in range(1, rows.shape[1]):
            vectors += self.embedding[rows[:, i]]
        wide = np.zeros((len(vectors), SIZE * max(WIDTHS)), np.float32)
        for i in range(max(WIDTHS)):
            wide[: len(vectors) - i, i * SIZE : (i + 1) * SIZE] = vectors[i:]
        return wide, wide @ self.filters + self.shift

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        rows, counts = encode(texts)
        best = np.maximum.reduceat(self.maps(rows)[1], np.cumsum(counts) - counts)
        raw = np.maximum(best, 0) @ self.weight + self.bias
        return 1 / (1 + np.exp(-np.clip(raw.astype(np.float64), -30, 30)))


def _filter_mask() -> np.ndarray:
    mask = np.zeros((SIZE * max(WIDTHS), FILTERS * len(WIDTHS)), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[: width * SIZE, i * FILTERS : (i + 1) * FILTERS] = 1
    return mask


def _word_counts(batches):
    """How many texts hold each hashed word or part, and how many of them have label 1."""
    held, hit = np.zeros(_PAD + 1, np.int64), np.zeros(_PAD + 1, np.int64)
    for _, texts, labels in read_slices(batches):
        rows, counts = encode(texts)
        text = np.repeat(np.arange(len(counts)), counts)
        for i in range(rows.shape[1]):
            pairs = np.unique(text * np.int64(_PAD + 1) + rows[:, i])
            bucket, owner = pairs % (_PAD + 1), pairs // (_PAD + 1)
            held += np.bincount(bucket, minlength=_PAD + 1)
            hit += np.bincount(bucket[labels[owner] == 1], minlength=_PAD + 1)
    some = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, held[some], hit[some])], ["bucket", "held", "hit"])


def log_odds(texts: DataFrame, share: float) -> np.ndarray:
    """Smoothed log-odds of label 1 given that a text holds a hashed word or part, against the ``share`` of label 1."""
    counted = texts.mapInArrow(_word_counts, "bucket long, held long, hit long").groupBy("bucket").agg(F.sum("held").alias("held"), F.sum("hit").alias("hit"))
    bucket, held, hit = (column.to_numpy() for column in counted.toArrow().columns)  # at most one row for each embedding
    base = np.clip(share, 1e-3, 1 - 1e-3)
    out = np.zeros(_PAD + 1, np.float32)
    out[bucket] = np.log((hit + PRIOR * base) / (held - hit + PRIOR * (1 - base))) - np.log(base / (1 - base))
    out[_PAD] = 0
    return out


def untrained(share: float) -> ConvolutionalClassifier:
    """A classifier that has seen no text and scores by the ``share`` of label 1 alone."""
    rng = np.random.default_rng(11)
    mask = _filter_mask()
    model = ConvolutionalClassifier(
        rng.normal(0, 0.01, (_PAD + 1, SIZE)).astype(np.float32),
        (rng.normal(0, 0.1, mask.shape) * mask).astype(np.float32),
        np.zeros(mask.shape[1], np.float32), np.full(mask.shape[1], 0.1, np.float32), np.full(1, np.log((share + 1e-3) / (1 - share + 1e-3))),
    )
    model.embedding[_PAD] = 0
    return model


def learner(model: ConvolutionalClassifier, seed: int):
    """A function that steps ``model`` by AdaGrad on log loss over the texts it is given."""
    rng = np.random.default_rng([11, seed])
    mask = _filter_mask()
    values = [model.embedding, model.filters, model.shift, model.weight]
    seen = [np.full(v.shape, 1e-2, np.float32) for v in values]
    seen_bias = np.full(1, 1e-2)

    def step(rows: np.ndarray, counts: np.ndarray, label: np.ndarray) -> None:
        wide, response = model.maps(rows)
        ends = np.cumsum(counts)
        peak = np.stack([s + response[s:e].argmax(0) for s, e in zip(ends - counts, ends)])
        best = response[peak, np.arange(response.shape[1])]
        hidden = np.maximum(best, 0)
        raw = hidden @ model.weight + model.bias
        slope = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label) / len(label)).astype(np.float32)
        down = slope[:, None] * model.weight * (best > 0)
        step_filters = np.einsum("bfx,bf->xf", wide[peak], down) * mask
        back = (down[:, :, None] * model.filters.T[None]).reshape(-1, max(WIDTHS), SIZE)
        place = np.minimum(peak.reshape(-1, 1) + np.arange(max(WIDTHS)), len(rows) - 1)
        hit_rows, inverse = np.unique(rows[place], return_inverse=True)
        spread = np.repeat(back[:, :, None, :], len(PARTS), axis=2).reshape(-1, SIZE)
        step_rows = np.stack([np.bincount(inverse.ravel(), spread[:, d], len(hit_rows)) for d in range(SIZE)], 1)
        step_rows[hit_rows == _PAD] = 0
        seen[0][hit_rows] += step_rows**2
        model.embedding[hit_rows] -= 0.02 * step_rows / np.sqrt(seen[0][hit_rows])
        for value, past, change in zip(values[1:], seen[1:], (step_filters, down.sum(0), hidden.T @ slope)):
            past += change**2
            value -= 0.02 * change / np.sqrt(past)
        seen_bias[:] += float(slope.sum()) ** 2
        model.bias -= 0.1 * float(slope.sum()) / seen_bias**0.5

    def learn(texts: pa.Array, label: np.ndarray, rounds: int) -> None:
        rows, counts = encode(texts)
        starts = np.cumsum(counts) - counts
        for _ in range(rounds):
            for batch in np.array_split(rng.permutation(len(label)), max(1, len(label) // BATCH)):
                step(rows[np.concatenate([np.arange(starts[r], starts[r] + counts[r]) for r in batch])], counts[batch], label[batch])

    return learn


def train_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, label_col: str = "toxic") -> ConvolutionalClassifier:
    """Fit on every labelled text; without any, every score is 0.5. ``learn_from`` is a condition on ``doc_id``."""
    ship_library(docs.sparkSession)
    known = docs.where(learn_from).select(F.col("doc_id").alias("_id"), "text")
    texts, count, share = in_shards(known, known_labels(labels, label_col, learn_from))
    model = untrained(share)
    if not 0 < share < 1 or not count:
        return model
    model.embedding[:, 0] = log_odds(texts, share) / len(PARTS)
    for i in range(len(WIDTHS)):
        model.filters[0, i * FILTERS] = 1
        model.weight[i * FILTERS] = 1
    return fit_shards(texts, count, model, learner, PASSES, LEAST_STEPS * BATCH)


def language_thresholds(scored: DataFrame, toxic_share: float, lang_col: str = "lang", pull: float = 2.0) -> DataFrame:
    """``lang, threshold``: the score that parts the labelled texts of a language with fewest errors.

    Reads ``score`` and ``label`` of texts that the classifier has not learnt from. Errors count as often as in a table
    of which ``toxic_share`` is toxic, whatever share of the sample is. A threshold far from 0.5 must save errors: at either
    end it counts as ``pull`` errors more, so a few odd labels move it little and many move it anywhere.
    Scores count in hundredths, so each language's table is small whatever the number of texts.
    """
    step, known = F.col("step"), scored.where("label IN (0, 1)")
    counts = known.groupBy(F.col(lang_col).alias("lang"), F.floor(F.col("score") * 100).alias("cell")).agg(
        F.count_if(F.col("label") == 1).alias("hits"), F.count_if(F.col("label") == 0).alias("clean")
    )
    total = counts.agg(F.sum("hits"), F.sum("clean")).first()
    hits, clean = (n or 0 for n in total)
    weigh = lambda column, share, n: F.col(column) * F.lit(share * (hits + clean) / max(n, 1))
    steps = counts.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(99))))
    wrong = F.when(F.col("cell") < step, weigh("hits", toxic_share, hits)).otherwise(weigh("clean", 1 - toxic_share, clean))
    errors = steps.groupBy("lang", "step").agg(F.sum(wrong).alias("errors")).withColumn("cost", F.col("errors") + F.abs(step - 50) * pull / 50)
    return errors.groupBy("lang").agg((F.min_by("step", F.struct("cost", step)) / 100).alias("threshold"))


def flag_toxic(
    docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, lang_col: str = "lang", score_col: str = "score", flag_col: str = "toxic"
) -> DataFrame:
    """``docs`` with its score and whether it is toxic, decided by the threshold of the document's language.

    A fifth of the labelled ids is held back from fitting, and all their texts set the thresholds. Languages without labelled
    texts, NULL among them, use 0.5. All other columns stay as they are.
    """
    learn_from = F.lit(True) if learn_from is None else learn_from
    held_back = F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(5)) == 0
    model = train_toxicity(docs, labels, learn_from & ~held_back)
    judged = score_texts(docs.where(learn_from & held_back).select(F.col("doc_id").alias("_id"), F.col(lang_col).alias("lang"), "text"), model)
    # Scored before the join, so that scores are shuffled and not texts.
    known = cut_lineage(judged.select("_id", "lang", "score").join(known_labels(labels, "toxic", learn_from & held_back), "_id"))
    share = class_share(labels, "toxic", learn_from)
    thresholds = language_thresholds(known, share).select(F.col("lang").alias("_lang"), F.col("threshold").alias("_threshold"))
    # One row for each language.
    scored = score_texts(docs, model, out_col=score_col).join(F.broadcast(thresholds), F.col(lang_col) == F.col("_lang"), "left")
    return scored.withColumn(flag_col, F.col(score_col) >= F.coalesce("_threshold", F.lit(0.5))).drop("_lang", "_threshold")


def document_toxicity(spark, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labelled ids.

    ``held_out`` marks the quarter that never trains; ``predicted`` is 1 from a score of 0.3.
    """
    docs, labels = read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_texts(docs, train_toxicity(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
