"""Fitting a model to all labelled texts, however many: every shard of texts takes its own gradient steps, and the steps are averaged.

In each pass the tasks start from the same model, read the texts of their shards once in slices, and return what they changed.
A parameter moves by the mean over the shards that changed it, so rare words learn as fast as frequent ones. Only
the model passes through the driver, whose size is fixed. Reruns agree: shards are cut by a hash of the id, and steps are added as whole numbers.

Texts cross one shuffle and are stored once, compressed both times. A task adds up the steps of all its shards before it
returns them, so what is shuffled in a pass grows with the tasks, not with the shards.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import SLICE_BYTES
from strata.session import cut_lineage

SHARD_TEXTS = 2048
TASK_SHARDS = 32
_UNITS = 2.0**36


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array([codec.compress(text, asbytes=True) for text in texts.cast(pa.binary()).to_pylist()], pa.binary())


def in_shards(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, int, float]:
    """The texts of ``docs`` (``_id, text``) that ``labels`` (``_id, label``, each id once) knows, how many there are, and the share of label 1.

    They are stored in shards, which ``read_slices`` reads. The share is 0.5 without any text.
    """
    count = docs.join(labels, "_id").count()
    shards = max(1, -(-count // SHARD_TEXTS))
    order, text = F.xxhash64("_id"), F.coalesce("text", F.lit(""))
    packed = docs.where("_id IS NOT NULL").select(order.alias("_order"), "_id", F.octet_length(text).alias("size"), _packed(text).alias("packed"))
    known = labels.select(order.alias("_known_order"), F.col("_id").alias("_known_id"), "label")
    # Both sides are dealt by the hash alone, and equal ids are asked for as a range: as a second key they would have the texts shuffled again.
    same = (F.col("_order") == F.col("_known_order")) & F.col("_id").between(F.col("_known_id"), F.col("_known_id"))
    dealt = packed.repartition(shards, "_order").join(known.repartition(shards, "_known_order"), same)
    ordered = dealt.sortWithinPartitions("_order", "_id", "packed", "label")
    texts = cut_lineage(ordered.select(F.spark_partition_id().alias("shard"), "size", "packed", "label"))
    share = texts.agg(F.avg("label")).first()[0]
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-shards // TASK_SHARDS))
    return texts.coalesce(tasks), count, 0.5 if share is None else float(share)


def read_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """``shard, texts, labels`` for runs of whole texts of one shard of about ``SLICE_BYTES`` each, wherever the batches end."""

    def rows():
        codec, current, start = pa.Codec("zstd"), None, 0
        for batch in batches:
            for shard, size, packed, label in zip(*(batch.column(name).to_pylist() for name in ("shard", "size", "packed", "label"))):
                current, start = shard, start if shard == current else 0
                yield (shard, start // SLICE_BYTES), codec.decompress(packed, size, asbytes=True), label
                start += size

    for (shard, _), run in groupby(rows(), itemgetter(0)):
        _, texts, labels = zip(*run)
        yield shard, pa.array(texts, pa.binary()).view(pa.string()), np.array(labels)


def _flat(model) -> np.ndarray:
    return np.concatenate([np.ravel(v) for v in model.parameters()]).astype(np.float64)


def fit_shards(texts: DataFrame, count: int, model, learner: Callable, passes: int, least_texts: int):
    """``model`` after ``passes`` over all ``texts``, as ``in_shards`` gives them.

    ``learner(model, seed)`` returns a function of texts, labels and a number of rounds that steps ``model`` in place. Small tables
    take several rounds over each slice, so that a shard learns from at least ``least_texts`` texts in all.
    """
    rounds = max(1, -(-least_texts // (passes * max(1, min(count, SHARD_TEXTS)))))
    for number in range(passes):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def steps(batches, shared=shared, number=number):
            before = _flat(shared.value)
            total, changed = np.zeros(len(before), np.int64), np.zeros(len(before), np.int64)
            for _, parts in groupby(read_slices(batches), itemgetter(0)):
                mine = copy.deepcopy(shared.value)
                learn = learner(mine, number)
                for _, part, labels in parts:
                    learn(part, labels, rounds)
                moved = np.rint((_flat(mine) - before) * _UNITS).astype(np.int64)
                total += moved
                changed += moved != 0
            at = np.flatnonzero(changed)
            for i in range(0, len(at), 1 << 16):
                some = at[i : i + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some]), pa.array(changed[some])], ["at", "step", "n"])

        moves = texts.mapInArrow(steps, "at long, step long, n long")
        found = moves.groupBy("at").agg(F.sum("step").alias("step"), F.sum("n").alias("n")).toArrow()
        change = np.zeros(len(_flat(model)))
        change[found["at"].to_numpy()] = found["step"].to_numpy() / found["n"].to_numpy() / _UNITS
        model, done = copy.deepcopy(model), 0
        for values in model.parameters():
            values += change[done : done + values.size].reshape(values.shape).astype(values.dtype)
            done += values.size
        shared.destroy()
    return model
