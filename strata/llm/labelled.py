"""What the classifiers trained here share: the labels they learn from, and scoring of whole tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import slices
from strata.session import ship_library


def known_labels(labels: DataFrame, label_col: str, learn_from: Column, id_col: str = "doc_id") -> DataFrame:
    """``_id, label`` of every id labelled 0 or 1 where ``learn_from`` holds. An id labelled more than once counts as 1 if any label is."""
    return (
        labels.where(learn_from & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label_col).cast("int").alias("label"))
    )


def class_share(labels: DataFrame, label_col: str, learn_from: Column) -> float:
    """Share of label 1 among the labels one may learn from (0.5 without any)."""
    share = labels.where(learn_from & F.col(label_col).isin(0, 1)).agg(F.avg(label_col)).first()[0]
    return 0.5 if share is None else float(share)


def score_texts(docs: DataFrame, model, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with ``model.score`` of each whole text in ``out_col``; NULL counts as empty text."""
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(part) for _, part in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    # Not deterministic for the planner, which would otherwise repeat the scoring inside later filters.
    return docs.withColumn(out_col, score.asNondeterministic()(F.col(text_col)))
