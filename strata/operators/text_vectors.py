"""Vectors kept by the text they stand for, so that no text is embedded twice.

The store at a path has one row per distinct text: its SHA-256 and its vector. It belongs to one encoder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.encoder import HashingEncoder, embed
from strata.sinks import tables

VECTORS = "text_sha256 string, embedding array<double>"


def text_key(text: str) -> Column:
    return F.sha2(text, 256)


def stored_vectors(spark, path: str) -> DataFrame:
    """``text_sha256, embedding`` of every text embedded so far."""
    if not tables.table_exists(spark, path):
        return spark.createDataFrame([], VECTORS)
    return spark.read.schema(VECTORS).parquet(path)


def embed_once(records: DataFrame, path: str, text_col: str = "text", encoder_factory=HashingEncoder) -> DataFrame:
    """``records`` with ``embedding`` from the store at ``path``, which first gets the vectors of new texts.

    The encoder sees each new text once, however many records hold it. A load that stops before its vectors are
    complete leaves the store as it was. NULL texts have a NULL vector.
    """
    known = stored_vectors(records.sparkSession, path).select("text_sha256")
    texts = records.where(F.col(text_col).isNotNull()).groupBy(text_key(text_col).alias("text_sha256")).agg(F.first(text_col).alias("_text"))
    fresh = texts.join(known, "text_sha256", "left_anti")
    tables.append(embed(fresh, "_text", encoder_factory).select("text_sha256", "embedding"), path)
    vectors = stored_vectors(records.sparkSession, path).withColumnRenamed("text_sha256", "_key")
    return records.join(vectors, text_key(text_col) == F.col("_key"), "left").drop("_key")
