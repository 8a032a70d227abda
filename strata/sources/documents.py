"""Support documents: the current version of each accepted object, as one whole UTF-8 text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_STORE_SCHEME = "gs://"


def basename(uri: str | F.Column) -> F.Column:
    c = F.col(uri) if isinstance(uri, str) else uri
    return F.substring_index(c, "/", -1)


def document_scan(docs: DataFrame, scheme: str = DOC_STORE_SCHEME) -> tuple[DataFrame, DataFrame]:
    """``(current, rejected)``: the latest upload per accepted URI, and URIs with the wrong scheme.

    ``docs`` has ``doc_uri, uploaded_at, lang, body`` (as landed objects or a table of them).
    """
    accepted = F.col("doc_uri").startswith(scheme)
    latest = F.max_by(F.struct("lang", "uploaded_at", "body"), F.col("uploaded_at"))
    current = (
        docs.where(accepted)
        .groupBy("doc_uri")
        .agg(latest.alias("_d"))
        .select("doc_uri", basename("doc_uri").alias("basename"), "_d.lang", "_d.uploaded_at", "_d.body")
    )
    rejected = (
        docs.where(~F.coalesce(accepted, F.lit(False)))
        .select("doc_uri", "uploaded_at", F.lit("wrong_scheme").alias("reason"))
    )
    return current, rejected


def read_objects(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read document objects whole (one row per file) from any Hadoop file system.

    Returns ``doc_uri, uploaded_at, lang, body`` with the file's path and modification time;
    ``lang`` is unknown for raw objects.
    """
    raw = spark.read.text(paths, wholetext=True)
    return raw.select(
        F.col("_metadata.file_path").alias("doc_uri"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.lit(None).cast("string").alias("lang"),
        F.col("value").alias("body"),
    )
