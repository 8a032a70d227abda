"""JSON Lines export of chunk records, one object folder per source document.

Records are partitioned by their export file name and source document and written with dynamic
partition overwrite, so rerunning a document replaces its export and leaves the others alone, also
those of the same name from other folders. NULL fields are
written as ``null`` rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.documents import export_file_name

EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
    T.StructField("metadata", T.StructType([
        T.StructField("source_uri", T.StringType()),
        T.StructField("chunk_index", T.LongType()),
        T.StructField("character_count", T.LongType()),
    ])),
    T.StructField("file", T.StringType()),
])


def export_per_document(flat: DataFrame, path: str) -> None:
    """Write ``{id, text, embedding, metadata}`` lines under one ``file=/document=`` folder per document."""
    records = flat.select(
        "id", "text", "embedding",
        F.struct("source_uri", "chunk_index", "character_count").alias("metadata"),
        export_file_name("source_uri").alias("file"), F.col("source_uri").alias("document"),
    )
    (
        records.repartition("file", "document")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("file", "document")
        .json(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """All exported records with their file name, metadata fields as columns."""
    back = spark.read.schema(EXPORT_SCHEMA).json(path)
    return back.select(
        "file", "id", "text", "embedding",
        F.col("metadata.source_uri").alias("source_uri"),
        F.col("metadata.chunk_index").alias("chunk_index"),
        F.col("metadata.character_count").alias("character_count"),
    )
