"""Table writers for plain Parquet folders.

Plain Parquet has no transactions, so a new table state is always written to a folder no reader
uses yet (Spark's commit protocol publishes it with a ``_SUCCESS`` marker); readers move to it
afterwards. Nothing here deletes a folder it did not create in the same call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import CHUNK_TABLE_SCHEMA


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath.suffix("/_SUCCESS")) or fs.exists(hpath))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty Parquet table with ``schema`` at ``path`` if none is there; True if created."""
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def write_state(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a complete table state to a new folder (fails rather than overwrite an existing one)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the output of one micro-batch under its id; a batch that runs again replaces its own output."""
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])


class StagingCopy:
    """A staging table this process writes and is responsible for dropping after use."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.path = f"{parent.rstrip('/')}/_staging-{uuid.uuid4().hex}"

    def write(self, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(self.path)
        return self.spark.read.parquet(self.path)

    def drop(self) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            fs.delete(hpath, True)


def write_chunk_table(chunks: DataFrame, path: str) -> str:
    """Create the six-column search table at a new ``path``; fails on a NULL chunk_id or doc_id."""
    missing = F.col("chunk_id").isNull() | F.col("doc_id").isNull()
    guard = F.coalesce(F.when(missing, F.raise_error(F.lit("chunk_id and doc_id are required"))), F.lit(True))
    return write_state(chunks.select(*CHUNK_TABLE_SCHEMA.fieldNames()).to(CHUNK_TABLE_SCHEMA).where(guard), path)
