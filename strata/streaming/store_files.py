"""Load nightly store files as they land, each once, into typed lines and dead letters.

The file stream's checkpoint remembers which files were read, also across restarts. A micro-batch
writes its lines, dead letters and list of files under its id, so that one that runs again after a
failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.session import cut_lineage
from strata.sinks.tables import table_exists, write_batch
from strata.sources import file_drops as drops

LANDED_LINE = "file_path string, line_no bigint, line string, landed_at timestamp"
TYPED_LINE = (
    "file_path string, line_no bigint, transaction_id string, timestamp timestamp, customer_id string, segment string, "
    "country string, sku string, qty bigint, unit_price double, store string, landed_at timestamp"
)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV and JSON Lines files under ``folder`` as a stream of their physical lines.

    A file counts as landed when it was last changed. One task reads a whole file, as a store's file of
    one night is small.
    """
    files = spark.readStream.text(folder, wholetext=True, recursiveFileLookup=True)
    lines = F.posexplode(F.split("value", "\n")).alias("place", "line")
    numbered = files.select(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time").alias("landed_at"), lines)
    return numbered.select("file_path", (F.col("place") + 1).cast("bigint").alias("line_no"), "line", "landed_at")


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of landed lines (``file_path, line_no, line, landed_at``) as a stream of its files."""
    return spark.readStream.schema(LANDED_LINE).option("recursiveFileLookup", "true").parquet(path)


def load_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Parse the files of one micro-batch whose paths no earlier one has read."""
    spark = batch.sparkSession
    log = f"{out}/processed_files"
    if table_exists(spark, log):
        done = spark.read.parquet(log).where(F.col("batch_id") < batch_id).select("file_path")
        batch = batch.join(done, "file_path", "left_anti")
    parsed = cut_lineage(drops.parse_lines(batch))
    write_batch(drops.good_lines(parsed), f"{out}/lines", batch_id)
    write_batch(drops.rejected_lines(parsed), f"{out}/dead_letters", batch_id)
    write_batch(batch.groupBy("file_path").agg(F.min("landed_at").alias("landed_at")), log, batch_id)


def start_load(lines: DataFrame, out: str) -> StreamingQuery:
    """Load everything that has landed by now and stop; a later start goes on from there."""
    writer = lines.writeStream.option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
    return writer.foreachBatch(lambda batch, batch_id: load_batch(batch, batch_id, out)).start()


def read_lines(spark: SparkSession, out: str) -> DataFrame:
    """All typed lines loaded so far."""
    return spark.read.schema(TYPED_LINE).parquet(f"{out}/lines").drop("landed_at")
