"""Named jobs of the support-document indexing flow and document hygiene reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import instant
from strata.functions.encoder import HashingEncoder
from strata.operators import documents as docs
from strata.operators import near_duplicates, text_vectors
from strata.schemas import CHUNK_TABLE_SCHEMA, VECTOR_LOAD_SCHEMA
from strata.session import cut_lineage, new_output_dir
from strata.sinks import jsonl, tables
from strata.sources import documents as source
from strata.sources.tables import read_table

INDEX_CUT = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
_CHUNK_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHUNK_TABLE_SCHEMA)
REFRESH_SINCE = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _current(spark: SparkSession, root: str) -> DataFrame:
    current, _ = source.document_scan(read_table(spark, root, "support_docs"))
    return current


def document_scan(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each accepted document; rejected URIs are written with their reason."""
    current, rejected = source.document_scan(read_table(spark, root, "support_docs"))
    tables.write_state(rejected, new_output_dir(spark, "document_rejects"))
    return current


DOCUMENT_SCAN_SQL = """
SELECT doc_uri, regexp_extract(doc_uri, '[^/]*$') AS basename, lang, uploaded_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_uri ORDER BY uploaded_at DESC) AS rn
  FROM support_docs WHERE starts_with(doc_uri, 'gs://'))
WHERE rn = 1
"""


def recursive_chunking(spark: SparkSession, root: str) -> DataFrame:
    """Raw chunks of at most 800 characters per current document."""
    return docs.raw_chunk_rows(_current(spark, root), docs.MAX_CHARS)


def chunk_overlap_texts(spark: SparkSession, root: str) -> DataFrame:
    """Final chunk texts with a 100-character overlap from the previous raw chunk."""
    return docs.overlap_rows(_current(spark, root), docs.MAX_CHARS, docs.OVERLAP)


def chunk_record_build(spark: SparkSession, root: str) -> DataFrame:
    """Chunk records with ids and metadata."""
    return docs.chunk_records(_current(spark, root))


def _embedded(spark: SparkSession, root: str) -> DataFrame:
    return docs.embed_records(docs.chunk_records(_current(spark, root)), HashingEncoder)


def chunk_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Chunk texts embedded by the default encoder in batches of at most 250."""
    return _embedded(spark, root).select("id", "text", "embedding")


def chunk_jsonl_export(spark: SparkSession, root: str) -> DataFrame:
    """Export one JSON Lines object per document , then read all back."""
    out = new_output_dir(spark, "embeddings_export")
    jsonl.export_per_document(docs.flat_records(_embedded(spark, root)), out)
    return jsonl.read_export(spark, out)


def vector_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows for the vector load table; records without id or text are rejected."""
    rows, _ = docs.vector_load_rows(_embedded(spark, root))
    return rows


def vector_rows_to_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Vector load rows mapped to the search table's columns."""
    rows, _ = docs.vector_load_rows(_embedded(spark, root))
    return docs.vectors_to_chunks(rows)


def document_indexing(spark: SparkSession, root: str) -> DataFrame:
    """The whole indexing job: scan, chunk 800/100, embed, export JSONL per document, append to the load table."""
    out = new_output_dir(spark, "document_indexing")
    current, rejected = source.document_scan(read_table(spark, root, "support_docs"))
    tables.write_state(rejected, f"{out}/rejected_uris")
    embedded = docs.embed_records(docs.chunk_records(current), HashingEncoder).transform(cut_lineage)
    flat = docs.flat_records(embedded)
    jsonl.export_per_document(flat, f"{out}/export")
    rows, bad = docs.vector_load_rows(embedded)
    tables.ensure_table(spark, f"{out}/vector_load", VECTOR_LOAD_SCHEMA)
    tables.append(rows, f"{out}/vector_load")
    tables.write_state(bad, f"{out}/rejected_records")
    return flat


def chunk_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Reindex documents uploaded after 2025-06-01 and replace their chunks in the search table."""
    current = _current(spark, root)
    reindexed = current.where(F.col("uploaded_at") > instant(REFRESH_SINCE))
    embedded = docs.embed_records(docs.chunk_records(reindexed), HashingEncoder)
    rows, _ = docs.vector_load_rows(embedded)
    table = read_table(spark, root, "chunk_vectors").to(CHUNK_TABLE_SCHEMA)
    out = new_output_dir(spark, "chunk_vectors")
    tables.write_state(docs.refresh_chunk_table(table, docs.vectors_to_chunks(rows), reindexed), out)
    return spark.read.schema(CHUNK_TABLE_SCHEMA).parquet(out)


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of current documents with the same text up to line endings and outer white space."""
    return docs.exact_duplicates(_current(spark, root))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current documents whose word 5-gram sets have Jaccard similarity of at least 0.8."""
    return near_duplicates.near_duplicate_pairs(_current(spark, root))


def document_import_merge(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Take over another help centre's documents: index those that the support documents do not hold yet.

    Chunks of new documents are embedded and appended to the vector load table at ``location``, which
    keeps its rows.
    """
    location = location or new_output_dir(spark, "document_import")
    imports, rejected = source.document_scan(read_table(spark, root, "doc_imports"))
    tables.append(rejected, f"{location}/rejected_uris")
    matched = docs.import_matches(imports, _current(spark, root)).transform(cut_lineage)
    embedded = docs.embed_records(docs.chunk_records(matched.where("status = 'new'")), HashingEncoder).transform(cut_lineage)
    rows, _ = docs.vector_load_rows(embedded)
    tables.append(rows, f"{location}/vector_load")
    chunks = embedded.groupBy(F.col("metadata.source_uri").alias("doc_uri")).agg(F.count(F.lit(1)).alias("chunks"))
    return matched.join(chunks, "doc_uri", "left").select(
        "doc_uri", "status", "match_uri", "jaccard", F.coalesce("chunks", F.lit(0)).alias("chunks")
    )


def _last_load(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, int]:
    """The rows of the last complete load of a document index, and its number; none and -1 before the first."""
    if not tables.table_exists(spark, path):
        return spark.createDataFrame([], schema), -1
    table = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == last).drop("batch_id"), last


def update_index(landed: DataFrame, location: str, encoder_factory=HashingEncoder) -> DataFrame:
    """Bring the document index at ``location`` up to date with ``landed``; one row per current document.

    Only new and changed documents are chunked and exported, and only texts that no earlier load embedded go to
    the encoder; chunks of unchanged documents move on to the next search table as they are, and those of documents
    no longer there are left out. ``reused`` counts chunks whose vector was there before. The list of documents is
    written last and makes a load complete: one that stopped is made again.
    """
    spark = landed.sparkSession
    current, rejected = source.document_scan(landed)
    before, last = _last_load(spark, f"{location}/documents", "doc_uri string, body_sha256 string")
    load = last + 1
    tables.write_batch(rejected, f"{location}/rejected_uris", load)
    held = before.select(F.col("doc_uri").alias("_uri"), F.col("body_sha256").alias("_held"))
    same = F.col("_held").eqNullSafe(F.sha2("body", 256))
    status = F.when(F.col("_uri").isNull(), "new").when(same, "unchanged").otherwise("changed")
    documents = cut_lineage(current.join(held, F.col("doc_uri") == F.col("_uri"), "left").withColumn("status", status).drop("_uri", "_held"))

    vectors = f"{location}/text_vectors"
    known = cut_lineage(text_vectors.stored_vectors(spark, vectors).select("text_sha256", F.lit(True).alias("_known")))
    records = cut_lineage(docs.chunk_records(documents.where("status <> 'unchanged'")))
    embedded = cut_lineage(text_vectors.embed_once(records, vectors, encoder_factory=encoder_factory))
    jsonl.export_per_document(docs.flat_records(embedded), f"{location}/export")
    rows, _ = docs.vector_load_rows(embedded)
    table, _ = _last_load(spark, f"{location}/chunk_vectors", _CHUNK_COLUMNS)
    unchanged = documents.where("status = 'unchanged'").select(F.col("doc_uri").alias("source_uri"))
    kept = table.join(unchanged, "source_uri", "left_semi").select(*CHUNK_TABLE_SCHEMA.fieldNames())
    tables.write_batch(kept.unionByName(docs.vectors_to_chunks(rows)), f"{location}/chunk_vectors", load)

    counted = records.join(known, text_vectors.text_key("text") == F.col("text_sha256"), "left").select(F.col("metadata.source_uri").alias("doc_uri"), "_known")
    counted = counted.unionByName(kept.select(F.col("source_uri").alias("doc_uri"), F.lit(True).alias("_known")))
    chunks = counted.groupBy("doc_uri").agg(F.count(F.lit(1)).alias("chunks"), F.count("_known").alias("reused"))
    report = cut_lineage(documents.join(chunks, "doc_uri", "left").select(
        "doc_uri", "status", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("chunks", "reused")]
    ))
    tables.write_batch(documents.select("doc_uri", F.sha2("body", 256).alias("body_sha256")), f"{location}/documents", load)
    return report


def search_table(spark: SparkSession, location: str) -> DataFrame:
    """The search table of the document index at ``location``."""
    return _last_load(spark, f"{location}/chunk_vectors", _CHUNK_COLUMNS)[0]


def incremental_document_indexing(spark: SparkSession, root: str, location: str | None = None, cut=INDEX_CUT) -> DataFrame:
    """Index the documents uploaded before ``cut``, unless ``location`` has an index, then bring it up to date with all."""
    location = location or new_output_dir(spark, "document_index")
    landed = read_table(spark, root, "support_docs")
    if not tables.table_exists(spark, f"{location}/documents"):
        update_index(landed.where(F.col("uploaded_at") < instant(cut)), location)
    return update_index(landed, location)
