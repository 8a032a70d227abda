"""Documents -> raw chunks -> overlapped chunks -> chunk records -> vector rows -> search table.

Chunking runs in a vectorised UDF (the greedy packing is sequential per document); everything
after it is built-in: the overlap is an array ``transform`` on each document's chunk list before
the explode, so it needs no window and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.chunker import raw_chunks_udf
from strata.functions.encoder import HashingEncoder, embed
from strata.operators.near_duplicates import near_matches
from strata.schemas import CHUNK_METADATA, CHUNK_TABLE_SCHEMA, VECTOR_LOAD_SCHEMA
from strata.session import cut_lineage, ship_library
from strata.sources.documents import basename

MAX_CHARS, OVERLAP = 800, 100


def chunk_lists(current: DataFrame, max_chars: int = MAX_CHARS, overlap: int = OVERLAP) -> DataFrame:
    """Per document: ``_raw`` and ``_final`` chunk arrays.

    Documents are spread by URI hash first, so long documents are not bunched in one task by the
    order of the input.
    """
    ship_library(current.sparkSession)
    spread = current.repartition("doc_uri")
    raw = spread.withColumn("_raw", raw_chunks_udf(max_chars)(F.col("body")))
    if overlap > 0:
        final = F.transform(
            "_raw",
            lambda c, i: F.when(i == 0, c).otherwise(F.concat(F.right(F.col("_raw")[i - 1], F.lit(overlap)), c)),
        )
    else:
        final = F.col("_raw")
    return raw.withColumn("_final", final)


def raw_chunk_rows(current: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """One row per raw chunk: ``doc_uri, chunk_index, raw_chunk``."""
    lists = chunk_lists(current, max_chars, 0)
    return lists.select("doc_uri", F.posexplode("_raw").alias("chunk_index", "raw_chunk"))


def overlap_rows(current: DataFrame, max_chars: int = MAX_CHARS, overlap: int = OVERLAP) -> DataFrame:
    """One row per final chunk: ``doc_uri, chunk_index, chunk``."""
    lists = chunk_lists(current, max_chars, overlap)
    return lists.select("doc_uri", F.posexplode("_final").alias("chunk_index", "chunk"))


def chunk_records(current: DataFrame, max_chars: int = MAX_CHARS, overlap: int = OVERLAP) -> DataFrame:
    """Chunk records: ``id = <basename>_chunk_<i>``, the text and its metadata struct."""
    rows = overlap_rows(current, max_chars, overlap)
    metadata = F.struct(
        F.col("doc_uri").alias("source_uri"),
        F.col("chunk_index").cast("long").alias("chunk_index"),
        F.length("chunk").cast("long").alias("character_count"),
    ).cast(CHUNK_METADATA)
    return rows.select(
        F.concat(basename(F.col("doc_uri")), F.lit("_chunk_"), F.col("chunk_index").cast("string")).alias("id"),
        F.col("chunk").alias("text"),
        metadata.alias("metadata"),
    )


def embed_records(records: DataFrame, encoder_factory=HashingEncoder, task_type: str | None = None) -> DataFrame:
    """Records with the encoder's vector for their text.

    Chunks are hash-spread by ``(source_uri, chunk_index)`` before the encoder runs, so the
    model calls of one long document are shared by many tasks.
    """
    spread = records.repartition(F.col("metadata.source_uri"), F.col("metadata.chunk_index"))
    return embed(spread, "text", encoder_factory, task_type=task_type)


def flat_records(embedded: DataFrame) -> DataFrame:
    """Records with metadata fields as columns (the export and indexing view)."""
    return embedded.select(
        "id", "text", "embedding",
        F.col("metadata.source_uri").alias("source_uri"),
        F.col("metadata.chunk_index").alias("chunk_index"),
        F.col("metadata.character_count").alias("character_count"),
    )


def export_file_name(source_uri: str | F.Column = "source_uri") -> F.Column:
    """Default export object per document: embeddings/<basename, dots as underscores>_embeddings.jsonl."""
    c = F.col(source_uri) if isinstance(source_uri, str) else source_uri
    return F.concat(F.lit("embeddings/"), F.replace(basename(c), F.lit("."), F.lit("_")), F.lit("_embeddings.jsonl"))


def vector_load_rows(embedded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: load-table rows with metadata as JSON text; rows missing id or text are rejected."""
    ok = F.col("id").isNotNull() & F.col("text").isNotNull()
    rows = embedded.where(ok).select(
        "id", "text", "embedding", F.to_json("metadata", {"ignoreNullFields": "false"}).alias("metadata")
    ).to(VECTOR_LOAD_SCHEMA)
    rejected = embedded.where(~ok)
    return rows, rejected


def vectors_to_chunks(rows: DataFrame) -> DataFrame:
    """Load-table rows mapped to the six search-table columns."""
    meta = F.from_json("metadata", CHUNK_METADATA)
    out = rows.withColumn("_m", meta).select(
        F.col("id").alias("chunk_id"),
        basename(F.col("_m.source_uri")).alias("doc_id"),
        F.col("_m.source_uri").alias("source_uri"),
        F.col("_m.chunk_index").alias("chunk_index"),
        F.col("text").alias("content"),
        "embedding",
    )
    missing = F.col("chunk_id").isNull() | F.col("doc_id").isNull()
    guard = F.coalesce(F.when(missing, F.raise_error(F.lit("chunk_id and doc_id are required"))), F.lit(True))
    return out.where(guard).to(CHUNK_TABLE_SCHEMA)


def refresh_chunk_table(table: DataFrame, new_chunks: DataFrame, reindexed: DataFrame) -> DataFrame:
    """The search table with every chunk of a reindexed ``source_uri`` replaced by its new chunks."""
    kept = table.join(reindexed.select(F.col("doc_uri").alias("source_uri")), "source_uri", "left_anti")
    return kept.select(*CHUNK_TABLE_SCHEMA.fieldNames()).unionByName(new_chunks.select(*CHUNK_TABLE_SCHEMA.fieldNames()))


def normal_text(body: str | F.Column = "body") -> F.Column:
    """CRLF as LF, then surrounding white space removed."""
    c = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(F.regexp_replace(c, "\r\n", "\n"), r"(?U)^\s+|\s+$", "")


def exact_duplicates(current: DataFrame) -> DataFrame:
    """Groups of two or more documents whose normal form is identical, keyed by a SHA-256 of it."""
    keyed = current.select("doc_uri", normal_text().alias("_n")).where(F.length("_n") > 0)
    return (
        keyed.groupBy(F.sha2("_n", 256).alias("_h"))
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("doc_uri")).alias("doc_uris"))
        .where(F.col("copies") > 1)
        .select("copies", "doc_uris")
    )


def import_matches(imports: DataFrame, own: DataFrame) -> DataFrame:
    """Imported documents with text, each with ``status`` (exact_copy, near_copy or new), ``match_uri`` and ``jaccard``.

    A copy has the normal form of an own document (the smallest such URI is the match); a near copy
    shares at least 0.8 of the 5-word windows of both. Imports are not compared with each other.
    """
    digest = F.sha2(normal_text(), 256)
    held = own.where(F.length(normal_text()) > 0).groupBy(digest.alias("_own")).agg(F.min("doc_uri").alias("_copy_of"))
    texts = imports.where(F.length(normal_text()) > 0)
    compared = texts.join(held, digest == F.col("_own"), "left").drop("_own").transform(cut_lineage)
    near = near_matches(compared.where("_copy_of IS NULL"), own)
    copied = F.col("_copy_of").isNotNull()
    return compared.join(near, "doc_uri", "left").select(
        *texts.columns,
        F.when(copied, "exact_copy").when(F.col("match_uri").isNotNull(), "near_copy").otherwise("new").alias("status"),
        F.coalesce("_copy_of", "match_uri").alias("match_uri"),
        "jaccard",
    )
