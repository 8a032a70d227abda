"""Content-addressed web archive: every payload stored once, record headers kept apart.

``write_archive`` writes two Parquet tables. ``payloads`` holds the bytes of each distinct payload
under its SHA-256 digest; ``records`` holds the exact WARC header block of every capture with the
digest it refers to. ``read_archive`` joins them back into records, recomputes the digests of what it
read, and fails on a payload that no longer matches. All work is built-in expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_output_dir
from strata.sources.tables import read_table

CRLF = "\r\n"
LEAST_BYTES = 0
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers write it: 20 bits, five hex digits, make four characters."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record_id(page_id: Column) -> Column:
    """A UUID-shaped record id fixed by the page id."""
    h = F.md5(F.coalesce(page_id.cast("string"), F.lit("")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = LEAST_BYTES) -> None:
    """Archive ``pages(page_id, url, html)`` under the new folder ``path``.

    The payload is the html in UTF-8 (NULL: empty). Of pages with equal payloads of at least
    ``least_bytes`` bytes the smallest ``page_id`` becomes a response record and the others revisit
    records that refer to it; pages with smaller payloads are all responses. A page row that repeats
    another in ``page_id`` and payload gives a record of its own of the same kind. Line breaks in a
    url become %0D and %0A.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select(
        "page_id", F.sha2(payload, 256).alias("digest"), sha1_base32(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("bytes"),
        F.regexp_replace(F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    marked = digests.join(first, "digest").withColumn(
        "original", F.when((F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("first")), F.col("first"))
    )
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    revisit = F.col("original").isNotNull()
    kind = F.when(revisit, "revisit").otherwise("response")
    head = F.concat(
        F.lit("WARC/1.1" + CRLF),
        line("WARC-Type", kind),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", _record_id(F.col("original"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string"))),
        F.lit(CRLF),
    )
    marked.select("page_id", "digest", head.alias("head"), F.col("original").alias("original_page_id")).write.parquet(f"{path}/records")
    stored = first.select(F.col("first").alias("page_id"), "digest")
    same = pages.select("page_id", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256)).join(stored, ["page_id", "digest"])
    # Copies of one page row meet where the join has put them, so payloads move once.
    same.dropDuplicates(["page_id", "digest"]).select("digest", "payload").write.parquet(f"{path}/payloads")
    lost = stored.where("page_id IS NULL").select("digest")
    unnumbered = pages.where("page_id IS NULL").select(payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    unnumbered.join(lost, "digest", "left_semi").dropDuplicates(["digest"]).select("digest", "payload").write.mode("append").parquet(f"{path}/payloads")


def header(name: str, head: str = "head") -> Column:
    """The value of one header line of a record, or NULL."""
    found = F.regexp_extract(head, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, head, payload, original_page_id`` of every record, rebuilt by joining on the digest.

    ``payload`` is what the page held, also for revisit records. A payload that is missing or whose
    SHA-256 differs from its address fails the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(F.col("digest").alias("_d"), "payload")
    records = spark.read.parquet(f"{path}/records")
    good = F.coalesce(F.sha2("payload", 256) == F.col("digest"), F.lit(False))
    whole = F.when(good, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    return records.join(payloads, F.col("digest") == F.col("_d"), "left").select("page_id", "head", whole.alias("payload"), "original_page_id")


def warc_bytes(records: DataFrame) -> DataFrame:
    """``page_id, record``: the bytes of each record as a WARC file holds them."""
    body = F.when(header("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("page_id", F.concat(F.encode("head", "UTF-8"), body, F.lit((CRLF * 2).encode())).alias("record"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record from its own header and payload."""
    path = new_output_dir(spark, "web_archive")
    write_archive(read_table(spark, root, "pages", ["page_id", "url", "html"]), path)
    return read_archive(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace(header("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        F.col("original_page_id").alias("refers_to"),
    )
