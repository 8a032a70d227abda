"""Near-duplicate documents by MinHash LSH over word 5-gram sets, verified exactly.

1. Words are maximal runs of letters or digits, lower-cased; a document's shingles are its
   distinct 5-word windows, each kept as a 64-bit hash.
2. Documents with identical shingle sets are collapsed to one representative, so a large group
   of copies costs one signature instead of one per copy.
3. A 100-value MinHash signature is cut into 20 bands of 5; representatives sharing any band
   value become candidates (an equi-join on ``(band, value)``). With Jaccard 0.8 a pair shares
   at least one band with probability ``1 - (1 - 0.8**5)**20 > 0.999``.
4. Candidates are verified with the exact Jaccard of their shingle sets, and groups are
   expanded back to document pairs (members of one group are identical, Jaccard 1).

All steps are built-in expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from strata.session import cut_lineage

WORD_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE = 5
BANDS, ROWS = 20, 5


def shingle_sets(current: DataFrame, text_col: str = "body") -> DataFrame:
    """``doc_uri, shingles``: distinct hashed 5-word windows (documents with fewer words have none)."""
    words = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(WORD_PATTERN), 0)
    with_words = current.select("doc_uri", words.alias("_w"))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_w") - SHINGLE),
        lambda i: F.xxhash64(F.concat_ws(" ", F.slice(F.col("_w"), i + 1, SHINGLE))),
    )
    return with_words.where(F.size("_w") >= SHINGLE).select(
        "doc_uri", F.array_sort(F.array_distinct(windows)).alias("shingles")
    )


def _signature(hashes: int) -> F.Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda h: F.array_min(F.transform(F.col("shingles"), lambda s: F.xxhash64(s, h))),
    )


def _band_values(groups: DataFrame) -> DataFrame:
    """``gid, band, value`` for each band of the signature of each distinct shingle set."""
    sig = groups.select("gid", _signature(BANDS * ROWS).alias("_sig"))
    return sig.select(
        "gid",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.slice(F.col("_sig"), b * ROWS + 1, ROWS)))
        ).alias("band", "value"),
    )


def _jaccard(a: str, b: str) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_matches(docs: DataFrame, own: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_uri, match_uri, jaccard``: the most similar document of ``own`` for each of ``docs`` that has one.

    Only similarities of at least ``threshold`` count; ties go to the smaller URI. Equal shingle sets
    count once on either side, and documents of one side are never compared with each other.
    """
    gid = F.xxhash64(F.col("shingles")).alias("gid")
    ours = shingle_sets(own).groupBy(gid, "shingles").agg(F.min("doc_uri").alias("match_uri")).transform(cut_lineage)
    members = shingle_sets(docs).select(gid, "*").transform(cut_lineage)
    theirs = members.groupBy("gid", "shingles").agg(F.count(F.lit(1)).alias("_copies"))
    a = _band_values(theirs).withColumnRenamed("gid", "ga")
    b = _band_values(ours).withColumnRenamed("gid", "gb")
    found = a.join(b, ["band", "value"]).select("ga", "gb").distinct()
    scored = (
        found.join(theirs.select(F.col("gid").alias("ga"), F.col("shingles").alias("sa")), "ga")
        .join(ours.select(F.col("gid").alias("gb"), F.col("shingles").alias("sb"), "match_uri"), "gb")
        .select("ga", "match_uri", _jaccard("sa", "sb").alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    # The smallest URI among the greatest similarities.
    best = scored.groupBy("ga").agg(F.min(F.struct((-F.col("jaccard")).alias("far"), "match_uri")).alias("_b"))
    return members.join(best, F.col("gid") == F.col("ga")).select(
        "doc_uri", F.col("_b.match_uri").alias("match_uri"), (-F.col("_b.far")).alias("jaccard")
    )


def near_duplicate_pairs(current: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Unordered document pairs (uri_a < uri_b) with shingle-set Jaccard of at least ``threshold``."""
    sets = shingle_sets(current)
    groups = sets.groupBy(F.xxhash64(F.col("shingles")).alias("gid"), "shingles").agg(
        F.collect_list("doc_uri").alias("uris")
    ).transform(cut_lineage)
    bands = _band_values(groups)
    a = bands.select(F.col("gid").alias("ga"), "band", "value")
    b = bands.select(F.col("gid").alias("gb"), "band", "value")
    candidates = a.join(b, ["band", "value"]).where(F.col("ga") < F.col("gb")).select("ga", "gb").distinct()
    sa = groups.select(F.col("gid").alias("ga"), F.col("shingles").alias("sa"), F.col("uris").alias("ua"))
    sb = groups.select(F.col("gid").alias("gb"), F.col("shingles").alias("sb"), F.col("uris").alias("ub"))
    scored = candidates.join(sa, "ga").join(sb, "gb").select(
        "ua", "ub",
        _jaccard("sa", "sb").alias("jaccard"),
    ).where(F.col("jaccard") >= threshold)
    across = scored.select(F.explode("ua").alias("x"), "ub", "jaccard").select("x", F.explode("ub").alias("y"), "jaccard")
    within = groups.where(F.size("uris") > 1).select(F.explode("uris").alias("x"), "uris").select(
        "x", F.explode("uris").alias("y"), F.lit(1.0).alias("jaccard")
    ).where(F.col("x") < F.col("y"))
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias("uri_a"), F.greatest("x", "y").alias("uri_b"), "jaccard"
    ).where(F.col("uri_a") != F.col("uri_b"))
