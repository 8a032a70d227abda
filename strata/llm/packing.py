"""Best-fit packing of documents into bins of a fixed number of words, without conflicts.

A bin never holds two documents of one duplicate cluster, nor two of one source lane. A source has
as many lanes as its share of the documents would put into an average bin, so a dominant source
spreads evenly instead of leaving bins half empty. Longer documents are cut at the capacity first.

Pieces are dealt at random into groups of bounded size that are packed on their own. Within a group
the largest piece comes first; open bins are kept in order of the room they have left, each with a
bitmap of its sources and one of its clusters, and the search steps from the tightest bin that has
room to the next until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.ngram_join import ngram_jaccard_join
from strata.llm.spans import spaced_words, word_count
from strata.session import cut_lineage, ship_library
from strata.sources.tables import read_table

CAPACITY = 2048
GROUP_ROWS = 4096
BIN_BITS = 32


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """A bin number for every piece of one group; pieces without words get -1."""
    per_bin = capacity * np.count_nonzero(sizes) / max(int(sizes.sum()), 1)
    order = np.argsort(-sizes, kind="stable")
    share = np.bincount(sources) / len(sources)
    lanes = np.maximum(1, np.ceil(share * per_bin)).astype(int)
    lane_start = np.cumsum(lanes) - lanes
    turn = np.zeros(len(lanes), int)
    bins = np.full(len(sizes), -1, np.int64)
    room: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    for i in order:
        size, source = int(sizes[i]), sources[i]
        if not size:
            break
        lane = 1 << int(lane_start[source] + turn[source])
        turn[source] = (turn[source] + 1) % lanes[source]
        cluster = 1 << int(clusters[i])
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held_sources[room[at][1]] & lane or held_clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[chosen] |= lane
        held_clusters[chosen] |= cluster
        bins[i] = chosen
        if left > size:
            insort(room, (left - size, chosen))
    return bins


def _pack(capacity: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_order", "ascending"), ("_words", "ascending")])
        codes = [np.unique(table[c].to_numpy(), return_inverse=True)[1] for c in ("_source", "_cluster")]
        bins = best_fit(table["_words"].to_numpy(), *codes, capacity)
        numbers = pa.array((table["_group"].to_numpy() << BIN_BITS) + bins, mask=bins < 0)
        return table.drop_columns(["_group", "_order", "_source", "_cluster"]).append_column("_bin", numbers)

    return pack


def _grouped(pieces: DataFrame, source: Column, cluster: Column, capacity: int) -> DataFrame:
    groups = -(-pieces.count() // GROUP_ROWS) or 1
    order = F.xxhash64(cluster, source, "_piece", "_row")
    dealt = pieces.select(
        F.pmod(order, F.lit(groups)).alias("_group"), order.alias("_order"), F.xxhash64(source).alias("_source"), F.xxhash64(cluster).alias("_cluster"), "*"
    ).drop("_row")
    out = dealt.drop("_group", "_order", "_source", "_cluster").schema.add("_bin", "long")
    return dealt.groupBy("_group").applyInArrow(_pack(capacity), out)


def _cluster(cluster: Column | None, text: Column) -> Column:
    """A hash of the duplicate cluster; where none is given, that of the text."""
    return text if cluster is None else F.when(cluster.isNotNull(), F.xxhash64(cluster)).otherwise(text)


def pack_sizes(
    docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", clusters: DataFrame | None = None
) -> DataFrame:
    """``id, piece, start, n_words, bin`` for every document, or each piece of one beyond ``capacity`` words.

    ``clusters(id, cluster)`` names the duplicate cluster of each id; without it, or where it has none,
    texts that are equal form a cluster. Documents without words (or NULL) need no bin and
    have NULL for it. Rows that repeat an id are packed as documents of their own. Texts are only read
    to count and compare them.
    """
    ship_library(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias(id_col), F.col(source_col).alias("_s"), F.xxhash64(text_col).alias("_c"), word_count(text_col).alias("_n"), F.xxhash64(id_col).alias("_row")
    )
    if clusters is not None:
        named = clusters.toDF("_i", "_named").groupBy("_i").agg(F.min("_named").alias("_named"))
        sized = sized.join(named, F.col(id_col) == F.col("_i"), "left").withColumn("_c", _cluster(F.col("_named"), F.col("_c"))).drop("_i", "_named")
    pieces = cut_lineage(
        sized.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("_n") / capacity) - 1, F.lit(0)).cast("int"))))
        .withColumn("_start", F.col("_piece").cast("long") * capacity)
        .withColumn("_words", F.least(F.col("_n") - F.col("_start"), F.lit(capacity)))
    )
    packed = _grouped(pieces, F.col("_s"), F.col("_c"), capacity)
    return packed.select(id_col, *[F.col(f"_{c}").alias(c) for c in ("piece", "start")], F.col("_words").alias("n_words"), F.col("_bin").alias("bin"))


def pack_texts(
    docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", cluster_col: str | None = None
) -> DataFrame:
    """``docs`` cut to pieces of at most ``capacity`` words, with ``piece, n_words, bin`` added.

    Packs as ``pack_sizes`` does, with the duplicate clusters of ``cluster_col``, and carries each piece's
    own text; a text that fits stays as it is. A row may be a passage of a document: passages of one id are dealt out
    by their texts. Where ``docs`` has a column of one of these names, the new one is called ``packed_`` and the name.
    """
    ship_library(docs.sparkSession)
    count = F.col("_n")
    words = F.when(count > capacity, spaced_words(text_col))
    parts = F.transform(
        F.sequence(F.lit(0), F.ceil(count / capacity).cast("int") - 1),
        lambda i: F.array_join(F.slice(F.col("_w"), i * capacity + 1, capacity), ""),
    )
    pieces = (
        docs.withColumn("_n", word_count(text_col)).withColumn("_w", words).withColumn("_row", F.xxhash64(id_col, text_col))
        .withColumn("_c", _cluster(F.col(cluster_col) if cluster_col else None, F.xxhash64(text_col)))
        .select("*", F.posexplode(F.when(count > capacity, parts).otherwise(F.array(text_col))).alias("_piece", "_part"))
        .withColumn("_words", F.least(count - F.col("_piece") * capacity, F.lit(capacity)).cast("long"))
        .withColumn(text_col, F.col("_part")).drop("_n", "_w", "_part")
    )
    packed = _grouped(cut_lineage(pieces), F.col(source_col), F.col("_c"), capacity)
    added = {"piece": "_piece", "n_words": "_words", "bin": "_bin"}
    return packed.select(*docs.columns, *[F.col(c).alias(f"packed_{name}" if name in docs.columns else name) for name, c in added.items()])


def document_bins(spark, root: str) -> DataFrame:
    """Bins of 2,048 words for all documents, none with two near duplicates."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    return pack_sizes(docs, clusters=ngram_jaccard_join(docs).select("doc_id", "component_id"))
