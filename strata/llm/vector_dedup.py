"""Near-duplicate vectors: int8 tile products with error bounds, exact only where it matters.

Equal vectors collapse into one row that counts as many. The rest are dealt into blocks, and one
task compares two blocks: it quantises each unit vector to int8, multiplies tiles of the int8
values (whole numbers, so a float32 product is exact up to 1,040 dimensions), and bounds the
cosine by the measured norms of the quantisation errors. Pairs surely below the threshold are
dropped, pairs surely above it accepted, and only those in between recomputed in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, join_labels
from strata.llm.vector_tiles import finite, matrix
from strata.session import cut_lineage, ship_library
from strata.sources.tables import read_table

THRESHOLD = 0.95
BLOCK_ROWS = 8192
TILE_ROWS = 512
CHUNK_PAIRS = 1 << 16
ROUNDING = 1e-6


def _quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values, their scale, the norm of what they stand for and the norm of the error."""
    scale = np.abs(unit).max(1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    stands_for = small * scale[:, None]
    return small, scale, np.linalg.norm(stands_for, axis=1), np.linalg.norm(unit - stands_for, axis=1)


def _links(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy().astype(np.float64)
        order = np.lexsort((node, table["side"].to_numpy()))
        node, copies, side = node[order], copies[order], table["side"].to_numpy()[order]
        vectors = matrix(table["vector"], len(node))[order]
        vectors /= np.abs(vectors).max(1, keepdims=True)  # keeps squares of extreme values finite
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        small, scale, norm, error = _quantise(unit)
        small = small.astype(np.float32 if small.shape[1] <= 1040 else np.float64)
        across = bool(table["across"][0].as_py())
        split = int(np.searchsorted(side, side[0], side="right")) if across else 0
        if across and split == len(node):
            return _found([], [], [])
        rank = np.argsort(np.argsort(node, kind="stable"), kind="stable")
        label, links = np.arange(len(node)), np.zeros(len(node))
        for top in range(0, split if across else len(node), TILE_ROWS):
            end = min(top + TILE_ROWS, split if across else len(node))
            left = split if across else top
            near = small[top:end] @ small[left:].T
            near *= scale[top:end, None].astype(near.dtype)
            slack = error[top:end].max() + norm[top:end].max() * error[left:].max() + ROUNDING
            a, b = np.nonzero(near >= ((threshold - slack) / scale[left:]).astype(near.dtype)[None, :])
            cosine = near[a, b] * scale[left + b]
            a, b = a + top, b + left
            slack = error[a] + norm[a] * error[b] + ROUNDING
            keep = (cosine + slack >= threshold) & (a < b)
            a, b, sure = a[keep], b[keep], (cosine - slack >= threshold)[keep]
            for i in range(0, len(a), CHUNK_PAIRS):
                part = slice(i, i + CHUNK_PAIRS)
                open_ = np.flatnonzero(~sure[part]) + i
                sure[open_] = np.einsum("ij,ij->i", unit[a[open_]], unit[b[open_]]) >= threshold
            a, b = a[sure], b[sure]
            links += np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            label = join_labels(label, rank[a], rank[b])
        by_rank = np.sort(node)
        some = links > 0
        return _found(node[some], by_rank[label[rank[some]]], links[some])

    def _found(a, b, n) -> pa.Table:
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n_links": pa.array(np.asarray(n, np.int64))})

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """``id, n_links, component_id, kept`` of every row: its links of cosine >= ``threshold``.

    ``component_id`` is the smallest id reachable by links, itself included, and ``kept`` marks the
    vector that carries it. Vectors that are NULL, empty, zero or hold NULL or non-finite
    components, and rows without an id, link with nothing; so do vectors of different lengths.
    Rows that repeat an id count as vectors of their own in its component. Ids are integers;
    other columns are not read.
    """
    ship_library(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = F.col("id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0)
    classes = cut_lineage(
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    blocks = max(1, -(-classes.count() // BLOCK_ROWS))
    tiles = (
        classes.withColumn("side", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select(
            F.size("vector").alias("length"), F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"),
            "node", "copies", "side", (F.col("side") != F.col("other")).alias("across"), "vector",
        )
    )
    found = cut_lineage(tiles.groupBy("length", "i", "j").applyInArrow(_links(threshold), "a long, b long, n_links long"))
    others = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    component = connected_components(found.select("a", "b"))
    resolved = (
        classes.join(others, "node", "left").join(component, "node", "left")
        .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return (
        rows.withColumn("vector", F.when(usable, F.col("vector")))
        .join(resolved, "vector", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
        )
    )


def embedding_links(spark, root: str) -> DataFrame:
    """Near-duplicate links and classes of all embeddings."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
