"""Vector-table jobs: health checks, related-chunk links, k-means topics and an IVF index.

k-means starts from Spark MLlib (k-means|| initialisation and Lloyd iterations) and is then
refined with Lloyd steps written as DataFrame expressions until no assignment changes, so the
result is a verified fixed point: every row sits with its nearest centroid, and every centroid is
the mean of its members. Only the centroids (k x dim numbers) ever reach the driver.

The IVF index assigns each vector to its nearest centroid; a query probes its ``nprobe`` nearest
centroids and is compared exactly with the members of those lists, block by block as in the exact search.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.vectors import searchable, unit
from strata.operators import vector_cells
from strata.operators.search import BLOCKS_READ, DEFAULT_BLOCK_BYTES, _compared, exact_topk, nearest, numbered, ranked
from strata.session import cut_lineage, ship_library

EXPECTED_DIM = 64
# Vectors that the centroids of a search index are fitted to at most.
FIT_ROWS = 50_000


def health_problems(chunks: DataFrame, dim: int = EXPECTED_DIM) -> DataFrame:
    """Rows that cannot be searched or that collide, with their problems in order."""
    dup_ids = chunks.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
        "chunk_id", F.lit(True).alias("_dup")
    )
    e = F.col("embedding")
    problems = F.array_compact(F.array(
        F.when(e.isNull(), F.lit("null_embedding")),
        F.when(e.isNotNull() & F.forall(e, lambda x: x == 0), F.lit("zero_vector")),
        F.when(e.isNotNull() & (F.size(e) != dim), F.lit("wrong_dimension")),
        F.when(F.col("_dup").isNotNull(), F.lit("duplicate_chunk_id")),
    ))
    return (
        chunks.join(dup_ids, "chunk_id", "left")
        .select("chunk_id", "source_uri", "chunk_index", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def neighbor_entries(chunks: DataFrame) -> DataFrame:
    """Each distinct (chunk_id, source_uri, content) once with the embedding of its lowest chunk_index."""
    return (
        chunks.where(searchable("embedding"))
        .groupBy("chunk_id", "source_uri", "content")
        .agg(F.min_by("embedding", F.col("chunk_index")).alias("embedding"))
        .withColumn("_key", F.xxhash64("chunk_id", "source_uri", "content"))
    )


def chunk_neighbors(chunks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other entries of every entry, ranked by (distance, chunk_id, source_uri)."""
    entries = neighbor_entries(chunks).transform(cut_lineage)
    corpus = entries.select(
        F.col("chunk_id").alias("neighbor_chunk_id"),
        F.col("source_uri").alias("neighbor_source_uri"),
        F.col("content").alias("neighbor_content"),
        "_key", "embedding",
    )
    hits = exact_topk(
        entries.select("_key", "embedding"),
        corpus,
        k,
        query_cols=["_key"],
        corpus_cols=["neighbor_chunk_id", "neighbor_source_uri", "neighbor_content"],
        tie_cols=["neighbor_chunk_id", "neighbor_source_uri", "neighbor_content"],
        self_key=("_key", "_key"),
    )
    return hits.join(entries.select("_key", "chunk_id", "source_uri"), "_key").select(
        "chunk_id", "source_uri", "rank", "neighbor_chunk_id", "neighbor_source_uri", "distance"
    )


def _nearest(vec: Column, centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid by Euclidean distance, the lowest index on ties."""
    cents = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centroids])
    d2 = F.transform(
        cents,
        lambda c: F.aggregate(F.zip_with(vec, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v),
    )
    return (F.array_position(d2, F.array_min(d2)) - 1).cast("int")


def _means(assigned: DataFrame, k: int, dim: int, previous: list[list[float]]) -> list[list[float]]:
    sums = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col("_u")[i]).alias(f"s{i}") for i in range(dim)],
    ).collect()
    cents = [list(c) for c in previous]
    for r in sums:
        cents[r["cluster"]] = [r[f"s{i}"] / r["n"] for i in range(dim)]
    return cents


def kmeans(vectors: DataFrame, k: int, vec_col: str = "_u", seed: int = 7, max_refine: int = 100, settle: bool = True):
    """``(assigned, centroids)``: rows of ``vectors`` with ``cluster``, at a Lloyd fixed point.

    Each refinement step is two aggregation passes over the (materialised) input and no join:
    the member means under the current centroids, then the number of rows whose nearest
    centroid would change. It stops when none would. If some still would after ``max_refine`` steps,
    that is an error, unless ``settle`` is false: an index does not need a fixed point.
    """
    base = cut_lineage(vectors.withColumnRenamed(vec_col, "_u") if vec_col != "_u" else vectors)
    dim = base.select(F.size("_u").alias("d")).first()["d"]
    n = base.count()
    k = max(1, min(k, n))
    feats = base.select(array_to_vector("_u").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0, initMode="k-means||").fit(feats)
    cents = [list(map(float, c)) for c in model.clusterCenters()]
    while len(cents) < k:
        cents.append(cents[0])
    for _ in range(max_refine):
        moved = _means(base.withColumn("cluster", _nearest(F.col("_u"), cents)), k, dim, cents)
        changed = base.where(_nearest(F.col("_u"), cents) != _nearest(F.col("_u"), moved)).count()
        cents = moved
        if changed == 0:
            break
    else:
        if settle:
            raise RuntimeError(f"k-means did not settle in {max_refine} steps; {changed} rows still move")
    return base.withColumn("cluster", _nearest(F.col("_u"), cents)), cents


def kmeans_clusters(chunks: DataFrame, k: int = 40, dim: int = EXPECTED_DIM) -> DataFrame:
    """Each valid ``dim``-value embedding row with its topic cluster (k-means on unit vectors)."""
    rows = chunks.where(searchable("embedding") & (F.size("embedding") == dim)).select(
        "chunk_id", "source_uri", "chunk_index", unit("embedding").alias("_u"),
    )
    assigned, _ = kmeans(rows, k)
    return assigned.select("chunk_id", "source_uri", "chunk_index", "cluster")


def _visits(centres: vector_cells.Pivots, probes: dict[int, int]):
    """Which lists each query of a block probes: those with the nearest centroids of its length."""
    first = dict(zip(centres, np.cumsum([0, *(len(c) for c in centres.values())]).tolist()))
    total = sum(len(c) for c in centres.values())

    def visits(asked: np.ndarray) -> np.ndarray:
        points, out = centres[asked.shape[1]], np.zeros((len(asked), total), bool)
        near = np.argsort((points**2).sum(axis=1) - 2 * asked @ points.T, axis=1, kind="stable")[:, : probes[asked.shape[1]]]
        np.put_along_axis(out, near + first[asked.shape[1]], True, axis=1)
        return out

    return visits


def ivf_search(questions: DataFrame, chunks: DataFrame, k: int = 10, nlist: int | None = None, nprobe: int | None = None) -> DataFrame:
    """Approximate top-``k`` chunks per question from an inverted-file index built on the chunks.

    One index per vector length: ``nlist`` k-means lists (default about sqrt(rows)), and each
    question probes its ``nprobe`` nearest lists (default an eighth of them, at least two, and at
    least enough lists for about ``4 k`` candidates), so on a large table a question is compared with about an
    eighth of the vectors. Centroids are fitted to at most ``FIT_ROWS`` vectors; every vector is in a list.
    Distances of the returned rows are exact.
    """
    ship_library(questions.sparkSession)
    none = F.lit(0).cast("long").alias("_own")
    cand = numbered(chunks.where(searchable("embedding")).select("chunk_id", "content", none, F.col("embedding").alias("_v")), ["chunk_id", "content"])
    centres, probes = {}, {}
    for dim, count in sorted(map(tuple, cand.groupBy(F.size("_v")).count().collect())):
        lists = nlist or max(1, int(round(math.sqrt(count))))
        # At least an eighth of the lists, and enough lists to hold about 4k candidates.
        probes[dim] = min(lists, nprobe or max(2, math.ceil(lists / 8), math.ceil(4 * k * lists / max(count, 1))))
        members = cand.where(F.size("_v") == dim)
        if count > FIT_ROWS:
            members = members.orderBy(F.xxhash64("chunk_id", "content"), "_id").limit(FIT_ROWS)
        centres[dim] = np.array(kmeans(members.select(unit("_v").alias("_u")), lists, max_refine=0, settle=False)[1])
    if not centres:
        return questions.sparkSession.createDataFrame([], "question_id bigint, rank int, chunk_id string, distance double")
    listed = cut_lineage(vector_cells.assign_cells(cand.select("_id", "_own", "_v"), "_v", centres))
    asked = questions.where(searchable("embedding") & F.size("embedding").isin(*centres)).select(
        F.col("question_id").cast("long").alias("_id"), none, F.col("embedding").alias("_v"), F.lit(0).alias("_cell")
    )
    size = F.sum(F.size("_v") * 8 + 256).alias("bytes")
    blocks = lambda held: max(1, math.ceil((held or 0) / DEFAULT_BLOCK_BYTES))
    n_asked, held = blocks(asked.agg(size).first().bytes), {r["_cell"]: r.bytes for r in listed.groupBy("_cell").agg(size).collect()}
    pairs = [(0, cell, n_asked, blocks(n)) for cell, n in held.items()]
    found = _compared(asked, listed, pairs, math.ceil(blocks(sum(held.values())) / BLOCKS_READ), nearest(k, visits=_visits(centres, probes)))
    return ranked(found, cand.select("_id", "chunk_id"), k).select(F.col("_q").alias("question_id"), "rank", "chunk_id", "distance")
