"""Exact top-k search by integer inner product, in tiles of queries and candidate shards.

Components become whole numbers, ``floor(scale * x)``. One task multiplies a block of queries with
a shard of candidates and keeps each query's best ``k`` by partial selection; the lists of the
shards are then merged level by level, so no step ever holds all candidates of a query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.vector_tiles import finite, matrix
from strata.session import ship_library
from strata.sources.tables import read_table

SCALE = 256
SHARD_ROWS = 16384
QUERY_ROWS = 2048
TILE_ROWS = 128
FAN_IN = 32
_LONG = np.iinfo(np.int64)


def _products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers: doubles while exact, else Python integers held to 64 bits."""
    if np.abs(queries).max() * np.abs(shard).max() * shard.shape[1] < 2.0**53:
        return queries @ shard.T
    exact = np.array([[int(x) for x in v] for v in queries], object) @ np.array([[int(x) for x in v] for v in shard], object).T
    return np.clip(exact, _LONG.min, _LONG.max)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest of each row, equal scores by lower position."""
    width = scores.shape[1]
    if scores.dtype == object or np.abs(scores).max() * width >= 2.0**52:
        return np.stack([sorted(range(width), key=lambda i: (-row[i], i))[:k] for row in scores])
    keyed = np.arange(width) - scores * width  # one whole number orders by score, then position
    if k >= width:
        return np.argsort(keyed, axis=1)
    return np.argpartition(keyed, k - 1, axis=1)[:, :k]


def _top_lists(k: int, scale: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        values = np.floor(matrix(table["vector"], len(ids)) * scale)
        queries, shard, query_ids, shard_ids = values[asks], values[~asks], ids[asks], ids[~asks]
        found = []
        for top in range(0, len(queries) if len(shard) else 0, TILE_ROWS):
            own = query_ids[top : top + TILE_ROWS]
            scores = _products(queries[top : top + TILE_ROWS], shard)
            first, last = np.searchsorted(shard_ids, own), np.searchsorted(shard_ids, own, side="right")
            spare = int((last - first).max())  # rows under the query's own id, left out below
            best = _best(scores, min(k + spare, len(shard_ids)))
            row = np.repeat(np.arange(len(own)), best.shape[1])
            best = best.ravel()
            other = shard_ids[best] != own[row]
            row, best = row[other], best[other]
            found.append((own[row], shard_ids[best], scores[row, best].astype(np.int64)))
        a, b, s = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
        return pa.table({"query_id": a, "id": b, "score": s, "shard": np.full(len(a), table["shard"][0].as_py() if len(a) else 0, np.int64)})

    return search


def exact_top_k(
    vectors: DataFrame, asks: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best other rows for each row where ``asks`` holds.

    The score is the inner product of ``floor(scale * x)`` components, as a long (held to 64 bits);
    equal scores rank by smaller id, and a query with fewer than ``k`` candidates gets them all.
    Vectors that are NULL, empty or hold NULL or non-finite components and rows without an id take
    no part; vectors only meet those of their length. Of rows that repeat an id, the smallest vector
    is the query, each is a candidate for others, and none is one for its own id.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & finite("vector")).withColumn("length", F.size("vector"))
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    shards, blocks = max(1, -(-size.n // SHARD_ROWS)), max(1, -(-size.q // QUERY_ROWS))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    tiles = (
        queries.select("length", part(blocks).alias("block"), every(shards).alias("shard"), "id", F.lit(True).alias("asks"), "vector")
        .unionByName(rows.select("length", every(blocks).alias("block"), part(shards).alias("shard"), "id", F.lit(False).alias("asks"), "vector"))
    )
    lists = tiles.groupBy("length", "block", "shard").applyInArrow(
        _top_lists(k, scale), "query_id long, id long, score long, shard long"
    )
    order = [F.desc("score"), F.asc("id")]
    while shards > FAN_IN:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        best = F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*order))
        lists = lists.withColumn("rank", best).where(F.col("rank") <= k).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_top_k(spark, root: str) -> DataFrame:
    """The five best other embeddings for every fiftieth one."""
    return exact_top_k(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 50 == 0)
