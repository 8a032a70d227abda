"""Cells of nearby unit vectors, and which pairs of cells can hold near neighbours.

A cell is the set of vectors nearest to one pivot, a vector of the table itself. With the greatest
distance of a member from its pivot, the triangle inequality bounds from below how near any two members
of two cells can be. Only figures per cell reach the driver, for at most ``MOST_CELLS`` cells of each vector length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_CELLS = 1024
# Distances are sums of rounded products; bounds are loosened by far more than such errors.
SLACK = 1e-9

Pivots = dict[int, np.ndarray]


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, vec: str, cells: int) -> Pivots:
    """About ``cells`` vectors drawn by their hash, by length; each length gets one at least."""
    lengths = [r[0] for r in vectors.select(F.size(vec)).distinct().collect()]
    drawn = vectors.select(vec).orderBy(F.xxhash64(vec), vec).limit(min(cells, MOST_CELLS)).toPandas()[vec]
    by_length = drawn.map(len)
    # Without a pivot of its length a cell has the origin, from which all unit vectors are equally far.
    return {n: np.unique(_unit_rows(drawn[by_length == n]), axis=0) if (by_length == n).any() else np.zeros((1, n)) for n in lengths}


def assign_cells(vectors: DataFrame, vec: str, pivots: Pivots) -> DataFrame:
    """``vectors`` with ``_cell``, the number of the nearest pivot of its length, and ``_off``, the distance from it.

    Vectors of a length without pivots are left out.
    """
    first = dict(zip(pivots, np.cumsum([0, *(len(p) for p in pivots.values())]).tolist()))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lengths = frame[vec].map(len)
            for n in set(lengths) & set(pivots):
                part = frame[lengths == n]
                near = _unit_rows(part[vec]) @ pivots[n].T
                squares = 1 + (pivots[n] ** 2).sum(axis=1) - 2 * near
                best = squares.argmin(axis=1)
                off = np.sqrt(np.maximum(squares[np.arange(len(part)), best], 0))
                yield part.assign(_cell=(first[n] + best).astype(np.int32), _off=off)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(assign, f"{schema}, _cell int, _off double")


def cell_pairs(pivots: Pivots, query_radius: dict[int, float], corpus_radius: dict[int, float], reach: dict[int, float]) -> list[tuple[int, int]]:
    """Pairs of a query cell and a corpus cell that may hold a cosine distance within the query cell's ``reach``."""
    pairs, first = [], 0
    for points in pivots.values():
        queries = [i for i in range(len(points)) if first + i in query_radius]
        cells = np.array([j for j in range(len(points)) if first + j in corpus_radius], np.int64)
        radius = np.array([corpus_radius[first + j] for j in cells])
        for i in queries if len(cells) else ():
            apart = np.linalg.norm(points[cells] - points[i], axis=1) - radius - query_radius[first + i]
            near = np.maximum(apart - SLACK, 0) ** 2 / 2 <= reach[first + i] + SLACK
            pairs += [(first + i, first + int(j)) for j in cells[near]]
        first += len(points)
    return pairs
