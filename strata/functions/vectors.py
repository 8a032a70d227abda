"""Vector expressions that stay inside the JVM (no Python round trip).

Embeddings are ``array<double>``. A vector is *searchable* when it is non-NULL, has no NULL
element and a norm that is a positive finite number (so none with NaN or infinite elements); cosine distance is ``1 - a.b / (|a| |b|)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product; NULL when the lengths differ (zip_with pads with NULL)."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: str | Column) -> Column:
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, v: acc + v * v))


def searchable(a: str | Column) -> Column:
    """True for a non-NULL vector whose norm is a positive finite number (NaN counts as above infinity)."""
    n = norm(a)
    return _col(a).isNotNull() & n.isNotNull() & (n > 0) & (n < float("inf"))


def cosine_distance(a: str | Column, b: str | Column) -> Column:
    return F.lit(1.0) - F.try_divide(dot(a, b), norm(a) * norm(b))


def unit(a: str | Column) -> Column:
    """The vector scaled to length one (NULL stays NULL)."""
    n = norm(a)
    return F.transform(_col(a), lambda v: v / n)
