"""Text encoders and batched embedding of a text column.

An encoder is any picklable callable ``(texts, task_type) -> list of vectors`` with a ``dim``
attribute; a hosted model client fits the same shape. ``embed`` builds the encoder once per task,
calls it on slices of at most ``batch_size`` texts and fails the job on a short reply or a vector
of the wrong length, so a misbehaving model never silently drops or misaligns rows.

The default, ``HashingEncoder``, is signed feature hashing of word tokens (Weinberger et al.,
2009): it measures shared words, not meaning, but is deterministic and needs no model.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import ship_library

TOKEN = regex.compile(r"[\p{L}\p{N}]+")
DEFAULT_BATCH = 250


class HashingEncoder:
    """Signed feature hashing of lower-cased letter/digit tokens into ``dim`` buckets (MD5)."""

    def __init__(self, dim: int = 64):
        self.dim = dim
        self._cache: dict[str, tuple[int, float]] = {}

    def _slot(self, token: str) -> tuple[int, float]:
        hit = self._cache.get(token)
        if hit is None:
            digest = hashlib.md5(token.encode("utf-8")).digest()
            bucket = int.from_bytes(digest[:4], "big") % self.dim
            sign = 1.0 if digest[4] & 1 == 0 else -1.0
            hit = self._cache[token] = (bucket, sign)
        return hit

    def __call__(self, texts: Sequence[str], task_type: str | None = None) -> list[list[float]]:
        out = []
        for text in texts:
            vec = np.zeros(self.dim)
            for token in TOKEN.findall(text.lower()):
                bucket, sign = self._slot(token)
                vec[bucket] += sign
            out.append(vec.tolist())
        return out


class EncoderReplyError(RuntimeError):
    """The encoder returned fewer vectors than texts, or a vector of the wrong length."""


def _encode_batches(enc, texts: list[str], task_type, batch_size: int) -> list[list[float]]:
    vectors: list[list[float]] = []
    for start in range(0, len(texts), batch_size):
        part = texts[start:start + batch_size]
        reply = list(enc(part, task_type))
        if len(reply) != len(part):
            raise EncoderReplyError(f"encoder returned {len(reply)} vectors for {len(part)} texts")
        for v in reply:
            if len(v) != enc.dim:
                raise EncoderReplyError(f"encoder returned a vector of length {len(v)}, expected {enc.dim}")
        vectors.extend([float(x) for x in v] for v in reply)
    return vectors


def embed(
    df: DataFrame,
    text_col: str,
    encoder_factory: Callable[[], object] = HashingEncoder,
    task_type: str | None = None,
    task_type_col: str | None = None,
    batch_size: int = DEFAULT_BATCH,
    out_col: str = "embedding",
) -> DataFrame:
    """Add ``out_col``: the encoder's vector for ``text_col`` (NULL text gets a NULL vector).

    ``task_type_col``, when given, names a per-row task type; otherwise ``task_type`` applies to
    all rows. Rows of one Arrow batch are grouped by task type, and each group is sent in slices
    of at most ``batch_size`` texts.
    """
    ship_library(df.sparkSession)
    schema = T.StructType([*df.schema.fields, T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches):
        enc = encoder_factory()
        for pdf in batches:
            result = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            has_text = pdf[text_col].notna()
            kinds = pdf[task_type_col] if task_type_col else pd.Series([task_type] * len(pdf), index=pdf.index)
            for kind in kinds[has_text].drop_duplicates().tolist():
                rows = has_text & ((kinds == kind) if kind is not None else kinds.isna())
                vecs = _encode_batches(enc, pdf.loc[rows, text_col].tolist(), kind, batch_size)
                result.loc[rows] = pd.Series(vecs, index=pdf.index[rows], dtype=object)
            pdf[out_col] = result
            yield pdf

    return df.mapInPandas(run, schema)


def embedding_dims(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Distinct vector lengths present (a one-row check that all vectors share one length)."""
    return df.where(F.col(col).isNotNull()).select(F.size(col).alias("dim")).distinct()
