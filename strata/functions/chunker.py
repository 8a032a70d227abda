"""Chunks of one document as spans of its text (a per-row helper run inside a pandas UDF).

A chunk is always a slice of the original text that starts at the first non-empty piece not yet
used and runs to the furthest piece end within ``max_chars``. Pieces lie between paragraph breaks;
a piece that is longer than a chunk may be is cut on its own at line breaks, then at spaces, then
anywhere. Separators at a cut belong to no chunk. Lengths are in code points.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Where a text may be cut, from the best place to the worst; after these, anywhere.
BREAKS = tuple(map(re.compile, ("\n\n", "\n", " ")))


def _spans(text: str, start: int, end: int, max_chars: int, breaks: tuple[re.Pattern, ...] = BREAKS) -> Iterator[tuple[int, int]]:
    """Start and end of every chunk of ``text[start:end]``, in order."""
    if not breaks:
        yield from ((at, min(at + max_chars, end)) for at in range(start, end, max_chars))
        return
    found = [m.span() for m in breaks[0].finditer(text, start, end)]
    starts, ends = [start, *(after for _, after in found)], [*(before for before, _ in found), end]
    piece = 0
    while piece < len(starts):
        furthest = bisect_right(ends, starts[piece] + max_chars, lo=piece)
        if starts[piece] == ends[piece]:
            piece += 1
        elif furthest > piece:
            yield starts[piece], ends[furthest - 1]
            piece = furthest
        else:
            yield from _spans(text, starts[piece], ends[piece], max_chars, breaks[1:])
            piece += 1


def raw_chunks(text: str | None, max_chars: int = 800) -> list[str]:
    """The raw chunks of one text, in order."""
    if max_chars < 1:
        raise ValueError("max_chars must be at least 1")
    if not text:
        return []
    if len(text) <= max_chars:
        return [text]
    return [text[start:end] for start, end in _spans(text, 0, len(text), max_chars)]


def with_overlap(chunks: list[str], overlap: int) -> list[str]:
    """Each chunk after the first prefixed by the last ``overlap`` characters of the previous raw chunk."""
    if overlap <= 0:
        return list(chunks)
    return [c if i == 0 else chunks[i - 1][-overlap:] + c for i, c in enumerate(chunks)]


def raw_chunks_udf(max_chars: int = 800):
    """Vectorised UDF: text column -> ``array<string>`` of raw chunks."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def chunk(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: raw_chunks(None if pd.isna(t) else t, max_chars))

    return chunk
