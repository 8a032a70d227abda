"""Walk sorted Arrow batches by whole groups, many small groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that each hold complete groups of equal ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            done = pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
            if done.num_rows:
                yield done
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def group_lengths(keys: np.ndarray) -> np.ndarray:
    """Lengths of the runs of equal values in ``keys``."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return np.diff(starts, append=len(keys))


def pairs_in_groups(lengths: np.ndarray, limit: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All position pairs ``a < b`` inside each consecutive group, about ``limit`` pairs at a time."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    later = ends - np.arange(len(ends)) - 1
    piece = (np.cumsum(later) - later) // limit
    cuts = [*np.flatnonzero(np.diff(piece, prepend=-1)), len(later)]
    for start, end in zip(cuts, cuts[1:]):
        part = later[start:end]
        a = np.repeat(np.arange(start, end), part)
        if len(a):
            yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(part) - part, part)
