"""Words of whole texts as 64-bit hashes, computed for a batch of texts at a time in NumPy.

A word is a run of letters and digits in lower case (any character that is not white space, ASCII
punctuation, or a sign from the Latin-1 and general punctuation and symbol blocks). Work goes through slices of about
``SLICE_BYTES`` of text, so memory follows the slice (or one longer text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_VISIBLE = np.arange(256) > 32
_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, texts)`` runs of whole texts of about ``SLICE_BYTES`` each; NULL becomes empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    run = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    cuts = [*np.flatnonzero(np.diff(run, prepend=-1)), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield int(start), texts.slice(start, end - start)


def tokens(texts: pa.Array, letter: np.ndarray = _VISIBLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, where each token starts, and the tokens per text.

    ``letter`` says which of the 256 byte values belong to tokens.
    """
    n = len(texts)
    texts = pa.concat_arrays([texts])  # a slice becomes an array of its own, starting at offset 0
    _, offset_buffer, data_buffer = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, wide)[: n + 1].astype(np.int64) if n else np.zeros(1, np.int64)
    if not offsets[-1]:
        return np.empty(0, np.uint8), np.empty(0, np.int64), np.zeros(n, np.int64)
    data = np.frombuffer(data_buffer, np.uint8)[: offsets[-1]]
    inside = letter[data]
    for lead, rest in ((0xC2, 1), (0xE2, 2)) if letter is _WORD else ():  # Latin-1 signs, punctuation and symbols
        at = np.flatnonzero(data == lead)
        for i in range(rest + 1):
            inside[np.minimum(at + i, len(data) - 1)] = False
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    before = np.concatenate([[0], np.cumsum(first)])
    return data[inside], np.flatnonzero(first[inside]), np.diff(before[offsets])


def token_hashes(letters: np.ndarray, starts: np.ndarray, first: tuple[int | None, ...] = (None,)) -> list[np.ndarray]:
    """Hashes of each token's bytes, one array for each entry of ``first``: of all bytes, or of the first few."""
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in first]
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    values = (letters.astype(np.uint64) + np.uint64(1)) * powers[place]
    return [mix(np.add.reduceat(values if n is None else values * (place < n), starts)) for n in first]


def word_parts(texts: pa.Array, first: tuple[int | None, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words and of their first bytes, as ``token_hashes`` gives them, and the words per text."""
    letters, starts, counts = tokens(pc.utf8_lower(texts), _WORD)
    return token_hashes(letters, starts, first), counts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (lower-cased runs of letters and digits) of all texts, and the words in each."""
    (hashes,), counts = word_parts(texts, (None,))
    return hashes, counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside each text, and how many each text has (0 if shorter)."""
    per_text = np.maximum(counts - n + 1, 0)
    if not per_text.any():
        return np.empty(0, np.uint64), per_text
    size = len(words) - n + 1
    runs = np.zeros(size, np.uint64)
    for i in range(n):
        runs = runs * _STEP + words[i : i + size]
    starts = np.cumsum(counts) - counts
    keep = np.repeat(starts, per_text) + np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return mix(runs[keep]), per_text
