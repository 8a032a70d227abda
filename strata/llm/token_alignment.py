"""Align the tokens of two tokenizers over the same texts and count which tokens stand for each other.

Both tokenizers cut the same bytes. Every token points to the token of the other tokenizer that it
overlaps and that reaches farthest right, or to itself where that one reaches no farther. Each step of
pointer jumping doubles the way, until every token points to the last token of its group: the shortest
stretch that both tokenizers end at the same byte. All texts of a slice are aligned at once.

A token and its partner end together, so one is a suffix of the other, byte for byte. The vocabularies alone
therefore fix which pairs can occur: at most one for each byte of their tokens and id that shares its bytes. That
bounds the table of counts, some half a million numbers, which goes to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import slices
from strata.session import new_output_dir, ship_library
from strata.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class TokenPair:
    """Two tokenizers, the bytes of their tokens, and every pair of ids that can end at one byte."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    pairs: np.ndarray  # sorted id of A * 2**32 + id of B
    shown: list[str]  # each id with the sign after it: A inside and at the end of a group, then B

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of a space and ``text``; none if a tokenizer does not keep its bytes."""
        if not text:
            return [], []
        spaced = " " + text
        a, b = self.a.encode_ordinary(spaced), self.b.encode(text)
        whole = spaced.encode()
        kept = all(b"".join(map(named.__getitem__, ids)) == whole for named, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if kept else ([], [])


@lru_cache(maxsize=1)
def load_tokenizers(folder: str | None = None) -> TokenPair:
    """The byte-level BPE and the sentence-piece BPE in ``folder`` (default: where TOKENIZER_DIR points)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = _byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [model["vocab"][token] for token in merged] != list(range(256, 256 + len(merged))):
        raise ValueError(f"the ids of {BYTE_BPE} do not follow its merges")
    ranks = {token: i for token, i in ranks.items() if i < 256 + len(merged)}
    bytes_a = sorted(ranks, key=ranks.get)
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_BPE))
    bytes_b = [
        bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())
    ]
    ids_b = defaultdict(list)
    for i, token in enumerate(bytes_b):
        ids_b[token].append(i)
    suffixes = lambda token: (token[k:] for k in range(len(token)))
    pairs = {i << 32 | j for i, token in enumerate(bytes_a) for end in suffixes(token) for j in ids_b.get(end, ())}
    pairs |= {ranks[end] << 32 | j for j, token in enumerate(bytes_b) for end in suffixes(token) if end in ranks}
    shown = [f"{i}{sign}" for signs, size in ((",|", len(bytes_a)), (",;", len(bytes_b))) for sign in signs for i in range(size)]
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return TokenPair(encoding, b, bytes_a, bytes_b, np.array(sorted(pairs), np.int64), shown)


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B, the number of the token of B that ends its group.

    ``ends`` are the rising byte offsets at which tokens end; both lists end at the same offset.
    """
    starts = lambda ends: np.concatenate([[0], ends[:-1]])
    n = len(ends_a)
    over_b = np.searchsorted(starts(ends_b), ends_a) - 1
    over_a = np.searchsorted(starts(ends_a), ends_b) - 1
    own = np.arange(n, n + len(ends_b))
    follow = np.concatenate([n + over_b, np.where(ends_a[over_a] > ends_b, over_a, own)])
    while True:
        farther = follow[follow]
        if np.array_equal(farther, follow):
            return follow[:n] - n, follow[n:] - n
        follow = farther


@dataclass(frozen=True)
class Alignment:
    """Tokens of a slice of texts one after another: ids, the group of each, and where each text starts."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    starts_a: np.ndarray
    starts_b: np.ndarray


def align(texts: list[str], pair: TokenPair) -> Alignment:
    encoded = [pair.encode(text) for text in texts]
    joined = [np.fromiter((i for both in encoded for i in both[side]), np.int64) for side in (0, 1)]
    sizes = [np.array([len(t) for t in named]) for named in (pair.bytes_a, pair.bytes_b)]
    ends = [np.cumsum(size[ids]) for size, ids in zip(sizes, joined)]
    last = last_tokens(*ends) if len(joined[0]) else (joined[0], joined[1])
    ordinal = np.cumsum(last[1] == np.arange(len(last[1]))) - 1  # groups in order, by their last token
    starts = [np.concatenate([[0], np.cumsum([len(both[side]) for both in encoded])]).astype(np.int64) for side in (0, 1)]
    return Alignment(*joined, *(ordinal[x] for x in last), *starts)


def _written(x: Alignment, pair: TokenPair) -> tuple[list[str], np.ndarray]:
    """Ids and signs in the order of ``a1,a2|b1;a3|b2,b3``, and where each text starts among them."""
    ends = lambda group: np.diff(group, append=-1) != 0
    size_a, size_b = len(pair.bytes_a), len(pair.bytes_b)
    n_a, n_b = np.bincount(x.group_a), np.bincount(x.group_b)
    out = np.empty(len(x.ids_a) + len(x.ids_b), np.int64)
    out[np.arange(len(x.ids_a)) + (np.cumsum(n_b) - n_b)[x.group_a]] = x.ids_a + size_a * ends(x.group_a)
    out[np.arange(len(x.ids_b)) + np.cumsum(n_a)[x.group_b]] = x.ids_b + 2 * size_a + size_b * ends(x.group_b)
    return [pair.shown[i] for i in out.tolist()], x.starts_a + x.starts_b


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizers: str | None = None) -> DataFrame:
    """``id, n_a, n_b, groups, links`` for every document.

    ``groups`` writes the token ids group by group, as in ``a1,a2|b1;a3|b2,b3``. ``links`` has one number for every
    group: the place of its last pair of ids in ``TokenPair.pairs``. NULL and empty texts, and those whose bytes a
    tokenizer does not keep, have no tokens. Rows that repeat an id are texts of their own; other columns are left
    out. ``tokenizers`` is a folder that executors see. Texts are aligned whole, some 1 MB of them at a time or one
    longer text.
    """
    return _aligned(docs, id_col, text_col, tokenizers, False)


def _aligned(docs: DataFrame, id_col: str, text_col: str, tokenizers: str | None, hashed: bool) -> DataFrame:
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_tokenizers(tokenizers)
        for batch in batches:
            for first, texts in slices(batch.column("_text")):
                x = align(texts.to_pylist(), pair)
                shown, starts = _written(x, pair)
                groups = ["".join(shown[s:e])[:-1] for s, e in zip(starts, starts[1:])]
                if hashed:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                last_a, last_b = (np.flatnonzero(np.diff(g, append=-1)) for g in (x.group_a, x.group_b))
                links = np.searchsorted(pair.pairs, x.ids_a[last_a] << 32 | x.ids_b[last_b]).astype(np.int32)
                cuts = pa.array(np.searchsorted(last_a, x.starts_a), pa.int32())
                yield pa.record_batch(
                    [batch.column("_id").slice(first, len(texts)), np.diff(x.starts_a), np.diff(x.starts_b), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(cuts, pa.array(links))],
                    names=["_id", "n_a", "n_b", "groups", "links"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    told = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(run, f"_id {kind}, n_a long, n_b long, groups string, links array<int>")
    return told.withColumnRenamed("_id", id_col)


def pair_counts(aligned: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``link, times``: how many groups of all documents end in each pair of ids."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(load_tokenizers(tokenizers).pairs), np.int64)
        for batch in batches:
            times += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(times))
        seen = np.flatnonzero(times)
        yield pa.record_batch([seen, times[seen]], names=["link", "times"])

    return aligned.select("links").mapInArrow(tally, "link long, times long").groupBy("link").agg(F.sum("times").alias("times"))


def score_links(aligned: DataFrame, counts: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` for ``links``: how well its pairs agree with those of all documents.

    ``count_sum`` adds up the counts of a document's pairs; ``n_best`` counts those that no other pair with the same
    id of B exceeds. ``counts`` has at most as many rows as ``TokenPair.pairs``, so every task gets them.
    """
    table = counts.toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast((table["link"].to_numpy(), table["times"].to_numpy()))
    kept = [c for c in aligned.columns if c != "links"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_tokenizers(tokenizers).pairs
        times = np.zeros(len(pairs), np.int64)
        times[shared.value[0]] = shared.value[1]
        ids_b = pairs & 0xFFFFFFFF
        most = np.zeros(int(ids_b.max()) + 1, np.int64)
        np.maximum.at(most, ids_b, times)
        best = times == most[ids_b]
        for batch in batches:
            links = batch.column("links")
            flat, ends = links.flatten().to_numpy(), np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[flat], dtype=np.int64)])[ends])
            yield pa.record_batch([batch.column(c) for c in kept] + [np.diff(ends), total(best), total(times)], names=[*kept, "n_links", "n_best", "count_sum"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(score, f"{kinds}, n_links long, n_best long, count_sum long")


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in all documents."""
    path = new_output_dir(spark, "token_alignment")
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    _aligned(docs, "doc_id", "text", tokenizers, True).write.parquet(path)
    aligned = spark.read.parquet(path)
    scored = score_links(aligned, pair_counts(aligned, tokenizers), tokenizers)
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
