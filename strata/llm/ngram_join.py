"""Self-join of documents on word 5-gram Jaccard similarity, with Bayesian candidate pruning.

1. Texts with the same words collapse into one class, which then counts as many documents.
2. Each class gets a MinHash signature. Classes that share a band of it meet in a bucket; there
   the MinHash values are compared a few at a time, and a pair is dropped as soon as the
   posterior probability (uniform prior) that its similarity reaches the threshold falls below
   ``TOLERANCE``.
3. The surviving pairs connect classes into small neighbourhoods, inside which the shingle sets
   of all pairs are compared exactly.

Buckets and neighbourhoods of any size are cut into blocks, and each task compares two blocks.
Tasks return counts and one connecting link per class, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, join_labels
from strata.llm.runs import group_lengths, pairs_in_groups, whole_groups
from strata.llm.words import mix, shingle_hashes, slices, word_hashes
from strata.session import cut_lineage, ship_library
from strata.sources.tables import read_table

THRESHOLD = 0.8
BANDS, ROWS = 20, 4
STEP = 16
TOLERANCE = 1e-6
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1 << 20
_HASHES = BANDS * ROWS
_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of MinHash values per text that has shingles."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(starts), _HASHES), np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(shingles * factor, starts) >> np.uint64(32)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            words, counts = word_hashes(texts)
            shingles, n_shingles = shingle_hashes(words, counts)
            some = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[some]
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(starts, counts[some]).astype(np.uint64)
            sums = [
                np.add.reduceat(mix(words ^ mix(place + np.uint64(seed))), starts) if len(some) else np.empty(0, np.uint64)
                for seed in (1, 1 << 40)
            ]
            minima = np.zeros((len(texts), _HASHES), np.uint32)
            if n_shingles.any():
                minima[n_shingles > 0] = signatures(shingles, n_shingles)
            rows = [m.tobytes() if n else None for m, n in zip(minima[some], n_shingles[some])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(first, len(texts)).take(pa.array(some)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.array(n_shingles[some]),
                    pa.array(rows, pa.binary()),
                ],
                ["id", "f1", "f2", "n_shingles", "signature"],
            )


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """For n = STEP, 2 STEP, ... compared values: the fewest matches that keep a pair.

    After m matches of n, similarity is Beta(m + 1, n - m + 1), and the probability that it
    reaches the threshold t equals that of at most m successes in n + 1 trials of chance t.
    """
    out = []
    for n in range(STEP, _HASHES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _likely_links(threshold: float):
    needed = least_matches(threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            table = table.combine_chunks()
            lengths = group_lengths(table["tile"].to_numpy())
            nodes, code = np.unique(table["node"].to_numpy(), return_inverse=True)
            side, across = table["side"].to_numpy(), table["across"].to_numpy()
            values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, _HASHES)
            label = np.arange(len(nodes))
            for a, b in pairs_in_groups(lengths):
                keep = (~across[a] | (side[a] != side[b])) & (label[code[a]] != label[code[b]])
                a, b = a[keep], b[keep]
                matches = np.zeros(len(a), np.int64)
                for n, least in enumerate(needed):
                    part = slice(n * STEP, (n + 1) * STEP)
                    matches += (values[a, part] == values[b, part]).sum(1)
                    keep = matches >= least
                    a, b, matches = a[keep], b[keep], matches[keep]
                label = join_labels(label, code[a], code[b])
            linked = np.flatnonzero(label != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], ["a", "b"])

    return compare


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.drop_columns(["text"])
        for first, texts in slices(batch.column("text")):
            shingles, counts = shingle_hashes(*word_hashes(texts))
            ends = np.cumsum(counts)
            sets = [np.unique(shingles[end - n : end]).tobytes() for end, n in zip(ends, counts)]
            part = rest.slice(first, len(texts))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sets, pa.binary())], [*rest.schema.names, "shingles"])


def _exact_links(threshold: float):
    def link(sets: list[np.ndarray]) -> np.ndarray:
        """Which pairs of sets reach the threshold, by products of their incidence matrix."""
        sizes = np.array([len(s) for s in sets], np.float64)
        owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
        _, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = held > 1
        column = np.cumsum(shared) - 1
        keep = shared[code]
        owner, code = owner[keep], column[code[keep]]
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], code[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for start in range(0, int(shared.sum()), width):
            lo, hi = np.searchsorted(code, [start, start + width])
            some = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
            some[owner[lo:hi], code[lo:hi] - start] = 1
            both += some @ some.T
        return both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-9

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            table = table.combine_chunks()
            node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
            side, across = table["side"].to_numpy(), table["across"].to_numpy()
            packed = table["shingles"]
            out = []
            start = 0
            for length in group_lengths(table["tile"].to_numpy()):
                rows = slice(start, start + length)
                start += length
                if length < 2:
                    continue
                linked = link([np.frombuffer(x.as_buffer(), np.uint64) for x in packed[rows.start : rows.stop]])
                np.fill_diagonal(linked, False)
                if across[rows][0]:
                    linked &= side[rows][:, None] != side[rows][None, :]
                a, b = np.nonzero(linked)
                order = np.argsort(node[rows], kind="stable")
                rank = np.empty(length, np.int64)
                rank[order] = np.arange(length)
                label = join_labels(np.arange(length), rank[a], rank[b])
                out.append((node[rows], node[rows][order[label[rank]]], linked @ copies[rows]))
            if out:
                a, b, n = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n.astype(np.int64))], ["a", "b", "n_links"])

    return compare


def _tiles(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal the members of each group into blocks, and repeat them for every two blocks that meet."""
    return (
        members.withColumn("_blocks", blocks.cast("int"))
        .withColumn("side", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("across", F.col("side") != F.col("_other"))
        .withColumn("tile", F.xxhash64(group, F.least("side", "_other"), F.greatest("side", "_other")))
        .drop("_blocks", "_other", group)
    )


def _by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition("tile").sortWithinPartitions("tile")


def ngram_jaccard_join(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """``id, n_links, component_id, kept`` of every row of ``docs``.

    ``n_links`` counts the other documents whose set of 5-word shingles has a Jaccard similarity
    of at least ``threshold`` with this one's; documents with the same words link at any length.
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the document that
    carries it. Texts that are NULL or have no words, and rows without an id, link with nothing.
    Rows that repeat an id count as documents of their own and join its component; only one of
    them is kept. Ids are integers; other columns of ``docs`` are not read.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id IS NOT NULL AND text IS NOT NULL")
    sketches = cut_lineage(
        known.mapInArrow(_sketch, "id long, f1 long, f2 long, n_shingles long, signature binary")
    )
    classes = cut_lineage(
        sketches.groupBy("f1", "f2").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"))
    )
    signed = (
        classes.where("n_shingles > 0")
        .join(sketches.select("f1", "f2", F.col("id").alias("node"), "signature"), ["f1", "f2", "node"])
        .dropDuplicates(["f1", "f2", "node"])
        .select("node", "signature")
    )
    bands = signed.select(
        "node",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("signature", i * (4 * ROWS) + 1, F.lit(4 * ROWS)))),
    ).select("node", F.xxhash64("pos", "col").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = bands.join(shared, "bucket").join(signed, "node")
    likely = _by_tile(_tiles(met, "bucket", F.ceil(F.col("n") / BLOCK_ROWS))).select("tile", "node", "side", "across", "signature")
    near = connected_components(likely.mapInArrow(_likely_links(threshold), "a long, b long"))

    sized = near.join(classes, "node").select("node", "component", "copies", "n_shingles")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n")
    )
    members = sized.join(blocks, "component").select("node", "component", "copies", "n")
    sets = (
        known.withColumnRenamed("id", "node").join(members, "node")
        .mapInArrow(_shingle_sets, "node long, component long, copies long, n long, shingles binary")
    )
    exact = _by_tile(_tiles(sets, "component", F.col("n"))).select("tile", "node", "copies", "side", "across", "shingles")
    found = cut_lineage(exact.mapInArrow(_exact_links(threshold), "a long, b long, n_links long"))
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    component = connected_components(found.select("a", "b"))

    resolved = (
        classes.join(linked, "node", "left").join(component, "node", "left")
        .select("f1", "f2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return _per_row(docs, sketches.select("id", "f1", "f2").join(resolved, ["f1", "f2"]), id_col)


def _per_row(docs: DataFrame, resolved: DataFrame, id_col: str) -> DataFrame:
    """Results for all rows of ``docs``, also those that took no part."""
    taken = resolved.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    ids = docs.select(F.col(id_col).cast("long").alias("id")).groupBy("id").agg(F.count("*").alias("rows"))
    return (
        ids.join(taken, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_copy"),
        )
        .withColumn("kept", F.coalesce((F.col(id_col) == F.col("component_id")) & (F.col("_copy") == 1), F.lit(False)))
        .drop("_copy")
    )


def document_links(spark, root: str) -> DataFrame:
    """Near-duplicate links and classes of all documents."""
    return ngram_jaccard_join(read_table(spark, root, "documents", ["doc_id", "text"]))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without all but the kept document of each near-duplicate group.

    Rows that repeat an id stay if their texts are no near duplicates. Rows without an id take no part
    and all stay.
    """
    key = F.xxhash64(id_col, text_col)
    known = docs.where(F.col(id_col).isNotNull()).withColumn("_key", key)
    groups = ngram_jaccard_join(known, "_key", text_col).select("_key", "component_id").distinct()
    kept = (
        groups.join(known.select("_key", F.col(id_col).alias("_id")).distinct(), "_key")
        .groupBy("component_id").agg(F.min(F.struct("_id", "_key")).alias("_first")).select("_first._key")
    )
    one = known.join(kept, "_key").dropDuplicates(["_key", id_col]).drop("_key")
    return one.unionByName(docs.where(F.col(id_col).isNull()))
