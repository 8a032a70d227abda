"""Find words that repeat periodically in whole texts, and collapse each such run to its first period.

Squares (a passage followed at once by itself) are caught as an online reader would: for every power of
two, each completed block of that many words keeps a catcher. A word that is appended completes one
suffix of that length, which is compared with the one catcher that lies between one and two lengths
before it. Two suffixes in a row that match at one distance make a square of that period. Squares next
to each other merge into a run, whose ends are then found word by word. Every period lies between one
length and two, so each level of catchers has its own periods, and a text of n words takes
n log n comparisons, done for all words of a slice of texts at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix, slices
from strata.session import ship_library

LEAST_WORDS = 6
LEAST_PERIODS = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _reach(x: np.ndarray, early: int, late: int, step: int) -> int:
    """How many words from ``early`` and ``late`` on (backwards if ``step`` is -1) are equal in pairs."""
    most = min(early, late) + 1 if step < 0 else len(x) - late
    done, width = 0, 16
    while done < most:
        width = min(width, most - done)
        if step > 0:
            differ = x[early + done : early + done + width] != x[late + done : late + done + width]
        else:
            differ = (x[early - done - width + 1 : early - done + 1] != x[late - done - width + 1 : late - done + 1])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done, width = done + width, width * 4
    return done


def find_runs(x: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all maximal runs in the word numbers ``x``, by start, then period.

    A run is a stretch with smallest period q and at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` times q that
    no word next to it continues. None is looked for beyond ``longest`` words.
    """
    longest = len(x) if longest is None else longest
    found: dict[tuple[int, int], int] = {}
    periods = [0]
    owner = np.zeros(len(x), np.int32)
    suffix = mix(x.astype(np.uint64))
    size = 1
    while LEAST_PERIODS * size <= longest:
        catchers = np.repeat(suffix[::size], size)[: len(suffix) - size]
        caught = suffix[size:] == catchers  # by the start of the suffix, less size
        square = caught[:-size] & caught[size:]
        square[size:] &= ~caught[: len(square) - size]  # only the first of those that merge
        late = np.flatnonzero(square) + size
        early = (late // size - 1) * size
        known = owner[early]
        inside = (known > 0) & (known == owner[late + 2 * size - 1])
        inside[inside] = (late - early)[inside] % np.array(periods)[known[inside]] == 0
        for a, b in zip(early[~inside].tolist(), late[~inside].tolist()):
            period = b - a
            start = a - _reach(x, a - 1, b - 1, -1)
            end = b + _reach(x, a, b, 1)
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period) and (start, end) not in found:
                found[start, end] = period
                owner[start:end] = len(periods)
                periods.append(period)
        suffix = mix(suffix[:-size] * _ODD + suffix[size:])
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column("_text")):
            number: defaultdict[bytes, int] = defaultdict(count().__next__)
            split = [text.encode().split() for text in texts.to_pylist()]
            ends = np.cumsum([len(words) + 1 for words in split])
            x = np.empty(ends[-1], np.int64)
            for i, (words, end) in enumerate(zip(split, ends)):
                x[end - len(words) - 1 : end - 1] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                x[end - 1] = -1 - i  # a mark that equals no word and no other mark
            runs: list[list[dict]] = [[] for _ in split]
            keep: dict[int, np.ndarray] = {}
            for start, length, period in find_runs(x, max(map(len, split))):
                i = int(np.searchsorted(ends, start, "right"))
                at = start - int(ends[i]) + len(split[i]) + 1
                runs[i].append({"start": at, "length": length, "period": period})
                keep.setdefault(i, np.ones(len(split[i]), bool))[at + period : at + length] = False
            for i, kept in keep.items():
                split[i] = [split[i][k] for k in np.flatnonzero(kept)]
            yield pa.record_batch(
                [batch.column("_id").slice(first, len(texts)), pa.array(runs, pa.list_(RUN)), pa.array([b" ".join(words).decode() for words in split], pa.string())],
                names=["_id", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, runs(start, length, period), collapsed`` for every document.

    ``runs`` are all periodic runs of its words, by start, then period; words count from 0 and are runs of anything
    but ASCII white space. ``collapsed`` has the words that no run holds beyond its first period, with one space
    between them. NULL and empty texts have no runs and an empty ``collapsed``; rows that repeat an id
    are texts of their own; other columns are left out. Texts are read whole, some 1 MB of them at a time
    or one longer text.
    """
    ship_library(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        _collapse, f"_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return found.withColumnRenamed("_id", id_col)


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts. Without a run its four columns are NULL.
    """
    found = collapse_runs(docs)
    longer = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda b, r: F.when(longer(b, r), r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
