import random

import numpy as np
import pytest
from pyspark.sql import types as T

from strata.llm import exact_search, ngram_join, vector_dedup
from strata.llm.components import connected_components
from strata.llm.runs import pairs_in_groups
from pyspark.sql import functions as F


def components_of(ids, links):
    best = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(best[a], best[b])
            if best[a] != low or best[b] != low:
                best[a] = best[b] = low
                changed = True
    return best


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(160, 159), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components_of(sorted({x for link in links[:-1] for x in link}), links[:-1])
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pairs_in_groups_gives_every_pair_once():
    got = [(int(a), int(b)) for x in pairs_in_groups(np.array([3, 1, 4]), limit=2) for a, b in zip(*x)]
    want = [(a, b) for s, e in ((0, 3), (3, 4), (4, 8)) for a in range(s, e) for b in range(a + 1, e)]
    assert sorted(got) == want


def made_documents():
    """Made-up texts: groups of edited copies, texts below the threshold, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(80)]
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(80)] = word()
            texts.append(" ".join(copy))
    texts += ["One two, three", "one TWO three!", None, "", "...", "é" * 3000, " ".join(word() for _ in range(9000))]
    return list(enumerate(texts))


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return tuple(words), {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("block", [512, 4])
def test_ngram_join_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block)
    docs = made_documents()
    sets = {i: shingles(t) for i, t in docs if t and shingles(t)[0]}
    links = []
    for a in sets:
        for b in sets:
            (wa, sa), (wb, sb) = sets[a], sets[b]
            if a < b and (wa == wb or (sa and len(sa & sb) >= 0.8 * len(sa | sb))):
                links.append((a, b))
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n_links int, node string")
    got = {r.doc_id: (r.n_links, r.component_id, r.kept) for r in ngram_join.ngram_jaccard_join(frame).collect()}
    best = components_of([i for i, _ in docs], links)
    assert got == {i: (sum(i in link for link in links), best[i], best[i] == i) for i, _ in docs}


def test_ngram_join_of_repeated_null_and_no_rows(spark):
    text = "a sentence of more than five words in all"
    frame = spark.createDataFrame([(7, text), (7, text), (None, text), (9, text + "!")], "doc_id long, text string")
    got = sorted(ngram_join.ngram_jaccard_join(frame).collect(), key=str)
    assert sum(r.kept for r in got) == 1 and len(got) == 4
    assert {r.doc_id: r.component_id for r in got} == {7: 7, 9: 7, None: None}
    assert sorted(str(r.doc_id) for r in ngram_join.keep_one_per_group(frame).collect()) == ["7", "None"]
    assert ngram_join.ngram_jaccard_join(frame.limit(0)).count() == 0


def test_one_of_each_group_stays_and_unlike_texts_under_one_id_all_do(spark):
    near = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "one text of its own"), (1, "quite another text here"), (4, near), (3, near + " end"), (5, near), (3, near + " end"), (6, None), (None, near)]
    got = ngram_join.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[1], rows[3], rows[6], rows[7]], key=str)


def test_bayesian_pruning_keeps_pairs_at_the_threshold():
    needed = ngram_join.least_matches(0.8)
    rng = np.random.default_rng(0)
    matches = np.cumsum(rng.random((200_000, ngram_join.BANDS * ngram_join.ROWS)) < 0.8, axis=1)[:, ngram_join.STEP - 1 :: ngram_join.STEP]
    assert (matches < needed).any(axis=1).mean() < 1e-4
    assert needed[-1] > 30


def made_vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    near = base[:20] + rng.normal(size=(20, 16)) * np.linspace(0.05, 0.5, 20)[:, None]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate([*base, *near, base[0], base[1] * 3])]
    return rows + [(90, None), (91, []), (92, [0.0] * 16), (93, [float("nan")] * 16), (94, [1.0, None] * 8), (95, [1.0, 2.0]), (96, [float("inf")] * 16)]


VECTOR = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.DoubleType()))])


@pytest.mark.parametrize("block", [8192, 9])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    rows = made_vectors()
    good = {i: np.array(v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = [
        (a, b) for a in good for b in good
        if a < b and len(good[a]) == len(good[b]) and good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= 0.95
    ]
    best = components_of([i for i, _ in rows], links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, VECTOR)).collect()}
    assert len(links) > 5
    assert got == {i: (sum(i in link for link in links), best[i], best[i] == i) for i, _ in rows}
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], VECTOR)).count() == 0


@pytest.mark.parametrize("shard,fan_in", [(16384, 32), (5, 2)])
def test_top_k_equals_brute_force_with_ties(spark, monkeypatch, shard, fan_in):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", shard)
    monkeypatch.setattr(exact_search, "FAN_IN", fan_in)
    rows = made_vectors() + [(100 + i, [0.5] * 16) for i in range(8)]
    good = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    want = {}
    for q in good:
        if q % 10 == 0:
            scores = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            want |= {(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(scores[:5])}
    found = exact_search.exact_top_k(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 10 == 0)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()} == want


def test_top_k_of_huge_components_is_exact(spark):
    rows = [(0, [1e12, 1.0]), (1, [1e12, 1.0]), (2, [1e12, 2.0]), (3, [1e300, 1.0])]
    found = exact_search.exact_top_k(spark.createDataFrame(rows, VECTOR), F.col("vec_id") == 0, k=2).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [1, 2] or found[0].score == 2**63 - 1
