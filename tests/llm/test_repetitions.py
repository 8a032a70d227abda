import hashlib
import random

import numpy as np

from strata.llm.repetitions import collapse_runs, find_runs, repetition_digests


def runs_by_hand(x):
    """All runs by comparing every word with that one period before it, for every period."""
    found = {}
    for period in range(1, len(x) // 4 + 1):
        start = 0
        while start + period < len(x):
            end = start
            while end + period < len(x) and x[end] == x[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_those_found_by_hand():
    rng = random.Random(3)
    for _ in range(4000):
        letters, n = rng.choice([1, 2, 2, 3, 4]), rng.randrange(1, 120)
        x = [rng.randrange(letters) for _ in range(n)]
        for _ in range(rng.randrange(4)):
            passage = [rng.randrange(letters) for _ in range(rng.randrange(1, 14))]
            at = rng.randrange(n)
            x[at : at + 5 * len(passage)] = (passage * 9)[: rng.randrange(3 * len(passage), 9 * len(passage))]
        assert find_runs(np.array(x)) == runs_by_hand(x)


def test_long_runs_are_found_whole():
    for period in (1, 7, 50_000):
        assert find_runs(np.arange(200_003) % period) == [(0, 200_003, period)]


def test_texts_collapse_to_one_period(spark):
    texts = {
        1: "a b\tc a b c\na b c a b c end", 2: None, 3: "", 4: "no run here", 5: "x " * 6, 6: "x " * 5, 7: " \n ",
        8: "é é é é é é fin", 9: "w\xa0w " * 7, 10: "long " + "one two " * 60_000,
    }
    rows = [(i, t, "kept out", 0) for i, t in texts.items()] + [(5, texts[5], "kept out", 0), (None, "y " * 6, None, None)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, collapsed string, start int")).collect()
    assert len(got) == len(rows)
    said = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in got}
    assert said == {
        1: ([(0, 12, 3)], "a b c end"), 2: ([], ""), 3: ([], ""), 4: ([], "no run here"), 5: ([(0, 6, 1)], "x"), 6: ([], "x x x x x"), 7: ([], ""),
        8: ([(0, 6, 1)], "é fin"), 9: ([(0, 7, 1)], "w\xa0w"), 10: ([(1, 120_000, 2)], "long one two"), None: ([(0, 6, 1)], "y"),
    }


def test_digests_name_the_run_with_most_periods(spark):
    text = "a a a a a a . b b b b b b . c d c d c d c d c d c d c"  # 6, 6 and 6.5 periods
    docs = spark.createDataFrame([(1, text), (2, "none"), (3, "a a a a a a . b b b b b b")], "doc_id long, text string")
    got = {r.doc_id: r for r in repetition_digests(docs).collect()}
    hashed = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[1])[1:] == (3, 14, 13, 2, 6500, hashed("0,6,1\n7,6,1\n14,13,2\n"), hashed("a . b . c d"))
    assert tuple(got[2])[1:] == (0, None, None, None, None, hashed(""), hashed("none"))
    assert tuple(got[3])[1:6] == (2, 0, 6, 1, 6000)
    assert repetition_digests(docs.limit(0)).count() == 0
