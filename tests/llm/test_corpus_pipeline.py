"""The stages on made-up documents, and what single stages promise for odd columns and long documents."""

import random
from collections import Counter, defaultdict

import corpus_pipeline
from pyspark.sql import functions as F

from strata.llm import packing, toxicity


def test_passages_of_a_long_document_leave_no_bins_half_empty(spark, monkeypatch):
    """One document of 430 passages among 3,000 short ones fills bins as well as 430 documents would."""
    monkeypatch.setattr(packing, "GROUP_ROWS", 430)
    rng = random.Random(3)
    rows = [(0, " ".join(f"p{i}_{k}" for k in range(rng.randrange(200, 500))), "a", 7.0, "mine") for i in range(430)]
    rows += [(1 + i, " ".join(f"d{i}_{k}" for k in range(rng.randrange(20, 250))), "bcde"[i % 4], 7.0, "mine") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double, bin string")

    def bins(docs):
        filled, held = Counter(), defaultdict(list)
        for r in packing.pack_texts(docs, capacity=1000, cluster_col="doc_id").collect():
            assert r.bin == "mine" and r.score == 7.0
            filled[r.packed_bin] += r.n_words
            held[r.packed_bin].append(r.doc_id)
        assert max(filled.values()) <= 1000 and sum(map(len, held.values())) == len(rows)
        assert all(len(set(ids)) == len(ids) for ids in held.values())
        return len(filled)

    assert bins(docs) <= 1.03 * bins(docs.withColumn("doc_id", F.xxhash64("text")))


def test_thresholds_follow_the_labels_of_a_language(spark):
    rows = [("en", s / 100, int(s >= 80)) for s in range(100)] * 10  # all errors vanish at 0.8
    rows += [("fr", 0.9, 0), ("fr", 0.95, 1)]  # two texts say little
    rows += [(None, s / 100, int(s >= 20)) for s in range(100)] * 10
    scored = spark.createDataFrame(rows, "lang string, score double, label int")
    got = {r.lang: r.threshold for r in toxicity.language_thresholds(scored, 0.5).collect()}
    assert got["en"] == 0.8 and got[None] == 0.2 and 0.5 <= got["fr"] <= 0.95


def test_thresholds_weigh_errors_as_the_table_has_them(spark):
    """Half of the sample is toxic but a hundredth of the table, so clean texts must not be taken for toxic."""
    rows = [("en", 0.6, 0)] * 30 + [("en", 0.6, 1)] * 60 + [("en", 0.9, 1)] * 40 + [("en", 0.1, 0)] * 70
    scored = spark.createDataFrame(rows, "lang string, score double, label int")
    at = lambda share: toxicity.language_thresholds(scored, share).first().threshold
    assert at(0.01) > 0.6 and at(0.5) <= 0.6


def test_pipeline_runs_from_documents_to_bins(spark, sf0001, tmp_path):
    docs = corpus_pipeline.read_table(spark, sf0001, "documents").withColumn("score", F.lit("kept")).withColumn("bin", F.lit(-1))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.read_table(spark, sf0001, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns == [*docs.columns, "piece", "n_words", "packed_bin"]
    rows = packed.collect()
    filled = Counter()
    for r in rows:
        filled[r.packed_bin] += r.n_words
    assert rows and max(filled.values()) <= packing.CAPACITY and {(r.score, r.bin) for r in rows} == {("kept", -1)}


def test_pipeline_of_no_documents_gives_none(spark, sf0001, tmp_path):
    for name in ("documents", "labels"):
        corpus_pipeline.read_table(spark, sf0001, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
