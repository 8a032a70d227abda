import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import factorisation, html_blocks, licenses, mixing, packing, toxicity, training, warc
from strata.llm.block_labeller import extract_main_text
from strata.llm.labelled import score_texts
from strata.llm.spans import word_count
from strata.llm.words import shingle_hashes, word_hashes
from strata.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, row long"


def made_documents(spark, n=300):
    """Made-up texts with a source of a third of all rows, a NULL source, and odd rows."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = int(rng.expovariate(1 / 120)) + 1
        text = " ".join("".join(rng.choice("abcdef") for _ in range(4)) + rng.choice(["", "", "\n"]) for _ in range(words))
        rows.append((i, text, "en", "big" if i % 3 == 0 else rng.choice(["b", "c", "é", None]), len(text), "x", 0))
    rows += [(n, None, None, "b", None, None, None), (n + 1, "", "en", "c", 0, "x", 0), (n + 2, "w " * 9000, "en", "c", 18000, "x", 0), rows[5], rows[5]]
    return spark.createDataFrame(rows, DOCS), rows


def shared_targets(sizes, weights=(3, 1, 2)):
    """Targets by repeated resharing, as one would do it by hand."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else left * weight[s] / total
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_reaches_its_targets_and_repeats_exactly(spark):
    docs, rows = made_documents(spark)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    want = shared_targets(sizes)
    placed, mix = mixing.mix_sources(docs)
    taken = {(r.id, str(r.row)): r.n for r in mix.groupBy("id", "row").agg(F.sum("n_words").alias("n")).collect()}
    source = {r[0]: r[3] for r in rows}
    by_source = Counter()
    table = placed.collect()
    assert len(table) == len(rows)
    for r in table:
        n = taken.get((r.id, str(r.row)), 0)
        assert n <= 2 * r.size
        assert r.target == pytest.approx(want[source[r.id]]) and r.source_size == sizes[source[r.id]]
        by_source[source[r.id]] += n
    for s, target in want.items():
        assert abs(by_source[s] - target) <= 0.02 * target + 3 * mixing.BLOCK_WORDS
    again = {(r.id, str(r.row)): r.n for r in mixing.mix_sources(docs.repartition(7))[1].groupBy("id", "row").agg(F.sum("n_words").alias("n")).collect()}
    assert again == taken
    texts = mixing.mixed_texts(docs)
    assert texts.columns == docs.columns
    assert texts.select(F.sum(word_count("text"))).first()[0] == sum(taken.values())
    assert mixing.mixed_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_slots", [mixing.SHARD_SLOTS, 50])
def test_small_sources_reach_their_targets(spark, monkeypatch, shard_slots):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", shard_slots)
    sizes = {"a": 20, "b": 130, "c": 20_000, "d": 20_000}
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    _, mix = mixing.mix_sources(docs)
    taken = {r.id: r.n for r in mix.groupBy("id").agg(F.sum("n_words").alias("n")).collect()}
    assert taken[0] == 40 and taken[1] == 260
    shards = [r["count"] for r in mix.select("shard", "place", "nth").distinct().groupBy("shard").count().collect()]
    assert max(shards) <= shard_slots and max(shards) - min(shards) <= 1


def test_shards_draw_their_sources_at_random(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 100)
    docs = spark.createDataFrame([(i, "w " * 1280, "ab"[i % 2]) for i in range(600)], "doc_id long, text string, source string")
    slots = mixing.mix_sources(docs)[1].select("shard", "place", "nth").distinct()
    counts = np.array([r.n for r in slots.groupBy("shard").agg(F.sum(F.expr("int(place = 0)")).alias("n")).collect()])
    total = slots.count()
    share = slots.where("place = 0").count() / total
    # The spread of draws of 100 slots, where a fixed deal would have none.
    assert len(counts) == -(-total // 100) and 0.6 < counts.var() / (100 * share * (1 - share)) < 1.5


def test_targets_of_many_sources(spark):
    sizes = spark.range(100_000).select(F.format_string("s%06d", "id").alias("source"), (F.pmod(F.xxhash64("id"), F.lit(1000)) + 1).alias("source_size"))
    got = {r.source: r for r in mixing.source_targets(sizes).collect()}
    want = shared_targets({r.source: r.source_size for r in sizes.collect()})
    assert len(got) == len(want) and all(got[s].target == pytest.approx(target) for s, target in want.items())
    assert [got[s].place for s in sorted(got)] == list(range(100_000))


def test_mixed_texts_are_unbroken_passages(spark):
    rows = [(i, " ".join(f"{i}_{n}" for n in range(1000)), "abc"[i % 3]) for i in range(30)]
    texts = [r.text.split() for r in mixing.mixed_texts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    assert any(len(words) < 1000 for words in texts)
    for words in texts:
        first = int(words[0].split("_")[1])
        assert [int(w.split("_")[1]) for w in words] == list(range(first, first + len(words)))


def test_permutation_holds_every_number_once(spark):
    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(n))


def test_packing_respects_capacity_and_conflicts(spark):
    docs, rows = made_documents(spark)
    got = packing.pack_sizes(docs, capacity=500).collect()
    text = {r[0]: r[1] for r in rows}
    assert sum(r.n_words for r in got) == sum(len((r[1] or "").split()) for r in rows)
    bins = defaultdict(list)
    for r in got:
        if r.n_words:
            bins[r.bin].append(r)
        else:
            assert r.bin is None
    for pieces in bins.values():
        assert sum(r.n_words for r in pieces) <= 500
        assert len({text[r.doc_id] for r in pieces}) == len(pieces)
    assert len(bins) <= 1.35 * sum(r.n_words for r in got) / 500
    whole = packing.pack_texts(docs, capacity=500)
    parts = defaultdict(list)
    for r in whole.where("doc_id <> 5").collect():
        parts[r.doc_id].append((r.piece, r.text))
    assert all("".join(t or "" for _, t in sorted(p, key=lambda x: x[0])) == (text[i] or "") for i, p in parts.items())
    assert packing.pack_sizes(docs.limit(0)).count() == 0


def test_packing_keeps_clusters_apart(spark, tmp_path):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i}"]), f"s{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert len({r.bin for r in packing.document_bins(spark, str(tmp_path)).collect()}) == 6
    twice = docs.withColumn("doc_id", F.col("doc_id") % 3)
    bins = packing.pack_texts(twice, cluster_col="doc_id").select("doc_id", "bin").collect()
    assert len(set(bins)) == len(bins) == 6


def test_bins_hold_no_more_of_a_source_than_its_lanes():
    rng = np.random.default_rng(1)
    sizes, sources = rng.integers(1, 200, 2000), np.minimum(rng.integers(0, 12, 2000), 8)
    bins = packing.best_fit(sizes, sources, np.arange(2000), 1000)
    lanes = np.ceil(np.bincount(sources) / 2000 * 1000 * 2000 / sizes.sum())
    for source, most in enumerate(lanes):
        assert np.bincount(bins[sources == source]).max() <= max(1, most)


def test_license_statements_are_found_anywhere(spark):
    filler = "plain words that say nothing of note "
    rows = [(i, filler * 3 + text + " " + filler * 40) for i, (_, text) in enumerate(licenses.TEMPLATES)]
    rows += [(50, filler * 50), (51, None), (52, ""), (53, "license"), (54, "RELEASED under\nthe MIT-license")]
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)} | {(54, "MIT")} <= got
    assert not {i for i, _ in got} & {50, 51, 52, 53}


def test_license_anchors_cover_a_fifth_of_every_template():
    for _, text in licenses.TEMPLATES:
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        runs = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
        assert sum(any(a in run for a in licenses.ANCHORS) for run in runs) > 0.2 * len(runs), text


NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Distributed under the 3-clause BSD license"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "Released under the terms of CC0 1.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License v3"),
    ("ISC", "This package is released under the ISC License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def test_license_usual_wordings(spark):
    more = [("All-rights-reserved", "Some words. All rights reserved."), ("MIT", "License: MIT"), (None, "She studied at MIT under a licensed teacher"), (None, "All rights are reserved for members")]
    rows = [(i, text) for i, (_, text) in enumerate([*NOTICES, *more])]
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate([*NOTICES, *more]) if name}


def test_license_notices_with_a_changed_word(spark):
    rows, want = [], set()
    for name, text in NOTICES:
        words = text.split()
        at = next(i for i in sorted(range(len(words)), key=lambda i: abs(i - len(words) // 2)) if words[i].islower())
        for new in (words[at : at + 1], ["changed"], [], [words[at], "added"]):
            want.add((len(rows), name))
            rows.append((len(rows), " ".join(["plain words before it.", *words[:at], *new, *words[at + 1 :], "\nPlain words after it."])))
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want, [(rows[i], name) for i, name in got ^ want]


def test_license_texts_with_changed_words_are_one_statement(spark):
    rows = []
    for i, (_, text) in enumerate(licenses.TEMPLATES):
        words = text.split()
        words[len(words) // 2] = words[len(words) // 3] = "changed"
        rows.append((i, "plain words " * 30 + " ".join(words)))
    got = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)]


def test_archive_round_trip(spark, tmp_path):
    long = "é" * 50_000
    rows = [(3, "http://x/a", "<p>a</p>"), (1, "http://x/b", "<p>a</p>"), (2, None, None), (4, "u\r\nX: y", ""), (5, "u", long), (6, "u", "\r\n\r\nb"), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "a"))
    records = warc.read_archive(spark, str(tmp_path / "a"))
    got = {r.page_id: r for r in records.collect()}
    assert {i: bytes(r.payload) for i, r in got.items()} == {i: (h or "").encode() for i, _, h in rows}
    assert {i: r.original_page_id for i, r in got.items()} == {1: None, 3: 1, 2: None, 4: 2, 5: None, 6: None, None: None}
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 5
    for r in warc.warc_bytes(records).collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        payload = bytes(got[r.page_id].payload)
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rest == (payload if fields["WARC-Type"] == "response" else b"") + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(rest) - 4


@pytest.mark.parametrize("body", ["<body><article><p>One two.</p></article>", "<p>One two.", "One two."])
def test_a_head_without_end_tag_hides_only_itself(body):
    page = "<html><head><meta charset=utf-8><title>T</title>\n<style>p {}</style><template><p>no</p></template>" + body
    assert [b.text for b in html_blocks.blocks(page)] == ["One two."]


def test_main_text_of_unlike_layouts(spark):
    page = (  # Made-up pages: one with semantic tags and broken markup, one with class names only.
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
        "<!-- x --><div class='ad'>Buy now</div><article><h1>Head &amp; tail</h1><p><b>One\n two.<br><p>Th<i>ree</i>&nbsp;four.</article><footer>&copy; me</footer>",
        '<body><div class="cookie">We use cookies to improve your experience</div><div class="content"><h1>The title of it</h1><p>A paragraph with quite a few '
        'words in it.</p><p>Another one that follows it.</p></div><div class="comments"><p>I do not agree at all</p></div></body>',
        None, "", "<", "<div>" * 3000,
    )
    frame = spark.createDataFrame([(i, "u", p) for i, p in enumerate(page)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert got[0] == "Head & tail\nOne two.\nThree four."
    assert got[1] == "The title of it\nA paragraph with quite a few words in it.\nAnother one that follows it."
    assert [got[i] for i in (2, 3, 5)] == ["", "", ""]


@pytest.mark.parametrize("job,label,least", [(factorisation.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.93)])
def test_classifiers_on_held_out_labels(spark, data_dir, job, label, least):
    root = os.path.join(data_dir, "sf0.1")
    scored = job(spark, root)
    known = scored.join(read_table(spark, root, "labels"), "doc_id").where("held_out").select("score", "predicted", label).toPandas()
    assert known.score.between(0, 1).all()
    assert (known.predicted == known[label]).mean() >= least


def test_scores_of_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 1.0), (3, "word " * 50_000, 0.0), (4, "!!!", 0.0)], "doc_id long, text string, label double")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for train in (factorisation.train_quality, toxicity.train_toxicity):
        rows = score_texts(docs, train(docs, labels, F.lit(True))).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    flagged = toxicity.flag_toxic(docs.withColumn("lang", F.lit(None).cast("string")), labels)
    assert flagged.count() == 4
    assert score_texts(docs.limit(0), factorisation.train_quality(docs, labels, F.lit(True))).count() == 0


def test_every_labelled_text_is_learnt_from(spark):
    """Made-up texts of label 1 hold one of two words, by the hash of their id; both words count, however many texts there are."""
    word = F.when(F.col("doc_id") % 2 == 0, "calm").when(F.xxhash64("doc_id") > 0, "vile").otherwise("foul")
    docs = spark.range(12_000).select(F.col("id").alias("doc_id")).withColumn("text", F.concat(F.lit("so "), word, F.lit(" it was")))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 2).cast("int").alias("quality"))
    for train in (toxicity.train_toxicity, factorisation.train_quality):
        foul, vile, calm = train(docs, labels, F.lit(True)).score(pa.array([f"so {x} it was" for x in ("foul", "vile", "calm")]))
        assert foul > 0.7 and vile > 0.7 and calm < 0.3


def test_labelled_texts_are_stored_compressed_and_in_few_tasks(spark, monkeypatch):
    """A hundred shards return their steps from a few tasks, and slices of a shard do not depend on where batches end."""
    monkeypatch.setattr(training, "SHARD_TEXTS", 20)
    monkeypatch.setattr(training, "SLICE_BYTES", 3000)
    docs = spark.range(4000).select(F.col("id").alias("_id"), F.expr("repeat(concat('word ', id, ' '), 40)").alias("text"))
    labels = spark.range(0, 4000, 2).select(F.col("id").alias("_id"), (F.col("id") % 4 / 2).cast("int").alias("label"))
    stored, count, share = training.in_shards(docs, labels)
    assert (count, share) == (2000, 0.5) and stored.rdd.getNumPartitions() <= max(4, spark.sparkContext.defaultParallelism)
    table = stored.toArrow()
    whole, cut = ([(s, t.to_pylist(), list(n)) for s, t, n in training.read_slices(table.to_batches(size))] for size in (None, 7))
    assert whole == cut and len({s for s, _, _ in whole}) > 90
    got = {text: label for _, texts, known in whole for text, label in zip(texts, known)}
    assert got == {f"word {i} " * 40: i % 4 // 2 for i in range(0, 4000, 2)}
    assert sum(map(len, table["packed"].to_pylist())) < 0.3 * sum(map(len, got))


def test_steps_are_averaged_over_shards_in_whatever_tasks(spark, monkeypatch):
    monkeypatch.setattr(training, "SHARD_TEXTS", 50)
    docs = spark.range(3000).select(F.col("id").alias("_id"), F.lit("some text").alias("text"))
    labels = docs.select("_id", (F.col("_id") % 2).cast("int").alias("label"))
    stored, count, _ = training.in_shards(docs, labels)
    model = factorisation.FactorisationMachine(np.zeros(1), np.zeros(4, np.float32), np.zeros((4, 1), np.float32))

    def learner(mine, seed):
        def learn(texts, label, rounds):
            mine.bias += len(texts)
            mine.weight[2] = 5

        return learn

    fits = [training.fit_shards(texts, count, model, learner, 1, 1) for texts in (stored, stored.coalesce(1))]
    assert [fit.bias[0] for fit in fits] == [pytest.approx(3000 / 60)] * 2
    assert all(list(fit.weight) == [0, 0, 5, 0] for fit in fits)


def test_factorised_pairs_equal_the_double_sum():
    number, value, counts = factorisation.features(pa.array(["a b c", "A, c!! c"]))
    rng = np.random.default_rng(0)
    size = factorisation.BUCKETS + factorisation.BINS * 14
    model = factorisation.FactorisationMachine(0.5, rng.normal(size=size), rng.normal(size=(size, 3)))
    start = 0
    for n, got in zip(counts, model.raw(number, value, counts)[0]):
        i, x = number[start : start + n], value[start : start + n]
        pairs = sum(model.factor[i[a]] @ model.factor[i[b]] * x[a] * x[b] for a in range(n) for b in range(a + 1, n))
        assert got == pytest.approx(0.5 + model.weight[i] @ x + pairs, rel=1e-4)
        start += n


def test_word_hashes_ignore_case_and_punctuation():
    (a, n), (b, m) = (word_hashes(pa.array(x)) for x in (["One, two", "", "three…é"], ["one TWO", "!", "THREE É"]))
    assert list(n) == list(m) == [2, 0, 2] and (a == b).all()
    assert list(shingle_hashes(a, n, 2)[1]) == [1, 0, 1]


def test_statements_without_the_word_licence_and_denied_ones(spark):
    said = {
        "Released under MIT.": "MIT", "Released under Apache 2.0": "Apache-2.0", "Distributed under BSD": "BSD", "Available under the MPL 2.0": "MPL-2.0",
        "This work is not in the public domain": None, "This code is not licensed under the MIT License.": None, "It was never released under the GPL.": None,
        "It is in the public domain.": "Public-domain", "We do not sell. Licensed under the MIT License, not the GPL.": "MIT",
        "You may not use this file except in compliance with the License.": "Apache-2.0", "It is not licensed under the MIT License but it is licensed under the MIT License here.": "MIT",
        "the committee will submit nothing": None,
    }
    docs = spark.createDataFrame([(i, f"Some words first. {text} And more words.") for i, text in enumerate(said)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan_licenses(docs).collect()}
    assert {text: found.get(i) for i, text in enumerate(said)} == said
