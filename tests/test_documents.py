"""Chunking, embedding, export and duplicate detection. Document texts here are made up for the tests."""

import itertools

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions import chunker
from strata.functions.encoder import EncoderReplyError, HashingEncoder, _encode_batches, embed
from strata.operators import documents as docs
from strata.operators import near_duplicates
from strata.plans import documents as plans
from tests.oracle import assert_same_rows, duck

DEMO = "a" * 47 + "\n\n" + "b" * 27 + "\n" + "c" * 185 + "\n\n" + "d" * 26 + "\n" + "e" * 163


@pytest.mark.parametrize(
    "text,max_chars,overlap,raw,final",
    [
        ("", 7, 2, [], []),
        ("   ", 7, 2, ["   "], ["   "]),
        ("aaa bbb ccc", 7, 2, ["aaa bbb", "ccc"], ["aaa bbb", "bbccc"]),
        ("aaa bbb ccc", 7, 0, ["aaa bbb", "ccc"], ["aaa bbb", "ccc"]),
        ("aa\n\nbb\n\ncc", 6, 1, ["aa\n\nbb", "cc"], ["aa\n\nbb", "bcc"]),
        ("abcdefghij", 4, 1, ["abcd", "efgh", "ij"], ["abcd", "defgh", "hij"]),
        ("a bcdefg h", 4, 1, ["a", "bcde", "fg", "h"], ["a", "abcde", "efg", "gh"]),
        ("\n\n\n\n", 3, 1, [], []),
    ],
)
def test_hand_traced_chunks(text, max_chars, overlap, raw, final):
    got = chunker.raw_chunks(text, max_chars)
    assert got == raw
    assert chunker.with_overlap(got, overlap) == final


def test_demo_shape_lengths():
    raw = chunker.raw_chunks(DEMO, 200)
    assert [len(c) for c in raw] == [47, 27, 185, 190]
    assert [len(c) for c in chunker.with_overlap(raw, 30)] == [47, 57, 212, 220]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab \n")), max_size=120), st.integers(min_value=1, max_value=15))
def test_raw_chunks_fit_and_keep_characters(text, max_chars):
    raw = chunker.raw_chunks(text, max_chars)
    if len(text) <= max_chars:
        assert raw == ([text] if text else [])
        return
    assert all(0 < len(c) <= max_chars for c in raw)
    keep = [ch for ch in text if ch not in " \n"]
    assert [ch for c in raw for ch in c if ch not in " \n"] == keep


def test_spark_chunks_match_helper(spark, sf001):
    current = plans._current(spark, sf001)
    got = {}
    for r in docs.overlap_rows(current).collect():
        got.setdefault(r.doc_uri, {})[r.chunk_index] = r.chunk
    for r in current.collect():
        want = chunker.with_overlap(chunker.raw_chunks(r.body, 800), 100)
        have = got.get(r.doc_uri, {})
        assert [have[i] for i in range(len(have))] == want


def test_document_scan_matches_sql(spark, sf001, data_dir):
    for root in (sf001, f"{data_dir}/odd"):
        assert_same_rows(plans.document_scan(spark, root), duck(root), plans.DOCUMENT_SCAN_SQL)


class Recorder:
    dim = 3

    def __init__(self):
        self.calls = []

    def __call__(self, texts, task_type=None):
        self.calls.append(len(texts))
        return [[1.0, 2.0, 3.0] for _ in texts]


class Short(Recorder):
    def __call__(self, texts, task_type=None):
        return [[1.0, 2.0, 3.0] for _ in texts[:-1]]


def test_batches_of_250():
    enc = Recorder()
    _encode_batches(enc, ["t"] * 501, None, 250)
    assert enc.calls == [250, 250, 1]


def test_short_reply_fails():
    with pytest.raises(EncoderReplyError):
        _encode_batches(Short(), ["t"] * 3, None, 250)


def test_short_reply_fails_the_job(spark):
    df = spark.createDataFrame([("a",), ("b",)], "text string")
    with pytest.raises(Exception, match="EncoderReplyError|encoder returned"):
        embed(df, "text", Short).collect()


def test_same_text_same_vector(spark):
    df = spark.createDataFrame([("hola mundo",), ("hola mundo",), (None,), ("otra cosa",)], "text string")
    rows = embed(df.repartition(3), "text", HashingEncoder).collect()
    vecs = [tuple(r.embedding) for r in rows if r.text == "hola mundo"]
    assert len(vecs) == 2 and vecs[0] == vecs[1] and len(vecs[0]) == 64
    assert [r.embedding for r in rows if r.text is None] == [None]


def test_jsonl_round_trip_and_rerun(spark, sf001):
    out = plans.chunk_jsonl_export(spark, sf001)
    recs = plans.docs.flat_records(plans._embedded(spark, sf001))
    key = ["source_uri", "chunk_index"]
    assert out.count() == recs.count()
    assert out.join(recs, key + ["id", "text", "character_count"]).count() == recs.count()
    files = out.select("file").distinct().collect()
    assert all(r.file.startswith("embeddings/") and r.file.endswith("_embeddings.jsonl") for r in files)


def test_exact_duplicates_matches_sql(spark):
    rows = [
        ("gs://b/a.txt", "same text\r\nline two  "),
        ("gs://b/b.txt", "  same text\nline two"),
        ("gs://b/c.txt", "other"),
        ("gs://b/d.txt", "   "),
        ("gs://b/e.txt", None),
    ]
    current = spark.createDataFrame(rows, "doc_uri string, body string")
    got = [(r.copies, list(r.doc_uris)) for r in docs.exact_duplicates(current).collect()]
    assert got == [(2, ["gs://b/a.txt", "gs://b/b.txt"])]


def _brute_pairs(rows, threshold):
    sets = {}
    for uri, body in rows:
        words = [w.lower() for w in __import__("regex").findall(r"[\p{L}\p{N}]+", body or "")]
        if len(words) >= 5:
            sets[uri] = {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(300)]
    base = [" ".join(rnd.choice(vocab) for _ in range(200)) for _ in range(6)]
    rows = []
    for i, text in enumerate(base):
        rows.append((f"gs://d/{i}.txt", text))
        words = text.split()
        near = words[:]
        near[100] = "changed"
        rows.append((f"gs://d/{i}-near.txt", " ".join(near)))
        rows.append((f"gs://d/{i}-copy.txt", text.upper()))
        far = words[:]
        for k in range(0, 200, 9):
            far[k] = "x"
        rows.append((f"gs://d/{i}-far.txt", " ".join(far)))
    rows.append(("gs://d/short.txt", "too short"))
    current = spark.createDataFrame(rows, "doc_uri string, body string")
    got = {(r.uri_a, r.uri_b): r.jaccard for r in near_duplicates.near_duplicate_pairs(current).collect()}
    want = _brute_pairs(rows, 0.8)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_whole_file_documents(spark, tmp_path):
    """Made-up document files read whole (line breaks kept), then scanned like stored objects."""
    from strata.sources import documents as source

    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "a.txt").write_text("first line\r\nsecond line\n\nnext paragraph", encoding="utf-8")
    (folder / "b.txt").write_text("ünïcode body", encoding="utf-8")
    objects = source.read_objects(spark, str(folder))
    current, rejected = source.document_scan(objects, scheme="file:")
    rows = {r.basename: r for r in current.collect()}
    assert set(rows) == {"a.txt", "b.txt"}
    assert rows["a.txt"].body == "first line\r\nsecond line\n\nnext paragraph"
    assert rows["b.txt"].body == "ünïcode body"
    assert rejected.count() == 0
    chunks = docs.raw_chunk_rows(current, 12).where("doc_uri like '%a.txt'").orderBy("chunk_index").collect()
    assert [c.raw_chunk for c in chunks] == chunker.raw_chunks(rows["a.txt"].body, 12)


def test_export_of_one_of_two_documents_with_the_same_name(spark, tmp_path):
    from strata.sinks import jsonl

    fields = "id string, text string, embedding array<double>, source_uri string, chunk_index long, character_count long"
    rows = [("a_chunk_0", "one", [1.0], "gs://x/1/a.txt", 0, 3), ("a_chunk_0", "two", [2.0], "gs://x/2/a.txt", 0, 3)]
    flat = spark.createDataFrame(rows, fields)
    out = str(tmp_path / "export")
    jsonl.export_per_document(flat, out)
    jsonl.export_per_document(flat.where("text = 'two'").withColumn("text", F.lit("new")), out)
    back = jsonl.read_export(spark, out).collect()
    assert sorted((r.source_uri, r.text) for r in back) == [("gs://x/1/a.txt", "one"), ("gs://x/2/a.txt", "new")]
    assert {r.file for r in back} == {"embeddings/a_txt_embeddings.jsonl"}
