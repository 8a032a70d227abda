"""The incremental document index. Documents below are made up for the tests."""

import datetime as dt
import os

from strata.functions.encoder import HashingEncoder
from strata.plans import documents
from tests.oracle import canon

AT = lambda day: dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
DOCS = "doc_uri string, uploaded_at timestamp, lang string, content_type string, body string"


class NotingEncoder(HashingEncoder):
    """Notes every text that it is asked to embed."""

    def __init__(self, log):
        super().__init__()
        self.log = log

    def __call__(self, texts, task_type=None):
        with open(f"{self.log}/{os.getpid()}", "a") as file:
            file.writelines(f"{text!r}\n" for text in texts)
        return super().__call__(texts, task_type)


def rows(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def test_only_new_texts_are_embedded(spark, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    asked = lambda: sorted(line for f in log.iterdir() for line in f.read_text().splitlines())
    load = lambda docs: {r[0]: tuple(r[1:]) for r in documents.update_index(
        spark.createDataFrame(docs, DOCS), str(tmp_path / "index"), lambda: NotingEncoder(str(log))
    ).collect()}
    first = [("gs://a", AT(1), "en", "t", "same"), ("gs://b", AT(1), "en", "t", "old"), ("gs://n", AT(1), "en", "t", None), ("http://x", AT(1), "en", "t", "no")]
    assert load(first) == {"gs://a": ("new", 1, 0), "gs://b": ("new", 1, 0), "gs://n": ("new", 0, 0)}
    assert asked() == ["'old'", "'same'"]
    more = first + [("gs://b", AT(2), "en", "t", "same"), ("gs://c", AT(2), "en", "t", "old"), ("gs://d", AT(2), "en", "t", "brand new"), ("gs://e", AT(2), "en", "t", "brand new")]
    after = {"gs://a": ("unchanged", 1, 1), "gs://b": ("changed", 1, 1), "gs://c": ("new", 1, 1), "gs://d": ("new", 1, 0), "gs://e": ("new", 1, 0), "gs://n": ("unchanged", 0, 0)}
    assert load(more) == after
    assert asked() == ["'brand new'", "'old'", "'same'"]
    table = rows(documents.search_table(spark, str(tmp_path / "index")))
    assert {r[0]: r[1:] for r in load(more).items()} and asked() == ["'brand new'", "'old'", "'same'"]
    assert rows(documents.search_table(spark, str(tmp_path / "index"))) == table
    assert [(r[2], r[4]) for r in table] == [("gs://a", "same"), ("gs://b", "same"), ("gs://c", "old"), ("gs://d", "brand new"), ("gs://e", "brand new")]


def test_the_index_equals_one_made_at_once(spark, data_dir, tmp_path):
    for where in ("sf0.01", "odd"):
        root, place = f"{data_dir}/{where}", str(tmp_path / where)
        report = documents.incremental_document_indexing(spark, root, place).collect()
        assert rows(documents.search_table(spark, place)) == rows(documents.vector_rows_to_chunks(spark, root))
        current = documents.document_scan(spark, root).collect()
        assert sorted(r.doc_uri for r in report) == sorted(r.doc_uri for r in current)
        assert {r.status for r in report} == {"new", "changed", "unchanged"}
        assert all(r.reused == r.chunks for r in report if r.status == "unchanged") and all(r.reused <= r.chunks for r in report)
        vectors = spark.read.parquet(f"{place}/text_vectors")
        assert vectors.count() == vectors.select("text_sha256").distinct().count()
