"""Whole jobs checked against brute-force Python over the collected inputs (small scale)."""

import datetime as dt

import numpy as np
import pytest

from strata.functions import chunker
from strata.functions.encoder import HashingEncoder
from strata.plans import documents as docs_plans
from strata.plans import warehouse
from tests.oracle import canon

KEY = ("transaction_id", "item_sku")
LINE_COLS = ["transaction_id", "timestamp", "customer_id", "customer_segment", "customer_country", "item_sku",
             "item_qty", "item_unit_price", "meta_source_app", "meta_ip_address", "ingested_at"]


def _rows(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def test_lag_percentiles_rank_error(spark, sf001):
    got = {r.event_date: r for r in warehouse.ingest_lag_percentiles(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/txn_lines.parquet").where("timestamp is not null").collect()
    lags = {}
    for r in lines:
        d = r.timestamp.replace(tzinfo=None).date() if r.timestamp.tzinfo else r.timestamp.date()
        lags.setdefault(d, []).append((r.ingested_at - r.timestamp).total_seconds())
    assert set(got) == set(lags)
    for day, vals in lags.items():
        vals.sort()
        row = got[day]
        assert row.lines == len(vals)
        assert row.late_lines == sum(1 for v in vals if v > 86400)
        for p, q in [(0.5, row.p50_s), (0.95, row.p95_s), (0.99, row.p99_s)]:
            lo = sum(1 for v in vals if v < q - 1e-6)
            hi = sum(1 for v in vals if v <= q + 1e-6)
            assert lo - 0.01 * len(vals) - 1 <= p * len(vals) <= hi + 0.01 * len(vals) + 1


def _brute_upsert(target, source):
    src = {tuple(r[k] for k in KEY): r for r in source}
    out = []
    for r in target:
        key = tuple(r[k] for k in KEY)
        out.append(src.get(key, r))
    held = {tuple(r[k] for k in KEY) for r in target}
    out += [r for key, r in src.items() if key not in held]
    return sorted((tuple(canon(r[c]) for c in LINE_COLS) for r in out), key=repr)


def test_chunk_records_brute_force(spark, sf001):
    got = {(r.metadata.source_uri, r.metadata.chunk_index): r for r in docs_plans.chunk_record_build(spark, sf001).collect()}
    current = docs_plans._current(spark, sf001).collect()
    want = {}
    for d in current:
        for i, text in enumerate(chunker.with_overlap(chunker.raw_chunks(d.body, 800), 100)):
            want[(d.doc_uri, i)] = (f"{d.basename}_chunk_{i}", text, len(text))
    assert {k: (r.id, r.text, r.metadata.character_count) for k, r in got.items()} == want


def test_indexing_vectors_and_round_trip(spark, sf001):
    flat = docs_plans.document_indexing(spark, sf001).collect()
    enc = HashingEncoder()
    for r in flat:
        assert np.allclose(r.embedding, enc([r.text])[0])
    chunks = docs_plans.vector_rows_to_chunks(spark, sf001).collect()
    by_key = {(r.source_uri, r.chunk_index): r for r in flat}
    assert len(chunks) == len(flat)
    for c in chunks:
        r = by_key[(c.source_uri, c.chunk_index)]
        assert (c.chunk_id, c.content, c.doc_id) == (r.id, r.text, c.source_uri.rsplit("/", 1)[-1])


def test_chunk_table_refresh_brute_force(spark, sf001):
    got = _rows(docs_plans.chunk_table_refresh(spark, sf001).select("chunk_id", "doc_id", "source_uri", "chunk_index", "content"))
    since = docs_plans.REFRESH_SINCE
    current = docs_plans._current(spark, sf001).collect()
    reindexed = {d.doc_uri: d for d in current if d.uploaded_at.replace(tzinfo=dt.timezone.utc) > since}
    old = [r for r in spark.read.parquet(f"{sf001}/chunk_vectors.parquet").collect() if r.source_uri not in reindexed]
    want = [(r.chunk_id, r.doc_id, r.source_uri, r.chunk_index, r.content) for r in old]
    for uri, d in reindexed.items():
        for i, text in enumerate(chunker.with_overlap(chunker.raw_chunks(d.body, 800), 100)):
            want.append((f"{d.basename}_chunk_{i}", d.basename, uri, i, text))
    assert got == sorted((tuple(canon(v) for v in w) for w in want), key=repr)


def _stop_reason(body):
    import json

    try:
        v = json.loads(body) if body is not None else None
    except ValueError:
        return "unreadable"
    if not isinstance(v, dict):
        return "unreadable"
    if v.get("status") != "success":
        return "error_status"
    data = v.get("data")
    if data is None:
        return "empty"
    if not isinstance(data, list):
        return "unreadable"
    return "empty" if not data else None


def _py_ts(text):
    import re

    if not isinstance(text, str):
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})", text):
        try:
            return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        try:
            return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            return None
    return None


def _py_reason(rec):
    import re

    def number(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    if not isinstance(rec, dict):
        return "not_object"
    if "customer" in rec and rec["customer"] is None:
        return "null_customer"
    if "metadata" in rec and rec["metadata"] is None:
        return "null_metadata"
    if rec.get("timestamp") is not None and _py_ts(rec["timestamp"]) is None:
        return "bad_timestamp"
    items = rec.get("items")
    if items is not None and not isinstance(items, list):
        return "bad_item"
    for it in items or []:
        if not isinstance(it, dict):
            return "bad_item"
        q, p = it.get("qty"), it.get("unit_price")
        if q is not None and not number(q) and not (isinstance(q, str) and re.fullmatch(r"\s*[+-]?\d+\s*", q)):
            return "bad_item"
        if p is not None and not number(p) and not (
            isinstance(p, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", p)
        ):
            return "bad_item"
    return None
