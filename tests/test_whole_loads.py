"""Whole loads into lasting places, compared with plain Python over the same tables."""
from datetime import date, timezone

import pytest

from strata.operators import documents as docs
from strata.plans import documents, marts
from tests.oracle import assert_same_rows, canon, duck


def rows(df, *cols):
    return [tuple(canon(v) for v in r) for r in (df.select(*cols) if cols else df).collect()]


def test_refreshed_totals_cover_every_sale_once(spark, sf0001, tmp_path):
    totals = marts.sales_mart_refresh(spark, sf0001, str(tmp_path / "mart"))
    (out,) = (tmp_path / "mart" / "refreshes").iterdir()
    con = duck(sf0001)
    con.execute(f"CREATE VIEW new_dim AS SELECT * FROM read_parquet('{out}/customer_dim/*.parquet')")
    con.execute(f"CREATE VIEW new_fact AS SELECT * FROM read_parquet('{out}/fact/*/*.parquet', hive_partitioning = true)")
    assert_same_rows(totals, con, """
        WITH d AS (SELECT customer_id, upper(trim(segment)) AS segment FROM new_dim WHERE is_active
                   QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, customer_sk DESC) = 1)
        SELECT CAST(sale_date AS DATE) AS sale_date, region_id, segment, count(*) AS sales, count(DISTINCT customer_id) AS customers,
               CAST(sum(quantity) AS BIGINT) AS quantity, sum(total_amount) AS revenue
        FROM new_fact LEFT JOIN d USING (customer_id) GROUP BY ALL""")


def test_import_of_documents(spark, sf001, tmp_path):
    """Exact and near copies of made-up texts are found, and others count as new."""
    words = [f"word{i}" for i in range(200)]
    text = " ".join(words)
    own = spark.createDataFrame([("gs://own/b", text), ("gs://own/a", text), ("gs://own/c", "Short text"), ("gs://own/d", None)], "doc_uri string, body string")
    near = " ".join([*words[:190], "other", *words[190:]])
    imports = spark.createDataFrame(
        [("exact", f"\r\n{text} "), ("near", near), ("twin", near), ("new", " ".join(reversed(words))), ("few", "short text"), ("blank", " \n"), ("none", None)],
        "doc_uri string, body string",
    )
    got = {r.doc_uri: (r.status, r.match_uri, r.jaccard) for r in docs.import_matches(imports, own).collect()}
    similarity = pytest.approx((196 - 4) / (196 + 5))
    assert got == {
        "exact": ("exact_copy", "gs://own/a", None),
        "near": ("near_copy", "gs://own/a", similarity),
        "twin": ("near_copy", "gs://own/a", similarity),
        "new": ("new", None, None),
        "few": ("new", None, None),
    }
    place = str(tmp_path / "import")
    merged = {r.doc_uri: r for r in documents.document_import_merge(spark, sf001, place).collect()}
    assert all((r.chunks > 0) == (r.status == "new") for r in merged.values())
    assert spark.read.parquet(f"{place}/vector_load").count() == sum(r.chunks for r in merged.values())
