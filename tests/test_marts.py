import pytest

from strata.plans import marts as plans
from tests.oracle import assert_same_rows, duck

CASES = [
    (plans.fact_range_scan, plans.FACT_RANGE_SCAN_SQL),
    (plans.fact_region_segment_totals, plans.FACT_REGION_SEGMENT_TOTALS_SQL),
    (plans.daily_region_revenue, plans.DAILY_REGION_REVENUE_SQL),
    (plans.segment_revenue_cube, plans.SEGMENT_REVENUE_CUBE_SQL),
    (plans.revenue_month_over_month, plans.REVENUE_MONTH_OVER_MONTH_SQL),
    (plans.top_products_by_region, plans.TOP_PRODUCTS_BY_REGION_SQL),
    (plans.customer_lifetime_value, plans.CUSTOMER_LIFETIME_VALUE_SQL),
    (plans.customer_rfm_scores, plans.CUSTOMER_RFM_SCORES_SQL),
    (plans.running_customer_spend, plans.RUNNING_CUSTOMER_SPEND_SQL),
    (plans.cohort_retention, plans.COHORT_RETENTION_SQL),
    (plans.orphan_fact_customers, plans.ORPHAN_FACT_CUSTOMERS_SQL),
    (plans.fact_exact_duplicates, plans.FACT_EXACT_DUPLICATES_SQL),
    (plans.fact_not_null_violations, plans.FACT_NOT_NULL_VIOLATIONS_SQL),
    (plans.product_pair_cooccurrence, plans.PRODUCT_PAIR_COOCCURRENCE_SQL),
    (plans.fact_sales_build, plans.FACT_SALES_BUILD_SQL),
    (plans.fact_partition_reload, plans.FACT_PARTITION_RELOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_range_scan_prunes_and_pushes(spark, sf001, tmp_path):
    """On a date-partitioned fact layout the range filter prunes partitions and pushes the rest."""
    from pyspark.sql import functions as F

    fact = spark.read.parquet(f"{sf001}/fact_lines.parquet").where(
        F.month("sale_date").isin(11, 12) & (F.year("sale_date") == 2025)
    )
    fact.write.partitionBy("sale_date").parquet(str(tmp_path / "fact"))
    laid = spark.read.parquet(str(tmp_path / "fact"))
    plan = plans.marts.fact_range_scan(laid, "2025-11-01", "2025-11-30", [1, 2], ["SMB"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan
    assert "In(region_id, [1,2])" in plan and "EqualTo(customer_segment,SMB)" in plan


def test_approx_distinct_within_tolerance(spark, sf001):
    got = {(r.sale_date, r.region_id): r.customers for r in plans.approx_distinct_customers_daily(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT sale_date, region_id, count(DISTINCT customer_id) FROM fact_lines WHERE sale_date IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    bad = sum(1 for d, r, n in exact if abs(got[(d, r)] - n) > 0.05 * max(n, 1))
    assert bad <= 0.05 * len(exact)


def test_approx_quantiles_rank_error(spark, sf001):
    rows = plans.approx_revenue_quantiles(spark, sf001).collect()
    con = duck(sf001)
    for r in rows:
        where = " AND ".join(
            [
                "region_id IS NULL" if r.region_id is None else f"region_id = {r.region_id}",
                "customer_segment IS NULL" if r.customer_segment is None else f"customer_segment = '{r.customer_segment}'",
                "total_amount IS NOT NULL",
            ]
        )
        vals = sorted(v for (v,) in con.execute(f"SELECT total_amount FROM fact_lines WHERE {where}").fetchall())
        assert r.lines == len(vals)
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.9, r.q90), (0.99, r.q99)]:
            lo = sum(1 for v in vals if v < q)
            hi = sum(1 for v in vals if v <= q)
            target = p * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


@pytest.mark.parametrize("job,sql", CASES[-2:], ids=["fact_sales_build_odd", "fact_partition_reload_odd"])
def test_fact_builds_on_odd_rows(spark, data_dir, job, sql):
    root = f"{data_dir}/odd"
    assert_same_rows(job(spark, root), duck(root), sql)


def test_fact_files_sorted_within_dates(spark, sf001):
    from pyspark.sql import functions as F

    fact = plans.fact_sales_build(spark, sf001)
    files = fact.select(F.input_file_name().alias("f"), "region_id", "customer_segment").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append((r.region_id, r.customer_segment))
    assert all(rows == sorted(rows) for rows in by_file.values())


def test_a_filter_on_either_column_skips_files(spark, tmp_path):
    """Files that may hold a value, by their least and greatest values, as a reader of their statistics sees them."""
    from pyspark.sql import functions as F
    from strata.operators import marts

    fact = spark.range(64_000).select(
        F.lit("2025-01-01").cast("date").alias("sale_date"), F.pmod(F.xxhash64("id"), F.lit(16)).alias("region_id"),
        F.concat(F.lit("S"), F.lpad(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(16)).cast("string"), 2, "0")).alias("customer_segment"), F.col("id").cast("string").alias("sale_id"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        marts.fact_layout(fact).write.partitionBy("sale_date").parquet(f"{tmp_path}/fact")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    files = spark.read.parquet(f"{tmp_path}/fact").groupBy(F.col("_metadata.file_path")).agg(
        *[f(c).alias(f"{name}_{c}") for c in ("region_id", "customer_segment") for name, f in (("lo", F.min), ("hi", F.max))]
    ).collect()
    assert len(files) == 16
    for column, value in (("region_id", 5), ("customer_segment", "S05")):
        assert sum(f[f"lo_{column}"] <= value <= f[f"hi_{column}"] for f in files) <= 8


def test_not_null_enforced_on_write(spark):
    from pyspark.errors import PySparkException
    from strata.operators import marts

    bad = spark.createDataFrame([("s1", None, "c", 1, "SMB", "p", 1, 1.0, 1.0)],
                                "sale_id string, sale_date date, customer_id string, region_id long, customer_segment string, "
                                "product_sku string, quantity long, unit_price double, total_amount double")
    with pytest.raises(PySparkException):
        marts.enforce_not_null(bad).collect()
