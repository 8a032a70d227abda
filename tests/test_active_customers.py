from strata.operators import active_customers as active
from strata.plans import marts as plans
from tests.oracle import duck


def near(got, want):
    """Every key is there, zero is exact, and 95 of 100 values are within 5%."""
    assert set(got) == set(want)
    assert all((got[k] == 0) == (want[k] == 0) for k in want)
    off = [k for k in want if abs(got[k] - want[k]) > 0.05 * want[k]]
    assert len(off) <= 0.05 * len(want)


def test_rolling_customers_come_near_the_exact_numbers(spark, data_dir, tmp_path):
    for where in ("sf0.01", "odd"):
        root = f"{data_dir}/{where}"
        want = {(d, r): n for d, r, n in duck(root).execute(plans.ROLLING_ACTIVE_CUSTOMERS_SQL).fetchall()}
        got = lambda: {(r.day, r.region_id): r.customers for r in plans.rolling_active_customers(spark, root, str(tmp_path / where)).collect()}
        first = got()
        near(first, want)
        assert got() == first  # the same sales again change nothing


def test_any_range_comes_from_merged_summaries(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/fact_lines.parquet")
    con = duck(sf001)
    parts = fact.randomSplit([0.5, 0.3, 0.2], 7)
    kept = active.daily_summaries(parts[2])
    for part in (parts[0], parts[1], parts[0]):
        kept = active.merge_summaries(kept, part)
    kept = kept.cache()
    assert kept.count() == kept.select("sale_date", "region_id").distinct().count()
    for start, end in (("2024-01-01", "2025-12-31"), ("2025-11-20", "2025-12-02"), ("2024-03-01", "2024-03-01")):
        want = con.execute("SELECT region_id, count(DISTINCT customer_id) FROM fact_lines WHERE sale_date BETWEEN ? AND ? GROUP BY 1", [start, end]).fetchall()
        near({r.region_id: r.customers for r in active.customers_between(kept, start, end).collect()}, dict(want))


def test_days_without_customers_count_none(spark):
    rows = [("2025-01-01", 1, None), ("2025-01-05", 1, "c"), ("2025-01-05", None, "c"), (None, 1, "x")]
    fact = spark.createDataFrame(rows, "day string, region_id bigint, customer_id string").selectExpr("cast(day AS date) AS sale_date", "region_id", "customer_id")
    got = {(r.day.day, r.region_id): r.customers for r in active.rolling_customers(active.daily_summaries(fact), 3).collect()}
    assert got == {(1, 1): 0, (2, 1): 0, (3, 1): 0, (5, 1): 1, (5, None): 1}
