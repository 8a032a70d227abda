"""Named mart jobs over the sales fact, with DuckDB SQL stating what each returns.

The SQL constants are the independent statement of each result used by the tests; the Spark
jobs do not run them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import active_customers, marts, scd2
from strata.operators.lines import customer_staging_build
from strata.plans.ingest import transaction_ingest
from strata.schemas import DIM_SCHEMA, FACT_SCHEMA
from strata.session import new_output_dir
from strata.sinks import tables
from strata.sources.tables import read_table

RANGE_START, RANGE_END = "2025-11-01", "2025-11-30"
RANGE_REGIONS, RANGE_SEGMENTS = [1, 2], ["SMB", "RETAIL"]
RFM_AS_OF = "2026-01-01"


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_lines")


def fact_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """November 2025 sales of regions 1 and 2 in the SMB and RETAIL segments."""
    return marts.fact_range_scan(_fact(spark, root), RANGE_START, RANGE_END, RANGE_REGIONS, RANGE_SEGMENTS)


FACT_RANGE_SCAN_SQL = """
SELECT sale_id, sale_date, customer_id, region_id, customer_segment, product_sku,
       quantity, unit_price, total_amount, created_at
FROM fact_lines
WHERE sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
  AND region_id IN (1, 2) AND customer_segment IN ('SMB', 'RETAIL')
"""


def fact_region_segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard totals per region and segment over the whole table."""
    return marts.fact_region_segment_totals(_fact(spark, root))


FACT_REGION_SEGMENT_TOTALS_SQL = """
SELECT region_id, customer_segment, count(*) AS sale_rows, sum(quantity) AS quantity,
       sum(total_amount) AS revenue
FROM fact_lines GROUP BY ALL
"""


def daily_region_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and buyers per region."""
    return marts.daily_region_revenue(_fact(spark, root), read_table(spark, root, "country_regions"))


DAILY_REGION_REVENUE_SQL = """
WITH names AS (SELECT region_id, min(region_name) AS region_name FROM country_regions GROUP BY 1)
SELECT f.sale_date, f.region_id, n.region_name, sum(f.total_amount) AS revenue,
       count(DISTINCT f.customer_id) AS customers, count(*) AS sale_rows
FROM fact_lines f LEFT JOIN names n ON f.region_id = n.region_id
WHERE f.sale_date IS NOT NULL
GROUP BY f.sale_date, f.region_id, n.region_name
"""


def segment_revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue cube over region, segment and month."""
    return marts.segment_revenue_cube(_fact(spark, root))


SEGMENT_REVENUE_CUBE_SQL = """
SELECT region_id, customer_segment, month,
       CAST(grouping(region_id, customer_segment, month) AS INTEGER) AS "grouping",
       sum(total_amount) AS revenue, count(*) AS sale_rows
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM fact_lines)
GROUP BY CUBE (region_id, customer_segment, month)
"""


def revenue_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per region with month-over-month change."""
    return marts.revenue_month_over_month(_fact(spark, root))


REVENUE_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT region_id, date_trunc('month', sale_date)::DATE AS month, coalesce(sum(total_amount), 0) AS revenue
  FROM fact_lines WHERE sale_date IS NOT NULL AND region_id IS NOT NULL GROUP BY 1, 2)
SELECT a.region_id, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE (a.revenue - b.revenue) / b.revenue * 100 END AS change_pct
FROM m a LEFT JOIN m b ON a.region_id = b.region_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""


def top_products_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling products by revenue per region."""
    return marts.top_products_by_region(_fact(spark, root), 10)


TOP_PRODUCTS_BY_REGION_SQL = """
SELECT region_id, CAST(rank AS INTEGER) AS rank, product_sku, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY revenue DESC, product_sku) AS rank FROM (
    SELECT region_id, product_sku, coalesce(sum(total_amount), 0) AS revenue, sum(quantity) AS units
    FROM fact_lines WHERE region_id IS NOT NULL AND product_sku IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value summary per customer."""
    return marts.customer_lifetime_value(_fact(spark, root))


CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       count(DISTINCT split_part(sale_id, ':', 1)) AS orders,
       coalesce(sum(total_amount), 0) AS revenue,
       CASE WHEN count(DISTINCT split_part(sale_id, ':', 1)) > 0
            THEN coalesce(sum(total_amount), 0) / count(DISTINCT split_part(sale_id, ':', 1)) END AS avg_order_value
FROM fact_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """RFM quintile scores as of 2026-01-01."""
    return marts.customer_rfm_scores(_fact(spark, root), RFM_AS_OF)


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, CAST(DATE '2026-01-01' - max(sale_date) AS INTEGER) AS recency_days,
         count(DISTINCT split_part(sale_id, ':', 1)) AS frequency,
         coalesce(sum(total_amount), 0) AS monetary
  FROM fact_lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC NULLS FIRST) AS rr,
            rank() OVER (ORDER BY frequency NULLS FIRST) AS fr,
            rank() OVER (ORDER BY monetary NULLS FIRST) AS mr,
            count(*) OVER () AS n
  FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(floor(5 * (rr - 1) / n) + 1 AS INTEGER) AS r_score,
       CAST(floor(5 * (fr - 1) / n) + 1 AS INTEGER) AS f_score,
       CAST(floor(5 * (mr - 1) / n) + 1 AS INTEGER) AS m_score
FROM r
"""


def running_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative spend per customer by sale date."""
    return marts.running_customer_spend(_fact(spark, root))


RUNNING_CUSTOMER_SPEND_SQL = """
SELECT customer_id, sale_date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY customer_id ORDER BY sale_date) AS cumulative
FROM (SELECT customer_id, sale_date, sum(coalesce(total_amount, 0)) AS day_revenue
      FROM fact_lines WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2)
"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-purchase cohorts and their retention."""
    return marts.cohort_retention(_fact(spark, root))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS month
           FROM fact_lines WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
x AS (SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS months_since, count(*) AS active
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT x.cohort, x.months_since, x.active, s.cohort_size, x.active / s.cohort_size AS retention
FROM x JOIN s USING (cohort)
"""


def orphan_fact_customers(spark: SparkSession, root: str) -> DataFrame:
    """Fact customers missing from the customer dimension."""
    return marts.orphan_fact_customers(_fact(spark, root), read_table(spark, root, "customer_dim"))


ORPHAN_FACT_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS sale_rows, sum(total_amount) AS revenue
FROM fact_lines f
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = f.customer_id)
GROUP BY customer_id
"""


def fact_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows stored more than once."""
    return marts.fact_exact_duplicates(_fact(spark, root))


FACT_EXACT_DUPLICATES_SQL = """
SELECT sale_id, sale_date, customer_id, region_id, customer_segment, product_sku,
       quantity, unit_price, total_amount, created_at, count(*) AS copies
FROM fact_lines GROUP BY ALL HAVING count(*) > 1
"""


def fact_not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows breaking the declared NOT NULL columns."""
    return marts.fact_not_null_violations(_fact(spark, root))


FACT_NOT_NULL_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN sale_id IS NULL THEN 'sale_id' END,
      CASE WHEN sale_date IS NULL THEN 'sale_date' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN region_id IS NULL THEN 'region_id' END,
      CASE WHEN customer_segment IS NULL THEN 'customer_segment' END,
      CASE WHEN product_sku IS NULL THEN 'product_sku' END], lambda x: x IS NOT NULL) AS failed
  FROM fact_lines)
WHERE len(failed) > 0
"""


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per sale date and region."""
    return marts.approx_distinct_customers_daily(_fact(spark, root))


def rolling_active_customers(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Approximate customers active in the last 28 days, by day and region, from summaries kept at ``location``.

    Each call adds the sales of the fact table to the summaries and writes their next state to a folder of its own.
    """
    location = location or new_output_dir(spark, "customer_summaries")
    states = f"{location}/summaries"
    kept = spark.createDataFrame([], active_customers.SUMMARY_SCHEMA)
    last = -1
    if tables.table_exists(spark, states):
        stored = spark.read.schema(f"{active_customers.SUMMARY_SCHEMA}, batch_id bigint").parquet(states)
        last = stored.agg(F.max("batch_id")).first()[0]
        kept = stored.where(F.col("batch_id") == last).drop("batch_id")
    tables.write_batch(active_customers.merge_summaries(kept, _fact(spark, root)), states, last + 1)
    current = spark.read.schema(active_customers.SUMMARY_SCHEMA).parquet(f"{states}/batch_id={last + 1}")
    return active_customers.rolling_customers(current)


#: The exact numbers that the summaries approximate.
ROLLING_ACTIVE_CUSTOMERS_SQL = """
WITH d AS (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day FROM fact_lines)
SELECT day, region_id, count(DISTINCT customer_id) AS customers
FROM d JOIN fact_lines ON sale_date BETWEEN day - INTERVAL 27 DAY AND day GROUP BY ALL
"""


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate line-revenue quantiles per region and segment."""
    return marts.approx_revenue_quantiles(_fact(spark, root))


def product_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together in at least 20 baskets."""
    return marts.product_pair_cooccurrence(_fact(spark, root), 20)


PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH items AS (SELECT DISTINCT split_part(sale_id, ':', 1) AS basket, product_sku AS sku
               FROM fact_lines WHERE product_sku IS NOT NULL AND sale_id IS NOT NULL),
n AS (SELECT count(DISTINCT basket) AS n FROM items),
c AS (SELECT sku, count(*) AS cnt FROM items GROUP BY 1),
p AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets
      FROM items a JOIN items b ON a.basket = b.basket AND a.sku < b.sku GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.sku_a, p.sku_b, p.baskets, p.baskets / n.n AS support,
       p.baskets * n.n / (ca.cnt * cb.cnt) AS lift
FROM p, n, c ca, c cb WHERE ca.sku = p.sku_a AND cb.sku = p.sku_b
"""


FACT_RUN_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


REFRESH_RUN_TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def write_fact(lines: DataFrame, regions: DataFrame, out: str, run_ts) -> DataFrame:
    """Build the fact from ``lines``, write it and its quarantined rows under ``out`` and read it back."""
    fact, quarantined = marts.fact_sales_build(lines, regions, run_ts, freeze=True)
    tables.write_state(quarantined, f"{out}/quarantine")
    tables.write_state(marts.fact_layout(marts.enforce_not_null(fact)), f"{out}/fact", partition_by=["sale_date"])
    return lines.sparkSession.read.schema(FACT_SCHEMA).parquet(f"{out}/fact").select(*marts.FACT_COLUMNS)


def fact_sales_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact from warehouse lines: quarantine NULLs, write by sale_date sorted by region and segment."""
    lines, regions = read_table(spark, root, "txn_lines"), read_table(spark, root, "country_regions")
    return write_fact(lines, regions, new_output_dir(spark, "fact_sales"), FACT_RUN_TS)


def sales_mart_refresh(spark: SparkSession, root: str, location: str | None = None, run_ts=REFRESH_RUN_TS) -> DataFrame:
    """The nightly refresh: ingest pages, load the customer dimension, rebuild the fact, total sales by current segment."""
    location = location or new_output_dir(spark, "sales_mart")
    out = f"{location}/refreshes/{uuid.uuid4().hex}"
    lines = transaction_ingest(spark, root, location, run_ts)
    dim = scd2.load(read_table(spark, root, "customer_dim"), customer_staging_build(lines), run_ts)
    dim = spark.read.schema(DIM_SCHEMA).parquet(tables.write_state(dim, f"{out}/customer_dim"))
    fact = write_fact(lines, read_table(spark, root, "country_regions"), out, run_ts)
    return marts.current_segment_totals(fact, scd2.snapshot(dim))


FACT_SALES_BUILD_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, item_sku
               ORDER BY ingested_at DESC NULLS LAST, item_qty DESC NULLS LAST, item_unit_price DESC NULLS LAST,
                        "timestamp" DESC NULLS LAST, customer_id DESC NULLS LAST, customer_segment DESC NULLS LAST,
                        customer_country DESC NULLS LAST) AS rn
    FROM txn_lines WHERE item_sku IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT l.transaction_id || ':' || l.item_sku AS sale_id, CAST(timezone('UTC', l."timestamp") AS DATE) AS sale_date,
         l.customer_id, r.region_id, upper(trim(l.customer_segment)) AS customer_segment, l.item_sku AS product_sku,
         l.item_qty AS quantity, l.item_unit_price AS unit_price, l.item_qty * l.item_unit_price AS total_amount,
         TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at
  FROM l LEFT JOIN country_regions r ON r.country_code = upper(trim(l.customer_country)))
SELECT * FROM f
WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL AND region_id IS NOT NULL AND customer_segment IS NOT NULL
"""


def fact_partition_reload(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the fact from the lines and overwrite only the sale-date partitions the rebuild holds."""
    out = new_output_dir(spark, "fact_reload")
    lines, regions = read_table(spark, root, "txn_lines"), read_table(spark, root, "country_regions")
    fact, _ = marts.fact_sales_build(lines, regions, FACT_RUN_TS, freeze=True)
    current = read_table(spark, root, "fact_lines")
    tables.write_state(marts.fact_layout(current), f"{out}/fact", partition_by=["sale_date"])
    tables.overwrite_partitions(marts.fact_layout(marts.enforce_not_null(fact)), f"{out}/fact", ["sale_date"])
    return spark.read.schema(FACT_SCHEMA).parquet(f"{out}/fact").select(*marts.FACT_COLUMNS)


FACT_PARTITION_RELOAD_SQL = f"""
WITH b AS ({FACT_SALES_BUILD_SQL})
SELECT * FROM fact_lines WHERE sale_date IS NULL OR sale_date NOT IN (SELECT sale_date FROM b)
UNION ALL
SELECT * FROM b
"""
