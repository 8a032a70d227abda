"""Named jobs over the warehouse line table, staged line batches and the customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import lines as ln
from strata.operators import merge, quality, scd2
from strata.schemas import DIM_SCHEMA, LINE_SCHEMA
from strata.session import new_output_dir
from strata.sinks import tables
from strata.sources.tables import read_table

RUN_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _lines(spark, root):
    return read_table(spark, root, "txn_lines")


# ---------------------------------------------------------------- line reports


def line_date_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per UTC event date of the warehouse table."""
    return ln.line_date_counts(_lines(spark, root))


LINE_DATE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(*) AS lines FROM txn_lines GROUP BY 1
"""


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines loaded more than a day late, per ingest and event date."""
    return ln.late_line_report(_lines(spark, root))


LATE_LINE_REPORT_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       count(*) AS lines
FROM txn_lines
WHERE "timestamp" IS NOT NULL AND epoch_us(ingested_at) - epoch_us("timestamp") > 86400000000
GROUP BY 1, 2
"""


def ingest_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily ingestion-delay percentiles."""
    return ln.ingest_lag_percentiles(_lines(spark, root))


def unknown_country_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line countries missing from the region lookup."""
    return ln.unknown_country_lines(_lines(spark, root), read_table(spark, root, "country_regions"))


UNKNOWN_COUNTRY_LINES_SQL = """
SELECT customer_country, count(*) AS lines,
       bool_or(EXISTS (SELECT 1 FROM country_regions r WHERE lower(r.country_name) = lower(trim(l.customer_country)))) AS maps_by_name
FROM txn_lines l
WHERE NOT EXISTS (SELECT 1 FROM country_regions r WHERE r.country_code = upper(trim(l.customer_country)))
GROUP BY customer_country
"""


def duplicate_line_keys(spark: SparkSession, root: str) -> DataFrame:
    """Line keys stored on several rows."""
    return ln.duplicate_line_keys(_lines(spark, root))


DUPLICATE_LINE_KEYS_SQL = """
SELECT transaction_id, item_sku, count(*) AS rows,
       count(DISTINCT {'a': transaction_id, 'b': "timestamp", 'c': customer_id, 'd': customer_segment,
                       'e': customer_country, 'f': item_sku, 'g': item_qty, 'h': item_unit_price,
                       'i': meta_source_app, 'j': meta_ip_address}) = 1 AS identical
FROM txn_lines GROUP BY transaction_id, item_sku HAVING count(*) > 1
"""


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Transactions by number of lines and source app."""
    return ln.basket_size_distribution(_lines(spark, root))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH t AS (
  SELECT transaction_id, count(DISTINCT item_sku) AS lines,
         arg_max_null(meta_source_app, (ingested_at, coalesce(item_sku, ''), coalesce(meta_source_app, ''))) AS app
  FROM txn_lines GROUP BY 1)
SELECT app, lines, count(*) AS transactions FROM t GROUP BY 1, 2
"""


def source_app_monthly_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of transactions per source app."""
    return ln.source_app_monthly_mix(_lines(spark, root))


SOURCE_APP_MONTHLY_MIX_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, meta_source_app AS app,
                  date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE))::DATE AS month
           FROM txn_lines WHERE "timestamp" IS NOT NULL),
m AS (SELECT month, count(DISTINCT transaction_id) AS n FROM t GROUP BY 1)
SELECT t.month, t.app, count(*) AS transactions, count(*) / any_value(m.n) AS share
FROM t JOIN m USING (month) GROUP BY t.month, t.app
"""


def customer_staging_build(spark: SparkSession, root: str) -> DataFrame:
    """Customer staging filled from the latest line of each customer."""
    return ln.customer_staging_build(_lines(spark, root))


CUSTOMER_STAGING_BUILD_SQL = """
SELECT customer_id, segment, country, "timestamp" FROM (
  SELECT customer_id, customer_segment AS segment, customer_country AS country, "timestamp",
         row_number() OVER (PARTITION BY customer_id ORDER BY "timestamp" DESC NULLS LAST, transaction_id DESC NULLS LAST,
                            ingested_at DESC NULLS LAST, item_sku DESC NULLS LAST,
                            customer_segment DESC NULLS LAST, customer_country DESC NULLS LAST) AS rn
  FROM txn_lines WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""


def line_quality_split(spark: SparkSession, root: str, most_failed: float = 1.0) -> DataFrame:
    """Quality gate over the warehouse lines, written in one pass: valid lines and dead letters, each in a folder of its own.

    The load stops if more than ``most_failed`` of the lines are invalid.
    """
    out = new_output_dir(spark, "line_quality")
    checked = ln.line_quality_split(_lines(spark, root), read_table(spark, root, "country_regions"))
    quality.write_gated(checked.drop("valid"), out, ln.QUALITY_RULES, most_failed)
    schema = T.StructType([*checked.drop("valid").schema.fields, T.StructField("valid", T.BooleanType())])
    return spark.read.schema(schema).parquet(out).select(*ln.QUALITY_COLUMNS)


LINE_QUALITY_SPLIT_SQL = """
SELECT transaction_id, item_sku, ingested_at, failed, len(failed) = 0 AS valid FROM (
  SELECT l.*, list_filter([
      CASE WHEN customer_id IS NULL THEN 'has_customer' END,
      CASE WHEN "timestamp" IS NULL THEN 'has_timestamp' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM country_regions r WHERE r.country_code = upper(trim(l.customer_country)))
           THEN 'known_country' END,
      CASE WHEN item_sku IS NOT NULL AND NOT coalesce(item_qty > 0, false) THEN 'positive_qty' END,
      CASE WHEN item_sku IS NOT NULL AND NOT coalesce(item_unit_price >= 0, false) THEN 'priced' END],
      lambda x: x IS NOT NULL) AS failed
  FROM txn_lines l)
"""


# ---------------------------------------------------------------- batches and merges


def typed_line_load(spark: SparkSession, root: str) -> DataFrame:
    """Load a staged batch under the declared line schema into a target created if missing.

    The batch is first written as this run's staging copy, appended to the target, and the
    staging copy is dropped after the load. Returns the loaded batch.
    """
    out = new_output_dir(spark, "typed_line_load")
    target = f"{out}/txn_lines"
    tables.ensure_table(spark, target, LINE_SCHEMA)
    batch = merge.typed_lines(read_table(spark, root, "txn_staging"))
    staging = tables.StagingCopy(spark, out)
    try:
        staged = staging.write(batch)
        if not staged.isEmpty():
            tables.append(staged, target)
    finally:
        staging.drop()
    return spark.read.schema(LINE_SCHEMA).parquet(target)


TYPED_LINE_LOAD_SQL = """
SELECT transaction_id, "timestamp", customer_id, customer_segment, customer_country, item_sku,
       item_qty, item_unit_price, meta_source_app, meta_ip_address, ingested_at
FROM txn_staging
"""


def line_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivered row per line key of the staged batch, and the superseded rows."""
    return merge.line_dedup_latest(read_table(spark, root, "txn_staging"))


_STAGING_RANK = """row_number() OVER (PARTITION BY transaction_id, item_sku
                     ORDER BY batch_id DESC, page_no DESC, record_pos DESC, item_pos DESC, ingested_at DESC,
                              item_qty DESC NULLS LAST, item_unit_price DESC NULLS LAST)"""

LINE_DEDUP_LATEST_SQL = f"""
SELECT transaction_id, item_sku, batch_id, page_no, record_pos, item_pos, item_qty, ingested_at,
       {_STAGING_RANK} = 1 AS kept
FROM txn_staging
"""

_SOURCE_CTE = f"""
s AS (SELECT transaction_id, "timestamp", customer_id, customer_segment, customer_country, item_sku,
             item_qty, item_unit_price, meta_source_app, meta_ip_address, ingested_at
      FROM (SELECT *, {_STAGING_RANK} AS rn FROM txn_staging) WHERE rn = 1)"""

_KEY_MATCH = "s.transaction_id IS NOT DISTINCT FROM t.transaction_id AND s.item_sku IS NOT DISTINCT FROM t.item_sku"


def line_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the staged batch into the warehouse lines; the next state goes to a new location."""
    next_state = merge.line_upsert(_lines(spark, root), read_table(spark, root, "txn_staging"))
    path = tables.write_state(next_state, new_output_dir(spark, "txn_lines"))
    return spark.read.schema(LINE_SCHEMA).parquet(path)


LINE_UPSERT_SQL = f"""
WITH {_SOURCE_CTE}
SELECT t.* FROM txn_lines t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_KEY_MATCH})
UNION ALL
SELECT s.* FROM s JOIN txn_lines t ON {_KEY_MATCH}
UNION ALL
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM txn_lines t WHERE {_KEY_MATCH})
"""


def upsert_touched_dates(spark: SparkSession, root: str) -> DataFrame:
    """Lake dates an upsert of the staged batch must rewrite."""
    return merge.upsert_touched_dates(_lines(spark, root), read_table(spark, root, "txn_staging"))


UPSERT_TOUCHED_DATES_SQL = f"""
WITH {_SOURCE_CTE},
d AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, 1 AS n, 0 AS r FROM s
  UNION ALL
  SELECT CAST(timezone('UTC', t."timestamp") AS DATE), 0, 1 FROM txn_lines t WHERE EXISTS (SELECT 1 FROM s WHERE {_KEY_MATCH}))
SELECT event_date, CAST(sum(n) AS BIGINT) AS new_lines, CAST(sum(r) AS BIGINT) AS replaced_lines FROM d GROUP BY 1
"""


# ---------------------------------------------------------------- customer dimension


def _dim(spark, root):
    return read_table(spark, root, "customer_dim")


def _staging(spark, root):
    return read_table(spark, root, "customer_staging")


_REDUCED = """
s AS (SELECT customer_id, segment, country, "timestamp" FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                   ORDER BY "timestamp" DESC NULLS LAST, segment DESC NULLS LAST, country DESC NULLS LAST) AS rn
        FROM customer_staging WHERE customer_id IS NOT NULL) WHERE rn = 1),
changed AS (SELECT s.* FROM s WHERE EXISTS (
        SELECT 1 FROM customer_dim d WHERE d.customer_id = s.customer_id AND d.is_active
          AND (d.segment <> s.segment OR d.country <> s.country))),
fresh AS (SELECT s.* FROM s WHERE NOT EXISTS (
        SELECT 1 FROM customer_dim d WHERE d.customer_id = s.customer_id AND d.is_active))"""


def scd2_changed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers whose active version differs."""
    return scd2.changed_customers(scd2.reduce_staging(_staging(spark, root)), _dim(spark, root))


SCD2_CHANGED_CUSTOMERS_SQL = f"WITH {_REDUCED}\nSELECT * FROM changed"


def scd2_new_or_changed(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers that need a new active version."""
    return scd2.new_or_changed(scd2.reduce_staging(_staging(spark, root)), _dim(spark, root))


SCD2_NEW_OR_CHANGED_SQL = f"""WITH {_REDUCED}
SELECT *, true AS new FROM fresh UNION ALL SELECT *, false AS new FROM changed"""


def scd2_changeset(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 merge source."""
    return scd2.changeset(scd2.reduce_staging(_staging(spark, root)), _dim(spark, root))


SCD2_CHANGESET_SQL = f"""WITH {_REDUCED}
SELECT customer_id AS merge_key, * FROM changed
UNION ALL SELECT NULL, * FROM fresh
UNION ALL SELECT NULL, * FROM changed"""


def scd2_customer_load(spark: SparkSession, root: str) -> DataFrame:
    """One type-2 load at 2026-01-01 UTC; rejected staged rows and the new snapshot are written."""
    staging = _staging(spark, root)
    out = new_output_dir(spark, "customer_dim")
    tables.write_state(scd2.rejected_staging(staging), f"{out}/rejected")
    path = tables.write_state(scd2.load(_dim(spark, root), staging, RUN_TS), f"{out}/snapshot")
    return spark.read.schema(DIM_SCHEMA).parquet(path)


SCD2_CUSTOMER_LOAD_SQL = f"""WITH {_REDUCED},
inserts AS (SELECT * FROM fresh UNION ALL SELECT * FROM changed)
SELECT d.customer_sk, d.customer_id, d.segment, d.country,
       CASE WHEN c.customer_id IS NOT NULL AND d.is_active AND (d.segment <> c.segment OR d.country <> c.country)
            THEN false ELSE d.is_active END AS is_active,
       d.start_date,
       CASE WHEN c.customer_id IS NOT NULL AND d.is_active AND (d.segment <> c.segment OR d.country <> c.country)
            THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE d.end_date END AS end_date
FROM customer_dim d LEFT JOIN s c ON c.customer_id = d.customer_id
UNION ALL
SELECT 'sk-' || substr(sha256(customer_id || '|' || '2026-01-01T00:00:00.000000'), 1, 32), customer_id, segment, country,
       true, TIMESTAMPTZ '2026-01-01 00:00:00+00', NULL
FROM inserts
"""


def scd2_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the dimension from staged snapshots, one load per UTC staging day."""
    return scd2.replay(_dim(spark, root), _staging(spark, root))


def dimension_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current version per customer."""
    return scd2.snapshot(_dim(spark, root))


DIMENSION_CURRENT_SNAPSHOT_SQL = """
SELECT customer_id, customer_sk, segment, country, start_date, active_versions, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY is_active DESC, start_date DESC, customer_sk DESC) AS rn,
         sum(CASE WHEN is_active THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id) AS active_versions,
         count(*) OVER (PARTITION BY customer_id) AS versions
  FROM customer_dim)
WHERE rn = 1 AND active_versions > 0
"""


def dim_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose type-2 history breaks its rules."""
    return scd2.integrity_problems(_dim(spark, root))


DIM_INTEGRITY_CHECK_SQL = """
WITH p AS (
  SELECT customer_id, sum(CASE WHEN is_active THEN 1 ELSE 0 END) > 1 AS multiple_active,
         bool_or(is_active AND end_date IS NOT NULL) AS active_with_end,
         bool_or(NOT is_active AND end_date IS NULL) AS closed_without_end
  FROM customer_dim GROUP BY 1),
o AS (
  SELECT DISTINCT a.customer_id FROM customer_dim a JOIN customer_dim b
    ON a.customer_id = b.customer_id AND a.customer_sk < b.customer_sk
   AND greatest(a.start_date, b.start_date)
       < least(coalesce(a.end_date, TIMESTAMPTZ '9999-12-31 00:00:00+00'), coalesce(b.end_date, TIMESTAMPTZ '9999-12-31 00:00:00+00'))),
x AS (
  SELECT p.customer_id, list_filter([
      CASE WHEN multiple_active THEN 'multiple_active' END,
      CASE WHEN o.customer_id IS NOT NULL THEN 'overlap' END,
      CASE WHEN active_with_end THEN 'active_with_end' END,
      CASE WHEN closed_without_end THEN 'closed_without_end' END], lambda v: v IS NOT NULL) AS problems
  FROM p LEFT JOIN o ON p.customer_id = o.customer_id)
SELECT * FROM x WHERE len(problems) > 0
"""


def customer_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Segment and country changes per customer over its history."""
    return scd2.change_frequency(_dim(spark, root))


CUSTOMER_CHANGE_FREQUENCY_SQL = """
SELECT customer_id, count(*) AS versions,
       CAST(sum(CASE WHEN rn > 1 AND segment IS DISTINCT FROM ps THEN 1 ELSE 0 END) AS BIGINT) AS segment_changes,
       CAST(sum(CASE WHEN rn > 1 AND country IS DISTINCT FROM pc THEN 1 ELSE 0 END) AS BIGINT) AS country_changes
FROM (SELECT *, lag(segment) OVER w AS ps, lag(country) OVER w AS pc, row_number() OVER w AS rn
      FROM customer_dim WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, customer_sk))
GROUP BY customer_id
"""


def scd2_point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the customer version valid on its sale date."""
    return scd2.point_in_time(read_table(spark, root, "fact_lines"), _dim(spark, root))


SCD2_POINT_IN_TIME_JOIN_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS rid FROM fact_lines),
m AS (
  SELECT f.rid, f.sale_id, f.sale_date, f.customer_id, f.total_amount, d.customer_sk, d.segment, d.country,
         row_number() OVER (PARTITION BY f.rid ORDER BY d.start_date DESC NULLS LAST, d.customer_sk DESC NULLS LAST) AS rn
  FROM f LEFT JOIN customer_dim d
    ON d.customer_id = f.customer_id
   AND d.start_date <= timezone('UTC', CAST(f.sale_date AS TIMESTAMP))
   AND (d.end_date IS NULL OR timezone('UTC', CAST(f.sale_date AS TIMESTAMP)) < d.end_date))
SELECT sale_id, sale_date, customer_id, total_amount, customer_sk, segment AS segment_then, country AS country_then
FROM m WHERE rn = 1
"""


def line_upsert_null_unsafe(spark: SparkSession, root: str) -> DataFrame:
    """The batch upsert under plain key equality, to count the itemless copies that each replay adds."""
    return merge.line_upsert_plain_keys(_lines(spark, root), read_table(spark, root, "txn_staging"))


def scd2_null_safe_load(spark: SparkSession, root: str, run_ts: str = "2026-03-01T00:00:00") -> DataFrame:
    """One type-2 load that also closes and renews versions changed to or from NULL."""
    staging = _staging(spark, root)
    out = new_output_dir(spark, "customer_dim_null_safe")
    tables.write_state(scd2.rejected_staging(staging), f"{out}/rejected")
    path = tables.write_state(scd2.load(_dim(spark, root), staging, run_ts, null_safe=True), f"{out}/snapshot")
    return spark.read.schema(DIM_SCHEMA).parquet(path)
