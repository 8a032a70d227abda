"""Sales-fact marts: range scans, dashboard totals, revenue trends, customer value and baskets.

Every aggregate here is partial-then-final (map-side combine), so the shuffle carries one row per
group per task, not one per sale. The guest-checkout customer that holds a large share of sales
is therefore harmless to the per-customer aggregates; distinct counts are planned by Spark as an
extra (customer, order) aggregation level, which spreads a hot customer's orders over many tasks.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import instant, month_start, null_columns, utc_date
from strata.session import cut_lineage

FACT_COLUMNS = [
    "sale_id", "sale_date", "customer_id", "region_id", "customer_segment",
    "product_sku", "quantity", "unit_price", "total_amount", "created_at",
]
FACT_REQUIRED = ["sale_id", "sale_date", "customer_id", "region_id", "customer_segment", "product_sku"]


def _as_date(d) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def fact_range_scan(fact: DataFrame, start, end, regions, segments) -> DataFrame:
    """Sales rows with ``start <= sale_date <= end``, a listed region and a listed segment.

    Written as plain predicates so that they reach the scan: on a table partitioned by
    ``sale_date`` the date bounds become PartitionFilters, the rest PushedFilters.
    """
    return fact.where(
        (F.col("sale_date") >= _as_date(start))
        & (F.col("sale_date") <= _as_date(end))
        & F.col("region_id").isin(list(regions))
        & F.col("customer_segment").isin(list(segments))
    ).select(*FACT_COLUMNS)


def fact_region_segment_totals(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Rows, quantity and revenue per (region, segment); NULL keys form their own groups."""
    if start is not None:
        fact = fact.where(F.col("sale_date") >= _as_date(start))
    if end is not None:
        fact = fact.where(F.col("sale_date") <= _as_date(end))
    return fact.groupBy("region_id", "customer_segment").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_amount").alias("revenue"),
    )


def region_names(regions: DataFrame) -> DataFrame:
    """One name per region id from the country lookup."""
    return regions.groupBy("region_id").agg(F.min("region_name").alias("region_name"))


def daily_region_revenue(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue, distinct customers and rows per (sale_date, region), with the region's name."""
    daily = (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date", "region_id")
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("sale_rows"),
        )
    )
    # The lookup is a few rows per region; the join is broadcast by the planner's size check.
    return daily.join(region_names(regions), "region_id", "left").select(
        "sale_date", "region_id", "region_name", "revenue", "customers", "sale_rows"
    )


def segment_revenue_cube(fact: DataFrame) -> DataFrame:
    """Revenue and rows for every grouping set of (region, segment, month), with the grouping bits."""
    return (
        fact.withColumn("month", month_start("sale_date"))
        .cube("region_id", "customer_segment", "month")
        .agg(
            F.grouping_id().cast("int").alias("grouping"),
            F.sum("total_amount").alias("revenue"),
            F.count(F.lit(1)).alias("sale_rows"),
        )
        .select("region_id", "customer_segment", "month", "grouping", "revenue", "sale_rows")
    )


def revenue_month_over_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue per region and its change from the calendar month before."""
    monthly = (
        fact.where(F.col("sale_date").isNotNull() & F.col("region_id").isNotNull())
        .groupBy("region_id", month_start("sale_date").alias("month"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"))
    )
    prev = monthly.select(
        "region_id", F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue")
    )
    out = monthly.join(prev, ["region_id", "month"], "left")
    change = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * 100,
    )
    return out.select("region_id", "month", "revenue", "prev_revenue", change.alias("change_pct"))


def top_products_by_region(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per region (ties by SKU)."""
    per_product = (
        fact.where(F.col("region_id").isNotNull() & F.col("product_sku").isNotNull())
        .groupBy("region_id", "product_sku")
        .agg(
            F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    w = Window.partitionBy("region_id").orderBy(F.col("revenue").desc(), F.col("product_sku").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region_id", F.col("rank").cast("int").alias("rank"), "product_sku", "revenue", "units")
    )


def order_id(sale_id: str = "sale_id") -> F.Column:
    """The transaction part of a sale id (text before the first ':')."""
    return F.when(F.col(sale_id).isNotNull(), F.substring_index(F.col(sale_id), ":", 1))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """First and last sale, distinct orders, revenue and average order value per customer."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.count_distinct(order_id()).alias("orders"),
            F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        )
        .withColumn(
            "avg_order_value",
            F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")),
        )
    )


def min_rank(df: DataFrame, value: str, out: str, descending: bool = False) -> DataFrame:
    """Add ``out`` = 1 + number of rows strictly before this row's value (ties share the lowest rank).

    Distributed: values are first counted per distinct value (a combining aggregate), the distinct
    values are range-partitioned and frozen with a reliable checkpoint, and each range partition
    adds the row count of all lower ranges, which is a table of one number per partition.
    NULL values sort first.
    """
    order = F.col("_v").desc_nulls_first() if descending else F.col("_v").asc_nulls_first()
    counts = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, order).withColumn("_pid", F.spark_partition_id()).transform(cut_lineage)
    totals = ranged.groupBy("_pid").agg(F.sum("_n").alias("_tot"))
    # One row per range partition: a global window over this table is tiny.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranged.join(F.broadcast(offsets), "_pid").select(
        F.col("_v"), (F.lit(1) + F.col("_off") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias(out)
    )
    return df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "inner").drop("_v")


def customer_rfm_scores(fact: DataFrame, as_of="2026-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores (1..5) per customer as of a date."""
    clv = customer_lifetime_value(fact).select(
        "customer_id",
        F.datediff(_as_date(as_of), F.col("last_sale")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    ).transform(cut_lineage)
    n = clv.count()
    scored = min_rank(clv, "recency_days", "_r", descending=True)
    scored = min_rank(scored, "frequency", "_f")
    scored = min_rank(scored, "monetary", "_m")

    def score(r):
        return (F.floor(F.lit(5) * (F.col(r) - 1) / F.lit(n)) + 1).cast("int")

    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"),
    )


def running_customer_spend(fact: DataFrame) -> DataFrame:
    """Daily revenue per customer and its running total over the customer's dates."""
    daily = (
        fact.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("customer_id", "sale_date")
        .agg(F.sum(F.coalesce(F.col("total_amount"), F.lit(0.0))).alias("day_revenue"))
    )
    w = Window.partitionBy("customer_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("day_revenue").over(w))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase month cohort that buys again n months later."""
    active = (
        fact.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_id", month_start("sale_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    joined = active.join(cohorts, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort").cast("int")
    )
    counts = joined.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort", "months_since", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def orphan_fact_customers(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact customers with no dimension row at all: their rows and revenue."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("sale_rows"), F.sum("total_amount").alias("revenue"))
    )
    known = dim.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return per_customer.join(known, "customer_id", "left_anti")


def fact_exact_duplicates(fact: DataFrame) -> DataFrame:
    """Distinct full fact rows stored more than once, with their number of copies."""
    return (
        fact.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def fact_not_null_violations(fact: DataFrame) -> DataFrame:
    """Fact rows with a NULL in a declared NOT NULL column, naming those columns in order."""
    return (
        fact.select(*FACT_COLUMNS, null_columns(FACT_REQUIRED).alias("failed"))
        .where(F.size("failed") > 0)
    )


def approx_distinct_customers_daily(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct buying customers per (sale_date, region)."""
    return (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date", "region_id")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_revenue_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact line counts and approximate revenue quantiles per (region, segment)."""
    qs = F.percentile_approx("total_amount", [0.25, 0.5, 0.9, 0.99], accuracy)
    out = (
        fact.where(F.col("total_amount").isNotNull())
        .groupBy("region_id", "customer_segment")
        .agg(F.count(F.lit(1)).alias("lines"), qs.alias("_q"))
    )
    return out.select(
        "region_id", "customer_segment", "lines",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q90", "q99"])],
    )


def product_pair_cooccurrence(fact: DataFrame, min_baskets: int = 20) -> DataFrame:
    """SKU pairs bought in the same transaction in at least ``min_baskets`` baskets, with support and lift.

    A pair can only reach the threshold if both SKUs do, so baskets are first pruned to frequent
    SKUs (a combining count); only then are pairs formed within each basket and counted.
    """
    items = (
        fact.where(F.col("product_sku").isNotNull() & F.col("sale_id").isNotNull())
        .select(order_id().alias("basket"), F.col("product_sku").alias("sku"))
        .distinct()
    )
    sku_counts = items.groupBy("sku").agg(F.count(F.lit(1)).alias("n_sku"))
    n_baskets = items.select("basket").distinct().count()
    frequent = sku_counts.where(F.col("n_sku") >= min_baskets)
    kept = items.join(frequent.select("sku"), "sku", "left_semi")
    a = kept.select("basket", F.col("sku").alias("sku_a"))
    b = kept.select("basket", F.col("sku").alias("sku_b"))
    pairs = (
        a.join(b, "basket")
        .where(F.col("sku_a") < F.col("sku_b"))
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    ca = frequent.select(F.col("sku").alias("sku_a"), F.col("n_sku").alias("n_a"))
    cb = frequent.select(F.col("sku").alias("sku_b"), F.col("n_sku").alias("n_b"))
    n = F.lit(float(n_baskets))
    return (
        pairs.join(ca, "sku_a").join(cb, "sku_b")
        .select(
            "sku_a", "sku_b", "baskets",
            (F.col("baskets") / n).alias("support"),
            (F.col("baskets") * n / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )


def current_segment_totals(fact: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Sales, customers, quantity and revenue per (sale date, region, current segment of the customer).

    Sales are first added up per date, region and customer, so a customer with a large share of all
    sales joins as few rows; and as a customer has one current segment, those rows count customers.
    """
    per_customer = fact.groupBy("sale_date", "region_id", "customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), F.sum("total_amount").alias("revenue")
    )
    segments = current_customers.select("customer_id", F.upper(F.trim("segment")).alias("segment"))
    return per_customer.join(segments, "customer_id", "left").groupBy("sale_date", "region_id", "segment").agg(
        F.sum("sales").alias("sales"), F.count("customer_id").alias("customers"),
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"),
    )


def fact_sales_build(lines: DataFrame, regions: DataFrame, run_ts, freeze: bool = False) -> tuple[DataFrame, DataFrame]:
    """Sales fact rows from warehouse lines, and the rows quarantined for a NULL required column.

    One line per (transaction, SKU): the latest ingested, then the largest quantity and price.
    Region comes from the country lookup (trimmed, upper-cased code); the segment is normalised.
    Returns ``(fact, quarantined)``; quarantined rows carry ``failed``, the NULL column names.
    ``freeze=True`` materialises the checked rows once, so writing both outputs (and the range
    sampling of a sorted layout) does not recompute the build.
    """
    # Later columns only make exact ties deterministic.
    order = ["ingested_at", "item_qty", "item_unit_price", "timestamp", "customer_id", "customer_segment", "customer_country"]
    pick = F.max_by(F.struct(*lines.columns), F.struct(*order))
    latest = (
        lines.where(F.col("item_sku").isNotNull())
        .groupBy("transaction_id", "item_sku")
        .agg(pick.alias("_l"))
        .select("_l.*")
    )
    codes = regions.select(F.col("country_code").alias("_code"), F.col("region_id"))
    # Country codes are unique two-letter values, so the lookup has at most 26 * 26 rows.
    joined = latest.join(F.broadcast(codes), F.upper(F.trim(F.col("customer_country"))) == F.col("_code"), "left")
    built = joined.select(
        F.concat_ws(":", "transaction_id", "item_sku").alias("sale_id"),
        utc_date("timestamp").alias("sale_date"),
        "customer_id",
        F.col("region_id").cast("long").alias("region_id"),
        F.upper(F.trim(F.col("customer_segment"))).alias("customer_segment"),
        F.col("item_sku").alias("product_sku"),
        F.col("item_qty").alias("quantity"),
        F.col("item_unit_price").alias("unit_price"),
        (F.col("item_qty") * F.col("item_unit_price")).alias("total_amount"),
        instant(run_ts).alias("created_at"),
    )
    checked = built.withColumn("failed", null_columns(FACT_REQUIRED))
    if freeze:
        checked = cut_lineage(checked)
    fact = checked.where(F.size("failed") == 0).drop("failed")
    quarantined = checked.where(F.size("failed") > 0)
    return fact, quarantined


CURVE_BITS = 8


def _curve_rank(fact: DataFrame, column: str) -> DataFrame:
    """``_value, _rank``: each value's place in order, spread over ``CURVE_BITS`` bits."""
    values = fact.select(F.col(column).alias("_value")).distinct()
    ordered = values.withColumn("_share", F.percent_rank().over(Window.orderBy("_value")))
    return ordered.select("_value", F.floor(F.col("_share") * (2**CURVE_BITS - 1)).cast("long").alias("_rank"))


def on_curve(fact: DataFrame, columns: tuple[str, str] = ("region_id", "customer_segment")) -> DataFrame:
    """``fact`` with ``_curve``, its place on a Z-order curve over two columns of few distinct values.

    The bits of both ranks alternate, so neighbours on the curve are near in both columns.
    """
    out = fact
    for column in columns:
        ranks = _curve_rank(fact, column).toDF(f"_value_{column}", f"_rank_{column}")
        out = out.join(ranks, F.col(column).eqNullSafe(F.col(f"_value_{column}")), "left").drop(f"_value_{column}")
    bit = lambda column, i: F.shiftleft(F.shiftright(F.col(f"_rank_{column}"), i).bitwiseAND(F.lit(1)), 2 * i + columns.index(column))
    bits = [bit(column, i) for i in range(CURVE_BITS) for column in columns]
    return out.withColumn("_curve", reduce(lambda a, b: a + b, bits)).drop(*[f"_rank_{column}" for column in columns])


def fact_layout(fact: DataFrame) -> DataFrame:
    """Rows arranged for a ``sale_date``-partitioned write whose files each hold few regions and few segments.

    Within a day rows follow a Z-order curve, so that a filter on the segment alone skips files as well as one on the
    region. Range partitioning on the curve and the sale spreads a hot day, region and segment over several tasks.
    Inside a file rows are sorted by region and segment.
    """
    dealt = on_curve(fact).repartitionByRange("sale_date", "_curve", "sale_id").drop("_curve")
    return dealt.sortWithinPartitions("sale_date", "region_id", "customer_segment")


def enforce_not_null(fact: DataFrame) -> DataFrame:
    """Fail the write if a declared NOT NULL column holds a NULL; fill created_at only when absent."""
    if "created_at" not in fact.columns:
        fact = fact.withColumn("created_at", F.current_timestamp())
    guarded = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {c}"))).otherwise(F.col(c)).alias(c)
        if c in FACT_REQUIRED else F.col(c)
        for c in FACT_COLUMNS
    ]
    return fact.select(*guarded)
