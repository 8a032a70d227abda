"""Reports and quality rules over the warehouse table of transaction lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import MICROS_PER_DAY, failed_rules, micros_between, month_start, seconds_between, utc_date
from strata.schemas import LINE_COLUMNS, LINE_KEY


def normal_country(c: str = "customer_country") -> F.Column:
    return F.upper(F.trim(F.col(c)))


def line_date_counts(lines: DataFrame) -> DataFrame:
    """Lines per UTC event date; NULL timestamps form the NULL date."""
    return lines.groupBy(utc_date("timestamp").alias("event_date")).agg(F.count(F.lit(1)).alias("lines"))


def late_line_report(lines: DataFrame) -> DataFrame:
    """Lines ingested more than a day after their transaction, per (ingest date, event date)."""
    late = lines.where(
        F.col("timestamp").isNotNull() & (micros_between("ingested_at", "timestamp") > MICROS_PER_DAY)
    )
    return late.groupBy(
        utc_date("ingested_at").alias("ingest_date"), utc_date("timestamp").alias("event_date")
    ).agg(F.count(F.lit(1)).alias("lines"))


def ingest_lag_percentiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event date: lines, approximate p50/p95/p99 of ingestion lag (s) and exact late lines."""
    lagged = lines.where(F.col("timestamp").isNotNull()).select(
        utc_date("timestamp").alias("event_date"), seconds_between("ingested_at", "timestamp").alias("lag")
    )
    out = lagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        F.sum(F.when(F.col("lag") > 86_400, 1).otherwise(0)).cast("long").alias("late_lines"),
    )
    return out.select(
        "event_date", "lines",
        F.col("_p")[0].alias("p50_s"), F.col("_p")[1].alias("p95_s"), F.col("_p")[2].alias("p99_s"),
        "late_lines",
    )


def unknown_country_lines(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines whose country matches no country code, per raw value, and whether it is a country name."""
    codes = regions.select(F.col("country_code").alias("_code")).distinct()
    names = regions.select(F.lower(F.col("country_name")).alias("_name")).distinct()
    unknown = lines.join(codes, normal_country() == F.col("_code"), "left_anti")
    counted = unknown.groupBy("customer_country").agg(F.count(F.lit(1)).alias("lines"))
    matched = counted.join(names, F.lower(F.trim(F.col("customer_country"))) == F.col("_name"), "left")
    return matched.select("customer_country", "lines", F.col("_name").isNotNull().alias("maps_by_name"))


def duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """Keys (NULL-safe) held by several rows, and whether those rows agree apart from ingested_at."""
    others = [c for c in LINE_COLUMNS if c != "ingested_at"]
    return (
        lines.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*others)).alias("_variants"))
        .where(F.col("rows") > 1)
        .select(*LINE_KEY, "rows", (F.col("_variants") == 1).alias("identical"))
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Transactions per (source app, number of distinct SKUs)."""
    per_txn = lines.groupBy("transaction_id").agg(
        F.count_distinct("item_sku").alias("lines"),
        F.max_by("meta_source_app", F.struct("ingested_at", "item_sku", "meta_source_app")).alias("app"),
    )
    return per_txn.groupBy("app", "lines").agg(F.count(F.lit(1)).alias("transactions"))


def source_app_monthly_mix(lines: DataFrame) -> DataFrame:
    """Monthly transactions per source app and their share of the month's transactions."""
    tx = (
        lines.where(F.col("timestamp").isNotNull())
        .select("transaction_id", F.col("meta_source_app").alias("app"), month_start(utc_date("timestamp")).alias("month"))
        .distinct()
    )
    per_app = tx.groupBy("month", "app").agg(F.count(F.lit(1)).alias("transactions"))
    per_month = tx.groupBy("month").agg(F.count_distinct("transaction_id").alias("_all"))
    return per_app.join(per_month, "month").select(
        "month", "app", "transactions", (F.col("transactions") / F.col("_all")).alias("share")
    )


def landed_line_states(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed lines (one per key, with their ``feed``) per feed and UTC month by how the line table holds them.

    ``missing``: no row has the key. ``up_to_date``: a row of the key has the same quantity and
    price. ``stale``: the rest. Both lookups hold a key or version once, so repeated rows do not count.
    """
    version = [*LINE_KEY, "item_qty", "item_unit_price"]
    keys = lines.select(*[F.col(c).alias(f"_{c}") for c in LINE_KEY]).distinct().withColumn("held", F.lit(True))
    versions = lines.select(*[F.col(c).alias(f"_v_{c}") for c in version]).distinct().withColumn("same", F.lit(True))
    states = (
        landed.join(versions, [F.col(c).eqNullSafe(F.col(f"_v_{c}")) for c in version], "left")
        .join(keys, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE_KEY], "left")
    )
    held, same = F.col("held").isNotNull(), F.col("same").isNotNull()
    return states.groupBy("feed", month_start(utc_date("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(~held).alias("missing"),
        F.count_if(held & ~same).alias("stale"),
        F.count_if(same).alias("up_to_date"),
    )


def customer_staging_build(lines: DataFrame) -> DataFrame:
    """Each customer's latest segment and country, taken from the latest line."""
    order = F.struct("timestamp", "transaction_id", "ingested_at", "item_sku", "customer_segment", "customer_country")
    latest = F.max_by(F.struct("customer_segment", "customer_country", "timestamp"), order)
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(latest.alias("_l"))
        .select(
            "customer_id",
            F.col("_l.customer_segment").alias("segment"),
            F.col("_l.customer_country").alias("country"),
            F.col("_l.timestamp").alias("timestamp"),
        )
    )


def line_quality_rules(codes: DataFrame) -> list[tuple[str, F.Column]]:
    """The quality rules in order; item rules hold trivially for itemless lines."""
    itemless = F.col("item_sku").isNull()
    tests = [
        F.col("customer_id").isNotNull(), F.col("timestamp").isNotNull(), F.col("_code").isNotNull(),
        itemless | (F.col("item_qty") > 0), itemless | (F.col("item_unit_price") >= 0),
    ]
    return list(zip(QUALITY_RULES, tests))


def line_quality_split(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Every line with the names of the rules it fails and whether it is valid."""
    codes = regions.select(F.col("country_code").alias("_code")).distinct()
    tagged = lines.join(codes, normal_country() == F.col("_code"), "left")
    return tagged.select(
        *LINE_COLUMNS, failed_rules(line_quality_rules(codes)).alias("failed")
    ).withColumn("valid", F.size("failed") == 0)


QUALITY_RULES = ["has_customer", "has_timestamp", "known_country", "positive_qty", "priced"]
QUALITY_COLUMNS = ["transaction_id", "item_sku", "ingested_at", "failed", "valid"]
