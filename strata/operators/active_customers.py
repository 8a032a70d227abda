"""Distinct customers over any range of days from one mergeable sketch per sale date and region.

A sketch (HyperLogLog) takes a few kilobytes whatever the number of sales. Merging sketches is the union
of their customers, so repeated rows and the order in which days arrive change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**13 registers: a standard error of some 1.2% after merging.
SKETCH_BITS = 13
SUMMARY_SCHEMA = "sale_date date, region_id bigint, customers binary"
WINDOW_DAYS = 28


def daily_summaries(fact: DataFrame) -> DataFrame:
    """``sale_date, region_id, customers``: the sketch of the customers who bought that day. Rows without a date are left out."""
    dated = fact.where(F.col("sale_date").isNotNull())
    return dated.groupBy("sale_date", "region_id").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def _union(sketches: str = "customers") -> Column:
    return F.hll_union_agg(sketches).alias("customers")


def merge_summaries(summaries: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored summaries with the sales of ``fact`` added, still one per sale date and region."""
    return summaries.unionByName(daily_summaries(fact)).groupBy("sale_date", "region_id").agg(_union())


def _counted(merged: DataFrame) -> DataFrame:
    return merged.withColumn("customers", F.hll_sketch_estimate("customers"))


def customers_between(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """``region_id, customers``: about how many customers bought from ``start`` to ``end``, both included."""
    return _counted(summaries.where(F.col("sale_date").between(start, end)).groupBy("region_id").agg(_union()))


def rolling_customers(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``day, region_id, customers``: about how many customers were active in the ``days`` days up to each day.

    Each day from the first to the last sale date of any region counts on which the region has a sale in that window.
    """
    last = summaries.agg(F.max("sale_date")).first()[0]
    reaches = F.sequence("sale_date", F.least(F.date_add("sale_date", days - 1), F.lit(last).cast("date")))
    spread = summaries.select(F.explode(reaches).alias("day"), "region_id", "customers")
    return _counted(spread.groupBy("day", "region_id").agg(_union()))
