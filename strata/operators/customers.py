"""Customer profiles: what the dimension, sales, web events and support questions hold on each customer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.marts import customer_lifetime_value
from strata.operators.scd2 import snapshot


def customer_profiles(dim: DataFrame, fact: DataFrame, events: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per customer id in any of the tables, with zero counts and NULL values where a table lacks it.

    Each table is reduced to one row per customer before the rows meet, so no table multiplies
    another's figures and a customer with a large share of the rows costs no more than any other.
    Events of anonymous visitors belong to nobody.
    """
    web = events.groupBy("customer_id").agg(
        F.count_distinct("event_id").alias("events"), F.max("event_time").alias("last_event")
    )
    asked = questions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("questions"),
        F.max_by("content", F.struct("asked_at", "question_id")).alias("last_question"),
    )
    parts = [
        dim.select("customer_id").distinct(),
        snapshot(dim).select("customer_id", "segment", "country"),
        customer_lifetime_value(fact).select("customer_id", "orders", "revenue", "last_sale"),
        web,
        asked,
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def only(name: str, default=None) -> F.Column:  # at most one part has a value
        value = F.max(name)
        return (value if default is None else F.coalesce(value, F.lit(default))).alias(name)

    return together.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        only("segment"), only("country"), only("orders", 0), only("revenue", 0.0), only("last_sale"),
        only("events", 0), only("last_event"), only("questions", 0), only("last_question"),
    )
