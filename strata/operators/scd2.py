"""Type-2 customer dimension: change detection, the merge changeset, loads, replay and checks.

A load classifies each staged customer once (new, changed or unchanged) with joins on
``customer_id`` and then writes the whole next dimension as a new snapshot. Surrogate keys for new
versions are a hash of ``(customer_id, run_ts)``: stable when a load is rerun, unique while
``run_ts`` increases between loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import instant, utc_date
from strata.schemas import DIM_COLUMNS, DIM_SCHEMA
from strata.session import cut_lineage

STAGED = ["customer_id", "segment", "country", "timestamp"]


def reduce_staging(staging: DataFrame) -> DataFrame:
    """One staged row per non-NULL customer: greatest timestamp, then segment, then country."""
    latest = F.max_by(F.struct(*STAGED), F.struct("timestamp", "segment", "country"))
    return (
        staging.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(latest.alias("_s"))
        .select(*[F.col(f"_s.{c}").alias(c) for c in STAGED])
    )


def rejected_staging(staging: DataFrame) -> DataFrame:
    """Staged rows that cannot be loaded (NULL customer id), with the reason."""
    return staging.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("null_customer_id"))


def _differs(stg: DataFrame, dim: DataFrame, null_safe: bool) -> F.Column:
    if null_safe:
        return ~stg["segment"].eqNullSafe(dim["segment"]) | ~stg["country"].eqNullSafe(dim["country"])
    # Plain SQL inequality: a comparison with NULL on either side is not a difference.
    return F.coalesce((stg["segment"] != dim["segment"]) | (stg["country"] != dim["country"]), F.lit(False))


def _active(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_active"))


def changed_customers(staged: DataFrame, dim: DataFrame, null_safe: bool = False) -> DataFrame:
    """Reduced staged customers with an active dimension row that differs in segment or country."""
    active = _active(dim).select("customer_id", "segment", "country").alias("d")
    s = staged.alias("s")
    on = (F.col("s.customer_id") == F.col("d.customer_id")) & _differs(s, active, null_safe)
    return s.join(active, on, "left_semi").select(*STAGED)


def new_or_changed(staged: DataFrame, dim: DataFrame, null_safe: bool = False) -> DataFrame:
    """Staged customers needing a new active version: ``new`` (no active row) or changed."""
    active_ids = _active(dim).select("customer_id").distinct()
    new = staged.join(active_ids, "customer_id", "left_anti").withColumn("new", F.lit(True))
    changed = changed_customers(staged, dim, null_safe).withColumn("new", F.lit(False))
    return new.unionByName(changed)


def changeset(staged: DataFrame, dim: DataFrame, null_safe: bool = False) -> DataFrame:
    """Merge source: rows that close versions (merge_key set) plus rows to insert (merge_key NULL)."""
    close = changed_customers(staged, dim, null_safe).select(F.col("customer_id").alias("merge_key"), *STAGED)
    insert = new_or_changed(staged, dim, null_safe).select(F.lit(None).cast("string").alias("merge_key"), *STAGED)
    return close.unionByName(insert)


def surrogate_key(customer_id: F.Column, run_ts: F.Column) -> F.Column:
    return F.concat(F.lit("sk-"), F.sha2(F.concat_ws("|", customer_id, F.date_format(run_ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")), 256).substr(1, 32))


def load(dim: DataFrame, staging: DataFrame, run_ts, null_safe: bool = False, random_keys: bool = False) -> DataFrame:
    """The full next dimension after one type-2 load of ``staging`` at ``run_ts``.

    Active rows that differ from their customer's staged values are closed at ``run_ts``; every
    new or changed customer gets one new active version starting at ``run_ts``. All other rows
    are unchanged, so loading the same staging again changes nothing. ``random_keys=True`` draws
    new surrogate keys with ``uuid()`` instead of hashing ``(customer_id, run_ts)``; write such a
    snapshot once, since a recomputation draws other keys.
    """
    ts = instant(run_ts)
    staged = reduce_staging(staging)
    dim = dim.select(*DIM_COLUMNS)
    s = staged.select(
        F.col("customer_id").alias("_sid"), F.col("segment").alias("_sseg"), F.col("country").alias("_scty")
    )
    joined = dim.join(s, dim["customer_id"] == s["_sid"], "left")
    if null_safe:
        differs = ~F.col("_sseg").eqNullSafe(F.col("segment")) | ~F.col("_scty").eqNullSafe(F.col("country"))
    else:
        differs = F.coalesce(
            (F.col("_sseg") != F.col("segment")) | (F.col("_scty") != F.col("country")), F.lit(False)
        )
    close = F.col("is_active") & F.col("_sid").isNotNull() & differs
    next_dim = joined.withColumn("_close", close).select(
        "customer_sk", "customer_id", "segment", "country",
        F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        "start_date",
        F.when(F.col("_close"), ts).otherwise(F.col("end_date")).alias("end_date"),
    )
    inserts = new_or_changed(staged, dim, null_safe).select(
        (F.expr("uuid()") if random_keys else surrogate_key(F.col("customer_id"), ts)).alias("customer_sk"),
        "customer_id", "segment", "country",
        F.lit(True).alias("is_active"), ts.alias("start_date"), F.lit(None).cast("timestamp").alias("end_date"),
    )
    return next_dim.unionByName(inserts).to(DIM_SCHEMA)


def snapshot(dim: DataFrame) -> DataFrame:
    """Current version per customer with at least one active row, plus version counts."""
    order = F.when(F.col("is_active"), F.struct("start_date", "customer_sk"))
    pick = F.max_by(F.struct("customer_sk", "segment", "country", "start_date"), order)
    return (
        dim.groupBy("customer_id")
        .agg(
            pick.alias("_c"),
            F.sum(F.col("is_active").cast("long")).alias("active_versions"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("active_versions") > 0)
        .select(
            "customer_id", "_c.customer_sk", "_c.segment", "_c.country", "_c.start_date",
            "active_versions", "versions",
        )
    )


def _ranged_versions(dim: DataFrame) -> DataFrame:
    """Versions range-partitioned by (customer, start, key), frozen, with their range number.

    A customer with a huge history spans several ranges, so per-customer scans below work on
    (range, customer) pieces and take what they need from earlier pieces from small tables.
    """
    parts = int(dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(
        dim.repartitionByRange(parts, "customer_id", "start_date", "customer_sk").withColumn("_pid", F.spark_partition_id())
    )


def integrity_problems(dim: DataFrame) -> DataFrame:
    """Customers whose history breaks the type-2 rules, with the problems found in order.

    Overlap is found without pairing versions: sorted by start, a non-empty interval overlaps an
    earlier one exactly when it starts before the latest end seen so far for its customer.
    """
    far = F.lit(dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)).cast("timestamp")
    end = F.coalesce(F.col("end_date"), far)
    nonempty = F.col("start_date") < end
    ranged = _ranged_versions(dim).withColumn("_end", F.when(nonempty, end))
    # Latest end of each (range, customer) piece, then of all earlier pieces of that customer.
    pieces = ranged.groupBy("_pid", "customer_id").agg(F.max("_end").alias("_piece_end"))
    earlier = Window.partitionBy("customer_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_pid", "customer_id", F.max("_piece_end").over(earlier).alias("_carry"))
    w = Window.partitionBy("_pid", "customer_id").orderBy("start_date", "customer_sk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = (
        ranged.join(pieces, ["_pid", "customer_id"])
        .withColumn("_prev_end", F.greatest(F.max("_end").over(w), F.col("_carry")))
        .withColumn("_overlap", nonempty & (F.col("start_date") < F.col("_prev_end")))
    )
    per = flagged.groupBy("customer_id").agg(
        (F.sum(F.col("is_active").cast("int")) > 1).alias("multiple_active"),
        F.max(F.coalesce(F.col("_overlap"), F.lit(False))).alias("overlap"),
        F.max(F.col("is_active") & F.col("end_date").isNotNull()).alias("active_with_end"),
        F.max(~F.col("is_active") & F.col("end_date").isNull()).alias("closed_without_end"),
    )
    names = ["multiple_active", "overlap", "active_with_end", "closed_without_end"]
    problems = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in names]))
    return per.select("customer_id", problems.alias("problems")).where(F.size("problems") > 0)


def change_frequency(dim: DataFrame) -> DataFrame:
    """Versions and segment/country changes between consecutive versions, per customer.

    The previous version of the first row of a (range, customer) piece is the last row of the
    previous range when it belongs to the same customer (one row per range, a small table).
    """
    ranged = _ranged_versions(dim)
    order = F.struct("customer_id", "start_date", "customer_sk")
    tails = ranged.groupBy("_pid").agg(F.max_by(F.struct("customer_id", "segment", "country"), order).alias("_tail"))
    before = Window.orderBy("_pid")
    # One row per range partition: a global window over this table is tiny.
    carry = tails.select("_pid", F.lag("_tail").over(before).alias("_carry"))
    w = Window.partitionBy("_pid", "customer_id").orderBy("start_date", "customer_sk")
    first = F.row_number().over(w) == 1
    same = F.coalesce(F.col("_carry.customer_id") == F.col("customer_id"), F.lit(False))
    has_prev = ~first | same
    prev_seg = F.when(first, F.col("_carry.segment")).otherwise(F.lag("segment").over(w))
    prev_cty = F.when(first, F.col("_carry.country")).otherwise(F.lag("country").over(w))
    marked = ranged.join(F.broadcast(carry), "_pid").select(
        "customer_id",
        F.when(has_prev & ~F.col("segment").eqNullSafe(prev_seg), 1).otherwise(0).alias("_s"),
        F.when(has_prev & ~F.col("country").eqNullSafe(prev_cty), 1).otherwise(0).alias("_c"),
    )
    return marked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_s").cast("long").alias("segment_changes"),
        F.sum("_c").cast("long").alias("country_changes"),
    )


def point_in_time(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each sale with the customer version valid at 00:00 UTC of its sale date.

    The version (greatest start, then key) is found once per customer and sale date, of which even
    the busiest customer has few, and then joined to the sales. Nothing after that join needs a
    customer's rows together, so adaptive execution can split those of a dominant one.
    """
    keys = ["sale_id", "sale_date", "customer_id", "total_amount"]
    days = fact.select(F.col("customer_id").alias("_customer"), F.col("sale_date").alias("_day")).where("_customer IS NOT NULL AND _day IS NOT NULL").distinct()
    d = dim.select(F.col("customer_id").alias("_cid"), "customer_sk", "segment", "country", "start_date", "end_date")
    instant = F.timestamp_seconds(F.unix_date("_day").cast("long") * 86_400)
    valid = (
        (F.col("_customer") == F.col("_cid"))
        & (F.col("start_date") <= instant)
        & (F.col("end_date").isNull() | (instant < F.col("end_date")))
    )
    versions = days.join(d, valid).groupBy("_customer", "_day").agg(
        F.max_by(F.struct("customer_sk", "segment", "country"), F.struct("start_date", "customer_sk")).alias("_v")
    )
    same_day = (F.col("customer_id") == F.col("_customer")) & (F.col("sale_date") == F.col("_day"))
    return fact.select(*keys).join(versions, same_day, "left").select(
        *keys,
        F.col("_v.customer_sk").alias("customer_sk"),
        F.col("_v.segment").alias("segment_then"),
        F.col("_v.country").alias("country_then"),
    )


def replay(dim: DataFrame, staging: DataFrame, null_safe: bool = False) -> DataFrame:
    """Apply staged snapshots one UTC day at a time, in date order, each as a type-2 load at next midnight.

    A version ends at the first later day whose values differ from its own, and a day opens a version
    exactly when it ends one or is the first of a customer without any. So no day has to wait for the
    load of the day before. Per customer only the staged days come together, one row for each calendar
    day at most; closed versions take no part, and active ones are joined row by row.
    """
    latest = F.max_by(F.struct("segment", "country"), F.struct("timestamp", "segment", "country"))
    next_midnight = F.timestamp_seconds((F.unix_date("day").cast("long") + 1) * 86_400)
    histories = (
        staging.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("customer_id", utc_date("timestamp").alias("day")).agg(latest.alias("_s"))
        .groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct(next_midnight.alias("at"), "_s.segment", "_s.country"))).alias("days"))
    )

    def ended(version, since=None):
        """When the first day (after ``since``) with other values than ``version`` is loaded."""
        def differs(day):
            if null_safe:
                other = ~day["segment"].eqNullSafe(version["segment"]) | ~day["country"].eqNullSafe(version["country"])
            else:
                other = F.coalesce((day["segment"] != version["segment"]) | (day["country"] != version["country"]), F.lit(False))
            return other if since is None else (day["at"] > since) & other

        return F.get(F.filter("days", differs), 0)["at"]

    is_active = F.coalesce("is_active", F.lit(False))
    dim = dim.select(*DIM_COLUMNS)
    active = dim.where(is_active).join(histories, "customer_id", "left").withColumn("_ended", ended({c: F.col(c) for c in ("segment", "country")}))
    kept = active.withColumn("is_active", F.col("_ended").isNull()).withColumn("end_date", F.coalesce("_ended", "end_date"))
    # Days that end a version of the dimension; NULL for customers without an active one.
    ends = active.groupBy("customer_id").agg(F.collect_set("_ended").alias("_ends"))
    opened = histories.join(ends, "customer_id", "left").withColumn("_ends", F.coalesce("_ends", F.array(F.get("days", 0)["at"])))

    def load_day(versions, day):
        opens = F.array_contains("_ends", day["at"]) | F.exists(versions, lambda v: F.coalesce(v["end_date"] == day["at"], F.lit(False)))
        version = F.struct(day["at"].alias("start_date"), day["segment"].alias("segment"), day["country"].alias("country"), ended(day, day["at"]).alias("end_date"))
        return F.when(opens, F.array_append(versions, version)).otherwise(versions)

    none = F.array().cast("array<struct<start_date: timestamp, segment: string, country: string, end_date: timestamp>>")
    inserted = opened.select("customer_id", F.explode(F.aggregate("days", none, load_day)).alias("_v")).select(
        surrogate_key(F.col("customer_id"), F.col("_v.start_date")).alias("customer_sk"), "customer_id", "_v.segment", "_v.country",
        F.col("_v.end_date").isNull().alias("is_active"), "_v.start_date", "_v.end_date",
    )
    return dim.where(~is_active).unionByName(kept.select(*DIM_COLUMNS)).unionByName(inserted).to(DIM_SCHEMA)
