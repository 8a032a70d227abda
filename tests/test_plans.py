"""Physical-plan checks and properties that must hold however the input is partitioned."""

from strata.operators import marts
from tests.oracle import canon


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    df = marts.fact_region_segment_totals(spark.read.parquet(f"{sf001}/fact_lines.parquet"))
    plan = _plan(df)
    assert "ReadSchema: struct<region_id:bigint,customer_segment:string,quantity:bigint,total_amount:double>" in plan


def _rows(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def test_replay_creates_at_most_one_active_row(spark, sf001):
    from strata.operators import scd2

    dim = spark.read.parquet(f"{sf001}/customer_dim.parquet")
    staging = spark.read.parquet(f"{sf001}/customer_staging.parquet")
    out = scd2.replay(dim, staging)
    new_sks = out.join(dim.select("customer_sk"), "customer_sk", "left_anti")
    per_customer = new_sks.where("is_active").groupBy("customer_id").count()
    assert per_customer.where("count > 1").count() == 0
    # Versions created by the replay do not overlap in time.
    rows = new_sks.select("customer_id", "start_date", "end_date").collect()
    by = {}
    for r in rows:
        by.setdefault(r.customer_id, []).append((r.start_date, r.end_date))
    for spans in by.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2
