"""Quality gate: named rules over a DataFrame, splitting rows into valid ones and dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.columns import failed_rules


class QualityError(RuntimeError):
    """More rows fail the quality rules than a load may have; ``counts`` has how many fail each."""

    def __init__(self, counts: dict[str, int], rows: int, failed: int):
        super().__init__(f"{failed} of {rows} rows fail the quality rules: {counts}")
        self.counts = counts


def quality_split(df: DataFrame, rules: dict[str, Column] | list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(valid, dead)``: rows passing every rule, and the others with ``failed`` (rule names in order).

    A rule whose test is NULL fails. Both outputs come from one tagged projection, so a caller
    that caches or checkpoints it reads the input once.
    """
    named = list(rules.items()) if isinstance(rules, dict) else list(rules)
    tagged = df.withColumn("failed", failed_rules(named))
    return tagged.where(F.size("failed") == 0).drop("failed"), tagged.where(F.size("failed") > 0)


def write_gated(tagged: DataFrame, path: str, rules: list[str], most_failed: float = 1.0) -> dict[str, int]:
    """Write ``tagged`` once, valid rows under ``valid=true`` and dead letters under ``valid=false`` of a new ``path``.

    ``tagged`` has ``failed``, the names of the ``rules`` that each row fails. Rows and failures are counted while they
    are written; returns how many rows fail each rule. If more than ``most_failed`` of all rows fail, that is an
    error, and the caller must not publish what lies at ``path``.
    """
    seen = Observation()
    valid = F.size("failed") == 0
    counts = [F.count_if(F.array_contains("failed", rule)).alias(rule) for rule in rules]
    watched = tagged.withColumn("valid", valid).observe(seen, F.count(F.lit(1)).alias("_rows"), F.count_if(~valid).alias("_failed"), *counts)
    watched.write.mode("errorifexists").partitionBy("valid").parquet(path)
    found = {name: int(n) for name, n in seen.get.items()}
    rows, failed = found.pop("_rows"), found.pop("_failed")
    if failed > most_failed * rows:
        raise QualityError(found, rows, failed)
    return found
