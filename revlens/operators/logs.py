"""Metric time series from training log lines, and picking the best trial."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Metric name -> regular expression whose first group captures the logged value.
VALIDATION_METRICS = {
    "validation:loss": r"val_loss: ([0-9.]+)",
    "validation:accuracy": r"val_acc: ([0-9.]+)",
}


def extract_log_metrics(logs: DataFrame, definitions: dict[str, str] | None = None,
                        keys: tuple[str, ...] = ("job_name", "event_ts"), message: str = "message",
                        dedupe: bool = True) -> DataFrame:
    """One row per (log line, metric) whose pattern matches with a numeric capture.

    Lines matching no pattern are dropped before exact duplicate lines are
    removed, so only candidate lines are shuffled. The value is the first
    match, as logged; a capture that is not a number gives no row.
    """
    defs = VALIDATION_METRICS if definitions is None else definitions
    any_match = None
    for pattern in defs.values():
        m = F.col(message).rlike(pattern)
        any_match = m if any_match is None else (any_match | m)
    lines = logs.where(any_match)
    if dedupe:
        lines = lines.dropDuplicates()
    pairs = F.array(*[F.struct(F.lit(name).alias("metric_name"),
                               F.regexp_extract(F.col(message), pattern, 1).alias("_raw"))
                      for name, pattern in defs.items()])
    return (lines.select(*keys, F.inline(pairs))
            .select(*keys, "metric_name", F.expr("try_cast(_raw AS DOUBLE)").alias("value"))
            .where(F.col("value").isNotNull()))


def last_value_per(df: DataFrame, key: str, time: str, value: str, name: str) -> DataFrame:
    """Value at the latest ``time`` per ``key``; the largest value breaks a tie.

    A max over (time, value) structs, aggregated map-side before the shuffle.
    """
    return df.groupBy(key).agg(F.max(F.struct(F.col(time), F.col(value))).getField(value).alias(name))


def best_per_group(df: DataFrame, group: str, objective: str, tie_break: str, columns: list[str]) -> DataFrame:
    """Row with the highest non-null ``objective`` per group; smallest ``tie_break`` wins ties.

    A min over (-objective, tie_break, columns...) structs: one aggregation,
    combined map-side, no window and no per-group gathering.
    """
    rest = [c for c in columns if c not in (group, objective, tie_break)]
    packed = F.struct((-F.col(objective)).alias("_neg"), F.col(tie_break).alias(tie_break),
                      F.col(objective).alias(objective), *[F.col(c) for c in rest])
    best = (df.where(F.col(objective).isNotNull()).groupBy(group).agg(F.min(packed).alias("_b")))
    return best.select(group, *[F.col("_b").getField(c).alias(c) for c in columns if c != group])
