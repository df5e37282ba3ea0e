"""Pre-training label bias metrics per facet value.

Formulas follow Das et al., "Fairness Measures for Machine Learning in
Finance" (2021). Group d holds the rows with the facet value, group a all
other rows; n is a row count, q the share of positive labels and P the
distribution over (positive, not positive). Logarithms are natural; a term
with P_a = 0 is 0; KL is null when P_d = 0 < P_a; a metric that needs an
empty group is null.

Everything is computed from one grouped count per facet value (and per
group value for CDDL), never from row-level data on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.sampling import materialize

ALL_METRICS = ("CI", "DPL", "KL", "JS", "LP", "TVD", "KS")


def _term(p: Column, q: Column) -> Column:
    """p * ln(p / q), 0 when p = 0, null when q = 0 < p."""
    return F.when(p == 0, F.lit(0.0)).when(q == 0, F.lit(None)).otherwise(p * F.log(p / q))


def _kl(pa: list[Column], pd: list[Column]) -> Column:
    total = F.lit(0.0)
    for a, d in zip(pa, pd):
        total = total + _term(a, d)
    return total


def metric_columns(n_a: Column, n_d: Column, pos_a: Column, pos_d: Column,
                   dist_a: list[Column] | None = None, dist_d: list[Column] | None = None) -> dict[str, Column]:
    """Column expressions of every metric from the group counts.

    By default P is the distribution over (positive, not positive); pass
    per-label counts ``dist_a`` and ``dist_d`` to use all label values.
    """
    q_a = F.when(n_a > 0, pos_a / n_a)
    q_d = F.when(n_d > 0, pos_d / n_d)
    if dist_a is None:
        pa = [q_a, 1 - q_a]
        pd = [q_d, 1 - q_d]
    else:
        pa = [F.when(n_a > 0, c / n_a) for c in dist_a]
        pd = [F.when(n_d > 0, c / n_d) for c in dist_d]
    m = [(a + d) / 2 for a, d in zip(pa, pd)]
    diffs = [F.abs(a - d) for a, d in zip(pa, pd)]
    return {
        "CI": F.when(n_a + n_d > 0, (n_a - n_d) / (n_a + n_d)),
        "DPL": q_a - q_d,
        "KL": _kl(pa, pd),
        "JS": 0.5 * _kl(pa, m) + 0.5 * _kl(pd, m),
        "LP": F.sqrt(sum((x * x for x in diffs), F.lit(0.0))),
        "TVD": 0.5 * sum(diffs, F.lit(0.0)),
        "KS": F.greatest(*diffs),
    }


def _listed(spark, values: list, dtype) -> DataFrame:
    """The requested facet values as a one-column frame (size bounded by the caller's list)."""
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("_f", dtype, True)]))


def _as_rows(df: DataFrame, metrics: dict[str, Column], keep: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(name).alias("metric"), col.cast("double").alias("value"))
                    for name, col in metrics.items()])
    return df.select(*keep, F.inline(arr))


def bias_report(df: DataFrame, facet: str, positive: Column, facet_values: list | None = None,
                methods: tuple[str, ...] = ALL_METRICS, group: str | None = None, label: str | None = None,
                label_values: list | None = None) -> DataFrame:
    """Chosen metrics for every facet value (or the listed ones): (facet_value, metric, value).

    ``positive`` is a boolean column; a null counts as not positive. With
    ``label`` and ``label_values`` the distribution metrics (KL, JS, LP,
    TVD, KS) use the distribution over those label values instead of
    (positive, not positive). With ``group`` the conditional demographic
    disparity (CDDL) is added.
    """
    pos = F.coalesce(positive, F.lit(False))
    spark = df.sparkSession
    values = list(label_values or []) if label is not None else []
    per_label = [F.count_if(F.col(label) == F.lit(v)).alias(f"_l{i}") for i, v in enumerate(values)]
    # One row per facet value, computed once and shared by the totals and the report.
    counts = materialize(df.groupBy(F.col(facet).alias("_f")).agg(F.count(F.lit(1)).alias("_n"),
                                                                  F.count_if(pos).alias("_p"), *per_label))
    count_cols = ["_n", "_p"] + [f"_l{i}" for i in range(len(values))]
    totals = counts.agg(*[F.sum(c) for c in count_cols]).first()
    total = {c: int(totals[i] or 0) for i, c in enumerate(count_cols)}
    if facet_values is not None:
        counts = _listed(spark, facet_values, counts.schema["_f"].dataType).join(counts, "_f", "left").na.fill(
            0, count_cols)
    n_d, p_d = F.col("_n"), F.col("_p")
    n_a, p_a = F.lit(total["_n"]) - n_d, F.lit(total["_p"]) - p_d
    dist_d = [F.col(f"_l{i}") for i in range(len(values))] or None
    dist_a = [F.lit(total[f"_l{i}"]) - F.col(f"_l{i}") for i in range(len(values))] or None
    cols = metric_columns(n_a, n_d, p_a, p_d, dist_a, dist_d)
    report = _as_rows(counts, {m: cols[m] for m in methods}, [F.col("_f").cast("string").alias("facet_value")])
    if group is None:
        return report
    return report.unionByName(cddl(df, facet, pos, group, facet_values, total["_n"]))


def cddl(df: DataFrame, facet: str, positive: Column, group: str, facet_values: list | None,
         n_all: int) -> DataFrame:
    """Conditional demographic disparity in labels, per facet value.

    For each group value g (null is a value): DD_g is d's share of g's
    non-positive rows minus its share of g's positive rows (0 for an empty
    denominator); CDDL is the sum of n_g * DD_g over n.
    """
    cell = df.groupBy(F.col(group).alias("_g"), F.col(facet).alias("_f")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(positive).alias("_p"))
    g = Window.partitionBy("_g")
    shares = cell.select(
        "_f",
        F.sum("_n").over(g).alias("_ng"),
        (F.col("_n") - F.col("_p")).alias("_neg"), F.col("_p").alias("_pos"),
        F.sum(F.col("_n") - F.col("_p")).over(g).alias("_neg_g"),
        F.sum("_p").over(g).alias("_pos_g"))
    dd = (F.when(F.col("_neg_g") > 0, F.col("_neg") / F.col("_neg_g")).otherwise(0.0)
          - F.when(F.col("_pos_g") > 0, F.col("_pos") / F.col("_pos_g")).otherwise(0.0))
    per = shares.groupBy("_f").agg(F.sum(F.col("_ng") * dd).alias("_s"))
    if facet_values is not None:
        per = _listed(df.sparkSession, facet_values, per.schema["_f"].dataType).join(per, "_f", "left").na.fill(
            0.0, ["_s"])
    value = F.when(F.lit(n_all) > 0, F.col("_s") / F.lit(n_all))
    return per.select(F.col("_f").cast("string").alias("facet_value"), F.lit("CDDL").alias("metric"),
                      value.cast("double").alias("value"))
