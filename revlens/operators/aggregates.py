"""Aggregations that need more than one built-in call: shares, summaries, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def share_by_group(df: DataFrame, key: str, label: str, values: dict[str, object]) -> DataFrame:
    """Percentage of each listed label value among a group's non-null labels.

    ``values`` maps output column to label value; a value that never occurs
    gives 0. Groups without any non-null label are left out.
    """
    counts = [F.count_if(F.col(label) == F.lit(v)).alias(name) for name, v in values.items()]
    agg = df.groupBy(key).agg(F.count(label).alias("_n"), *counts).where(F.col("_n") > 0)
    return agg.select(key, *[(F.lit(100.0) * F.col(name) / F.col("_n")).alias(name) for name in values])


def count_with_total(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per ``key`` plus a grand-total row whose key is null."""
    return df.rollup(key).agg(F.count(F.lit(1)).alias(name))


PERCENTILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def describe_column(df: DataFrame, col: str, percentiles=PERCENTILES) -> DataFrame:
    """Long-format summary: count, mean, std, min, interpolated percentiles, max.

    Exact percentiles keep a count per distinct value, so memory follows the
    number of distinct values rather than rows.
    """
    pct = [float(p) for p in percentiles]
    agg = df.agg(F.count(col).alias("count"),
                 F.avg(col).alias("mean"),
                 F.stddev_samp(col).alias("std"),
                 F.min(col).alias("min"),
                 F.percentile(F.col(col), F.array(*[F.lit(p) for p in pct])).alias("_p"),
                 F.max(col).alias("max"))
    names = ["count", "mean", "std", "min"] + [f"{int(round(p * 100))}%" for p in pct] + ["max"]
    values = ([F.col("count").cast("double"), F.col("mean").cast("double"), F.col("std").cast("double"),
               F.col("min").cast("double")]
              + [F.col("_p")[i].cast("double") for i in range(len(pct))]
              + [F.col("max").cast("double")])
    rows = F.array(*[F.struct(F.lit(n).alias("statistic"), v.alias("value")) for n, v in zip(names, values)])
    return agg.select(F.inline(rows))


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 100,
              lo: int = 0, hi: int = 256) -> DataFrame:
    """Equal-width bins over [lo, hi] for an integer column; last bin closed; outside dropped.

    The bin index is computed in integer arithmetic, ``(v - lo) * bins div (hi - lo)``,
    so values on a bin edge land in the right bin. All bins are returned,
    empty ones with n = 0.
    """
    width = hi - lo
    v = F.col(col).cast("long")
    b = F.least(F.floor((v - lo) * bins / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = (df.where(v.between(lo, hi)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(float(lo)) + F.col("bin") * F.lit(float(width)) / bins).alias("bin_start"),
                    (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(float(width)) / bins).alias("bin_end"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))
