"""Data quality: analyzers, constraint checks, metric history and column profiles.

Metric definitions follow Schelter et al., "Automating Large-Scale Data
Quality Verification" (VLDB 2018). All analyzers of a run become aggregate
expressions of a single ``agg``, so a suite costs one scan of the table.
An undefined metric is null, and a constraint on a null metric fails.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, MapType, StructType, TimestampType

from revlens.sources.tables import read_existing


@dataclass(frozen=True)
class Analyzer:
    entity: str
    instance: str
    name: str
    value: Column


def _rows() -> Column:
    return F.count(F.lit(1))


def size() -> Analyzer:
    return Analyzer("Dataset", "*", "Size", _rows().cast("double"))


def completeness(col: str) -> Analyzer:
    return Analyzer("Column", col, "Completeness", F.try_divide(F.count(col), _rows()).cast("double"))


def approx_count_distinct(col: str, log_size: int = 14) -> Analyzer:
    """Estimate from a sketch of ``2**log_size`` registers; 14 keeps it within about 2%."""
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, log_size)), F.lit(0))
    return Analyzer("Column", col, "ApproxCountDistinct", estimate.cast("double"))


def mean(col: str) -> Analyzer:
    return Analyzer("Column", col, "Mean", F.avg(col).cast("double"))


def minimum(col: str) -> Analyzer:
    return Analyzer("Column", col, "Minimum", F.min(col).cast("double"))


def maximum(col: str) -> Analyzer:
    return Analyzer("Column", col, "Maximum", F.max(col).cast("double"))


def compliance(name: str, predicate: str | Column) -> Analyzer:
    """Share of all rows meeting ``predicate``; a null predicate does not meet it."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return Analyzer("Column", name, "Compliance", F.try_divide(F.count_if(pred), _rows()).cast("double"))


def correlation(a: str, b: str) -> Analyzer:
    """Pearson correlation over rows where both are non-null; null when undefined."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return Analyzer("Multicolumn", f"{a},{b}", "Correlation", value)


def analyze(df: DataFrame, analyzers: list[Analyzer]) -> DataFrame:
    """Run all analyzers in one aggregation; long format (entity, instance, name, value)."""
    aggs = [a.value.alias(f"_m{i}") for i, a in enumerate(analyzers)]
    rows = F.array(*[F.struct(F.lit(a.entity).alias("entity"), F.lit(a.instance).alias("instance"),
                              F.lit(a.name).alias("name"), F.col(f"_m{i}").alias("value"))
                     for i, a in enumerate(analyzers)])
    return df.agg(*aggs).select(F.inline(rows))


@dataclass(frozen=True)
class Constraint:
    label: str
    metric: Column
    assertion: Callable[[Column], Column]


@dataclass
class Check:
    name: str
    level: str
    constraints: list[Constraint] = field(default_factory=list)

    def has_size(self, assertion, label: str) -> Check:
        self.constraints.append(Constraint(label, _rows().cast("double"), assertion))
        return self

    def has_min(self, col: str, assertion, label: str) -> Check:
        self.constraints.append(Constraint(label, F.min(col).cast("double"), assertion))
        return self

    def has_max(self, col: str, assertion, label: str) -> Check:
        self.constraints.append(Constraint(label, F.max(col).cast("double"), assertion))
        return self

    def is_complete(self, col: str) -> Check:
        self.constraints.append(Constraint(f"complete({col})", completeness(col).value, lambda m: m == 1.0))
        return self

    def is_contained_in(self, col: str, values: list[str]) -> Check:
        """Every non-null value is one of ``values`` (compared exactly)."""
        pred = F.col(col).isNull() | F.col(col).isin(*values)
        label = f"{col} in ({','.join(values)})"
        self.constraints.append(Constraint(label, compliance(label, pred).value, lambda m: m == 1.0))
        return self


def verify(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate every constraint of every check in one aggregation.

    Returns (check, level, constraint, status, value, check_status); a
    check's status is 'Success' when all its constraints succeed, else its level.
    """
    aggs, entries = [], []
    i = 0
    for chk in checks:
        oks = []
        for c in chk.constraints:
            name = f"_v{i}"
            aggs.append(c.metric.alias(name))
            oks.append((c, name, F.coalesce(c.assertion(F.col(name)), F.lit(False))))
            i += 1
        passed = F.lit(True)
        for _, _, ok in oks:
            passed = passed & ok
        check_status = F.when(passed, F.lit("Success")).otherwise(F.lit(chk.level))
        for c, name, ok in oks:
            entries.append(F.struct(F.lit(chk.name).alias("check"), F.lit(chk.level).alias("level"),
                                    F.lit(c.label).alias("constraint"),
                                    F.when(ok, F.lit("Success")).otherwise(F.lit("Failure")).alias("status"),
                                    F.col(name).alias("value"), check_status.alias("check_status")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def save_metrics(metrics: DataFrame, path: str, result_key_ms: int, dataset_date: str) -> None:
    """Store one run's metrics under its epoch-millisecond key.

    The history is Parquet partitioned by ``result_key``; rewriting a key
    replaces only that key's partition, so a retried run does not duplicate rows.
    """
    (metrics.select(F.lit(dataset_date).alias("dataset_date"), "entity", "instance", "name", "value",
                    F.lit(int(result_key_ms)).cast("long").alias("result_key"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("result_key").parquet(path))


def add_to_history(metrics: DataFrame, path: str) -> DataFrame:
    """Append the metrics that the history at ``path`` lacks, and return the whole history.

    A metric is known by its ``result_key``, entity, instance and name. One
    that is stored already isn't stored again, unless only its failure (a null value) was.
    """
    spark = metrics.sparkSession
    known_by = ["result_key", "entity", "instance", "name"]
    new = metrics.groupBy(*known_by).agg(F.max("dataset_date").alias("dataset_date"), F.max("value").alias("value"))
    old = read_existing(spark, path)
    if old is not None:
        same = reduce(and_, [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in known_by])
        no_news = F.col("o.value").isNotNull() | F.col("n.value").isNull()
        new = new.alias("n").join(old.alias("o"), same & no_news, "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def load_metrics(history: DataFrame, before_ms: int | None = None,
                 analyzers: list[tuple[str, str]] | None = None) -> DataFrame:
    """Successful metrics up to ``before_ms`` (inclusive) for the listed (instance, name) pairs."""
    out = history.where(F.col("value").isNotNull())
    if before_ms is not None:
        out = out.where(F.col("result_key") <= int(before_ms))
    if analyzers:
        cond = None
        for instance, name in analyzers:
            c = (F.col("instance") == instance) & (F.col("name") == name)
            cond = c if cond is None else (cond | c)
        out = out.where(cond)
    return out.dropDuplicates(["result_key", "entity", "instance", "name"])


NUMERIC_TYPES = ("int", "bigint", "smallint", "tinyint", "double", "float")


def short_value(df: DataFrame, name: str) -> Column:
    """The column's value as at most 32 bytes that differ exactly where the values do; null stays null.

    Values of 32 bytes or more become their SHA-256 digest, so that counting
    distinct values does not shuffle long texts.
    """
    ref, kind = F.col(f"`{name}`"), df.schema[name].dataType
    if isinstance(kind, TimestampType):
        ref = F.unix_micros(ref)  # as text it would depend on the session's time zone
    elif isinstance(kind, (FloatType, DoubleType)):
        ref = ref + F.lit(0).cast(kind)  # zero has one sign
    elif isinstance(kind, (ArrayType, MapType, StructType)):
        ref = F.when(ref.isNotNull(), F.to_json(F.struct(ref)))
    data = ref if isinstance(kind, BinaryType) else ref.cast("string").cast("binary")
    return F.when(F.octet_length(data) < 32, data).otherwise(F.unhex(F.sha2(data, 256)))


def distinct_values(df: DataFrame) -> DataFrame:
    """For each column with values its ``place`` in the table, ``n_values`` (not null) and ``n_distinct``.

    Each value is a narrow row of its own while values are grouped, so a task
    needs memory for the values it holds and not for a whole row of columns each.
    """
    values = F.posexplode(F.array(*[short_value(df, c) for c in df.columns])).alias("place", "value")
    return (df.select(values).where("value is not null").groupBy("place", "value").agg(F.count("*").alias("n"))
            .groupBy("place").agg(F.sum("n").alias("n_values"), F.count("*").alias("n_distinct")))


def profile(df: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """Rows, nulls, exact distinct non-null values and (for numeric columns) min, max, mean."""
    nums = set(numeric if numeric is not None else
               [f.name for f in df.schema.fields if f.dataType.simpleString() in NUMERIC_TYPES])
    none = F.lit(None).cast("double")
    rows = []
    for i, c in enumerate(df.columns):
        low, high, mean = [f(F.col(f"`{c}`")).cast("double") if c in nums else none for f in (F.min, F.max, F.avg)]
        rows.append(F.struct(F.lit(i).alias("place"), F.lit(c).alias("column_name"), _rows().alias("n_rows"),
                             low.alias("min_value"), high.alias("max_value"), mean.alias("mean")))
    known = F.coalesce("n_values", F.lit(0))
    return (df.agg(F.array(*rows).alias("_columns")).select(F.inline("_columns")).join(distinct_values(df), "place", "left")
            .select("column_name", "n_rows", (F.col("n_rows") - known).alias("n_nulls"),
                    F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "min_value", "max_value", "mean"))
