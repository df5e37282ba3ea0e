"""An offline feature table: Parquet with a record id and an event time.

The table is an ordinary catalog table; its record-id and event-time
columns are recorded as table properties. Ingest is an append after a
schema check and a null-key check, so a repeated call appends again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID_PROPERTY = "feature.record_id"
EVENT_TIME_PROPERTY = "feature.event_time"


def feature_table_create(spark: SparkSession, name: str, schema: T.StructType, record_id: str,
                         event_time: str, location: str) -> DataFrame:
    """Create the feature table if absent (an existing one is loaded unchanged)."""
    missing = [c for c in (record_id, event_time) if c not in schema.fieldNames()]
    if missing:
        raise ValueError(f"feature table schema lacks {missing}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}' "
              f"TBLPROPERTIES ('{RECORD_ID_PROPERTY}' = '{record_id}', '{EVENT_TIME_PROPERTY}' = '{event_time}')")
    return spark.table(name)


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def feature_ingest(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append records after checking their schema against the table and that no record id is null."""
    table = spark.table(name)
    expected = [(f.name, f.dataType) for f in table.schema.fields]
    got = [(f.name, f.dataType) for f in df.schema.fields]
    if expected != got:
        raise ValueError(f"records do not match feature table {name}: {got} != {expected}")
    record_id = _properties(spark, name).get(RECORD_ID_PROPERTY)
    if record_id is None:
        raise ValueError(f"{name} is not a feature table")
    if df.where(F.col(record_id).isNull()).limit(1).count() > 0:
        raise ValueError(f"null {record_id} in records for {name}")
    df.write.insertInto(name)


def feature_query(spark: SparkSession, name: str, split: str, k: int | None = 5,
                  split_column: str = "split_type") -> DataFrame:
    """Records of one split (``k`` of them, or all when ``k`` is None)."""
    out = spark.table(name).where(F.col(split_column) == split)
    return out.limit(k) if k is not None else out


def feature_label_counts(spark: SparkSession, name: str, label: str = "sentiment") -> DataFrame:
    """Stored records per label value."""
    return spark.table(name).groupBy(label).agg(F.count(F.lit(1)).alias("count_reviews"))
