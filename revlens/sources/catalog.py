"""Catalog work: databases, tables declared over files, partition discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.sources.tables import rebalanced
from revlens.sources.text_files import read_tsv_by_name, tsv_headers


def create_database(spark: SparkSession, name: str, exist_ok: bool = True, location: str | None = None) -> list[str]:
    """Create a namespace (if absent, with ``exist_ok``) and list all namespaces.

    ``location`` places the namespace's folder; without it the session's
    warehouse folder is used.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE {'IF NOT EXISTS ' if exist_ok else ''}`{name}`{where}")
    return [r[0] for r in spark.sql("SHOW DATABASES").collect()]


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType | str,
                   source: str = "csv", mode: str = "ignore", options: dict | None = None,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Declare an external table over existing files.

    ``mode='ignore'`` keeps an existing table, ``'overwrite'`` re-points an
    existing external table (its files are never deleted). Returns the
    table's description.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    if table_exists(spark, name):
        if mode == "ignore":
            return describe_table(spark, name)
        if mode != "overwrite":
            raise ValueError(f"table {name} already exists")
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").collect()
        if kind and kind[0]["data_type"].upper() != "EXTERNAL":
            raise ValueError(f"refusing to replace managed table {name}")
        spark.sql(f"DROP TABLE {name}")
    opts = dict(options or {})
    opts["path"] = path
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    option_sql = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    part_sql = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {source} OPTIONS ({option_sql}){part_sql}")
    return describe_table(spark, name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE {name}")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders found under a partitioned table's location."""
    spark.catalog.recoverPartitions(name)


def run_sql(spark: SparkSession, query: str, database: str | None = None,
            output: str | None = None) -> DataFrame:
    """Run Spark SQL in ``database``; optionally save the result as Parquet at ``output``.

    The session's own current database stays what it was.
    """
    before = spark.catalog.currentDatabase()
    if database:
        spark.catalog.setCurrentDatabase(database)
    try:
        df = spark.sql(query)
    finally:
        spark.catalog.setCurrentDatabase(before)
    if output:
        df.write.mode("errorifexists").parquet(output)
        return spark.read.parquet(output)
    return df


def convert_to_parquet(spark: SparkSession, df: DataFrame, name: str, location: str,
                       partition_by: list[str]) -> DataFrame:
    """Create a partitioned Parquet table from ``df`` unless ``name`` already exists.

    An existing table is left unchanged (the conversion runs once). Rows are
    rebalanced by the partition columns so each task writes to few folders;
    after the write the partition folders are registered in the catalog.
    """
    if table_exists(spark, name):
        return spark.table(name)
    rebalanced(df, *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) "
              f"LOCATION '{location}'")
    recover_partitions(spark, name)
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str, files: str, fmt: str = "parquet") -> DataFrame:
    """Rescan every file under ``files``, add new columns to the table, report removed ones.

    The rescan merges the schemas of all files: Parquet footers, or with
    ``fmt='tsv'`` the headers of gzip tab-separated files, where types of new columns
    are found from their values. Columns found in the
    files but not in the table are added (``ALTER TABLE ADD COLUMNS``);
    columns in the table but in no file are only reported, never dropped.
    Returns (column_name, data_type, change) with change 'added',
    'removed' or 'unchanged'.
    """
    current = spark.table(name).schema
    if fmt == "tsv":
        present = {c for names, _ in tsv_headers(spark, files) for c in names}
        scanned = T.StructType([f for f in read_tsv_by_name(spark, files, current).schema.fields if f.name in present])
    else:
        scanned = spark.read.format(fmt).option("mergeSchema", "true").load(files).schema
    have = {f.name: f for f in current.fields}
    found = {f.name: f for f in scanned.fields}
    added = [f for f in scanned.fields if f.name not in have]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    spark.catalog.refreshTable(name)
    rows = ([(f.name, f.dataType.simpleString(), "unchanged" if f.name in found else "removed")
             for f in current.fields]
            + [(f.name, f.dataType.simpleString(), "added") for f in added])
    return spark.createDataFrame(rows, "column_name string, data_type string, change string")
