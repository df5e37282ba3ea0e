"""Delimited text in and out: review TSV exports, quoted CSV, labelled lines.

The readers take an explicit schema so nothing is inferred from a sample,
and the writers keep text exactly (no trimming; quotes doubled), so a value
read back equals the value written.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources.tables import rebalanced

# Null marker of written delimited text, so that a null and an empty text stay apart.
NULL_MARKER = "\\N"

# Options that make Spark's CSV writer and reader exact inverses of each other.
_CSV_ROUND_TRIP = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
}


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True,
             mode: str = "PERMISSIVE", with_file_name: bool = False) -> DataFrame:
    """Tab-separated files (gzip or plain) with one header line each and no quoting.

    Quotes are plain text, an empty field and a bad number both become null
    (use ``mode='FAILFAST'`` to stop instead). Gzip files are not splittable,
    so each file is one task: deliver many files for parallelism.
    """
    df = (spark.read.schema(schema)
          .option("sep", "\t").option("header", str(header).lower())
          .option("quote", "\u0000").option("mode", mode)
          .csv(path))
    if with_file_name:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


# Types that a column of text may stand for, narrowest first.
_NARROWEST = ("int", "bigint", "double", "boolean", "date")


def infer_types(df: DataFrame) -> DataFrame:
    """Give text columns the narrowest type that keeps every value exactly as it is written.

    A column becomes a number, say, only if each value turned into one and back
    gives the same text, so ``007`` and ``1.50`` stay text. Columns without any
    value stay text too. All columns are tried in one pass over the rows.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        return df
    column = {c: F.col(f"`{c}`") for c in texts}
    fits = df.agg(*[F.min(column[c].try_cast(kind).cast("string").eqNullSafe(column[c])) for c in texts for kind in _NARROWEST],
                  *[F.count(column[c]) for c in texts]).first()
    found = {}
    for i, c in enumerate(texts):
        kinds = [k for k, fit in zip(_NARROWEST, fits[i * len(_NARROWEST):], strict=False) if fit]
        if kinds and fits[len(texts) * len(_NARROWEST) + i]:
            found[c] = kinds[0]
    return df.select(*[column[c].cast(found[c]).alias(c) if c in found else F.col(f"`{c}`") for c in df.columns])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             index_col: str | None = None, null_values: list[str] | None = None) -> DataFrame:
    """Quoted CSV with a header; quoted line breaks and doubled quotes are kept.

    An empty field is null and a quoted empty field is empty text. Without a schema the types are
    found by :func:`infer_types`, in an extra pass over the files.
    ``index_col`` names the unnamed leading index column; ``null_values``
    lists extra tokens (such as ``NA``) to read as null. A file whose texts hold
    line breaks cannot be split, so each file is one task.
    """
    reader = spark.read.option("header", "true").option("multiLine", "true")
    for key, value in {**_CSV_ROUND_TRIP, "nullValue": "\u0000", "emptyValue": ""}.items():
        reader = reader.option(key, value)
    df = (reader if schema is None else reader.schema(schema)).csv(path)
    if index_col is not None and "_c0" in df.columns:
        df = df.withColumnRenamed("_c0", index_col)
    if null_values:
        df = _each_text(df, lambda c: F.when(~c.isin(null_values), c))
    return infer_types(df) if schema is None else df


def scan_matching_files(spark: SparkSession, path: str, glob: str, fmt: str = "parquet",
                        schema: T.StructType | str | None = None, recursive: bool = True,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Read only files whose names match ``glob`` and keep each row's file path."""
    reader = spark.read.format(fmt).options(**options or {}).option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).withColumn("source_file", F.col("_metadata.file_path"))


def _each_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def escape_null_marker(df: DataFrame) -> DataFrame:
    """Put one more backslash before texts that would read as the null marker, or as such an escaped text."""
    return _each_text(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))


def unescape_null_marker(df: DataFrame) -> DataFrame:
    """Undo :func:`escape_null_marker` on a table read from delimited text."""
    return _each_text(df, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def _json_arrays(df: DataFrame) -> DataFrame:
    """CSV cannot hold arrays or structs; write them as JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write CSV or TSV without an index column, keeping text exactly.

    Each task writes its own part file, so the write is parallel; with
    ``partition_by`` rows are rebalanced by those columns first. Array
    columns become JSON text.
    """
    out = rebalanced(df, *partition_by) if partition_by else df
    writer = escape_null_marker(_json_arrays(out)).write.mode(mode).option("sep", sep).option("header", str(header).lower())
    for key, value in _CSV_ROUND_TRIP.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """Read back what :func:`write_delimited` wrote."""
    reader = (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
              .option("multiLine", "true"))
    for key, value in _CSV_ROUND_TRIP.items():
        reader = reader.option(key, value)
    return unescape_null_marker(reader.csv(path))


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write one headerless plain-text line per row (no quoting at all)."""
    cols = [column] + list(partition_by or [])
    writer = df.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_splits(df: DataFrame, root: str, column: str = "split_type", sep: str = "\t",
                 header: bool = True) -> None:
    """Write one folder per split value (``<column>=<value>``) in a single parallel pass."""
    write_delimited(df, root, sep=sep, header=header, partition_by=[column])


# How characters that would break a line or a field are written in delivered text; the backslash comes first.
LINE_ESCAPES = {"\\": "\\s", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
EMPTY_TEXT = "\\e"
# Such files have no quoting, and all space belongs to the texts.
TSV_OPTIONS = {"sep": "\t", "header": "true", "quote": "\u0000", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write gzip tab-separated files (``.tsv.gz``) with a header line each and no quoting.

    A null is an empty field and an empty text is ``\\e``; backslashes, tabs and
    line breaks in texts are escaped, so every row is one line.
    """
    def escape(c):
        text = c
        for plain, escaped in LINE_ESCAPES.items():
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return F.when(c == "", EMPTY_TEXT).otherwise(text)
    (_each_text(df, escape).write.mode(mode).options(**TSV_OPTIONS).option("extension", "tsv").option("compression", "gzip").csv(path))


def read_tsv(spark: SparkSession, path: str | list[str], schema: T.StructType, glob: str = "*.tsv.gz",
             stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files in ``path`` that match ``glob``, as :func:`write_tsv` writes them.

    With ``stream`` the result is a stream of the files that are there and of those that
    arrive later. A line that does not fit the schema is an error.
    """
    def unescape(c):
        text = c
        for plain, escaped in reversed(LINE_ESCAPES.items()):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return F.when(c == EMPTY_TEXT, "").otherwise(text)
    reader = spark.readStream if stream else spark.read
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.schema(schema).options(**TSV_OPTIONS).option("pathGlobFilter", glob).option("mode", "FAILFAST").csv(path)
    return _each_text(raw, unescape)


def tsv_headers(spark: SparkSession, path: str, glob: str = "*.tsv.gz") -> list[tuple[list[str], list[str]]]:
    """The different headers of the files in ``path``, each as its column names with the files that have it."""
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
             .where("start = 0").select("value", "file"))

    def first_lines(batches):
        last = None
        for batch in batches:
            files = batch.column("file").dictionary_encode()
            starts = np.flatnonzero(np.diff(files.indices.to_numpy(), prepend=-1))
            new = [i for i in starts.tolist() if i or batch.column("file")[0].as_py() != last]
            last = batch.column("file")[-1].as_py() if len(batch) else last
            yield batch.take(pa.array(new, pa.int64()))

    found = (lines.mapInArrow(first_lines, lines.schema).groupBy("value")
             .agg(F.array_sort(F.collect_list("file")).alias("files")).orderBy(F.col("files")[0]))
    return [(row.value.split("\t"), row.files) for row in found.collect()]


def read_tsv_by_name(spark: SparkSession, path: str, schema: T.StructType | None = None, glob: str = "*.tsv.gz") -> DataFrame:
    """Read files with different headers into one table, matching columns by name.

    A column that a file lacks is null in its rows. Columns that are not in ``schema`` follow
    it, in the order in which files have them, with types found by :func:`infer_types`.
    """
    known = {f.name: f for f in (schema or T.StructType()).fields}
    parts = []
    for names, files in tsv_headers(spark, path, glob):
        parts.append(read_tsv(spark, files, T.StructType([known.get(c, T.StructField(c, T.StringType())) for c in names]), glob))
    if not parts:
        return spark.createDataFrame([], schema or T.StructType())
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    df = df.select(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).cast(f.dataType).alias(c) for c, f in known.items()],
                   *[F.col(f"`{c}`") for c in df.columns if c not in known])
    added = infer_types(df.select(*[F.col(f"`{c}`") for c in df.columns if c not in known]))
    return df.select(*[F.col(f"`{c}`") if c in known else F.col(f"`{c}`").cast(added.schema[c].dataType).alias(c) for c in df.columns])
