"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.session import run_dir

# Bits of the filter that keeps rows out of a join.
FILTER_BITS = 1 << 24

# Folders that this process has written, by the table read from them, and those written inside each open scope.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that were
    running, and later joins know the table's real size, so Spark broadcasts
    it only when it is small. Inside :func:`temporary_tables` the table goes when the
    block ends; with ``keep`` it outlives the innermost block.
    """
    path = run_dir(df.sparkSession, f"llm/{name}")
    scopes = _scopes.get()[:-1] if keep else _scopes.get()
    if scopes:
        scopes[-1].append(path)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def _delete(spark: SparkSession, path: str) -> None:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` returned; do nothing for any other table."""
    if path := _folders.pop(table, None):
        _delete(table.sparkSession, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside this block when it ends, also by an error.

    Nothing that is evaluated later may read them; what the block returns goes through ``stored`` with ``keep``.
    """
    made: list[str] = []
    token = _scopes.set((*_scopes.get(), made))
    try:
        yield
    finally:
        _scopes.reset(token)
        for path in made:
            _delete(spark, path)


def filter_slot(column: str) -> Column:
    """The bit of the filter of :func:`likely_among` that stands for a row's value."""
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def likely_among(few: DataFrame, column: str) -> Callable[[pa.Array], pa.Array]:
    """A test of :func:`filter_slot` in workers: true for all values that ``few`` has, and for hardly any others.

    Before a join with ``few`` it spares the work on most rows of a large table. Every worker gets
    the same 2 MB, however many rows ``few`` has.
    """
    parts = (few.select((filter_slot(column) + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part in parts:
        bits[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    known = few.sparkSession.sparkContext.broadcast(bits.ravel())

    def is_set(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array((known.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))
    return is_set


def with_fields(df: DataFrame, **kinds: str) -> StructType:
    """The schema of ``df`` with further fields, given as name and type."""
    schema = StructType(list(df.schema.fields))
    for name, kind in kinds.items():
        schema.add(name, kind)
    return schema
