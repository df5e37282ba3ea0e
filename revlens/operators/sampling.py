"""Exact, repeatable sampling, splitting, batching and row numbering.

``sampleBy`` and ``randomSplit`` give approximate sizes, and a window
partitioned only by class would put a whole class into one task. Instead
every row gets a seeded hash of its key, and its rank inside its stratum is
computed in two levels:

1. the first hex digits of the hash pick one of many buckets;
2. rows are counted per (stratum, bucket) -- a small table -- and running
   offsets over the buckets give each bucket's first rank;
3. the rank is that offset plus the row's position inside its bucket,
   ordered by (hash, key).

Each window partition is one bucket of one stratum, so even a class holding
a third of the rows is spread over thousands of tasks. Where ranks only decide
on which side of a few cuts a row falls, just the buckets that contain a cut
are sorted; the others lie on one side as a whole. The result depends only on
the seed and the rows, never on how the input is partitioned.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from revlens.session import ensure_checkpoint_dir
from revlens.sources.tables import value_bytes

# Lookup tables whose values take up to this many bytes are broadcast to their joins.
BROADCAST_MAX_BYTES = 64 << 20
# Rows that a hash bucket should hold at most, on average.
BUCKET_ROWS = 1_000_000

HASH, BUCKET, RANK, STRATUM_SIZE = "_h", "_bucket", "_rank", "_stratum_n"


def seeded_hash(seed: int, purpose: str, keys: list[str | Column]) -> Column:
    """md5 of ``seed:purpose:key...``; a different purpose gives an independent order."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[c.cast("string") for c in cols]))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its values take at most ``max_bytes``; else leave it to a shuffle join."""
    return F.broadcast(df) if value_bytes(df) <= max_bytes else df


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and cut its lineage.

    Used where a result feeds several later jobs (a model's training and
    scoring, a report and its file), so it is computed once and survives
    the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bucket_digits(n_rows: int) -> int:
    """Hex digits of the hash that give buckets of at most ``BUCKET_ROWS`` rows on average, three at least."""
    return max(3, math.ceil(math.log(max(1, n_rows) / BUCKET_ROWS, 16)))


def rank_offsets(df: DataFrame, strata: list[str], keys: list[str], seed: int,
                 purpose: str) -> tuple[DataFrame, DataFrame]:
    """Hash the rows and build the per-(stratum, bucket) offsets table.

    Returns (hashed rows, offsets). The number of buckets grows with the rows
    and does not change their order. The offsets table is computed once and
    checkpointed.
    """
    # Timestamps count by their microseconds: as text they would depend on the session's time zone.
    exact = [F.unix_micros(k) if df.schema[k].dataType == TimestampType() else F.col(k) for k in keys]
    hashed = df.withColumn(HASH, seeded_hash(seed, purpose, exact)).withColumn(
        BUCKET, F.conv(F.substring(HASH, 1, bucket_digits(df.count())), 16, 10).cast("int"))
    counts = hashed.groupBy(*strata, BUCKET).agg(F.count(F.lit(1)).alias("_cnt"))
    by_stratum = Window.partitionBy(*strata)
    running = by_stratum.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(*strata, BUCKET, "_cnt",
                            (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_offset"),
                            F.sum("_cnt").over(by_stratum).alias(STRATUM_SIZE))
    return hashed, materialize(offsets)


def smallest_stratum(offsets: DataFrame) -> int:
    row = offsets.agg(F.min(STRATUM_SIZE)).first()
    return int(row[0]) if row and row[0] is not None else 0


def apply_rank(hashed: DataFrame, offsets: DataFrame, strata: list[str], keys: list[str],
               max_rank: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based within the stratum) and ``_stratum_n``.

    With ``max_rank`` whole buckets that start past it are dropped before
    any sorting, so only rows that can be kept are ranked.
    """
    joined = (hashed.join(broadcast_if_small(offsets), on=[*strata, BUCKET], how="inner")
              .select(*hashed.columns, "_offset", STRATUM_SIZE))
    if max_rank is not None:
        joined = joined.where(F.col("_offset") < F.lit(int(max_rank)))
    order = Window.partitionBy(*strata, BUCKET).orderBy(HASH, *keys)
    return joined.withColumn(RANK, F.col("_offset") + F.row_number().over(order)).drop("_offset", BUCKET, HASH)


def rank_by_cuts(hashed: DataFrame, offsets: DataFrame, strata: list[str], keys: list[str],
                 cuts: list[Column]) -> DataFrame:
    """Add a ``_rank`` that is at most ``c`` exactly where the row's true rank is, for each ``c`` of ``cuts``.

    Rows of buckets that contain a cut get their true rank. All others get
    the first rank of their bucket, without being shuffled or sorted.
    """
    holds_cut = reduce(or_, [(F.col("_offset") < c) & (c < F.col("_offset") + F.col("_cnt")) for c in cuts])
    whole = (hashed.join(broadcast_if_small(offsets.where(~holds_cut)), on=[*strata, BUCKET])
             .withColumn(RANK, F.col("_offset") + 1))
    exact = apply_rank(hashed, offsets.where(holds_cut), strata, keys)
    return exact.union(whole.select(exact.columns))


def ranked(df: DataFrame, strata: list[str], keys: list[str], seed: int, purpose: str,
           max_rank: int | None = None) -> DataFrame:
    """Seeded rank within each stratum (``_rank``) plus the stratum size (``_stratum_n``)."""
    hashed, offsets = rank_offsets(df, strata, keys, seed, purpose)
    return apply_rank(hashed, offsets, strata, keys, max_rank)


def balance(df: DataFrame, strata: list[str], keys: list[str], seed: int = 42,
            purpose: str = "balance") -> DataFrame:
    """Keep exactly m rows of every stratum that occurs, m the smallest stratum's size.

    Rows are chosen without replacement by seeded rank; the stratum columns
    may hold several columns (a composite cell such as category x label).
    """
    hashed, offsets = rank_offsets(df, strata, keys, seed, purpose)
    m = smallest_stratum(offsets)
    out = rank_by_cuts(hashed, offsets.where(F.col("_offset") < m), strata, keys, [F.lit(m)])
    return out.where(F.col(RANK) <= m).drop(RANK, STRATUM_SIZE)


def _cut_points(fractions: dict[str, float]) -> list[tuple[str, Fraction]]:
    total = sum(Fraction(str(f)) for f in fractions.values())
    if total != 1:
        raise ValueError(f"split fractions must sum to 1, got {float(total)}")
    cum, cuts = Fraction(0), []
    for name, f in fractions.items():
        cum += Fraction(str(f))
        cuts.append((name, cum))
    return cuts


def split_ends(n: Column, fractions: dict[str, float]) -> list[Column]:
    """The last rank of each split of ``n`` rows: floor(n * cumulative fraction).

    The fractions are exact rationals, so the cut is exact for any row count
    below 2**46.
    """
    return [F.floor(n.cast("long") * F.lit(cum.numerator) / F.lit(cum.denominator)) for _, cum in _cut_points(fractions)]


def split_label(rank: Column, n: Column, fractions: dict[str, float]) -> Column:
    """Name of the split holding ``rank`` (1-based) among ``n`` rows."""
    return F.coalesce(*[F.when(rank <= end, F.lit(name))
                        for name, end in zip(fractions, split_ends(n, fractions), strict=True)])


def stratified_split(df: DataFrame, strata: list[str], keys: list[str], fractions: dict[str, float],
                     seed: int = 42, purpose: str = "split", column: str = "split_type") -> DataFrame:
    """Disjoint splits keeping each stratum's share: per stratum of n rows split i ends at floor(n * cum_i)."""
    hashed, offsets = rank_offsets(df, strata, keys, seed, purpose)
    out = rank_by_cuts(hashed, offsets, strata, keys, split_ends(F.col(STRATUM_SIZE), fractions))
    return out.withColumn(column, split_label(F.col(RANK), F.col(STRATUM_SIZE), fractions)).drop(
        RANK, STRATUM_SIZE)


def balance_and_split(df: DataFrame, strata: list[str], keys: list[str], fractions: dict[str, float],
                      seed: int = 42, purpose: str = "balance", column: str = "split_type") -> DataFrame:
    """Balance to the smallest stratum (m rows each), then split each stratum's m rows.

    One seeded rank does both: the first m ranks are kept, and their order
    is already a random permutation, so ranks cut at floor(m * cum_i).
    """
    hashed, offsets = rank_offsets(df, strata, keys, seed, purpose)
    m = smallest_stratum(offsets)
    out = rank_by_cuts(hashed, offsets.where(F.col("_offset") < m), strata, keys, split_ends(F.lit(m), fractions))
    kept = out.where(F.col(RANK) <= m)
    return kept.withColumn(column, split_label(F.col(RANK), F.lit(m), fractions)).drop(RANK, STRATUM_SIZE)


def training_batches(df: DataFrame, keys: list[str], size: int, epochs: int, seed: int = 42,
                     max_steps: int | None = None, first_epoch: int = 1) -> DataFrame:
    """Per epoch, reshuffle rows, cut consecutive batches of ``size``, drop the short last one.

    Output: ``epoch``, ``batch_id`` (from 0) and the input columns, for the
    first ``max_steps`` batches of each epoch. Each epoch has its own seeded order.
    """
    n = df.count()
    steps = n // size if max_steps is None else min(n // size, max_steps)
    kept = steps * size
    epochs_col = F.explode(F.sequence(F.lit(first_epoch), F.lit(first_epoch + epochs - 1))).alias("epoch")
    per_epoch = df.select(epochs_col, *df.columns)
    out = ranked(per_epoch, ["epoch"], ["epoch", *keys], seed, "epoch", max_rank=kept)
    return (out.where(F.col(RANK) <= kept)
            .select(F.col("epoch").cast("int").alias("epoch"),
                    F.floor((F.col(RANK) - 1) / size).cast("int").alias("batch_id"), *df.columns))


def dense_ids(df: DataFrame, order_col: str, name: str = "row_id", n_buckets: int | None = None) -> DataFrame:
    """0-based ids without gaps in ``order_col`` order (ties broken arbitrarily).

    Range buckets come from approximate quantiles; unless ``n_buckets`` is
    given, there are enough of them to hold about ``BUCKET_ROWS`` rows each.
    Only their boundaries reach the driver. Rows are counted per bucket,
    offsets are computed on that small table, and the id is the offset plus
    the row's position inside its bucket.
    """
    n_buckets = n_buckets or max(64, math.ceil(df.count() / BUCKET_ROWS))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(b for b in df.approxQuantile(order_col, probs, 0.25 / n_buckets) if b is not None))
    splits = [float("-inf")] + (bounds or [0.0]) + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=order_col, outputCol=BUCKET, handleInvalid="keep")
    bucketed = bucketizer.transform(df).withColumn(BUCKET, F.col(BUCKET).cast("int"))
    counts = bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(BUCKET, (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_offset"))
    joined = bucketed.join(F.broadcast(offsets), BUCKET)
    order = Window.partitionBy(BUCKET).orderBy(order_col)
    return (joined.withColumn(name, F.col("_offset") + F.row_number().over(order) - 1)
            .drop("_offset", BUCKET))
