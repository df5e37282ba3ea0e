"""Whitening of embeddings: leading principal components, each scaled to a variance of one.

Vectors are whole numbers (embeddings in fixed point), so sums over all of them
are exact and do not depend on how Spark divides the rows. Only sums as wide as
one vector reach the driver. There the spectrum of the covariance is sliced: how
many pivots of a shifted matrix's LDL' factors are positive says how many
eigenvalues lie above the shift. These counts isolate each leading eigenvalue and
certify its number; Rayleigh quotient iteration finds it and its vector.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import with_fields

EPS = np.finfo(float).eps
EXACT = 2**53  # whole numbers up to here are exact in double precision


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDL' with symmetric pivoting.

    Pivots are single entries or blocks of two (Bunch and Kaufman), which keeps
    the factors bounded for indefinite matrices too. A block has one eigenvalue
    of either sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        column = np.abs(a[1:, 0])
        r = 1 + int(column.argmax()) if len(column) else 0
        most = column[r - 1] if r else 0.0
        bound = (1 + 17**0.5) / 8
        pivot, pair = 0, False
        if abs(a[0, 0]) < bound * most:
            rest = np.abs(a[r])
            rest[r] = 0
            if abs(a[0, 0]) * rest.max() >= bound * most**2:
                pass
            elif abs(a[r, r]) >= bound * rest.max():
                pivot = r
            else:
                pair = True
        if pair:
            order = [0, r, *(k for k in range(1, len(a)) if k != r)]
            a = a[np.ix_(order, order)]
            above += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            if pivot:
                order = [pivot, *(k for k in range(len(a)) if k != pivot)]
                a = a[np.ix_(order, order)]
            above += a[0, 0] > 0
            a = a[1:, 1:] - np.outer(a[1:, 0], a[1:, 0] / a[0, 0]) if a[0, 0] else a[1:, 1:]
    return above


def rayleigh_iteration(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to the columns of ``found``."""
    size = len(matrix)
    scale = np.abs(matrix).sum(axis=1).max()
    vector = np.random.default_rng(size).normal(size=size)
    best = (np.inf, shift, vector)
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 4 * EPS * scale) * np.eye(size), vector)
        for _ in range(2):
            vector -= found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error < best[0]:
            best = (error, value, vector.copy())
        elif step > 5:
            break
        if step > 1:  # two steps with the given shift first, so that the nearest eigenvalue leads
            shift = value
        if error <= EPS * scale:
            break
    return best[1], best[2]


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out. Equal ones
    get vectors at right angles to one another. The largest entry of each vector
    is positive.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + size * EPS)
    least = size * EPS * top
    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(most, size, eigenvalues_above(matrix, least) if top else 0) + 1):
        low, high = least, top  # more than number - 1 eigenvalues above low, fewer than number above high
        while True:
            middle = (low + high) / 2
            if eigenvalues_above(matrix, middle) >= number:
                low = middle
            else:
                high = middle
            tied = high - low <= 8 * least
            if not tied and (high - low > top / 64 or eigenvalues_above(matrix, low) != number):
                continue
            value, vector = rayleigh_iteration(matrix, (low + high) / 2, vectors)
            margin = 4 * least
            if (eigenvalues_above(matrix, value - margin) >= number > eigenvalues_above(matrix, value + margin)) or tied:
                break
        values.append(value)
        vectors = np.column_stack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def matrix_of(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists are all equally long."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def vector_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors have the most frequent length (of equally frequent ones the greater), and their exact sums."""
    def run(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(lengths):
                rows = matrix_of(batch.column("vector").filter(pa.array(lengths == size)))
                total[size] = total.get(size, 0) + np.append(rows.sum(axis=0), len(rows))
        for size, sums in total.items():
            yield pa.RecordBatch.from_pydict({"size": np.full(size + 1, size, np.int64), "place": np.arange(size + 1), "total": sums})
    sums = (vectors.select("vector").mapInArrow(run, "size long, place long, total long")
            .groupBy("size", "place").agg(F.sum("total").alias("total")))
    found = (sums.groupBy("size").agg(F.max_by("total", "place").alias("n"), F.array_sort(F.collect_list(F.struct("place", "total"))).alias("sums"))
             .orderBy(F.desc("n"), F.desc("size")).limit(1).collect())
    return (found[0].n, np.array([s.total for s in found[0].sums[:-1]])) if found else (0, np.zeros(0, np.int64))


def summed_products(rows: DataFrame, width: int) -> np.ndarray:
    """Add up symmetric matrices that tasks give as ``cell`` (row * width + column) and ``value``."""
    cells = rows.groupBy("cell").agg(F.sum("value").cast("double").alias("value")).toPandas()
    out = np.zeros(width * width)
    out[cells["cell"]] = cells["value"]
    out = out.reshape(width, width)
    return np.triu(out) + np.triu(out, 1).T


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance of whole-number vectors, divisor ``n``.

    Products are taken around the mean rounded to whole numbers, so they stay
    small and exact; the rest of the mean, half a unit at most, is put right at the end.
    """
    width = len(sums)
    center = np.rint(sums / n).astype(np.int64)
    upper = np.flatnonzero(np.triu(np.ones((width, width), bool)).ravel())

    def run(batches):
        total = np.zeros((width, width), np.int64)
        for batch in batches:
            apart = (matrix_of(batch.column("vector")) - center).astype(float)
            step = int(EXACT // max(1, np.abs(apart).max(initial=0) ** 2))
            if not step:
                raise ValueError("the components of the vectors are too far apart for exact products")
            for k in range(0, len(apart), step):
                total += (apart[k: k + step].T @ apart[k: k + step]).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": upper, "value": total.ravel()[upper]})

    products = vectors.select("vector").mapInArrow(run, "cell long, value long").withColumn("value", F.col("value").cast("decimal(38,0)"))
    rest = (sums - n * center) / n
    return summed_products(products, width) / n - np.outer(rest, rest)


def squared_deviations(apart: np.ndarray, n: int, rest: np.ndarray) -> pa.Array:
    """The sum over dimensions of (n * x - S) ** 2 for each vector, exactly."""
    most = n * int(np.abs(apart).max(initial=0)) + int(np.abs(rest).max(initial=0))
    if most**2 * apart.shape[1] < 2**63:
        return pa.array(((n * apart - rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum((n * x - s) ** 2 for x, s in zip(row, rest.tolist(), strict=True))) for row in apart.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on the leading components of their covariance, each scaled to a variance of one.

    ``vectors`` has ``vec_id`` and an array of longs ``vector``. Returns a row for
    each vector and ``component`` (from 1, by falling variance):

    - ``whitened``: the vector's place along it, from the mean, in standard deviations
    - ``explained``: the component's share of the total variance
    - ``deviation``: sum over dimensions of (n * x - S) ** 2, with ``n`` vectors and their sum S
    - ``identity_error``: how far the covariance of all whitened rows is from the identity

    Vectors that are null, empty or hold nulls take no part and return no rows, and
    neither do vectors of another length than the most frequent one (of equally frequent
    ones the greatest). Repeated rows count each time. Directions without
    variance give no component, so a single vector or equal vectors return no rows.
    Other columns are ignored.
    """
    usable = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    usable = usable.where(F.forall("vector", F.isnotnull) & (F.size("vector") > 0))
    schema = with_fields(usable.select("vec_id"), component="integer", n="long", deviation="decimal(38,0)",
                         whitened="double", explained="double", identity_error="double")
    n, sums = vector_sums(usable)
    usable = usable.where(F.size("vector") == len(sums))
    spread = covariance(usable, n, sums) if n else np.zeros((0, 0))
    values, axes = leading_components(spread, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    center = np.rint(sums / n).astype(np.int64)
    rest = sums - n * center
    scaled, share, count = axes / np.sqrt(values), values / np.trace(spread), len(values)

    def project(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        apart = matrix_of(column) - center
        return apart, (apart - rest / n) @ scaled

    def measure(batches):
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            white = np.column_stack([project(batch.column("vector"))[1], np.ones(len(batch))])
            total += white.T @ white
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    products = summed_products(usable.select("vector").mapInArrow(measure, "cell long, value double"), count + 1) / n
    error = float(np.abs(products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1]) - np.eye(count)).max())

    def run(batches):
        for batch in batches:
            apart, white = project(batch.column("vector"))
            row, many = np.repeat(np.arange(len(batch)), count), len(batch) * count
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(many, n)), squared_deviations(apart, n, rest).take(pa.array(row)), pa.array(white.ravel()),
                 pa.array(np.tile(share, len(batch))), pa.array(np.full(many, error))], schema.names)

    return usable.mapInArrow(run, schema)
