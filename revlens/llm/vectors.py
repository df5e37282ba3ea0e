"""Near-duplicate embeddings by cosine, with 8-bit products deciding most pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.storage import stored
from revlens.sources.tables import read_table

BLOCK_VECTORS = 8192
TILE_VECTORS = 1024
LEVELS = 127
# Covers the rounding of double-precision sums in the bounds themselves.
ROUNDING = 1e-9


class Block:
    """Vectors of one block: as given, as unit vectors rounded to 8 bits, and how far rounding moved each."""

    def __init__(self, nodes: np.ndarray, weights: np.ndarray, vectors: np.ndarray):
        self.nodes, self.weights = nodes, weights
        self.vectors = vectors.astype(np.float64)
        # Scaling by the largest component first keeps squares of extreme values finite.
        self.vectors /= np.abs(self.vectors).max(axis=1, keepdims=True)
        self.vectors /= np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))[:, None]
        self.scale = np.abs(self.vectors).max(axis=1) / LEVELS
        codes = np.rint(self.vectors / self.scale[:, None])
        self.error = np.sqrt(((self.vectors - codes * self.scale[:, None]) ** 2).sum(axis=1)) + ROUNDING
        # Products of 8-bit codes are whole numbers that these types add up exactly.
        self.codes = codes.astype(np.int8).astype(np.float32 if vectors.shape[1] * LEVELS**2 < 2**24 else np.float64)


def linked(x: Block, y: Block, rows: slice, cols: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one tile whose cosine is at least ``threshold``.

    With u = s * q + e for each unit vector, the product of the codes misses
    the cosine by at most |e_x| + |e_y| * (1 + |e_x|). Pairs that this bound
    rules out are left; all others are computed in double precision.
    """
    product = x.codes[rows] @ y.codes[cols].T
    ex, ey, sx, sy = x.error[rows], y.error[cols], x.scale[rows], y.scale[cols]
    slack = ex.max() + ey.max() * (1 + ex.max())
    least = (threshold - slack) / (sx.max() * sy.max() if threshold > slack else sx.min() * sy.min())
    i, j = np.nonzero(product >= np.floor(least))
    near = product[i, j] * sx[i] * sy[j] >= threshold - (ex[i] + ey[j] * (1 + ex[i]))
    i, j = i[near] + rows.start, j[near] + cols.start
    cosine = np.concatenate([np.einsum("ij,ij->i", x.vectors[i[k: k + 65536]], y.vectors[j[k: k + 65536]])
                             for k in range(0, max(len(i), 1), 65536)])
    return i[cosine >= threshold], j[cosine >= threshold]


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair ``a``, ``b``; every entry of ``roots`` points to the least place of its tree."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(ra[apart], rb[apart]), np.minimum(ra[apart], rb[apart]))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def compare_blocks(x: Block, y: Block | None, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two blocks, or within ``x`` if ``y`` is None.

    Returns the linked nodes, for each a node of the group that these links
    make, and the summed weight of its direct partners.
    """
    other = x if y is None else y
    shift = 0 if y is None else len(x.nodes)
    roots = np.arange(len(x.nodes) + (0 if y is None else len(y.nodes)))
    partners = np.zeros(len(roots), dtype=np.int64)
    for low in range(0, len(x.nodes), TILE_VECTORS):
        for left in range(low if y is None else 0, len(other.nodes), TILE_VECTORS):
            i, j = linked(x, other, slice(low, low + TILE_VECTORS), slice(left, left + TILE_VECTORS), threshold)
            if y is None:
                i, j = i[i < j], j[i < j]
            if len(i):
                partners += np.bincount(i, other.weights[j], len(roots)).astype(np.int64)
                partners += np.bincount(j + shift, x.weights[i], len(roots)).astype(np.int64)
                merge(roots, i, j + shift)
    has = np.flatnonzero(partners)
    nodes = x.nodes if y is None else np.concatenate([x.nodes, y.nodes])
    return nodes[has], nodes[roots[has]], partners[has]


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them.

    ``vectors`` has a long ``vec_id`` and an array ``embedding``. Returns one
    row per input row: ``vec_id``, ``n_links`` (other vectors linked with it
    directly), ``component_id`` (smallest ``vec_id`` that links reach) and
    ``kept`` (whether it is that one). Vectors that are null, empty or zero, or
    have null or infinite components, link with nothing, and neither do vectors
    of different length. Rows without a ``vec_id`` come back unlinked and
    are not compared. Other columns are ignored.

    Equal vectors are compared once, weighted by their number. All others
    are dealt to blocks of bounded size, and each pair of blocks is one small
    unit of work. Its result has one row per linked vector at most, so a large
    group of near copies never appears as a list of pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    whole = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.exists(whole, lambda v: v != 0)
              & F.forall(whole, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = vectors.select("vec_id", F.when(usable, whole).alias("vector"))
    rows = rows.select("vec_id", "vector", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("node"))
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.first("vector").alias("vector"), F.count("*").alias("weight")))
    nodes = stored(nodes.withColumn("size", F.size("vector")), "vectors")
    blocks = max(1, -(-nodes.count() // (BLOCK_VECTORS * 7 // 8)))
    dealt = nodes.withColumn("block", F.pmod("node", F.lit(blocks)))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    pairs = (dealt.select("*", other)
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other"))

    def compare(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        node, weight, block = (table.column(c).to_numpy() for c in ("node", "weight", "block"))
        matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        low, high = (table.column(c)[0].as_py() for c in ("low", "high"))
        sides = [Block(node[block == b], weight[block == b], matrix[block == b]) for b in sorted({low, high}) if (block == b).any()]
        if len(sides) == 2 or low == high:
            found = compare_blocks(sides[0], sides[1] if len(sides) == 2 else None, threshold)
        else:
            found = [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("a", "b", "partners"), map(pa.array, found), strict=True)))

    links = stored(pairs.groupBy("size", "low", "high").applyInArrow(compare, "a long, b long, partners long"), "vector_links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))
    facts = (nodes.select("node", "weight").join(counts, "node", "left")
             .join(connected_components(links), "node", "left")
             .select("node", (F.coalesce("partners", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("root")))
    placed = stored(rows.select("vec_id", "node").join(facts, "node", "left").drop("node"), "placed_vectors")
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return (placed.join(smallest, "root", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)
