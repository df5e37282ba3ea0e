"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored, temporary_tables


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``root``. Nulls and links of a node with itself are ignored, and a node
    without links is absent from the result.

    Each pass hangs every node below its smallest neighbour, follows those
    pointers to their ends by doubling, and replaces each tree by its root.
    At least half of the nodes that still have links go in each pass.
    Neighbours are combined before they are shuffled, so a node with very
    many links is no hot key.
    """
    with temporary_tables(links.sparkSession):
        links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "links")
        roots = None
        while roots is None or not links.isEmpty():
            parents = (links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("root")),
                                                      F.struct(F.col("b").alias("node"), F.col("a").alias("root"))))
                                    .alias("x")).select("x.*")
                       .groupBy("node").agg(F.min("root").alias("root"))
                       .select("node", F.least("node", "root").alias("root"), F.lit(True).alias("moved")))
            parents = stored(parents, "parents")
            while not parents.where("moved and node <> root").isEmpty():
                above = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
                parents = stored(parents.join(above, "root").select("node", F.col("next").alias("root"),
                                                                    (F.col("next") != F.col("root")).alias("moved")),
                                 "parents")
            parents = parents.select("node", "root")
            if roots is None:
                roots = parents
            else:
                up = parents.select(F.col("node").alias("root"), F.col("root").alias("top"))
                roots = stored(roots.join(up, "root", "left")
                               .select("node", F.coalesce("top", "root").alias("root")), "roots")
            side = {c: parents.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab"}
            links = stored(links.join(side["a"], "a").join(side["b"], "b").where("root_a <> root_b")
                           .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                           .distinct(), "links")
        return stored(roots, "components", keep=True)
