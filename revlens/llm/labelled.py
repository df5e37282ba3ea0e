"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored


def fold(folds: int, column: str = "doc_id") -> Column:
    """A document's fold, by the CRC-32 of its id as text; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents outside the held-out fold.

    The sample goes by a hash of the id, so it is the same in every run. Its
    bound is what allows sending the chosen labels to all tasks. Ids that are
    null or labelled twice with different values are left out.
    """
    chosen = (labels.where(F.col(target).isin(0, 1) & (fold(folds) != held_out))
              .groupBy("doc_id").agg(F.min(target).alias("label"), F.max(target).alias("most")).where("label = most")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "label"))
    return docs.select("doc_id", "text").join(F.broadcast(stored(chosen, "labels")), "doc_id").select("doc_id", "text", "label")
