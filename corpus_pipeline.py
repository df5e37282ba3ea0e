"""Turn raw documents into packed training sequences.

Each stage works on all that the stage before it kept, and returns the columns of
the documents; only packing returns pieces of token sequences. A null text counts as
empty: no stage rejects it, and packing gives it its end token. Rows with a null or a repeated
``doc_id`` are documents like others, but a decision on an id holds for all its rows, and
none is ever taken on a null id. Other columns are carried along and may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.jaccard import near_duplicates
from revlens.llm.labelled import labelled_sample
from revlens.llm.leaks import leaked_items
from revlens.llm.packing import pack_documents
from revlens.llm.repeats import remove_repeats
from revlens.llm.storage import discard, stored
from revlens.llm.toxicity import MOST_LABELLED, score_toxicity, train_toxicity
from revlens.sources.tables import read_table

TOXIC_SCORE = 0.5


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among the rejected; rows without one stay."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def set_aside(docs: DataFrame) -> DataFrame:
    """Rename all columns but the id and the text, so that no column that an operation adds can clash with them."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"_{c}" for c in docs.columns])


def bring_back(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return result.select(*[F.col(c if c in ("doc_id", "text") else f"_{c}").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, going by the labelled ones among them. A tie is rejected."""
    labels = read_table(spark, sf_dir, "labels")
    sample = stored(labelled_sample(docs, labels, "toxic", folds=1, held_out=-1, most=MOST_LABELLED), "toxicity_sample")
    scored = score_toxicity(set_aside(docs), train_toxicity(sample))
    return bring_back(scored.where(F.col("score") < TOXIC_SCORE), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id. Texts without words are no copies of one another."""
    return without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too, and drop documents that consist of nothing else."""
    cut = remove_repeats(set_aside(docs)).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("_n_chars"))
    return bring_back(cut.withColumn("_n_chars", length) if "n_chars" in docs.columns else cut, docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item, copied or edited."""
    return without(docs, leaked_items(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces. What a stage wrote goes once the next one has used it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
        discard(before)
    return docs
