"""Text jobs over the apparel reviews: word tokens, n-gram counts, subword encoding, labelled lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import is_known_rating, to_sentiment
from revlens.functions.text import WORD_TOKEN_PATTERN, tokenize, with_label_prefix
from revlens.operators import sampling
from revlens.operators.text_features import encode_text, ngram_counts
from revlens.session import run_dir
from revlens.sources.tables import read_table
from revlens.sources.text_files import write_lines

LABELLED_SPLIT = {"train": 0.9, "validation": 0.1}

# The word-token rule as a DuckDB expression (the pattern is valid RE2 as well).
_DUCK_TOKENS = ("regexp_extract_all(replace(replace(lower(review_text), ',', ''), '\"', ''), '"
                + WORD_TOKEN_PATTERN.replace("'", "''") + "')")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, comma- and quote-free word tokens joined by single spaces."""
    return read_table(spark, data_dir, "clothing_reviews").select("row_index", tokenize("review_text").alias("tokens"))


TOKENIZE_WORDS_SQL = f"""
SELECT row_index, array_to_string({_DUCK_TOKENS}, ' ') AS tokens FROM clothing_reviews
"""


def word_ngram_features(spark: SparkSession, data_dir: str, n: int = 3, min_count: int = 2) -> DataFrame:
    """Corpus counts of word 1..n-grams after removing words seen fewer than ``min_count`` times."""
    df = read_table(spark, data_dir, "clothing_reviews").where(F.col("review_text").isNotNull())
    return ngram_counts(df, "row_index", "review_text", n, min_count)


WORD_NGRAM_FEATURES_SQL = f"""
WITH toks AS (
  SELECT row_index, {_DUCK_TOKENS} AS t FROM clothing_reviews WHERE review_text IS NOT NULL),
flat AS (SELECT row_index, unnest(t) AS tok, unnest(range(1, len(t) + 1)) AS pos FROM toks),
vocab AS (SELECT tok FROM flat GROUP BY tok HAVING count(*) >= 2),
kept AS (
  SELECT row_index, list(tok ORDER BY pos) AS k FROM flat WHERE tok IN (SELECT tok FROM vocab)
  GROUP BY row_index),
grams AS (
  SELECT unnest(list_transform(range(0, len(k) - 1 + 1), lambda i: array_to_string(k[i + 1:i + 1], ' '))) AS ngram,
         1 AS n_tokens FROM kept
  UNION ALL
  SELECT unnest(list_transform(range(0, greatest(len(k) - 2 + 1, 0)), lambda i: array_to_string(k[i + 1:i + 2], ' '))),
         2 FROM kept
  UNION ALL
  SELECT unnest(list_transform(range(0, greatest(len(k) - 3 + 1, 0)), lambda i: array_to_string(k[i + 1:i + 3], ' '))),
         3 FROM kept)
SELECT ngram, n_tokens, count(*) AS count FROM grams GROUP BY ngram, n_tokens
"""


def encode_review_tokens(spark: SparkSession, data_dir: str, max_len: int = 128) -> DataFrame:
    """Fixed-length subword ids, attention mask and segment ids for every review with text."""
    df = read_table(spark, data_dir, "clothing_reviews").where(F.col("review_text").isNotNull())
    return encode_text(df.select("row_index", "review_text"), "review_text", max_len).select(
        "row_index", "input_ids", "input_mask", "segment_ids")


def labelled_lines(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """``__label__<sentiment> tokens`` per review with text and a 1-5 rating, split 90/10 per class."""
    df = (read_table(spark, data_dir, "clothing_reviews")
          .where(F.col("review_text").isNotNull() & is_known_rating("rating"))
          .select("row_index", to_sentiment("rating").alias("sentiment"), "review_text"))
    split = sampling.stratified_split(df, ["sentiment"], ["row_index"], LABELLED_SPLIT, seed)
    line = F.concat(with_label_prefix("sentiment"), F.lit(" "), tokenize("review_text"))
    return split.select("row_index", "split_type", line.alias("line"))


def export_labeled_text(spark: SparkSession, data_dir: str, seed: int = 42,
                        output_dir: str | None = None) -> DataFrame:
    """Write headerless labelled lines, one folder per split; return them with their reviews' ids."""
    out = output_dir or run_dir(spark, "labelled_text")
    lines = sampling.materialize(labelled_lines(spark, data_dir, seed))
    write_lines(lines.select("line", "split_type", "row_index"), "line", out, partition_by=["split_type"])
    return lines
