"""Scoring text quality from statistics of whole documents.

A ridge regression on random Fourier features approximates one with a Gaussian
kernel. Tasks add up their part of the normal equations, so only small
matrices are gathered. An isotonic fit turns its values into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.labelled import fold, labelled_sample
from revlens.llm.storage import stored, with_fields
from revlens.llm.words import slices, split_words
from revlens.sources.tables import read_table

MOST_LABELLED = 50_000
FEATURES = 384
RIDGE = 1e-3
WIDTH = 4.0
PARTS = 8
CALIBRATION_FOLDS = 4

BYTE_GROUPS = {
    "letters": [*range(65, 91), *range(97, 123), *range(128, 256)], "capitals": range(65, 91), "digits": range(48, 58),
    "stops": b".?", "shouts": b"!", "commas": b",;:", "symbols": b"#$%&*+<=>@\\^_`{|}~/", "bars": b"|", "lines": b"\n", "spaces": b" \t",
}
STATISTICS = [*BYTE_GROUPS, "log_words", "word_length", "length_spread", "distinct", "top_word", "same_as_previous", "repeated_pairs"]


def byte_group_table() -> np.ndarray:
    table = np.zeros((256, len(BYTE_GROUPS)))
    for i, members in enumerate(BYTE_GROUPS.values()):
        table[list(members), i] = 1
    return table


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text: shares of byte groups, and how long, varied and repetitive its words are."""
    words = split_words(texts, lower=True)
    groups = byte_group_table()
    out = np.zeros((len(texts), len(STATISTICS)))
    sizes = np.concatenate([[0], np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts])])
    length = words.end - words.begin
    for row, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        if a == b:
            continue
        counts = np.bincount(words.data[sizes[row]: sizes[row + 1]], minlength=256) @ groups
        keys, n = words.key[a:b], b - a
        _, times = np.unique(keys, return_counts=True)
        pairs = len(np.unique(keys[1:] * np.uint64(3) + keys[:-1])) if n > 1 else 0
        out[row] = [*counts / (sizes[row + 1] - sizes[row]), np.log1p(n), length[a:b].mean(), length[a:b].std(), len(times) / np.sqrt(n) / 10,
                    times.max() / n, (keys[1:] == keys[:-1]).sum() / n, 1 - pairs / max(1, n - 1)]
    return out


@dataclass
class QualityModel:
    """Scaling of the statistics, random directions and phases, ridge weights, and the calibration curve."""

    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.center) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, scaled / 8, np.ones((len(scaled), 1))])

    def value(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.value(statistics), self.values, self.chances)


def train_quality(sample: DataFrame, seed: int = 7) -> QualityModel:
    """Learn from ``text`` and ``label`` (1 for good) of a bounded sample.

    One document in four only calibrates. Without labelled documents every text scores 0.5.
    """
    def describe(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").cast(pa.float64()), batch.column("calibrates"),
                 pa.array(text_statistics(batch.column("text")).tolist(), pa.list_(pa.float64()))], ["label", "calibrates", "statistics"])
    part = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CALIBRATION_FOLDS)) == 0).alias("calibrates")
    table = stored(sample.select("text", "label", part).mapInArrow(
        describe, "label double, calibrates boolean, statistics array<double>"), "quality_statistics")
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    facts = table.agg(F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    pick = np.random.default_rng(seed)
    k = len(STATISTICS)
    if not facts[0]:
        return QualityModel(np.zeros(k), np.ones(k), np.zeros((k, 1)), np.zeros(1), np.zeros(k + 2), np.zeros(1), np.full(1, 0.5))
    model = QualityModel(np.array(facts[1:k + 1]), np.maximum(np.array(facts[k + 1:]), 1e-6), pick.normal(size=(k, FEATURES)) / WIDTH,
                         pick.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + k + 1), np.zeros(1), np.zeros(1))

    def matrix(batch):
        return np.array(batch.column("statistics").to_pylist()).reshape(-1, k)

    def equations(batches):
        left, right = np.zeros((len(model.weights),) * 2), np.zeros(len(model.weights))
        for batch in batches:
            x = model.features(matrix(batch))
            left += x.T @ x
            right += x.T @ batch.column("label").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([left.tobytes()]), pa.array([right.tobytes()])], ["left", "right"])
    parts = table.where("not calibrates").repartition(PARTS).mapInArrow(equations, "left binary, right binary").toLocalIterator()
    left, right = np.diag(np.full(len(model.weights), RIDGE)), np.zeros(len(model.weights))
    for p in parts:
        left += np.frombuffer(p.left).reshape(left.shape)
        right += np.frombuffer(p.right)
    model.weights = np.linalg.solve(left, right)

    def values(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(model.value(matrix(batch)))], ["label", "value"])
    calibration = table.where("calibrates")
    if calibration.isEmpty():
        calibration = table
    curve = IsotonicRegression(featuresCol="value", labelCol="label").fit(
        calibration.mapInArrow(values, "label double, value double"))
    model.values, model.chances = curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the chance that a text is good, to all rows of ``docs``; a column of that name is replaced.

    Texts that are null, empty or without words score like the statistics zero.
    """
    docs = docs.drop("score")

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(text_statistics(batch.column("text"))))],
                                             [*batch.schema.names, "score"])
    return docs.mapInArrow(run, with_fields(docs, score="double"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a model that has not seen the labels of the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", 4, 2, MOST_LABELLED)
    scored = score_quality(docs.select("doc_id", "text"), train_quality(sample))
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
