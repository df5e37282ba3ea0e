"""Scoring texts with a saved model that the user brings.

The model is any file, with a function that loads it and returns a predictor for
batches of texts. Spark sends the file to each worker once and runs the predictor
on Arrow batches, so neither rows nor scores pass through the driver.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from revlens.functions.labels import SENTIMENTS
from revlens.functions.scores import argmax_id, complete_scores, top_probability
from revlens.sources.files import read_bytes, write_bytes

# Gets an array of texts and returns an array of scores, one row for each text and one column for each class.
Predictor = Callable[[np.ndarray], np.ndarray]
# A model file is held in memory by the driver and by each worker.
MOST_MODEL_BYTES = 1 << 30

_LETTERS = re.compile("[A-Za-z]+")


@dataclass
class WordScores:
    """A linear model of texts: every known word adds its row of ``scores``, one score for each class.

    Words are maximal runs of the letters A to Z, in any case.
    """

    words: list[str]
    scores: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        data = io.BytesIO()
        np.savez_compressed(data, words=np.array(self.words, dtype=str), scores=np.asarray(self.scores, dtype=float))
        write_bytes(spark, path, data.getvalue())

    @staticmethod
    def load(file: BinaryIO) -> Predictor:
        """A predictor from a saved file."""
        data = np.load(file)
        scores, place = data["scores"], {word: i for i, word in enumerate(data["words"].tolist())}

        def predict(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), scores.shape[1]))
            for row, text in enumerate(texts):
                known = [place[w] for w in map(str.lower, _LETTERS.findall(text)) if w in place]
                if known:
                    out[row] = scores[known].sum(axis=0)
            return out
        return predict


def score_with_model(df: DataFrame, text: str, model_file: str, load: Callable[[BinaryIO], Predictor],
                     classes: Sequence[int] = SENTIMENTS, batch_size: int = 1024) -> DataFrame:
    """Add ``predicted_label`` and ``probability`` as the model in ``model_file`` gives them.

    ``load`` gets the opened file and returns the predictor; a worker calls it once. For an ONNX
    model, for example, it makes a session from ``file.read()`` and returns a function that
    tokenizes the texts and runs it. The class with the highest score wins, the first one on
    ties, and ``probability`` is its softmax probability. Both are null for a null text, and where
    the model returns a score that is null or another number of scores than there are classes. Columns
    of ``df`` with these two names are replaced.
    """
    content = df.sparkSession.sparkContext.broadcast(read_bytes(df.sparkSession, model_file, MOST_MODEL_BYTES))
    predict = predict_batch_udf(lambda: load(io.BytesIO(content.value)), return_type=ArrayType(DoubleType()), batch_size=batch_size)
    scored = df.select(F.struct(*df.columns).alias("row"), predict(F.coalesce(text, F.lit(""))).alias("scores"), F.col(text).isNotNull().alias("has_text"))
    known = F.col("has_text") & complete_scores("scores", len(classes))
    label = F.element_at(F.array(*[F.lit(c) for c in classes]), argmax_id("scores") + 1)
    scored = scored.select("row", F.when(known, label).alias("label"), F.when(known, top_probability("scores")).alias("share"))
    return scored.select(*[F.col(f"row.`{c}`") for c in df.columns if c not in ("predicted_label", "probability")],
                         scored["label"].alias("predicted_label"), scored["share"].alias("probability"))
