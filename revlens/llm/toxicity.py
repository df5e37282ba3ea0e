"""Finding toxic documents and the sentences that make them so.

Only documents are labelled, not sentences. A document counts as a bag of
sentences that is toxic if at least one of them is: each sentence has its own
probability, and a noisy-or joins them. Training that on the labels of
documents teaches the model what an offending sentence looks like.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.labelled import fold, labelled_sample
from revlens.llm.storage import stored, with_fields
from revlens.llm.words import Words, signed, slices, split_words
from revlens.sources.tables import read_table

MOST_LABELLED = 50_000
MOST_TERMS = 4096
LEAST_DOCUMENTS = 4
LEAST_DEVIATION = 4.0
SENTENCE_MARKS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class ToxicityModel:
    """Sorted keys of the terms that tell toxic sentences apart, their weights, and a sentence's base rate."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def softplus(z):
    return np.logaddexp(0.0, z)


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word's sentence, counted over all texts, and the text of each sentence."""
    marks = np.cumsum(SENTENCE_MARKS[words.data], dtype=np.int64)[words.begin] if len(words.begin) else words.begin
    rows = words.text_of_word()
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (marks[1:] != marks[:-1]) | (rows[1:] != rows[:-1])
    return np.cumsum(new) - 1, rows[new]


def match_terms(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are terms, and which terms they are."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, words.key), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == words.key)
    return hit, at[hit]


def telling_terms(sample: DataFrame) -> np.ndarray:
    """Keys of the words that are in toxic documents much more often than chance would have it."""
    def count(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True, marks=False)
            toxic = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            pairs = np.unique(np.stack([words.text_of_word().astype(np.uint64), words.key]), axis=1)
            keys, at = np.unique(pairs[1], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [signed(keys), pa.array(np.bincount(at, minlength=len(keys))),
                 pa.array(np.bincount(at, toxic[pairs[0].astype(np.int64)], len(keys)).astype(np.int64))], ["term", "n", "toxic"])
    share = sample.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return np.zeros(0, np.uint64)
    counts = (sample.select("text", "label").mapInArrow(count, "term long, n long, toxic long")
              .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    deviation = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = (counts.where(F.col("n") >= LEAST_DOCUMENTS).withColumn("deviation", deviation)
            .where(F.col("deviation") >= LEAST_DEVIATION).orderBy(F.desc("deviation"), "term").limit(MOST_TERMS))
    return np.sort(np.array([r.term for r in best.select("term").collect()], dtype=np.int64).view(np.uint64))


def fit_noisy_or(labels: np.ndarray, plain: np.ndarray, owner: np.ndarray, sentence: np.ndarray, term: np.ndarray,
                 terms: int, steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Fit sentence weights so that the noisy-or over each document's sentences gives its label.

    ``plain`` counts each document's sentences without terms, ``owner`` is the
    document of each other sentence, and ``sentence`` and ``term`` list which
    terms are in which sentence.
    """
    x = np.zeros(terms + 1)
    x[-1] = -6.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        z = x[-1] + np.bincount(sentence, x[term], len(owner))
        total = plain * softplus(x[-1]) + np.bincount(owner, softplus(z), len(labels))
        slope = np.where(labels == 1, -1.0 / np.expm1(np.clip(total, 1e-9, 500)), 1.0) / len(labels)
        by_sentence = slope[owner] * sigmoid(z)
        gradient = np.append(np.bincount(term, by_sentence[sentence], terms), by_sentence.sum() + (slope * plain).sum() * sigmoid(x[-1]))
        gradient[:-1] += decay * x[:-1] / max(1, terms)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
    return x[:-1], float(x[-1])


def train_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (1 for toxic) of a bounded sample.

    What reaches the driver is the label, the number of sentences and the terms
    found in each sample document. Without documents of both classes the
    model scores everything alike, at the classes' share.
    """
    terms = telling_terms(sample)

    def bags(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True, marks=False)
            number, owner = sentences(words)
            hit, term = match_terms(words, terms)
            edges = np.searchsorted(words.text_of_word()[hit], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").cast(pa.int64()), pa.array(np.bincount(owner, minlength=len(batch))),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(number[hit].astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(term.astype(np.int32)))], ["label", "size", "sentence", "term"])
    rows = (sample.select("text", "label").mapInArrow(bags, "label long, size long, sentence array<int>, term array<int>")
            .toArrow().combine_chunks())
    labels = rows.column("label").to_numpy()
    if not len(terms):
        share = labels.mean() if len(labels) else 0.0
        return ToxicityModel(terms, np.zeros(0), float(np.log(share / (1 - share))) if 0 < share < 1 else (30.0 if share else -30.0))
    found = rows.column("sentence").combine_chunks()
    doc = np.repeat(np.arange(len(labels), dtype=np.int32), found.value_lengths().to_numpy())
    number = found.flatten().to_numpy()
    # Terms come in the order of the texts, so a sentence's terms lie side by side.
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (number[1:] != number[:-1])
    sentence, owner = np.cumsum(new, dtype=np.int32) - 1, doc[new]
    del doc, number, new
    plain = rows.column("size").to_numpy() - np.bincount(owner, minlength=len(labels))
    term = rows.column("term").combine_chunks().flatten().to_numpy()
    return ToxicityModel(terms, *fit_noisy_or(labels, plain, owner, sentence, term, len(terms)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, and ``worst_sentence`` with its ``worst_score``, to all rows of ``docs``.

    A text that is null, empty or without words has the score of one plain
    sentence and no worst sentence. Columns of ``docs`` with these names are replaced.
    """
    added = ["score", "worst_sentence", "worst_score"]
    docs = docs.drop(*added)

    def run(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True, marks=False)
            number, owner = sentences(words)
            hit, term = match_terms(words, model.terms)
            z = model.bias + np.bincount(number[hit], model.weights[term], len(owner))
            total = np.bincount(owner, softplus(z), len(batch))
            total[np.diff(words.first) == 0] = softplus(model.bias)
            worst = np.full(len(batch), -1)
            order = np.lexsort((-np.arange(len(z)), z))
            worst[owner[order]] = order  # of each text the last one written: the highest, and the first of equals
            begin = np.searchsorted(number, np.maximum(worst, 0))
            end = np.searchsorted(number, np.maximum(worst, 0), side="right") - 1
            text = [words.data[words.begin[a]: words.end[b]].tobytes().decode() if w >= 0 else None
                    for w, a, b in zip(worst, begin, end, strict=True)]
            high = sigmoid(z[worst]) if len(z) else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(-np.expm1(-total)), pa.array(text, pa.string()), pa.array(high, mask=worst < 0)],
                [*batch.schema.names, *added])
    return docs.mapInArrow(run, with_fields(docs, score="double", worst_sentence="string", worst_score="double"))


def toxic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    sample = stored(labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", 3, 1, MOST_LABELLED), "toxicity_sample")
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(sample))
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "worst_sentence", "worst_score")
