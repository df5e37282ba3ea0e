"""Scoring texts with a log-bilinear language model.

The model predicts the class of each token from the classes of the tokens
before it. The most frequent words are classes of their own; other words share
a class with those of the same ending, and have their share of it by their counts.
Counts, classes and shares come from all training texts. The weights
are trained by noise-contrastive estimation on all of them too, in every task
on its own part, and then averaged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.labelled import fold
from revlens.llm.storage import stored
from revlens.llm.words import Words, mix, signed, slices, split_words
from revlens.sources.tables import read_table

END_KEY = np.uint64(0x5EED0FE4D0FE4D01)
FREQUENT_WORDS = 255
ENDINGS = 192
KNOWN_WORDS = 200_000
CONTEXT = 4
WIDTH = 32
NOISE = 64
BATCH_TOKENS = 4096
# Few enough that a batch's values for all classes stay in the processor's cache.
SCORED_AT_ONCE = 256
LEAST_STEPS = 400
REPLAYED_TOKENS = 400_000
COUNTED_TOKENS = 1 << 21
AVERAGERS = 8


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key and ending of each token, and where each text's tokens start; every text closes with one end token."""
    texts = len(words.first) - 1
    first = words.first + np.arange(texts + 1)
    keys, endings = np.full(first[-1], END_KEY), np.zeros(first[-1], dtype=np.int64)
    at = np.arange(len(words.key)) + words.text_of_word()
    keys[at] = words.key
    last = [np.where(words.end - k > words.begin, words.data[np.maximum(words.end - k, 0)], 0) | 32 for k in (1, 2, 3)] if len(at) else []
    if last:
        code = last[0].astype(np.uint64) + last[1].astype(np.uint64) * np.uint64(256) + last[2].astype(np.uint64) * np.uint64(65536)
        endings[at] = (mix(code) % np.uint64(ENDINGS)).astype(np.int64)
    return keys, endings, first


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``token``, ``ending``, ``n``. Tasks add up before anything is shuffled."""
    def run(batches):
        def summed(parts):
            keys, endings, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            unique, where, at = np.unique(keys, return_index=True, return_inverse=True)
            return unique, endings[where], np.bincount(at, n).astype(np.int64)

        def batch_of(parts):
            keys, endings, n = summed(parts)
            return pa.RecordBatch.from_arrays([signed(keys), pa.array(endings), pa.array(n)], ["token", "ending", "n"])
        parts, waiting = [], 0
        for batch in slices(batches):
            keys, endings, _ = tokens_of(split_words(batch.column("text"), lower=True))
            parts.append(summed([(keys, endings, np.ones(len(keys)))]))
            waiting += len(parts[-1][0])
            if waiting > COUNTED_TOKENS:
                yield batch_of(parts)
                parts, waiting = [], 0
        if parts:
            yield batch_of(parts)
    return (docs.select("text").mapInArrow(run, "token long, ending long, n long")
            .groupBy("token", "ending").agg(F.sum("n").alias("n")))


@dataclass
class LanguageModel:
    """What every task needs to score texts; its size does not grow with the corpus.

    ``known`` are the sorted keys of the most frequent tokens, with their counts
    and classes. ``class_total`` and ``class_types`` sum up the words that share an ending.
    """

    tokens: int
    types: int
    known: np.ndarray
    known_count: np.ndarray
    known_class: np.ndarray
    class_total: np.ndarray
    class_types: np.ndarray
    noise: np.ndarray
    parameters: dict[str, np.ndarray] = field(default_factory=dict)

    def classes(self, keys: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and its place in ``known`` or -1."""
        if not len(self.known):
            return endings + FREQUENT_WORDS + 1, np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        hit = self.known[at] == keys
        return np.where(hit, self.known_class[at], endings + FREQUENT_WORDS + 1), np.where(hit, at, -1)


def contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes of the ``CONTEXT`` tokens before each token; past a text's start stands the number of classes."""
    none = FREQUENT_WORDS + 1 + ENDINGS
    place = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
    out = np.full((len(classes), CONTEXT), none)
    for k in range(1, CONTEXT + 1):
        far = np.flatnonzero(place >= k)
        out[far, k - 1] = classes[far - k]
    return out


def new_parameters(noise: np.ndarray, seed: int = 11) -> dict[str, np.ndarray]:
    """Small random word vectors, equal weights of positions, and the unigram model as the starting point."""
    pick = np.random.default_rng(seed)
    n = len(noise)
    return {"words": pick.normal(0, 0.1, (n + 1, WIDTH)).astype(np.float32),
            "positions": np.ones((CONTEXT, WIDTH), np.float32) / CONTEXT,
            "outputs": pick.normal(0, 0.1, (n, WIDTH)).astype(np.float32), "biases": np.log(noise).astype(np.float32)}


def sum_rows(places: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Add up the rows that go to each of ``n`` places."""
    order = np.argsort(places.astype(np.int16), kind="stable")
    places = places[order]
    start = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[places[start]] = np.add.reduceat(rows[order], start, axis=0)
    return out


class Trainer:
    """Noise-contrastive estimation with noise shared by the tokens of a batch, and Adagrad steps."""

    def __init__(self, noise: np.ndarray, seed: int, rate: float = 0.08):
        self.noise, self.rate, self.steps = noise, rate, 0
        self.log_noise = np.log(noise * NOISE).astype(np.float32)
        self.below = np.cumsum(noise)
        self.pick = np.random.default_rng(seed)
        self.now = new_parameters(noise)
        self.squares = {k: np.full_like(v, 1e-2) for k, v in self.now.items()}

    def step(self, context: np.ndarray, target: np.ndarray) -> None:
        p, n = self.now, len(target)
        drawn = np.minimum(np.searchsorted(self.below, self.pick.random(NOISE)), len(self.noise) - 1)
        before = p["words"][context]
        predicted = np.einsum("tkw,kw->tw", before, p["positions"])
        right = np.einsum("tw,tw->t", predicted, p["outputs"][target]) + p["biases"][target] - self.log_noise[target]
        wrong = predicted @ p["outputs"][drawn].T + p["biases"][drawn] - self.log_noise[drawn]
        up = -1 / (1 + np.exp(np.clip(right, -30, 30)))
        down = 1 / (1 + np.exp(-np.clip(wrong, -30, 30)))
        back = up[:, None] * p["outputs"][target] + down @ p["outputs"][drawn]
        outputs = sum_rows(target, up[:, None] * predicted, len(self.noise))
        np.add.at(outputs, drawn, down.T @ predicted)
        biases = np.bincount(target, up, len(self.noise)) + np.bincount(drawn, down.sum(0), len(self.noise))
        words = sum_rows(context.ravel(), (back[:, None, :] * p["positions"]).reshape(-1, WIDTH), len(self.noise) + 1)
        slopes = {"words": words, "positions": np.einsum("tkw,tw->kw", before, back), "outputs": outputs, "biases": biases}
        for k, slope in slopes.items():
            slope = (slope / np.sqrt(n)).astype(np.float32)
            self.squares[k] += slope**2
            p[k] -= self.rate * slope / np.sqrt(self.squares[k])
        self.steps += 1


def flat(parameters: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([parameters[k].ravel() for k in sorted(parameters)]).astype(np.float64)


def unflat(values: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    ends = np.cumsum([like[k].size for k in sorted(like)])
    return {k: part.reshape(like[k].shape).astype(np.float32)
            for k, part in zip(sorted(like), np.split(values, ends[:-1]), strict=True)}


def train_weights(docs: DataFrame, model: LanguageModel) -> dict[str, np.ndarray]:
    """Train in every task on its own texts and average by tokens.

    A task with few tokens goes over them again until it has made enough steps.
    """
    start = new_parameters(model.noise)

    def run(batches):
        trainer = Trainer(model.noise, seed=TaskContext.get().partitionId() if TaskContext.get() else 0)
        kept, total = [], 0
        for batch in slices(batches):
            keys, endings, first = tokens_of(split_words(batch.column("text"), lower=True))
            classes, _ = model.classes(keys, endings)
            context = contexts(classes, first)
            order = trainer.pick.permutation(len(classes))
            for k in range(0, len(order), BATCH_TOKENS):
                trainer.step(context[order[k: k + BATCH_TOKENS]], classes[order[k: k + BATCH_TOKENS]])
            total += len(classes)
            if total <= REPLAYED_TOKENS:
                kept.append((context.astype(np.int16), classes.astype(np.int16)))
        if not total:
            return
        if kept:
            context, classes = (np.concatenate(x).astype(np.int64) for x in zip(*kept, strict=True))
            while trainer.steps < LEAST_STEPS:
                some = trainer.pick.integers(0, len(classes), min(BATCH_TOKENS, len(classes)))
                trainer.step(context[some], classes[some])
        yield pa.RecordBatch.from_arrays([pa.array([(flat(trainer.now) * total).tobytes()]), pa.array([float(total)])], ["weights", "tokens"])

    def add(batches):
        weights, tokens = 0.0, 0.0
        for batch in batches:
            for value, n in zip(batch.column("weights"), batch.column("tokens").to_pylist(), strict=True):
                weights, tokens = weights + np.frombuffer(value.as_buffer()), tokens + n
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([tokens])], ["weights", "tokens"])
    schema = "weights binary, tokens double"
    sums = docs.select("text").mapInArrow(run, schema).repartition(AVERAGERS).mapInArrow(add, schema).collect()
    if not sums:
        return start
    return unflat(sum(np.frombuffer(r.weights) for r in sums) / sum(r.tokens for r in sums), start)


def train_language_model(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Build the model from training texts and the table of their token counts."""
    top = counts.orderBy(F.desc("n"), "token").limit(KNOWN_WORDS).toArrow()
    keys, count, ending = (top.column(c).to_numpy() for c in ("token", "n", "ending"))
    keys = keys.view(np.uint64)
    own = np.flatnonzero(keys != END_KEY)[:FREQUENT_WORDS]
    classes = ending + FREQUENT_WORDS + 1
    classes[own] = np.arange(1, len(own) + 1)
    classes[keys == END_KEY] = 0
    total, types = np.zeros(FREQUENT_WORDS + 1 + ENDINGS), np.zeros(FREQUENT_WORDS + 1 + ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        total[FREQUENT_WORDS + 1 + r.ending], types[FREQUENT_WORDS + 1 + r.ending] = r.n, r.types
    tokens, all_types = int(total.sum()), int(types.sum())
    alone = np.flatnonzero(classes <= FREQUENT_WORDS)
    np.subtract.at(total, ending[alone] + FREQUENT_WORDS + 1, count[alone])
    np.subtract.at(types, ending[alone] + FREQUENT_WORDS + 1, 1)
    mass = total.copy()
    mass[classes[alone]] = count[alone]
    order = np.argsort(keys)
    model = LanguageModel(tokens, all_types, keys[order], count[order], classes[order], total, types, (mass + 1) / (mass + 1).sum())
    model.parameters = train_weights(docs, model)
    return model


def class_log_probabilities(model: LanguageModel, context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log-probabilities of the target classes, normalised over all classes."""
    p = model.parameters
    out = np.empty(len(target))
    by_place = p["positions"][:, None, :] * p["words"][None]
    ones = np.ones(len(p["biases"]), np.float32)
    for k in range(0, len(target), SCORED_AT_ONCE):
        here = context[k: k + SCORED_AT_ONCE]
        predicted = by_place[0][here[:, 0]]
        for i in range(1, CONTEXT):
            predicted += by_place[i][here[:, i]]
        values = predicted @ p["outputs"].T
        values += p["biases"]
        values -= values.max(axis=1, keepdims=True)
        chosen = values[np.arange(len(here)), target[k: k + SCORED_AT_ONCE]]
        np.exp(values, out=values)
        out[k: k + SCORED_AT_ONCE] = chosen - np.log(values @ ones)
    return out


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Score whole texts; a null text is empty, which leaves only its end token.

    Adds ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``base_score`` (a smoothed unigram model) and ``score`` (the log-bilinear
    model), both as log10 probabilities, to all rows and columns of ``docs``;
    columns with these names are replaced.

    Words outside the model's table of frequent ones are looked up in ``counts`` by
    a join, once per text. A word of known ending that training never met has the share of new
    words in its class, so all probabilities add up to one.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]
    docs = docs.drop(*added)
    base_total = np.log10(model.tokens + 0.5 * (model.types + 1))

    def run(batches):
        row = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
        share = np.log10(model.class_total + model.class_types + 1)
        for batch in slices(batches):
            keys, endings, first = tokens_of(split_words(batch.column("text"), lower=True))
            classes, at = model.classes(keys, endings)
            score = class_log_probabilities(model, contexts(classes, first), classes) / np.log(10)
            shared = classes > FREQUENT_WORDS
            score[shared] -= share[classes[shared]]
            known = at >= 0
            base = np.full(len(keys), -base_total)
            base[known] += np.log10(model.known_count[at[known]] + 0.5)
            score[known & shared] += np.log10(model.known_count[at[known & shared]])
            text = np.repeat(np.arange(len(batch)), np.diff(first))
            rest = np.flatnonzero(~known)
            order = rest[np.lexsort((keys[rest], text[rest]))]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1])
            start = np.flatnonzero(new)
            times = np.diff(np.append(start, len(order)))
            edges = pa.array(np.searchsorted(text[order[start]], np.arange(len(batch) + 1)).astype(np.int32))
            types = model.class_types[classes[order[start]]] + 1
            rare = pa.StructArray.from_arrays([signed(keys[order[start]]), pa.array(times), pa.array(np.log10(types))], ["token", "times", "fresh"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.arange(row, row + len(batch))), pa.array(np.diff(first)), pa.array(np.bincount(text[known], minlength=len(batch))),
                 pa.array(np.bincount(text, base, len(batch))), pa.array(np.bincount(text, score, len(batch))), pa.ListArray.from_arrays(edges, rare)],
                [*batch.schema.names, "_row", *added, "_rare"])
            row += len(batch)
    fields = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    part = stored(docs.mapInArrow(run, f"{fields}, _row long, n_tokens long, n_known long, base_score double, score double, "
                                       "_rare array<struct<token: long, times: long, fresh: double>>"), "scored_texts")
    rare = part.select("_row", F.inline("_rare")).join(counts.select("token", "n"), "token", "left")
    sums = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_base"),
        F.sum(F.col("times") * F.coalesce(F.log10("n"), "fresh")).alias("_score"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return (part.drop("_rare").join(sums, "_row", "left")
            .select(*docs.columns, "n_tokens", plus("n_known", "_known"), plus("base_score", "_base"), plus("score", "_score")))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    training = docs.where(~held_out)
    counts = stored(count_tokens(training), "token_counts")
    model = train_language_model(training, counts)
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
