"""Finding training documents that contain test items, copied or edited."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import stored
from revlens.llm.words import Words, run_keys, signed, slices, split_words
from revlens.sources.tables import read_table

SEED_WORDS = 3
# A seed of an item is common if more than so many times the documents have it than have the item's median seed.
COMMON = 20
BLOCK_CHARS = 4_000_000
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
ALIGNED_AT_ONCE = 512


@dataclass
class Items:
    """A block of test items: their words, and for each seed (sorted by key) its item and its place there."""

    ids: pa.Array
    words: list[np.ndarray]
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def only(self, keep: np.ndarray) -> Items:
        return Items(self.ids, self.words, self.keys[keep], self.item[keep], self.place[keep])

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where seeds start in the texts, and the range of the seeds' entries."""
        starts = np.flatnonzero(words.left_in_text() >= SEED_WORDS)
        grams = run_keys(words, SEED_WORDS)[starts] if len(starts) else np.zeros(0, np.uint64)
        table = np.zeros(1 << 20, dtype=bool)  # most n-grams end at this small table
        table[(self.keys >> np.uint64(44)).astype(np.int64)] = True
        maybe = np.flatnonzero(table[(grams >> np.uint64(44)).astype(np.int64)])
        low, high = (np.searchsorted(self.keys, grams[maybe], side=s) for s in ("left", "right"))
        hit = high > low
        return starts[maybe[hit]], low[hit], high[hit]


def read_items(table: pa.Table) -> Items:
    words = split_words(table.column("text").combine_chunks(), lower=True, marks=False)
    starts = np.flatnonzero(words.left_in_text() >= SEED_WORDS)
    keys = run_keys(words, SEED_WORDS)[starts] if len(starts) else np.zeros(0, np.uint64)
    item = words.text_of_word()[starts]
    order = np.argsort(keys, kind="stable")
    return Items(table.column("item_id").combine_chunks(), [words.key[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)],
                 keys[order], item[order], (starts - words.first[item])[order])


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of one item against rows of word keys (0 where a passage has ended), divided by the item's length.

    A row of the table takes its best gap from a running maximum, so each
    word of the item is one step for all passages together.
    """
    columns = np.arange(passages.shape[1] + 1) * -GAP
    above = np.zeros((len(passages), passages.shape[1] + 1))
    best = np.zeros(len(passages))
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(passages == word, MATCH, MISMATCH))
        above = np.maximum.accumulate(row + columns, axis=1) - columns
        best = np.maximum(best, above.max(axis=1))
    return best / (len(item) * MATCH)


def candidate_regions(items: Items, words: Words) -> np.ndarray:
    """Rows of text, item and first word of stretches that share seeds with an item; one for seeds that lie alike."""
    at, low, high = items.occurrences(words)
    times = high - low
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
    at = np.repeat(at, times)
    item = items.item[entry]
    begin = at - items.place[entry]
    cell = np.array([max(4, len(w) // 4) for w in items.words] or [4])[item]
    text = words.text_of_word()[at]
    return np.unique(np.stack([text, item, begin // cell * cell], axis=1), axis=0)


def align_regions(items: Items, words: Words, regions: np.ndarray) -> np.ndarray:
    """The alignment score of each region, which reaches half an item's length beyond the item on either side."""
    scores = np.zeros(len(regions))
    order = np.argsort(regions[:, 1], kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(regions[order, 1])) + 1) if len(order) else []:
        item = items.words[regions[part[0], 1]]
        beyond = len(item) // 2 + 2
        for k in range(0, len(part), ALIGNED_AT_ONCE):
            some = part[k: k + ALIGNED_AT_ONCE]
            at = regions[some, 2][:, None] + np.arange(-beyond, len(item) + beyond)
            text = regions[some, 0]
            inside = (at >= words.first[text][:, None]) & (at < words.first[text + 1][:, None])
            scores[some] = align(item, np.where(inside, words.key[np.clip(at, 0, len(words.key) - 1)], np.uint64(0)))
    return scores


def leaked_items(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Pairs of a document and a test item that it contains, whole or edited.

    Words are compared without case and ASCII punctuation. Documents that
    share a rare three-word seed with an item are aligned with it. The
    score is 1 for a full copy; each changed, missing or added word costs
    up to two words' worth. Returns ``doc_id``, ``item_id`` and ``score`` for scores of at least
    ``least_score``, once for each pair. What counts as rare follows from the item's own seeds, so
    an item that very many documents contain is found in all of them.

    Items go to the tasks in blocks of bounded size, and documents are never
    shuffled. Items of fewer than three words, null texts and rows without an
    id match nothing. Ids may have any type. Further columns are ignored.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    found = None
    for block in range(blocks):
        some = read_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        part = leaks_of_block(docs, some, dict(items.dtypes)["item_id"], least_score)
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def leaks_of_block(docs: DataFrame, items: Items, item_type: str, least_score: float) -> DataFrame:
    def count(batches):
        total = np.zeros(len(items.keys), dtype=np.int64)
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True, marks=False)
            at, low, _ = items.occurrences(words)
            seen = np.unique(np.stack([words.text_of_word()[at], low]), axis=1)[1]
            total += np.bincount(seen, minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([signed(items.keys[some].astype(np.uint64)), pa.array(total[some])], ["seed", "n"])
    counts = docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    having = dict(zip(counts.column("seed").to_numpy().view(np.uint64).tolist(), counts.column("n").to_pylist(), strict=True))
    n = np.array([having.get(k, 0) for k in items.keys.tolist()], dtype=float)
    usual = np.ones(len(items.ids))
    for i in np.unique(items.item):
        usual[i] = max(1.0, np.median(n[items.item == i]))
    rare = items.only(n <= COMMON * usual[items.item])

    def match(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True, marks=False)
            regions = candidate_regions(rare, words)
            scores = align_regions(rare, words, regions)
            good = np.flatnonzero(scores >= least_score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(regions[good, 0])), rare.ids.take(pa.array(regions[good, 1])),
                 pa.array(scores[good])], ["doc_id", "item_id", "score"])
    return docs.mapInArrow(match, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, score double")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the items and how closely they match."""
    return stored(leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")), "leaks")
