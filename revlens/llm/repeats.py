"""Removing passages that an earlier document already has, word for word.

A passage that two documents share contains the same rarest-looking short
phrase (the one with the smallest key) in each of its windows. These anchors
find the documents that may repeat something, and the windows in them that are
worth comparing. A window is repeated in every document but the first that has
it. Each document then gets the places of its own repeated windows and loses
their words, so no task needs more than a few texts at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import stored, temporary_tables, with_fields
from revlens.llm.words import Words, run_keys, signed, slices, split_words
from revlens.sources.tables import read_table

ANCHOR_WORDS = 8
# Texts lose their repeated words in shards of about so many characters.
SHARD_CHARS = 2_000_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each whole window of one text starts, and the smallest phrase key in it."""
    least = run_keys(words, min(ANCHOR_WORDS, window))
    span, done = window - min(ANCHOR_WORDS, window) + 1, 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[: max(0, len(least) - step)], least[step:])
        done += step
    starts = np.flatnonzero(words.left_in_text() >= window)
    return starts, least[starts]


def find_anchors(docs: DataFrame, window: int) -> DataFrame:
    """The anchors of all windows, as ``anchor`` and ``doc_id``."""
    def run(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            starts, anchors = window_anchors(words, window)
            rows = words.text_of_word()[starts]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
            yield pa.RecordBatch.from_arrays([signed(anchors[new]), batch.column("doc_id").take(pa.array(rows[new]))],
                                             ["anchor", "doc_id"])
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, f"anchor long, doc_id {id_type(docs)}")


def suspect_windows(docs: DataFrame, window: int) -> DataFrame:
    """Keys and places of the windows whose anchor is among the recurring ``_anchors`` of their row."""
    def run(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            starts, anchors = window_anchors(words, window)
            keys = run_keys(words, window)
            edges = np.searchsorted(starts, words.first)
            keep = np.zeros(len(starts), dtype=bool)
            for row, known in enumerate(batch.column("_anchors")):
                part = slice(edges[row], edges[row + 1])
                keep[part] = np.isin(anchors[part], known.values.to_numpy().view(np.uint64))
            rows = words.text_of_word()[starts[keep]]
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [signed(keys[starts[keep]]), batch.column("doc_id").take(at), batch.column("_row").take(at),
                 pa.array((starts[keep] - words.first[rows]).astype(np.int32))], ["window", "doc_id", "_row", "place"])
    return (docs.select("doc_id", "_row", "text", "_anchors")
            .mapInArrow(run, f"window long, doc_id {id_type(docs)}, _row long, place int"))


def covered(places: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Which of a text's words lie in a window that starts at one of ``places``."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    change[places] += 1
    change[places + window] -= 1
    return np.cumsum(change)[:-1] > 0


def without_words(words: Words, row: int, gone: np.ndarray) -> str:
    """The text without the marked words and the space after each; all other space stays."""
    low, high = words.first[row], words.first[row + 1]
    begin = words.begin[low:high]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
    out, at = [], begin[0]
    for a, b in edges.reshape(-1, 2):
        out.append(words.data[at: begin[a]].tobytes())
        at = begin[b] if b < len(begin) else words.end[high - 1]
    out.append(words.data[at: words.end[high - 1]].tobytes())
    return b"".join(out).decode()


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Take out every passage of ``window`` words or more that a document with a smaller ``doc_id`` has too.

    Each word is removed that lies in some run of ``window`` consecutive words
    which also occurs in an earlier document as it was delivered. Words are
    compared exactly, and ids may have any type with an order. Returns all columns of ``docs`` with ``text`` cleaned,
    ``n_words`` (before) and ``n_removed``. Documents without repeats keep their text
    unchanged, null stays null, and a fully repeated text becomes empty. Rows
    with a null ``doc_id`` come back unchanged and are not compared, and rows
    with the same ``doc_id`` are not earlier than one another.
    """
    if window < 2:
        raise ValueError("a window must have at least two words")
    with temporary_tables(docs.sparkSession):
        anchors = stored(find_anchors(docs, window), "anchors")
        recurring = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                     .where("low < high").select("anchor"))
        marks = stored(anchors.join(recurring, "anchor").distinct(), "recurring_anchors")
        of_doc = marks.groupBy("doc_id").agg(F.collect_list("anchor").alias("_anchors"))
        # Ids may repeat, so each row gets a number of its own, which is stored with it.
        marked = stored(docs.join(of_doc, "doc_id", "left").withColumn("_row", F.monotonically_increasing_id()),
                        "marked_documents", keep=True)
    suspects = marked.where("_anchors is not null")

    with temporary_tables(docs.sparkSession):
        windows = stored(suspect_windows(suspects, window), "windows")
        shared = stored(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .where("first < last").select("window", "first"), "shared_windows")
        repeated = stored(windows.join(shared, "window").where("doc_id > first")
                          .groupBy("_row").agg(F.collect_list("place").alias("_places")), "repeated_windows", keep=True)

    counts = ["n_words", "n_removed"]
    names = [c for c in docs.columns if c not in counts]
    shard = SHARD_CHARS

    def clean(batches):
        for batch in slices(batches, limit=shard):
            words = split_words(batch.column("text"))
            cleaned, removed = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64)
            for row, places in enumerate(batch.column("_places")):
                if places.is_valid:
                    gone = covered(places.values.to_numpy(), window, words.first[row + 1] - words.first[row])
                    removed[row] = gone.sum()
                    cleaned[row] = without_words(words, row, gone)
            columns = [pa.array(cleaned, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(words.first)), pa.array(removed)], names + counts)

    cleaned = (suspects.join(repeated, "_row", "left").select(*names, "_places")
               .mapInArrow(clean, with_fields(docs.drop(*counts), n_words="long", n_removed="long")))
    others = marked.where("_anchors is null").select(
        *names, F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_removed"))
    return others.union(cleaned)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat 50-word passages of earlier documents, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50)
    rest = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(rest, 256).alias("kept_sha256"))
