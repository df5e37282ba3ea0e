"""Packing documents into training sequences of a fixed length, in their order."""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.subwords import SubwordEncoder, vocabulary_path
from revlens.llm.words import slices
from revlens.sources.tables import read_table

# What it costs to end a sequence inside a document, in tokens of padding.
SENTENCE_CUT = 2.0
MID_SENTENCE_CUT = 24.0
MID_SENTENCE_STEP = 32
STREAM_TOKENS = 1 << 20


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Where to end sequences so that padding and cut penalties are least in sum.

    ``places`` are the allowed ends in rising order, the last of them
    mandatory, with no gap of more than ``length``. The best cost up to a
    place comes from the least value of ``cost + place`` among the places one
    sequence back; a queue of rising values gives it in constant time.
    """
    cost, back = [0.0], [0]
    at = [0, *places.tolist()]
    queue = deque([(0.0, 0)])
    for i, penalty in enumerate(penalties.tolist(), start=1):
        place = at[i]
        while at[queue[0][1]] < place - length:
            queue.popleft()
        best, previous = queue[0]
        total = best + length - place + penalty
        cost.append(total)
        back.append(previous)
        value = total + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = back[i]
    return cuts[::-1]


def allowed_cuts(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of documents and sentences, and a grid of places for stretches without either; with their penalties."""
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[MID_SENTENCE_STEP::MID_SENTENCE_STEP] = MID_SENTENCE_CUT
    penalty[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalty[document_ends] = 0.0
    penalty[0], penalty[-1] = np.inf, min(penalty[-1], MID_SENTENCE_CUT)
    places = np.flatnonzero(penalty < np.inf)
    return places, penalty[places]


def pack_documents(docs: DataFrame, length: int = 1024, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Lay the tokens of all documents into sequences of at most ``length``.

    Every document is encoded whole and gets ``end_id`` as its last token; a
    null or empty text is that token alone. Each task packs its rows in their
    order, so no text is shuffled. Returns one row per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Equal rows are packed as often as they
    occur, a null ``doc_id`` stays null, and other columns are ignored.

    ``tokenizer`` is a byte-level BPE vocabulary file that all executors can
    read. Cuts are the cheapest for each stretch of about a million tokens.
    """
    path = vocabulary_path(tokenizer)
    if length < MID_SENTENCE_STEP:
        raise ValueError(f"sequences must hold at least {MID_SENTENCE_STEP} tokens")

    def run(batches):
        encoder = SubwordEncoder(path)
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
        held: list[tuple] = []  # (doc_id, ids not yet packed, ids before them, ids in all)
        waiting = 0

        def pack(last: bool):
            nonlocal held, waiting, sequence
            ids = np.concatenate([x[1] for x in held])
            ends = np.cumsum([len(x[1]) for x in held])
            cuts = choose_cuts(*allowed_cuts(ids, ends, encoder.ends_sentence), length)
            if not last and len(cuts) > 1:
                cuts.pop()  # the last sequence may still take what follows
            done = cuts[-1]
            edges = np.unique(np.concatenate([[0], ends[ends < done], cuts]))
            low, high = edges[:-1], edges[1:]
            of = np.searchsorted(ends, low, side="right")
            into = np.searchsorted(cuts, low, side="right")
            begins = np.concatenate([[0], ends[:-1]])
            starts = np.array([0, *cuts[:-1]])
            data = ids.tobytes()
            before, tokens = (np.array([x[k] for x in held], dtype=np.int64) for k in (2, 3))
            yield pa.RecordBatch.from_arrays(
                [pa.array([held[i][0] for i in of], pa.int64()), pa.array(before[of] + low - begins[of]), pa.array(high - low),
                 pa.array([data[4 * a: 4 * b] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary()),
                 pa.array(tokens[of]), pa.array(sequence + into), pa.array(low - starts[into])], names)
            sequence += len(cuts)
            held = [(d, x[max(0, done - b):], n + max(0, done - b), t)
                    for (d, x, n, t), b, e in zip(held, begins.tolist(), ends.tolist(), strict=True) if e > done]
            waiting = len(ids) - done

        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            for doc, data in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids = np.frombuffer(data + end, dtype="<u4")
                held.append((doc, ids, 0, len(ids)))
                waiting += len(ids)
                if waiting >= STREAM_TOKENS:
                    yield from pack(last=False)
        if held:
            yield from pack(last=True)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), length=1024, end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
