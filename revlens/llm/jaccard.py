"""Groups of documents whose sets of word n-grams are nearly equal.

Candidates come from partition-and-enumerate signatures. Sets are dealt with
in bands of similar size. Within a band, two sets that are similar enough
differ in at most ``k`` elements. The domain of elements is cut into more than
``k / 2`` groups of three parts, so in some group at most one part differs, and
the two others agree. Each pair of parts of each group is one signature:
similar sets share at least one, and unrelated sets share hardly any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.storage import filter_slot, likely_among, stored, temporary_tables
from revlens.llm.words import mix, run_keys, signed, slices, split_words
from revlens.sources.tables import read_table

BAND_GROWTH = 1.4
PAIRS_OF_PARTS = ((0, 1), (0, 2), (1, 2))


def size_bands() -> np.ndarray:
    """The smallest set size of each band, up to sizes that no document reaches."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
    return np.array(starts)


BANDS = size_bands()


def most_differences(band: int, part: int, whole: int) -> int:
    """How many elements two sets may differ in if the smaller is in ``band`` and their Jaccard similarity is at least part / whole."""
    small = int(BANDS[band + 1]) - 1
    large = small * whole // part
    return (small + large) * (whole - part) // (whole + part)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram keys of each text.

    A text with fewer than ``size`` words has its whole word sequence as its
    only n-gram; one without words has an empty set.
    """
    words = split_words(texts, lower=True)
    grams = run_keys(words, size)
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= size:
            yield np.unique(grams[low: high - size + 1])
        elif high > low:
            yield run_keys(words.key[low:high], int(high - low))
        else:
            yield np.zeros(0, dtype=np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a whole set; equal sets have equal keys."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0])


def signatures(shingles: np.ndarray, part: int, whole: int) -> np.ndarray:
    """Keys of which two sets with Jaccard similarity of at least part / whole share one or more.

    Equal empty parts say nothing, so signatures of two empty parts are left
    out. A set that then has too few parts with elements to guarantee a shared
    signature gives each element as a signature besides; any set similar to it
    does the same.
    """
    n = len(shingles)
    if n == 0:
        return shingles
    smallest = -(-n * part // whole)
    first, last = np.searchsorted(BANDS, [smallest, n], side="right") - 1
    found = []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    for band in range(first, last + 1):
        k = most_differences(band, part, whole)
        groups = k // 2 + 2 + k // 40
        cuts = np.searchsorted((shingles >> np.uint64(32)) * np.uint64(3 * groups) >> np.uint64(32),
                               np.arange(3 * groups + 1))
        count = np.diff(cuts).reshape(-1, 3)
        value = (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(-1, 3)
        tag = mix(np.arange(groups) * 4 + np.uint64(band << 40))
        for i, (a, b) in enumerate(PAIRS_OF_PARTS):
            keys = mix(mix(value[:, a] + tag) + value[:, b] + np.uint64(i))
            found.append(keys[count[:, a] + count[:, b] > 0])
        if np.minimum((count > 0).sum(axis=1), 2).sum() <= k:
            found.append(mix(shingles + tag[0] + np.uint64(3)))
    return np.concatenate(found)


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``node``, the key of its set (null if empty), and its ``odd`` slices."""
    def run(batches):
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            counts = np.array([len(s) for s in sets])
            keys = np.array([set_key(s) for s in sets], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(keys.view(np.int64), mask=counts == 0),
                 pa.array([odd_slices(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "odd"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, node long, odd array<long>")


def sign_sets(docs: DataFrame, size: int, part: int, whole: int) -> DataFrame:
    """All signatures of all sets; a set that a task has met before is not repeated."""
    def run(batches):
        seen: set[int] = set()
        for batch in slices(batches):
            keys, found = [], []
            for s in shingle_sets(batch.column("text"), size):
                if len(s) and (key := set_key(s)) not in seen:
                    if len(seen) < 1_000_000:
                        seen.add(key)
                    found.append(signatures(s, part, whole))
                    keys.append(key)
            if keys:
                nodes = np.repeat(np.array(keys, dtype=np.uint64), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays([signed(np.concatenate(found)), signed(nodes)], ["signature", "node"])
    return docs.select("text").mapInArrow(run, "signature long, node long")


def shared_signatures(signed_sets: DataFrame) -> DataFrame:
    """Of the signatures that two or more sets have: one row for each set, with one set as the ``center`` of them all.

    Rows arrive sorted, and only one signature's current set is in memory.
    """
    def run(batches):
        signature = node = center = None  # of the last row so far
        for batch in batches:
            s, n = (batch.column(i).to_numpy() for i in (0, 1))
            if signature is not None:  # the last row comes again, as it may share its signature with this batch
                s, n = np.concatenate([[signature], s]), np.concatenate([[node], n])
            new = np.concatenate([[True], s[1:] != s[:-1]])
            start = np.flatnonzero(new)
            centers = np.repeat(n[start], np.diff(np.append(start, len(s))))
            if signature is not None:
                centers[: start[1] if len(start) > 1 else len(s)] = center
            keep = (n != centers) & np.concatenate([[signature is None], (s[1:] != s[:-1]) | (n[1:] != n[:-1])])
            signature, node, center = s[-1], n[-1], centers[-1]
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (s, n, centers)],
                                             ["signature", "node", "center"])
    return (signed_sets.repartition("signature").sortWithinPartitions("signature", "node")
            .mapInArrow(run, "signature long, node long, center long"))


def sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The sets of the documents whose ``doc_id`` is in ``wanted``, as ``node`` and ``shingles``."""
    may_be_wanted = likely_among(wanted, "doc_id")

    def run(batches):
        for batch in slices(b.filter(may_be_wanted(b.column("slot"))) for b in batches):
            sets = list(shingle_sets(batch.column("text"), size))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array([set_key(s) for s in sets], dtype=np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), signed(np.concatenate(sets)))], ["doc_id", "node", "shingles"])
    # Texts stay where they are; only sets are joined.
    made = (docs.select("doc_id", "text", filter_slot("doc_id").alias("slot"))
            .mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, node long, shingles array<long>"))
    return (made.where(F.size("shingles") > 0).join(wanted, made["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
            .select("node", "shingles"))


def similar_pairs(pairs: DataFrame, facts: DataFrame, docs: DataFrame, size: int, part: int, whole: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets have a Jaccard similarity of at least part / whole.

    Only the sets of these pairs are made and moved; ``facts`` has a document for each node.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(facts.join(nodes, "node", "left_semi").select("doc_id").distinct(), "wanted")
    sets = stored(sets_of(docs, wanted, size), "shingles")
    one = {c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab"}
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(one["a"], "a").join(one["b"], "b")
            .where(both * (whole + part) >= (F.size("set_a") + F.size("set_b")) * part).select("a", "b"))


def odd_slices(shingles: np.ndarray) -> np.ndarray:
    """A bit for each slice of the domain in which the set has an odd number of elements, in 64-bit words.

    There are about two slices for each element, so that elements seldom share one and cancel out.
    """
    slices_of_set = 64 << max(0, (len(shingles) // 32).bit_length())
    counts = np.bincount((shingles & np.uint64(slices_of_set - 1)).astype(np.int64), minlength=slices_of_set)
    return np.packbits((counts & 1).astype(bool), bitorder="little").view(np.int64)


def may_be_similar(part: int, whole: int) -> Column:
    """Whether the sets of two rows can be similar at all, going by their odd slices.

    Where these differ, there is an element that only one of the sets has. The larger
    set may have twice as many slices; its two halves are then laid over each other.
    """
    words = F.least(F.size("odd"), F.size("other_odd"))

    def folded(odd: Column) -> Column:
        halves = F.zip_with(F.slice(odd, F.lit(1), words), F.slice(odd, words + 1, words), lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(odd) == words, odd).when(F.size(odd) == 2 * words, halves)

    apart = F.aggregate(F.zip_with(folded(F.col("odd")), folded(F.col("other_odd")), lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                        F.lit(0), lambda total, n: total + n)
    smaller, both = F.least("size", "other_size"), F.col("size") + F.col("other_size")
    return (smaller * whole >= (both - smaller) * part) & (F.coalesce(apart, F.lit(0)) * (whole + part) <= both * (whole - part))


def possible_pairs(pairs: DataFrame, facts: DataFrame, part: int, whole: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that may be similar."""
    other = facts.select(F.col("node").alias("b"), F.col("size").alias("other_size"), F.col("odd").alias("other_odd"))
    return (pairs.join(facts.select(F.col("node").alias("a"), "size", "odd"), "a").join(other, "b")
            .where(may_be_similar(part, whole)).select("a", "b"))


def still_apart(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of the rows ``signature``, ``node`` whose signature occurs in several groups, with each node's ``root``."""
    placed = placed.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return placed.join(several.select("signature"), "signature")


def without_equals(placed: DataFrame) -> DataFrame:
    """Keep one of the signatures that exactly the same nodes have: two sets that are rather alike share hundreds."""
    nodes = placed.groupBy("signature").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"),
                                            F.bit_xor(F.xxhash64("node")).alias("all"))
    return placed.join(nodes.groupBy("n", "low", "high", "all").agg(F.min("signature").alias("signature")).select("signature"), "signature")


def ordered_pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicates(docs: DataFrame, size: int = 5, part: int = 4, whole: int = 5) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``part / whole`` of their ``size``-word n-grams.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its set) and ``component_id``, the smallest ``doc_id`` that a chain of
    links reaches. Words are compared without regard to the case of A to Z.
    Texts that are null, empty or without words are linked with nothing.
    Rows with a null ``doc_id`` take part like others; a group of such rows
    alone has a null ``component_id``. Ids may be of any type that can be sorted. Other columns are ignored.

    Equal sets are one node of the graph from the start. Sets that share a
    signature are first compared with one of them, then with another. Only sets that this leaves
    in different components are then compared with one another, and only where
    a short digest of their elements allows them to be similar, so a large
    group of near copies costs a comparison for each copy, not for each pair.
    """
    with temporary_tables(docs.sparkSession):
        members = stored(describe_sets(docs, size), "sets")
        shared = stored(shared_signatures(sign_sets(docs, size, part, whole)), "signatures")
        stars = stored(shared.select(*ordered_pair("node", "center")).distinct(), "stars")
        nodes = stars.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        facts = stored(members.join(nodes, "node").groupBy("node")
                       .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("odd").alias("odd")), "facts")

        def linked(pairs: DataFrame, name: str) -> DataFrame:
            return stored(similar_pairs(stored(pairs, "candidates"), facts, docs, size, part, whole), name)

        links = linked(possible_pairs(stars, facts, part, whole), "links")
        groups = connected_components(links)
        # Centers have been compared with all others of their signature.
        placed = stored(still_apart(shared.select("signature", "node"), groups), "apart")
        # Most sets that are left have a partner among many in a large group; one more center for each signature finds it.
        center = placed.groupBy("signature").agg(F.min_by(F.struct("node", "root"), F.xxhash64("signature", "node")).alias("center"))
        pairs = placed.join(center, "signature").where("root <> center.root").select(*ordered_pair("node", "center.node")).distinct()
        found = linked(possible_pairs(pairs, facts, part, whole), "second_links")
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)
            placed = stored(still_apart(placed.drop("root"), groups), "apart")
        placed = stored(without_equals(placed).join(facts.drop("doc_id"), "node"), "apart")
        others = placed.toDF(*[c if c == "signature" else f"other_{c}" for c in placed.columns])
        rest = (placed.join(others, (placed["signature"] == others["signature"]) & (F.col("root") < F.col("other_root")) & may_be_similar(part, whole))
                .select(*ordered_pair("node", "other_node")).distinct())
        more = linked(rest, "more_links")
        if not more.isEmpty():
            groups = connected_components(links.union(more))
        placed = stored(members.join(groups, "node", "left")
                        .select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root")), "members", keep=True)
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(smallest, "root", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word n-grams have a Jaccard similarity of at least 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4, part=85, whole=100)
