"""Fingerprints of texts from the phrases that a Lempel-Ziv compressor would learn from them.

The parser cuts a text into the shortest phrases that it has not met before. Texts
that would compress each other well share many phrases. A fingerprint keeps the
smallest phrase key in each of 128 slots, so the share of equal slots of two
fingerprints estimates the share of phrases that their texts have in common.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from revlens.llm.words import mix, powers

SLOTS = 128
# A full dictionary is begun afresh, as compressors do, so memory stays bounded for texts of any length.
DICTIONARY_PHRASES = 1 << 20
_STEP = 0xA0761D6478BD642F
_EMPTY = np.uint64(2**64 - 1)


def phrase_lengths(text: str) -> np.ndarray:
    """The lengths of the phrases one after another; the text's last piece may be a phrase met before and is left out then."""
    found, known, phrase = [], {}, ""
    for character in text:
        phrase += character
        if phrase not in known:
            known[phrase] = None
            phrase = ""
            if len(known) == DICTIONARY_PHRASES:
                found.append(np.fromiter(map(len, known), np.int64, len(known)))
                known = {}
    return np.concatenate([*found, np.fromiter(map(len, known), np.int64, len(known))])


def phrase_keys(text: str) -> np.ndarray:
    """A 64-bit key for each phrase that depends on its characters alone."""
    ends = np.concatenate([[0], np.cumsum(phrase_lengths(text))])
    codes = np.frombuffer(text[: ends[-1]].encode("utf-32-le"), np.uint32)
    up, down = powers(_STEP, len(codes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(1)) * up[:-1], dtype=np.uint64)])
    return mix((total[ends[1:]] - total[ends[:-1]]) * down[ends[:-1]] + np.diff(ends).astype(np.uint64))


def fill_slots(least: np.ndarray) -> np.ndarray:
    """Give each empty slot the key of another slot, tried in an order that is the same for all texts."""
    out, attempt = least.copy(), 0
    row, slot = np.nonzero((least == _EMPTY) & (least != _EMPTY).any(axis=1, keepdims=True))
    while len(row):
        attempt += 1
        other = (mix(slot.astype(np.uint64) + np.uint64(attempt * SLOTS)) % np.uint64(SLOTS)).astype(np.int64)
        taken = least[row, other]
        out[row, slot] = taken
        row, slot = row[taken == _EMPTY], slot[taken == _EMPTY]
    return out


def least_keys(text: str | None) -> np.ndarray:
    """The smallest phrase key of each slot."""
    least = np.full(SLOTS, _EMPTY)
    if text:
        keys = phrase_keys(text)
        np.minimum.at(least, (keys >> np.uint64(57)).astype(np.int64), keys)
    return least


@arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text: 256 hexadecimal digits, or an empty string if the text is null or empty.

    Equal texts have equal fingerprints, on any cluster and in any run.
    """
    least = np.array([least_keys(t.as_py()) for t in texts]).reshape(-1, SLOTS)
    digits = (fill_slots(least) & np.uint64(0xFF)).astype(np.uint8).tobytes().hex()
    edges = pairwise(range(0, len(digits) + 1, 2 * SLOTS))
    return pa.array([digits[a:b] if some else "" for (a, b), some in zip(edges, (least != _EMPTY).any(axis=1), strict=True)], pa.string())


@arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """About which share of all their phrases two texts have in common, going by their fingerprints.

    1 for equal texts, two empty ones included, and 0 if just one of them is empty. A null fingerprint counts as empty.
    """
    one, other = pc.fill_null(one, ""), pc.fill_null(other, "")
    result = np.array(pc.equal(one, other)).astype(float)
    both = np.flatnonzero(np.array(pc.and_(pc.not_equal(one, ""), pc.not_equal(other, ""))))
    if len(both):
        digits = [np.frombuffer("".join(x.take(pa.array(both)).to_pylist()).encode(), np.uint16).reshape(-1, SLOTS) for x in (one, other)]
        # One slot in 256 agrees by chance.
        result[both] = np.maximum(0, ((digits[0] == digits[1]).mean(axis=1) * 256 - 1) / 255)
    return pa.array(result)
