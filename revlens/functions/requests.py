"""Scoring-request payloads and replies as JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Only standard JSON counts.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def first_feature(payload) -> Column:
    """The text to score: the first element of ``features`` when it is a string, else null.

    A payload is usable only when it parses as a JSON object whose
    ``features`` is a non-empty list starting with a string; other keys and
    elements are ignored. Of a repeated key the last value counts.
    """
    text = _col(payload)
    # The parser stops after the first JSON value; in a list that must go on
    # with the payload's own digest, nothing else can follow the payload.
    digest = F.md5(text.cast("binary"))
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT)
    alone = (F.size(parts) == 2) & (parts[1] == digest) & text.rlike(r"^[ \t\r\n]*\{")
    items = F.from_json(F.when(alone, parts[0]), "features array<string>", _STRICT)["features"]
    # As an array of texts a number would look like text; the list's own JSON tells them apart.
    as_json = F.from_json(F.when(alone, parts[0]), "features string", _STRICT)["features"]
    return F.when(as_json.startswith('["'), items[0])


def reply_json(probability, predicted_label) -> Column:
    """``{"probability": p, "predicted_label": y}``."""
    return F.to_json(F.struct(_col(probability).alias("probability"), _col(predicted_label).alias("predicted_label")))
