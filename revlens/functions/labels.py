"""Sentiment labels derived from star ratings, and their class ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment values and their class ids, in class-id order.
SENTIMENTS = (-1, 0, 1)
CLASS_IDS = (0, 1, 2)
STAR_RATINGS = (1, 2, 3, 4, 5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_sentiment(rating) -> Column:
    """Ratings 1 and 2 are negative (-1), 3 neutral (0), 4 and 5 positive (1); others null."""
    r = _col(rating)
    return (F.when(r.isin(1, 2), F.lit(-1))
            .when(r == 3, F.lit(0))
            .when(r.isin(4, 5), F.lit(1)))


def is_known_rating(rating) -> Column:
    r = _col(rating)
    return r.isNotNull() & r.between(1, 5)


def sentiment_to_class_id(sentiment, strict: bool = True) -> Column:
    """Map -1, 0, 1 to class ids 0, 1, 2.

    With ``strict`` an unknown label stops the job instead of silently
    producing a null class id.
    """
    s = _col(sentiment)
    mapped = F.when(s == -1, F.lit(0)).when(s == 0, F.lit(1)).when(s == 1, F.lit(2))
    if not strict:
        return mapped
    return F.when(mapped.isNotNull(), mapped).otherwise(
        F.raise_error(F.concat(F.lit("unknown sentiment label: "), F.coalesce(s.cast("string"), F.lit("null"))))
    ).cast("int")


def class_id_to_sentiment(class_id) -> Column:
    """Map class ids 0, 1, 2 back to -1, 0, 1; anything else null."""
    c = _col(class_id)
    return F.when(c.isin(*CLASS_IDS), (c - 1).cast("int"))
