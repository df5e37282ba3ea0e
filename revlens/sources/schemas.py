"""Fixed schemas of the delivered review files and of the tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a delivered review line, in file order (tab-separated, with a header).
RAW_REVIEW_DDL = (
    "marketplace STRING, customer_id STRING, review_id STRING, product_id STRING, "
    "product_parent STRING, product_title STRING, product_category STRING, "
    "star_rating INT, helpful_votes INT, total_votes INT, vine STRING, "
    "verified_purchase STRING, review_headline STRING, review_body STRING, review_date STRING"
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()

RAW_REVIEW_SCHEMA = _struct(
    ("marketplace", _S), ("customer_id", _S), ("review_id", _S), ("product_id", _S),
    ("product_parent", _S), ("product_title", _S), ("product_category", _S),
    ("star_rating", _I), ("helpful_votes", _I), ("total_votes", _I), ("vine", _S),
    ("verified_purchase", _S), ("review_headline", _S), ("review_body", _S), ("review_date", _S),
)

# The landing columns that accompany every delivered line.
LANDING_DDL = "source_file STRING, landed_at TIMESTAMP"

# Column order of the typed review table: partition column after the data
# columns, review year beside the typed review date, landing columns last.
REVIEW_TABLE_COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
    "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase",
    "review_headline", "review_body", "year", "review_date", "product_category",
    "source_file", "landed_at",
]

# The apparel review file: a leading index column, then the review fields.
CLOTHING_DDL = (
    "row_index BIGINT, clothing_id INT, age INT, title STRING, review_text STRING, rating INT, "
    "recommended_ind INT, positive_feedback_count INT, division_name STRING, "
    "department_name STRING, class_name STRING"
)

# The cleaned sentiment table written for SQL exploration.
SENTIMENT_DDL = "sentiment INT, review_body STRING, product_category STRING"
SENTIMENT_SCHEMA = _struct(("sentiment", _I), ("review_body", _S), ("product_category", _S))
