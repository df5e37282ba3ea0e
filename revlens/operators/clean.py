"""Cleaning steps: projection, renaming, null removal, group-size filters, sentiment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import to_sentiment

# Raw apparel columns and the names the sentiment table gives them.
CLOTHING_RENAMES = {
    "review_text": "review_body",
    "rating": "star_rating",
    "class_name": "product_category",
}


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep (and order) the ``keep`` columns, then drop the ``drop`` columns."""
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    return df


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with any null (in ``subset`` when given)."""
    return df.na.drop("any", subset=subset)


def filter_group_size(df: DataFrame, keys: list[str], above: int = 10) -> DataFrame:
    """Keep rows whose ``keys`` group has strictly more than ``above`` rows.

    Counted with a partial aggregation and applied with a semi join, so no
    group is ever gathered into one task; the group-count side is small and
    adaptive execution broadcasts it when its measured size allows.
    """
    big = df.groupBy(*keys).count().where(F.col("count") > above).drop("count")
    return df.join(big, on=keys, how="left_semi").select(*df.columns)


def tag_rows(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns, such as an ingest time or a split name."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def stringify(df: DataFrame) -> DataFrame:
    """Cast text, list and struct columns to text (lists print as ``[1, 2]``); leave numbers alone."""
    cols = []
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        ref = F.col(f"`{f.name}`")
        cols.append(ref.cast("string").alias(f.name) if kind in ("string", "array", "struct", "map") else ref)
    return df.select(*cols)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def clean_reviews(raw: DataFrame, renames: dict[str, str] | None = None,
                  min_group_rows: int = 10) -> DataFrame:
    """Raw apparel reviews to the sentiment table.

    Rename, keep body, rating and category, drop rows with a null among them,
    label sentiment from the rating (drop the rating), then drop categories
    with ``min_group_rows`` rows or fewer.
    """
    mapping = CLOTHING_RENAMES if renames is None else renames
    kept = project(rename(raw, mapping), keep=["review_body", "star_rating", "product_category"])
    kept = drop_nulls(kept)
    labelled = kept.select(to_sentiment("star_rating").alias("sentiment"), "review_body", "product_category")
    return filter_group_size(labelled, ["product_category"], above=min_group_rows)
