import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def docs_of(spark: SparkSession):
    """Build a table of documents from pairs of an id and a text."""
    def build(rows, partitions: int = 3):
        full = [(i, t, "en", "made up", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").repartition(partitions)
    return build
