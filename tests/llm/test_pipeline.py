import os

import pytest

import corpus_pipeline
from revlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read_table(spark, data_dir, "documents")
    columns, rows = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "test")
        assert docs.dtypes == columns
        print(folder, name, rows, docs.count())
        assert 0.75 * rows < docs.count() < rows or folder == "odd" or name == "repeated passages"
        rows = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.where("start = 0").count() == rows
