import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm.quality import STATISTICS, quality_scores, score_quality, train_quality
from revlens.llm.toxicity import score_toxicity, toxic_scores, train_toxicity
from revlens.sources.tables import read_table

ODD = [(1, None), (1, None), (2, ""), (3, " \n "), (4, "!!!"), (None, "a b"), (5, "word " * 30000)]


@pytest.mark.parametrize(("scores", "target"), [(quality_scores, "quality"), (toxic_scores, "toxic")])
def test_held_out_documents_are_told_apart(spark, scores, target):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = (scores(spark, data_dir).where("held_out").join(read_table(spark, data_dir, "labels"), "doc_id")
            .select("score", "predicted", F.col(target).alias("label")).where("label is not null").collect())
    score, said, label = (np.array([r[i] for r in rows]) for i in range(3))
    order = np.argsort(np.argsort(score))
    good = label == 1
    area = (order[good].mean() - (good.sum() - 1) / 2) / (~good).sum()
    print(target, "area under the curve", area, "right", (said == label).mean(), "recall", said[good].mean(), "false", said[~good].mean())
    assert area > 0.95 and (said == label).mean() > 0.95


def test_sentence_that_offends_is_found(spark, docs_of):
    # Made-up texts: only the invented word "blarg" makes a document toxic.
    rows = [(i, f"plain words here {i % 7}. others {i % 5} follow! " + ("you are blarg indeed. fine" if i % 4 == 0 else "you are fine")) for i in range(200)]
    sample = docs_of(rows).withColumn("label", (F.col("doc_id") % 4 == 0).cast("int"))
    found = score_toxicity(docs_of([*rows[:8], *ODD]), train_toxicity(sample)).collect()
    for r in found:
        if r.text and "blarg" in r.text:
            assert r.score > 0.7 and r.worst_sentence == "you are blarg indeed"
        else:
            assert r.score < 0.3
    assert len(found) == 8 + len(ODD)


def test_odd_texts_and_missing_labels(spark, docs_of):
    none = docs_of([]).withColumn("label", F.lit(1))
    docs = docs_of(ODD).withColumn("score", F.lit("clash"))
    assert {r.score for r in score_quality(docs, train_quality(none)).collect()} == {0.5}
    for model in (train_toxicity(none), train_toxicity(docs_of([(1, "a b c")]).withColumn("label", F.lit(0)))):
        found = score_toxicity(docs, model).collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)
    few = docs_of(ODD[:4]).withColumn("label", F.lit(1))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, train_quality(few)).collect())
    assert len(STATISTICS) == 17
