import json
import math
import re

import numpy as np
import pytest

from revlens.operators.supplied_models import WordScores, score_with_model


def test_odd_texts_and_names(spark, tmp_path):
    # Made up for the test: K is the Kelvin sign, which is no ASCII letter though its lower case is one.
    texts = [None, "", "Great,GREAT;greatest", "great " * 3000, "loves love broke", "broKe", "loveé"]
    model = WordScores(["great", "love", "broke"], [[0, 0, 1], [0, 0, 1], [1, 0, 0]])
    model.save(spark, str(tmp_path / "m.npz"))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, _row string, _scores string")
    rows = sorted(score_with_model(df, "_row", str(tmp_path / "m.npz"), WordScores.load, batch_size=2).collect())
    assert [r.predicted_label for r in rows] == [None, -1, 1, 1, -1, -1, 1]
    assert [r.probability for r in rows[:2]] == [None, pytest.approx(1 / 3)] and rows[3].probability == 1
    with pytest.raises(Exception, match="already exists"):
        model.save(spark, str(tmp_path / "m.npz"))


def test_any_file_and_any_classes(spark, tmp_path):
    (tmp_path / "lengths.json").write_text(json.dumps({"long": 5}))

    def load(file):
        longest = json.load(file)["long"]
        return lambda texts: np.array([[len(t) <= longest, len(t) > longest] for t in texts], dtype=float)

    df = spark.createDataFrame([("short",), ("longer",)], "text string")
    scored = score_with_model(df, "text", str(tmp_path / "lengths.json"), load, classes=[10, 20]).collect()
    assert {r.text: r.predicted_label for r in scored} == {"short": 10, "longer": 20}
    wrong = score_with_model(df, "text", str(tmp_path / "lengths.json"), load, classes=[10, 20, 30]).collect()
    assert all(r.predicted_label is None and r.probability is None for r in wrong)
