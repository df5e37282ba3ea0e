import json
import os


def _majority_share(rows, col):
    counts = {}
    for r in rows:
        counts[r[col]] = counts.get(r[col], 0) + 1
    return max(counts.values()) / len(rows)


def test_request_parsing(spark):
    from revlens.functions.requests import first_feature
    # Payloads made up for the test, covering the accepted and rejected shapes.
    payloads = ['{"features": ["great dress"]}', '{"features": [1]}', '{"features": []}', '{"features": [null]}',
                '{"feat": ["x"]}', '{"features": ["a", 2], "x": 1}', '{"features": ["tru', '["x"]',
                '{"features": "x"}', None, '{"features": ["caf\\u00e9"]}', '{"x": 1, "x": 2, "features": ["ok", {"y": 1, "y": 2}]}',
                '{"features": ["a"], "features": [1]}', '{"features": "[\\"x\\"]"}', "{'features': ['a']}", '{"features": ["a"]}, {}',
                '"{\\"features\\": [\\"a\\"]}"']
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = [r[0] for r in df.select(first_feature("p")).collect()]
    assert got == ["great dress", None, None, None, None, "a", None, None, None, None, "café", "ok", None, None, None, None, None]
