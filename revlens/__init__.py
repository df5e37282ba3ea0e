"""revlens: review analytics and sentiment-model data preparation on Apache Spark.

The package is organised by role:

- ``revlens.sources``   reading and writing tables, delimited text, catalog entries;
- ``revlens.functions`` column expressions (dates, text, labels, logits, JSON);
- ``revlens.operators`` DataFrame-to-DataFrame building blocks (cleaning,
  sampling, quality, bias, evaluation, text features, models);
- ``revlens.plans``     the named jobs, each a function ``(spark, data_dir)``
  returning a DataFrame;
- ``revlens.streaming`` Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
