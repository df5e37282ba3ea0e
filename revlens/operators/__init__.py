"""DataFrame building blocks: cleaning, aggregation, sampling, quality, bias, evaluation,
text features, models, versions and log metrics."""
