import os

import pyarrow.parquet as pq

from revlens.plans.storage_queries import ingest_reviews_parquet
from revlens.streaming.ingest import read_ingested, start_review_ingest, stream_ingest_reviews


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _deliver(src, dest, n_files):
    """Cut a table into files in landed_at order, as a delivery stream would."""
    table = pq.read_table(src).sort_by("landed_at")
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // n_files)
    names = []
    for i in range(n_files):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_stream_equals_batch(spark, odd, tmp_path):
    streamed = stream_ingest_reviews(spark, odd, root=str(tmp_path / "s"))
    batch = ingest_reviews_parquet(spark, odd, location=str(tmp_path / "b"))
    assert _rows(streamed) == _rows(batch)


def test_restart_adds_no_duplicates(spark, odd, tmp_path):
    staged = str(tmp_path / "staged")
    arriving = str(tmp_path / "arriving")
    os.makedirs(arriving)
    names = _deliver(f"{odd}/product_reviews.parquet", staged, 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for name in names[:2]:
        os.link(name, os.path.join(arriving, os.path.basename(name)))
    start_review_ingest(spark, arriving, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    start_review_ingest(spark, arriving, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for name in names[2:]:
        os.link(name, os.path.join(arriving, os.path.basename(name)))
    start_review_ingest(spark, arriving, out, ckpt, max_files_per_trigger=1).awaitTermination()
    batch = ingest_reviews_parquet(spark, odd, location=str(tmp_path / "b"))
    assert _rows(read_ingested(spark, out)) == _rows(batch)
