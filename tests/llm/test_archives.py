import base64
import gzip
import hashlib

import pytest

from revlens.llm.archives import VERSION_LINE, archived_pages, index_archives, read_record, write_archives

# Made-up pages; some hold a whole record or bare version lines in their text.
FAKE = VERSION_LINE + "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
HTML = ["<p>é</p>", "", None, "<p>é</p>", FAKE, f"x{FAKE}{FAKE}y\r\n\r\n", VERSION_LINE, "\n\r\n", "b" * 3000, FAKE + "c" * 2000 + VERSION_LINE + "d" * 900, " "]
ROWS = [(i, None if i % 5 == 4 else f"http://a.example/{i}\r\nX: y", HTML[i % len(HTML)]) for i in range(60)]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("part", ["128m", "700b"])
def test_pages_come_back(spark, tmp_path, part):
    pages = spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, digest string").coalesce(2)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    try:
        found = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for i, _, html in ROWS:
        first.setdefault(html or "", i)
    assert found == {i: (len((h or "").encode()), digest(h), "response" if first[h or ""] == i else "revisit", None if first[h or ""] == i else first[h or ""])
                     for i, _, h in ROWS}


def test_repeated_and_missing_ids(spark, tmp_path):
    rows = [(1, "u", "a"), (1, "u", "a"), (None, "u", "a"), (2, "", "a"), (3, None, "bb")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), least_revisit_bytes=1)
    found = index_archives(spark, str(tmp_path / "w")).collect()
    assert sorted((r.record_id, r.record_type, r.payload_bytes) for r in found) == sorted(
        [("<urn:page:1>", "response", 1)] * 2 + [("<urn:page:>", "response", 1), ("<urn:page:2>", "revisit", 0), ("<urn:page:3>", "response", 2)])


def test_damaged_records_and_no_pages(spark, tmp_path):
    assert read_record(b"no header") == read_record(b"1\r\nno header") == (0, None)
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert index_archives(spark, str(tmp_path / "none")).collect() == []
    good = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "a.warc").write_text(good + good.replace(": 2", ": 1") + good, newline="")
    (tmp_path / "bad" / "b.warc").write_text("x" + good, newline="")
    assert len(index_archives(spark, str(tmp_path / "bad"), skip_others=True).collect()) == 2
    with pytest.raises(ValueError, match="b.warc"):
        index_archives(spark, str(tmp_path / "bad"))


def test_older_and_compressed_archives(spark, tmp_path):
    pages = spark.createDataFrame([(i, u, h) for i, u, h in ROWS], "page_id long, url string, html string").coalesce(1)
    write_archives(pages, str(tmp_path / "plain"))
    found = index_archives(spark, str(tmp_path / "plain")).drop("file").collect()
    data = next((tmp_path / "plain").glob("part-*")).read_bytes()
    starts = sorted(r.offset for r in found)
    records = [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)], strict=True)]
    older = [r.replace(b"WARC/1.1", b"WARC/1.0", 1) for r in records]
    for name, content in (("old.warc", b"".join(older)), ("new.warc.gz", b"".join(map(gzip.compress, records))),
                          ("old.warc.gz", b"".join(map(gzip.compress, older)))):
        (tmp_path / name).write_bytes(content)
        again = index_archives(spark, str(tmp_path / name)).drop("file").collect()
        assert sorted(again) == sorted(found) and len(again) == len(ROWS), name
