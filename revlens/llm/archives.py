"""Writing web pages to WARC archives, and indexing archives in parallel.

An archive is cut at every occurrence of the text that starts a record.
A payload may contain that text too, so each piece is only a candidate, from
which the stated length leads to the next record. Following these links from the start of the
file finds the true records. Tasks follow them inside their part of a file. Between
parts, pointers are doubled, so a file of any size takes few steps.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.storage import stored
from revlens.session import run_dir
from revlens.sources.tables import read_table

VERSION_LINE = "WARC/1.1\r\n"
# What the version lines of all records begin with, whether they are of version 1.0 or 1.1.
RECORD_START = "WARC/1."
RECORD_ID = "urn:page:"
INDEX = ("record_id string, record_type string, target_uri string, refers_to string, "
         "payload_bytes long, payload_digest string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def describe_payloads(pages: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            payloads = pc.fill_null(batch.column("html"), "").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(map(payload_digest, payloads))), pa.array(list(map(len, payloads)), pa.int64())],
                                             [*batch.schema.names, "digest", "size"])
    kinds = dict(pages.dtypes)
    return pages.mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in pages.columns) + ", digest string, size long")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_revisit_bytes: int = 0) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to files in the new folder ``path``.

    The payload is the html in UTF-8; null is empty. Of pages with the same
    payload of at least ``least_revisit_bytes``, the one with the smallest ``page_id`` is
    a response, and the others are revisits that refer to it and hold no payload. Rows that repeat
    that smallest ``page_id``, and rows without one, are responses. Other columns are ignored.
    """
    described = describe_payloads(pages.select("page_id", "url", "html"))
    first = (describe_payloads(pages.select("page_id", "html")).where(F.col("size") >= least_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id").drop("last_id"))
    described = described.join(stored(first, "revisited"), "digest", "left").withColumn("revisit", F.coalesce(F.expr("page_id > first_id"), F.lit(False)))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    payload = F.when(F.col("revisit"), "").otherwise(F.coalesce("html", F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    name = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    record = F.concat(
        F.lit(VERSION_LINE), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.lit(date)), F.when(F.length("url") > 0, line("WARC-Target-URI", url)).otherwise(""),
        F.when(F.col("revisit"), F.concat(line("WARC-Refers-To", name("first_id")),
               line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(F.concat(http, payload)).cast("string")), F.lit("\r\n"), http, payload, F.lit("\r\n\r"))
    described.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "none").text(path)


def read_record(piece: bytes) -> tuple[int, dict | None]:
    """How many bytes of the record follow ``RECORD_START`` (0 if no record starts there), and its index entry if it is complete."""
    if not re.match(rb"\d\r\n", piece):
        return 0, None
    end = piece.find(b"\r\n\r\n")
    length = re.search(rb"(?:^|\r\n)content-length:[ \t]*(\d+)[ \t]*(?=\r\n|$)", piece[:max(end, 0)], re.IGNORECASE)
    if not length:
        return 0, None
    size = end + 4 + int(length[1]) + 4
    if size > len(piece):
        return size, None
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in piece[:end].decode("utf-8", "replace").split("\r\n"))}
    block = piece[end + 4: size - 4]
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    return size, {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
                  "refers_to": fields.get("warc-refers-to"), "payload_bytes": len(payload), "payload_digest": payload_digest(payload)}


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the starts of possible records, in file order within each part of a file that one task reads."""
    return (spark.read.option("lineSep", RECORD_START).text(path)
            .select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("part")))


def number_pieces(batches):
    """Each piece with its file, part, and place counted from the start of the part."""
    now, at = None, 0
    for batch in batches:
        for piece, file, part in zip(batch.column("piece"), batch.column("file").to_pylist(), batch.column("part").to_pylist(), strict=True):
            if (file, part) != now:
                now, at = (file, part), 0
            piece = piece.as_buffer().to_pybytes()
            yield file, part, at, piece
            at += len(piece) + len(RECORD_START)


def index_candidates(pieces: DataFrame) -> DataFrame:
    """One row per piece: where it starts and ends, where its record would end, and the index entry if the piece holds all of it."""
    entry = pa.struct([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in INDEX.split(", ")])
    kinds = {"file": pa.string(), "part": pa.int64(), "at": pa.int64(), "until": pa.int64(), "next": pa.int64(), "entry": entry}

    def run(batches):
        rows = []
        for file, part, at, piece in number_pieces(batches):
            size, found = read_record(piece)
            rows.append((file, part, at, at + len(piece) + len(RECORD_START), at + size + len(RECORD_START) if size else None, found))
            if len(rows) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))
    fields = INDEX.replace(" string", ": string").replace(" long", ": long")
    return pieces.mapInArrow(run, f"file string, part long, at long, until long, next long, entry struct<{fields}>")


def follow_parts(candidates: DataFrame) -> DataFrame:
    """Where each candidate's chain of records leaves its part of the file: ``exit``, null if the chain breaks."""
    def run(table: pa.Table) -> pa.Table:
        at, until = table.column("at").to_numpy(), table.column("until").to_numpy()
        order = np.argsort(at)
        place = {int(at[i]): i for i in order}
        after = table.column("next").to_pylist()
        end = int(until.max())
        leaves: list[int | None] = [None] * len(at)
        for i in order[::-1]:
            if after[i] is not None:
                leaves[i] = after[i] if after[i] >= end else leaves[place[after[i]]] if after[i] in place else None
        return table.append_column("exit", pa.array(leaves, pa.int64()))
    columns = candidates.select("file", "part", "at", "until", "next")
    return columns.groupBy("file", "part").applyInArrow(run, "file string, part long, at long, until long, next long, exit long")


def reachable_entries(chains: DataFrame) -> DataFrame:
    """The records at which the chain from the start of each file enters a part, found by pointer doubling."""
    start = chains.where(F.col("at") == len(RECORD_START)).select("file", "at")
    targets = chains.select("file", F.col("exit").alias("at")).where("at is not null").union(start).distinct()
    jumps = stored(chains.join(targets, ["file", "at"]).select("file", "at", "exit"), "jumps")
    reached = stored(start, "reached")
    while True:
        more = reached.join(jumps, ["file", "at"]).select("file", F.col("exit").alias("at")).join(
            jumps.select("file", "at"), ["file", "at"], "left_semi").join(reached, ["file", "at"], "left_anti").distinct()
        more = stored(more, "reached")
        if more.isEmpty():
            return reached
        reached = stored(reached.union(more), "reached")
        further = jumps.select("file", F.col("at").alias("exit"), F.col("exit").alias("further"))
        jumps = stored(jumps.join(further, ["file", "exit"], "left").select("file", "at", F.col("further").alias("exit")), "jumps")


def index_archives(spark: SparkSession, path: str, skip_others: bool = False) -> DataFrame:
    """Index all records of the WARC files in ``path``, of version 1.0 or 1.1, plain or compressed (``.warc.gz``).

    Returns ``file``, ``offset`` (of the record's version line, in the uncompressed text), ``record_id``, ``record_type``,
    ``target_uri``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1), both taken
    from the payload as it is in the file. Version lines inside payloads start no record. A
    file's records end where one is damaged. A file that does not start with a record is an error, unless
    ``skip_others`` is set; empty files have no records. A plain file is read by many tasks, a compressed one by one task.
    """
    pieces = read_pieces(spark, path)
    candidates = stored(index_candidates(pieces), "candidates")
    starts = (F.col("at") == len(RECORD_START)) & F.col("next").isNotNull()
    parts = candidates.groupBy("file", "part").agg(F.max("until").alias("size"), F.bool_or(starts).alias("starts"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored(parts.select("file", "part", before.alias("base"), "starts"), "parts")
    others = [] if skip_others else parts.where("base = 0 and not starts").select("file").limit(5).collect()
    if others:
        raise ValueError(f"no WARC record starts these files: {', '.join(r.file for r in others)}")
    parts = parts.drop("starts")
    placed = candidates.join(parts, ["file", "part"]).select(
        "file", "part", (F.col("at") + F.col("base")).alias("at"), (F.col("until") + F.col("base")).alias("until"),
        (F.col("next") + F.col("base")).alias("next"), "entry")
    chains = stored(follow_parts(placed), "chains")
    entries = reachable_entries(chains)

    def walk(known: pa.Table, entered: pa.Table) -> pa.Table:
        after = dict(zip(known.column("at").to_pylist(), known.column("next").to_pylist(), strict=True))
        found = []
        for at in entered.column("at").to_pylist():
            while at in after and after[at] is not None:
                found.append(at)
                at = after[at]
        file = known.column("file")[0].as_py() if len(known) else None
        return pa.table({"file": pa.array([file] * len(found), pa.string()), "at": pa.array(found, pa.int64())})
    entries = stored(entries.join(chains.select("file", "part", "at"), ["file", "at"]), "entries")
    records = stored(chains.groupBy("file", "part").cogroup(entries.groupBy("file", "part")).applyInArrow(walk, "file string, at long"), "records")
    records = stored(placed.join(records, ["file", "at"]), "records")
    whole = records.where("entry is not null").select("file", (F.col("at") - len(RECORD_START)).alias("offset"), "entry.*")
    split = records.where("entry is null").select("file", F.col("at").alias("start"), F.col("next").alias("stop"))
    return whole if split.isEmpty() else whole.union(join_pieces(pieces, parts, split))


def join_pieces(pieces: DataFrame, parts: DataFrame, split: DataFrame) -> DataFrame:
    """Index entries of records whose payload contains what starts a record, put together from their pieces."""
    def number(batches):
        for file, part, at, piece in number_pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([part]), pa.array([at]), pa.array([piece])], ["file", "part", "at", "piece"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        _, entry = read_record(RECORD_START.encode().join([*table.column("piece").to_pylist(), b""]))
        row = {"file": table.column("file")[0].as_py(), "offset": table.column("start")[0].as_py() - len(RECORD_START)} | (entry or {})
        return pa.Table.from_pylist([row] if entry else [], pa.schema([("file", pa.string()), ("offset", pa.int64()), *(
            (f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in INDEX.split(", "))]))
    numbered = (pieces.join(split.select("file").distinct(), "file", "left_semi").select("piece", "file", "part")
                .mapInArrow(number, "file string, part long, at long, piece binary"))
    return (numbered.join(parts, ["file", "part"]).withColumn("at", F.col("at") + F.col("base")).join(split, "file")
            .where("at >= start and at < stop").select("file", "start", "at", "piece")
            .groupBy("file", "start").applyInArrow(join, f"file string, offset long, {INDEX}"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what they hold for each page."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '{RECORD_ID}(-?[0-9]+)', 1) as long)")
    records = stored(index_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")), "archived")
    originals = (records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"))
                 .agg(F.max(F.struct("payload_bytes", "payload_digest")).alias("full")))
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(originals, "refers_to", "left")
    return records.where("record_type = 'response'").union(
        revisits.select("page_id", "full.payload_bytes", "full.payload_digest", "record_type", "refers_to"))
