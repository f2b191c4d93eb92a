"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed by itself.  The index lists all captures by
URL key, the host reversed (`com,example)/path`) so that a site's pages stand together.  The
sorted list is cut into compressed blocks, and a sparse directory keeps only the first key of
each.  A lookup finds its block by binary search in the directory, reads that range of the
index, and then the record's range of the archive.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit
from uuid import uuid4

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.staging import open_folder, staged
from reelstack.session import DEFAULT_NOW, scratch_path

#: Payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
#: Captures in a block of the index.
BLOCK_LINES = 1000
#: Stands for a missing page id in archives and index, where captures are sorted by it.
NO_ID = -(1 << 63)
#: Neighbouring records are read together up to this many bytes.
READ_BYTES = 8 << 20

CAPTURE = "id long, key string, file string, offset long, length long"
RECORD = "id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, port, path and query, lower-cased; what is no URL as it is."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{host}{port}){parts.path or '/'}{query}".lower()


def _header(first: str, fields: dict[str, object]) -> bytes:
    # A line break in a value would end the field.
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def record(id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: dt.datetime) -> bytes:
    """One compressed WARC record: a response, or a revisit with the response's headers only."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = http + (payload if refers_to is None else b"")
    head = _header("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:capture:{id}>",
        "WARC-Date": date.strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Target-URI": url or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:capture:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)})
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + body + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(packed: bytes) -> tuple:
    """The values of `RECORD` that a compressed record holds."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda field: int(warc[field][len("<urn:capture:"):-1]) if field in warc else None
    stored = warc["WARC-Type"] == "response"
    digest = hashlib.sha1(payload).hexdigest() if stored else warc["WARC-Payload-Digest"].removeprefix("sha1:")
    return (number("WARC-Record-ID"), warc["WARC-Type"], number("WARC-Refers-To"),
            int(_fields(http)["Content-Length"]), digest, payload if stored else None)


def _number(id: str) -> Column:
    return F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("id")


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html",
                   date: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Write a record for every page into files below `folder`; returns the captures (`CAPTURE`), stored.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id is stored
    and the others refer to it.  Rows that share that id are all stored, and so are equal payloads
    of which none has an id.  A null payload is empty.  A task that is repeated writes a new file,
    and only files of finished tasks are listed.
    """
    raw = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(_number(id), F.col(url).alias("url"), raw.alias("payload"), F.sha1(raw).alias("digest"))
    large = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    shared = staged(large.groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "payloads")
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.expr("if(stored = id, null, stored)"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, at = f"{uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                lines = []
                for i, u, p, d, r in zip(batch["id"], batch["url"], batch["payload"], batch["digest"], batch["refers_to"]):
                    packed = record(i, u, bytes(p), d, None if pd.isna(r) else int(r), date)
                    out.write(packed)
                    lines.append((i, url_key(u), name, at, len(packed)))
                    at += len(packed)
                yield pd.DataFrame(lines, columns=["id", "key", "file", "offset", "length"])

    return staged(rows.select("id", "url", "payload", "digest", "refers_to").mapInPandas(write, CAPTURE), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """Index files below `folder`, their directory, and the first capture of each file in order."""

    folder: str
    directory: DataFrame
    files: list[tuple[str, int, str]]


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort captures by key and id and write them in compressed blocks, with a row for each in the directory."""
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "id", "file", "offset"]  # captures of one page may lie in several ranges
    ordered = captures.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        # Named in the order of the ranges, which tells apart files that begin with the same page.
        name, at = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.cdx.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_LINES):
                    block = batch.iloc[start:start + BLOCK_LINES]
                    packed = zlib.compress(json.dumps(block.values.tolist()).encode())
                    out.write(packed)
                    yield pd.DataFrame({"file": [name], "key": block["key"].iloc[:1].tolist(), "id": block["id"].iloc[:1].tolist(),
                                        "offset": [at], "length": [len(packed)]})
                    at += len(packed)

    directory = staged(ordered.select("key", "id", "file", "offset", "length").mapInPandas(
        write, "file string, key string, id long, offset long, length long"), "directory")
    # One row for each range of the sort.
    firsts = directory.groupBy("file").agg(F.min(F.struct("key", "id")).alias("first")).collect()
    return CaptureIndex(folder, directory, sorted((r["first"]["key"], r["first"]["id"], r["file"]) for r in firsts))


def _places(begins: Sequence, wanted: tuple) -> range:
    """Which of the sorted pieces that begin so may hold `wanted`: the last one that begins before it, and all that begin with it."""
    return range(max(bisect_left(begins, wanted) - 1, 0), bisect_right(begins, wanted))


def look_up(index: CaptureIndex, wanted: DataFrame, id: str = "page_id", url: str = "url") -> DataFrame:
    """All captures (`CAPTURE`) of the wanted pages, each named by its URL and id; unknown ones are left out.

    A page that is asked for twice is looked up once.
    """
    firsts, names = [f[:2] for f in index.files], [f[2] for f in index.files]
    folder = index.folder

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            asked = {(url_key(u), i) for u, i in zip(batch["url"], batch["id"])}
            yield pd.DataFrame([(names[x], *k) for k in asked for x in _places(firsts, k)], columns=["file", "key", "id"])

    def search(asked: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(blocks):
            blocks = blocks.sort_values("offset")
            begins = list(zip(blocks["key"], blocks["id"]))
            wanted = defaultdict(set)
            for k in zip(asked["key"], asked["id"]):
                for at in _places(begins, k):
                    wanted[at].add(k)
            system, path = open_folder(folder)
            with system.open_input_file(f"{path}/{blocks['file'].iloc[0]}") as source:
                for at, some in sorted(wanted.items()):
                    packed = source.read_at(int(blocks["length"].iloc[at]), int(blocks["offset"].iloc[at]))
                    found += [(i, k, *rest) for k, i, *rest in json.loads(zlib.decompress(packed)) if (k, i) in some]
        return pd.DataFrame(found, columns=["id", "key", "file", "offset", "length"])

    asked = wanted.select(_number(id), F.col(url).alias("url")).mapInPandas(route, "file string, key string, id long")
    return asked.groupBy("file").cogroup(index.directory.groupBy("file")).applyInPandas(search, CAPTURE)


def read_archives(captures: DataFrame, folder: str) -> DataFrame:
    """The records (`RECORD`) of captures.  Records that stand together are read together."""
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, rows in batch.groupby("file", sort=False):
                with system.open_input_file(f"{path}/{name}") as source:
                    for run in _runs(rows["offset"].tolist(), rows["length"].tolist()):
                        begin = run[0][0]
                        data = source.read_at(run[-1][0] + run[-1][1] - begin, begin)
                        yield pd.DataFrame([parse_record(data[a - begin:a - begin + n]) for a, n in run],
                                           columns=["id", "record_type", "refers_to", "payload_bytes", "payload_digest",
                                                    "payload"]).astype({"refers_to": "Int64"})

    return (ordered.select("file", "offset", "length").mapInPandas(read, RECORD)
            .withColumn("id", F.nullif("id", F.lit(NO_ID))))


def _runs(offsets: list[int], lengths: list[int]) -> Iterator[list[tuple[int, int]]]:
    """Groups of ranges that follow each other without a gap, up to READ_BYTES unless one alone is longer."""
    run: list[tuple[int, int]] = []
    for a, n in zip(offsets, lengths):
        if run and (a != run[-1][0] + run[-1][1] or a + n - run[0][0] > READ_BYTES):
            yield run
            run = []
        run.append((a, n))
    if run:
        yield run


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into archives, index them, look every page up and read its record back.

    Returns page_id, payload_bytes, payload_digest (SHA-1), record_type and refers_to.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = scratch_path(spark, "archive")
    index = build_index(write_archives(pages, f"{folder}/warc"), f"{folder}/index")
    records = read_archives(look_up(index, pages), f"{folder}/warc")
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
