"""Write web pages as WARC archives, the same files for the same pages, and read them back.

Pages are sorted by page_id and cut into shards of equal size; each shard is written by one
task as a row of gzip-compressed files that end once they reach a given size.
A file gets its final name only after its task has succeeded, and counts only
if the manifest lists it, so lost or repeated tasks leave nothing behind that a
reader would see.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textstats.llm.joins import join_narrow
from textstats.llm.scratch import Scratch
from textstats.llm.wordhash import slices
from textstats.operators.numbering import running_total

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST = "shard int, number int, written string, name string, records long, bytes long"
_RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder)) if ":" in folder else (fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if the page repeats page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(record) + pack.flush()


def _writer(folder: str, roll_bytes: int, date: str):
    """Function from pages in order to the rows of the files it has written under names of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        shard, number, records, size, name, file = None, 0, 0, 0, "", None

        def close() -> pa.RecordBatch:
            file.close()
            row = {"shard": shard, "number": number, "written": name, "name": f"pages-{shard:05d}-{number:05d}.warc.gz", "records": records, "bytes": size}
            return pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("number", pa.int32()), ("written", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

        for batch in slices(batches):
            for page in batch.to_pylist():
                if file is not None and (page["shard"] != shard or size >= roll_bytes):
                    yield close()
                    number, file = number + 1, None
                if file is None:
                    number = number if page["shard"] == shard else 0
                    shard, records, size, name = page["shard"], 0, 0, f"writing-{uuid.uuid4().hex}"
                    file = system.open_output_stream(f"{path}/{name}", compression=None)
                packed = _member(warc_record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"], date))
                file.write(packed)
                records, size = records + 1, size + len(packed)
        if file is not None:
            yield close()

    return run


def _name_files(folder: str):
    """Function that gives written files their final names; running it again changes nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if system.get_file_info(f"{path}/{row['written']}").type != fs.FileType.NotFound:
                    system.move(f"{path}/{row['written']}", f"{path}/{row['name']}")
            yield batch

    return run


def _order_key() -> Column:
    """Bytes that sort like page_id, nulls first, then by html and url."""
    number = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    ties = F.concat(F.hex("digest"), F.lpad(F.hex(F.xxhash64("url")), 16, "0"))
    return F.unhex(F.concat(F.coalesce(F.concat(F.lit("01"), number), F.lit("00")), ties))


def _shard_of(firsts: list[bytes]):
    """Function from keys to the last shard whose first key is not above them."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: bisect_right(firsts, bytes(key)) - 1).astype("int32")

    return find


def write_warc(pages: DataFrame, folder: str, shard_bytes: int = 1 << 30, roll_bytes: int = 1 << 28, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in the new folder ``folder``; returns the manifest.

    Of pages with equal html, the one with the largest page_id is stored and
    the others refer to it. Shards hold about ``shard_bytes`` of html each,
    files about ``roll_bytes`` compressed, whatever the page_ids are; only rows
    equal in every column always share a shard. The manifest has a row for each
    file (shard, number, name, records, bytes) and is also kept in the folder
    as Parquet, written last.

    Null html is an empty page, a null url leaves its header out, and a page
    without an id is always stored whole. Rows that repeat a page_id are stored
    each; if their html differs, the payload digest tells which of them a
    revisit means. An empty table gives an empty manifest.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    content = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    digest = F.unhex(F.sha1(content))
    pages = pages.withColumn("digest", digest)
    brief = scratch.save(pages.select("page_id", "digest", F.octet_length(content).cast("long").alias("size"), _order_key().alias("key")), "digests")
    latest = brief.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    revisits = brief.join(latest, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()

    placed = running_total(brief.select("key", "size"), "key", "size", "total")
    shards = placed.groupBy(F.floor((F.col("total") - F.col("size")) / shard_bytes).alias("shard")).agg(F.min("key").alias("first"))
    # One key for each shard, which is what the driver and the tasks hold.
    firsts = sorted(bytes(r["first"]) for r in shards.collect())
    placed = join_narrow(pages, scratch.save(revisits, "revisits"), ["page_id", "digest"], "left").withColumn("shard", _shard_of(firsts)(_order_key()))
    ordered = placed.select("shard", "page_id", "url", "html", "refers_to").repartitionById(max(1, len(firsts)), "shard").sortWithinPartitions("shard", "page_id")
    written = scratch.save(ordered.mapInArrow(_writer(folder, roll_bytes, date), _MANIFEST), "written")
    named = written.mapInArrow(_name_files(folder), _MANIFEST).drop("written")
    named.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(named.schema).parquet(f"{folder}/manifest")


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['warc-record-id']} does not end where its length says")
        yield head, block


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives that ``folder``'s manifest lists, one row a page.

    Columns: page_id, url, record_type, payload_digest (base32 SHA-1) and
    payload_bytes of the full payload, refers_to (null for a response) and
    payload (null for a revisit). A payload that doesn't have its digest is
    an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        system, path = open_folder(folder)

        def number(uri: str | None) -> int | None:
            digits = (uri or "").strip("<>").rpartition(":")[2]
            return int(digits) if digits else None

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
                    for head, block in warc_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        response, digest = head["warc-type"] == "response", head["warc-payload-digest"].removeprefix("sha1:")
                        if response and payload_digest(payload) != digest:
                            raise ValueError(f"payload of {head['warc-record-id']} in {name} does not have its digest")
                        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                        rows.append((number(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], digest, size, number(head.get("warc-refers-to")), payload if response else None))
                        held += len(payload)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r, strict=True)) for r in rows], kinds)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r, strict=True)) for r in rows], kinds)

    names = spark.read.parquet(f"{folder}/manifest").select("name")
    return names.repartition(spark.sparkContext.defaultParallelism, "name").mapInArrow(run, _RECORDS)
