"""Web archives (WARC): writing pages, and a reader that salvages damaged files.

Each record is its own gzip member. Spark's text writer puts the members into
files, with an empty member as its line separator, so any file system and task
retries work, and any WARC tool can read the result.

The reader checks each record: the member's checksum, the version line, the
declared length and the payload digest. After a failed check it looks for the next
place at which a valid member or a version line starts, goes on from there, and
reports the bytes between as a gap. Plain and compressed files may be mixed.

Of pages with equal payloads the one with the largest id is stored in full; the
others are ``revisit`` records that refer to it.

Defined cases: a null payload is empty. A null URL becomes the record's own name.
Pages that repeat an id and its payload are all stored in full. An empty table
gives an archive without records. An archive file is read in one piece, so keep
files well below an executor's memory; ``write_archive`` bounds their records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkmarts.llm.workspace import Workspace
from sparkmarts.sources.tables import read_table

EMPTY_MEMBER = gzip.compress(b"", mtime=0)
NAME = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
RECORDS_PER_FILE = 4096
#: Compressed bytes unpacked at a time; what follows a member is copied once per piece.
PIECE = 8192
SCAN = ("file string, offset long, length long, problem string, record_type string, record_id string, url string, "
        "refers_to string, payload_digest string, payload_length long, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: the full response, or a revisit without payload."""
    name = f"<{NAME}{page_id}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or name[1:-1])
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{NAME}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    block = HTTP + (payload if refers_to is None else b"")
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def record_members(ids: pa.Array, urls: pa.Array, payloads: pa.Array, refers: pa.Array) -> pa.Array:
    return pa.array([gzip.compress(record(i.as_py(), u.as_py(), (p.as_py() or "").encode(), r.as_py()), 6, mtime=0)
                     for i, u, p, r in zip(ids, urls, payloads, refers)], pa.binary())


def write_archive(pages: DataFrame, path: str, min_payload: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write (page_id, url, html) as WARC files under ``path``; payloads below ``min_payload`` bytes are never revisits."""
    hashed = F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    keyed = pages.select("page_id", "url", "html", hashed.alias("digest"))
    size = F.octet_length(F.coalesce("html", F.lit("")))
    shared = (pages.select("page_id", hashed.alias("digest"), size.alias("size")).where(F.col("size") >= min_payload)
              .groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("times")).where("times > 1").drop("times"))
    refers = F.when(F.col("page_id") != F.col("stored"), F.col("stored"))
    (keyed.join(shared, "digest", "left").select(F.arrow_udf(record_members, "binary")("page_id", "url", "html", refers).cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse(data: bytes, at: int) -> tuple[dict | None, int, str]:
    """The record at ``at`` of plain WARC data, where it ends, and what is wrong with it."""
    if not VERSION.match(data, at):
        return None, at, "no version line"
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return None, at, "header without end"
    fields = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        key, _, value = line.decode("utf-8", "replace").partition(":")
        fields[key.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdigit():
        return None, at, "no length"
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return None, at, "wrong length"
    block = data[head + 4:end]
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    kind, named = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and named and named != digest(payload):
        return None, at, "wrong digest"
    stated = fields.get("warc-payload-length", "")
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_type": kind, "record_id": strip("warc-record-id"), "url": fields.get("warc-target-uri"), "refers_to": strip("warc-refers-to"),
            "payload_digest": named or digest(payload), "payload_length": int(stated) if stated.isdigit() else len(payload),
            "payload": None if kind == "revisit" else payload}, end + 4, ""


def unpack(data: bytes, at: int) -> tuple[bytes | None, int]:
    """The gzip member at ``at`` and where it ends; None if it is damaged."""
    inflate, view, content, place = zlib.decompressobj(31), memoryview(data), [], at
    try:
        while not inflate.eof and place < len(data):
            content.append(inflate.decompress(view[place:place + PIECE]))
            place = min(place + PIECE, len(data))
    except zlib.error:
        return None, at
    return (b"".join(content), place - len(inflate.unused_data)) if inflate.eof else (None, at)


def salvage(data: bytes) -> Iterator[dict]:
    """Every good record of an archive file, and a row with ``problem`` for each gap between them."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        found, end, wrong = [], at, "neither member nor version line"
        if data[at:at + 2] == b"\x1f\x8b":
            content, end = unpack(data, at)
            wrong = "damaged member" if content is None else ""
            place = 0
            while content and place < len(content) and not wrong:
                one, place, wrong = parse(content, place)
                found += [one] if one else []
        elif data[at:at + 5] == b"WARC/":
            one, end, wrong = parse(data, at)
            found = [one] if one else []
        if wrong and not found:
            if gap is None:
                gap, problem = at, wrong
            following = [x for x in (data.find(b"\x1f\x8b\x08", at + 1), data.find(b"WARC/", at + 1)) if x >= 0]
            at = min(following, default=len(data))
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for one in found:
            yield {"offset": at, "length": end - at, **one}
        if wrong:
            yield {"offset": at, "length": end - at, "problem": wrong}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def scan_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archive files under ``path``. A gap has ``problem`` and no record fields."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in SCAN.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"file": path.as_py(), **row})
                    size += row["length"]
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "[!_.]*").load(path)
    return files.select("path", "content").mapInArrow(run, SCAN)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and read them back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    path = f"{Workspace(spark, 'web-archive').root}/pages"
    write_archive(read_table(spark, tables_dir, "pages"), path)
    page = lambda name: F.expr(f"try_cast(substring({name}, {len(NAME) + 1}) as long)")
    return scan_archive(spark, path).where("problem is null").select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type", page("refers_to").alias("refers_to"))
