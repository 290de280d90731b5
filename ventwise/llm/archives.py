"""Web pages as WARC archives: write them with duplicate payloads as revisits, read them in parallel.

Archives are read in splits, and a split does not know where its first record starts: a page
may itself contain what looks like a record.  So each task lists every candidate with the
offset at which its successor would start.  Pointer jumping from the start of each file over
these links keeps only candidates that real records lead to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.llm.storage import open_folder, stored, work_folder

MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
MOST_HEADER = 1 << 16
FILES = "path string, size long, n_records long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_uri(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record: the page itself, or a revisit of page ``first`` without its payload."""
    target = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url or "")[:MOST_HEADER // 4] or page_uri(page)[1:-1]
    http = HTTP.format(len(payload)).encode()
    block = http + payload if first is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {page_uri(page)}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {page_uri(first)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_head(data: bytes, at: int) -> tuple[dict[str, str], int, int] | None:
    """Header fields of a record at ``at``, where its block starts, and where the next record starts."""
    end = data.find(b"\r\n\r\n", at, at + MOST_HEADER)
    if end < 0 or not MAGIC.match(data, at):
        return None
    fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("Content-Length", "")):
        return None
    return fields, end + 4, end + 8 + int(fields["Content-Length"])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", file_bytes: int = 64 << 20) -> DataFrame:
    """Write a record per page and return the list of files.

    Of pages with equal payloads the smallest id is stored and the others refer to it.  Null
    payloads are empty ones; rows that repeat an id and payload are stored each; a null id
    refers to a page with an id, if one has the payload.  An empty table writes no file.
    Write the returned table before reading it twice: only files that it lists count.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    # Stored first, so that its size is known and pages are not shuffled to meet a small table.
    repeated = stored(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), f"{work_folder(pages.sparkSession, 'payloads')}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc", 0, 0
                    out = files.open_output_stream(f"{root}/{name}")
                data = record(page, url, payload.encode(), None if first == page else first, date)
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "size": size, "n_records": count}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "size": size, "n_records": count}])

    return rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "first").mapInArrow(write, FILES)


def candidate_links(splits: DataFrame) -> DataFrame:
    """Every possible record of each split: its offset, its successor's, and where the chain leaves the split."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                files, name = open_folder(path)
                with files.open_input_file(name) as f:
                    data = f.read_at(min(end - start + MOST_HEADER, f.size() - start), start)
                after = {start + m.start(): start + head[2] for m in MAGIC.finditer(data, 0, end - start + 10) if m.start() < end - start and (head := parse_head(data, m.start()))}
                leaves: dict[int, int | None] = {}
                for at in sorted(after, reverse=True):
                    leaves[at] = after[at] if after[at] >= end else leaves.get(after[at])
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(after), pa.string()), pa.array([end] * len(after), pa.int64()), *(pa.array(x, pa.int64()) for x in (list(after), list(after.values()), [leaves[a] for a in after]))],
                                                 ["path", "split_end", "offset", "successor", "leaves"])

    return splits.select("path", "start", "end").mapInArrow(scan, "path string, split_end long, offset long, successor long, leaves long")


def reachable_entries(links: DataFrame, most_splits: int) -> DataFrame:
    """First true record of each split, by pointer jumping from offset 0: each round doubles the jump."""
    folder = work_folder(links.sparkSession, "chains")
    targets = links.select("path", F.col("leaves").alias("offset")).distinct()
    jumps = links.join(targets, ["path", "offset"], "left_semi").unionByName(links.where("offset = 0")).select("path", "offset", F.col("leaves").alias("to")).distinct()
    reached = links.where("offset = 0").select("path", "offset")
    for step in range(max(1, most_splits - 1).bit_length()):
        jumps = stored(jumps.where("to IS NOT NULL"), f"{folder}/jumps-{step}")
        reached = stored(reached.union(reached.join(jumps, ["path", "offset"]).select("path", F.col("to").alias("offset"))).distinct(), f"{folder}/reached-{step}")
        ahead = jumps.select("path", F.col("offset").alias("to"), F.col("to").alias("further"))
        jumps = jumps.join(ahead, ["path", "to"]).select("path", "offset", F.col("further").alias("to"))
    return links.join(reached, ["path", "offset"], "left_semi").select("path", "offset", "split_end", "leaves")


def read_archives(files: DataFrame, split_bytes: int = 16 << 20, payloads: bool = True) -> DataFrame:
    """Read the records of listed archives.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and, unless ``payloads`` is false, ``payload`` (both null for revisits).
    A file whose chain of records breaks off, or a payload that does not have its digest, is an error.
    """
    size = files.agg(F.max("size"), F.count("*")).first()
    if not size[1]:
        return files.sparkSession.createDataFrame([], RECORDS)
    splits = files.select("path", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias("start")).withColumn("end", F.least("size", F.col("start") + split_bytes))
    tasks = int(files.agg(F.sum(F.ceil(F.col("size") / split_bytes))).first()[0])
    links = stored(candidate_links(splits.repartition(tasks, "path", "start")), work_folder(files.sparkSession, "links"))
    entries = stored(reachable_entries(links, -(-size[0] // split_bytes)), work_folder(files.sparkSession, "entries"))
    broken = files.join(entries.withColumnRenamed("leaves", "size"), ["path", "size"], "left_anti").select("path").head(3)
    if broken:
        raise ValueError(f"the records do not lead to the end of {', '.join(r.path for r in broken)}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] else None
        for batch in batches:
            for path, at, end, leaves in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_folder(path)
                with store.open_input_file(name) as f:
                    data = f.read_at(leaves - at, at)
                rows, end, at, held = [], end - at, 0, 0
                while at < end and at < len(data):
                    fields, block, after = parse_head(data, at)
                    payload, sha = None, fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response":
                        payload = data[data.index(b"\r\n\r\n", block) + 4:after - 4]
                        if digest(payload) != sha:
                            raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} does not have its digest")
                    rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], number(fields.get("WARC-Refers-To")), sha, None if payload is None else len(payload), payload if payloads else None))
                    at, held = after, held + len(payload or b"")
                    if held > 1 << 22 or at >= end or at >= len(data):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0

    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return entries.select("path", "offset", "split_end", "leaves").repartition(tasks, "path", "offset").mapInArrow(read, RECORDS)
