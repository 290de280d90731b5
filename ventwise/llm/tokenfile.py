"""Token ids in compact binary files with random access.

Patched frame of reference: a file's ids are cut into blocks.  A block stores its minimum,
the differences from it packed at a bit width that a given share of them fits, and the rest
in an exception list.  Block starts are indexed, so any range of ids is read without
decoding what lies before it.

File layout, little-endian: magic ``PFR1``; unsigned 32-bit ids per block, blocks and
documents; unsigned 64-bit ids; then document ids (signed 64-bit), their numbers of ids and
block starts (unsigned 64-bit each), then the blocks.  A block is its minimum (32-bit),
width (8-bit), exceptions (16-bit), packed differences, exception places (16-bit) and
exception differences (32-bit).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventwise.llm.storage import open_folder
from ventwise.llm.tokens import tokenizer

MAGIC, HEAD, BLOCK_HEAD = b"PFR1", struct.Struct("<4sIIIQ"), struct.Struct("<IBH")
FILES = "path string, first_id long, last_id long, n_docs long, n_ids long, n_bytes long"


def pack_block(ids: np.ndarray, share: float) -> bytes:
    """One block; ``share`` of its differences fit the packed width."""
    low = ids.min()
    rest = ids - low
    k = min(len(rest) - 1, int(share * len(rest)))
    width = int(np.partition(rest, k)[k]).bit_length()
    over = np.flatnonzero(rest >= 1 << width) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return BLOCK_HEAD.pack(int(low), width, len(over)) + np.packbits(bits, bitorder="little").tobytes() + over.astype("<u2").tobytes() + rest[over].tobytes()


def unpack_block(data: bytes, at: int, n: int) -> np.ndarray:
    low, width, n_over = BLOCK_HEAD.unpack_from(data, at)
    at += BLOCK_HEAD.size
    size = (n * width + 7) // 8
    # Each difference lies within the eight bytes from the byte that its first bit is in.
    eights = np.ndarray(size + 1, "<u8", data[at:at + size] + bytes(8), strides=1)
    first = np.arange(0, n * width, width) if width else np.zeros(n, np.int64)
    rest = (eights[first >> 3] >> (first & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype("<u4")
    over = np.frombuffer(data, "<u2", n_over, at + size)
    rest[over] = np.frombuffer(data, "<u4", n_over, at + size + 2 * n_over)
    return rest + np.uint32(low)


def encode_file(doc_ids: list[int], texts: list[bytes], block: int = 1024, share: float = 0.9) -> bytes:
    """File content for documents given as little-endian unsigned 32-bit ids."""
    if not 0 < block <= 1 << 16:
        raise ValueError("a block holds 1 to 65536 ids")
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [pack_block(ids[i:i + block], share) for i in range(0, len(ids), block)]
    starts = np.cumsum([0, *map(len, blocks)][:-1] if blocks else [], dtype=np.uint64)
    return b"".join([HEAD.pack(MAGIC, block, len(blocks), len(doc_ids), len(ids)), np.array(doc_ids, "<i8").tobytes(),
                     np.array([len(t) // 4 for t in texts], "<u8").tobytes(), starts.astype("<u8").tobytes(), *blocks])


class TokenFile:
    """Reader of one file's content."""

    def __init__(self, data: bytes):
        magic, self.block, n_blocks, n_docs, self.n_ids = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.data, at = data, HEAD.size
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, at)
        self.lengths = np.frombuffer(data, "<u8", n_docs, at + 8 * n_docs).astype(np.int64)
        self.starts = np.frombuffer(data, "<u8", n_blocks, at + 16 * n_docs).astype(np.int64) + at + 16 * n_docs + 8 * n_blocks

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file; decodes only the blocks that hold them."""
        end = min(end, self.n_ids)
        if start >= end:
            return np.empty(0, np.uint32)
        first = start // self.block
        parts = [unpack_block(self.data, int(self.starts[b]), min(self.block, self.n_ids - b * self.block)) for b in range(first, (end - 1) // self.block + 1)]
        return np.concatenate(parts)[start - first * self.block:end - first * self.block]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text", ids_per_file: int = 4_000_000) -> DataFrame:
    """Tokenize whole texts and write them in ascending id order; returns the files' list.

    Each document ends with ``end_id``.  Null and empty texts are that id alone; repeated
    rows are written each; rows without an id are left out; an empty table writes no file.
    Files get a new name per attempt and only those that the returned table lists count,
    so a repeated task does no harm.  Write that table before reading it twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root)
        encode, end = tokenizer(tokenizer_path).each, np.array([end_id], "<u4").tobytes()
        docs, texts, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal docs, texts, held
            name, data = f"{uuid.uuid4().hex}.pfr", encode_file(docs, texts)
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(data)
            row = {"path": f"{folder}/{name}", "first_id": docs[0], "last_id": docs[-1], "n_docs": len(docs), "n_ids": held, "n_bytes": len(data)}
            docs, texts, held = [], [], 0
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encode(text.as_py() or "" for text in batch.column(1))):
                docs.append(doc)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= ids_per_file:
                    yield flush()
        if docs:
            yield flush()

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, FILES)


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed files back: one row per document with ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit)."""
    before = Window.orderBy("first_id", "last_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))   # one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0), batch.column(1)):
                store, name = open_folder(path.as_py())
                with store.open_input_file(name) as f:
                    file = TokenFile(f.read())
                ends = np.cumsum(file.lengths)
                for i in range(0, len(ends), 1024):
                    part = ends[i:i + 1024]
                    starts = part - file.lengths[i:i + 1024]
                    ids = file.read(int(starts[0]), int(part[-1])).astype("<u4")
                    texts = [ids[a:b].tobytes() for a, b in zip(starts - starts[0], part - starts[0])]
                    yield pa.RecordBatch.from_arrays([pa.array(file.doc_ids[i:i + 1024]), pa.array(starts + before.as_py()), pa.array(part - starts), pa.array([zlib.crc32(t) for t in texts], pa.int64()), pa.array(texts, pa.binary())],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return placed.select("path", "before").repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
