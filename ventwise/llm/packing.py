"""Pack tokenized documents into fixed-length windows with little padding.

Sum-of-squares online packing: with ``levels[h]`` open windows filled to ``h`` tokens, each
piece goes to the level that makes the sum of the squared level counts smallest.  That keeps
the fill levels varied, so that a fitting gap exists for almost every later piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.llm.tokens import tokenizer

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


class Packer:
    """Open windows of one task, as a level array and a stack of window numbers per level."""

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]
        self.made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Window and offset for a piece of ``size`` tokens."""
        if size >= self.window:
            self.made += 1
            return self.made - 1, 0
        # Moving a window from level h to h + size changes the sum by 2 (levels[h + size] - levels[h] + 1);
        # a new window only adds to its level; a full one leaves the sum.
        cost = 2 * (self.levels[size:] - self.levels[:self.window + 1 - size] + 1)
        cost[0] = 2 * self.levels[size] + 1
        cost[-1] = 1 - 2 * self.levels[self.window - size]
        cost[1:][self.levels[1:self.window + 1 - size] == 0] = np.iinfo(np.int64).max
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))  # of equal costs, the fullest window
        if level:
            at = self.open[level].pop()
            self.levels[level] -= 1
        else:
            at = self.made
            self.made += 1
        if level + size < self.window:
            self.levels[level + size] += 1
            self.open[level + size].append(at)
        return at, level


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", most_pending: int = 4096) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and pack the ids into windows of ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  A document fills whole windows first; only its
    rest is placed among others.  Every task packs its own partition.  Of the windows left
    open at the end of a task, those under seven eighths full are refilled end to end by
    cutting, so a task pads little however few documents it has.

    Null and empty texts are documents of the end id alone; repeated rows are packed each;
    an empty table gives no rows; other columns are ignored.  ``most_pending`` bounds the
    pieces a task keeps for refilling before it closes its open windows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).each
        end = np.array([end_id], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 40
        packer, pending, rows = Packer(window), {}, []

        def row(doc, start, ids, total, sequence, offset):
            rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, base + sequence, offset, ids))

        def close():
            """Emit the open windows; the emptier ones are cut and refilled end to end."""
            nonlocal base, packer
            loose = []
            for at, pieces in pending.items():
                full = sum(len(p[2]) for p in pieces) // 4
                if full * 8 >= window * 7:
                    for doc, start, ids, total, offset in pieces:
                        row(doc, start, ids, total, at, offset)
                else:
                    loose += pieces
            at, offset = packer.made, 0
            for doc, start, ids, total, _ in loose:
                while ids:
                    part = ids[:4 * (window - offset)]
                    row(doc, start, part, total, at, offset)
                    start, ids, offset = start + len(part) // 4, ids[len(part):], offset + len(part) // 4
                    if offset == window:
                        at, offset = at + 1, 0
            base += at + 1
            pending.clear()
            packer = Packer(window)

        def batch():
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 7 + [pa.binary()])], names)
            rows.clear()
            return out

        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for texts in batches:
            for doc, ids in zip(texts.column(0).to_pylist(), encode(text.as_py() or "" for text in texts.column(1))):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    part = ids[4 * start:4 * (start + window)]
                    at, offset = packer.place(len(part) // 4)
                    if len(part) == 4 * window:
                        row(doc, start, part, total, at, 0)
                        continue
                    pending.setdefault(at, []).append((doc, start, part, total, offset))
                    if offset + len(part) // 4 == window:
                        for d, s, p, t, o in pending.pop(at):
                            row(d, s, p, t, at, o)
                if len(pending) > most_pending:
                    close()
                if len(rows) >= 4096:
                    yield batch()
        close()
        if rows:
            yield batch()

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, SCHEMA)
