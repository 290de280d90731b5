"""Remove passages that an earlier document already holds.

A passage repeats when a window of ``window`` words also starts in a document with a smaller
id.  Fixed-block anchors find them: non-overlapping blocks of ``(window + 1) // 2`` words are
the index, every rolling block of every text probes it.  Any repeated window contains a whole
index block, so what no probe hits cannot repeat.  Around the hits the windows themselves are
compared, and overlapping repeated windows join to the maximal exact repeat.

The texts are stored once in slices of a few megabytes.  A slice sends each distinct hash
once, packed, to the part of the hash range that owns it and gets one bit back per hash.  So a
passage that a third of all documents share costs one entry per slice, no pairs are made and
no text is shuffled.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.llm.storage import open_folder, work_folder
from ventwise.llm.words import run_hashes, span_hashes, text_slices, word_spans

NO_ID = np.iinfo(np.int64).max                            # rows without an id yield to all others
PAYLOAD = "slice string, part int, hashes binary, docs binary, base long"
ANSWER = "slice string, part int, step int, bits binary"


class Slice:
    """Words of one stored row group and the hashes of its rolling blocks and windows."""

    def __init__(self, folder: str, name: str, window: int, bits: int, columns: tuple[str, str]):
        store, root = open_folder(folder)
        file, _, group = name.rpartition(":")
        with store.open_input_file(f"{root}/{file}") as f:
            self.table = pq.ParquetFile(f).read_row_group(int(group))
        self.window, self.bits = window, bits
        self.ids = self.table[columns[0]].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        starts, ends, hashes, rows, self.first, base = [], [], [], [], [0], 0
        for chunk in self.table[columns[1]].chunks:
            for _, _, data, offsets in text_slices(chunk):
                a, b, first = word_spans(data, offsets)
                hashes.append(span_hashes(data, a, b))
                rows.append(np.repeat(np.arange(len(first) - 1, dtype=np.int32) + np.int32(len(self.first) - 1), np.diff(first)))
                at = offsets[:-1][rows[-1] - (len(self.first) - 1)] if len(a) else 0
                starts.append((a - at).astype(np.int32))
                ends.append((b - at).astype(np.int32))
                self.first += (first[1:] + base).tolist()
                base += len(a)
        join = lambda x, kind: np.concatenate(x) if x else np.empty(0, kind)
        self.starts, self.ends, self.rows, self.hashes = join(starts, np.int32), join(ends, np.int32), join(rows, np.int32), join(hashes, np.uint64)

    def rolling(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words within one text."""
        at = np.arange(max(0, len(self.rows) - size + 1))
        return at[self.rows[at] == self.rows[at + size - 1]]

    def grouped(self, at: np.ndarray, size: int):
        """Distinct run hashes in order, each run's place among them, and the order and bounds of equal runs."""
        found = run_hashes(self.hashes, at, size)
        order = np.argsort(found, kind="stable")
        ranked = found[order]
        edge = np.ones(len(ranked), bool)
        edge[1:] = ranked[1:] != ranked[:-1]
        bounds = np.flatnonzero(edge)
        place = np.empty(len(found), np.int64)
        place[order] = np.cumsum(edge) - 1
        return ranked[bounds], place, order, bounds

    def parts(self, hashes: np.ndarray) -> np.ndarray:
        """Borders of the hash range's parts within sorted hashes."""
        edges = np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits) if self.bits else np.empty(0, np.uint64)
        return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rolling blocks: first words, places, distinct hashes, and flags: 1 index block here, 2 in several texts."""
        size = (self.window + 1) // 2
        at = self.rolling(size)
        hashes, place, order, bounds = self.grouped(at, size)
        if not len(at):
            return at, place, hashes, np.empty(0, np.uint64)
        rows = self.rows[at][order]
        anchor = ((at - np.array(self.first)[self.rows[at]]) % size == 0)[order]
        last = np.append(bounds[1:], len(order)) - 1
        return at, place, hashes, np.logical_or.reduceat(anchor, bounds).astype(np.uint64) | (rows[bounds] != rows[last]).astype(np.uint64) << np.uint64(1)

    def hit_windows(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The windows around the blocks that the index found in other texts."""
        at, place, hashes, _ = self.probes()
        return self.windows(at, _answered(answers, 0, self.parts(hashes))[place])

    def windows(self, blocks: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows that hold a hit block: first words, places, distinct hashes and the smallest id with each."""
        marked = np.zeros(len(self.rows) + 1, np.int64)
        marked[blocks + 1] = hit
        marked = np.cumsum(marked)
        at = self.rolling(self.window)
        at = at[marked[at + self.window // 2 + 1] > marked[at]]
        hashes, place, order, bounds = self.grouped(at, self.window)
        least = np.minimum.reduceat(self.ids[self.rows[at]][order], bounds) if len(at) else np.empty(0, np.int64)
        return at, place, hashes, least


def _answered(table: pa.Table, step: int, borders: np.ndarray) -> np.ndarray:
    """The bits that came back for a slice's sorted hashes."""
    out = np.zeros(borders[-1], bool)
    for part, kind, bits in zip(table["part"].to_pylist(), table["step"].to_pylist(), table["bits"]):
        if kind == step:
            a, b = borders[part], borders[part + 1]
            out[a:b] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=b - a)
    return out


def _bits(table: pa.Table, step: int, sizes: np.ndarray, flags: np.ndarray) -> pa.Table:
    bits = [np.packbits(x).tobytes() for x in np.split(flags, np.cumsum(sizes)[:-1])]
    return pa.table({"slice": table["slice"], "part": table["part"], "step": pa.array([step] * len(bits), pa.int32()), "bits": pa.array(bits, pa.binary())})


def _payload(name: str, borders: np.ndarray, hashes: np.ndarray, docs: np.ndarray | None = None) -> pa.Table:
    """A row per part that a slice has hashes for, and always one for the first."""
    rows = []
    for part, (a, b) in enumerate(zip(borders, borders[1:])):
        if b > a or not part:
            base = int(docs[a:b].min()) if docs is not None and b > a else 0
            rest = (docs[a:b] - base).astype(np.uint64) if docs is not None else np.empty(0, np.uint64)
            kind = next(k for k in ("<u2", "<u4", "<u8") if not len(rest) or rest.max() <= np.iinfo(k).max)
            rows.append((name, part, hashes[a:b].tobytes(), rest.astype(kind).tobytes(), base))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.int64()))], ["slice", "part", "hashes", "docs", "base"])


def _shared_blocks(table: pa.Table) -> pa.Table:
    """One part of the index: which blocks are indexed in one text and found in another."""
    raw = [np.frombuffer(h.as_py(), np.uint8).reshape(-1, 6) for h in table["hashes"]]
    sizes = np.array([len(r) for r in raw])
    wide = np.zeros((sizes.sum(), 8), np.uint8)
    wide[:, :6] = np.concatenate(raw)
    values = wide.view("<u8").ravel()
    shared = np.zeros(len(values), bool)
    if len(values):
        order = np.argsort(values)
        key, flags = values[order] >> np.uint64(2), (values[order] & np.uint64(3)).astype(np.uint8)
        bounds = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        count = np.diff(np.append(bounds, len(key)))
        flags = np.bitwise_or.reduceat(flags, bounds)
        shared[order] = np.repeat((flags & 1 > 0) & ((count > 1) | (flags & 2 > 0)), count)
    return _bits(table, 0, sizes, shared)


def _earlier_windows(table: pa.Table) -> pa.Table:
    """One part of the windows: which ones also start in a text with a smaller id than the slice's own."""
    raw = [np.frombuffer(h.as_py(), np.uint64) for h in table["hashes"]]
    sizes = np.array([len(r) for r in raw])
    hashes = np.concatenate(raw)
    docs = np.concatenate([np.frombuffer(d.as_py(), f"<u{len(d.as_py()) // max(1, n) or 2}").astype(np.int64) + b for d, b, n in zip(table["docs"], table["base"].to_pylist(), sizes)])
    earlier = np.zeros(len(hashes), bool)
    if len(hashes):
        order = np.argsort(hashes)
        ranked = hashes[order]
        bounds = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        earlier[order] = np.repeat(np.minimum.reduceat(docs[order], bounds), np.diff(np.append(bounds, len(ranked)))) < docs[order]
    return _bits(table, 1, sizes, earlier)


def _kept_text(text: str, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> str:
    """The text without its removed words; white space between kept words stays as it was."""
    raw, edge = text.encode(), np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    return b"".join(raw[starts[a]:starts[b] if b < len(starts) else ends[-1]] for a, b in edge.reshape(-1, 2)).decode().rstrip(" \t\n\r\v\f")


def remove_repeats(documents: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = 2 << 20) -> DataFrame:
    """Remove every word covered by a window of words that also starts in a document with a smaller id.

    Returns all columns with the shortened text, plus ``n_words`` (before) and ``n_removed``;
    columns of those names are replaced.  Repetition is judged on the input texts.  Null texts
    stay null and have no words; texts shorter than a window stay whole; rows that repeat an id
    do not shorten each other; a row without an id yields to any that has one.  ``slice_bytes``
    is the stored, compressed size of a slice.  Runs are compared through 64-bit hashes.
    """
    spark, folder = documents.sparkSession, work_folder(documents.sparkSession, "repeats")
    documents = documents.drop("n_words", "n_removed")
    documents.write.option("parquet.block.size", slice_bytes).option("compression", "zstd").parquet(f"{folder}/texts")
    store, root = open_folder(f"{folder}/texts")
    files = [(f.base_name, f.size) for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.endswith(".parquet")]
    bits = max(0, int(sum(size for _, size in files) // (8 << 20)).bit_length())
    tasks = 2 * (sum(size for _, size in files) // slice_bytes + len(files)) + 1       # a slice is little to send but much to work on
    texts, columns = f"{folder}/texts", (id_col, text_col)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with open_folder(texts)[0].open_input_file(f"{open_folder(texts)[1]}/{name}") as f:
                    yield pa.RecordBatch.from_arrays([pa.array([f"{name}:{i}" for i in range(pq.ParquetFile(f).num_row_groups)], pa.string())], ["slice"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                own = Slice(texts, name, window, bits, columns)
                _, _, hashes, flags = own.probes()
                short = (hashes << np.uint64(bits) >> np.uint64(18) << np.uint64(2) | flags).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
                yield from _payload(name, own.parts(hashes), np.ascontiguousarray(short)).to_batches()

    def extend(table: pa.Table) -> pa.Table:
        name = table["slice"][0].as_py()
        own = Slice(texts, name, window, bits, columns)
        _, _, hashes, least = own.hit_windows(table)
        return _payload(name, own.parts(hashes), hashes, least)

    def cut(table: pa.Table) -> pa.Table:
        own = Slice(texts, table["slice"][0].as_py(), window, bits, columns)
        at, place, hashes, least = own.hit_windows(table)
        earlier = _answered(table, 1, own.parts(hashes))
        at = at[earlier[place] | (own.ids[own.rows[at]] > least[place])]
        cover = np.bincount(at, minlength=len(own.rows) + 1) - np.bincount(at + window, minlength=len(own.rows) + 1)
        gone = np.cumsum(cover)[:-1] > 0
        first = np.array(own.first)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        kept = own.table[text_col].to_pylist()
        for row in np.flatnonzero(removed):
            a, b = first[row], first[row + 1]
            kept[row] = _kept_text(kept[row], own.starts[a:b], own.ends[a:b], gone[a:b])
        out = own.table.set_column(own.table.column_names.index(text_col), text_col, pa.array(kept, pa.string()))
        return out.append_column("n_words", pa.array(np.diff(first), pa.int64())).append_column("n_removed", pa.array(removed, pa.int64()))

    names = spark.createDataFrame([(posixpath.basename(n),) for n, _ in files], "name string").repartition(max(1, len(files)))
    listed = names.mapInArrow(slices, "slice string").repartition(tasks, "slice")
    blocks = listed.mapInArrow(probe, PAYLOAD).groupBy("part").applyInArrow(_shared_blocks, ANSWER)
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    found = blocks.repartition(tasks, "slice").groupBy("slice").applyInArrow(extend, PAYLOAD).groupBy("part").applyInArrow(_earlier_windows, ANSWER)
    found.write.parquet(f"{folder}/windows")
    answers = blocks.unionByName(spark.read.parquet(f"{folder}/windows"))
    schema = documents.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return answers.repartition(tasks, "slice").groupBy("slice").applyInArrow(cut, schema)
