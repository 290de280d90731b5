"""Near duplicates by SimHash fingerprints, found through anchor points of a covering code.

Two 64-bit fingerprints with at most 3 different bits have a 32-bit half with at most 1.
The anchors of a half are the words of a perfect code (31 bits, any value within 1 bit of
exactly one code word) with its last bit kept.  A fingerprint lives at the anchor next to it
and is copied to every anchor within covering radius plus threshold, 2 bits, so one of a
close pair always finds the other at its own anchor.  Only fingerprints that share an anchor
are compared, and each anchor reports a spanning tree, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.llm.components import components, local_roots
from ventwise.llm.storage import stored, work_folder

HALF_DISTANCE = 1                                         # the code below covers this much per half
PARITY = np.array([sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)], np.uint64)
PARTNERS = np.array([[(i, i ^ s) for i in range(1, 32) if i < i ^ s and i ^ s] for s in range(1, 32)])  # bit pairs with syndrome s


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a whole text over its word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()                 # bytes: only ASCII letters and white space count
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, span = (ends - sizes).tolist(), min(shingle, len(words)) - 1
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends.tolist()[span:])]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        votes += np.unpackbits(np.array(hashes[i:i + (1 << 14)], "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def anchors(half: np.ndarray) -> np.ndarray:
    """Anchors of 32-bit values, nearest first: a row holds those within 2 bits, -1 where there are fewer."""
    free, word = half >> np.uint64(31), half & np.uint64((1 << 31) - 1)
    syndrome = sum((np.bitwise_count(word & PARITY[k]) & 1).astype(np.int64) << k for k in range(5))
    near = np.where(syndrome > 0, word ^ (np.uint64(1) << np.maximum(syndrome - 1, 0).astype(np.uint64)), word)
    flips = (np.uint64(1) << (PARTNERS - 1).astype(np.uint64)).sum(axis=2, dtype=np.uint64)
    far = word[:, None] ^ flips[np.maximum(syndrome - 1, 0)]
    out = np.column_stack([near | free << np.uint64(31), near | (free ^ np.uint64(1)) << np.uint64(31), far | (free << np.uint64(31))[:, None]]).astype(np.int64)
    out[syndrome == 0, 2:] = -1                           # a code word's next neighbours are 3 bits away
    return out


def _at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        print_ = batch.column(0).to_numpy()
        for half in (0, 1):
            at = anchors(print_.view(np.uint64) >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF))
            home = np.zeros(at.shape, bool)
            home[:, 0] = True
            keep = (at >= 0).ravel()
            yield pa.RecordBatch.from_arrays([pa.array((at * 2 + half).ravel()[keep]), pa.array(np.repeat(print_, at.shape[1])[keep]), pa.array(home.ravel()[keep])], ["anchor", "fingerprint", "home"])


def _trees(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of the close fingerprints of each cell; rows come sorted by cell."""
    def links(cell, prints, home):
        found, at = [], np.arange(len(cell))
        ahead = held = 0
        while len(at := at[at + (ahead := ahead + 1) < len(cell)]):
            at = at[(cell[at] == cell[at + ahead]).all(axis=1)]
            close = at[(home[at] | home[at + ahead]) & (np.bitwise_count((prints[at] ^ prints[at + ahead]).view(np.uint64)) <= distance)]
            found.append((prints[close], prints[close + ahead]))
            held += len(close)
            if held > 1 << 20:                            # keep only what connects
                found, held = [local_roots(*map(np.concatenate, zip(*found)))], 0
        if found and sum(len(a) for a, _ in found):
            a, b = local_roots(*map(np.concatenate, zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    rest = None
    for batch in batches:
        now = [np.column_stack([batch.column(i).to_numpy() for i in range(3)]), batch.column(3).to_numpy(), batch.column(4).to_numpy(zero_copy_only=False)]
        if not len(now[0]):
            continue
        if rest:
            now = [np.concatenate(x) for x in zip(rest, now)]
        cut = int(np.flatnonzero((now[0] != now[0][-1]).any(axis=1))[-1]) + 1 if (now[0][0] != now[0][-1]).any() else 0
        yield from links(*(x[:cut] for x in now))
        rest = [x[cut:] for x in now]
    if rest:
        yield from links(*rest)


def close_links(prints: DataFrame, distance: int = 3, most_in_cell: int = 20_000) -> DataFrame:
    """Links that connect all fingerprints with at most ``distance`` different bits.

    ``prints`` has one long column of distinct values.  An anchor with over ``most_in_cell``
    fingerprints is cut into parts, and every two parts meet in a cell of their own.
    """
    if distance > 2 * HALF_DISTANCE + 1:
        raise ValueError(f"anchors cover distances up to {2 * HALF_DISTANCE + 1}")
    spread = prints.toDF("fingerprint").mapInArrow(_at_anchors, "anchor long, fingerprint long, home boolean")
    crowded = stored(spread.groupBy("anchor").count().where(F.col("count") > most_in_cell), work_folder(prints.sparkSession, "crowded"))
    cells = spread.withColumns({"i": F.lit(0), "j": F.lit(0)})
    if crowded.head(1):
        parts = F.ceil(F.col("count") / most_in_cell).cast("int")
        own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
        cells = spread.join(crowded, "anchor", "left").withColumn("parts", F.coalesce(parts, F.lit(1))).withColumn("own", F.coalesce(own, F.lit(0))) \
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    return cells.select("anchor", "i", "j", "fingerprint", "home").repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j") \
        .mapInArrow(lambda batches: _trees(batches, distance), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns id, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the smallest
    id reachable over links of at most ``distance`` bits, the document itself included.
    Texts without words (null, empty) have fingerprint zero and link like any other.  Repeated
    rows stay repeated; a null id belongs to its group but never names it, and a group of null
    ids alone has a null name.  Other columns are ignored.
    """
    folder = work_folder(documents.sparkSession, "simhash")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "fingerprint"])

    rows = stored(documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(prints, "id long, fingerprint long"), f"{folder}/prints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), f"{folder}/distinct")
    groups = components(close_links(distinct.select("fingerprint"), distance))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(named.join(least, "component").select("fingerprint", "component_id"), f"{folder}/named")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
