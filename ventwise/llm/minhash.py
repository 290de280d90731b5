"""Near duplicates by MinHash: texts whose sets of word shingles overlap almost completely.

Every text gets the minima of many universal hash functions over its shingles.  Texts that
agree on all minima of a band are candidates; their whole signatures must agree well enough
too; and within what that connects the full shingle sets decide.  Alternating large-star and
small-star turns the confirmed links into groups.  Equal sets are one node from the start, and
no step lists pairs, so a group of copies costs what its rows cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.llm.cells import links_in_groups
from ventwise.llm.components import components
from ventwise.llm.storage import stored, work_folder
from ventwise.llm.words import mix, run_hashes, span_hashes, text_slices, word_spans

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BANDS, ROWS = 20, 4                                       # a pair at 85 % overlap shares no band once in 2.5 million
ODD, ADD = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1), mix(np.arange(1000, 1000 + BANDS * ROWS, dtype=np.uint64))
SKETCH = "id long, text string, n_shingles long, same long, bands array<long>, signature binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    runs = run_hashes(words, np.arange(max(0, len(words) - shingle + 1)), shingle)
    sizes = np.diff(first)
    return [np.unique(runs[a:a + n - shingle + 1]) if n >= shingle else run_hashes(words[a:a + n], np.arange(min(n, 1)), int(n)) for a, n in zip(first, sizes)]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest value of every hash function over each set; a row per set, none of them empty."""
    joined, bounds = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.column_stack([np.minimum.reduceat(joined * a + b, bounds) for a, b in zip(ODD, ADD)])


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(LOWER[data], offsets, shingle)
            full = [i for i, s in enumerate(sets) if len(s)]
            bands, signatures, same = [None] * len(sets), [None] * len(sets), np.zeros(len(sets), np.int64)
            if full:
                least = minima([sets[i] for i in full])
                keys = run_hashes(least.ravel(), np.arange(0, least.size, ROWS), ROWS).reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
                for i, key, low in zip(full, keys.view(np.int64), least.astype(np.uint8)):
                    bands[i], signatures[i] = key, low.tobytes()
                same[full] = [(mix(s).sum(dtype=np.uint64) + np.uint64(len(s))).view(np.int64) for s in (sets[i] for i in full)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).slice(start, end - start) for i in (0, 1)), pa.array([len(s) for s in sets], pa.int64()), pa.array(same),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())], ["id", "text", "n_shingles", "same", "bands", "signature"])


def similar_signatures(data: pa.Array, least: int):
    """Rows whose signatures agree in at least ``least`` places."""
    low = np.frombuffer(b"".join(data.to_pylist()), np.uint8).reshape(len(data), -1)
    return lambda row, others: (low[others] == low[row]).sum(axis=1) >= least


def similar_texts(texts: pa.Array, shingle: int, percent: int):
    """Rows whose shingle sets have at least ``percent`` of their union in common."""
    sets = [s for _, _, data, offsets in text_slices(texts) for s in shingle_sets(LOWER[data], offsets, shingle)]
    sizes = np.array([len(s) for s in sets])

    def near(row: int, others: np.ndarray) -> np.ndarray:
        out, n = np.zeros(len(others), bool), sizes[row]
        able = np.flatnonzero((100 * np.minimum(sizes[others], n) >= percent * np.maximum(sizes[others], n)))
        if len(able):
            flat = np.concatenate([sets[i] for i in others[able]])
            at = np.minimum(np.searchsorted(sets[row], flat), n - 1)
            ends = np.cumsum(sizes[others[able]])
            both = np.add.reduceat(sets[row][at] == flat, ends - sizes[others[able]], dtype=np.int64)
            out[able] = 100 * both >= percent * (n + sizes[others[able]] - both)
        return out

    return near


def minhash_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 85, id_col: str = "doc_id", text_col: str = "text",
                       most_rows: int = 100_000, most_shingles: int = 4_000_000) -> DataFrame:
    """Near-duplicate group of every document.

    Two texts are linked if their sets of ``shingle``-word runs share at least ``percent`` of
    their union.  Returns the id, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links) and ``kept``, true for that document.  Texts with fewer words are one run;
    null, empty and blank texts have none and are linked with nothing.  Repeated rows stay
    repeated; a row without an id belongs to its group but never names it, and is not kept.
    Other columns are ignored.

    Candidates agree on a band and in three fifths of their signatures, which a pair at 85 %
    misses less than once in a million; ``percent`` may be higher, not lower.  Sets are compared
    by the 64-bit hashes of their runs.  ``most_rows`` and ``most_shingles`` bound what is
    searched in one piece; larger groups are divided.
    """
    if percent < 85:
        raise ValueError("bands are laid out for links at 85 percent or more")
    folder = work_folder(documents.sparkSession, "minhash")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(texts.mapInArrow(lambda b: _sketch(b, shingle), SKETCH).withColumn("row", F.monotonically_increasing_id()), f"{folder}/sketches")

    # The first row with a set stands for all that have it.
    distinct = stored(rows.where("n_shingles > 0").groupBy("same").agg(F.min("row").alias("node"), F.min("id").alias("first")), f"{folder}/distinct")
    sketch = stored(distinct.select("node").join(rows.select(F.col("row").alias("node"), "n_shingles", "bands", "signature"), "node"), f"{folder}/nodes")
    buckets = sketch.select(F.explode("bands").alias("group"), "node", F.lit(1).cast("long").alias("weight"))
    likely = links_in_groups(buckets, sketch.select("node", F.col("signature").alias("data")), lambda d: similar_signatures(d, 3 * BANDS * ROWS // 5), most_rows, f"{folder}/bands")
    clusters = components(likely)
    members = clusters.select(F.col("component").alias("group"), "node").union(clusters.select("component", "component").distinct())
    members = stored(members.join(sketch.select("node", F.col("n_shingles").alias("weight")), "node").select("group", "node", "weight"), f"{folder}/members")
    links = links_in_groups(members, rows.select(F.col("row").alias("node"), F.col("text").alias("data")), lambda d: similar_texts(d, shingle, percent), most_shingles, f"{folder}/clusters")

    groups = components(links).select(F.col("node").alias("of"), "component")
    named = distinct.join(groups, F.col("node") == F.col("of"), "left").select("same", "first", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(named.join(least, "component").select("same", "component_id"), f"{folder}/named")
    found = rows.where("n_shingles > 0").select("id", "n_shingles", "same").join(named, "same").select("id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.union(alone).select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
