"""Connect all close rows within groups of any size, without listing pairs.

Small groups are searched whole.  In a group above the limit every row is first compared with
one of them, the pivot; those close to it are connected already.  The others, few in a group
of near copies, still meet every row of the group, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.llm.storage import stored

Near = Callable[[int, np.ndarray], np.ndarray]            # of a row and of candidate rows: which candidates are close
Measure = Callable[[pa.Array], Near]                      # of the data of all those rows
CELL = ["group", "i", "j"]


def spanning_links(near: Near, rows: np.ndarray, tied: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what is close; ``tied`` rows are connected with each other already."""
    links, left, held = [], rows[~tied], rows[tied]
    if len(held):
        links += [(row, hit) for row in left for hit in held[near(row, held)][:1]]
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        row = queue.pop()
        close = near(row, left) if len(left) else np.zeros(0, bool)
        links += [(row, other) for other in left[close]]
        queue += left[close].tolist()
        left = left[~close]
    return links


def _search(batches: Iterator[pa.RecordBatch], measure: Measure) -> Iterator[pa.RecordBatch]:
    """Links of all cells; rows come sorted by cell."""
    def links(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        node, tied, near = table["node"].to_numpy(), table["tied"].to_numpy(), measure(table["data"].combine_chunks())
        found = [link for a, b in zip(bounds, bounds[1:]) if b > a + 1 for link in spanning_links(near, np.arange(a, b), tied[a:b])]
        return pa.RecordBatch.from_arrays([pa.array([node[link[i]] for link in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        cells = np.column_stack([batch.column(c).to_numpy() for c in CELL])
        edges = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
        if last is not None and (cells[0] != last).any():
            edges = np.concatenate([[0], edges])
        last = cells[-1]
        if len(edges):
            before = sum(map(len, held))
            table = pa.Table.from_batches([*held, batch.slice(0, edges[-1])])
            yield links(table, np.concatenate([[0], edges + before]))
            held = []
            batch = batch.slice(edges[-1])
        held.append(batch)
    if held:
        table = pa.Table.from_batches(held)
        yield links(table, np.array([0, len(table)]))


def _with_pivot(batches: Iterator[pa.RecordBatch], measure: Measure) -> Iterator[pa.RecordBatch]:
    """Whether each row is close to its group's pivot."""
    for batch in batches:
        n, near = len(batch), measure(pa.concat_arrays([batch.column("data"), batch.column("pivot_data")]))
        close = [bool(near(row, np.array([row + n]))[0]) for row in range(n)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("group", "node", "weight", "pivot")), pa.array(close, pa.bool_())], ["group", "node", "weight", "pivot", "tied"])


def links_in_groups(groups: DataFrame, data: DataFrame, measure: Measure, most: int, folder: str) -> DataFrame:
    """Links ``a``-``b`` that connect, within every group, all nodes that are close by ``measure``.

    ``groups`` has ``group``, ``node`` and ``weight``, ``data`` one ``data`` per node.
    A cell holds nodes of a total weight of about ``2 * most``.
    """
    shared = stored(groups.groupBy("group").agg(F.count("*").alias("n"), F.sum("weight").alias("total"), F.min("node").alias("pivot")).where("n > 1"), f"{folder}/groups")
    small = groups.join(shared.where(F.col("total") <= most).select("group"), "group").join(data, "node") \
        .select("group", F.lit(0).alias("i"), F.lit(0).alias("j"), "node", F.lit(False).alias("tied"), "data")
    search = lambda rows: rows.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(lambda b: _search(b, measure), "a long, b long")
    crowded = shared.where(F.col("total") > most)
    if not crowded.head(1):
        return search(small)

    pivots = stored(crowded.join(data.withColumnRenamed("data", "pivot_data"), F.col("pivot") == F.col("node")).select("group", "total", "pivot", "pivot_data"), f"{folder}/pivots")
    compared = groups.join(pivots.drop("total"), "group").join(data, "node").select("group", "node", "weight", "pivot", "pivot_data", "data")
    compared = stored(compared.mapInArrow(lambda b: _with_pivot(b, measure), "group long, node long, weight long, pivot long, tied boolean"), f"{folder}/compared")
    far = compared.where("NOT tied").groupBy("group").agg(F.sum("weight").alias("far"))
    sizes = far.join(crowded.select("group", "total"), "group").select("group", F.ceil(F.col("total") / most).cast("int").alias("parts"), F.ceil(F.col("far") / most).cast("int").alias("far_parts"))
    rows = compared.join(sizes, "group")                                # groups that the pivot connects whole end here
    own = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")
    upto = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    # A connected row waits in its part for all others; these visit every part, and each other in parts from -1 down.
    tied = rows.where("tied").select("group", own("parts").alias("i"), F.explode(upto("far_parts")).alias("j"), "node", "tied")
    loose = rows.where("NOT tied").select("group", F.explode(upto("parts")).alias("i"), own("far_parts").alias("j"), "node", "tied")
    other = rows.where("NOT tied AND far_parts > 1").select("group", own("far_parts").alias("x"), F.explode(upto("far_parts")).alias("y"), "node", "tied") \
        .select("group", (-1 - F.least("x", "y")).alias("i"), F.greatest("x", "y").alias("j"), "node", "tied")
    cells = tied.union(loose).union(other).join(data, "node").select(*CELL, "node", "tied", "data")
    return search(small.union(cells)).union(compared.where("tied AND node != pivot").select("node", "pivot"))
