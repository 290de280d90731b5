"""Spread documents over shards with a consistent-hash ring and bounded loads.

Every shard owns many points of a ring.  A document belongs to the next point clockwise from
its own place; once that shard is full it goes on clockwise to the next shard with room.  All
shards end with the same number of documents, give or take one, and adding documents or a
shard moves few of them.

The ring has a fixed number of cells, so the placement is planned from one count per cell;
documents are then only ranked within their cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14                                           # bound of everything the driver and broadcasts hold


def ring_cell(*key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 50).cast("int")


def plan_ring(counts: dict[int, int], points: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Place whole cells: (cell, first rank, end rank, shard, slot of the first) for each stretch.

    ``points`` are (cell, shard).  In each round, the documents that are still without a shard
    ask the next one clockwise, cell by cell; a shard takes what it has room for.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    clockwise: list[int] = []                             # shards in the order met from the current cell
    order, ahead = {}, sorted(points, reverse=True)
    for cell, shard in ahead:                             # once around, so that the last cells see the first points
        clockwise = [shard, *(s for s in clockwise if s != shard)]
    at = 0
    for cell in range(CELLS - 1, -1, -1):
        while at < len(ahead) and ahead[at][0] >= cell:
            clockwise = [ahead[at][1], *(s for s in clockwise if s != ahead[at][1])]
            at += 1
        order[cell] = clockwise
    plan, placed = [], dict.fromkeys(counts, 0)
    for turn in range(shards):
        for cell in sorted(counts):
            shard = order[cell][turn]
            n = min(counts[cell] - placed[cell], room[shard] - filled[shard])
            if n:
                plan.append((cell, placed[cell], placed[cell] + n, shard, filled[shard]))
                placed[cell] += n
                filled[shard] += n
    return plan


def shard_documents(documents: DataFrame, shards: int = 8, points_per_shard: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document.

    Returns id, ``size`` (UTF-8 bytes and 1 for a separator), ``text_crc32``, ``shard`` and
    ``slot`` (from 0 without gaps in each shard).  Shards differ by at most one document.  Null
    texts count as empty; repeated rows and rows without an id get a slot each; an empty table
    gives no rows.  Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("id"), ring_cell(F.col(id_col)).alias("cell"),
                            (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce(text_col, F.lit(""))).alias("text_crc32"))
    counts = {r.cell: r["count"] for r in documents.groupBy(ring_cell(F.col(id_col)).alias("cell")).count().collect()}     # CELLS rows at most
    at = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.explode(F.sequence(F.lit(1), F.lit(points_per_shard))).alias("point"))
    points = [(r.cell, r.shard) for r in at.select(ring_cell(F.lit("point"), "shard", "point").alias("cell"), "shard").collect()]
    plan = F.broadcast(spark.createDataFrame(plan_ring(counts, points, shards), "cell int, first long, end long, shard int, slot_of_first long"))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("id"), "id", "text_crc32", "size")) - 1
    placed = rows.withColumn("rank", rank).join(plan, "cell").where("rank >= first AND rank < end")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot_of_first") + F.col("rank") - F.col("first")).alias("slot"))
