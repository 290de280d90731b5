"""Folders and files that every executor and the driver can see."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventwise.plans.study import shared_folder


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``."""
    root = shared_folder(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and read it back: lineage ends here and lost executors cost no rework."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI such as ``file:/…``, ``hdfs://…`` or ``s3://…``."""
    if uri.startswith("file:/"):
        uri = "file:///" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def drawn(hashed: Column | str, share: float) -> Column:
    """Whether a row's 64-bit hash falls in a share of all hashes, however small that share is."""
    return F.pmod(hashed, F.lit(1 << 62)) < F.lit(int(min(1.0, share) * (1 << 62)))


def numbered(rows: DataFrame, *order: Column | str, folder: str, name: str = "number") -> DataFrame:
    """Number all rows from 0, without gaps, in the given order.

    Rows are sorted in ranges and stored; each range then counts on from those before it, so
    no task holds more than its range.
    """
    seq = F.monotonically_increasing_id()                 # partition and row within it
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__seq", seq), folder)
    part = F.shiftright("__seq", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("n"))
    before = sizes.select("__part", (F.sum("n").over(Window.orderBy("__part")) - F.col("n")).alias("__before"))     # one row per range
    return placed.withColumn("__part", part).join(before, "__part") \
        .withColumn(name, F.col("__before") + F.col("__seq").bitwiseAND(F.lit((1 << 33) - 1))).drop("__seq", "__part", "__before")
