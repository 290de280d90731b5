"""Live support state and liberation from respiratory records arriving as a stream.

``device_state_stream`` is a plain streaming aggregation per stay (latest
time, state at that time with ON winning ties, record count, latest ON time).
Every part of it merges across micro-batches, so late records with older
times are folded in correctly; no watermark is set, because a late record
must never be dropped.  State is one small row per stay.

``final_liberation_stream`` keeps per stay the records that can still matter:
the latest ON record and the OFF records after it.  A later ON record, however
late it arrives, only moves the end of support forward, so what lies before it
never comes back.  A micro-batch merges its records into those of the stays it
touches and writes them as a new version; every tenth version holds all stays,
so a reader needs ten at most.  A version is always made from the ones before
it, so a batch replayed after a failure gives the same version again.

A stream keeps its state, checkpoint and result in one folder under a working
folder that the cluster shares: calling it again goes on where it stopped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ventwise.functions.support import NIV_DEVICES, OFF_SUPPORT_DEVICES, ON, support_state
from ventwise.sources.schemas import TABLES
from ventwise.sources.tables import typed


def _schema() -> StructType:
    return StructType([StructField(c, t) for c, t in TABLES["respiratory_support"].items()])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Respiratory records from Parquet files as a stream, typed by column name.

    ``path`` is a folder whose files arrive over time, or a single file (then
    its folder is watched for that file name only).
    """
    r = spark.readStream.schema(_schema())
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        r = r.option("pathGlobFilter", name)
        path = folder
    return typed(r.parquet(path), "respiratory_support")


def _tagged(df: DataFrame, off_devices: Sequence[str], niv_devices: Sequence[str]) -> DataFrame:
    return df.where(F.col("hospitalization_id").isNotNull() & F.col("recorded_dttm").isNotNull()).select(
        "hospitalization_id", "recorded_dttm",
        (support_state("device_category", "tracheostomy", off_devices, niv_devices) == ON).alias("is_on"))


def _stream_dir(work_dir: str, name: str, *identity) -> str:
    """The folder of one stream: the same source and rules always lead to the same one."""
    return f"{work_dir.rstrip('/')}/{name}-{hashlib.sha256(repr(identity).encode()).hexdigest()[:16]}"


def _entries(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def device_state_stream(spark: SparkSession, source_path: str, work_dir: str,
                        off_devices: Sequence[str] = OFF_SUPPORT_DEVICES,
                        niv_devices: Sequence[str] = NIV_DEVICES,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every available file, then return the current state per stay."""
    run = _stream_dir(work_dir, "device-state", source_path, sorted(off_devices), sorted(niv_devices))
    result = f"{run}/result"
    rows = _tagged(read_stream(spark, source_path, max_files_per_trigger), off_devices, niv_devices)
    agg = rows.groupBy("hospitalization_id").agg(
        F.max("recorded_dttm").alias("last_recorded_dttm"),
        F.max_by("is_on", F.struct("recorded_dttm", "is_on")).alias("__on_now"),
        F.count("*").alias("n_records"),
        F.max(F.when(F.col("is_on"), F.col("recorded_dttm"))).alias("last_on_dttm"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    q = (agg.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    found = spark.read.parquet(result) if _entries(spark, result) else spark.createDataFrame([], agg.schema)
    return found.select(
        "hospitalization_id", "last_recorded_dttm",
        F.when(F.col("__on_now"), F.lit("ON")).otherwise(F.lit("OFF")).alias("current_state"),
        F.col("n_records").cast("long").alias("n_records"), "last_on_dttm")


FULL_EVERY = 10                                           # versions from one with all stays to the next


def liberation_state(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The records that matter, from the versions in ``folder`` that precede batch ``before``; None without any."""
    versions = [int(name[2:]) for name in _entries(spark, folder) if name.startswith("v=")]
    versions = [v for v in versions if before is None or v < before]
    if not versions:
        return None
    first = max(v for v in versions if v % FULL_EVERY == 0)
    rows = None
    for v in sorted(v for v in versions if v >= first):
        part = spark.read.parquet(f"{folder}/v={v}").withColumn("v", F.lit(v))
        rows = part if rows is None else rows.unionByName(part)
    newest = rows.groupBy("hospitalization_id").agg(F.max("v").alias("v"))
    return rows.join(newest, ["hospitalization_id", "v"], "left_semi").drop("v")


def advance_liberation(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write version ``batch_id`` of the state: the versions before it and the batch's records."""
    sid, ts = "hospitalization_id", "recorded_dttm"
    batch = batch.select(sid, ts, "is_on").persist()
    state = liberation_state(batch.sparkSession, folder, batch_id)
    if state is None:
        rows = batch
    elif batch_id % FULL_EVERY == 0:
        rows = state.unionByName(batch)
    else:
        rows = state.join(batch.select(sid).distinct(), sid, "left_semi").unionByName(batch)
    last_on = rows.where("is_on").groupBy(sid).agg(F.max(ts).alias("last_on"))
    matters = F.col("last_on").isNull() | (F.col(ts) > F.col("last_on")) | (F.col("is_on") & (F.col(ts) == F.col("last_on")))
    rows.join(last_on, sid, "left").where(matters).select(sid, ts, "is_on").distinct() \
        .write.mode("overwrite").parquet(f"{folder}/v={batch_id}")
    batch.unpersist()


def final_liberation_stream(spark: SparkSession, source_path: str, work_dir: str,
                            off_devices: Sequence[str] = OFF_SUPPORT_DEVICES,
                            niv_devices: Sequence[str] = NIV_DEVICES,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the files that arrived since the last call, then return each stay's current final liberation."""
    run = _stream_dir(work_dir, "final-liberation", source_path, sorted(off_devices), sorted(niv_devices))
    rows = _tagged(read_stream(spark, source_path, max_files_per_trigger), off_devices, niv_devices)
    q = (rows.writeStream.foreachBatch(lambda batch, batch_id: advance_liberation(batch, batch_id, f"{run}/state"))
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    state = liberation_state(spark, f"{run}/state")
    if state is None:
        state = spark.createDataFrame([], "hospitalization_id string, recorded_dttm timestamp, is_on boolean")
    return state.groupBy("hospitalization_id").agg(F.min(F.when(~F.col("is_on"), F.col("recorded_dttm"))).alias("liberated_dttm")) \
        .withColumn("liberation_confirmed", F.col("liberated_dttm").isNotNull())
