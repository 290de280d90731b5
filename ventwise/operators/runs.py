"""Runs of a state along a timeline: all of them in order, or the start of the last one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventwise.functions.time import HOUR_US, floor_div, us


def final_run_start(
    records: DataFrame,
    key: str | Sequence[str],
    ts_col: str,
    is_target: Column,
    start_col: str = "run_start",
) -> DataFrame:
    """Per key, the earliest target-state time strictly after the last non-target time.

    Equivalent to walking each key's records in time order and remembering
    where the latest run of target records began, with non-target records
    winning ties.  When a key has no non-target record, every target record
    counts.  Keys whose series ends in the non-target state get no row.

    Written as two partially aggregated group-bys instead of a per-key sorted
    walk, so a key with a huge number of records never lands whole in one
    task: the first finds the last interrupting time, the second the earliest
    later target time.
    """
    keys = [key] if isinstance(key, str) else list(key)
    tagged = records.select(*keys, F.col(ts_col).alias("__ts"), is_target.alias("__target")).where(
        F.col("__ts").isNotNull()
    )
    last_other = tagged.where(~F.col("__target")).groupBy(*keys).agg(F.max("__ts").alias("__last_other"))
    return (
        tagged.where(F.col("__target"))
        .join(last_other, keys, "left")
        .where(F.col("__last_other").isNull() | (F.col("__ts") > F.col("__last_other")))
        .groupBy(*keys)
        .agg(F.min("__ts").alias(start_col))
    )


def state_runs(
    records: DataFrame,
    key: str,
    ts_col: str,
    is_on: Column,
    bucket_hours: float = 24.0,
) -> DataFrame:
    """Split every key's timeline into its longest runs of equal state, in order.

    Records at the same time count as one observation, on if any of them is.
    Returns ``key``, ``run_no`` from 1, ``is_on``, ``run_start`` and
    ``next_start`` (NULL for a key's last run).  Records without a key or time
    are left out.

    Windows span one ``(key, time bucket)`` each, so a key with a huge number
    of records is spread over many tasks.  What a bucket needs from the others
    (the state before it, the runs counted so far, the start after it) is
    carried through one summary row per key and bucket.
    """
    cell = [key, "__b"]
    seen = (
        records.where(F.col(key).isNotNull() & F.col(ts_col).isNotNull())
        .select(key, floor_div(us(ts_col), int(bucket_hours * HOUR_US)).alias("__b"), F.col(ts_col).alias("run_start"), is_on.alias("is_on"))
        .repartition(*cell)                               # one shuffle serves the grouping and both windows
        .groupBy(*cell, "run_start").agg(F.max("is_on").alias("is_on"))
    )
    in_bucket = Window.partitionBy(*cell).orderBy("run_start")
    buckets = Window.partitionBy(key).orderBy("__b")

    # A run starts where the state differs from the observation before, in this bucket or the last earlier one.
    before = seen.groupBy(*cell).agg(F.max_by("is_on", "run_start").alias("__last")) \
        .select(*cell, F.lag("__last").over(buckets).alias("__before"))
    starts = (
        seen.withColumn("__same_bucket", F.lag("is_on").over(in_bucket)).join(before, cell)
        .where(~F.col("is_on").eqNullSafe(F.coalesce("__same_bucket", "__before")))
        .select(*cell, "run_start", "is_on")
    )
    around = starts.groupBy(*cell).agg(F.count("*").alias("__n"), F.min("run_start").alias("__first")).select(
        *cell, (F.sum("__n").over(buckets) - F.col("__n")).alias("__earlier"), F.lead("__first").over(buckets).alias("__after"))
    return (
        starts.withColumns({"__no": F.row_number().over(in_bucket), "__next": F.lead("run_start").over(in_bucket)})
        .join(around, cell)
        .select(key, (F.col("__earlier") + F.col("__no")).cast("int").alias("run_no"), "is_on", "run_start",
                F.coalesce("__next", "__after").alias("next_start"))
    )
