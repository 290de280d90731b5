"""Interval operators: linking stays into episodes, per-entity day spines and day bucketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventwise.functions.time import DAY_US, HOUR_US, floor_div, plus_days, us


def link_intervals(
    df: DataFrame,
    partition_col: str,
    id_col: str,
    start_col: str,
    end_col: str,
    gap_hours: float,
    group_col: str = "group_id",
    bucket_hours: float = 24.0 * 30,
) -> DataFrame:
    """Chain each entity's intervals whose start is within ``gap_hours`` of an earlier end.

    Intervals are ordered by ``(start, id)`` within ``partition_col``.  An
    interval joins the current group when its start is at most ``gap_hours``
    elapsed hours after the latest non-NULL end of all earlier intervals of the
    entity, so overlapping and nested intervals link and links are
    transitive.  The group id is the id of the group's first interval.  Returns
    ``(id_col, group_col)``.

    No window spans all intervals of one entity, so an entity with a huge
    number of intervals does not land in one task: windows run per
    ``(entity, start bucket)``, and what earlier buckets contribute (their
    latest end and their last group start) is carried forward through one
    summary row per entity and bucket.
    """
    width = int(bucket_hours * HOUR_US)
    gap = F.lit(int(gap_hours * HOUR_US))
    keys = [partition_col, "__b"]
    rows = df.select(partition_col, id_col, us(start_col).alias("__s"), us(end_col).alias("__e")) \
        .withColumn("__b", floor_div(F.col("__s"), width))

    # Latest end of all intervals in earlier buckets of the same entity.
    per_bucket_end = rows.groupBy(*keys).agg(F.max("__e").alias("__bucket_end"))
    earlier = Window.partitionBy(partition_col).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried_end = per_bucket_end.select(*keys, F.max("__bucket_end").over(earlier).alias("__carry_end"))

    in_bucket = Window.partitionBy(*keys).orderBy("__s", id_col)
    prev_end = F.greatest(F.max("__e").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                          F.col("__carry_end"))
    flagged = rows.join(carried_end, keys, "left").withColumn(
        "__new", prev_end.isNull() | ((F.col("__s") - prev_end) > gap))
    flagged = flagged.withColumn(
        "__local", F.last(F.when(F.col("__new"), F.col(id_col)), ignorenulls=True)
        .over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # Id of the last group start in earlier buckets, for intervals whose group began before their bucket.
    last_start = flagged.where(F.col("__new")).groupBy(*keys).agg(
        F.max_by(F.col(id_col), F.struct("__s", id_col)).alias("__bucket_start"))
    carried_id = (
        per_bucket_end.select(*keys).join(last_start, keys, "left")
        .select(*keys, F.last("__bucket_start", ignorenulls=True).over(earlier).alias("__carry_id"))
    )
    return flagged.join(carried_id, keys, "left").select(
        id_col, F.coalesce("__local", "__carry_id").alias(group_col))


def day_spine(anchors: DataFrame, anchor_col: str, horizon: int, day_col: str = "day",
              start_col: str = "day_start_dttm") -> DataFrame:
    """One row per anchor row and day ``1..horizon``; day *d* starts at anchor + (d-1) x 24 h.

    The expansion is a narrow ``explode`` and needs no shuffle.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return (
        anchors.withColumn(day_col, F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))))
        .withColumn(start_col, plus_days(anchor_col, F.col(day_col) - 1))
    )


def day_index(ts_col: str, anchor_col: str) -> "F.Column":
    """Landmark day containing ``ts``: floor((ts - anchor) / 24 h) + 1.

    Day *d* covers the half-open interval [anchor + (d-1) x 24 h, anchor + d x 24 h),
    so bucketing by this index equals the half-open range join against the
    day spine, without its fan-out.
    """
    return (floor_div(us(ts_col) - us(anchor_col), DAY_US) + 1).cast("int")


def bucket_by_day(events: DataFrame, ts_col: str, anchor_col: str, horizon: int, day_col: str = "day") -> DataFrame:
    """Tag each event with its landmark day and keep days ``1..horizon``."""
    return (
        events.withColumn(day_col, day_index(ts_col, anchor_col))
        .where(F.col(day_col).between(1, int(horizon)))
    )
