"""Backward as-of join that stays balanced when one key holds a huge share of rows.

For every left row, find the latest right row with the same key and
``right_ts <= left_ts`` (equal times match), and attach its payload columns.
Equal right times are broken by the greatest tuple of ``tie_cols``, NULL
lowest.  The whole matched right row is carried as one struct, so a NULL
payload field never gets filled in from an older row.

The obvious plan, a union of both sides and a running ``last`` over a window
partitioned by the key, sends every row of a key to one task.  A single
long-stay patient can own a tenth of the device records, so instead:

1. Time is cut into fixed buckets (``bucket_hours``, default one day).
2. Inside each ``(key, bucket)`` a window over the union of probes and right
   rows finds matches that lie in the probe's own bucket.  The window is
   partitioned by key *and* bucket, so a hot key is spread over many tasks.
3. Each right ``(key, bucket)`` is reduced to its last row with a partially
   aggregated ``max_by``; a window over these per-bucket summaries (a few rows
   per key per day at most) carries the latest earlier bucket forward.
4. A probe takes its in-bucket match if any, else the carried one.

:func:`asof_join` sends the left rows through the window with their own columns,
so the left table is read and shuffled once.  The lookups return one answer per
distinct ``(key, time)`` instead, for tables that several timelines answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ventwise.functions.time import HOUR_US, floor_div, us

_MATCH = "__asof_match"


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def asof_lookup(
    probes: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    probe_ts: str,
    right_ts: str,
    right_cols: Sequence[str],
    tie_cols: Sequence[str] | None = None,
    bucket_hours: float = 24.0,
    probes_distinct: bool = False,
) -> DataFrame:
    """Latest right row per distinct ``(on..., probe_ts)`` of ``probes``.

    Returns ``on`` columns, ``probe_ts`` and a struct column ``__asof_match``
    holding ``right_cols`` (NULL when nothing matches).  Probe rows with a NULL
    key or time are dropped; right rows with a NULL key or time never match.
    Pass ``probes_distinct=True`` when the probe pairs are already unique, to
    skip the de-duplicating shuffle.
    """
    keys = _as_list(on)
    right_cols = list(right_cols)
    ties = list(tie_cols) if tie_cols is not None else list(right_cols)
    # Remaining payload columns break any leftover tie so results are deterministic.
    order_extra = [c for c in right_cols if c not in ties]
    width = int(bucket_hours * HOUR_US)

    not_null = lambda cols: F.lit(True) if not cols else F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))

    p = probes.where(not_null(keys + [probe_ts])).select(*keys, F.col(probe_ts).alias("__ts"))
    if not probes_distinct:
        p = p.distinct()
    p = p.withColumn("__b", floor_div(us("__ts"), width))
    r = (
        right.where(not_null(keys + [right_ts]))
        .select(*keys, F.col(right_ts).alias("__ts"), *right_cols)
        .withColumn("__b", floor_div(us("__ts"), width))
    )
    payload = F.struct(*[F.col(c) for c in right_cols])
    order = F.struct(F.col("__ts"), *[F.col(c) for c in ties + order_extra])

    # Last right row of each (key, bucket): partial aggregation keeps hot keys cheap.
    summary = r.groupBy(*keys, "__b").agg(F.max_by(payload, order).alias(_MATCH))
    payload_type: StructType = summary.schema[_MATCH].dataType

    # 2. matches inside the probe's own bucket.
    r_side = r.select(
        *keys, "__b", "__ts", F.lit(0).alias("__side"), *[F.col(c).alias(f"__o{i}") for i, c in enumerate(ties + order_extra)],
        payload.alias(_MATCH),
    )
    p_side = p.select(
        *keys, "__b", "__ts", F.lit(1).alias("__side"),
        *[F.lit(None).cast(r.schema[c].dataType).alias(f"__o{i}") for i, c in enumerate(ties + order_extra)],
        F.lit(None).cast(payload_type).alias(_MATCH),
    )
    in_bucket_w = (
        Window.partitionBy(*keys, "__b")
        .orderBy("__ts", "__side", *[f"__o{i}" for i in range(len(ties + order_extra))])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_bucket = (
        r_side.unionByName(p_side)
        .withColumn("__in", F.last(_MATCH, ignorenulls=True).over(in_bucket_w))
        .where(F.col("__side") == 1)
        .select(*keys, "__ts", "__b", "__in")
    )

    # 3. carry the last row of the latest earlier bucket.
    probe_buckets = p.select(*keys, "__b").distinct()
    carry_w = (
        Window.partitionBy(*keys)
        .orderBy("__b", "__side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = (
        summary.select(*keys, "__b", F.lit(1).alias("__side"), F.col(_MATCH))
        .unionByName(probe_buckets.select(*keys, "__b", F.lit(0).alias("__side"), F.lit(None).cast(payload_type).alias(_MATCH)))
        .withColumn("__carry", F.last(_MATCH, ignorenulls=True).over(carry_w))
        .where(F.col("__side") == 0)
        .select(*keys, "__b", "__carry")
    )

    return (
        in_bucket.join(carried, keys + ["__b"], "left")
        .select(*keys, F.col("__ts").alias(probe_ts), F.coalesce("__in", "__carry").alias(_MATCH))
    )


def asof_first(
    probes: DataFrame,
    right: DataFrame,
    on: str,
    probe_ts: str,
    right_ts: str,
    right_col: str,
    bucket_hours: float = 24.0,
) -> DataFrame:
    """``(on, probe_ts, right_col)`` of the matched probes that come first after a right row or in a bucket.

    The probes left out have an earlier one with the same match, so this is
    enough to find a key's earliest probe with a given match.  Of the right
    rows only those go on that answer such a probe or end a bucket, so the
    window over a key stays short however many records the key has.
    """
    complete = lambda df, ts: df.where(F.col(on).isNotNull() & F.col(ts).isNotNull())
    kind = right.schema[right_col].dataType
    rows = complete(right, right_ts).select(on, F.col(right_ts).alias("__ts"), F.lit(0).alias("__side"), F.col(right_col).alias("__value")).unionByName(
        complete(probes, probe_ts).select(on, F.col(probe_ts).alias("__ts"), F.lit(1).alias("__side"), F.lit(None).cast(kind).alias("__value")))
    order = ["__ts", "__side", "__value"]                 # equal times match; of equal right times the greatest value wins
    bucket = Window.partitionBy(on, floor_div(us("__ts"), int(bucket_hours * HOUR_US))).orderBy(*order)
    first = (F.col("__side") == 1) & (F.coalesce(F.col("__before"), F.lit(0)) == 0)
    last = (F.col("__side") == 0) & (F.coalesce(F.col("__after"), F.lit(1)) == 1)
    kept = rows.withColumns({"__before": F.lag("__side").over(bucket), "__after": F.lead("__side").over(bucket)}).where(first | last)
    line = Window.partitionBy(on).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    match = F.last(F.when(F.col("__side") == 0, F.struct("__value")), ignorenulls=True).over(line)
    return kept.withColumn(_MATCH, match).where((F.col("__side") == 1) & F.col(_MATCH).isNotNull()) \
        .select(on, F.col("__ts").alias(probe_ts), F.col(f"{_MATCH}.__value").alias(right_col))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    left_ts: str,
    right_ts: str,
    right_cols: Sequence[str],
    tie_cols: Sequence[str] | None = None,
    how: str = "left",
    rename: dict[str, str] | None = None,
    bucket_hours: float = 24.0,
) -> DataFrame:
    """Attach ``right_cols`` of the latest right row at or before each left row.

    ``how='left'`` keeps every left row (NULLs when unmatched); ``how='inner'``
    keeps only matched rows.  ``rename`` maps right column names to output
    names when they clash with left columns.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    keys, rename, right_cols = _as_list(on), rename or {}, list(right_cols)
    ties = [*(tie_cols if tie_cols is not None else []), *(c for c in right_cols if c not in (tie_cols or []))]
    width = int(bucket_hours * HOUR_US)
    names = [f"__k{i}" for i in range(len(keys))]
    # Never NULL, or the join below would filter one of the two branches and the shuffle would run twice.
    key_cols = [F.coalesce(f"`{k}`", F.lit(0).cast(left.schema[k].dataType)).alias(n) for k, n in zip(keys, names)]
    complete = lambda ts: F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, ts]))

    r = right.where(complete(right_ts)).select(
        *key_cols, floor_div(us(right_ts), width).alias("__b"),
        F.struct(F.col(right_ts).alias("ts"), F.lit(0).alias("side"), *(F.col(f"`{c}`").alias(f"t{i}") for i, c in enumerate(ties))).alias("__o"),
        F.struct(*(F.col(f"`{c}`") for c in right_cols)).alias(_MATCH))
    order, match = r.schema["__o"].dataType, r.schema[_MATCH].dataType
    # Left rows without a key or time match nothing; buckets before all others spread them over tasks.
    nowhere = F.lit(-(1 << 50)) - F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in left.columns)), F.lit(4096))
    p = left.select(
        *key_cols, F.when(complete(left_ts), floor_div(us(left_ts), width)).otherwise(nowhere).alias("__b"),
        F.struct(F.col(left_ts).alias("ts"), F.lit(1).alias("side"), *(F.lit(None).cast(f.dataType).alias(f.name) for f in order.fields[2:])).alias("__o"),
        F.struct(*(F.col(f"`{c}`") for c in left.columns)).alias("__left"))
    rows = r.withColumn("__left", F.lit(None).cast(p.schema["__left"].dataType)) \
        .unionByName(p.withColumn(_MATCH, F.lit(None).cast(match))).repartition(*names, "__b")

    # Both branches use every column of the shuffled rows, so Spark runs the shuffle once.
    upto = Window.partitionBy(*names, "__b").orderBy("__o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("__in", F.last(_MATCH, ignorenulls=True).over(upto)).where(F.col("__left").isNotNull())
    buckets = rows.groupBy(*names, "__b").agg(
        F.max_by(_MATCH, F.when(F.col(_MATCH).isNotNull(), F.col("__o"))).alias("__last"), F.count("__left").alias("__n"))
    earlier = Window.partitionBy(*names).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("__carry", F.last("__last", ignorenulls=True).over(earlier)) \
        .where((F.col("__n") > 0) & F.col("__carry").isNotNull()).select(*names, "__b", "__carry")
    joined = found.join(carried, [*names, "__b"], "left").select("__left", F.coalesce("__in", "__carry").alias(_MATCH))
    if how == "inner":
        joined = joined.where(F.col(_MATCH).isNotNull())
    return joined.select(*(F.col("__left").getField(c).alias(c) for c in left.columns),
                         *(F.col(_MATCH).getField(c).alias(rename.get(c, c)) for c in right_cols))


def asof_lookup_many(
    probes: DataFrame,
    on: str | Sequence[str],
    probe_ts: str,
    timelines: dict[str, tuple[DataFrame, str, Sequence[str], Sequence[str] | None]],
    bucket_hours: float = 24.0,
    probes_distinct: bool = False,
) -> DataFrame:
    """One pass of :func:`asof_lookup` against several right-hand timelines at once.

    ``timelines`` maps an output name to ``(right, right_ts, right_cols,
    tie_cols)``.  Returns ``on`` columns, ``probe_ts`` and, per name, a struct
    column of that timeline's matched row (NULL when nothing matches).  All
    timelines share one union, one window per bucket and one over the buckets.

    The second window holds a key's probes and one row per bucket.  So a key
    may have any number of right rows, but should have few probes; for many
    probes per key there is :func:`asof_lookup`.
    """
    keys = _as_list(on)
    names = list(timelines)
    width = int(bucket_hours * HOUR_US)
    not_null = lambda cols: F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))

    p = probes.where(not_null(keys + [probe_ts])).select(*keys, F.col(probe_ts).alias("__ts"))
    if not probes_distinct:
        p = p.distinct()
    p = p.withColumn("__b", floor_div(us("__ts"), width))

    rights, types = [], []
    for i, name in enumerate(names):
        df, ts, cols, ties = timelines[name]
        ranked = [*(ties or []), *(c for c in cols if c not in (ties or []))]
        r = df.where(not_null(keys + [ts])).select(*keys, F.col(ts).alias("__ts"), F.struct(*ranked).alias(f"__m{i}"))
        types.append(r.schema[f"__m{i}"].dataType)
        rights.append(r.withColumn("__b", floor_div(us("__ts"), width)))

    def widen(df: DataFrame, own: int | None) -> DataFrame:
        matches = [F.col(f"__m{i}") if i == own else F.lit(None).cast(t).alias(f"__m{i}") for i, t in enumerate(types)]
        return df.select(*keys, "__b", "__ts", F.lit(int(own is None)).alias("__side"), *matches)

    rows = widen(p, None)
    for i, r in enumerate(rights):
        rows = rows.unionByName(widen(r, i))

    # Matches inside the own bucket; equal times put right rows first, ties ordered by each timeline.
    # Of the right rows only a bucket's last one goes on: it knows the latest match of every timeline.
    bucket = Window.partitionBy(*keys, "__b").orderBy("__ts", "__side", *(f"__m{i}" for i in range(len(names))))
    upto = lambda w: w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = rows.select(
        *keys, "__ts", "__side", F.lead("__side").over(bucket).isNull().alias("__end"),
        *(F.last(f"__m{i}", ignorenulls=True).over(upto(bucket)).alias(f"__in{i}") for i in range(len(names))),
    ).where((F.col("__side") == 1) | F.col("__end"))

    # Probes without a match in their bucket take it from the buckets before.
    line = upto(Window.partitionBy(*keys).orderBy("__ts", "__side"))
    found = kept.select(*keys, "__ts", "__side", *(F.last(f"__in{i}", ignorenulls=True).over(line).alias(f"__m{i}") for i in range(len(names))))
    matches = (F.when(F.col(f"__m{i}").isNotNull(), F.struct(*(F.col(f"__m{i}").getField(c).alias(c) for c in timelines[name][2]))).alias(name)
               for i, name in enumerate(names))
    return found.where(F.col("__side") == 1).select(*keys, F.col("__ts").alias(probe_ts), *matches)
