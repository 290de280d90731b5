"""Generic temporal operators checked against brute-force Python versions on small random inputs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clinical_rows import hours
from ventwise.functions.time import floor_div, full_days_between, local_date, plus_days, wall_clock_instant
from ventwise.operators.asof import asof_first, asof_join
from ventwise.operators.intervals import bucket_by_day, day_spine, link_intervals
from ventwise.operators.runs import final_run_start

BASE = dt.datetime(2024, 1, 1)
LEFT = StructType([StructField("k", StringType()), StructField("ts", TimestampType()),
                   StructField("lid", IntegerType())])
RIGHT = StructType([StructField("k", StringType()), StructField("rts", TimestampType()),
                    StructField("a", StringType()), StructField("b", DoubleType())])


def _key(v):
    # NULL ranks lowest, as in the operator's tie rule.
    return (v is not None, v if v is not None else 0)


def brute_asof(left, right):
    out = []
    for k, ts, lid in left:
        cands = [r for r in right if k is not None and ts is not None and r[0] == k and r[1] is not None
                 and r[1] <= ts]
        if not cands:
            out.append((k, ts, lid, None, None))
            continue
        best = max(cands, key=lambda r: (r[1], _key(r[2]), _key(r[3])))
        out.append((k, ts, lid, best[2], best[3]))
    return sorted(out, key=repr)


def random_case(rng: random.Random, n_left: int, n_right: int, span_h: int):
    keys = ["a", "b", "hot", None]
    weights = [1, 1, 6, 0.3]
    def t():
        return BASE + dt.timedelta(minutes=rng.randrange(0, span_h * 60, 30))
    left = [(rng.choices(keys, weights)[0], t() if rng.random() > 0.05 else None, i) for i in range(n_left)]
    right = [(rng.choices(keys, weights)[0], t() if rng.random() > 0.05 else None,
              rng.choice(["x", "y", None]), rng.choice([1.0, 2.0, None])) for _ in range(n_right)]
    # exact repeats and equal times on both sides
    left += left[:5]
    right += right[:5]
    return left, right


@pytest.mark.parametrize("seed,bucket_h", [(1, 24.0), (2, 1.0), (3, 240.0)])
def test_asof_first_finds_the_earliest_probe_of_every_match(spark, seed, bucket_h):
    left, right = random_case(random.Random(seed), 200, 40, 24 * 6)
    right = [(k, ts, a, None) for k, ts, a, _ in right]
    found = asof_first(spark.createDataFrame(left, LEFT), spark.createDataFrame(right, RIGHT), "k", "ts", "rts", "a", bucket_hours=bucket_h)
    rows = [tuple(r) for r in found.collect()]
    matched = {(k, ts, a) for k, ts, _, a, _ in brute_asof(left, right) if k and any(r[0] == k and r[1] and ts and r[1] <= ts for r in right)}
    assert set(rows) <= matched and len(rows) < len(left)            # fewer rows go on than there are probes
    earliest = lambda rs: {(k, a): min(t for k2, t, a2 in rs if (k2, a2) == (k, a)) for k, _, a in rs}
    assert earliest(rows) == earliest(matched)


@pytest.mark.parametrize("seed,bucket_h", [(1, 24.0), (2, 1.0), (3, 0.5), (4, 240.0)])
def test_asof_join_matches_brute_force(spark, seed, bucket_h):
    rng = random.Random(seed)
    left, right = random_case(rng, 120, 90, 24 * 6)
    ldf = spark.createDataFrame(left, LEFT)
    rdf = spark.createDataFrame(right, RIGHT)
    got = asof_join(ldf, rdf, "k", "ts", "rts", ["a", "b"], bucket_hours=bucket_h)
    assert got.count() == len(left)  # a left as-of join keeps every left row
    rows = sorted((tuple(r) for r in got.select("k", "ts", "lid", "a", "b").collect()), key=repr)
    assert rows == brute_asof(left, right)


def test_asof_reads_its_left_table_once(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
    left, right = read("respiratory_support").select("hospitalization_id", "recorded_dttm", "device_category"), read("adt")
    with_rows = asof_join(left, right, "hospitalization_id", "recorded_dttm", "in_dttm", ["location_category", "hospital_id"])
    assert len(with_rows.collect()) == left.count()
    plan = with_rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("respiratory_support.parquet") == 1 and "ReusedExchange" in plan


def test_asof_keeps_left_rows_without_key_or_time(spark):
    left = spark.createDataFrame([(None, hours(1), "a"), ("k", None, "b"), ("0", hours(9), "c"), ("k", hours(9), "d"), ("k", None, "b")], "k string, ts timestamp, x string")
    right = spark.createDataFrame([("k", hours(-80), 1), (None, hours(0), 2), ("0", hours(2), 3), ("k", None, 4)], "k string, rts timestamp, v int")
    got = asof_join(left, right, "k", "ts", "rts", ["v"]).collect()
    assert sorted((r.x, r.v) for r in got if r.v) == [("c", 3), ("d", 1)] and len(got) == 5


def test_asof_inner_drops_unmatched(spark):
    ldf = spark.createDataFrame([("a", BASE, 1), ("a", BASE + dt.timedelta(hours=5), 2)], LEFT)
    rdf = spark.createDataFrame([("a", BASE + dt.timedelta(hours=1), "x", None)], RIGHT)
    got = asof_join(ldf, rdf, "k", "ts", "rts", ["a", "b"], how="inner").collect()
    assert [(r.lid, r.a, r.b) for r in got] == [(2, "x", None)]


def test_asof_carries_whole_row_not_columns(spark):
    # The latest row has b NULL: the result must keep NULL, not an older b.
    ldf = spark.createDataFrame([("a", BASE + dt.timedelta(days=3), 1)], LEFT)
    rdf = spark.createDataFrame([("a", BASE, "old", 9.0), ("a", BASE + dt.timedelta(days=2), "new", None)], RIGHT)
    r = asof_join(ldf, rdf, "k", "ts", "rts", ["a", "b"]).collect()[0]
    assert (r.a, r.b) == ("new", None)


def test_asof_equal_time_matches_and_ties_break_high(spark):
    ldf = spark.createDataFrame([("a", BASE, 1)], LEFT)
    rdf = spark.createDataFrame([("a", BASE, "x", 1.0), ("a", BASE, "y", None), ("a", BASE, None, 5.0)], RIGHT)
    r = asof_join(ldf, rdf, "k", "ts", "rts", ["a", "b"]).collect()[0]
    assert (r.a, r.b) == ("y", None)


def brute_links(stays, gap_h):
    by_patient = {}
    for pid, sid, start, end in stays:
        by_patient.setdefault(pid, []).append((start, sid, end))
    out = {}
    for rows in by_patient.values():
        rows.sort()
        latest_end, group = None, None
        for start, sid, end in rows:
            if latest_end is None or (start - latest_end) > dt.timedelta(hours=gap_h):
                group = sid
            out[sid] = group
            if end is not None:
                latest_end = end if latest_end is None else max(latest_end, end)
    return sorted(out.items())


def test_link_intervals_hand_cases(spark):
    # gaps of 5 h, 6 h and 7 h: the first three stays link, the fourth starts a block.
    h = lambda x: BASE + dt.timedelta(hours=x)
    stays = [("p", "s1", h(0), h(10)), ("p", "s2", h(15), h(20)), ("p", "s3", h(26), h(30)),
             ("p", "s4", h(37), h(40)),
             # nested and overlapping stays link through the running maximum discharge
             ("q", "t1", h(0), h(100)), ("q", "t2", h(5), h(6)), ("q", "t3", h(104), None),
             # a NULL discharge does not extend the block
             ("q", "t4", h(200), None), ("q", "t5", h(201), h(202))]
    schema = "pid string, sid string, start timestamp, end timestamp"
    got = link_intervals(spark.createDataFrame(stays, schema), "pid", "sid", "start", "end", 6.0, "g")
    assert sorted((r.sid, r.g) for r in got.collect()) == [
        ("s1", "s1"), ("s2", "s1"), ("s3", "s1"), ("s4", "s4"),
        ("t1", "t1"), ("t2", "t1"), ("t3", "t1"), ("t4", "t4"), ("t5", "t5")]


@pytest.mark.parametrize("seed,bucket_h", [(5, 720.0), (6, 720.0), (8, 1.0), (9, 24.0)])
def test_link_intervals_matches_brute_force(spark, seed, bucket_h):
    rng = random.Random(seed)
    stays = []
    for p in range(15):
        t = BASE
        for s in range(rng.randint(1, 6)):
            t = t + dt.timedelta(hours=rng.choice([-30, 2, 5, 6, 7, 48, 400]))
            end = None if rng.random() < 0.15 else t + dt.timedelta(hours=rng.randint(1, 72))
            stays.append((f"p{p}", f"p{p}s{s}", t, end))
    schema = "pid string, sid string, start timestamp, end timestamp"
    got = link_intervals(spark.createDataFrame(stays, schema), "pid", "sid", "start", "end", 6.0, "g",
                         bucket_hours=bucket_h)
    assert sorted((r.sid, r.g) for r in got.collect()) == brute_links(stays, 6.0)


def test_final_run_start_hand_cases(spark):
    h = lambda x: BASE + dt.timedelta(hours=x)
    rows = [("a", h(30), True), ("a", h(60), False), ("a", h(100), True), ("a", h(120), True),
            ("b", h(1), True), ("b", h(2), True),                       # never interrupted
            ("c", h(1), True), ("c", h(5), False),                      # ends in the other state
            ("d", h(3), False), ("d", h(3), True), ("d", h(4), True)]   # the other state wins ties
    df = spark.createDataFrame(rows, "k string, ts timestamp, off boolean")
    got = dict((r.k, r.run_start) for r in final_run_start(df, "k", "ts", F.col("off")).collect())
    assert got == {"a": h(100), "b": h(1), "d": h(4)}


def test_day_spine_and_bucket_equal_range_join(spark):
    rng = random.Random(7)
    anchors = [(f"e{i}", BASE + dt.timedelta(minutes=rng.randrange(0, 10_000))) for i in range(6)]
    events = [(rng.choice(anchors)[0], BASE + dt.timedelta(minutes=rng.randrange(-3000, 50_000, 15)))
              for _ in range(300)]
    adf = spark.createDataFrame(anchors, "e string, t0 timestamp")
    edf = spark.createDataFrame(events, "e string, ts timestamp")
    spine = day_spine(adf, "t0", 28)
    assert spine.count() == 6 * 28
    ranged = (edf.join(spine, "e").where((F.col("ts") >= F.col("day_start_dttm"))
                                         & (F.col("ts") < plus_days("day_start_dttm", 1)))
              .select("e", "ts", "day"))
    bucketed = bucket_by_day(edf.join(adf, "e"), "ts", "t0", 28).select("e", "ts", "day")
    assert sorted(map(tuple, ranged.collect())) == sorted(map(tuple, bucketed.collect()))


def test_time_helpers_use_elapsed_hours(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        # 2024-03-09 12:00 Chicago is 18:00 UTC; 24 elapsed hours later is 13:00 local after the change.
        df = spark.sql("SELECT TIMESTAMP'2024-03-09 12:00:00' AS t")
        r = df.select(F.date_format(plus_days("t", 1), "HH:mm").alias("local")).collect()[0]
        assert r.local == "13:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(-1,), (-86_400_000_000,), (-86_400_000_001,), (5,)], "x long")
    assert [r.q for r in df.select(floor_div(F.col("x"), 86_400_000_000).alias("q")).collect()] == [-1, -1, -2, 0]
    d = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 23, 59)),
                               (dt.datetime(2024, 1, 2, 0, 0), dt.datetime(2024, 1, 1, 0, 0))], "a timestamp, b timestamp")
    assert [r.n for r in d.select(full_days_between("a", "b").alias("n")).collect()] == [0, -1]


def test_local_calendar_fields_follow_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 3, 0),)], "t timestamp")  # 03:00 UTC
    r = df.select(local_date("t", "America/Chicago").alias("c"), local_date("t", "UTC").alias("u")).collect()[0]
    assert (r.c, r.u) == (dt.date(2023, 12, 31), dt.date(2024, 1, 1))
    # Wall clock 02:00 on the spring change does not exist in Chicago and moves forward.
    w = spark.createDataFrame([(dt.date(2024, 3, 10), 2), (dt.date(2024, 3, 10), None)], "d date, h int")
    got = [r.t for r in w.select(wall_clock_instant("d", "h", "America/Chicago").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 3, 10, 8, 0) and got[1] is None


def brute_match(k, ts, right, cols):
    """The matched right row's payload as a tuple, or None when no right row qualifies."""
    cands = [r for r in right if r[0] == k and r[1] is not None and r[1] <= ts]
    if not cands:
        return None
    best = max(cands, key=lambda r: (r[1], *[_key(r[c]) for c in cols]))
    return tuple(best[c] for c in cols)


@pytest.mark.parametrize("seed,bucket_h", [(21, 24.0), (22, 1.0)])
def test_multi_timeline_lookup_matches_brute_force(spark, seed, bucket_h):
    from ventwise.operators.asof import asof_lookup_many
    rng = random.Random(seed)
    left, right1 = random_case(rng, 100, 80, 24 * 5)
    _, right2 = random_case(rng, 1, 60, 24 * 5)
    ldf = spark.createDataFrame(left, LEFT)
    r1 = spark.createDataFrame(right1, RIGHT)
    r2 = spark.createDataFrame(right2, RIGHT).withColumnRenamed("rts", "t2")
    got = asof_lookup_many(ldf, "k", "ts", {"one": (r1, "rts", ["a", "b"], None), "two": (r2, "t2", ["b"], None)},
                           bucket_hours=bucket_h)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Window [") == 2                    # right rows are read and sorted once
    rows = {(r.k, r.ts): (None if r.one is None else (r.one.a, r.one.b), None if r.two is None else (r.two.b,))
            for r in got.collect()}
    keys = {(k, ts) for k, ts, _ in left if k is not None and ts is not None}
    assert set(rows) == keys and got.count() == len(keys)
    for k, ts in keys:
        assert rows[(k, ts)] == (brute_match(k, ts, right1, [2, 3]), brute_match(k, ts, right2, [3]))
