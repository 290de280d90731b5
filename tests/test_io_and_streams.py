"""Loading, validating and writing tables; streaming state; plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from clinical_rows import hours, one_stay, resp, study, table
from ventwise import jobs
from ventwise.operators.runs import final_run_start
from ventwise.functions.support import ON, support_state
from ventwise.plans.study import Study, StudyParams
from ventwise.sources import sinks
from ventwise.sources.schemas import TABLES
from ventwise.sources.tables import TableValidationError, load_tables, validate_tables, TableSource
from ventwise.streaming.support_state import advance_liberation, device_state_stream, final_liberation_stream, liberation_state


def _site(spark, tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="site-", dir="/tmp")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_validation_reports_every_problem_at_once(spark):
    tables = {n: table(spark, n) for n in TABLES if n != "labs"}
    tables["vitals"] = tables["vitals"].drop("vital_value", "recorded_dttm")
    folder = _site(spark, tables)
    report = {tuple(r) for r in validate_tables(spark, TableSource(folder)).collect()}
    assert report == {("labs", "missing_table", None), ("vitals", "missing_column", "vital_value"),
                      ("vitals", "missing_column", "recorded_dttm")}
    with pytest.raises(TableValidationError) as err:
        load_tables(spark, folder)
    assert "labs" in str(err.value) and "vital_value" in str(err.value) and "recorded_dttm" in str(err.value)


def test_csv_tables_are_typed_by_name(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    source = TableSource(os.path.join(data_dir, "sf0.001"))
    for name in TABLES:
        df = spark.read.parquet(source.locate(spark, name))
        # reversed column order: binding must be by header name, not position
        sinks.write_csv(df.select(*reversed(df.columns)), f"{folder}/{name}.csv")
    from_csv = load_tables(spark, folder, "csv")
    from_parquet = load_tables(spark, source.directory)
    for name, cols in TABLES.items():
        assert [from_csv[name].schema[c].dataType for c in cols] == [from_parquet[name].schema[c].dataType
                                                                    for c in cols]
        a = sorted(map(tuple, from_csv[name].select(*cols).collect()), key=repr)
        b = sorted(map(tuple, from_parquet[name].select(*cols).collect()), key=repr)
        assert a == b, name


def test_text_flags_and_leading_zeros(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(f"{folder}/respiratory_support.csv", "w") as f:
        f.write("tracheostomy,hospitalization_id,recorded_dttm,device_category,fio2_set\n")
        f.write("1.0,007,2024-01-01T10:00:00Z,imv,0.4\ntrue,008,2024-01-01 10:00:00,imv,\nno,009,,,NaN\n")
    df = load_tables(spark, folder, "csv", tables=["respiratory_support"], validate=False)["respiratory_support"]
    rows = df.orderBy("hospitalization_id").collect()
    assert [r.hospitalization_id for r in rows] == ["007", "008", "009"]
    assert [r.tracheostomy for r in rows] == [1, 1, 0]
    assert rows[0].recorded_dttm == dt.datetime(2024, 1, 1, 10, 0) == rows[1].recorded_dttm
    assert rows[2].fio2_set is None and rows[2].recorded_dttm is None


def test_tiered_outputs_round_trip(spark, data_dir):
    st = Study.from_directory(spark, os.path.join(data_dir, "sf0.001"))
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    written = sinks.write_tiered_outputs(st, f"{out}/private", f"{out}/shared")
    assert [(t, n) for t, n, _ in written] == [
        ("private", "cohort"), ("private", "daily_summary_unsuppressed"), ("shared", "provider_roster"),
        ("shared", "daily_summary"), ("shared", "qc_summary"), ("shared", "ebp_indicators")]
    cohort = spark.read.option("header", True).option("escape", '"').csv(f"{out}/private/cohort")
    assert "window_end_dttm" not in cohort.columns and cohort.count() == st.memo("cohort", lambda: None).count()
    assert cohort.where(F.col("hospitalization_ids").startswith("[")).count() == cohort.count()
    qc = spark.read.option("header", True).option("escape", '"').csv(f"{out}/shared/qc_summary")
    assert qc.count() == 56
    # writing again replaces the earlier output instead of adding to it
    sinks.write_tiered_outputs(st, f"{out}/private", f"{out}/shared")
    assert spark.read.option("header", True).option("escape", '"').csv(f"{out}/shared/qc_summary").count() == 56


def test_report_order_puts_nulls_last(spark, data_dir):
    st = Study.from_directory(spark, os.path.join(data_dir, "sf0.01"))
    rows = [(r.year, r.hospital_id, r.location_type) for r in
            __import__("ventwise.plans.providers", fromlist=["x"]).provider_roster(st).collect()]
    key = lambda r: tuple((v is None, v) for v in r)
    assert rows == sorted(rows, key=key)


def _stream_source(spark, rows, n_files: int) -> str:
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    rng = random.Random(11)
    rng.shuffle(rows)   # arrival order differs from time order, so late rows occur
    schema_df = table(spark, "respiratory_support", rows)
    for i, part in enumerate(schema_df.randomSplit([1.0] * n_files, seed=3)):
        part.write.mode("append").parquet(f"{folder}/batch={i}")
    return folder


def test_streams_match_batch_answer(spark):
    rng = random.Random(5)
    devices = ["imv", "room air", "nippv", "cpap", None, "nasal cannula"]
    rows = [resp(f"s{rng.randrange(6)}", rng.randrange(0, 200), rng.choice(devices), rng.choice([0, 1, None]))
            for _ in range(300)]
    rows += rows[:10]
    src = _stream_source(spark, list(rows), 4)
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    batch = table(spark, "respiratory_support", rows).withColumn("is_on", support_state() == ON)

    state = {r.hospitalization_id: r for r in device_state_stream(spark, src, work, max_files_per_trigger=1).collect()}
    expect = batch.groupBy("hospitalization_id").agg(
        F.max("recorded_dttm").alias("last"), F.count("*").alias("n"),
        F.max(F.when(F.col("is_on"), F.col("recorded_dttm"))).alias("last_on"))
    for r in expect.collect():
        s = state[r.hospitalization_id]
        assert (s.last_recorded_dttm, s.n_records, s.last_on_dttm) == (r["last"], r.n, r.last_on)
        at_last = [x for x in rows if x["hospitalization_id"] == r.hospitalization_id and x["recorded_dttm"] == r["last"]]
        on_now = batch.where((F.col("hospitalization_id") == r.hospitalization_id)
                             & (F.col("recorded_dttm") == r["last"]) & F.col("is_on")).count() > 0
        assert s.current_state == ("ON" if on_now else "OFF") and at_last

    lib = {r.hospitalization_id: r.liberated_dttm
           for r in final_liberation_stream(spark, src, work, max_files_per_trigger=1).collect()}
    want = {r.hospitalization_id: r.run_start
            for r in final_run_start(batch, "hospitalization_id", "recorded_dttm", ~F.col("is_on")).collect()}
    assert {k: v for k, v in lib.items() if v is not None} == want
    assert set(lib) == {r["hospitalization_id"] for r in rows}


def test_plans_stay_on_the_jvm_and_avoid_pair_explosions(spark, data_dir):
    st = Study.from_directory(spark, os.path.join(data_dir, "sf0.001"))
    from ventwise.plans import landmarks as L, indicators as I
    for df in (L.daily_summary(st), I.ebp_indicators(st)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_each_call_goes_on_where_the_last_one_stopped(spark):
    folder, work = tempfile.mkdtemp(prefix="stream-", dir="/tmp"), tempfile.mkdtemp(prefix="work-", dir="/tmp")
    arrivals = [
        ([resp("s", 0, "imv"), resp("s", 10, "room air"), resp("s", 20, "room air")], hours(10)),
        ([resp("s", 15, "imv")], hours(20)),                                           # late ON: moves to 20
        ([resp("s", 25, "cpap"), resp("t", 1, "face mask")], None),                    # ON after: cancelled
        ([resp("s", 30, "nasal cannula"), resp("s", 27, "face mask")], hours(27)),     # liberated again
        ([resp("s", 27, "imv"), resp("s", 5, "imv")], hours(30)),                      # ON wins the tie; an older ON changes nothing
    ]
    latest = lambda: {r.hospitalization_id: r.liberated_dttm for r in final_liberation_stream(spark, folder, work).collect()}
    for i, (rows, expected) in enumerate(arrivals):
        table(spark, "respiratory_support", rows).coalesce(1).write.parquet(f"{folder}/part={i}")
        assert latest() == {"s": expected} | ({"t": hours(1)} if i >= 2 else {})
    (run,) = glob.glob(f"{work}/final-liberation-*")
    assert len(glob.glob(f"{run}/state/v=*")) == len(arrivals)                         # nothing was read twice
    assert latest()["s"] == hours(30)                                                  # nor without new files

    # A batch whose version was written but not committed runs again.
    for name in glob.glob(f"{run}/checkpoint/commits/{len(arrivals) - 1}") + glob.glob(f"{run}/checkpoint/commits/.{len(arrivals) - 1}.crc"):
        os.remove(name)
    assert latest() == {"s": hours(30), "t": hours(1)}


def test_versions_keep_every_stay_and_replay_alike(spark):
    draw, folder = random.Random(2), tempfile.mkdtemp(prefix="state-", dir="/tmp")
    seen = []
    for batch_id in range(12):                                                         # past a version with all stays
        rows = [(f"s{draw.randrange(9)}", hours(draw.randrange(60)), draw.random() < 0.3) for _ in range(6)]
        batch = spark.createDataFrame(rows, "hospitalization_id string, recorded_dttm timestamp, is_on boolean")
        seen += rows
        for _ in range(1 + (batch_id in (4, 10))):
            advance_liberation(batch, batch_id, folder)
    want = set()
    for stay in {s for s, _, _ in seen}:
        last = max((t for s, t, on in seen if s == stay and on), default=None)
        want |= {(s, t, on) for s, t, on in seen if s == stay and (last is None or t > last or (on and t == last))}
    assert {tuple(r) for r in liberation_state(spark, folder).select("hospitalization_id", "recorded_dttm", "is_on").collect()} == want


def test_release_removes_only_the_study_folder(spark, data_dir):
    from ventwise.plans import cohort as C
    from ventwise.plans.study import shared_folder
    st = Study.from_directory(spark, os.path.join(data_dir, "sf0.001"))
    n = C.cohort(st).count()
    run_dir = st.run_dir
    assert run_dir is not None and os.path.isdir(run_dir.removeprefix("file:")) and n >= 0
    st.release()
    assert not os.path.exists(run_dir.removeprefix("file:"))
    assert os.path.isdir(shared_folder(spark).removeprefix("file:"))
    assert os.path.isdir(os.path.join(data_dir, "sf0.001"))


def test_the_daily_summary_is_computed_once_for_both_files(spark):
    rows = one_stay() | {"respiratory_support": [resp("h1", 0), resp("h1", 30)],
                         "provider": [{"hospitalization_id": "h1", "recorded_date": dt.date(2024, 5, 1), "recorded_hour": 12, "prov_npi": "n1"}]}
    st = study(spark, StudyParams(min_initiations=1), **rows)
    summaries = [df for _, name, df in sinks.tiered_outputs(st) if name.startswith("daily_summary")]
    assert [df.count() for df in summaries] == [28, 28]          # on support to the end of the window
    assert not any("Aggregate" in df._jdf.queryExecution().optimizedPlan().toString() for df in summaries)
    st.release()
