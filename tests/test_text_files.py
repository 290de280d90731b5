"""Text files as other programs write and read them.  All records are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from clinical_rows import one_stay, resp, study
from ventwise.functions.time import site_instant
from ventwise.plans.cohort import encounter_rollup
from ventwise.sources.sinks import write_csv
from ventwise.sources.tables import TableSource, import_report, load_tables
from ventwise.sources.text_records import read_delimited

UTC = dt.timezone.utc


@pytest.fixture(params=["UTC", "America/Chicago", "Asia/Tokyo"])
def session_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def _site(table: str, header: list[str], *rows: list) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(f"{folder}/{table}.csv", "w", newline="") as f:
        csv.writer(f).writerows([header, *rows])
    return folder


def _micros(df, c):
    return [r[0] for r in df.selectExpr(f"unix_micros({c})").collect()]


def _at(*when) -> int:
    return int(dt.datetime(*when, tzinfo=UTC).timestamp()) * 1_000_000


def test_quotes_commas_and_line_breaks_stay_in_their_field(spark):
    names = ['glucose, "blood"', "two\nlines", 'a ""quoted"" word,\n']
    folder = _site("labs", ["hospitalization_id", "lab_name", "lab_value_numeric"], *(["007", n, "1.5"] for n in names))
    rows = load_tables(spark, folder, "csv", tables=["labs"], validate=False)["labs"].collect()
    assert sorted(r.lab_name for r in rows) == sorted(names)
    assert {(r.hospitalization_id, r.lab_value_numeric) for r in rows} == {("007", 1.5)}


def test_lines_that_are_records_need_no_search_for_their_ends(spark):
    plan = lambda df: df._jdf.queryExecution().toString()
    rows = [["1", "a, b", "2024-03-10 02:30:00"], ["2", 'a "word"', "2024-11-03 01:30:00.5"], ["3", "", "2024-01-05"]]
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    for name, more in (("plain", []), ("broken", [["4", "two\nlines", ""]])):
        with open(f"{folder}/{name}.csv", "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([["id", "note", "at"], *rows, *more])
        got = read_delimited(spark, f"{folder}/{name}.csv")
        assert sorted(map(tuple, got.collect())) == [tuple(v or None for v in r) for r in rows + more]
        assert ("MapInArrow" in plan(got)) == bool(more)


def test_many_tasks_read_a_file_with_line_breaks_in_fields(spark):
    """Splits of 3,000 bytes begin and end inside fields, and some lie wholly within one."""
    draw, folder = random.Random(1), tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    rows = []
    for part in range(2):
        with open(f"{folder}/part-{part}.csv", "w", newline="") as f:
            out = csv.writer(f, lineterminator="\r\n" if part else "\n")
            out.writerow(["id", "note", "rest"])
            for i in range(1500):
                note = draw.choice(["plain", 'a "quote", and\n', "\n" * 4, "", "line\n" * 1600 if i % 300 == 7 else "é"])
                rows.append((str(part * 10_000 + i), note or None, draw.choice(["x", '" "'])))
                out.writerow([rows[-1][0], note, rows[-1][2]])
    settings = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = read_delimited(spark, folder)
        assert got.select(F.spark_partition_id()).distinct().count() > 20
        assert sorted(map(tuple, got.collect())) == sorted(rows)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_times_without_a_zone_are_the_sites_clock(spark, session_zone):
    texts = ["2024-03-09", "2024-03-09 08:30:00", "2024-03-09T08:30:00Z", "2024-03-09 08:30:00-05:00", "2024-03-09 08:30:00+0130"]
    folder = _site("patient", ["patient_id", "death_dttm"], *([str(i), t] for i, t in enumerate(texts)))
    got = load_tables(spark, folder, "csv", "America/Chicago", ["patient"], validate=False)["patient"].orderBy("patient_id")
    assert _micros(got, "death_dttm") == [_at(2024, 3, 9, 6), _at(2024, 3, 9, 14, 30), _at(2024, 3, 9, 8, 30), _at(2024, 3, 9, 13, 30), _at(2024, 3, 9, 7)]
    naive = spark.sql("SELECT timestamp_ntz'2024-07-01 12:00:00' AS t")
    assert _micros(naive.select(site_instant(naive.t, "America/Chicago").alias("t")), "t") == [_at(2024, 7, 1, 17)]


def test_unreadable_values_are_reported(spark):
    folder = _site("ecmo_mcs", ["hospitalization_id", "recorded_dttm", "device_category"], ["1", "01/02/2024 10:00", "va_ecmo"], ["2", "", "va_ecmo"], ["3", "2024-01-02 10:00:00", ""])
    got = {r.column_name: (r.n_rows, r.n_filled, r.n_unreadable, r.n_distinct) for r in import_report(spark, TableSource(folder, "csv"), ["ecmo_mcs"]).collect()}
    assert got == {"hospitalization_id": (3, 3, 0, 3), "recorded_dttm": (3, 1, 1, 1), "device_category": (3, 2, 0, 1)}


def test_numbers_are_read_whatever_surrounds_them(spark):
    """Text for a missing number is reported as unreadable and never converted; every form of a number is."""
    texts = {" 7.5": 7.5, "+.5": 0.5, "-1e3": -1000.0, "\t2 ": 2.0, "3d": 3.0, "0x1p3": 8.0, "-Infinity": float("-inf"), " +inf ": float("inf"), "NaN": None, "n/a": None, "": None, "-": None, "five": None, "1,5": None}
    folder = _site("vitals", ["hospitalization_id", "vital_value"], *([str(i), v] for i, v in enumerate(texts)))
    vitals = load_tables(spark, folder, "csv", "UTC", ["vitals"], validate=False)["vitals"]
    assert [r.vital_value for r in vitals.orderBy(F.col("hospitalization_id").cast("int")).collect()] == list(texts.values())
    assert "rlike" in vitals._jdf.queryExecution().optimizedPlan().toString().lower()


def test_both_readings_of_a_repeated_hour_are_distinct(spark, session_zone):
    folder = _site("patient", ["patient_id", "death_dttm"], ["1", "2024-11-03 01:30:00-05:00"], ["2", "2024-11-03 01:30:00-06:00"])
    report = import_report(spark, TableSource(folder, "csv"), ["patient"], validate=False)
    assert {r.column_name: r.n_distinct for r in report.collect()}["death_dttm"] == 2


def test_written_files_open_in_any_csv_reader(spark):
    rows = one_stay()
    rows["respiratory_support"] = [resp("h1", 0)]
    df = encounter_rollup(study(spark, **rows)).selectExpr("*", "'say \"hi\", twice' AS note")
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    write_csv(df, path)
    read = [r for part in glob.glob(f"{path}/part-*.csv") for r in csv.DictReader(open(part, newline=""))]
    assert [json.loads(r["hospitalization_ids"]) for r in read] == [["h1"]]
    assert [r["note"] for r in read] == ['say "hi", twice']
    assert set(read[0]) == set(df.columns)
