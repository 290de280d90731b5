"""Repaired deliveries, the liberation curve and the comparison of rules."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinical_rows import hours, merge, one_stay, resp, rows_of, study, table
from ventwise.plans import cohort as C
from ventwise.plans.indicators import ebp_indicators
from ventwise.plans.sensitivity import liberation_curve, rule_sensitivity
from ventwise.plans.study import Study
from ventwise.sources.repair import repair_tables
from ventwise.sources.schemas import TABLES
from ventwise.sources.tables import TableSource, load_tables


def deliver(spark, folder, **rows):
    for name in TABLES:
        table(spark, name, rows.get(name)).write.parquet(f"{folder}/{name}.parquet")
    return TableSource(folder)


def test_repairs_repeats_and_orphans_of_made_up_tables(spark):
    folder = tempfile.mkdtemp(prefix="repair-", dir="/tmp")
    stay = {"hospitalization_id": "h1"}
    source = deliver(
        spark, f"{folder}/in",
        patient=[{"patient_id": "p1", "sex_category": " Male\n"}, {"patient_id": "p1", "sex_category": "Male"}, {"patient_id": None}],
        hospitalization=[{**stay, "patient_id": "p1"}, {"hospitalization_id": "h2", "patient_id": "p2"}, {"hospitalization_id": None, "patient_id": "p1"}],
        respiratory_support=[{**stay, "fio2_set": 40.0}, {**stay, "fio2_set": 0.4}, {**stay, "fio2_set": 1.0}, {**stay, "fio2_set": 101.0}],
        vitals=[{**stay, "vital_category": " Height_CM", "vital_value": 70.0}, {**stay, "vital_category": "height_cm", "vital_value": 97.0},
                {**stay, "vital_category": "weight_kg", "vital_value": 70.0}, {"hospitalization_id": "h2"}, {"vital_value": 1.0}, {"vital_value": 1.0}],
        code_status=[{"patient_id": "p2"}, {"patient_id": "p1"}])
    got = {r.table_name: tuple(r)[1:] for r in repair_tables(spark, source, f"{folder}/out").collect()}
    assert got == {"patient": (3, 1, 1, 0, 2), "hospitalization": (3, 0, 0, 1, 2), "respiratory_support": (4, 1, 1, 0, 3), "vitals": (6, 1, 1, 2, 3),
                   "code_status": (2, 0, 0, 1, 1)} | {t: (0,) * 5 for t in TABLES if t not in ("patient", "hospitalization", "respiratory_support", "vitals", "code_status")}
    heights = rows_of(spark.read.parquet(f"{folder}/out/vitals.parquet"), "vital_category", "vital_value")
    assert heights == sorted([("Height_CM", pytest.approx(177.8)), ("height_cm", 97.0), ("weight_kg", 70.0)], key=lambda r: repr(r[0]))
    assert rows_of(spark.read.parquet(f"{folder}/out/set_aside/hospitalization.parquet"), "hospitalization_id", "reason set aside") == [("h2", "unknown patient")]
    assert not os.path.exists(f"{folder}/out/checked")


def test_repaired_tables_need_no_repair(spark, data_dir):
    folder, source = tempfile.mkdtemp(prefix="repair-", dir="/tmp"), TableSource(os.path.join(data_dir, "odd"))
    first = repair_tables(spark, source, f"{folder}/1").collect()
    rows = load_tables(spark, source.directory)
    for r in first:
        assert r.n_rows == r.n_repeats + r.n_set_aside + r.n_kept == rows[r.table_name].count()
    assert sum(r.n_repeats for r in first) > 0
    for r in repair_tables(spark, TableSource(f"{folder}/1"), f"{folder}/2").collect():
        assert (r.n_changed, r.n_repeats, r.n_set_aside, r.n_kept) == (0, 0, 0, r.n_rows)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd", None])
def test_liberation_curve_equals_a_walk_over_days(spark, data_dir, table_set):
    st = Study.from_directory(spark, os.path.join(data_dir, table_set)) if table_set else study(spark)
    ends = []
    for r in C.cohort(st).collect():
        if r.died_in_window:
            day, kind = r.death_day, "died"
        elif r.liberated_dttm:
            day, kind = (r.liberated_dttm - r.mv_start_dttm).days + 1, "liberated"
        else:
            day, kind = r.last_trackable_day, "censored"
        ends.append((min(max(day, 1), 28), kind))
    assert bool(ends) == bool(table_set)
    supported, liberated, died = 1.0, 0.0, 0.0
    got = liberation_curve(st).orderBy("day").collect()
    assert [r.day for r in got] == list(range(1, 29))
    for r in got:
        at_risk, n = sum(d >= r.day for d, _ in ends), {k: ends.count((r.day, k)) for k in ("liberated", "died", "censored")}
        if at_risk:
            liberated, died = liberated + supported * n["liberated"] / at_risk, died + supported * n["died"] / at_risk
            supported *= 1 - (n["liberated"] + n["died"]) / at_risk
        assert (r.n_at_risk, r.n_liberated, r.n_died, r.n_censored) == (at_risk, n["liberated"], n["died"], n["censored"])
        assert [r.still_supported, r.cum_liberated, r.cum_died] == pytest.approx([supported, liberated, died])
        assert r.still_supported + r.cum_liberated + r.cum_died == pytest.approx(1)


def test_each_alternative_rule_moves_the_encounters_it_concerns(spark):
    """Made-up patients, ventilated for ten hours each; each one is touched by one rule."""
    people = [one_stay(f"p{i}", f"h{i}", discharge=hours(400)) for i in range(7)]
    people[5]["hospitalization"][0]["discharge_dttm"] = hours(40)                # 30 hours after liberation
    late = {"hospitalization": [{"hospitalization_id": "i6", "patient_id": "p6", "admission_dttm": hours(-20), "discharge_dttm": hours(-14), "age_at_admission": 17}]}
    rows = merge(*people, late, {
        "respiratory_support": [resp(f"h{i}", h, d) for i in range(7) for h, d in ((0, "imv"), (10, "room air"))],
        "hospital_diagnosis": [{"hospitalization_id": "h1", "diagnosis_code": "I46.9", "poa_present": 0, "diagnosis_primary": 1},
                               {"hospitalization_id": "h2", "diagnosis_code": "I46.9", "poa_present": 1, "diagnosis_primary": 0}],
        "code_status": [{"patient_id": "p3", "start_dttm": hours(-1), "code_status_category": "Comfort care"}],
        "ecmo_mcs": [{"hospitalization_id": "h4", "recorded_dttm": hours(20), "device_category": "va_ecmo"}]})
    got = {r.scenario: (r.n_encounters, r.n_entered, r.n_left, r.n_rescored) for r in rule_sensitivity(study(spark, **rows)).collect()}
    # The sixth patient's linked stay began when they were under age.
    assert got == {"default": (6, 0, 0, 0), "any_diagnosis": (5, 0, 1, 0), "primary_diagnosis": (7, 1, 0, 0), "comfort_care": (5, 0, 1, 0),
                   "ecmo_24h": (5, 0, 1, 0), "stitch_24h": (5, 0, 1, 0), "sustained_48h": (6, 0, 0, 1)}


def test_rules_and_indicators_share_the_steps_they_leave_alone(spark, monkeypatch):
    built, write = Counter(), Study._materialize
    monkeypatch.setattr(Study, "_materialize", lambda self, name, df: built.update([name]) or write(self, name, df))
    rows = merge(one_stay(discharge=hours(90)), {"respiratory_support": [resp("h1", 0, tidal_volume_obs=400.0), resp("h1", 30, "nasal cannula")]})
    assert {r.n_encounters for r in rule_sensitivity(study(spark, **rows)).collect()} == {1}
    assert built["cohort"] == 7 and built["records_in_window"] == 1              # longer stitching alone needs the device records again
    assert built["base_liberation"] == built["trach_onset"] == 1 and built["dni"] == built["ecmo_onset"] == 1
    built.clear()
    assert ebp_indicators(study(spark, **rows)).count() == 4 and built["lung_protective_days"] == 1


@pytest.mark.parametrize("table_set", ["sf0.01", None])
def test_default_rules_agree_with_the_outcome_distribution(spark, data_dir, table_set):
    st = Study.from_directory(spark, os.path.join(data_dir, table_set)) if table_set else study(spark)
    got, whole = {r.scenario: r for r in rule_sensitivity(st).collect()}, C.outcome_distribution(st).first()
    default = got["default"]
    assert len(got) == 7 and (default.n_encounters, default.vfd28_mean, default.n_entered, default.n_left, default.n_rescored) == (whole.vfd28_count, whole.vfd28_mean, 0, 0, 0)
    assert all(r.n_encounters == default.n_encounters + r.n_entered - r.n_left for r in got.values())
    assert default.vfd28_median == C.cohort(st).agg(F.median("vfd28")).first()[0]
