"""Hand-computed cases for the cohort, outcome, landmark, provider and indicator rules.

Each case builds a few made-up rows (hours relative to a fixed ventilation
start) and checks one rule, including the places where the rule is easy to
misread: closed versus half-open windows, tie-breaking, NULL handling and
elapsed versus calendar days.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinical_rows import T0, hours, merge, one_stay, resp, rows_of, study
from ventwise.plans import cohort as C
from ventwise.plans import indicators as I
from ventwise.plans import landmarks as L
from ventwise.plans import providers as P
from ventwise.plans import reports as R
from ventwise.plans.study import StudyParams

LOOSE = StudyParams(min_initiations=1)


def prov(hosp: str, h: int, npi: str | None) -> dict:
    t = hours(h)
    return {"hospitalization_id": hosp, "recorded_date": t.date(), "recorded_hour": t.hour, "prov_npi": npi}


def vent(hosp="h1", patient="p1", records=(), npi="1000000001", **kw) -> dict[str, list[dict]]:
    """One ICU stay ventilated from hour 0, covered by an attributed provider from hour -1."""
    base = one_stay(patient=patient, hosp=hosp, **kw)
    base["respiratory_support"] = [resp(hosp, 0.0)] + [resp(hosp, h, d, t) for h, d, t in records]
    base["provider"] = [prov(hosp, -1, npi)]
    return base


def test_index_event_uses_location_at_record_time(spark):
    case = merge(one_stay("p1", "h1", admit=-6, icu_at=-2), one_stay("p2", "h2", admit=-6, icu_at=-4))
    case["adt"] += [
        {"hospitalization_id": "h1", "in_dttm": hours(-4), "location_category": "ed", "hospital_id": "H1",
         "hospital_type": "academic"},
        {"hospitalization_id": "h2", "in_dttm": hours(-2), "location_category": "ward", "hospital_id": "H1",
         "hospital_type": "academic"},
    ]
    case["respiratory_support"] = [resp("h1", -3), resp("h1", -1), resp("h2", -1)]
    got = rows_of(C.first_icu_ventilation(study(spark, **case)), "encounter_block", "mv_start_dttm")
    assert got == [("h1", hours(-1))]


def test_rollup_age_from_first_stay_with_age_and_adult_filter(spark):
    case = merge(one_stay("p1", "a1", admit=-10, age=None, discharge=hours(-8)),
                 one_stay("p2", "b1", admit=-10, age=17), one_stay("p3", "c1", admit=-10, age=18),
                 one_stay("p4", "d1", admit=-10, age=None))
    case["hospitalization"].append({"hospitalization_id": "a2", "patient_id": "p1", "admission_dttm": hours(-5),
                                    "age_at_admission": 40})
    case["respiratory_support"] = [resp(h, 0) for h in ("a1", "b1", "c1", "d1")]
    st = study(spark, **case)
    assert rows_of(C.encounter_rollup(st).where("encounter_block = 'a1'"), "age_at_admission",
                   "hospitalization_ids") == [(40, ["a1", "a2"])]
    assert rows_of(C.adult_base_cohort(st), "encounter_block") == [("a1",), ("c1",)]


def test_onset_exclusions(spark):
    case = merge(*[vent(f"h{i}", f"p{i}") for i in range(1, 11)])
    case["ecmo_mcs"] = [
        {"hospitalization_id": "h1", "recorded_dttm": hours(0), "device_category": "VA_ECMO"},   # excluded
        {"hospitalization_id": "h2", "recorded_dttm": hours(1), "device_category": "va_ecmo"},   # kept
        {"hospitalization_id": "h3", "recorded_dttm": hours(-1), "device_category": "vv_ecmo"},  # kept
    ]
    case["respiratory_support"] += [resp("h4", -1, "trach collar", 1), resp("h5", 24, trach=1),
                                    resp("h6", 25, trach=1)]
    case["code_status"] = [
        {"patient_id": "p7", "start_dttm": hours(-1.5), "code_status_category": "DNI"},
        {"patient_id": "p7", "start_dttm": hours(-1), "code_status_category": "Full"},       # kept
        {"patient_id": "p8", "start_dttm": hours(-1.5), "code_status_category": "Full"},
        {"patient_id": "p8", "start_dttm": hours(-1), "code_status_category": "dnr/dni"},    # excluded
        {"patient_id": "p9", "start_dttm": hours(-30), "code_status_category": "DNI"},      # before admission
        {"patient_id": "p10", "start_dttm": hours(-1), "code_status_category": "DNR"},      # plain DNR kept
    ]
    case["hospital_diagnosis"] = [
        {"hospitalization_id": "h2", "diagnosis_code": "I46.2", "poa_present": 1, "diagnosis_primary": 1},
        {"hospitalization_id": "h3", "diagnosis_code": "g931", "poa_present": 1, "diagnosis_primary": 0},
        {"hospitalization_id": "h6", "diagnosis_code": "I46.9", "poa_present": 0, "diagnosis_primary": 1},
        {"hospitalization_id": "h7", "diagnosis_code": "I469", "poa_present": None, "diagnosis_primary": 1},
    ]
    st = study(spark, **case)
    assert rows_of(C.ecmo_at_onset(st), "encounter_block") == [("h1",)]
    assert rows_of(C.trach_at_onset(st), "encounter_block") == [("h5",)]
    assert rows_of(C.dni_before_ventilation(st), "encounter_block") == [("h8",)]
    flags = {r.encounter_block: tuple(r)[1:] for r in C.diagnosis_flags(st).collect()}
    assert flags == {"h2": (1, 1, 0, 0), "h3": (0, 0, 1, 0), "h6": (0, 0, 0, 0), "h7": (0, 0, 0, 0)}
    assert rows_of(C.excluded_encounters(st), "encounter_block") == [("h1",), ("h2",), ("h3",), ("h5",), ("h8",)]
    attrition = dict(rows_of(C.cohort_attrition(st), "step", "n"))
    assert attrition["excluded_any"] == 5 and attrition["final"] == 5 and attrition["adult"] == 10
    assert attrition["cardiac_arrest_primary"] == 1


def test_support_state_rules(spark):
    case = {"respiratory_support": [
        resp("h", 1, "NIPPV", None), resp("h", 2, "nippv", 0), resp("h", 3, "nippv", 1),
        resp("h", 4, "Trach Collar", 1), resp("h", 5, "cpap", 0), resp("h", 6, None, 0),
        resp("h", 7, "room air ", 0), resp("h", 8, "High Flow NC", None)]}
    got = [r.state for r in C.classify_support(study(spark, **case)).orderBy("recorded_dttm").collect()]
    assert got == ["OFF", "OFF", "ON", "OFF", "ON", "ON", "ON", "OFF"]


@pytest.mark.parametrize("off_at,score", [(23, 28), (24, 27), (671, 1), (672, 0)])
def test_score_from_final_liberation(spark, off_at, score):
    st = study(spark, **vent(records=[(off_at, "room air", 0)]))
    r = C.cohort_outcomes(st).collect()[0]
    assert (r.liberated_dttm, r.liberation_confirmed, r.vfd28) == (hours(off_at), True, score)


def test_reintubation_moves_liberation_and_risk_set_reenters(spark):
    records = [(30, "room air", 0), (60, "imv", 0), (100, "nasal cannula", 0), (120, "room air", 0)]
    st = study(spark, LOOSE, **vent(records=records))
    r = C.cohort_outcomes(st).collect()[0]
    assert (r.liberated_dttm, r.vfd28, r.last_trackable_day) == (hours(100), 24, 29)
    daily = L.daily_landmarks(st)
    assert daily.count() == 28
    assert [x.day for x in daily.where("at_risk").orderBy("day").collect()] == [1, 2, 4, 5]


@pytest.mark.parametrize("death_h,died,score", [(672, True, 0), (673, False, 27)])
def test_death_after_discharge_inside_window(spark, death_h, died, score):
    st = study(spark, **vent(records=[(30, "room air", 0)], discharge=hours(100), death=hours(death_h)))
    r = C.cohort_outcomes(st).collect()[0]
    assert (r.died_in_window, r.vfd28, r.last_trackable_day) == (died, score, 5)


@pytest.mark.parametrize("discharge_h,last_day", [(47, 2), (48, 3), (None, 29), (-1, 0)])
def test_last_trackable_day(spark, discharge_h, last_day):
    d = None if discharge_h is None else hours(discharge_h)
    st = study(spark, **vent(discharge=d))
    assert C.censor_window(st).collect()[0].last_trackable_day == last_day


def test_midnight_death_on_start_date_is_day_one(spark):
    # start at 14:00; death stamped 00:00 of the same date
    death = dt.datetime(T0.year, T0.month, T0.day)
    case = vent(records=[(5, "room air", 0)], death=death)
    st = study(spark, LOOSE, **case)
    r = C.cohort_outcomes(st).collect()[0]
    assert (r.death_day, r.died_in_window, r.vfd28) == (1, True, 0)
    alive = [x.day for x in L.at_risk_flags(st).where("is_alive").collect()]
    assert alive == [1]


def test_provider_eligibility_counts_children_and_volume_floor(spark):
    parts = []
    for i in range(5):   # provider A initiates 3 encounters (one a child), B initiates 2
        npi = "A000000001" if i < 3 else "B000000002"
        parts.append(vent(f"h{i}", f"p{i}", npi=npi, age=10 if i == 0 else 50))
    st = study(spark, StudyParams(min_initiations=3), **merge(*parts))
    assert rows_of(P.eligible_providers(st), "prov_npi", "n_initiations") == [("A000000001", 3)]


def test_roster_strata_and_landmark_coverage(spark):
    case = vent("h1", "p1", npi="A000000001", records=[(48, "imv", 0)])
    case["adt"].append({"hospitalization_id": "h1", "hospital_id": "H1", "in_dttm": hours(30),
                        "location_category": "ward", "hospital_type": "academic", "location_type": None})
    # an ineligible provider at +5 does not end coverage by the eligible one
    case["provider"] += [prov("h1", 5, "Z999999999"), prov("h1", 40, "A000000001")]
    st = study(spark, StudyParams(min_initiations=1), **case)
    st_ineligible = rows_of(P.eligible_providers(st), "prov_npi")
    assert ("Z999999999",) not in st_ineligible
    flags = L.daily_landmarks(st).orderBy("day").collect()
    assert all(r.has_provider for r in flags)
    assert [r.day for r in flags if r.still_in_unit] == [1, 2]
    roster = rows_of(P.provider_roster(st), "hospital_id", "location_type", "prov_npi_count")
    assert roster == [("H1", "medical_icu", 1), ("H1", None, 1)]


def test_community_pool_matches_null_stratum(spark):
    parts = [vent(f"h{i}", f"p{i}", npi=f"N00000000{i}", hospital="C1", hospital_type="community",
                  unit="general_icu") for i in range(3)]
    st = study(spark, StudyParams(min_initiations=1), **merge(*parts))
    day1 = L.daily_landmarks(st).where("day = 1").collect()
    assert {r.icu_stratum for r in day1} == {None}
    assert {r.n_eligible_providers for r in day1} == {3}
    assert {r.n_eligible_providers_daily for r in day1} == {3}


def test_index_year_kept_across_new_year(spark):
    start = dt.datetime(2023, 12, 31, 22, 0)
    case = vent()
    off = (start - T0).total_seconds() / 3600
    case["respiratory_support"] = [resp("h1", off)]
    case["adt"][0]["in_dttm"] = hours(off - 1)
    case["hospitalization"][0]["admission_dttm"] = hours(off - 2)
    case["provider"] = [prov("h1", int(off) - 1, "A000000001")]
    st = study(spark, LOOSE, **case)
    assert {r.index_year for r in L.daily_landmarks(st).collect()} == {2023}


def test_daily_summary_statistics(spark):
    parts = []
    for i, off in enumerate([672, 432, 192, 12]):   # scores 0, 10, 20, 28
        parts.append(vent(f"h{i}", f"p{i}", records=[(1, "imv", 0), (off, "room air", 0)]))
    st = study(spark, LOOSE, **merge(*parts))
    assert sorted(r.vfd28 for r in C.cohort_outcomes(st).collect()) == [0, 10, 20, 28]
    r = L.daily_summary(st).where("day = 1").collect()[0]
    assert r.n_at_risk == 4 and r.vfd28_mean == 14.5 and r.vfd28_median == 15.0
    assert (r.vfd28_q1, r.vfd28_q3) == (7.5, 22.0)
    assert r.vfd28_sd == pytest.approx(12.1518, abs=1e-4)
    assert (r.vfd28_prop_0, r.vfd28_prop_28, r.suppressed_lt10) == (0.25, 0.25, True)


def test_predicted_body_weight(spark):
    parts = [vent(f"h{i}", f"p{i}", sex=s) for i, s in enumerate(["Male", "female", "Unknown"])]
    case = merge(*parts)
    case["vitals"] = [{"hospitalization_id": f"h{i}", "vital_category": "HEIGHT_CM", "vital_value": v,
                       "recorded_dttm": hours(1)} for i in range(3) for v in (170.0, 177.8, 185.6)]
    got = {r.encounter_block: r.pbw_kg for r in I.predicted_body_weight(study(spark, **case)).collect()}
    assert got["h0"] == pytest.approx(73.0) and got["h1"] == pytest.approx(68.5) and got["h2"] is None


def test_pf_ratio_uses_last_settings_row(spark):
    case = vent(records=[])
    case["respiratory_support"] = [
        resp("h1", 0, fio2_set=0.5), resp("h1", 10, fio2_set=0.5), resp("h1", 11, fio2_set=0.0),
        resp("h1", 20, fio2_set=0.5), resp("h1", 21, fio2_set=None)]
    case["labs"] = [{"hospitalization_id": "h1", "lab_category": "PO2_arterial", "lab_value_numeric": 90.0,
                     "lab_collect_dttm": hours(h)} for h in (10.5, 11.5, 21.5)]
    got = rows_of(I.pf_ratio(study(spark, **case)), "lab_collect_dttm", "pf_ratio")
    assert got == [(hours(10.5), 180.0), (hours(11.5), None), (hours(21.5), None)]


def test_indicators(spark):
    case = vent(records=[(h, "imv", 0) for h in (1, 23, 24, 49, 73)], sex="Male")
    on = {"fio2_set": 1.0, "peep_set": 8.0}
    case["respiratory_support"] = [
        resp("h1", 0, **on),
        resp("h1", 1, tidal_volume_set=500.0, **on), resp("h1", 23, tidal_volume_set=400.0, **on),
        resp("h1", 24, tidal_volume_set=600.0, **on), resp("h1", 49, **on), resp("h1", 73, **on),
        resp("h1", 96, "room air")]
    # 152.4 cm is 60 inches, so predicted body weight is 50 kg
    case["vitals"] = [{"hospitalization_id": "h1", "vital_category": "height_cm", "vital_value": 152.4,
                       "recorded_dttm": hours(1)}]
    case["labs"] = [
        {"hospitalization_id": "h1", "lab_category": "po2_arterial", "lab_value_numeric": 100.0,
         "lab_collect_dttm": hours(2)},
        {"hospitalization_id": "h1", "lab_category": "glucose", "lab_value_numeric": 69.0,
         "lab_collect_dttm": hours(3)},
        {"hospitalization_id": "h1", "lab_category": "Glucose", "lab_value_numeric": 70.0,
         "lab_collect_dttm": hours(30)},
    ]
    case["patient_position"] = [{"hospitalization_id": "h1", "recorded_dttm": hours(20),
                                 "position_category": "Prone"}]
    st = study(spark, LOOSE, **case)
    at_risk = [r.day for r in L.daily_landmarks(st).where("at_risk").orderBy("day").collect()]
    assert at_risk == [1, 2, 3, 4]
    got = {r.indicator: (r.n_applicable, r.n_delivered, r.rate, r.suppressed_lt10)
           for r in I.ebp_indicators(st).collect()}
    assert got["proning"] == (1, 1, 1.0, True)
    assert got["lpv_first_24h"] == (1, 1, 1.0, True)
    assert got["lpv_subsequent_days"] == (1, 0, 0.0, True)
    assert got["hypoglycemia_avoidance"] == (4, 3, 0.75, True)


def test_worst_oxygenation_peep_from_lowest_reading_with_peep(spark):
    case = vent(records=[])
    case["respiratory_support"] = [resp("h1", 0, fio2_set=1.0, peep_set=None), resp("h1", 5, fio2_set=1.0,
                                                                                       peep_set=8.0)]
    case["labs"] = [
        {"hospitalization_id": "h1", "lab_category": "po2_arterial", "lab_value_numeric": 100.0,
         "lab_collect_dttm": hours(1)},
        {"hospitalization_id": "h1", "lab_category": "po2_arterial", "lab_value_numeric": 350.0,
         "lab_collect_dttm": hours(6)}]
    st = study(spark, LOOSE, **case)
    r = I.worst_oxygenation_by_day(st).where("day = 1").collect()[0]
    assert (r.worst_pf, r.peep_at_worst_pf) == (100.0, 8.0)
    assert I.proning_indicator(st).collect()[0].n_applicable == 1


def test_empty_indicators_are_zero_with_null_rate(spark):
    st = study(spark, LOOSE, **vent())
    got = {r.indicator: (r.n_applicable, r.n_delivered, r.rate, r.suppressed_lt10)
           for r in I.ebp_indicators(st).collect()}
    assert got["lpv_first_24h"] == (0, 0, None, True)
    assert got["proning"] == (0, 0, None, True)


def test_qc_summary_has_fixed_rows(spark):
    st = study(spark, LOOSE, **vent(records=[(30, "room air", 0)]))
    qc = R.qc_summary(st).collect()
    assert len(qc) == 56 and qc[0].metric == "n_hospitalizations" and qc[-1].metric == "at_risk_day_28"
    values = {r.metric: r.value for r in qc}
    assert values["vfd28_count"] == 1.0 and values["vfd28_std"] is None and values["at_risk_day_1"] == 1.0


def test_results_do_not_depend_on_partitioning(spark):
    records = [(30, "room air", 0), (60, "imv", 0), (100, "nasal cannula", 0)]
    parts = [vent(f"h{i}", f"p{i}", records=records) for i in range(4)]
    case = merge(*parts)
    st1 = study(spark, LOOSE, **case)
    st2 = study(spark, LOOSE, **case)
    st2.tables = {k: v.repartition(5).orderBy(F.rand(3)) for k, v in st2.tables.items()}
    cols = ["encounter_block", "day", "at_risk", "n_eligible_providers"]
    assert rows_of(L.daily_landmarks(st1), *cols) == rows_of(L.daily_landmarks(st2), *cols)
