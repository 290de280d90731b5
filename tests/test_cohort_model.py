"""The scored cohort against a plain Python model that walks each encounter's records in order."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from ventwise.plans import cohort as C
from ventwise.plans.study import Study

DAY = dt.timedelta(hours=24)
OFF = {"room air", "nasal cannula", "face mask", "trach collar"}
NIV = {"nippv", "high flow nc"}


def _rank(row, cols):
    return tuple((row[c] is not None, row[c] or "") for c in cols)


def _events(st, table, encounter, key="hospitalization_id"):
    out = defaultdict(list)
    for r in st.table(table).collect():
        if r[key] in encounter:
            out[encounter[r[key]]].append(r)
    return out


def _model(st) -> tuple[dict, set]:
    """``vfd28`` and confirmed liberation per cohort encounter, and the excluded encounters."""
    encounter = {r.hospitalization_id: r.encounter_block for r in C.stitch_encounters(st).collect()}
    stays, adt, resp = (_events(st, t, encounter) for t in ("hospitalization", "adt", "respiratory_support"))
    ecmo, diagnoses = _events(st, "ecmo_mcs", encounter), _events(st, "hospital_diagnosis", encounter)
    deaths = {r.patient_id: r.death_dttm for r in st.table("patient").collect()}
    orders = defaultdict(list)
    for r in st.table("code_status").collect():
        orders[r.patient_id].append(r)
    scored, excluded = {}, set()
    for block, members in stays.items():
        places = sorted((r for r in adt[block] if r.in_dttm), key=lambda r: (r.in_dttm, _rank(r, C.LOCATION_COLS)))

        def in_icu(t):
            before = [p for p in places if p.in_dttm <= t]
            return bool(before) and (before[-1].location_category or "").lower() == "icu"

        starts = sorted(r.recorded_dttm for r in resp[block] if r.recorded_dttm and (r.device_category or "").lower() == "imv")
        start = next((t for t in starts if in_icu(t)), None)
        aged = sorted((m for m in members if m.age_at_admission is not None), key=lambda m: (m.admission_dttm, m.hospitalization_id))
        patient = members[0].patient_id
        if start is None or not aged or aged[0].age_at_admission < 18 or patient not in deaths:
            continue
        admitted = min(m.admission_dttm for m in members)
        status = [(o.start_dttm, "dni" in (o.code_status_category or "").lower()) for o in orders[patient] if o.start_dttm and admitted <= o.start_dttm <= start]
        codes = [(d.diagnosis_code or "").upper().replace(".", "") for d in diagnoses[block] if d.poa_present == 1]
        if any((e.device_category or "").lower() == "va_ecmo" and e.recorded_dttm <= start for e in ecmo[block]) \
                or any(r.tracheostomy == 1 and r.recorded_dttm and start <= r.recorded_dttm <= start + DAY for r in resp[block]) \
                or (status and max(status)[1]) or any(c.startswith(("I46", "G931")) for c in codes):
            excluded.add(block)
            continue
        ends = [m.discharge_dttm for m in members if m.discharge_dttm]
        censor = min([start + 28 * DAY, *([max(ends)] if ends else [])])
        off = lambda r: (r.device_category or "").lower() in OFF or ((r.device_category or "").lower() in NIV and r.tracheostomy != 1)
        window = [r for r in resp[block] if r.recorded_dttm and start <= r.recorded_dttm <= censor]
        last_on = max((r.recorded_dttm for r in window if not off(r)), default=start)
        liberated = min((r.recorded_dttm for r in window if off(r) and r.recorded_dttm > last_on), default=None)
        died = deaths[patient] is not None and deaths[patient] <= start + 28 * DAY
        scored[block] = (0 if died or liberated is None else max(0, 28 - (liberated - start) // DAY), liberated)
    return scored, excluded


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_cohort_matches_the_model(spark, data_dir, table_set):
    st = Study.from_directory(spark, os.path.join(data_dir, table_set))
    scored, excluded = _model(st)
    assert len(scored) > 100
    assert {r.encounter_block: (r.vfd28, r.liberated_dttm) for r in C.cohort_outcomes(st).collect()} == scored
    assert {r.encounter_block for r in C.excluded_encounters(st).collect()} == excluded
    steps = {r.step: r.n for r in C.cohort_attrition(st).collect()}
    assert (steps["final"], steps["excluded_any"], steps["adult"]) == (len(scored), len(excluded), len(scored) + len(excluded))
