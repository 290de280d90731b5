"""A refreshed cohort against a full run, and pooled counts against all rows together."""

from __future__ import annotations

import os
import statistics
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinical_rows import hours, merge, one_stay, resp, study
from ventwise.plans import cohort as C
from ventwise.plans import landmarks as L
from ventwise.plans.pooling import pooled_site_outcomes
from ventwise.plans.refresh import refresh_cohort, store_cohort
from ventwise.plans.study import Study


def people():
    """Eight made-up patients, ventilated for ten hours each; ids follow their order."""
    parts = [one_stay(f"p{i}", f"h{i}", discharge=hours(400)) for i in range(8)]
    return merge(*parts, {"respiratory_support": [resp(f"h{i}", h, d) for i in range(8) for h, d in ((0, "imv"), (10, "room air"))], "code_status": []})


def test_only_affected_encounters_are_scored_again(spark):
    first, second = people(), people()
    second["respiratory_support"] += [resp("h0", 50, "imv"), resp("h0", 60, "room air"), resp("h5", 20, "room air")]      # h0 changes, h5 does not
    second["patient"][1]["death_dttm"] = hours(300)
    second["code_status"] = [{"patient_id": "p2", "start_dttm": hours(-1), "code_status_category": "DNI"}]                 # excluded now
    second["hospitalization"] = [s for s in second["hospitalization"] if s["hospitalization_id"] != "h3"]
    second["hospitalization"][-1]["discharge_dttm"] = hours(401)                                                           # h7
    late = one_stay("p9", "h9")
    earlier = {"hospitalization": [{"hospitalization_id": "g4", "patient_id": "p4", "admission_dttm": hours(-9), "discharge_dttm": hours(-3), "age_at_admission": 60}]}
    second = merge(second, late, earlier, {"respiratory_support": [resp("h9", 0)]})                                        # h4 now belongs to g4
    folder = tempfile.mkdtemp(prefix="cohort-", dir="/tmp")
    store_cohort(study(spark, **first), f"{folder}/1")
    got = {r.encounter_block: tuple(r)[1:] for r in refresh_cohort(study(spark, **second), f"{folder}/1", f"{folder}/2").collect()}
    assert got == {"h0": ("changed", 28, 26), "h1": ("changed", 28, 0), "h2": ("removed", 28, None), "h3": ("removed", 28, None), "h4": ("removed", 28, None),
                   "g4": ("added", None, 28), "h5": ("unchanged", 28, 28), "h6": ("unchanged", 28, 28), "h7": ("changed", 28, 28), "h9": ("added", None, 0)}
    updated = spark.read.parquet(f"{folder}/2/cohort")
    full = C.cohort_outcomes(study(spark, **second))
    assert updated.exceptAll(full).count() == full.exceptAll(updated).count() == 0 and full.count() == 7
    assert {r[0] for r in spark.read.parquet(f"{folder}/2/rescored").collect()} == {"h0", "h1", "h2", "h3", "h4", "g4", "h5", "h7", "h9"}

    again = refresh_cohort(study(spark, **second), f"{folder}/2", f"{folder}/3")
    assert {r.change for r in again.collect()} == {"unchanged"} and spark.read.parquet(f"{folder}/3/rescored").count() == 0


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_pooled_counts_equal_all_rows_together(spark, data_dir, table_set):
    st, folder = Study.from_directory(spark, os.path.join(data_dir, table_set)), tempfile.mkdtemp(prefix="sites-", dir="/tmp")
    got = {(r.year, r.icu_stratum, r.day): r for r in pooled_site_outcomes(st, f"{folder}/counts").collect()}
    rows = defaultdict(list)
    for r in L.daily_landmarks(st).where(F.col("at_risk")).collect():
        rows[r.index_year, r.icu_stratum, r.day].append((r.vfd28, r.hospital_id))
    assert set(got) == set(rows) and max(map(len, rows.values())) > 10          # both sides of the small-cell limit occur
    for key, found in rows.items():
        r, v = got[key], [x for x, _ in found]
        assert (r.n_hospitals, r.n_at_risk, r.suppressed_lt10) == (len({h for _, h in found}), len(v), len(v) < 10)
        assert (r.vfd28_prop_0, r.vfd28_prop_28) == (v.count(0) / len(v), v.count(28) / len(v))
        assert [r.vfd28_mean, r.vfd28_q1, r.vfd28_median, r.vfd28_q3] == pytest.approx([np.mean(v), *np.quantile(v, [0.25, 0.5, 0.75])])
        assert r.vfd28_sd == (pytest.approx(statistics.stdev(v), abs=1e-6) if len(v) > 1 else None)
    written = spark.read.parquet(f"{folder}/counts")
    assert not {"patient_id", "encounter_block", "hospitalization_id"} & set(written.columns)
