"""The sketch-based screening queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from ventwise.plans import landmarks as L
from ventwise.plans import providers as P
from ventwise.plans.study import Study

GROUP = ["year", "hospital_id", "hospital_type", "location_type"]


def test_roster_counts_exact_when_small_and_within_five_percent(spark, data_dir):
    st = Study.from_directory(spark, os.path.join(data_dir, "sf0.01"))
    exact = {tuple(r[c] for c in GROUP): r.prov_npi_count for r in P.provider_roster(st).collect()}
    approx = {tuple(r[c] for c in GROUP): r.approx_prov_npi_count
              for r in P.approx_provider_roster_counts(st).collect()}
    assert set(approx) == set(exact) and exact
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= math.ceil(0.05 * n) and approx[k] >= 1


def test_vfd_quantiles_are_group_values_near_the_target_rank(spark, data_dir):
    st = Study.from_directory(spark, os.path.join(data_dir, "sf0.01"))
    keys = ["year", "hospital_id", "icu_stratum", "day"]
    values = {}
    for r in (L.daily_landmarks(st).where("at_risk")
              .groupBy(F.col("index_year").alias("year"), "hospital_id", "icu_stratum", "day")
              .agg(F.sort_array(F.collect_list("vfd28")).alias("v")).collect()):
        values[tuple(r[k] for k in keys)] = r.v
    rows = L.approx_daily_vfd_quantiles(st).collect()
    assert len(rows) == len(values)
    for r in rows:
        v = values[tuple(r[k] for k in keys)]
        n = len(v)
        assert r.n_at_risk == n
        for q, got in ((0.25, r.vfd28_q1_approx), (0.5, r.vfd28_median_approx), (0.75, r.vfd28_q3_approx)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1
