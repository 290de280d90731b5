"""Power of drawn studies against every possible draw, and landmark lookups and small reports against plain walks."""

from __future__ import annotations

import itertools
import math
import os
import statistics
from collections import defaultdict

import pytest

from ventwise.plans import cohort as C
from ventwise.plans import indicators as I
from ventwise.plans import landmarks as L
from ventwise.plans import providers as P
from ventwise.plans.power import critical_t, power_by_study_size, power_of_study
from ventwise.plans.study import Study


@pytest.fixture(scope="module")
def real(spark, data_dir):
    return Study.from_directory(spark, os.path.join(data_dir, "sf0.01"))


def test_critical_values():
    # Two-sided 5 % points of Student's t from printed tables.
    for degrees, t in ((1, 12.706), (2, 4.303), (8, 2.306), (18, 2.101), (38, 2.024), (158, 1.975)):
        assert critical_t(degrees) == pytest.approx(t, abs=6e-4)


@pytest.mark.parametrize("n", [2, 3])
def test_power_equals_all_possible_draws(spark, n):
    people = [(0, 5.0, [25.0, 5.0]), (1, 6.0, [25.5, 6.0]), (2, 6.0, [27.0, 7.0])]

    def success(control, treated):
        apart, spread = abs(statistics.fmean(control) - statistics.fmean(treated)), statistics.variance(control) + statistics.variance(treated)
        return apart > critical_t(2 * n - 2) * math.sqrt(spread / n) if spread else apart > 0

    draws = list(itertools.product(people, repeat=2 * n))
    got = {r.effect_days: r.power for r in power_of_study(spark.createDataFrame(people, "number long, observed double, treated array<double>"), [n], [1, 2]).collect()}
    for i, effect in enumerate((1, 2)):
        assert got[effect] == pytest.approx(sum(success([p[1] for p in d[:n]], [p[2][i] for p in d[n:]]) for d in draws) / len(draws), abs=0.02)


def test_power_grows_with_size_and_effect(spark, real):
    power = {(r.n_per_arm, r.effect_days): r.power for r in power_by_study_size(real).collect()}
    assert len(power) == 15 and all(0 <= p <= 1 for p in power.values())
    assert power[80, 4] > power[5, 4] and power[80, 4] > power[80, 1]
    none = spark.createDataFrame([], "number long, observed double, treated array<double>")
    assert [r.power for r in power_of_study(none, [5], [1, 2]).collect()] == [None, None]


def test_landmark_lookups_equal_a_walk(real):
    """Each lookup's own result, and the combined one, against the latest record at or before each day's start."""
    encounter = {r.hospitalization_id: r.encounter_block for r in C.stitch_encounters(real).collect()}
    records, places = defaultdict(list), defaultdict(list)
    for r in C.records_in_window(real).collect():
        records[r.encounter_block].append((r.recorded_dttm, r.state == "ON"))
    for r in real.table("adt").collect():
        if r.in_dttm and r.hospitalization_id in encounter:
            places[encounter[r.hospitalization_id]].append((r.in_dttm, [(r[c] is not None, r[c] or "") for c in C.LOCATION_COLS], tuple(r[c] for c in C.LOCATION_COLS)))
    state = {(r.encounter_block, r.day): r.state_at_day_start for r in L.state_at_day_start(real).collect()}
    located = {(r.encounter_block, r.day): tuple(r[c] for c in C.LOCATION_COLS) for r in L.landmark_location(real).collect()}
    spine = L.day_spine(real).collect()
    assert len(spine) == len(state) == len(located) > 28
    for r in spine:
        on = max((x for x in records[r.encounter_block] if x[0] <= r.day_start_dttm), default=(None, True))[1]
        place = max((x for x in places[r.encounter_block] if x[0] <= r.day_start_dttm), default=(None, None, (None,) * 4))[2]
        assert (state[r.encounter_block, r.day], located[r.encounter_block, r.day]) == ("ON" if on else "OFF", place)


def test_small_reports_equal_counts_of_their_rows(real):
    at_risk = defaultdict(int)
    for r in L.at_risk_flags(real).collect():
        at_risk[r.day] += r.at_risk
    assert {r.day: r.n_at_risk for r in L.at_risk_by_day(real).collect()} == at_risk and len(at_risk) == 28

    pools = sorted(r.n_providers_that_day for r in P.provider_daily_pool(real).collect())
    low, middle, high = statistics.quantiles(pools, n=4, method="inclusive")
    assert tuple(P.provider_pool_distribution(real).first()) == (len(pools), middle, low, high)

    blocks = defaultdict(set)
    for r in C.stitch_encounters(real).collect():
        blocks[r.encounter_block].add(r.hospitalization_id)
    sizes = [len(b) for b in blocks.values()]
    assert tuple(C.stitch_summary(real).first()) == (sum(sizes), len(sizes), sum(n for n in sizes if n > 1))

    names = {r.lab_category for r in real.table("labs").select("lab_category").distinct().collect()} - {None}
    want = {("oxygen", n) for n in names if "o2" in n.lower()} | {("glucose", n) for n in names if "glucose" in n.lower()}
    assert {tuple(r) for r in I.lab_category_audit(real).collect()} == want and want
