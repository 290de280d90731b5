"""Spells of support, variation between providers and exposure to them, against plain Python walks."""

from __future__ import annotations

import os
import random
import statistics
from collections import defaultdict
from itertools import groupby

import pytest

from clinical_rows import hours
from ventwise.operators.runs import state_runs
from ventwise.operators.variation import variation_between
from ventwise.plans import cohort as C
from ventwise.plans import indicators as I
from ventwise.plans import landmarks as L
from ventwise.plans import providers as P
from ventwise.plans import variation as V
from ventwise.plans.study import Study


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def real(spark, data_dir, request):
    return Study.from_directory(spark, os.path.join(data_dir, request.param))


def walk(records):
    """(run number, state, start, next start) of one key's (time, on) records."""
    seen = defaultdict(bool)
    for t, on in records:
        seen[t] |= on
    runs = [(on, next(rows)[0]) for on, rows in groupby(sorted(seen.items()), key=lambda r: r[1])]
    return [(i + 1, on, start, runs[i + 1][1] if i + 1 < len(runs) else None) for i, (on, start) in enumerate(runs)]


@pytest.mark.parametrize("bucket_hours", [1, 24, 1000])
def test_runs_across_buckets_equal_a_walk(spark, bucket_hours):
    draw, rows = random.Random(1), [("gone", None, True), (None, hours(1), True), ("single", hours(3), False)]
    for key in "abcd":
        for _ in range(200):
            rows.append((key, hours(draw.choice([draw.randint(0, 30), draw.uniform(-50, 400)])), draw.random() < 0.8))
    df = spark.createDataFrame(rows, "k string, t timestamp, up boolean").repartition(6)
    got = defaultdict(list)
    for r in state_runs(df, "k", "t", df["up"], bucket_hours).collect():
        got[r.k].append((r.run_no, r.is_on, r.run_start, r.next_start))
    want = {key: walk([(t, on) for k, t, on in rows if k == key]) for key in ("a", "b", "c", "d", "single")}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_episodes_keep_their_laws(real):
    records, cohort = defaultdict(list), {r.encounter_block: r for r in C.cohort_outcomes(real).collect()}
    for r in C.records_in_window(real).collect():
        records[r.encounter_block].append((r.recorded_dttm, r.state == "ON"))
    got = defaultdict(list)
    for r in C.support_episodes(real).orderBy("encounter_block", "episode_no").collect():
        got[r.encounter_block].append(r)
    assert set(got) == set(records) and max(map(len, got.values())) > 2
    for block, spells in got.items():
        c = cohort[block]
        assert [(r.episode_no, r.state == "ON", r.start_dttm, r.end_dttm) for r in spells] == [(n, on, a, b or c.censor_dttm) for n, on, a, b in walk(records[block])]
        assert spells[0].state == "ON" and spells[0].start_dttm == c.mv_start_dttm
        assert sum(r.hours for r in spells) == pytest.approx((c.censor_dttm - c.mv_start_dttm).total_seconds() / 3600)
        assert c.liberated_dttm == (spells[-1].start_dttm if spells[-1].state == "OFF" else None)


def anova(groups):
    """Direct two-pass analysis of variance of lists of values by group."""
    values = [v for g in groups for v in g]
    n, k = len(values), len(groups)
    mean = statistics.fmean(values)
    if k < 2 or n == k or len(set(values)) == 1:
        return mean, None
    b = sum(len(g) * (statistics.fmean(g) - mean) ** 2 for g in groups) / (k - 1)
    w = sum((v - statistics.fmean(g)) ** 2 for g in groups for v in g) / (n - k)
    m = (n - sum(len(g) ** 2 for g in groups) / n) / (k - 1)
    return mean, (b - w) / (b + (m - 1) * w)


@pytest.mark.parametrize("groups", [[[1, 2, 3, 9], [4, 4], [7]], [[1], [2]], [[3, 3], [3]], [[5, 6]], [[1, 1], [4, 4]], [[8]], [[0, 1] * 40, [1, 0] * 9]])
def test_variation_equals_direct_analysis(spark, groups):
    rows = [("m", str(i), float(v)) for i, g in enumerate(groups) for v in g] + [("m", "0", None)]
    r = variation_between(spark.createDataFrame(rows, "measure string, unit string, value double"), "measure", "unit", "value").first()
    mean, icc = anova(groups)
    values = [v for g in groups for v in g]
    assert (r.n_units, r.n_groups, r.value_mean) == (len(values), len(groups), pytest.approx(mean))
    assert r.value_sd == (pytest.approx(statistics.stdev(values)) if len(values) > 1 else None)
    assert r.icc == (None if icc is None else pytest.approx(icc))


def test_practice_variation_of_whole_tables(real):
    got = {r.measure: r for r in V.practice_variation(real).collect()}
    assert list(got) == ["vfd28", *I.INDICATORS]
    for r in I.ebp_indicators(real).collect():
        assert (got[r.indicator].n_units, got[r.indicator].value_mean) == (r.n_applicable, r.rate)
    by_day = {(r.encounter_block, r.day): r.prov_npi for r in L.landmark_provider(real).collect()}
    initiator = {r.encounter_block: r.prov_npi for r in P.initiating_provider(real).collect()}
    able = {r.prov_npi for r in P.eligible_providers(real).collect()}
    groups = {name: defaultdict(list) for name in got}
    for r in C.cohort_outcomes(real).collect():
        if initiator[r.encounter_block] in able:
            groups["vfd28"][initiator[r.encounter_block]].append(r.vfd28)
    for name, days in I.practice_days(real).items():
        for r in days.collect():
            groups[name][by_day[r.encounter_block, r.day]].append(int(r.delivered))
    for name, found in groups.items():
        if found:
            mean, icc = anova(list(found.values()))
            assert (got[name].n_providers, got[name].value_mean) == (len(found), pytest.approx(mean))
            assert got[name].icc == (None if icc is None else pytest.approx(icc, abs=1e-9))


def test_exposure_equals_a_walk_over_days(real):
    days, initiator = defaultdict(list), {r.encounter_block: r.prov_npi for r in P.initiating_provider(real).collect()}
    able = {r.prov_npi for r in P.eligible_providers(real).collect()}
    by_day = {(r.encounter_block, r.day): r.prov_npi for r in L.landmark_provider(real).collect()}
    for r in L.at_risk_flags(real).where("at_risk").orderBy("day").collect():
        days[r.encounter_block].append(by_day[r.encounter_block, r.day])
    want = {b: (len(p), len(set(p)), sum(x != y for x, y in zip(p, p[1:])), p.count(initiator[b]) / len(p) if initiator[b] in able else 0.0) for b, p in days.items()}
    got = {r.encounter_block: tuple(r)[1:] for r in V.provider_exposure(real).collect()}
    assert got == want and any(w[2] for w in want.values())
    assert sum(w[0] for w in want.values()) == sum(r.n_at_risk for r in L.at_risk_by_day(real).collect())
