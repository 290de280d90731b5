"""Landmark days: every cohort encounter expanded into days 1..28 with at-risk flags.

At the start of each day (start + (d-1) x 24 h) the encounter is looked up
against three step-function timelines with the balanced as-of join: device
state (in-window records only), location (ADT entries of every stay of the
encounter) and the latest eligible provider.  The five at-risk conditions
follow, then the yearly roster size and the daily pool of the encounter's
hospital and stratum are attached with NULL-safe keys, because community
strata are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.functions.support import ON, flag_small_cells, order_report
from ventwise.functions.time import local_date, local_year
from ventwise.operators.asof import asof_lookup, asof_lookup_many
from ventwise.operators.intervals import day_index
from ventwise.operators.intervals import day_spine as expand_days
from ventwise.plans.cohort import LOCATION_COLS, adt_by_encounter, cohort, records_in_window
from ventwise.plans.providers import (
    MISSING_HOSPITAL,
    eligible_provider_records,
    provider_daily_pool,
    roster_groups,
    stratum,
)
from ventwise.plans.study import Study


def day_spine(st: Study) -> DataFrame:
    """``horizon`` rows per cohort encounter with each day's start instant."""
    return st.memo("day_spine", lambda: expand_days(
        cohort(st).select("encounter_block", "mv_start_dttm"), "mv_start_dttm", st.params.horizon_days))


def _probes(st: Study) -> DataFrame:
    """The distinct landmark instants ``(encounter_block, day_start_dttm)``."""
    return day_spine(st).select("encounter_block", "day_start_dttm")


# Each lookup runs on the bare landmark instants and returns one row per instant,
# so the landmark table joins the answers back on the same key.
KEY = ["encounter_block", "day_start_dttm"]


def _state_lookup(st: Study) -> DataFrame:
    rec = records_in_window(st).select("encounter_block", "recorded_dttm", (F.col("state") == ON).alias("is_on"))
    m = asof_lookup(_probes(st), rec, "encounter_block", "day_start_dttm", "recorded_dttm", ["is_on"],
                    tie_cols=["is_on"], bucket_hours=st.params.asof_bucket_h, probes_distinct=True)
    on = F.coalesce(F.col("__asof_match.is_on"), F.lit(True))
    return m.select(*KEY, F.when(on, F.lit("ON")).otherwise(F.lit("OFF")).alias("state_at_day_start"))


def _location_lookup(st: Study) -> DataFrame:
    m = asof_lookup(_probes(st), adt_by_encounter(st), "encounter_block", "day_start_dttm", "in_dttm",
                    LOCATION_COLS, bucket_hours=st.params.asof_bucket_h, probes_distinct=True)
    return m.select(*KEY, *[F.col(f"__asof_match.{c}").alias(c) for c in LOCATION_COLS])


def _provider_lookup(st: Study) -> DataFrame:
    rec = eligible_provider_records(st).where(F.col("encounter_block").isNotNull()) \
        .select("encounter_block", "recorded_dttm", "prov_npi")
    m = asof_lookup(_probes(st), rec, "encounter_block", "day_start_dttm", "recorded_dttm", ["prov_npi"],
                    bucket_hours=st.params.asof_bucket_h, probes_distinct=True)
    return m.select(*KEY, F.col("__asof_match.prov_npi").alias("prov_npi"))


def _all_lookups(st: Study) -> DataFrame:
    """State, location and provider at every landmark in one pass over the landmark instants."""
    rec = records_in_window(st).select("encounter_block", "recorded_dttm", (F.col("state") == ON).alias("is_on"))
    prov = eligible_provider_records(st).where(F.col("encounter_block").isNotNull()) \
        .select("encounter_block", "recorded_dttm", "prov_npi")
    m = asof_lookup_many(
        _probes(st), "encounter_block", "day_start_dttm",
        {"state": (rec, "recorded_dttm", ["is_on"], ["is_on"]),
         "location": (adt_by_encounter(st), "in_dttm", LOCATION_COLS, None),
         "provider": (prov, "recorded_dttm", ["prov_npi"], None)},
        bucket_hours=st.params.asof_bucket_h, probes_distinct=True)
    on = F.coalesce(F.col("state.is_on"), F.lit(True))
    return m.select(*KEY, F.when(on, F.lit("ON")).otherwise(F.lit("OFF")).alias("state_at_day_start"),
                    *[F.col(f"location.{c}").alias(c) for c in LOCATION_COLS],
                    F.col("provider.prov_npi").alias("prov_npi"))


def state_at_day_start(st: Study) -> DataFrame:
    return day_spine(st).join(_state_lookup(st), KEY, "left").select("encounter_block", "day", "state_at_day_start")


def landmark_location(st: Study) -> DataFrame:
    return day_spine(st).join(_location_lookup(st), KEY, "left").select(
        "encounter_block", "day", "hospital_id", "hospital_type", "location_type", "location_category")


def landmark_provider(st: Study) -> DataFrame:
    return day_spine(st).join(_provider_lookup(st), KEY, "left").select("encounter_block", "day", "prov_npi")


def _roster_sizes(st: Study) -> DataFrame:
    # One row per join key, so attaching it can never duplicate a landmark day.
    return roster_groups(st).groupBy(F.col("year").alias("r_year"), F.col("hospital_id").alias("r_hospital"),
                                       F.col("location_type").alias("r_stratum")) \
        .agg(F.max("prov_npi_count").alias("n_eligible_providers"))


def _pool_sizes(st: Study) -> DataFrame:
    return provider_daily_pool(st).groupBy(F.col("calendar_date").alias("p_date"),
                                           F.col("hospital_id").alias("p_hospital"),
                                           F.col("location_type").alias("p_stratum")) \
        .agg(F.max("n_providers_that_day").alias("n_eligible_providers_daily"))


def _attach_roster(st: Study, df: DataFrame) -> DataFrame:
    r = _roster_sizes(st)
    cond = [(F.col("index_year") == F.col("r_year")), F.col("hospital_id").eqNullSafe(F.col("r_hospital")),
            F.col("icu_stratum").eqNullSafe(F.col("r_stratum"))]
    return df.join(r, cond, "left").drop("r_year", "r_hospital", "r_stratum")


def _attach_pool(st: Study, df: DataFrame) -> DataFrame:
    p = _pool_sizes(st)
    cond = [(F.col("calendar_date") == F.col("p_date")), F.col("hospital_id").eqNullSafe(F.col("p_hospital")),
            F.col("icu_stratum").eqNullSafe(F.col("p_stratum"))]
    return df.join(p, cond, "left").drop("p_date", "p_hospital", "p_stratum")


DAILY_COLUMNS = ["encounter_block", "patient_id", "day", "day_start_dttm", "vfd28", "hospital_id", "hospital_type",
                 "location_type", "icu_stratum", "index_year", "is_alive", "not_discharged", "still_on_vent",
                 "still_in_unit", "has_provider", "at_risk", "n_eligible_providers", "calendar_date",
                 "n_eligible_providers_daily"]


def landmark_days(st: Study) -> DataFrame:
    """The landmark table with the provider in charge at each day's start, ``prov_npi``."""
    def build():
        p = st.params
        # The look-ups answer every day of the spine and are already together by encounter.
        encounters = cohort(st).select("encounter_block", "patient_id", "mv_start_dttm", "vfd28", "death_day", "last_trackable_day")
        df = _all_lookups(st).join(encounters, "encounter_block").withColumn("day", day_index("day_start_dttm", "mv_start_dttm"))
        is_alive = F.col("death_day").isNull() | (F.col("day") <= F.col("death_day"))
        not_discharged = F.col("day") <= F.col("last_trackable_day")
        still_on_vent = F.col("state_at_day_start") == F.lit(ON)
        still_in_unit = F.col("location_type").isNotNull() & (F.col("hospital_id") != F.lit(MISSING_HOSPITAL))
        has_provider = F.col("prov_npi").isNotNull()
        flags = [is_alive, not_discharged, still_on_vent, still_in_unit, has_provider]
        at_risk = F.coalesce(flags[0], F.lit(False))
        for f in flags[1:]:
            at_risk = at_risk & F.coalesce(f, F.lit(False))
        df = df.select(
            "*", stratum().alias("icu_stratum"), local_year("mv_start_dttm", p.tz).alias("index_year"),
            is_alive.alias("is_alive"), not_discharged.alias("not_discharged"), still_on_vent.alias("still_on_vent"),
            still_in_unit.alias("still_in_unit"), has_provider.alias("has_provider"), at_risk.alias("at_risk"),
            local_date("day_start_dttm", p.tz).alias("calendar_date"))
        return _attach_pool(st, _attach_roster(st, df)).select(*DAILY_COLUMNS, "prov_npi")
    return st.memo("landmark_days", build)


def daily_landmarks(st: Study) -> DataFrame:
    """Exactly ``horizon`` rows per cohort encounter with context, flags and pool sizes."""
    return landmark_days(st).select(*DAILY_COLUMNS)


def at_risk_flags(st: Study) -> DataFrame:
    return daily_landmarks(st).select("encounter_block", "day", "is_alive", "not_discharged", "still_on_vent",
                                      "still_in_unit", "has_provider", "at_risk")


def at_risk_days(st: Study) -> DataFrame:
    """``(encounter_block, day, day_start_dttm)`` of at-risk landmark days."""
    return daily_landmarks(st).where(F.col("at_risk")).select("encounter_block", "day", "day_start_dttm")


def landmark_roster_counts(st: Study) -> DataFrame:
    return daily_landmarks(st).select("encounter_block", "day", "icu_stratum", "index_year", "n_eligible_providers")


def landmark_daily_pool(st: Study) -> DataFrame:
    return daily_landmarks(st).select("encounter_block", "day", "calendar_date", "n_eligible_providers_daily")


def at_risk_by_day(st: Study) -> DataFrame:
    """Risk-set curve over the whole spine, so days without anyone at risk show 0."""
    return daily_landmarks(st).groupBy("day").agg(
        F.sum(F.col("at_risk").cast("long")).cast("long").alias("n_at_risk")).orderBy("day")


def at_risk_by_stratum_day(st: Study) -> DataFrame:
    """Risk-set curve of every index year, hospital and ICU stratum that is ever at risk, days without anyone included."""
    stratum_cols = ["year", "hospital_id", "icu_stratum"]
    counts = daily_landmarks(st).where("at_risk").groupBy(F.col("index_year").alias("year"), "hospital_id", "icu_stratum", "day") \
        .agg(F.count("*").alias("n"))
    # A stratum's days fit in one row, so the curve is filled in without a join.
    curves = counts.groupBy(*stratum_cols).agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
    days = F.sequence(F.lit(1), F.lit(st.params.horizon_days))
    curve = curves.select(*stratum_cols, F.explode(days).alias("day"), "by_day") \
        .withColumn("n_at_risk", F.coalesce(F.try_element_at("by_day", F.col("day")), F.lit(0)).cast("long"))
    totals = counts.groupBy("day").agg(F.sum("n").alias("of_day"))
    return order_report(
        curve.join(totals, "day", "left").select(*stratum_cols, "day", "n_at_risk", (F.col("n_at_risk") / F.col("of_day")).alias("share_of_day"),
                                                 flag_small_cells("n_at_risk", st.params.small_cell).alias("suppressed_lt10")),
        [*stratum_cols, "day"])


def daily_summary(st: Study) -> DataFrame:
    """Outcome and staffing statistics of at-risk days per index year, hospital, stratum and day."""
    def build():
        v = F.col("vfd28").cast("double")
        pool = F.col("n_eligible_providers_daily").cast("double")
        qs = F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75))
        return (
            daily_landmarks(st).where(F.col("at_risk"))
            .groupBy(F.col("index_year").alias("year"), "hospital_id", "icu_stratum", "day")
            .agg(
                F.count("*").cast("long").alias("n_at_risk"),
                F.avg(v).alias("vfd28_mean"),
                F.stddev_samp(v).alias("vfd28_sd"),
                F.percentile(v, qs).alias("__qv"),
                F.avg(F.when(F.col("vfd28") == 0, 1.0).otherwise(0.0)).alias("vfd28_prop_0"),
                F.avg(F.when(F.col("vfd28") == st.params.horizon_days, 1.0).otherwise(0.0)).alias("vfd28_prop_28"),
                F.max("n_eligible_providers").cast("long").alias("elig_providers_roster_n"),
                F.percentile(pool, qs).alias("__qp"),
            )
            .select(
                "year", "hospital_id", "icu_stratum", "day", "n_at_risk", "vfd28_mean", "vfd28_sd",
                F.col("__qv")[0].alias("vfd28_median"), F.col("__qv")[1].alias("vfd28_q1"),
                F.col("__qv")[2].alias("vfd28_q3"), "vfd28_prop_0", "vfd28_prop_28", "elig_providers_roster_n",
                F.col("__qp")[0].alias("elig_providers_daily_median"), F.col("__qp")[1].alias("elig_providers_daily_q1"),
                F.col("__qp")[2].alias("elig_providers_daily_q3"),
                flag_small_cells("n_at_risk", st.params.small_cell).alias("suppressed_lt10"),
            )
        )
    return order_report(st.memo("daily_summary", build), ["year", "hospital_id", "icu_stratum", "day"])


def approx_daily_vfd_quantiles(st: Study) -> DataFrame:
    """Quartiles of ventilator-free days per summary group from a bounded-memory sketch."""
    q = F.percentile_approx(F.col("vfd28"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000)
    return (
        daily_landmarks(st).where(F.col("at_risk"))
        .groupBy(F.col("index_year").alias("year"), "hospital_id", "icu_stratum", "day")
        .agg(F.count("*").cast("long").alias("n_at_risk"), q.alias("__q"))
        .select("year", "hospital_id", "icu_stratum", "day", "n_at_risk",
                F.col("__q")[0].cast("double").alias("vfd28_q1_approx"),
                F.col("__q")[1].cast("double").alias("vfd28_median_approx"),
                F.col("__q")[2].cast("double").alias("vfd28_q3_approx"))
    )
