"""Reports built on the cohort, provider and landmark plans.

The quality-control table gathers one-row aggregates of every step into a
long ``(metric, value)`` form: each aggregate is unpivoted and the pieces are
stacked with ``unionByName``, so no step is joined to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.functions.support import flag_small_cells, order_report
from ventwise.functions.time import local_date, local_hour, local_year, plus_days
from ventwise.operators.asof import asof_join, asof_lookup
from ventwise.plans.cohort import (
    EXCLUSIONS,
    LOCATION_COLS,
    adt_by_encounter,
    adult_base_cohort,
    cohort,
    cohort_attrition,
    exclusion_flags,
    outcome_distribution,
    records_in_window,
    stitch_summary,
)
from ventwise.plans.landmarks import daily_landmarks
from ventwise.plans.providers import MISSING_HOSPITAL, eligible_providers, initiating_provider, provider_pool_distribution
from ventwise.plans.study import Study

# QC metrics taken from the attrition counts, as (metric, attrition step).
ATTRITION_METRICS = [
    ("n_encounter_blocks_with_icu_imv", "indexed"),
    ("n_ecmo_onset_excluded", "ecmo_onset_excluded"),
    ("n_trach_onset_excluded", "trach_onset_excluded"),
    ("n_dni_excluded", "dni_excluded"),
    ("n_cardiac_arrest_excluded", "cardiac_arrest_excluded"),
    ("n_anoxic_injury_excluded", "anoxic_injury_excluded"),
    ("n_base_cohort_after_exclusions", "final"),
]
OUTCOME_METRICS = ["vfd28_count", "vfd28_mean", "vfd28_std", "vfd28_min", "vfd28_25pct", "vfd28_50pct",
                   "vfd28_75pct", "vfd28_max", "vfd28_prop_0", "vfd28_prop_28", "n_died_in_window",
                   "n_liberation_confirmed"]
POOL_METRICS = ["n_provider_daily_rows", "providers_per_day_median", "providers_per_day_25pct",
                "providers_per_day_75pct"]


def _long(df: DataFrame, metrics: list[str], first: int) -> DataFrame:
    """Unpivot a one-row frame into ``(metric, value, __i)`` rows, keeping the metric order."""
    cols = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                     F.lit(first + i).alias("__i")) for i, m in enumerate(metrics)]
    return df.select(F.explode(F.array(*cols)).alias("r")).select("r.*")


def qc_summary(st: Study) -> DataFrame:
    """Fixed list of named counts and statistics, then the at-risk count of every landmark day."""
    h = st.params.horizon_days
    pieces = []
    pieces.append(_long(stitch_summary(st), ["n_hospitalizations", "n_encounter_blocks",
                                             "n_hospitalizations_stitched"], 0))
    steps = dict(ATTRITION_METRICS)
    attr = cohort_attrition(st).where(F.col("step").isin(*steps.values()))
    order = F.create_map(*[x for i, (m, s) in enumerate(ATTRITION_METRICS) for x in (F.lit(s), F.lit(i))])
    names = F.create_map(*[x for m, s in ATTRITION_METRICS for x in (F.lit(s), F.lit(m))])
    pieces.append(attr.select(names[F.col("step")].alias("metric"), F.col("n").cast("double").alias("value"),
                              (order[F.col("step")] + 3).alias("__i")))
    n_window = records_in_window(st).agg(F.count("*").alias("n_resp_window_records"))
    pieces.append(_long(n_window, ["n_resp_window_records"], 10))
    pieces.append(_long(outcome_distribution(st), OUTCOME_METRICS, 11))
    pieces.append(_long(eligible_providers(st).agg(F.count("*").alias("n_eligible_providers")),
                        ["n_eligible_providers"], 23))
    pieces.append(_long(provider_pool_distribution(st), POOL_METRICS, 24))
    # Every day 1..horizon gets a row, 0 when nobody is at risk that day.
    per_day = daily_landmarks(st).groupBy("day").agg(F.sum(F.col("at_risk").cast("long")).alias("n"))
    days = st.spark.range(1, h + 1).select(F.col("id").cast("int").alias("day"))
    pieces.append(days.join(per_day, "day", "left").select(
        F.concat(F.lit("at_risk_day_"), F.col("day").cast("string")).alias("metric"),
        F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("value"), (F.col("day") + 27).alias("__i")))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.orderBy("__i").select("metric", "value")


def outcomes_by_initiating_provider(st: Study) -> DataFrame:
    """Cohort size and ventilator-free-day summary per eligible initiating provider."""
    v = F.col("vfd28").cast("double")
    return (
        cohort(st).select("encounter_block", "vfd28", "died_in_window")
        .join(initiating_provider(st).where(F.col("prov_npi").isNotNull()), "encounter_block")
        .join(eligible_providers(st).select("prov_npi"), "prov_npi", "left_semi")
        .groupBy("prov_npi")
        .agg(F.count("*").cast("long").alias("n_encounters"), F.avg(v).alias("vfd28_mean"),
             F.stddev_samp(v).alias("vfd28_sd"),
             F.count(F.when(F.col("died_in_window"), 1)).cast("long").alias("n_died_in_window"))
    )


def provider_case_mix(st: Study) -> DataFrame:
    """Age, exclusion reasons and death in the window of the adult encounters each eligible provider initiated."""
    base = adult_base_cohort(st).select("encounter_block", F.col("age_at_admission").cast("double").alias("age"),
                                        F.coalesce(F.col("death_dttm") <= plus_days("mv_start_dttm", st.params.horizon_days), F.lit(False)).alias("died"))
    mix = base.join(exclusion_flags(st), "encounter_block").join(initiating_provider(st), "encounter_block").groupBy("prov_npi").agg(
        F.count("*").alias("n_adult"), F.avg("age").alias("age_mean"), F.stddev_samp("age").alias("age_sd"),
        *(F.sum(r).alias(f"n_{r}") for r in EXCLUSIONS), F.sum("excluded").alias("n_excluded"), F.count_if("died").alias("n_died_in_window"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return eligible_providers(st).join(mix, "prov_npi", "left").select(
        "prov_npi", "n_initiations", count("n_adult"), "age_mean", "age_sd", *(count(f"n_{r}") for r in EXCLUSIONS), count("n_excluded"), count("n_died_in_window"))


def case_mix_adjusted_outcomes(st: Study) -> DataFrame:
    """Each eligible provider's mean ventilator-free days beside what their patients' age and sex predict.

    Least squares with one age slope and a level per sex group: the slope follows from sums within
    the groups, and a group's fitted line passes through its means.
    """
    sex = F.lower("sex_category")
    people = cohort(st).select("encounter_block", "patient_id", F.col("vfd28").cast("double").alias("y"), F.col("age_at_admission").cast("double").alias("x")) \
        .join(st.table("patient").select("patient_id", F.when(sex.isin("male", "female"), sex).otherwise("other").alias("sex")), "patient_id")
    groups = people.groupBy("sex").agg(F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), (F.covar_pop("x", "y") * F.count("*")).alias("xy"), (F.var_pop("x") * F.count("*")).alias("xx"))
    slope = groups.agg(F.when(F.sum("xx") > 1e-9, F.sum("xy") / F.sum("xx")).otherwise(0.0).alias("slope"))
    expected = people.join(groups, "sex").crossJoin(slope).select("encounter_block", "y", (F.col("mean_y") + F.col("slope") * (F.col("x") - F.col("mean_x"))).alias("fitted"))
    return expected.join(initiating_provider(st), "encounter_block").join(eligible_providers(st).select("prov_npi"), "prov_npi") \
        .groupBy("prov_npi").agg(F.count("*").alias("n_encounters"), F.avg("y").alias("vfd28_mean"), F.avg("fitted").alias("vfd28_expected"))


def input_integrity_report(st: Study) -> DataFrame:
    """Records whose broken links, repeated keys or unexpected values would change results without an error."""
    t = st.table
    counts = []

    def add(table: str, checks: dict[str, F.Column]) -> None:
        found = t(table).agg(F.count("*").alias("n_rows"), *(F.count_if(c).alias(n) for n, c in checks.items()))
        cells = F.array(*(F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check_name"), "n_rows", F.col(n).alias("n_affected")) for n in checks))
        counts.append(found.select(F.inline(cells)))

    for table, key in (("patient", "patient_id"), ("hospitalization", "hospitalization_id")):
        counts.append(
            t(table).groupBy(key).count().agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when((F.col("count") > 1) & F.col(key).isNotNull(), F.col("count"))), F.lit(0)).alias("n_affected"))
            .select(F.lit(table).alias("table_name"), F.lit("repeated_key").alias("check_name"), "n_rows", "n_affected"))
    stay_tables = ("adt", "respiratory_support", "ecmo_mcs", "hospital_diagnosis", "provider", "labs", "vitals", "patient_position")
    for table, key, parent, name in (("hospitalization", "patient_id", "patient", "unknown_patient"), ("code_status", "patient_id", "patient", "unknown_patient"),
                                     *((x, "hospitalization_id", "hospitalization", "unknown_stay") for x in stay_tables)):
        # Rows are counted per key before they meet the parent table, so a hot key is one row.
        keys = t(table).groupBy(key).agg(F.count("*").alias("n")).join(t(parent).select(key, F.lit(True).alias("known")).distinct(), key, "left")
        unknown = F.col(key).isNotNull() & F.col("known").isNull()
        counts.append(keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).alias("n_affected"))
                      .select(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), "n_rows", "n_affected"))
    add("hospitalization", {"reversed_interval": F.col("discharge_dttm") < F.col("admission_dttm")})
    add("adt", {"reversed_interval": F.col("out_dttm") < F.col("in_dttm") if "out_dttm" in t("adt").columns else F.lit(False)})
    types = t("adt").groupBy("hospital_id").agg(F.count("*").alias("n"), F.count_distinct("hospital_type").alias("types"))
    mixed = (F.col("types") > 1) & (F.col("hospital_id") != MISSING_HOSPITAL)
    counts.append(types.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(mixed, F.col("n"))), F.lit(0)).alias("n_affected"))
                  .select(F.lit("adt").alias("table_name"), F.lit("mixed_hospital_type").alias("check_name"), "n_rows", "n_affected"))
    listed = F.lower("device_category").isin("imv", *st.params.off_devices, *st.params.niv_devices)
    add("respiratory_support", {"fio2_above_one": F.col("fio2_set") > 1, "unlisted_device": ~F.coalesce(listed, F.lit(False))})
    add("provider", {"no_time": F.col("recorded_hour").isNull()})
    add("labs", {"no_time": F.col("lab_collect_dttm").isNull()})
    out = counts[0]
    for c in counts[1:]:
        out = out.union(c)
    return out


def device_location_asof(st: Study) -> DataFrame:
    """Every respiratory record with the location, unit and hospital in force at its time in its stay."""
    resp = st.table("respiratory_support").select("hospitalization_id", "recorded_dttm", "device_category")
    adt = st.table("adt").select("hospitalization_id", "in_dttm", *LOCATION_COLS)
    return asof_join(resp, adt, "hospitalization_id", "recorded_dttm", "in_dttm", LOCATION_COLS,
                     bucket_hours=st.params.asof_bucket_h) \
        .select("hospitalization_id", "recorded_dttm", "device_category", *LOCATION_COLS)


def localized_calendar_fields(st: Study) -> DataFrame:
    """Local date, year and hour of every respiratory record under the site zone."""
    tz = st.params.tz
    return st.table("respiratory_support").select(
        "hospitalization_id", "recorded_dttm",
        local_date("recorded_dttm", tz).alias("local_date"),
        local_year("recorded_dttm", tz).alias("local_year"),
        local_hour("recorded_dttm", tz).alias("local_hour"))


def outcomes_by_site_year(st: Study) -> DataFrame:
    """Cohort outcomes per index year and the hospital where ventilation started.

    The hospital is the location in force at ventilation start (latest
    location entry of any stay of the encounter at or before it); encounters
    with no earlier entry form a NULL-hospital group.  Counts below the
    small-cell threshold are flagged, not masked.
    """
    c = cohort(st).select("encounter_block", "mv_start_dttm", "vfd28", "died_in_window", "liberation_confirmed")
    site = asof_lookup(c, adt_by_encounter(st), "encounter_block", "mv_start_dttm", "in_dttm", LOCATION_COLS,
                       bucket_hours=st.params.asof_bucket_h, probes_distinct=True) \
        .select("encounter_block", F.col("__asof_match.hospital_id").alias("hospital_id"))
    v = F.col("vfd28").cast("double")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return order_report(
        c.join(site, "encounter_block", "left")
        .groupBy(local_year("mv_start_dttm", st.params.tz).alias("year"), "hospital_id")
        .agg(F.count("*").cast("long").alias("n_encounters"),
             F.count(F.when(F.col("died_in_window"), 1)).cast("long").alias("n_died_in_window"),
             F.count(F.when(F.col("liberation_confirmed"), 1)).cast("long").alias("n_liberation_confirmed"),
             F.avg(v).alias("vfd28_mean"), F.stddev_samp(v).alias("vfd28_sd"), q.alias("__q"))
        .select("year", "hospital_id", "n_encounters", "n_died_in_window", "n_liberation_confirmed",
                "vfd28_mean", "vfd28_sd", F.col("__q")[0].alias("vfd28_q1"), F.col("__q")[1].alias("vfd28_median"),
                F.col("__q")[2].alias("vfd28_q3"),
                flag_small_cells("n_encounters", st.params.small_cell).alias("suppressed_lt10")),
        ["year", "hospital_id"])
