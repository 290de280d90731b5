"""From raw stays, locations and device records to the scored ventilation cohort.

Steps: stitch stays into encounters; find each encounter's first invasive
ventilation in an ICU (the index time ``mv_start_dttm``); roll stays up to the
encounter; keep adults; remove five onset exclusions; censor at 28 days or
discharge; find the final liberation from support and score ventilator-free
days.

Stay-level tables are re-keyed to encounters with one join on
``hospitalization_id`` against the small stay-to-encounter map.  Big tables
are reduced (filtered, then partially aggregated per stay) before they meet
the cohort, and no step sorts all records of one encounter in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.functions.support import OFF, ON, category_is, code_has_prefix, is_one, select_observations, support_state
from ventwise.functions.time import DAY_US, HOUR_US, floor_div, local_date, plus_days, plus_hours, us
from ventwise.operators.asof import asof_first
from ventwise.operators.intervals import link_intervals
from ventwise.operators.runs import final_run_start, state_runs
from ventwise.plans.study import Study

LOCATION_COLS = ["location_category", "location_type", "hospital_id", "hospital_type"]


# --- step 0: encounters -------------------------------------------------------------------

def stitch_encounters(st: Study) -> DataFrame:
    """``(hospitalization_id, encounter_block)``: stays linked when the next admission is within the gap."""
    def build():
        h = st.table("hospitalization").where(F.col("hospitalization_id").isNotNull())
        return link_intervals(h, "patient_id", "hospitalization_id", "admission_dttm", "discharge_dttm",
                              st.params.stitch_gap_h, group_col="encounter_block")
    return st.memo("encounter_map", build)


def stitch_summary(st: Study) -> DataFrame:
    """Stays, encounters and stays that belong to multi-stay encounters."""
    sizes = stitch_encounters(st).groupBy("encounter_block").agg(
        F.count("*").alias("n"), F.countDistinct("hospitalization_id").alias("n_ids"))
    return sizes.agg(
        F.coalesce(F.sum("n_ids"), F.lit(0)).cast("long").alias("n_hospitalizations"),
        F.count("*").cast("long").alias("n_encounter_blocks"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("n_hospitalizations_stitched"),
    )


def attach_encounter(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Re-key a stay-level table to encounters, so its timeline crosses stay boundaries.

    Rows of stays missing from ``mapping`` are dropped.  The table should be
    filtered and projected first: the join shuffles it by stay.
    """
    return df.join(mapping.select("hospitalization_id", "encounter_block"), "hospitalization_id")


def adt_by_encounter(st: Study) -> DataFrame:
    """Location entries of every stay, keyed by the stay's encounter."""
    return attach_encounter(st.table("adt").select("hospitalization_id", "in_dttm", *LOCATION_COLS),
                            stitch_encounters(st)).select("encounter_block", "in_dttm", *LOCATION_COLS)


# --- step 1: index event and base cohort --------------------------------------------------------

def first_icu_ventilation(st: Study) -> DataFrame:
    """Earliest IMV record whose location, by the latest earlier ADT entry of the encounter, is an ICU."""
    def build():
        imv = attach_encounter(
            select_observations(st.table("respiratory_support"), "device_category", "imv")
            .select("hospitalization_id", "recorded_dttm"),
            stitch_encounters(st))
        located = asof_first(imv, adt_by_encounter(st), "encounter_block", "recorded_dttm", "in_dttm",
                             "location_category", bucket_hours=st.params.asof_bucket_h)
        return (
            located.where(category_is("location_category", "icu"))
            .groupBy("encounter_block").agg(F.min("recorded_dttm").alias("mv_start_dttm"))
        )
    return st.memo("first_icu_ventilation", build)


def encounter_rollup(st: Study) -> DataFrame:
    """Encounter span, age at the first stay, final discharge category and sorted member ids."""
    def build():
        h = st.table("hospitalization").join(stitch_encounters(st), "hospitalization_id")
        age_order = F.when(F.col("age_at_admission").isNotNull(), F.struct("admission_dttm", "hospitalization_id"))
        dis_order = F.when(F.col("discharge_dttm").isNotNull() & F.col("discharge_category").isNotNull(),
                           F.struct("discharge_dttm", "hospitalization_id"))
        return h.groupBy("encounter_block", "patient_id").agg(
            F.min("admission_dttm").alias("admission_dttm"),
            F.max("discharge_dttm").alias("discharge_dttm"),
            F.min_by("age_at_admission", age_order).alias("age_at_admission"),
            F.max_by("discharge_category", dis_order).alias("discharge_category"),
            F.sort_array(F.collect_set("hospitalization_id")).alias("hospitalization_ids"),
        )
    return st.memo("encounter_rollup", build)


def adult_base_cohort(st: Study) -> DataFrame:
    """Indexed encounters with a patient record and age at admission of at least ``min_age``."""
    def build():
        patient = st.table("patient").select("patient_id", "death_dttm")
        return (
            first_icu_ventilation(st)
            .join(encounter_rollup(st), "encounter_block")
            .join(patient, "patient_id")
            .where(F.col("age_at_admission") >= st.params.min_age)
            .select("encounter_block", "patient_id", "hospitalization_ids", "mv_start_dttm", "age_at_admission",
                    "admission_dttm", "discharge_dttm", "discharge_category", "death_dttm")
        )
    return st.memo("adult_base_cohort", build)


def _base_stays(st: Study) -> DataFrame:
    """Member stays of base-cohort encounters with the encounter's index time."""
    return stitch_encounters(st).join(
        adult_base_cohort(st).select("encounter_block", "mv_start_dttm"), "encounter_block")


# --- step 1: exclusions ---------------------------------------------------------------------

def ecmo_at_onset(st: Study) -> DataFrame:
    """Encounters whose first venoarterial ECMO record is at or before start + buffer."""
    first_va = (
        st.table("ecmo_mcs").where(category_is("device_category", "va_ecmo"))
        .groupBy("hospitalization_id").agg(F.min("recorded_dttm").alias("first_va"))
    )
    return (
        _base_stays(st).join(first_va, "hospitalization_id")
        .groupBy("encounter_block", "mv_start_dttm").agg(F.min("first_va").alias("first_va"))
        .where(F.col("first_va") <= plus_hours("mv_start_dttm", st.params.ecmo_buffer_h))
        .select("encounter_block")
    )


def trach_at_onset(st: Study) -> DataFrame:
    """Encounters with a tracheostomy record in [start, start + window], closed at both ends."""
    trach = (
        st.table("respiratory_support").where(F.col("tracheostomy") == 1)
        .select("hospitalization_id", "recorded_dttm")
    )
    return (
        trach.join(_base_stays(st), "hospitalization_id")
        .where(F.col("recorded_dttm").between(F.col("mv_start_dttm"),
                                              plus_hours("mv_start_dttm", st.params.trach_window_h)))
        .select("encounter_block").distinct()
    )


def dni_before_ventilation(st: Study) -> DataFrame:
    """Encounters whose latest code status in [admission, start] rules out intubation, by default
    by containing 'dni' (such an order wins ties)."""
    base = adult_base_cohort(st).select("encounter_block", "patient_id", "admission_dttm", "mv_start_dttm")
    status = st.table("code_status").select("patient_id", "start_dttm", "code_status_category")
    text = F.coalesce(F.lower("code_status_category"), F.lit(""))
    is_dni = reduce(or_, (text.contains(term) for term in st.params.no_intubation_terms), F.lit(False))
    return (
        status.join(base, "patient_id")
        .where(F.col("start_dttm").between(F.col("admission_dttm"), F.col("mv_start_dttm")))
        .groupBy("encounter_block").agg(F.max(F.struct(F.col("start_dttm"), is_dni.alias("dni"))).alias("latest"))
        .where(F.col("latest.dni"))
        .select("encounter_block")
    )


def diagnosis_flags(st: Study) -> DataFrame:
    """Present-on-admission cardiac arrest (I46) and anoxic injury (G931) flags, overall and primary."""
    d = st.table("hospital_diagnosis")
    poa = F.lit(True) if st.params.diagnosis_rule == "any" else is_one("poa_present")
    primary = is_one("diagnosis_primary")
    ca = code_has_prefix("diagnosis_code", "I46") & poa
    an = code_has_prefix("diagnosis_code", "G931") & poa
    flag = lambda cond: F.max(F.when(cond, 1).otherwise(0))
    per_stay = d.groupBy("hospitalization_id").agg(
        flag(ca).alias("cardiac_arrest"), flag(ca & primary).alias("cardiac_arrest_primary"),
        flag(an).alias("anoxic_injury"), flag(an & primary).alias("anoxic_injury_primary"),
    )
    cols = ["cardiac_arrest", "cardiac_arrest_primary", "anoxic_injury", "anoxic_injury_primary"]
    return (
        per_stay.join(_base_stays(st), "hospitalization_id")
        .groupBy("encounter_block").agg(*[F.max(c).cast("int").alias(c) for c in cols])
    )


# The steps behind the exclusions, each of which a study may build once and share.
REASONS = {"ecmo_onset": ecmo_at_onset, "trach_onset": trach_at_onset, "dni": dni_before_ventilation, "diagnoses": diagnosis_flags}


def store_reasons(st: Study) -> None:
    """Compute every exclusion reason once, for studies that change only some of them."""
    for name, find in REASONS.items():
        st.memo(name, lambda: find(st))


EXCLUSIONS = ("ecmo_onset", "trach_onset", "dni", "cardiac_arrest", "anoxic_injury")


def exclusion_flags(st: Study) -> DataFrame:
    """One row per base-cohort encounter with a 0/1 flag per exclusion reason and primary-coded diagnosis."""
    def build():
        base = adult_base_cohort(st).select("encounter_block")
        found = {name: find(st) if st.known(name) is None else st.known(name) for name, find in REASONS.items()}
        for name in EXCLUSIONS[:3]:
            base = base.join(found[name].withColumn(name, F.lit(1)), "encounter_block", "left")
        flags = base.join(found["diagnoses"], "encounter_block", "left").na.fill(0)
        coded = "_primary" if st.params.diagnosis_rule == "primary" else ""
        return flags.withColumn("excluded", F.greatest(*EXCLUSIONS[:3], *(f"{d}{coded}" for d in EXCLUSIONS[3:])))
    return st.memo("exclusion_flags", build)


def excluded_encounters(st: Study) -> DataFrame:
    """Encounters with at least one of the five exclusion reasons."""
    return exclusion_flags(st).where("excluded = 1").select("encounter_block")


def cohort_attrition(st: Study) -> DataFrame:
    """Counts at each cohort step, as ``(step, n)``; reasons overlap."""
    steps = {f"{r}_excluded": F.sum(r) for r in EXCLUSIONS[:4]} | {"cardiac_arrest_primary": F.sum("cardiac_arrest_primary"), "anoxic_injury_excluded": F.sum("anoxic_injury"),
             "anoxic_injury_primary": F.sum("anoxic_injury_primary"), "excluded_any": F.sum("excluded"), "final": F.sum(1 - F.col("excluded"))}
    counts = exclusion_flags(st).agg(F.count("*").alias("adult"), *(F.coalesce(n, F.lit(0)).alias(step) for step, n in steps.items())) \
        .crossJoin(first_icu_ventilation(st).agg(F.count("*").alias("indexed")))             # two single rows
    rows = [F.struct(F.lit(step).alias("step"), F.col(step).cast("long").alias("n")) for step in ("indexed", "adult", *steps)]
    return counts.select(F.inline(F.array(*rows)))


# --- step 2: censoring, liberation, score ------------------------------------------------

def _censoring(st: Study) -> F.Column:
    """End of an encounter's observation: the window's end or discharge."""
    return F.least(plus_days("mv_start_dttm", st.params.horizon_days), "discharge_dttm").alias("censor_dttm")


def cohort_core(st: Study) -> DataFrame:
    """Base cohort minus exclusions, with window end, death in window, censoring and death day."""
    def build():
        p = st.params
        return (
            adult_base_cohort(st).join(excluded_encounters(st), "encounter_block", "left_anti")
            .withColumn("window_end_dttm", plus_days("mv_start_dttm", p.horizon_days))
            .withColumn("died_in_window", F.coalesce(F.col("death_dttm") <= F.col("window_end_dttm"), F.lit(False)))
            .withColumn("censor_dttm", _censoring(st))
            .withColumn("last_trackable_day",
                        (floor_div(us("censor_dttm") - us("mv_start_dttm"), DAY_US) + 1).cast("int"))
            .withColumn("death_day",
                        (F.datediff(local_date("death_dttm", p.tz), local_date("mv_start_dttm", p.tz)) + 1).cast("int"))
        )
    return st.memo("cohort_core", build)


def cohort_encounter_map(st: Study) -> DataFrame:
    """Member stays of the encounters that survive every exclusion."""
    return stitch_encounters(st).join(cohort_core(st).select("encounter_block"), "encounter_block", "left_semi") \
        .select("hospitalization_id", "encounter_block")


def cohort_stays(st: Study) -> DataFrame:
    """Cohort member stays with the encounter's index and censoring times (one row per stay)."""
    return stitch_encounters(st).join(
        cohort_core(st).select("encounter_block", "mv_start_dttm", "censor_dttm"), "encounter_block")


def censor_window(st: Study) -> DataFrame:
    return cohort_core(st).select("encounter_block", "window_end_dttm", "died_in_window", "censor_dttm",
                                  "last_trackable_day")


def death_day(st: Study) -> DataFrame:
    return cohort_core(st).select("encounter_block", "death_day")


def classify_support(st: Study) -> DataFrame:
    """Every respiratory record labelled ON or OFF invasive support."""
    p = st.params
    return st.table("respiratory_support").select(
        "hospitalization_id", "recorded_dttm", "device_category", "tracheostomy",
        support_state("device_category", "tracheostomy", p.off_devices, p.niv_devices).alias("state"))


def _observed(st: Study, stays: DataFrame) -> DataFrame:
    """Respiratory records of some stays with start <= time <= censor, with their support state."""
    return (
        classify_support(st).join(stays, "hospitalization_id")
        .where(F.col("recorded_dttm").between(F.col("mv_start_dttm"), F.col("censor_dttm")))
        .select("encounter_block", "hospitalization_id", "recorded_dttm", "device_category", "tracheostomy",
                "state")
    )


def records_in_window(st: Study) -> DataFrame:
    """Respiratory records of cohort stays with start <= time <= censor, with their support state."""
    return st.memo("records_in_window", lambda: _observed(st, cohort_stays(st)))


def _liberation(records: DataFrame) -> DataFrame:
    return final_run_start(records, "encounter_block", "recorded_dttm", F.col("state") != F.lit(ON), "liberated_dttm")


def base_liberation(st: Study) -> DataFrame:
    """Final liberation of every base-cohort encounter, excluded or not.

    Exclusions never change it, so a study that compares them builds it once for all of them.
    """
    def build():
        base = adult_base_cohort(st).select("encounter_block", "mv_start_dttm", _censoring(st))
        return _liberation(_observed(st, stitch_encounters(st).join(base, "encounter_block")))
    return st.memo("base_liberation", build)


def final_liberation(st: Study) -> DataFrame:
    """Start of the final run of OFF records in the window that no later ON record interrupts."""
    run = st.known("base_liberation")
    if run is None:
        run = _liberation(records_in_window(st))
    return (
        cohort_core(st).select("encounter_block").join(run, "encounter_block", "left")
        .withColumn("liberation_confirmed", F.col("liberated_dttm").isNotNull())
    )


def support_episodes(st: Study) -> DataFrame:
    """Every spell on and off invasive support between ventilation start and censoring, in order.

    A spell lasts until the next one begins, the last until censoring; there is
    no minimum duration.  So reintubations are the ON spells after the first,
    and ventilator hours the sum over ON spells.
    """
    runs = state_runs(records_in_window(st), "encounter_block", "recorded_dttm", F.col("state") == ON, st.params.asof_bucket_h)
    end = F.coalesce("next_start", "censor_dttm")
    return runs.join(cohort_core(st).select("encounter_block", "censor_dttm"), "encounter_block").select(
        "encounter_block", F.col("run_no").alias("episode_no"), F.when(F.col("is_on"), ON).otherwise(OFF).alias("state"),
        F.col("run_start").alias("start_dttm"), end.alias("end_dttm"), ((us(end) - us("run_start")) / HOUR_US).alias("hours"))


def _score(died: F.Column, confirmed: F.Column, t0: str, liberated: str, horizon: int) -> F.Column:
    x = F.least(floor_div(us(liberated) - us(t0), DAY_US), F.lit(horizon))
    return F.when(died | ~confirmed, F.lit(0)).otherwise(F.greatest(F.lit(0), F.lit(horizon) - x)).cast("int")


COHORT_COLUMNS = ["encounter_block", "patient_id", "hospitalization_ids", "mv_start_dttm", "age_at_admission",
                  "admission_dttm", "discharge_dttm", "discharge_category", "death_dttm", "died_in_window",
                  "censor_dttm", "last_trackable_day", "death_day", "liberated_dttm", "liberation_confirmed", "vfd28"]


def cohort(st: Study) -> DataFrame:
    """Scored cohort, including the window end that the written file leaves out."""
    def build():
        confirmed, hold = F.col("liberation_confirmed"), st.params.liberation_hold_h
        scores = confirmed & (us("censor_dttm") - us("liberated_dttm") > int(hold * HOUR_US)) if hold else confirmed
        return (
            cohort_core(st).join(final_liberation(st), "encounter_block", "left")
            .withColumn("vfd28", _score(F.col("died_in_window"), scores, "mv_start_dttm",
                                        "liberated_dttm", st.params.horizon_days))
            .select(*COHORT_COLUMNS, "window_end_dttm")
        )
    return st.memo("cohort", build)


def cohort_outcomes(st: Study) -> DataFrame:
    """One scored row per eligible ventilated encounter."""
    return cohort(st).select(*COHORT_COLUMNS)


def ventilator_free_days(st: Study) -> DataFrame:
    return cohort(st).select("encounter_block", "vfd28")


def outcome_distribution(st: Study) -> DataFrame:
    """One-row distribution of ventilator-free days with death and liberation counts."""
    v = F.col("vfd28").cast("double")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return cohort(st).agg(
        F.count("vfd28").alias("vfd28_count"),
        F.avg(v).alias("vfd28_mean"),
        F.stddev_samp(v).alias("vfd28_std"),
        F.min(v).alias("vfd28_min"),
        q.alias("__q"),
        F.max(v).alias("vfd28_max"),
        F.avg(F.when(F.col("vfd28") == 0, 1.0).otherwise(0.0)).alias("vfd28_prop_0"),
        F.avg(F.when(F.col("vfd28") == st.params.horizon_days, 1.0).otherwise(0.0)).alias("vfd28_prop_28"),
        F.count(F.when(F.col("died_in_window"), 1)).alias("n_died_in_window"),
        F.count(F.when(F.col("liberation_confirmed"), 1)).alias("n_liberation_confirmed"),
    ).select(
        F.col("vfd28_count").cast("long").alias("vfd28_count"), "vfd28_mean", "vfd28_std", "vfd28_min",
        F.col("__q")[0].alias("vfd28_25pct"), F.col("__q")[1].alias("vfd28_50pct"), F.col("__q")[2].alias("vfd28_75pct"),
        "vfd28_max", "vfd28_prop_0", "vfd28_prop_28",
        F.col("n_died_in_window").cast("long").alias("n_died_in_window"),
        F.col("n_liberation_confirmed").cast("long").alias("n_liberation_confirmed"),
    )
