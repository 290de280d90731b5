"""Care-practice indicators over at-risk landmark days.

Measurements are re-keyed to cohort encounters, tagged with the landmark day
whose half-open 24-hour interval contains them (an integer bucket, so there is
no range-join fan-out), reduced per ``(encounter, day)`` with partial
aggregation and only then joined to the at-risk days.  Each practice has a
table of the days it applies to, with ``delivered``, and an indicator that
pools them into one ``(n_applicable, n_delivered)`` row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.functions.support import flag_small_cells, select_observations
from ventwise.operators.asof import asof_join
from ventwise.operators.intervals import bucket_by_day
from ventwise.plans.cohort import cohort, cohort_encounter_map
from ventwise.plans.landmarks import at_risk_days
from ventwise.plans.study import Study

INDICATORS = ("proning", "lpv_first_24h", "lpv_subsequent_days", "hypoglycemia_avoidance")


def _anchored_stays(st: Study) -> DataFrame:
    """Cohort member stays with their encounter's ventilation start."""
    return cohort_encounter_map(st).join(cohort(st).select("encounter_block", "mv_start_dttm"), "encounter_block")


def _by_day(st: Study, events: DataFrame, ts_col: str) -> DataFrame:
    """Stay-level events keyed to their cohort encounter and landmark day (1..horizon)."""
    return bucket_by_day(events.join(_anchored_stays(st), "hospitalization_id"), ts_col, "mv_start_dttm",
                         st.params.horizon_days)


def ventilator_settings(st: Study) -> DataFrame:
    """FiO2 and preferred PEEP and tidal volume (observed over set) of every cohort device record."""
    return st.memo("ventilator_settings", lambda: (
        st.table("respiratory_support").join(cohort_encounter_map(st), "hospitalization_id")
        .select("encounter_block", "recorded_dttm", "fio2_set",
                F.coalesce("peep_obs", "peep_set").alias("peep"),
                F.coalesce("tidal_volume_obs", "tidal_volume_set").alias("tidal_volume"))
    ))


def pf_ratio(st: Study) -> DataFrame:
    """PaO2 / FiO2 for every arterial oxygen result, from the settings row in force at the draw."""
    def build():
        pao2 = (
            select_observations(st.table("labs"), "lab_category", st.params.po2_category, "lab_value_numeric")
            .where(F.col("lab_collect_dttm").isNotNull())
            .join(cohort_encounter_map(st), "hospitalization_id")
            .select("encounter_block", "lab_collect_dttm", "lab_value_numeric")
        )
        settings = ventilator_settings(st).select("encounter_block", "recorded_dttm", "fio2_set", "peep")
        matched = asof_join(pao2, settings, "encounter_block", "lab_collect_dttm", "recorded_dttm",
                            ["fio2_set", "peep"], bucket_hours=st.params.asof_bucket_h)
        return matched.select(
            "encounter_block", "lab_collect_dttm",
            F.try_divide(F.col("lab_value_numeric"), F.nullif(F.col("fio2_set"), F.lit(0.0))).alias("pf_ratio"),
            "peep")
    return st.memo("pf_ratio", build)


def predicted_body_weight(st: Study) -> DataFrame:
    """Median height, sex and Devine predicted body weight per cohort encounter (not clamped)."""
    def build():
        heights = (
            select_observations(st.table("vitals"), "vital_category", st.params.height_category, "vital_value")
            .join(cohort_encounter_map(st), "hospitalization_id")
            .groupBy("encounter_block").agg(F.percentile(F.col("vital_value"), F.lit(0.5)).alias("height_cm"))
        )
        sex = st.table("patient").select("patient_id", "sex_category")
        inches_over_5ft = F.col("height_cm") / 2.54 - 60
        sex_l = F.lower("sex_category")
        pbw = (F.when(F.col("height_cm").isNull(), F.lit(None))
               .when(sex_l == "male", 50.0 + 2.3 * inches_over_5ft)
               .when(sex_l == "female", 45.5 + 2.3 * inches_over_5ft))
        return (
            cohort(st).select("encounter_block", "patient_id")
            .join(sex, "patient_id", "left").join(heights, "encounter_block", "left")
            .select("encounter_block", F.col("height_cm").cast("double").alias("height_cm"), "sex_category",
                    pbw.cast("double").alias("pbw_kg"))
        )
    return st.memo("predicted_body_weight", build)


def worst_oxygenation_by_day(st: Study) -> DataFrame:
    """Lowest P/F ratio of each at-risk day and the PEEP of the lowest reading that has one."""
    def build():
        pf = pf_ratio(st).where(F.col("pf_ratio").isNotNull()) \
            .join(cohort(st).select("encounter_block", "mv_start_dttm"), "encounter_block")
        pf = bucket_by_day(pf, "lab_collect_dttm", "mv_start_dttm", st.params.horizon_days)
        peep_order = F.when(F.col("peep").isNotNull(), F.struct("pf_ratio", "lab_collect_dttm", "peep"))
        per_day = pf.groupBy("encounter_block", "day").agg(
            F.min("pf_ratio").alias("worst_pf"), F.min_by("peep", peep_order).alias("peep_at_worst_pf"))
        return per_day.join(at_risk_days(st).select("encounter_block", "day"), ["encounter_block", "day"])
    return st.memo("worst_oxygenation_by_day", build)


def latest_tidal_volume_by_day(st: Study) -> DataFrame:
    """Last non-NULL tidal volume inside each at-risk day (greatest volume on equal times)."""
    def build():
        # Days are found in the join that finds the encounter, so only records of days 1 to horizon are shuffled again.
        tv = _by_day(st, st.table("respiratory_support").select(
            "hospitalization_id", "recorded_dttm", F.coalesce("tidal_volume_obs", "tidal_volume_set").alias("tidal_volume"))
            .where(F.col("tidal_volume").isNotNull()), "recorded_dttm")
        per_day = tv.groupBy("encounter_block", "day").agg(
            F.max_by("tidal_volume", F.struct("recorded_dttm", "tidal_volume")).alias("tidal_volume"))
        return per_day.join(at_risk_days(st).select("encounter_block", "day"), ["encounter_block", "day"])
    return st.memo("latest_tidal_volume_by_day", build)


def labs_by_landmark_day(st: Study) -> DataFrame:
    """Lab results of cohort stays falling inside an at-risk landmark day; repeats kept."""
    labs = st.table("labs").where(F.col("lab_collect_dttm").isNotNull()) \
        .select("hospitalization_id", "lab_category", "lab_value_numeric", "lab_collect_dttm")
    return _by_day(st, labs, "lab_collect_dttm") \
        .join(at_risk_days(st).select("encounter_block", "day"), ["encounter_block", "day"]) \
        .select("encounter_block", "day", "lab_category", "lab_value_numeric", "lab_collect_dttm")


def _applicable(df: DataFrame, delivered: F.Column) -> DataFrame:
    return df.select("encounter_block", "day", F.coalesce(delivered, F.lit(False)).alias("delivered"))


def proning_days(st: Study) -> DataFrame:
    """Severe-hypoxaemia at-risk days; delivered with any prone position event that day."""
    p = st.params
    applicable = worst_oxygenation_by_day(st).where(
        (F.col("worst_pf") <= p.pf_max) & (F.col("peep_at_worst_pf") >= p.peep_min))
    prone = select_observations(st.table("patient_position"), "position_category", p.prone_category) \
        .select("hospitalization_id", "recorded_dttm")
    prone_days = _by_day(st, prone, "recorded_dttm").select("encounter_block", "day").distinct() \
        .withColumn("__prone", F.lit(True))
    return _applicable(applicable.join(prone_days, ["encounter_block", "day"], "left"), F.col("__prone"))


def lung_protective_days(st: Study) -> DataFrame:
    """At-risk days with a tidal volume and a predicted body weight; delivered within target x weight."""
    if (days := st.known("lung_protective_days")) is not None:
        return days
    pbw = predicted_body_weight(st).where(F.col("pbw_kg").isNotNull()).select("encounter_block", "pbw_kg")
    return _applicable(latest_tidal_volume_by_day(st).join(pbw, "encounter_block"),
                       F.col("tidal_volume") <= F.lit(st.params.lpv_target_ml_per_kg) * F.col("pbw_kg"))


def store_lung_protective_days(st: Study) -> DataFrame:
    """Compute the days once for studies that read both the first and the later ones."""
    return st.memo("lung_protective_days", lambda: lung_protective_days(st))


def hypoglycemia_days(st: Study) -> DataFrame:
    """Every at-risk day; delivered without any glucose result below the threshold."""
    p = st.params
    low = select_observations(st.table("labs"), "lab_category", p.glucose_category, "lab_value_numeric").where(
        (F.col("lab_value_numeric") < p.hypoglycemia_mgdl) & F.col("lab_collect_dttm").isNotNull()
    ).select("hospitalization_id", "lab_collect_dttm")
    low_days = _by_day(st, low, "lab_collect_dttm").select("encounter_block", "day").distinct() \
        .withColumn("__low", F.lit(True))
    days = at_risk_days(st).select("encounter_block", "day").join(low_days, ["encounter_block", "day"], "left")
    return _applicable(days, F.col("__low").isNull())


def practice_days(st: Study) -> dict[str, DataFrame]:
    """The days that each of the four practices applies to, by indicator name."""
    lpv = store_lung_protective_days(st)
    return dict(zip(INDICATORS, (proning_days(st), lpv.where("day = 1"), lpv.where("day >= 2"), hypoglycemia_days(st))))


def _counts(days: DataFrame) -> DataFrame:
    return days.agg(F.count("*").alias("n_applicable"), F.count_if("delivered").alias("n_delivered"))


def proning_indicator(st: Study) -> DataFrame:
    """Severe-hypoxaemia at-risk days, and those with any prone position event that day."""
    return _counts(proning_days(st))


def lpv_first_24h(st: Study) -> DataFrame:
    """Encounters at risk on day 1 whose latest day-one tidal volume is within target x PBW."""
    return _counts(lung_protective_days(st).where("day = 1"))


def lpv_subsequent_days(st: Study) -> DataFrame:
    """At-risk days from day 2 whose latest tidal volume is within target x PBW."""
    return _counts(lung_protective_days(st).where("day >= 2"))


def hypoglycemia_avoidance(st: Study) -> DataFrame:
    """At-risk days, and those without any glucose result below the threshold."""
    return _counts(hypoglycemia_days(st))


def ebp_indicators(st: Study) -> DataFrame:
    """The four pooled indicators with rate and small-cell flag; values are never masked."""
    store_lung_protective_days(st)
    parts = [proning_indicator(st), lpv_first_24h(st), lpv_subsequent_days(st), hypoglycemia_avoidance(st)]
    out = None
    for i, (name, df) in enumerate(zip(INDICATORS, parts)):
        row = df.select(F.lit(name).alias("indicator"), F.lit(i).alias("__i"), "n_applicable", "n_delivered")
        out = row if out is None else out.unionByName(row)
    return out.orderBy("__i").select(
        "indicator", "n_applicable", "n_delivered",
        F.try_divide(F.col("n_delivered").cast("double"), F.col("n_applicable").cast("double")).alias("rate"),
        flag_small_cells("n_applicable", st.params.small_cell).alias("suppressed_lt10"))


def lab_category_audit(st: Study) -> DataFrame:
    """Lab categories that could be oxygen or glucose results, as spelled in the source."""
    cats = st.table("labs").select("lab_category").where(F.col("lab_category").isNotNull()).distinct()
    low = F.lower("lab_category")
    oxygen = cats.where(low.contains("o2")).select(F.lit("oxygen").alias("audit"), "lab_category")
    glucose = cats.where(low.contains("glucose")).select(F.lit("glucose").alias("audit"), "lab_category")
    return oxygen.unionByName(glucose)
