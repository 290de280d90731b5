"""How the cohort's result moves over time and under other rules.

The liberation curve keeps the three ways a ventilated encounter can end apart; the rule
comparison scores the cohort again under each alternative that a study team may choose.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventwise.functions.time import DAY_US, floor_div, us
from ventwise.plans.cohort import REASONS, base_liberation, cohort, store_reasons
from ventwise.plans.study import Study

# Steps that a change of exclusion rules leaves as they are, and those that a change of scoring does.
BEFORE_EXCLUSIONS = ("encounter_map", "first_icu_ventilation", "encounter_rollup", "adult_base_cohort", "base_liberation")
BEFORE_SCORING = (*BEFORE_EXCLUSIONS, "exclusion_flags", "cohort_core", "records_in_window")


def _all_but(reason: str) -> tuple[str, ...]:
    """Steps that stay as they are when the rule of one exclusion reason changes."""
    return (*BEFORE_EXCLUSIONS, *(r for r in REASONS if r != reason))


# Alternative rules: changed parameters and the steps to share with the default study.
SCENARIOS: dict[str, tuple[dict, tuple[str, ...]]] = {
    "any_diagnosis": ({"diagnosis_rule": "any"}, _all_but("diagnoses")),
    "primary_diagnosis": ({"diagnosis_rule": "primary"}, _all_but("diagnoses")),
    "comfort_care": ({"no_intubation_terms": ("dni", "comfort")}, _all_but("dni")),
    "ecmo_24h": ({"ecmo_buffer_h": 24.0}, _all_but("ecmo_onset")),
    "stitch_24h": ({"stitch_gap_h": 24.0}, ()),
    "sustained_48h": ({"liberation_hold_h": 48.0}, BEFORE_SCORING),
}


def liberation_curve(st: Study) -> DataFrame:
    """Per day, the share of the cohort liberated, dead or still supported by then.

    Death competes with liberation, and discharge on support is loss to follow-up, so the shares
    are cumulative incidences (Aalen-Johansen).  All days of the horizon are listed.
    """
    horizon = st.params.horizon_days
    liberated = F.col("liberated_dttm").isNotNull() & ~F.col("died_in_window")
    day = F.when(F.col("died_in_window"), F.col("death_day")) \
        .when(liberated, floor_div(us("liberated_dttm") - us("mv_start_dttm"), DAY_US) + 1).otherwise(F.col("last_trackable_day"))
    ends = cohort(st).groupBy(F.least(F.greatest(day, F.lit(1)), F.lit(horizon)).cast("int").alias("day")).agg(
        F.count_if(liberated).alias("n_liberated"), F.count_if("died_in_window").alias("n_died"), F.count("*").alias("n_ended"))
    days = st.spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("day")).join(ends, "day", "left").na.fill(0)
    # From here on there is one row per day of the horizon, so one task holds them all.
    so_far, onwards = Window.orderBy("day"), Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    share = lambda n: F.when(F.col("n_at_risk") > 0, F.col(n) / F.col("n_at_risk")).otherwise(0.0)
    days = days.withColumn("n_at_risk", F.sum("n_ended").over(onwards)).withColumn("ended", share("n_liberated") + share("n_died"))
    days = days.withColumn("still_supported", F.product(1 - F.col("ended")).over(so_far))
    days = days.withColumn("before", F.lag("still_supported", 1, 1.0).over(so_far))
    return days.select(
        "day", "n_at_risk", "n_liberated", "n_died", (F.col("n_ended") - F.col("n_liberated") - F.col("n_died")).alias("n_censored"), "still_supported",
        F.sum(F.col("before") * share("n_liberated")).over(so_far).alias("cum_liberated"),
        F.sum(F.col("before") * share("n_died")).over(so_far).alias("cum_died"))


def rule_sensitivity(st: Study) -> DataFrame:
    """Cohort size and ventilator-free days under each alternative rule, beside the default rules.

    ``n_entered`` and ``n_left`` count encounters that only the alternative or only the default
    cohort holds, ``n_rescored`` those in both whose score differs.
    """
    scored = lambda s: cohort(s).select("encounter_block", "vfd28")
    base_liberation(st)                                   # these are built first, so that all cohorts below share them
    store_reasons(st)
    default = scored(st)
    cohorts = {"default": default} | {name: scored(st.with_params(keep, **changes)) for name, (changes, keep) in SCENARIOS.items()}
    rows = reduce(DataFrame.unionByName, (c.withColumn("scenario", F.lit(name)) for name, c in cohorts.items()))
    v = F.col("vfd28").cast("double")
    found = rows.join(default.withColumnRenamed("vfd28", "before"), "encounter_block", "left").groupBy("scenario").agg(
        F.count("*").alias("n_encounters"), F.avg(v).alias("vfd28_mean"), F.percentile(v, F.lit(0.5)).alias("vfd28_median"),
        F.count("before").alias("n_both"), F.count_if(F.col("vfd28") != F.col("before")).alias("n_rescored"))
    names = st.spark.createDataFrame([(name,) for name in cohorts], "scenario string")
    size = default.agg(F.count("*").alias("n_default"))                                     # a single row
    return names.join(found, "scenario", "left").na.fill(0, ["n_encounters", "n_both", "n_rescored"]).crossJoin(size).select(
        "scenario", "n_encounters", "vfd28_mean", "vfd28_median", (F.col("n_encounters") - F.col("n_both")).alias("n_entered"),
        (F.col("n_default") - F.col("n_both")).alias("n_left"), "n_rescored")
