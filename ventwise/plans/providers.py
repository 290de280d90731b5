"""Clinician attribution: initiating providers, the volume floor, rosters and daily pools.

Attribution rows are sparse ``(stay, date, hour, provider)`` records.  A
provider is *eligible* after initiating ventilation for enough distinct
encounters across all sites and years.  Eligible records are then located at
the hospital and unit of their stay at that hour (as-of the ADT entries of
that stay) to build yearly rosters and daily pools: per unit type at academic
sites, pooled at community sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.functions.support import order_report
from ventwise.functions.time import local_date, local_year, wall_clock_instant
from ventwise.operators.asof import asof_join
from ventwise.plans.cohort import LOCATION_COLS, first_icu_ventilation, stitch_encounters
from ventwise.plans.study import Study

ROSTER_SITE_TYPES = ("academic", "community")   # case-sensitive
MISSING_HOSPITAL = "Missing"                    # sentinel hospital id of unknown sites


def stratum(type_col: str = "hospital_type", unit_col: str = "location_type") -> F.Column:
    """Unit type at academic sites; NULL (pooled) elsewhere."""
    return F.when(F.col(type_col) == "academic", F.col(unit_col))


def provider_timestamps(st: Study) -> DataFrame:
    """Timed attribution records; rows without a provider are dropped."""
    return st.memo("provider_timestamps", lambda: (
        st.table("provider").where(F.col("prov_npi").isNotNull())
        .select("hospitalization_id",
                wall_clock_instant("recorded_date", "recorded_hour", st.params.tz).alias("recorded_dttm"),
                "prov_npi")
    ))


def initiating_provider(st: Study) -> DataFrame:
    """Latest provider attributed at or before ventilation start, for every indexed encounter."""
    def build():
        index = first_icu_ventilation(st)
        records = (
            provider_timestamps(st).where(F.col("recorded_dttm").isNotNull())
            .join(stitch_encounters(st), "hospitalization_id")
            .join(index, "encounter_block")
            .where(F.col("recorded_dttm") <= F.col("mv_start_dttm"))
        )
        latest = records.groupBy("encounter_block").agg(
            F.max_by("prov_npi", F.struct("recorded_dttm", "prov_npi")).alias("prov_npi"))
        return index.select("encounter_block").join(latest, "encounter_block", "left")
    return st.memo("initiating_provider", build)


def eligible_providers(st: Study) -> DataFrame:
    """Providers with at least ``min_initiations`` distinct initiated encounters."""
    return st.memo("eligible_providers", lambda: (
        initiating_provider(st).where(F.col("prov_npi").isNotNull())
        .groupBy("prov_npi").agg(F.countDistinct("encounter_block").alias("n_initiations"))
        .where(F.col("n_initiations") >= st.params.min_initiations)
    ))


def eligible_provider_records(st: Study) -> DataFrame:
    """Timed records of eligible providers, with the encounter of their stay (NULL if unknown)."""
    return st.memo("eligible_provider_records", lambda: (
        provider_timestamps(st)
        .join(eligible_providers(st).select("prov_npi"), "prov_npi", "left_semi")
        .join(stitch_encounters(st), "hospitalization_id", "left")
        .select("hospitalization_id", "encounter_block", "recorded_dttm", "prov_npi")
    ))


def provider_locations(st: Study) -> DataFrame:
    """Eligible records located at their stay's hospital and unit; academic and community sites only."""
    def build():
        records = eligible_provider_records(st).where(F.col("recorded_dttm").isNotNull()).drop("encounter_block")
        adt = st.table("adt").select("hospitalization_id", "in_dttm", *LOCATION_COLS)
        located = asof_join(records, adt, "hospitalization_id", "recorded_dttm", "in_dttm", LOCATION_COLS,
                            how="inner", bucket_hours=st.params.asof_bucket_h)
        return (
            located.where(F.col("hospital_type").isin(*ROSTER_SITE_TYPES)
                          & F.col("hospital_id").isNotNull() & (F.col("hospital_id") != MISSING_HOSPITAL))
            .select("hospitalization_id", "recorded_dttm", "prov_npi", "hospital_id", "hospital_type",
                    "location_type")
        )
    return st.memo("provider_locations", build)


def roster_groups(st: Study) -> DataFrame:
    """Distinct eligible providers per record year, hospital and stratum (unordered)."""
    def build():
        distinct = (
            provider_locations(st)
            .select(local_year("recorded_dttm", st.params.tz).alias("year"), "hospital_id", "hospital_type",
                    stratum().alias("location_type"), "prov_npi")
            .distinct()
        )
        return (
            distinct.groupBy("year", "hospital_id", "hospital_type", "location_type")
            .agg(F.sort_array(F.collect_list("prov_npi")).alias("prov_npi_list"),
                 F.count("*").cast("long").alias("prov_npi_count"))
        )
    return st.memo("roster_groups", build)


def provider_roster(st: Study) -> DataFrame:
    """The roster ordered by year, hospital and unit, NULLs last, as it is published."""
    return order_report(roster_groups(st), ["year", "hospital_id", "location_type"])


def approx_provider_roster_counts(st: Study) -> DataFrame:
    """Roster sizes from mergeable HLL sketches: cheap to re-combine across site-years."""
    return (
        provider_locations(st)
        .select(local_year("recorded_dttm", st.params.tz).alias("year"), "hospital_id", "hospital_type",
                stratum().alias("location_type"), "prov_npi")
        .groupBy("year", "hospital_id", "hospital_type", "location_type")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("prov_npi", 12)).cast("long").alias("approx_prov_npi_count"))
    )


def provider_daily_pool(st: Study) -> DataFrame:
    """Distinct eligible providers seen per local calendar date, hospital and stratum."""
    return st.memo("provider_daily_pool", lambda: (
        provider_locations(st)
        .select(local_date("recorded_dttm", st.params.tz).alias("calendar_date"), "hospital_id", "hospital_type",
                stratum().alias("location_type"), "prov_npi")
        .groupBy("calendar_date", "hospital_id", "hospital_type", "location_type")
        .agg(F.countDistinct("prov_npi").cast("long").alias("n_providers_that_day"))
    ))


def provider_pool_distribution(st: Study) -> DataFrame:
    """Row count and exact quartiles of the daily pool sizes."""
    q = F.percentile(F.col("n_providers_that_day").cast("double"), F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)))
    return provider_daily_pool(st).agg(F.count("*").cast("long").alias("n_provider_daily_rows"), q.alias("__q")) \
        .select("n_provider_daily_rows", F.col("__q")[0].alias("providers_per_day_median"),
                F.col("__q")[1].alias("providers_per_day_25pct"), F.col("__q")[2].alias("providers_per_day_75pct"))
