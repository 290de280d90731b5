"""Runnable jobs: one function per result, each taking a session and a site data folder.

Every job loads the site's tables from ``data_dir`` (checking all required
tables and columns first) and returns a DataFrame.  Intermediates that several
steps read are computed and stored while the job builds its plan; the result
itself is computed when an action asks for it.  Pass a
:class:`~ventwise.plans.study.StudyParams` to change thresholds or the site
time zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwise.plans import cohort as C
from ventwise.plans import indicators as I
from ventwise.plans import landmarks as L
from ventwise.plans import pooling, power, refresh
from ventwise.plans import providers as P
from ventwise.plans import reports as R
from ventwise.plans import sensitivity
from ventwise.plans import variation as V
from ventwise.plans.study import Study, StudyParams, shared_folder
from ventwise.sources import repair, sinks
from ventwise.sources.tables import TableSource, import_report, validate_tables as _validate
from ventwise.streaming import support_state as S


def study(spark: SparkSession, data_dir: str, params: StudyParams | None = None, file_type: str = "parquet") -> Study:
    return Study.from_directory(spark, data_dir, file_type, params)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by the session's checkpoint setting."""
    d = shared_folder(spark)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return d


def new_folder(spark: SparkSession, label: str) -> str:
    """A name for a new folder in the cluster-wide one."""
    return f"{shared_work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


# --- inputs -----------------------------------------------------------------------------------

def validate_tables(spark: SparkSession, data_dir: str, file_type: str = "parquet") -> DataFrame:
    return _validate(spark, TableSource(data_dir, file_type))


def text_import_report(spark: SparkSession, csv_dir: str, tz: str = "UTC") -> DataFrame:
    """Per table and column of a text export: values read, fields that could not be read, and the period covered."""
    return import_report(spark, TableSource(csv_dir, "csv", tz))


def ingest_csv_tables(spark: SparkSession, csv_dir: str, tz: str = "UTC") -> DataFrame:
    """Load the eleven tables from headed text files; one row per table with what was and was not read."""
    return text_import_report(spark, csv_dir, tz).groupBy("table_name").agg(
        F.max("n_rows").alias("n_rows"), F.count("*").alias("n_columns"), F.sum("n_filled").alias("n_filled"), F.sum("n_unreadable").alias("n_unreadable"))


def repair_tables(spark: SparkSession, data_dir: str, folder: str | None = None, file_type: str = "parquet", tz: str = "UTC") -> DataFrame:
    """Write the repaired tables to a new folder, by default in the shared one; one row per table with what was done to it."""
    return repair.repair_tables(spark, TableSource(data_dir, file_type, tz), folder or new_folder(spark, "repaired"))


def input_integrity_report(spark, data_dir, params=None):
    return R.input_integrity_report(study(spark, data_dir, params))


def localized_calendar_fields(spark, data_dir, params=None):
    return R.localized_calendar_fields(study(spark, data_dir, params))


# --- encounters and cohort ---------------------------------------------------------------------

def stitch_encounters(spark, data_dir, params=None):
    return C.stitch_encounters(study(spark, data_dir, params))


def stitch_summary(spark, data_dir, params=None):
    return C.stitch_summary(study(spark, data_dir, params))


def first_icu_ventilation(spark, data_dir, params=None):
    return C.first_icu_ventilation(study(spark, data_dir, params))


def encounter_rollup(spark, data_dir, params=None):
    return C.encounter_rollup(study(spark, data_dir, params))


def adult_base_cohort(spark, data_dir, params=None):
    return C.adult_base_cohort(study(spark, data_dir, params))


def ecmo_at_onset(spark, data_dir, params=None):
    return C.ecmo_at_onset(study(spark, data_dir, params))


def trach_at_onset(spark, data_dir, params=None):
    return C.trach_at_onset(study(spark, data_dir, params))


def dni_before_ventilation(spark, data_dir, params=None):
    return C.dni_before_ventilation(study(spark, data_dir, params))


def diagnosis_flags(spark, data_dir, params=None):
    return C.diagnosis_flags(study(spark, data_dir, params))


def excluded_encounters(spark, data_dir, params=None):
    return C.excluded_encounters(study(spark, data_dir, params))


def cohort_attrition(spark, data_dir, params=None):
    return C.cohort_attrition(study(spark, data_dir, params))


def cohort_encounter_map(spark, data_dir, params=None):
    return C.cohort_encounter_map(study(spark, data_dir, params))


def censor_window(spark, data_dir, params=None):
    return C.censor_window(study(spark, data_dir, params))


def death_day(spark, data_dir, params=None):
    return C.death_day(study(spark, data_dir, params))


def classify_support(spark, data_dir, params=None):
    return C.classify_support(study(spark, data_dir, params))


def records_in_window(spark, data_dir, params=None):
    return C.records_in_window(study(spark, data_dir, params))


def final_liberation(spark, data_dir, params=None):
    return C.final_liberation(study(spark, data_dir, params))


def support_episodes(spark, data_dir, params=None):
    return C.support_episodes(study(spark, data_dir, params))


def ventilator_free_days(spark, data_dir, params=None):
    return C.ventilator_free_days(study(spark, data_dir, params))


def cohort_outcomes(spark, data_dir, params=None):
    return C.cohort_outcomes(study(spark, data_dir, params))


def outcome_distribution(spark, data_dir, params=None):
    return C.outcome_distribution(study(spark, data_dir, params))


def liberation_curve(spark, data_dir, params=None):
    return sensitivity.liberation_curve(study(spark, data_dir, params))


def rule_sensitivity(spark, data_dir, params=None):
    return sensitivity.rule_sensitivity(study(spark, data_dir, params))


def device_location_asof(spark, data_dir, params=None):
    return R.device_location_asof(study(spark, data_dir, params))


# --- providers ---------------------------------------------------------------------------------

def provider_timestamps(spark, data_dir, params=None):
    return P.provider_timestamps(study(spark, data_dir, params))


def initiating_provider(spark, data_dir, params=None):
    return P.initiating_provider(study(spark, data_dir, params))


def eligible_providers(spark, data_dir, params=None):
    return P.eligible_providers(study(spark, data_dir, params))


def eligible_provider_records(spark, data_dir, params=None):
    return P.eligible_provider_records(study(spark, data_dir, params))


def provider_locations(spark, data_dir, params=None):
    return P.provider_locations(study(spark, data_dir, params))


def provider_roster(spark, data_dir, params=None):
    return P.provider_roster(study(spark, data_dir, params))


def approx_provider_roster_counts(spark, data_dir, params=None):
    return P.approx_provider_roster_counts(study(spark, data_dir, params))


def provider_daily_pool(spark, data_dir, params=None):
    return P.provider_daily_pool(study(spark, data_dir, params))


def provider_pool_distribution(spark, data_dir, params=None):
    return P.provider_pool_distribution(study(spark, data_dir, params))


def outcomes_by_site_year(spark, data_dir, params=None):
    return R.outcomes_by_site_year(study(spark, data_dir, params))


def outcomes_by_initiating_provider(spark, data_dir, params=None):
    return R.outcomes_by_initiating_provider(study(spark, data_dir, params))


def power_by_study_size(spark, data_dir, params=None):
    return power.power_by_study_size(study(spark, data_dir, params))


# --- landmark days -----------------------------------------------------------------------------

def day_spine(spark, data_dir, params=None):
    return L.day_spine(study(spark, data_dir, params)).select("encounter_block", "day", "day_start_dttm")


def state_at_day_start(spark, data_dir, params=None):
    return L.state_at_day_start(study(spark, data_dir, params))


def landmark_location(spark, data_dir, params=None):
    return L.landmark_location(study(spark, data_dir, params))


def landmark_provider(spark, data_dir, params=None):
    return L.landmark_provider(study(spark, data_dir, params))


def at_risk_flags(spark, data_dir, params=None):
    return L.at_risk_flags(study(spark, data_dir, params))


def at_risk_by_day(spark, data_dir, params=None):
    return L.at_risk_by_day(study(spark, data_dir, params))


def landmark_roster_counts(spark, data_dir, params=None):
    return L.landmark_roster_counts(study(spark, data_dir, params))


def landmark_daily_pool(spark, data_dir, params=None):
    return L.landmark_daily_pool(study(spark, data_dir, params))


def daily_landmarks(spark, data_dir, params=None):
    return L.daily_landmarks(study(spark, data_dir, params))


def daily_summary(spark, data_dir, params=None):
    return L.daily_summary(study(spark, data_dir, params))


def approx_daily_vfd_quantiles(spark, data_dir, params=None):
    return L.approx_daily_vfd_quantiles(study(spark, data_dir, params))


# --- indicators --------------------------------------------------------------------------------

def ventilator_settings(spark, data_dir, params=None):
    return I.ventilator_settings(study(spark, data_dir, params))


def pf_ratio(spark, data_dir, params=None):
    return I.pf_ratio(study(spark, data_dir, params))


def predicted_body_weight(spark, data_dir, params=None):
    return I.predicted_body_weight(study(spark, data_dir, params))


def worst_oxygenation_by_day(spark, data_dir, params=None):
    return I.worst_oxygenation_by_day(study(spark, data_dir, params))


def latest_tidal_volume_by_day(spark, data_dir, params=None):
    return I.latest_tidal_volume_by_day(study(spark, data_dir, params))


def labs_by_landmark_day(spark, data_dir, params=None):
    return I.labs_by_landmark_day(study(spark, data_dir, params))


def lab_category_audit(spark, data_dir, params=None):
    return I.lab_category_audit(study(spark, data_dir, params))


def proning_indicator(spark, data_dir, params=None):
    return I.proning_indicator(study(spark, data_dir, params))


def lpv_first_24h(spark, data_dir, params=None):
    return I.lpv_first_24h(study(spark, data_dir, params))


def lpv_subsequent_days(spark, data_dir, params=None):
    return I.lpv_subsequent_days(study(spark, data_dir, params))


def hypoglycemia_avoidance(spark, data_dir, params=None):
    return I.hypoglycemia_avoidance(study(spark, data_dir, params))


def ebp_indicators(spark, data_dir, params=None):
    return I.ebp_indicators(study(spark, data_dir, params))


def at_risk_by_stratum_day(spark, data_dir, params=None):
    return L.at_risk_by_stratum_day(study(spark, data_dir, params))


def provider_case_mix(spark, data_dir, params=None):
    return R.provider_case_mix(study(spark, data_dir, params))


def case_mix_adjusted_outcomes(spark, data_dir, params=None):
    return R.case_mix_adjusted_outcomes(study(spark, data_dir, params))


def practice_variation(spark, data_dir, params=None):
    return V.practice_variation(study(spark, data_dir, params))


def provider_exposure(spark, data_dir, params=None):
    return V.provider_exposure(study(spark, data_dir, params))


def pooled_site_outcomes(spark, data_dir, params=None, counts_dir: str | None = None) -> DataFrame:
    """Outcome statistics pooled over hospitals from the counts that each of them writes, by default to the shared folder."""
    return pooling.pooled_site_outcomes(study(spark, data_dir, params), counts_dir or new_folder(spark, "site-counts"))


def store_cohort(spark, data_dir, folder: str, params=None) -> None:
    """Score the cohort and store it in a new folder that later deliveries can bring up to date."""
    refresh.store_cohort(study(spark, data_dir, params), folder)


def refresh_cohort(spark, data_dir, stored: str, folder: str, params=None) -> DataFrame:
    """Update a stored cohort with a newer delivery of the tables; returns what changed."""
    return refresh.refresh_cohort(study(spark, data_dir, params), stored, folder)


def qc_summary(spark, data_dir, params=None):
    return R.qc_summary(study(spark, data_dir, params))


# --- outputs and streams -----------------------------------------------------------------------

def write_tiered_outputs(spark, data_dir, private_dir: str | None = None, shared_dir: str | None = None,
                         params=None) -> DataFrame:
    """Validate, compute and write the six result files; returns what was written, read back.

    Without explicit folders the files go under the session's shared
    checkpoint folder.
    """
    st = study(spark, data_dir, params)
    if private_dir is None or shared_dir is None:
        base = new_folder(spark, "outputs")
        private_dir, shared_dir = private_dir or f"{base}/private", shared_dir or f"{base}/shared"
    written = sinks.write_tiered_outputs(st, private_dir, shared_dir)
    return sinks.read_written(st, written)


def streaming_device_state(spark, data_dir, params=None, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the device records of ``data_dir`` as a stream to the end and return the live state per stay."""
    p = params or StudyParams()
    path = TableSource(data_dir).locate(spark, "respiratory_support")
    return S.device_state_stream(spark, path, work_dir or shared_work_dir(spark), p.off_devices, p.niv_devices,
                                 max_files_per_trigger)


def streaming_final_liberation(spark, data_dir, params=None, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the device records of ``data_dir`` as a stream to the end and return each stay's liberation."""
    p = params or StudyParams()
    path = TableSource(data_dir).locate(spark, "respiratory_support")
    return S.final_liberation_stream(spark, path, work_dir or shared_work_dir(spark), p.off_devices,
                                     p.niv_devices, max_files_per_trigger)
