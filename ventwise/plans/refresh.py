"""Keep a stored cohort up to date without scoring everything again.

Beside the scored cohort a fingerprint of every stay is stored: counts and
hash sums over all records that its encounter's score can depend on.  When new
tables arrive, fingerprints and stitching tell which encounters gained, lost or
changed a record; only their records go through the cohort rules again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.plans.cohort import COHORT_COLUMNS, cohort_outcomes, stitch_encounters
from ventwise.plans.study import Study

STAY_TABLES = ("hospitalization", "adt", "respiratory_support", "ecmo_mcs", "hospital_diagnosis")
PATIENT_TABLES = ("patient", "code_status")
HALF = 1 << 31


def _fingerprints(st: Study, tables: tuple[str, ...], key: str) -> DataFrame:
    """Number of records and two hash sums per key, over several tables."""
    parts = None
    for name in tables:
        rows = st.table(name)
        hashed = F.xxhash64(F.lit(name), *(F.col(f"`{c}`") for c in sorted(rows.columns)))
        part = rows.select(key, hashed.alias("h")).groupBy(key).agg(
            F.count("*").alias("n"), F.sum(F.pmod("h", F.lit(HALF))).alias("low"), F.sum(F.pmod(F.shiftright("h", 31), F.lit(HALF))).alias("high"))
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy(key).agg(*(F.sum(c).alias(c) for c in ("n", "low", "high")))


def stay_fingerprints(st: Study) -> DataFrame:
    """Every stay with its encounter and a fingerprint of its own and its patient's records."""
    patients = _fingerprints(st, PATIENT_TABLES, "patient_id").select("patient_id", F.struct("n", "low", "high").alias("patient_print"))
    stays = _fingerprints(st, STAY_TABLES, "hospitalization_id").select("hospitalization_id", F.struct("n", "low", "high").alias("stay_print"))
    return st.table("hospitalization").select("hospitalization_id", "patient_id").distinct() \
        .join(stitch_encounters(st), "hospitalization_id").join(stays, "hospitalization_id").join(patients, "patient_id", "left") \
        .select("hospitalization_id", "encounter_block", F.struct("stay_print", "patient_print").alias("print"))


def store_cohort(st: Study, folder: str) -> None:
    """Score the whole cohort and store it in a new folder, ready for :func:`refresh_cohort`."""
    cohort_outcomes(st).write.parquet(f"{folder}/cohort")
    stay_fingerprints(st).write.parquet(f"{folder}/stays")


def refresh_cohort(st: Study, stored: str, folder: str) -> DataFrame:
    """Bring the cohort in ``stored`` up to date with the tables of ``st`` and store it in the new ``folder``.

    The result equals a full run.  Returns one row per encounter of either
    cohort: ``change`` (added, removed, changed or unchanged) and the
    ventilator-free days before and after.  The encounters that were scored
    again are listed in ``<folder>/rescored``.  Both runs must use the same
    parameters.
    """
    spark = st.spark
    before, old = spark.read.parquet(f"{stored}/cohort"), spark.read.parquet(f"{stored}/stays")
    stay_fingerprints(st).write.parquet(f"{folder}/stays")
    new = spark.read.parquet(f"{folder}/stays")

    # An encounter is affected if a stay of it changed, came, left, or moved from or to another one.
    was = old.select("hospitalization_id", F.col("encounter_block").alias("old_block"), F.col("print").alias("old_print"))
    differs = ~(F.col("encounter_block").eqNullSafe(F.col("old_block")) & F.col("print").eqNullSafe(F.col("old_print")))
    moved = new.join(was, "hospitalization_id", "full").where(differs)
    moved.select(F.explode(F.array("encounter_block", "old_block")).alias("encounter_block")).where("encounter_block IS NOT NULL").distinct() \
        .write.parquet(f"{folder}/rescored")
    affected = spark.read.parquet(f"{folder}/rescored")

    # Their records, written once, are a small study of their own.
    stays = new.join(affected, "encounter_block", "left_semi").select("hospitalization_id")
    patients = st.table("hospitalization").join(stays, "hospitalization_id", "left_semi").select("patient_id").distinct()
    tables = {}
    for name in (*STAY_TABLES, *PATIENT_TABLES):
        key, wanted = ("hospitalization_id", stays) if name in STAY_TABLES else ("patient_id", patients)
        st.table(name).join(wanted, key, "left_semi").write.parquet(f"{folder}/records/{name}")
        tables[name] = spark.read.parquet(f"{folder}/records/{name}")
    rescored = cohort_outcomes(Study(tables, st.params, st.checkpoint))
    before.join(affected, "encounter_block", "left_anti").unionByName(rescored).write.parquet(f"{folder}/cohort")

    row = F.struct(*COHORT_COLUMNS)
    first = before.select("encounter_block", row.alias("old"))
    last = spark.read.parquet(f"{folder}/cohort").select("encounter_block", row.alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") == F.col("new"), "unchanged").otherwise("changed")
    return first.join(last, "encounter_block", "full").select(
        "encounter_block", change.alias("change"), F.col("old.vfd28").alias("vfd28_before"), F.col("new.vfd28").alias("vfd28_after"))
