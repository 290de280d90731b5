"""Bring a site's tables to the spelling and units that the analysis expects.

Repairs change values, never meaning: white space around category names goes, oxygen fractions
given as percentages and heights given in inches are converted.  Of rows that are then equal
one stays, and rows that belong to no known patient or stay are set aside with the reason.
Repairing repaired tables changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwise.sources.schemas import TABLES
from ventwise.sources.tables import TableSource, load_tables

BLANKS = " \t\r\n"
CM_PER_INCH = 2.54
UNKNOWN_PATIENT, UNKNOWN_STAY = "unknown patient", "unknown stay"
# Working columns; no delivered column has a blank in its name.
TIMES, CHANGED, REASON = "times found", "times changed", "reason set aside"


def repairs(table: DataFrame) -> dict[str, Column]:
    """The mended value of each column of ``table`` that a rule applies to."""
    mended = {c: F.trim(F.col(f"`{c}`"), F.lit(BLANKS)) for c, kind in table.dtypes if c.endswith("_category") and kind == "string"}
    if "fio2_set" in table.columns:
        share = F.col("fio2_set")
        mended["fio2_set"] = F.when((share > 1) & (share <= 100), share / 100).otherwise(share)
    if "vital_value" in table.columns:
        value, inches = F.col("vital_value"), F.lower(mended["vital_category"]) == "height_cm"
        mended["vital_value"] = F.when(inches & value.between(48, 96), value * CM_PER_INCH).otherwise(value)
    return mended


def repaired(table: DataFrame) -> DataFrame:
    """Distinct mended rows, each with how often it was found and how often a repair altered it."""
    mended = repairs(table)
    altered = F.lit(False)
    for name, value in mended.items():
        altered = altered | ~F.col(name).eqNullSafe(value)
    rows = table.select(*(mended.get(c, F.col(f"`{c}`")).alias(c) for c in table.columns), altered.cast("int").alias(CHANGED))
    return rows.groupBy(*(f"`{c}`" for c in table.columns)).agg(F.count("*").alias(TIMES), F.sum(CHANGED).alias(CHANGED))


def _with_reason(rows: DataFrame, key: str, known: DataFrame, reason: str) -> DataFrame:
    known = known.select(F.col(key).alias("known key")).where(F.col("known key").isNotNull()).distinct()
    return rows.join(known, F.col(key) == F.col("known key"), "left").withColumn(REASON, F.when(F.col("known key").isNull(), reason)).drop("known key")


def repair_tables(spark: SparkSession, source: TableSource, folder: str) -> DataFrame:
    """Write the repaired tables to ``folder``, which must be new, and report what was done to each.

    ``<folder>/<table>.parquet`` can be loaded like a delivery; rows without a known patient or
    stay are in ``<folder>/set_aside/<table>.parquet``.  One row per table: rows read, rows that a
    repair altered (repeats counted), repeats dropped, rows set aside and rows kept.
    """
    tables, report = load_tables(spark, source.directory, source.file_type, source.tz), None
    # Patients come before the stays that name them, and stays before everything recorded in them.
    for name in sorted(TABLES, key=lambda t: (t != "patient", t != "hospitalization")):
        rows = repaired(tables[name])
        if name == "patient":
            rows = rows.withColumn(REASON, F.lit(None).cast("string"))
        elif "patient_id" in TABLES[name]:
            rows = _with_reason(rows, "patient_id", spark.read.parquet(f"{folder}/patient.parquet"), UNKNOWN_PATIENT)
        else:
            rows = _with_reason(rows, "hospitalization_id", spark.read.parquet(f"{folder}/hospitalization.parquet"), UNKNOWN_STAY)
        checked = f"{folder}/checked/{name}"
        rows.write.parquet(checked)
        rows = spark.read.parquet(checked)
        rows.where(F.col(REASON).isNull()).drop(TIMES, CHANGED, REASON).write.parquet(f"{folder}/{name}.parquet")
        rows.where(F.col(REASON).isNotNull()).drop(TIMES, CHANGED).write.parquet(f"{folder}/set_aside/{name}.parquet")
        read, aside = F.coalesce(F.sum(TIMES), F.lit(0)), F.count(REASON)
        counts = rows.agg(read.alias("n_rows"), F.coalesce(F.sum(CHANGED), F.lit(0)).alias("n_changed"), (read - F.count("*")).alias("n_repeats"),
                          aside.alias("n_set_aside"), (F.count("*") - aside).alias("n_kept")).select(F.lit(name).alias("table_name"), "*")
        report = counts if report is None else report.unionByName(counts)
    report.coalesce(1).write.parquet(f"{folder}/report")
    checked = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/checked")
    checked.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(checked, True)
    return spark.read.parquet(f"{folder}/report")
