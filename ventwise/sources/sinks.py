"""Writing the result files: headed CSV folders in a private and a shared tier.

Private tier: the scored cohort (patient-level) and the daily summary.
Shared tier: provider roster, daily summary, QC table and indicators.  The
shared files are aggregates, but note two things a site should know before
publishing them: small cells are only *flagged* (``suppressed_lt10``), never
masked, so both daily summary copies are identical; and the roster lists
provider identifiers.

Each output is a folder of part files written by the executors; arrays are
written as JSON text because CSV has no array type.  Writing overwrites the
previous output of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ventwise.plans.study import Study

PRIVATE = "private"
SHARED = "shared"


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """One headed CSV output folder, replacing any earlier one."""
    # Category text keeps its white space, and quotes are doubled, as every CSV reader expects.
    (_csv_ready(df).write.mode("overwrite").option("header", True)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def tiered_outputs(st: Study) -> list[tuple[str, str, DataFrame]]:
    """``(tier, file name, DataFrame)`` of the six result files."""
    from ventwise.plans.cohort import cohort_outcomes
    from ventwise.plans.indicators import ebp_indicators
    from ventwise.plans.landmarks import daily_summary
    from ventwise.plans.providers import provider_roster
    from ventwise.plans.reports import qc_summary

    summary = daily_summary(st)
    return [
        (PRIVATE, "cohort", cohort_outcomes(st)),
        (PRIVATE, "daily_summary_unsuppressed", summary),
        (SHARED, "provider_roster", provider_roster(st)),
        (SHARED, "daily_summary", summary),
        (SHARED, "qc_summary", qc_summary(st)),
        (SHARED, "ebp_indicators", ebp_indicators(st)),
    ]


def write_tiered_outputs(st: Study, private_dir: str, shared_dir: str) -> list[tuple[str, str, str]]:
    """Write the six files; returns ``(tier, name, path)`` of each."""
    written = []
    for tier, name, df in tiered_outputs(st):
        path = f"{(private_dir if tier == PRIVATE else shared_dir).rstrip('/')}/{name}"
        write_csv(df, path)
        written.append((tier, name, path))
    return written


def read_written(st: Study, written: list[tuple[str, str, str]]) -> DataFrame:
    """Row and column counts of written outputs, read back from disk."""
    spark = st.spark
    parts = []
    for tier, name, path in written:
        df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        parts.append(df.agg(F.count("*").cast("long").alias("n_rows")).select(
            F.lit(tier).alias("tier"), F.lit(name).alias("output"), F.lit(path).alias("path"), "n_rows",
            F.lit(len(df.columns)).alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
