"""Pool outcome statistics over sites that share nothing but counts.

A site counts its at-risk days per year, ICU stratum, landmark day and number
of ventilator-free days.  Ventilator-free days have few values, so these counts
hold all that means, deviations and quantiles need, and pooled figures equal
those over all patient rows put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.functions.support import flag_small_cells, order_report
from ventwise.plans.landmarks import daily_landmarks
from ventwise.plans.study import Study

STRATUM = ["year", "icu_stratum", "day"]


def site_counts(st: Study) -> DataFrame:
    """At-risk days per hospital, index year, stratum, landmark day and ventilator-free days; no patient or encounter."""
    return daily_landmarks(st).where("at_risk").groupBy("hospital_id", F.col("index_year").alias("year"), "icu_stratum", "day", "vfd28") \
        .agg(F.count("*").alias("n"))


def pool_sites(counts: DataFrame, horizon: int = 28, small_cell: int = 10) -> DataFrame:
    """Outcome statistics per index year, stratum and day over all sites, from their counts alone."""
    v, n, total = F.col("vfd28").cast("double"), F.col("n"), F.col("n_at_risk")
    share = lambda value: F.sum(F.when(F.col("vfd28") == value, n).otherwise(0)) / F.sum("n")
    squares = F.greatest(F.col("squares") - F.col("sum") * F.col("sum") / total, F.lit(0.0))
    pooled = counts.groupBy(*STRATUM).agg(
        F.count_distinct("hospital_id").alias("n_hospitals"), F.sum("n").alias("n_at_risk"), F.sum(v * n).alias("sum"), F.sum(v * v * n).alias("squares"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), n).alias("q"), share(0).alias("vfd28_prop_0"), share(horizon).alias("vfd28_prop_28"))
    return order_report(pooled.select(
        *STRATUM, "n_hospitals", "n_at_risk", (F.col("sum") / total).alias("vfd28_mean"), F.sqrt(squares / F.nullif(total - 1, F.lit(0))).alias("vfd28_sd"),
        *(F.col("q")[i].alias(f"vfd28_{name}") for i, name in enumerate(("q1", "median", "q3"))), "vfd28_prop_0", "vfd28_prop_28",
        flag_small_cells("n_at_risk", small_cell).alias("suppressed_lt10")), STRATUM)


def pooled_site_outcomes(st: Study, folder: str) -> DataFrame:
    """Write every hospital's counts to a folder of its own below ``folder`` and pool what was written."""
    site_counts(st).withColumn("site", F.col("hospital_id")).write.partitionBy("site").parquet(folder)
    return pool_sites(st.spark.read.parquet(folder).drop("site"), st.params.horizon_days, st.params.small_cell)
