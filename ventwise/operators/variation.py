"""How much of a value's variation lies between groups, from sums that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def variation_between(values: DataFrame, measure_col: str, group_col: str, value_col: str) -> DataFrame:
    """One-way analysis of variance of every measure.

    Returns per measure the number of values (``n_units``) and of groups
    (``n_groups``), ``value_mean``, ``value_sd`` (sample standard deviation, NULL
    for one value) and ``icc``, the share of the variance that lies between
    groups: (B - W) / (B + (m - 1) W) with B and W the mean squares between and
    within groups and m the groups' mean size, corrected for unequal sizes.  It
    can be negative, and is NULL with fewer than two groups, with one value in
    every group, or when all values are equal.  NULL values are left out.

    Each group is reduced to its count, sum and sum of squares first, so
    neither a large group nor a large measure is held anywhere.
    """
    v = F.col(value_col).cast("double")
    groups = values.where(F.col(value_col).isNotNull()).groupBy(measure_col, group_col).agg(
        F.count("*").alias("n"), F.sum(v).alias("s"), F.sum(v * v).alias("q"), F.min(v).alias("low"), F.max(v).alias("high"))
    n, k, total = F.col("n_units"), F.col("n_groups"), F.col("total")
    varied = F.col("low") < F.col("high")
    between = (F.col("of_means") - total * total / n) / F.nullif(k - 1, F.lit(0))
    within = F.greatest(F.col("squares") - F.col("of_means"), F.lit(0.0)) / F.nullif(n - k, F.lit(0))
    size = (n - F.col("sizes") / n) / F.nullif(k - 1, F.lit(0))
    spread = F.when(varied, F.col("squares") - total * total / n).otherwise(0.0)
    return (
        groups.groupBy(measure_col).agg(
            F.sum("n").alias("n_units"), F.count("*").alias("n_groups"), F.sum("s").alias("total"), F.sum("q").alias("squares"),
            F.sum(F.col("s") * F.col("s") / F.col("n")).alias("of_means"), F.sum(F.col("n").cast("double") * F.col("n")).alias("sizes"),
            F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumns({"b": between, "w": within, "m": size})
        .select(measure_col, "n_units", "n_groups", (total / n).alias("value_mean"),
                F.sqrt(spread / F.nullif(n - 1, F.lit(0))).alias("value_sd"),
                F.when(varied, F.try_divide(F.col("b") - F.col("w"), F.col("b") + (F.col("m") - 1) * F.col("w"))).alias("icc"))
    )
