"""Differences between providers: what a study that assigns providers to arms has to know.

``practice_variation`` tells how alike the encounters of one provider are, in
outcome and in care; ``provider_exposure`` tells how far an encounter's days
were spread over several providers, which blurs a contrast between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.operators.variation import variation_between
from ventwise.plans.cohort import cohort
from ventwise.plans.indicators import INDICATORS, practice_days
from ventwise.plans.landmarks import landmark_days
from ventwise.plans.providers import eligible_providers, initiating_provider
from ventwise.plans.study import Study


def _initiators(st: Study) -> DataFrame:
    """Encounters with a volume-qualified initiating provider."""
    return initiating_provider(st).join(eligible_providers(st).select("prov_npi"), "prov_npi", "left_semi")


def practice_variation(st: Study) -> DataFrame:
    """Variation of ventilator-free days and of four care practices, and its share between providers.

    Ventilator-free days belong to the encounter's initiating provider, if that
    one is volume-qualified; a day of care belongs to the provider in charge at
    its start.  Always one row per measure, with no units where nothing applies.
    """
    values = cohort(st).join(_initiators(st), "encounter_block") \
        .select(F.lit("vfd28").alias("measure"), "prov_npi", F.col("vfd28").cast("double").alias("value"))
    days = None
    for name, applicable in practice_days(st).items():
        rows = applicable.select(F.lit(name).alias("measure"), "encounter_block", "day", F.col("delivered").cast("double").alias("value"))
        days = rows if days is None else days.unionByName(rows)
    in_charge = landmark_days(st).where("at_risk").select("encounter_block", "day", "prov_npi")
    values = values.unionByName(days.join(in_charge, ["encounter_block", "day"]).drop("encounter_block", "day"))
    measures = st.spark.createDataFrame([(i, m) for i, m in enumerate(("vfd28", *INDICATORS))], "place int, measure string")
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return measures.join(variation_between(values, "measure", "prov_npi", "value"), "measure", "left").orderBy("place").select(
        "measure", none("n_units").alias("n_units"), none("n_groups").alias("n_providers"), "value_mean", "value_sd", "icc")


def provider_exposure(st: Study) -> DataFrame:
    """Per encounter with at-risk days: how many providers had them, handovers between them, and the initiator's share.

    A handover is an at-risk day under another provider than the at-risk day
    before it, however many days lie between.  An encounter's days fit in one
    row, so they are put in order there and no window runs over all days.
    """
    days = landmark_days(st).where("at_risk").groupBy("encounter_block").agg(F.sort_array(F.collect_list(F.struct("day", "prov_npi"))).alias("days"))
    seen = days.select("encounter_block", F.col("days.prov_npi").alias("seen"))
    initiators = _initiators(st).select("encounter_block", F.col("prov_npi").alias("initiator"))
    handovers = F.zip_with("seen", F.slice("seen", 2, st.params.horizon_days), lambda now, then: now != then)    # NULL after the last day
    n = F.size("seen")
    return seen.join(initiators, "encounter_block", "left").select(
        "encounter_block", n.cast("long").alias("n_at_risk_days"), F.size(F.array_distinct("seen")).cast("long").alias("n_providers"),
        F.size(F.filter(handovers, lambda changed: changed)).cast("long").alias("n_handovers"),
        (F.size(F.filter("seen", lambda p: p == F.coalesce("initiator", F.lit("")))) / n).alias("initiator_share"))
