"""How many providers a study must assign to two arms to detect a gain in ventilator-free days.

Studies are drawn from the providers seen: every arm draws providers independently and with
equal chance, the treated arm's encounters gain the effect, and a t-test compares the arms'
provider means.  The power is the share of drawn studies that find the difference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventwise.plans.cohort import cohort
from ventwise.plans.providers import eligible_providers, initiating_provider
from ventwise.plans.study import Study

PROVIDERS_PER_ARM = (5, 10, 20, 40, 80)
EFFECT_DAYS = (1, 2, 4)
STUDIES = 20_000                                          # drawn per size: a standard error of 0.0035 at most
PARTS = 64


@cache
def critical_t(degrees: int, level: float = 0.05, steps: int = 2000) -> float:
    """Size of a t statistic that chance exceeds, on either side, with probability ``level``."""
    scale = math.exp(math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2)) / math.sqrt(degrees * math.pi)
    density = lambda t: scale * (1 + t * t / degrees) ** (-(degrees + 1) / 2)

    def beyond(t: float) -> float:
        h = t / steps                                     # Simpson's rule from 0 to t
        inner = sum((4 if i % 2 else 2) * density(i * h) for i in range(1, steps))
        return 1 - 2 * h / 3 * (density(0) + inner + density(t))

    low, high = 0.0, 1000.0 if degrees == 1 else 50.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if beyond(middle) > level else (low, middle)
    return high


def provider_means(st: Study, effects: Sequence[int]) -> DataFrame:
    """Per provider the mean ventilator-free days as observed and under each effect, with a gapless number from 0.

    Encounters without free days gain nothing, and none exceeds the horizon.
    """
    def build():
        v = F.col("vfd28")
        gained = lambda days: F.avg(F.when(v > 0, F.least(v + days, F.lit(st.params.horizon_days))).otherwise(0))
        seen = cohort(st).join(initiating_provider(st), "encounter_block").join(eligible_providers(st).select("prov_npi"), "prov_npi", "left_semi")
        means = seen.groupBy("prov_npi").agg(F.avg(v).alias("observed"), F.array(*map(gained, effects)).alias("treated"))
        part = F.pmod(F.xxhash64("prov_npi"), F.lit(PARTS))
        return means.withColumn("part", part).withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("prov_npi")) - 1)
    means = st.memo("provider_means", build)
    parts = means.groupBy("part").agg(F.count("*").alias("n"))                              # at most PARTS rows
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    return means.join(parts.select("part", before.alias("before")), "part").select((F.col("before") + F.col("place")).alias("number"), "observed", "treated")


def power_of_study(providers: DataFrame, sizes: Sequence[int], effects: Sequence[int], studies: int = STUDIES) -> DataFrame:
    """Share of drawn studies that succeed, per arm size and effect; NULL without providers.

    ``providers`` holds ``number`` (gapless from 0), ``observed`` and ``treated``, a value per
    effect.  If values vary in neither arm, a study succeeds where the arms differ.
    """
    spark, arms = providers.sparkSession, F.array(*map(F.lit, sizes))
    drawn = spark.range(studies).select(F.col("id").alias("study"), F.explode(arms).alias("n_per_arm"))
    drawn = drawn.select("study", "n_per_arm", F.explode(F.sequence(F.lit(0), 2 * F.col("n_per_arm") - 1)).alias("draw"))
    total = providers.agg(F.count("*").alias("n_providers"))                                # a single row
    drawn = drawn.crossJoin(total).where("n_providers > 0") \
        .withColumn("number", F.pmod(F.xxhash64("study", "n_per_arm", "draw"), F.col("n_providers")))
    met, treated = drawn.join(providers, "number"), F.col("draw") >= F.col("n_per_arm")
    arm = lambda found, value, name: (F.avg(F.when(found, value)).alias(f"mean {name}"), F.var_samp(F.when(found, value)).alias(f"var {name}"))
    results = met.groupBy("study", "n_per_arm").agg(
        *arm(~treated, F.col("observed"), "observed"), *(a for i, e in enumerate(effects) for a in arm(treated, F.col("treated")[i], e)))
    critical = F.create_map(*(F.lit(x) for n in sizes for x in (n, critical_t(2 * n - 2))))

    def succeeds(effect: int):
        apart = F.abs(F.col(f"mean {effect}") - F.col("mean observed"))
        error = F.sqrt((F.col(f"var {effect}") + F.col("var observed")) / F.col("n_per_arm"))
        return F.when(error > 1e-9, apart > error * critical[F.col("n_per_arm")]).otherwise(apart > 1e-9)

    each = F.array(*(F.struct(F.lit(e).alias("effect_days"), succeeds(e).alias("success")) for e in effects))
    power = results.select("n_per_arm", F.inline(each)).groupBy("n_per_arm", "effect_days").agg(F.avg(F.col("success").cast("double")).alias("power"))
    asked = spark.range(1).select(F.explode(arms).alias("n_per_arm")).select("n_per_arm", F.explode(F.array(*map(F.lit, effects))).alias("effect_days"))
    return asked.join(power, ["n_per_arm", "effect_days"], "left").select("n_per_arm", "effect_days", "power")


def power_by_study_size(st: Study, sizes: Sequence[int] = PROVIDERS_PER_ARM, effects: Sequence[int] = EFFECT_DAYS) -> DataFrame:
    """Chance that a study with ``sizes`` providers in each arm detects a gain of ``effects`` days."""
    return power_of_study(provider_means(st, effects), sizes, effects)
