"""Spark-native analytics for longitudinal intensive-care data.

Builds a cohort of adults on invasive ventilation in an ICU, scores
ventilator-free days at 28 days, expands each encounter into landmark days
with provider coverage, and reports staffing, care-practice and quality
summaries, all as Spark DataFrame plans.
"""

from ventwise.plans.study import Study, StudyParams

__all__ = ["Study", "StudyParams"]
