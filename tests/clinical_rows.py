"""Builders for tiny hand-made clinical tables.

Every patient, stay, clinician identifier and measurement built here is made
up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ventwise.plans.study import Study, StudyParams
from ventwise.sources.schemas import TABLES

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def hours(h: float, base: dt.datetime = T0) -> dt.datetime:
    """An instant ``h`` elapsed hours after ``base`` (naive datetimes are UTC in the test session)."""
    return base + dt.timedelta(hours=h)


def table(spark: SparkSession, name: str, rows: list[dict] | None = None) -> DataFrame:
    """A typed input table from dicts; missing columns are NULL."""
    schema = StructType([StructField(c, t) for c, t in TABLES[name].items()])
    data = [tuple(r.get(c) for c in TABLES[name]) for r in rows or []]
    return spark.createDataFrame(data, schema)


def study(spark: SparkSession, params: StudyParams | None = None, **rows: list[dict]) -> Study:
    """A study over hand-made tables; tables not given are empty."""
    tables = {name: table(spark, name, rows.get(name)) for name in TABLES}
    return Study(tables, params or StudyParams())


def one_stay(patient="p1", hosp="h1", admit=-2.0, discharge=None, age=60, death=None, sex="Male",
             icu_at=-1.0, unit="medical_icu", hospital="H1", hospital_type="academic") -> dict[str, list[dict]]:
    """Rows for one adult patient with one stay located in an ICU from ``icu_at`` hours."""
    return {
        "patient": [{"patient_id": patient, "death_dttm": death, "sex_category": sex}],
        "hospitalization": [{"hospitalization_id": hosp, "patient_id": patient, "admission_dttm": hours(admit),
                             "discharge_dttm": discharge, "age_at_admission": age}],
        "adt": [{"hospitalization_id": hosp, "hospital_id": hospital, "in_dttm": hours(icu_at),
                 "location_category": "icu", "hospital_type": hospital_type, "location_type": unit}],
    }


def merge(*parts: dict[str, list[dict]]) -> dict[str, list[dict]]:
    out: dict[str, list[dict]] = {}
    for p in parts:
        for k, v in p.items():
            out.setdefault(k, []).extend(v)
    return out


def resp(hosp: str, h: float, device: str | None = "imv", trach: int | None = 0, **extra) -> dict:
    return {"hospitalization_id": hosp, "recorded_dttm": hours(h), "device_category": device,
            "tracheostomy": trach, **extra}


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
