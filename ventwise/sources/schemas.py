"""Declared input schemas of the eleven intensive-care tables.

Columns are bound by name, never by position; extra columns are allowed and
ignored.  Identifiers are strings so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampType,
)

S, TS, D, I, F_ = StringType(), TimestampType(), DateType(), IntegerType(), DoubleType()

# Required columns of each table and their types, in the order they are checked.
TABLES: dict[str, dict[str, DataType]] = {
    "hospitalization": {
        "hospitalization_id": S, "patient_id": S, "admission_dttm": TS, "discharge_dttm": TS,
        "age_at_admission": I, "admission_type_category": S, "discharge_category": S,
    },
    "adt": {
        "hospitalization_id": S, "hospital_id": S, "in_dttm": TS, "out_dttm": TS,
        "location_category": S, "hospital_type": S, "location_type": S,
    },
    "respiratory_support": {
        "hospitalization_id": S, "recorded_dttm": TS, "device_category": S, "tracheostomy": I,
        "fio2_set": F_, "peep_set": F_, "peep_obs": F_, "tidal_volume_set": F_, "tidal_volume_obs": F_,
    },
    "patient": {"patient_id": S, "death_dttm": TS, "sex_category": S},
    "ecmo_mcs": {"hospitalization_id": S, "recorded_dttm": TS, "device_category": S},
    "hospital_diagnosis": {"hospitalization_id": S, "diagnosis_code": S, "poa_present": I, "diagnosis_primary": I},
    "code_status": {"patient_id": S, "start_dttm": TS, "code_status_category": S},
    "provider": {"hospitalization_id": S, "recorded_date": D, "recorded_hour": I, "prov_npi": S},
    "labs": {"hospitalization_id": S, "lab_category": S, "lab_value_numeric": F_, "lab_collect_dttm": TS},
    "vitals": {"hospitalization_id": S, "vital_category": S, "vital_value": F_, "recorded_dttm": TS},
    "patient_position": {"hospitalization_id": S, "recorded_dttm": TS, "position_category": S},
}

# Columns that no analysis needs but that are typed where a site has them.
OPTIONAL: dict[str, dict] = {"adt": {"out_dttm": TS}}

# Other file stems a site may use for a table, tried after the table name itself.
FILE_ALIASES: dict[str, tuple[str, ...]] = {
    "patient_position": ("position",),
}

# 0/1 flag columns: text exports may hold 1, 1.0, true or yes.
FLAG_COLUMNS = {("respiratory_support", "tracheostomy"), ("hospital_diagnosis", "poa_present"),
                ("hospital_diagnosis", "diagnosis_primary")}


def required_columns(table: str) -> list[str]:
    return list(TABLES[table])
