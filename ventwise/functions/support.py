"""Category matching and respiratory-support classification expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Device categories that mean the patient is off positive-pressure support,
# whatever the tracheostomy status (compared in lower case, never trimmed).
OFF_SUPPORT_DEVICES = ("room air", "nasal cannula", "face mask", "trach collar")
# Non-invasive devices: off support unless the patient has a tracheostomy.
NIV_DEVICES = ("nippv", "high flow nc")

ON = "ON"
OFF = "OFF"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_is(col: Column | str, value: str) -> Column:
    """Case-insensitive exact match; white space is significant."""
    return F.lower(_c(col)) == F.lit(value.lower())


def select_observations(df: DataFrame, category_col: str, category: str, value_col: str | None = None) -> DataFrame:
    """Rows of a long-form table whose category matches ``category`` (case-insensitive, untrimmed).

    With ``value_col`` rows without a value are dropped too.
    """
    cond = category_is(category_col, category)
    if value_col is not None:
        cond = cond & F.col(value_col).isNotNull()
    return df.where(cond)


def flag_small_cells(count: Column | str, k: int) -> Column:
    """True for counts below ``k``; the count itself is kept, never masked."""
    return _c(count) < F.lit(int(k))


def order_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order a published report by ``keys`` ascending with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def support_state(
    device_col: Column | str = "device_category",
    trach_col: Column | str = "tracheostomy",
    off_devices: Sequence[str] = OFF_SUPPORT_DEVICES,
    niv_devices: Sequence[str] = NIV_DEVICES,
) -> Column:
    """'OFF' for an off-support device, or NIV without tracheostomy; else 'ON'.

    A NULL or unlisted device (CPAP, 'other', a value with stray spaces) is ON,
    and a NULL tracheostomy flag counts as 0.
    """
    device = F.lower(_c(device_col))
    off = [d.lower() for d in off_devices]
    niv = [d.lower() for d in niv_devices]
    return (
        F.when(device.isin(*off), F.lit(OFF))
        .when(device.isin(*niv) & (F.coalesce(_c(trach_col), F.lit(0)) != 1), F.lit(OFF))
        .otherwise(F.lit(ON))
    )


def code_has_prefix(code_col: Column | str, prefix: str) -> Column:
    """Diagnosis code starts with ``prefix`` once dots are removed, ignoring case."""
    normalized = F.lower(F.replace(_c(code_col), F.lit("."), F.lit("")))
    return normalized.startswith(prefix.lower())


def is_one(col: Column | str) -> Column:
    """True when a 0/1 flag equals 1; NULL counts as false."""
    return F.coalesce(_c(col) == 1, F.lit(False))
