"""Forms of indicator codes, and the UTC calendar day of an instant.

Codes are dotted in the catalog (``EN.ATM.CO2E.PC``). Result tables store
predictor and label codes dashed (``EN-ATM-CO2E-PC``), and matrix columns use
lower case with underscores (``en_atm_co2e_pc``) so that a dot never reads as
struct access.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dashed(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.translate(c, ".", "-")


def dotted(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.translate(c, "-", ".")


def to_dashed(code: str) -> str:
    return code.replace(".", "-")


def column_name(code: str) -> str:
    """Matrix column name of a code: lower case, every '.' replaced by '_'."""
    return code.lower().replace(".", "_")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
