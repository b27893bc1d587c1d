"""Small builders for hand-made panels used across tests."""

from __future__ import annotations

from panel_analytics import schemas


def country_frame(spark, rows):
    """rows: (countrycode, region) pairs; other profile columns are filled in."""
    full = [(code, f"name {code}", f"long {code}", None if region is None else "unit", region,
             None, None, None, None, None, None, None, None) for code, region in rows]
    return spark.createDataFrame(full, schemas.COUNTRY)


def indicator_frame(spark, rows):
    """rows: (countrycode, indicatorcode, year, value) tuples."""
    full = [(f"name {c}", c, f"name {i}", i, y, v) for c, i, y, v in rows]
    return spark.createDataFrame(full, schemas.INDICATORS)


def sort_rows(rows, key):
    return sorted(rows, key=lambda r: tuple("" if r[k] is None else r[k] for k in key))
