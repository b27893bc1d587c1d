"""Lookups, key validation and stored-result reports on hand-made rows."""

from __future__ import annotations

import math

import pytest

from panel_analytics import schemas
from panel_analytics.operators import catalog, requests

from .helpers import country_frame


def _requests(spark, paths):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, t, "GET", p) for i, p in enumerate(paths)],
                                 schemas.LOOKUP_REQUESTS)


def test_validate_keys_rules(spark):
    # Request paths made up for this test.
    paths = ["/country/PRT", "/country/xPRTx", "/country/PT", "/country/prt", "/country/ALL",
             "/serie/SE.ADT.LITR.ZS", "/serie/EN.ATM.CO2E.PC", "/serie/NY-GDP-PCAP-KD",
             "/regression/PRT/2004", "/regression/PRT/2014", "/regression/PRT/2003",
             "/regression/PRT/2015", "/regression/PRT/abc", "/regression/pt/abc",
             "/correlation/PRT/case4", "/country/PRT/", "/", "/country/", "/other/PRT",
             "/indicator/WOA?q=1"]
    got = {r.request_id: r.reason for r in requests.validate_keys(_requests(spark, paths)).collect()}
    assert got == {0: None, 1: None, 2: "bad_country", 3: "bad_country", 4: None, 5: None,
                   6: "bad_indicator", 7: "bad_indicator", 8: None, 9: None, 10: "bad_year",
                   11: "bad_year", 12: "bad_year", 13: "bad_country", 14: None, 19: None}


def test_resolve_keys_and_answers(spark):
    country = country_frame(spark, [("AAA", "R1"), ("CountryCode", "Region")])
    series = spark.createDataFrame([("X.Y", "name", None, None, None, None, None, None)],
                                   schemas.SERIES)
    # Request paths made up for this test.
    paths = ["/country/AAA", "/country/QQQ", "/country/xAAAx", "/country/aa", "/country/ALL",
             "/serie/X.Y", "/serie/Z.Z"]
    got = {r.request_id: r.status for r in
           requests.resolve_keys(_requests(spark, paths), country, series).collect()}
    assert got == {0: "found", 1: "not_found", 2: "not_found", 3: "invalid", 4: "found",
                   5: "found", 6: "not_found"}


def test_case_and_year_arguments(spark):
    corr = spark.createDataFrame([("AAA", "P-A", "EN.ATM.CO2E.PC", 0.5)] * 2,
                                 schemas.CORRELATION_RESULT)
    assert catalog.get_correlations(corr, "case1", "AAA").count() == 2
    with pytest.raises(ValueError):
        catalog.get_correlations(corr, "CASE1")
    pred = spark.createDataFrame([("AAA", "NY-GDP-PCAP-KD", 1.0, 2008)], schemas.REGRESSION_RESULT)
    assert catalog.get_predictions(pred, "2008").count() == 1
    for bad in (2003, 2015, "abc"):
        with pytest.raises(ValueError):
            catalog.get_predictions(pred, bad)


def test_report_restores_every_dash(spark):
    corr = spark.createDataFrame([("AAA", "NY-GDP-PCAP-KD", "T.X", 0.1),
                                  ("AAA", "NO-SUCH", "T.X", float("nan"))], schemas.CORRELATION_RESULT)
    series = spark.createDataFrame([("NY.GDP.PCAP.KD", "GDP", None, None, None, None, None, None)],
                                   schemas.SERIES)
    got = sorted((r.indicatorcode, r.indicatorname) for r in
                 catalog.correlation_report(corr, series).collect())
    assert got == [("NO.SUCH", None), ("NY.GDP.PCAP.KD", "GDP")]


def test_json_text_of_values(spark):
    values = [0.959, -1.0, 0.0, 0.0001, 0.12345, float("nan"), None, 1e-7, 123456789.5]
    df = spark.createDataFrame([("A", "B", "C", v) for v in values], schemas.CORRELATION_RESULT)
    got = [r.correlationvalue for r in catalog.correlation_json_rows(df).collect()]
    assert got == ["0.959", "-1.0", "0.0", "0.0001", "0.12345", "nan", None, "0.0000001",
                   "123456789.5"]
    for text, v in zip(got, values):
        if v is not None and not math.isnan(v):
            assert float(text) == v
