"""Properties of the physical plans: pushdown, no Python or cross joins, no per-country jobs."""

from __future__ import annotations

import pytest

from panel_analytics.operators.reports import repeated_keys
from panel_analytics.plans import (catalog_jobs,
                                   report_jobs)
from panel_analytics.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_lookup_filters_reach_the_scan(spark, small):
    text = _formatted(catalog_jobs.country_year_snapshot(spark, small))
    assert "EqualTo(countrycode,WOA)" in text and "EqualTo(year,2010)" in text


def _grouped_where_read(df) -> bool:
    """Whether rows are grouped before the shuffle that gathers their series."""
    above, _, below = _plan(df).partition("Exchange hashpartitioning(countrycode")
    assert "HashAggregate" in above
    return not below or "HashAggregate" in below


def test_panel_holds_no_file_in_memory(spark, small):
    assert not _grouped_where_read(report_jobs.clean_panel(spark, small))


def test_repeated_keys_hold_no_file_in_memory(spark, small):
    assert not _grouped_where_read(repeated_keys(read_table(spark, small, "indicators")))
