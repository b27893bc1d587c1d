"""Jobs that write: append and replace semantics, CSV and JSON round trips."""

from __future__ import annotations

import glob
import json
import os

from panel_analytics.plans import (catalog_jobs, regression_jobs,
                                   report_jobs)
from panel_analytics.sources.stored import read_stored, write_table
from panel_analytics.sources.tables import read_table

from .compare import assert_same_rows


def test_stopped_writes_leave_the_table_as_it_was(spark, scratch):
    target = os.path.join(scratch, "t")

    def stop_before_commit(folder):  # all files moved in, but no marker yet
        spark.range(100, 107).write.parquet(os.path.join(target, folder))
        os.remove(os.path.join(target, folder, "_SUCCESS"))

    stop_before_commit("version=1/batch=1")
    write_table(spark.range(3), target)
    stop_before_commit("version=2/batch=2")
    write_table(spark.range(3, 5), target)
    stop_before_commit("version=3/batch=1")
    assert sorted(r.id for r in read_stored(spark, target).collect()) == [0, 1, 2, 3, 4]
    write_table(read_stored(spark, target).where("id > 2"), target, "overwrite")
    assert sorted(r.id for r in read_stored(spark, target).collect()) == [3, 4]


def test_append_prediction_results(spark, small, scratch):
    got = regression_jobs.append_prediction_results(spark, small, os.path.join(scratch, "t"))
    stored = read_table(spark, small, "regression_result")
    both = stored.unionByName(regression_jobs.regression_study(spark, small))
    assert_same_rows(got.columns, got.collect(), both.columns, both.collect())


def test_clean_panel_written_by_year(spark, small, scratch):
    out = os.path.join(scratch, "clean")
    panel = report_jobs.write_clean_panel(spark, small, out)
    assert glob.glob(os.path.join(out, "version=1", "batch=1", "year=*"))
    back = read_stored(spark, out).select(*panel.columns)
    assert_same_rows(back.columns, back.collect(), panel.columns, panel.collect())


def test_split_indicators_partitions_input(spark, small, scratch):
    clean, bad = os.path.join(scratch, "clean"), os.path.join(scratch, "bad")
    report_jobs.split_indicators(spark, small, clean, bad)
    total = read_table(spark, small, "indicators").count()
    assert read_stored(spark, clean).count() + read_stored(spark, bad).count() == total


def test_json_records_keep_order_and_nulls(spark, small, scratch):
    out = os.path.join(scratch, "json")
    rows = catalog_jobs.write_correlations_json(spark, small, out)
    lines = [json.loads(line) for f in sorted(glob.glob(os.path.join(out, "*.json")))
             for line in open(f)]
    assert len(lines) == rows.count()
    assert all(list(d) == ["country", "indicatorcode", "targetcode", "correlationvalue"]
               for d in lines)
    assert all(d["correlationvalue"] is None or isinstance(d["correlationvalue"], str)
               for d in lines)


def test_ordered_extract_csv_keeps_order(spark, small, scratch):
    out = os.path.join(scratch, "extract")
    rows = report_jobs.export_ordered_extract(spark, small, out)
    files = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    lines = [line.rstrip("\n").split(",") for f in files for line in list(open(f))[1:]]
    assert len(lines) == rows.count()
    keys = [(c, i, int(y) if y else 10**6) for c, i, y, _ in lines]
    assert keys == sorted(keys)


def test_merged_panel_versions_are_reproducible(spark, small, scratch):
    from panel_analytics.plans import ingest_jobs
    root = os.path.join(scratch, "panel")
    first = ingest_jobs.publish_merged_panel(spark, small, root)
    second = ingest_jobs.publish_merged_panel(spark, small, root)
    assert first.endswith("version=1") and second.endswith("version=2")
    a, b = spark.read.parquet(first), spark.read.parquet(second)
    assert_same_rows(a.columns, a.collect(), b.columns, b.collect())
    sources = {r.source for r in a.select("source").distinct().collect()}
    assert sources == {"panel", "posted"}
