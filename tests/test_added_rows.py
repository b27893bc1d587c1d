"""Posts and study results added for good: later jobs see them, and streams count no post twice."""

from __future__ import annotations

import os

import pytest

from panel_analytics.__main__ import jobs, main
from panel_analytics.operators import ingest
from panel_analytics.plans import  series_jobs
from panel_analytics.sources.tables import read_table
from panel_analytics.streaming import observations, studies, traffic

from .test_robustness import same


@pytest.fixture(scope="module")
def taken_in(spark, small, tmp_path_factory):
    """A writable copy of the tables, one file each as loaders leave them, after a refresh of the studies."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(small):
        if not name.startswith(("documents", "pages", "embeddings")):
            with open(os.path.join(small, name), "rb") as old, open(os.path.join(folder, name), "wb") as new:
                new.write(old.read())
    series_jobs.refresh_studies_from_posts(spark, folder)
    return folder


@pytest.mark.parametrize("stream", [
    observations.append_observations_stream, observations.posted_observations_hourly,
    observations.latest_posted_values_stream, traffic.lookup_traffic_windows,
    studies.correlation_study_after_posts, studies.correlation_study_history, series_jobs.series_unit_mismatch])
def test_posts_taken_in_change_no_job_over_the_log(spark, small, taken_in, stream):
    same(stream(spark, taken_in), stream(spark, small))


def test_write_steps_start_from_the_command_line(spark, small, scratch):
    assert {"write_clean_panel", "split_indicators", "write_matrix_exports", "export_ordered_extract",
            "write_correlations_json", "publish_merged_panel", "start_study_refresh"} <= set(jobs(writers=True))
    assert main(["run", "split_indicators", "--tables", small, "--out", f"{scratch}/split"]) == 0
    assert os.listdir(f"{scratch}/split/quarantine")
    assert main(["run", "start_study_refresh", "--tables", small, "--out", f"{scratch}/study"]) == 0
    same(studies.read_study(spark, f"{scratch}/study"), studies.correlation_study_after_posts(spark, small))
