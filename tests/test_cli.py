"""The command line lists every job and writes one job's result."""

from __future__ import annotations

import os

from panel_analytics.__main__ import main


def test_run_writes_result(spark, small, scratch):
    out = os.path.join(scratch, "out")
    assert main(["run", "get_country", "--tables", small, "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 1
