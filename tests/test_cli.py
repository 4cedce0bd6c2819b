"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from codetrawl.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(available_jobs())
    assert {"extract_inventory", "priority_matrix", "audit_end_to_end"} <= set(listed)


def test_writes_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "patterns")
    assert main(["priority_matrix", sf001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["pattern_name", "occurrence_count", "avg_severity", "priority",
                               "fix_guidance"]
    assert written.count() > 0
