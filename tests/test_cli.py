"""The command-line runner lists and describes every job."""

import contextlib
import io

from freshlane.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description():
    jobs = available_jobs()
    assert {"weekly_risk_from_bronze", "silver_quarantine", "topic_to_bronze",
            "describe_numeric", "gold_latest"} <= set(jobs)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["--list"]) == 0
    lines = out.getvalue().splitlines()
    assert len(lines) == len(jobs)
    assert all(len(line.split(None, 1)) == 2 for line in lines), "a job lacks a description"
