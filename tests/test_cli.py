"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

import pytest

from gradewise.__main__ import job_parameters, jobs, main


def test_writes_result(spark, small_folder):
    out = tempfile.mkdtemp(prefix="run-cli-") + "/semesters"
    assert main(["semester_insight", "--tables", small_folder, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["semester", "attempts", "students", "courses", "mean_score", "f_share"]
    assert written.count() > 0


def test_job_parameters_are_typed_and_checked():
    assert job_parameters(jobs()["top_students"], ["n=3"]) == {"n": 3}
    assert job_parameters(jobs()["sql_insight"], ["statement=SELECT 1 = 1", "n=2"]) == {"statement": "SELECT 1 = 1", "n": 2}
    for wrong in (["k=3"], ["n"], ["n=1", "n=2"]):
        with pytest.raises(ValueError):
            job_parameters(jobs()["top_students"], wrong)
    with pytest.raises(ValueError, match="models_dir"):
        job_parameters(jobs()["score_with_saved_models"], [])
