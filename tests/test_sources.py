"""Readers and writers round-trip awkward records exactly. All rows are made up for the test."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest

from helpers import spark_rows
from gradewise.sources import records, tables
from gradewise.sources.records import RECORD_SCHEMA, read_grade_records, write_csv, write_json_lines

AWKWARD = [
    (1, 10, 3.5, "A", 20201, datetime(2020, 6, 1, 12, 30, 45, 123456, tzinfo=timezone.utc), "a.csv", None),
    (2, 11, float("nan"), " A", 20202, None, "b,c.csv", 'said "fine", then left\nsecond line'),
    (3, None, 0.0, "B ", None, datetime(2021, 1, 31, 23, 59, 59, tzinfo=timezone.utc), "", ""),
    (None, None, None, None, None, None, None, None),
    (4, 12, -1.0, "Ｂ+", 20211, None, "d.csv", "naïve café — 日本語 ÅÄÖ"),
    (4, 12, -1.0, "Ｂ+", 20211, None, "d.csv", "naïve café — 日本語 ÅÄÖ"),
]


@pytest.fixture()
def awkward(spark):
    return spark.createDataFrame(AWKWARD, RECORD_SCHEMA)


def test_csv_round_trip(spark, awkward):
    path = tempfile.mkdtemp(prefix="run-csv-") + "/export"
    write_csv(awkward, path)
    back = read_grade_records(spark, path, "csv")
    assert back.columns == awkward.columns
    assert spark_rows(back) == spark_rows(awkward)


def test_long_csv_exports_are_cut_into_files(spark, awkward, monkeypatch):
    monkeypatch.setattr(records, "CSV_FILE_ROWS", 2)
    path = tempfile.mkdtemp(prefix="run-csv-") + "/export"
    write_csv(awkward.coalesce(1), path)
    back = read_grade_records(spark, path, "csv")
    assert len(back.inputFiles()) == 3
    assert spark_rows(back) == spark_rows(awkward)


def test_csv_with_swapped_columns_fails(spark, awkward):
    path = tempfile.mkdtemp(prefix="run-csv-") + "/swapped"
    first, second, *rest = awkward.columns
    write_csv(awkward.select(second, first, *rest), path)
    with pytest.raises(Exception, match="(?i)header"):
        read_grade_records(spark, path, "csv").collect()


def test_json_round_trip(spark, awkward):
    path = tempfile.mkdtemp(prefix="run-json-") + "/export"
    write_json_lines(awkward, path)
    back = read_grade_records(spark, path, "json")
    assert spark_rows(back) == spark_rows(awkward)


def test_json_matches_fields_by_name(spark):
    path = tempfile.mkdtemp(prefix="run-json-") + "/swapped.json"
    with open(path, "w") as f:
        f.write('{"grade": "C", "course_id": 5, "student_id": 9}\n{}\n')
    rows = read_grade_records(spark, path, "json").collect()
    assert (rows[0]["student_id"], rows[0]["course_id"], rows[0]["grade"]) == (9, 5, "C")
    assert all(v is None for v in rows[1])
