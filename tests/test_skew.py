"""Hot keys: one course holds a third of all rows and one student repeats many rows.

The rows are made up for the test. Results must stay whole and equal the
SQL statements of the same results computed by DuckDB on the same rows.
"""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from gradewise.functions.grades import LETTERS
from gradewise.operators import cleaning, insights, ratings, similarity
from gradewise.plans import cleaning as cleaning_sql
from gradewise.plans import insights as insights_sql
from gradewise.plans import ratings as ratings_sql
from gradewise.sources.records import RECORD_SCHEMA, rename_id_columns

HOT_COURSE = 9050
HOT_STUDENT = 7


def skewed_rows():
    rows = []
    for i in range(3000):
        sid = 100 + i % 150
        cid = HOT_COURSE if i % 3 == 0 else 10 + (i * 7) % 40
        grade = LETTERS[(i * 5) % 12] if i % 13 else "W"
        gpa = 1.0 + (sid % 30) / 10
        rows.append((sid, cid, gpa, grade, 20201 + i % 4, None, f"batch_{i % 5}.csv", None))
    # One student with many repeated rows of the same attempt, and a few other courses.
    rows += [(HOT_STUDENT, HOT_COURSE, 3.3, "B+", 20211, None, "batch_0.csv", None)] * 400
    rows += [(HOT_STUDENT, c, 3.3, "A-", 20212, None, "batch_1.csv", None) for c in range(10, 16)]
    return rows


@pytest.fixture(scope="module")
def frames(spark):
    raw = spark.createDataFrame(skewed_rows(), RECORD_SCHEMA)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("grade_records", raw.toPandas())
    return rename_id_columns(raw), con


def test_hot_course_holds_a_third(frames):
    records, _ = frames
    total = records.count()
    hot = records.where(f"cid = {HOT_COURSE}").count()
    assert hot * 3 >= total


@pytest.mark.parametrize(
    "job,sql",
    [
        (ratings.training_ratings, ratings_sql.TRAINING_RATINGS_SQL),
        (cleaning.latest_per_attempt, cleaning_sql.LATEST_PER_ATTEMPT_SQL),
        (cleaning.data_quality_report, cleaning_sql.QUALITY_REPORT_SQL),
        (insights.student_grade_summary, insights_sql.STUDENT_PROFILES_SQL),
        (insights.grade_distribution, insights_sql.LETTER_COUNTS_SQL),
        (insights.semester_insight, insights_sql.SEMESTER_FIGURES_SQL),
    ],
    ids=["ratings", "latest", "quality", "students", "distribution", "semesters"],
)
def test_hot_keys_give_whole_results(frames, job, sql):
    records, con = frames
    assert_same(job(records), con, sql)


def test_hot_course_pairs_whole(frames):
    records, con = frames
    assert_same(similarity.coenrollment(ratings.training_ratings(records)), con, insights_sql.COENROLLMENT_SQL)


def test_grade_cube_moves_records_once(spark):
    records = rename_id_columns(spark.createDataFrame(skewed_rows(), RECORD_SCHEMA))
    catalog = spark.createDataFrame([(HOT_COURSE, "Law", 1)], "course_id long, department string, level int")
    plan = insights.grade_cube(records, F.broadcast(catalog))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(place") == 1
    assert "Exchange hashpartitioning(sid" not in plan
