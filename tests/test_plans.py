"""Physical-plan shape: pruning and pushdown reach the scan, no Python in relational jobs, no Cartesian products."""

from __future__ import annotations

import re

import pytest

from gradewise.plans import candidates, cleaning, insights, ratings, requests


def plan_of(df, mode: str = "formatted") -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


RELATIONAL_JOBS = [
    cleaning.data_quality_report,
    cleaning.latest_grade_per_attempt,
    cleaning.late_records,
    cleaning.student_lookup,
    ratings.training_ratings,
    ratings.filter_popular_courses,
    ratings.train_test_split,
    candidates.candidate_pairs,
    candidates.untaken_courses,
    candidates.first_candidates,
    candidates.export_candidate_lists,
    requests.cold_start_requests,
    requests.factor_scores,
    requests.eval_rmse,
    requests.recommend_from_factors,
    insights.semester_insight,
    insights.course_grade_summary,
    insights.retake_improvement,
    insights.gpa_conflicts,
    insights.course_coenrollment,
    insights.approx_similar_courses,
]


@pytest.mark.parametrize("job", RELATIONAL_JOBS, ids=[j.__name__ for j in RELATIONAL_JOBS])
def test_no_python_and_no_cartesian_product(spark, small_folder, job):
    plan = plan_of(job(spark, small_folder))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_ratings_scan_reads_four_columns_with_pushed_filters(spark, small_folder):
    plan = plan_of(ratings.training_ratings(spark, small_folder))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<student_id:bigint,course_id:bigint,gpa:double,grade:string>"}
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "In(grade" in pushed and "GreaterThan(gpa,0.0)" in pushed


def test_ratings_scan_once_and_shuffle_aggregated_rows(spark, small_folder):
    df = ratings.training_ratings(spark, small_folder)
    df.collect()
    final = plan_of(df, "simple").split("Initial Plan")[0]
    # Rows are combined map-side before the first exchange, and the second use of the
    # aggregated rows reuses that exchange instead of scanning the export again.
    assert "partial_count" in final
    assert "ReusedExchange" in final
    assert final.count("Scan parquet") + final.count("FileScan parquet") <= 2


def test_valid_letter_filter_is_pushed_down(spark, small_folder):
    plan = plan_of(cleaning.filter_valid_grades(spark, small_folder))
    assert re.search(r"PushedFilters: \[[^\]]*In\(grade", plan)


def test_semester_report_prunes_columns(spark, small_folder):
    plan = plan_of(insights.semester_insight(spark, small_folder))
    schema = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)[0]
    assert "remarks" not in schema and "source_file" not in schema


def test_catalog_fan_out_keeps_its_partitions(spark, small_folder):
    lines = plan_of(requests.recommend_from_factors(spark, small_folder), "simple").splitlines()
    # The student rows are spread by an explicit count before the catalog fans them out,
    # and the ranking by student reuses that partitioning instead of shuffling the pairs.
    spread = [i for i, line in enumerate(lines) if "REPARTITION_BY_NUM" in line]
    window = [i for i, line in enumerate(lines) if "Window [" in line]
    assert spread and window and window[0] < spread[0]
    between = lines[window[0] + 1:spread[0]]
    assert not [line for line in between if "Exchange" in line and "BroadcastExchange" not in line]
