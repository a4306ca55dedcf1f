"""Each job's result equals the same result written in SQL and run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from gradewise.plans import candidates, cleaning, insights, ratings, requests, training

CASES = [
    (cleaning.rename_columns, cleaning.RENAMED_RECORDS_SQL),
    (cleaning.drop_empty_rows, cleaning.NON_EMPTY_RECORDS_SQL),
    (cleaning.filter_valid_grades, cleaning.VALID_LETTER_RECORDS_SQL),
    (cleaning.load_enrollments, cleaning.VALID_LETTER_RECORDS_SQL),
    (cleaning.encode_grade, cleaning.GRADE_SCORES_SQL),
    (cleaning.dedupe_grade_records, cleaning.DISTINCT_RECORDS_SQL),
    (cleaning.distinct_candidates, cleaning.DISTINCT_TRIPLES_SQL),
    (cleaning.data_quality_report, cleaning.QUALITY_REPORT_SQL),
    (cleaning.late_records, cleaning.LATE_RECORDS_SQL),
    (cleaning.latest_grade_per_attempt, cleaning.LATEST_PER_ATTEMPT_SQL),
    (cleaning.student_lookup, cleaning.COHORT_RECORDS_SQL),
    (cleaning.quarantine_invalid_records, cleaning.QUARANTINED_RECORDS_SQL),
    (cleaning.ingest_grade_records, cleaning.CLEAN_ATTEMPTS_SQL),
    (ratings.filter_positive_gpa, ratings.POSITIVE_GPA_ROWS_SQL),
    (ratings.student_counts, ratings.STUDENT_COUNTS_SQL),
    (ratings.filter_active_students, ratings.ACTIVE_STUDENT_ROWS_SQL),
    (ratings.course_counts, ratings.COURSE_COUNTS_SQL),
    (ratings.filter_popular_courses, ratings.POPULAR_COURSE_ROWS_SQL),
    (ratings.average_retakes, ratings.RETAKE_MEANS_SQL),
    (ratings.round_score, ratings.ROUNDED_MEANS_SQL),
    (ratings.training_ratings, ratings.TRAINING_RATINGS_SQL),
    (ratings.build_ratings_table, ratings.TRAINING_RATINGS_SQL),
    (ratings.decode_grade, ratings.RATING_LETTERS_SQL),
    (ratings.preview_ratings, ratings.FIRST_RATINGS_SQL),
    (ratings.student_course_sets, ratings.STUDENT_COURSE_SETS_SQL),
    (ratings.heavy_student_pairs, ratings.HEAVY_STUDENT_PAIRS_SQL),
    (ratings.train_test_split, ratings.RATING_SPLIT_SQL),
    (ratings.assemble_features, ratings.RATING_FEATURES_SQL),
    (candidates.candidate_pairs, candidates.CANDIDATE_PAIRS_SQL),
    (candidates.untaken_courses, candidates.UNTAKEN_COURSES_SQL),
    (candidates.first_candidates, candidates.FIRST_CANDIDATES_SQL),
    (candidates.export_json, candidates.COURSE_LISTS_SQL),
    (candidates.export_candidate_lists, candidates.CANDIDATE_LISTS_SQL),
    (requests.build_requests, requests.EXPANDED_REQUESTS_SQL),
    (requests.validate_requests, requests.REQUEST_CHECKS_SQL),
    (requests.unscored_requests, requests.UNSCORED_REQUESTS_SQL),
    (requests.cold_start_requests, requests.COLD_START_SQL),
    (requests.factor_scores, requests.FACTOR_SCORES_SQL),
    (requests.factor_store, requests.TAGGED_FACTORS_SQL),
    (requests.eval_rmse, requests.FACTOR_RMSE_SQL),
    (requests.recommend_from_factors, requests.FACTOR_RECOMMENDATIONS_SQL),
    (insights.top_students, insights.TOP_GPA_RECORDS_SQL),
    (insights.top_distinct_students, insights.TOP_DISTINCT_STUDENTS_SQL),
    (insights.course_difficulty_drift, insights.DIFFICULTY_DRIFT_SQL),
    (insights.student_transcripts, insights.TRANSCRIPTS_SQL),
    (insights.course_order_effect, insights.COURSE_ORDER_SQL),
    (requests.request_outcomes, requests.REQUEST_OUTCOMES_SQL),
    (insights.semester_insight, insights.SEMESTER_FIGURES_SQL),
    (insights.student_grade_summary, insights.STUDENT_PROFILES_SQL),
    (insights.course_grade_summary, insights.COURSE_PROFILES_SQL),
    (insights.grade_distribution, insights.LETTER_COUNTS_SQL),
    (insights.retake_improvement, insights.RETAKE_CHANGES_SQL),
    (insights.department_semester_trend, insights.DEPARTMENT_TRENDS_SQL),
    (insights.gpa_conflicts, insights.GPA_CONFLICTS_SQL),
    (insights.sql_insight, insights.GRADE_CODES_TOP_SQL),
    (insights.register_view, insights.VIEW_ROWS_SQL),
    (insights.preview, insights.FIRST_RECORDS_SQL),
    (insights.course_coenrollment, insights.COENROLLMENT_SQL),
    (insights.course_jaccard_neighbors, insights.JACCARD_NEIGHBORS_SQL),
    (training.incidence_matrix, training.INCIDENCE_MATRIX_SQL),
]


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_matches_sql(spark, folder, con, job, sql):
    assert_same(job(spark, folder), con, sql)


@pytest.fixture(scope="module")
def odd_con(odd_folder):
    return duck(odd_folder)


ODD_CASES = [
    (insights.top_distinct_students, insights.TOP_DISTINCT_STUDENTS_SQL),
    (insights.course_difficulty_drift, insights.DIFFICULTY_DRIFT_SQL),
    (insights.student_transcripts, insights.TRANSCRIPTS_SQL),
    (insights.course_order_effect, insights.COURSE_ORDER_SQL),
    (requests.request_outcomes, requests.REQUEST_OUTCOMES_SQL),
    (cleaning.data_quality_report, cleaning.QUALITY_REPORT_SQL),
    (cleaning.dedupe_grade_records, cleaning.DISTINCT_RECORDS_SQL),
    (cleaning.latest_grade_per_attempt, cleaning.LATEST_PER_ATTEMPT_SQL),
    (ratings.training_ratings, ratings.TRAINING_RATINGS_SQL),
    (ratings.average_retakes, ratings.RETAKE_MEANS_SQL),
    (candidates.candidate_pairs, candidates.CANDIDATE_PAIRS_SQL),
    (candidates.export_candidate_lists, candidates.CANDIDATE_LISTS_SQL),
    (requests.cold_start_requests, requests.COLD_START_SQL),
    (insights.gpa_conflicts, insights.GPA_CONFLICTS_SQL),
    (insights.course_grade_summary, insights.COURSE_PROFILES_SQL),
    (cleaning.drop_empty_rows, cleaning.NON_EMPTY_RECORDS_SQL),
    (cleaning.filter_valid_grades, cleaning.VALID_LETTER_RECORDS_SQL),
    (cleaning.encode_grade, cleaning.GRADE_SCORES_SQL),
    (cleaning.ingest_grade_records, cleaning.CLEAN_ATTEMPTS_SQL),
    (cleaning.quarantine_invalid_records, cleaning.QUARANTINED_RECORDS_SQL),
    (cleaning.late_records, cleaning.LATE_RECORDS_SQL),
    (cleaning.student_lookup, cleaning.COHORT_RECORDS_SQL),
    (ratings.heavy_student_pairs, ratings.HEAVY_STUDENT_PAIRS_SQL),
    (candidates.first_candidates, candidates.FIRST_CANDIDATES_SQL),
    (candidates.export_json, candidates.COURSE_LISTS_SQL),
    (requests.validate_requests, requests.REQUEST_CHECKS_SQL),
    (requests.unscored_requests, requests.UNSCORED_REQUESTS_SQL),
    (requests.factor_scores, requests.FACTOR_SCORES_SQL),
    (requests.eval_rmse, requests.FACTOR_RMSE_SQL),
    (insights.top_students, insights.TOP_GPA_RECORDS_SQL),
    (insights.semester_insight, insights.SEMESTER_FIGURES_SQL),
    (insights.student_grade_summary, insights.STUDENT_PROFILES_SQL),
    (insights.grade_distribution, insights.LETTER_COUNTS_SQL),
    (insights.retake_improvement, insights.RETAKE_CHANGES_SQL),
    (insights.department_semester_trend, insights.DEPARTMENT_TRENDS_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[j.__name__ for j, _ in ODD_CASES])
def test_odd_tables_match_sql(spark, odd_folder, odd_con, job, sql):
    assert_same(job(spark, odd_folder), odd_con, sql)
