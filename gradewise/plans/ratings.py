"""Jobs that build and inspect the training ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions import grades
from gradewise.functions.sqltext import ACTIVE, POPULAR, RATINGS, SCORED, letter_at
from gradewise.operators import corrections, models
from gradewise.operators import ratings as R
from gradewise.plans.cleaning import records
from gradewise.session import work_dir


def filter_positive_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-letter rows with a GPA above zero, as (sid, cid, gpa, score)."""
    return R.scored_rows(records(spark, folder))


def student_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows per student, before any threshold."""
    return R.student_counts(R.scored_rows(records(spark, folder)))


def filter_active_students(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows of students with more than six of them."""
    return R.filter_active_students(R.scored_rows(records(spark, folder)))


def course_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per course among the rows of active students."""
    return R.course_counts(R.filter_active_students(R.scored_rows(records(spark, folder))))


def filter_popular_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of active students in courses with more than twenty such rows."""
    return R.filter_popular_courses(R.filter_active_students(R.scored_rows(records(spark, folder))))


def average_retakes(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per (sid, cid, gpa) over the rows kept by both row-level thresholds."""
    triples = R.supported_triples(R.scored_rows(records(spark, folder)), count_courseless_rows=True)
    return R.average_retakes(triples)


def round_score(spark: SparkSession, folder: str) -> DataFrame:
    """Retake means with their score rounded half to even."""
    return R.round_score(average_retakes(spark, folder)).select("sid", "cid", "gpa", "mean_score", "score")


def training_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings every model trains on."""
    return R.training_ratings(records(spark, folder))


def build_ratings_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the ratings, write them as a table and return the written table."""
    out = out_dir or work_dir(spark, "ratings")
    training_ratings(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def decode_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating with its score turned back into a letter."""
    r = training_ratings(spark, folder)
    return r.select("sid", "cid", "gpa", grades.decode("score").alias("grade"))


def preview_ratings(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` ratings in (sid, cid, gpa) order."""
    return R.preview(training_ratings(spark, folder), n)


def student_course_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated student's sorted distinct courses and their number."""
    return R.student_course_sets(training_ratings(spark, folder))


def heavy_student_pairs(spark: SparkSession, folder: str, min_courses: int = 16) -> DataFrame:
    """(sid, cid) of students with at least ``min_courses`` distinct rated courses."""
    return R.heavy_student_pairs(training_ratings(spark, folder), min_courses)


def train_test_split(spark: SparkSession, folder: str, seed: int = R.SPLIT_SEED) -> DataFrame:
    """Every rating with its held-out flag from the reproducible (sid, cid) hash split."""
    return R.train_test_split(training_ratings(spark, folder), seed)


def stable_support_core(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings from the largest subset in which both thresholds hold at once."""
    return R.stable_support_core(spark, records(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating with its forest features [cid, gpa]."""
    return models.assemble_features(training_ratings(spark, folder))


def apply_corrections(spark: SparkSession, folder: str, since: str = "2026-01-01", out_dir: str | None = None) -> DataFrame:
    """Ratings of the records before ``since`` (UTC), with those recorded from then on merged in, and the scores before the merge."""
    out = out_dir or work_dir(spark, "kept-ratings")
    recs = records(spark, folder)
    new = F.coalesce(F.col("recorded_at") >= F.lit(f"{since} 00:00:00+00:00").cast("timestamp"), F.lit(False))
    corrections.write_ratings(recs.where(~new), out)
    corrections.merge_export(recs.where(new), out, f"since {since}")
    return corrections.merged_ratings(spark, out)


# ---- the same results as SQL (DuckDB dialect, over the raw tables), checked by the tests ----

POSITIVE_GPA_ROWS_SQL = SCORED

STUDENT_COUNTS_SQL = f"SELECT sid, count(*) AS n FROM ({SCORED}) WHERE sid IS NOT NULL GROUP BY sid"

ACTIVE_STUDENT_ROWS_SQL = ACTIVE

COURSE_COUNTS_SQL = f"SELECT cid, count(*) AS n FROM ({ACTIVE}) WHERE cid IS NOT NULL GROUP BY cid"

POPULAR_COURSE_ROWS_SQL = POPULAR

RETAKE_MEANS_SQL = f"SELECT sid, cid, gpa, avg(score) AS mean_score, count(*) AS n FROM ({POPULAR}) GROUP BY sid, cid, gpa"

ROUNDED_MEANS_SQL = (
    "SELECT sid, cid, gpa, mean_score, CAST(round_even(mean_score, 0) AS INTEGER) AS score "
    f"FROM ({RETAKE_MEANS_SQL})"
)

TRAINING_RATINGS_SQL = RATINGS

RATING_LETTERS_SQL = f"SELECT sid, cid, gpa, {letter_at('score')} AS grade FROM ({RATINGS})"

FIRST_RATINGS_SQL = f"SELECT * FROM ({RATINGS}) ORDER BY sid, cid, gpa LIMIT 10"

STUDENT_COURSE_SETS_SQL = (
    "SELECT sid, list_sort(list_distinct(list(cid))) AS courses, CAST(count(DISTINCT cid) AS INTEGER) AS n_courses "
    f"FROM ({RATINGS}) GROUP BY sid"
)

HEAVY_STUDENT_PAIRS_SQL = (
    f"SELECT DISTINCT sid, cid FROM ({RATINGS}) WHERE sid IN "
    f"(SELECT sid FROM ({RATINGS}) GROUP BY sid HAVING count(DISTINCT cid) > 15)"
)

RATING_SPLIT_SQL = (
    "SELECT sid, cid, gpa, score, substr(md5(concat_ws(':', '12', CAST(sid AS VARCHAR), CAST(cid AS VARCHAR))), 1, 4) "
    f">= 'cccd' AS held_out FROM ({RATINGS})"
)

RATING_FEATURES_SQL = f"SELECT sid, cid, gpa, score, [CAST(cid AS DOUBLE), gpa] AS features FROM ({RATINGS})"

# Ratings after a merge with those of the rows recorded before it.
CORRECTED_RATINGS_SQL = f"""
SELECT r.sid, r.cid, r.gpa, r.score, o.score AS previous_score FROM ({RATINGS}) r
LEFT JOIN ({RATINGS.replace("FROM grade_records", "FROM (FROM grade_records WHERE recorded_at IS NULL OR recorded_at < '2026-01-01 00:00:00+00')")}) o
ON o.sid = r.sid AND o.cid = r.cid AND o.gpa = r.gpa
"""
