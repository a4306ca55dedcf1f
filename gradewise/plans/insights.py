"""Report jobs: student, course and semester figures, similarity and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.functions.sqltext import POSITIVE_GPA, RATINGS, RECORDS, SCORE, VALID
from gradewise.operators import histories as H
from gradewise.operators import insights as I
from gradewise.operators import periods
from gradewise.operators import ratings as R
from gradewise.operators import similarity as S
from gradewise.plans.cleaning import LATEST_PER_ATTEMPT_SQL, records
from gradewise.session import materialise, work_dir
from gradewise.sources import tables

RECORDS_VIEW = "grade_records"

# Default statement of ``sql_insight``: attempts and mean score per letter code as typed.
GRADE_CODES_SQL = """
SELECT grade, count(*) AS records, count(DISTINCT student_id) AS students
FROM grade_records
GROUP BY grade
ORDER BY records DESC, grade ASC NULLS LAST
"""


def top_students(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` valid-letter records with the highest GPA."""
    return I.top_students(records(spark, folder), n)


def top_distinct_students(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` students with the highest GPA, each listed once."""
    return I.top_distinct_students(records(spark, folder), n)


def course_difficulty_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each course's mean score between its first and last semesters, adjusted for its students' GPA."""
    return H.course_difficulty_drift(records(spark, folder))


def student_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every student's courses, credits and mean score per semester, with running totals."""
    return H.student_transcripts(records(spark, folder), tables.course_catalog(spark, folder))


def course_order_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Scores in a course of students who took another course before it, against its other students."""
    return H.course_order_effect(records(spark, folder))


def students_in_any_period(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct students from any semester to any later one, read from summaries written to ``out_dir``."""
    out = out_dir or work_dir(spark, "semester-summaries")
    periods.add_summaries(records(spark, folder), out)
    return periods.students_in_periods(spark, out)


def semester_insight(spark: SparkSession, folder: str, semester: int | None = None) -> DataFrame:
    """Attempts, students, courses, mean score and F share per semester (or for one semester)."""
    return I.semester_insight(records(spark, folder), semester)


def student_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per student."""
    return I.student_grade_summary(records(spark, folder))


def course_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per course with its figures and catalog title and department."""
    return I.course_grade_summary(records(spark, folder), tables.course_catalog(spark, folder))


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each letter per course."""
    return I.grade_distribution(records(spark, folder))


def retake_improvement(spark: SparkSession, folder: str) -> DataFrame:
    """First and last semester scores of courses a student took in two or more semesters."""
    return I.retake_improvement(records(spark, folder))


def department_semester_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, students, mean score and F share per catalog department and semester."""
    return I.department_semester_trend(records(spark, folder), tables.course_catalog(spark, folder))


def grade_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Grades by department, course level and semester with all subtotals."""
    return I.grade_cube(records(spark, folder), tables.course_catalog(spark, folder))


def gpa_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Students whose records carry more than one GPA, with the range and the latest value."""
    return I.gpa_conflicts(records(spark, folder))


def sql_insight(spark: SparkSession, folder: str, statement: str = GRADE_CODES_SQL, n: int = 10) -> DataFrame | None:
    """Register the export as a view and run a statement over it, keeping ``n`` rows."""
    tables.grade_records(spark, folder).createOrReplaceTempView(RECORDS_VIEW)
    return I.sql_insight(spark, statement, n)


def _ratings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings written once: the similarity plans read them in several branches."""
    return materialise(spark, R.training_ratings(records(spark, folder)), "ratings", min_partitions=1)


def register_view(spark: SparkSession, folder: str, name: str = RECORDS_VIEW) -> DataFrame:
    """Register the raw export as a SQL view and return it as SQL sees it."""
    return I.register_view(tables.grade_records(spark, folder), name)


PREVIEW_ORDER = ["student_id", "course_id", "semester", "recorded_at", "grade", "gpa", "source_file", "remarks"]


def preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw records in a total order, for inspection."""
    from pyspark.sql import functions as F

    order = [F.asc_nulls_last(c) for c in PREVIEW_ORDER]
    return I.preview(tables.grade_records(spark, folder), n, order)


def course_coenrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of rated courses sharing students, with the shared and total student counts."""
    return S.coenrollment(_ratings_table(spark, folder))


def course_jaccard_neighbors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each rated course's ``k`` most similar courses by Jaccard similarity of their students."""
    return S.jaccard_neighbors(_ratings_table(spark, folder), k)


def approx_similar_courses(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Course pairs with Jaccard similarity at least ``threshold``, found with MinHash and verified exactly."""
    return S.similar_courses(_ratings_table(spark, folder), threshold)


def approx_course_students(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct students per course, exact for small courses."""
    return S.approx_course_students(records(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the valid-letter scores per course."""
    return S.approx_score_quantiles(records(spark, folder))


# ---- the same results as SQL (DuckDB dialect, over the raw tables), checked by the tests ----

TOP_GPA_RECORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gpa DESC, sid ASC NULLS LAST, cid ASC NULLS LAST, semester ASC NULLS LAST,
       recorded_at ASC NULLS LAST, grade ASC NULLS LAST) AS INTEGER) AS rank, sid, cid, gpa, grade, semester
FROM ({RECORDS}) WHERE {VALID} AND gpa IS NOT NULL AND NOT isnan(gpa)
ORDER BY rank LIMIT 10
"""

SEMESTER_FIGURES_SQL = f"""
SELECT semester, count(*) AS attempts, count(DISTINCT sid) AS students, count(DISTINCT cid) AS courses,
       avg({SCORE}) AS mean_score, avg(CASE WHEN grade = 'F' THEN 1.0 ELSE 0.0 END::DOUBLE) AS f_share
FROM ({RECORDS}) WHERE {VALID} AND semester IS NOT NULL GROUP BY semester
"""

STUDENT_PROFILES_SQL = f"""
SELECT sid, count(*) AS "rows", count(*) FILTER (WHERE {VALID}) AS attempts,
       count(*) FILTER (WHERE grade = 'W') AS withdrawals,
       count(DISTINCT cid) FILTER (WHERE {VALID}) AS courses,
       avg(CASE WHEN {VALID} THEN {SCORE} END) AS mean_score,
       max(gpa) FILTER (WHERE {POSITIVE_GPA}) AS gpa,
       min(semester) AS first_semester, max(semester) AS last_semester
FROM ({RECORDS}) WHERE sid IS NOT NULL GROUP BY sid
"""

COURSE_PROFILES_SQL = f"""
WITH per AS (
  SELECT cid, count(*) FILTER (WHERE {VALID}) AS attempts, count(DISTINCT sid) FILTER (WHERE {VALID}) AS students,
         avg(CASE WHEN {VALID} THEN {SCORE} END) AS mean_score,
         count(*) FILTER (WHERE grade = 'F') AS f, count(*) FILTER (WHERE grade = 'W') AS w
  FROM ({RECORDS}) WHERE cid IS NOT NULL GROUP BY cid)
SELECT per.cid, attempts, students, mean_score,
       CASE WHEN attempts > 0 THEN f / attempts END AS fail_share,
       CASE WHEN attempts + w > 0 THEN w / (attempts + w) END AS withdrawal_share,
       c.title, c.department
FROM per LEFT JOIN course_catalog c ON c.course_id = per.cid
"""

LETTER_COUNTS_SQL = f"""
SELECT cid, grade, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY cid) AS share
FROM ({RECORDS}) WHERE {VALID} AND cid IS NOT NULL GROUP BY cid, grade
"""

RETAKE_CHANGES_SQL = f"""
WITH per AS (
  SELECT sid, cid, semester, avg({SCORE}) AS m FROM ({RECORDS})
  WHERE {VALID} AND sid IS NOT NULL AND cid IS NOT NULL AND semester IS NOT NULL GROUP BY sid, cid, semester)
SELECT sid, cid, count(*) AS semesters, min(semester) AS first_semester, max(semester) AS last_semester,
       arg_min(m, semester) AS first_score, arg_max(m, semester) AS last_score,
       arg_max(m, semester) - arg_min(m, semester) AS delta
FROM per GROUP BY sid, cid HAVING count(*) >= 2
"""

DEPARTMENT_TRENDS_SQL = f"""
SELECT c.department, r.semester, count(*) AS attempts, count(DISTINCT r.sid) AS students,
       avg({SCORE}) AS mean_score, avg(CASE WHEN r.grade = 'F' THEN 1.0 ELSE 0.0 END::DOUBLE) AS f_share
FROM ({RECORDS}) r LEFT JOIN course_catalog c ON c.course_id = r.cid
WHERE {VALID} AND r.semester IS NOT NULL GROUP BY c.department, r.semester
"""

GRADE_CUBE_SQL = f"""
SELECT department, level, semester,
       concat_ws(',', CASE WHEN grouping(department) = 1 THEN 'department' END, CASE WHEN grouping(level) = 1 THEN 'level' END,
                 CASE WHEN grouping(semester) = 1 THEN 'semester' END) AS totalled,
       count(*) AS attempts, count(DISTINCT sid) AS students, avg({SCORE}) AS mean_score,
       avg(CASE WHEN grade = 'F' THEN 1.0 ELSE 0.0 END::DOUBLE) AS f_share
FROM ({RECORDS}) r LEFT JOIN (SELECT course_id, max({{'d': department, 'l': level}}) AS c FROM course_catalog GROUP BY course_id) k ON k.course_id = r.cid,
LATERAL (SELECT k.c.d AS department, k.c.l AS level)
WHERE {VALID} GROUP BY CUBE (department, level, semester)
"""

GPA_CONFLICTS_SQL = f"""
WITH r AS (SELECT * FROM ({RECORDS}) WHERE sid IS NOT NULL AND {POSITIVE_GPA}),
l AS (SELECT sid, gpa AS latest_gpa FROM r WHERE recorded_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sid ORDER BY recorded_at DESC, gpa DESC) = 1)
SELECT r.sid, count(DISTINCT r.gpa) AS n_gpas, min(r.gpa) AS min_gpa, max(r.gpa) AS max_gpa,
       any_value(l.latest_gpa) AS latest_gpa
FROM r LEFT JOIN l ON l.sid = r.sid GROUP BY r.sid HAVING count(DISTINCT r.gpa) >= 2
"""

GRADE_CODES_TOP_SQL = GRADE_CODES_SQL.strip() + " LIMIT 10"

COENROLLMENT_SQL = f"""
WITH p AS (SELECT DISTINCT sid, cid FROM ({RATINGS})), s AS (SELECT cid, count(*) AS n FROM p GROUP BY cid)
SELECT a.cid AS cid_a, b.cid AS cid_b, count(*) AS shared, any_value(sa.n) AS students_a, any_value(sb.n) AS students_b
FROM p a JOIN p b ON a.sid = b.sid AND a.cid < b.cid JOIN s sa ON sa.cid = a.cid JOIN s sb ON sb.cid = b.cid
GROUP BY a.cid, b.cid
"""

JACCARD_NEIGHBORS_SQL = f"""
WITH j AS (SELECT cid_a, cid_b, shared / (students_a + students_b - shared) AS jac FROM ({COENROLLMENT_SQL})),
b AS (SELECT cid_a AS cid, cid_b AS neighbor, jac FROM j UNION ALL SELECT cid_b, cid_a, jac FROM j)
SELECT cid, CAST(rank AS INTEGER) AS rank, neighbor, jac AS jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY jac DESC, neighbor ASC) AS rank FROM b)
WHERE rank <= 5
"""

VIEW_ROWS_SQL = "SELECT * FROM grade_records"

FIRST_RECORDS_SQL = (
    "SELECT * FROM grade_records ORDER BY student_id NULLS LAST, course_id NULLS LAST, semester NULLS LAST, "
    "recorded_at NULLS LAST, grade NULLS LAST, gpa NULLS LAST, source_file NULLS LAST, remarks NULLS LAST LIMIT 10"
)

TOP_DISTINCT_STUDENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gpa DESC, sid) AS INTEGER) AS rank, sid, gpa FROM (
  SELECT sid, max(gpa) AS gpa FROM ({RECORDS})
  WHERE {VALID} AND sid IS NOT NULL AND gpa IS NOT NULL AND NOT isnan(gpa) GROUP BY sid)
ORDER BY rank LIMIT 10
"""

DIFFICULTY_DRIFT_SQL = f"""
WITH r AS (SELECT cid, semester, gpa, {SCORE} AS score FROM ({RECORDS})
           WHERE {VALID} AND {POSITIVE_GPA} AND NOT isinf(gpa) AND cid IS NOT NULL AND semester IS NOT NULL),
line AS (SELECT CASE WHEN min(gpa) < max(gpa) THEN regr_slope(score, gpa) ELSE 0 END AS slope,
                CASE WHEN min(gpa) < max(gpa) THEN regr_intercept(score, gpa) ELSE avg(score) END AS base FROM r),
ends AS (SELECT cid, min(semester) AS a, max(semester) AS z FROM r GROUP BY cid HAVING min(semester) < max(semester))
SELECT r.cid, any_value(a) AS first_semester, any_value(z) AS last_semester,
       count(*) FILTER (WHERE semester = a) AS n_first, count(*) FILTER (WHERE semester = z) AS n_last,
       avg(score) FILTER (WHERE semester = a) AS first_score, avg(score) FILTER (WHERE semester = z) AS last_score,
       round(avg(score - base - slope * gpa) FILTER (WHERE semester = z)
             - avg(score - base - slope * gpa) FILTER (WHERE semester = a), 6) AS drift
FROM r JOIN ends ON ends.cid = r.cid CROSS JOIN line GROUP BY r.cid
"""

TRANSCRIPTS_SQL = f"""
WITH a AS (SELECT l.sid, l.cid, l.semester, l.grade, {SCORE} AS score, coalesce(c.credits, 0) AS credits
           FROM ({LATEST_PER_ATTEMPT_SQL}) l
           LEFT JOIN (SELECT course_id, max(credits) AS credits FROM course_catalog GROUP BY course_id) c
           ON c.course_id = l.cid WHERE {VALID}),
e AS (SELECT a.*, CASE WHEN grade <> 'F' AND NOT EXISTS (
        SELECT 1 FROM a b WHERE b.sid = a.sid AND b.cid = a.cid AND b.semester < a.semester AND b.grade <> 'F')
      THEN credits ELSE 0 END AS earned FROM a),
t AS (SELECT sid, semester, count(*) AS courses, CAST(sum(credits) AS BIGINT) AS credits,
             CAST(sum(earned) AS BIGINT) AS earned, sum(score * credits) AS points FROM e GROUP BY sid, semester)
SELECT sid, semester, courses, credits, earned, CASE WHEN credits > 0 THEN points / credits END AS mean_score,
       CAST(sum(earned) OVER w AS BIGINT) AS total_earned,
       CASE WHEN sum(credits) OVER w > 0 THEN sum(points) OVER w / sum(credits) OVER w END AS total_mean_score
FROM t WINDOW w AS (PARTITION BY sid ORDER BY semester)
"""

COURSE_ORDER_SQL = f"""
WITH per AS (SELECT sid, cid, semester, avg({SCORE}) AS score FROM ({RECORDS})
             WHERE {VALID} AND sid IS NOT NULL AND cid IS NOT NULL AND semester IS NOT NULL GROUP BY sid, cid, semester),
f AS (SELECT sid, cid, min(semester) AS semester, arg_min(score, semester) AS score FROM per GROUP BY sid, cid),
w AS (SELECT p.cid AS prior_cid, c.cid, count(*) AS n, sum(c.score) AS total
      FROM f p JOIN f c ON c.sid = p.sid AND p.semester < c.semester GROUP BY p.cid, c.cid),
t AS (SELECT cid, count(*) AS n, sum(score) AS total FROM f GROUP BY cid)
SELECT w.prior_cid, w.cid, w.n AS n_with, w.total / w.n AS mean_with, t.n - w.n AS n_without,
       CASE WHEN t.n > w.n THEN (t.total - w.total) / (t.n - w.n) END AS mean_without
FROM w JOIN t ON t.cid = w.cid
"""
