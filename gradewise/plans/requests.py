"""Jobs over prediction requests and stored latent factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.sqltext import RATINGS, RECORDS, SCORE, VALID, VALID_REQUESTS, clamp_round, dot, expanded, letter_at
from gradewise.operators import histories, models, requests as Q, scoring
from gradewise.operators import ratings as R
from gradewise.plans.cleaning import records
from gradewise.session import work_dir
from gradewise.sources import factors as store
from gradewise.sources import tables


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request expanded to one row per requested course, without validation."""
    return Q.expand_requests(tables.grade_requests(spark, folder))


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request labelled valid or invalid with the first failing check."""
    return Q.validate_requests(tables.grade_requests(spark, folder))


def unscored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requested courses that the stored factors cannot score."""
    rows = Q.expand_valid_requests(tables.grade_requests(spark, folder))
    return Q.unscored_requests(rows, tables.student_factors(spark, folder), tables.course_factors(spark, folder))


def cold_start_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request: courses asked, whether the student has factors, and how many courses can be scored."""
    return Q.cold_start_summary(
        tables.grade_requests(spark, folder), tables.student_factors(spark, folder), tables.course_factors(spark, folder)
    )


def factor_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every expanded request row (no validation) whose student and course have stored factors."""
    rows = Q.expand_requests(tables.grade_requests(spark, folder))
    scored = scoring.factor_scores(rows, tables.student_factors(spark, folder), tables.course_factors(spark, folder))
    return scored.select("request_id", "position", "sid", "cid", "raw", "score")


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Requested courses that students went on to take: the grade predicted from factors beside the one earned."""
    valid = Q.valid_requests(tables.grade_requests(spark, folder))
    rows = valid.select("request_id", F.posexplode("courses").alias("position", "cid"),
                        F.col("student_id").alias("sid"), "requested_at")
    return histories.request_outcomes(
        rows, records(spark, folder), tables.student_factors(spark, folder), tables.course_factors(spark, folder)
    )


def factor_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write both stored factor tables as JSON Lines and read them back as one tagged table."""
    out = out_dir or work_dir(spark, "factors")
    return store.store_and_reload(
        spark, tables.student_factors(spark, folder), tables.course_factors(spark, folder), out
    )


def eval_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of stored factors against the training ratings."""
    ratings = R.training_ratings(records(spark, folder))
    return models.factor_rmse(ratings, tables.student_factors(spark, folder), tables.course_factors(spark, folder))


def recommend_from_factors(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    """For each student with stored factors, the ``k`` untaken courses with the highest dot product."""
    from gradewise.functions import grades

    top = scoring.top_untaken_by_factors(
        records(spark, folder), tables.student_factors(spark, folder), tables.course_factors(spark, folder), k
    )
    return top.select("sid", "rank", "cid", "score", grades.letter_of_prediction("score").alias("predicted_grade"))


# ---- the same results as SQL (DuckDB dialect, over the raw tables), checked by the tests ----

EXPANDED_REQUESTS_SQL = expanded("SELECT * FROM grade_requests")

REQUEST_CHECKS_SQL = """
SELECT request_id, reason IS NULL AS valid, reason FROM (
  SELECT request_id, CASE WHEN student_id IS NULL THEN 'no_student'
                          WHEN gpa IS NULL OR isnan(gpa) OR gpa = 0 THEN 'no_gpa'
                          WHEN courses IS NULL OR len(courses) = 0 THEN 'no_courses' END AS reason
  FROM grade_requests)
"""

UNSCORED_REQUESTS_SQL = f"""
SELECT * FROM ({expanded(VALID_REQUESTS)}) e
WHERE NOT EXISTS (SELECT 1 FROM student_factors s WHERE s.id = e.sid)
   OR NOT EXISTS (SELECT 1 FROM course_factors c WHERE c.id = e.cid)
"""

COLD_START_SQL = f"""
WITH v AS ({VALID_REQUESTS}),
e AS (SELECT request_id, unnest(courses) AS cid FROM v),
sc AS (SELECT e.request_id, count(*) AS n FROM e JOIN course_factors c ON c.id = e.cid GROUP BY e.request_id)
SELECT v.request_id, CAST(len(v.courses) AS INTEGER) AS n_courses, s.id IS NOT NULL AS student_known,
       CAST(CASE WHEN s.id IS NULL THEN 0 ELSE coalesce(sc.n, 0) END AS INTEGER) AS n_scored, v.channel
FROM v LEFT JOIN student_factors s ON s.id = v.student_id LEFT JOIN sc ON sc.request_id = v.request_id
"""

FACTOR_SCORES_SQL = f"""
SELECT request_id, position, sid, cid, raw, {clamp_round("raw")} AS score FROM (
  SELECT e.request_id, e.position, e.sid, e.cid, {dot("s.features", "c.features")} AS raw
  FROM ({EXPANDED_REQUESTS_SQL}) e JOIN student_factors s ON s.id = e.sid JOIN course_factors c ON c.id = e.cid)
"""

TAGGED_FACTORS_SQL = """
SELECT 'student' AS kind, id, features FROM student_factors
UNION ALL SELECT 'course' AS kind, id, features FROM course_factors
"""

FACTOR_RMSE_SQL = f"""
WITH j AS (
  SELECT r.score, CASE WHEN s.features IS NOT NULL AND c.features IS NOT NULL
                       THEN {dot("s.features", "c.features")} END AS p
  FROM ({RATINGS}) r LEFT JOIN student_factors s ON s.id = r.sid LEFT JOIN course_factors c ON c.id = r.cid)
SELECT count(p) AS n, count(*) - count(p) AS dropped,
       CASE WHEN count(p) > 0 THEN sqrt(avg((p - score) * (p - score))) END AS rmse
FROM j
"""

FACTOR_RECOMMENDATIONS_SQL = f"""
WITH t AS (SELECT DISTINCT sid, cid FROM ({RECORDS}) WHERE sid IS NOT NULL AND cid IS NOT NULL),
cand AS (
  SELECT s.id AS sid, c.id AS cid, {dot("s.features", "c.features")} AS score
  FROM student_factors s CROSS JOIN course_factors c
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.sid = s.id AND t.cid = c.id))
SELECT sid, CAST(rank AS INTEGER) AS rank, cid, score, {letter_at(clamp_round("score"))} AS predicted_grade FROM (
  SELECT *, row_number() OVER (PARTITION BY sid ORDER BY score DESC, cid ASC) AS rank FROM cand)
WHERE rank <= 7
"""

REQUEST_OUTCOMES_SQL = f"""
WITH e AS (SELECT request_id, CAST(generate_subscripts(courses, 1) - 1 AS INTEGER) AS position, student_id AS sid,
                  unnest(courses) AS cid, requested_at FROM ({VALID_REQUESTS})),
r AS (SELECT *, {SCORE} AS score, {VALID} AS ok FROM ({RECORDS}) WHERE recorded_at IS NOT NULL AND semester IS NOT NULL),
o AS (SELECT e.request_id, e.position, r.semester, r.grade FROM e
      JOIN r ON r.sid = e.sid AND r.cid = e.cid AND r.recorded_at > e.requested_at AND r.ok
      WHERE NOT EXISTS (SELECT 1 FROM r b WHERE b.sid = e.sid AND b.cid = e.cid AND b.semester = r.semester
                        AND b.recorded_at <= e.requested_at)
      QUALIFY row_number() OVER (PARTITION BY e.request_id, e.position
                                 ORDER BY r.recorded_at, r.semester DESC, r.score DESC) = 1)
SELECT e.request_id, e.position, e.sid, e.cid, {letter_at("f.score")} AS predicted_grade, o.semester, o.grade AS actual_grade
FROM e LEFT JOIN ({FACTOR_SCORES_SQL}) f ON f.request_id = e.request_id AND f.position = e.position
LEFT JOIN o ON o.request_id = e.request_id AND o.position = e.position
"""
