"""Jobs listing candidate and untaken courses per student, and their JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.functions.sqltext import RECORDS
from gradewise.operators import candidates as C
from gradewise.plans.cleaning import records
from gradewise.session import work_dir


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate (sid, cid, gpa) triples the way a serving view lists them, for every student."""
    return C.candidate_pairs(records(spark, folder))


def untaken_courses(spark: SparkSession, folder: str) -> DataFrame:
    """(sid, cid) for every catalog course each student has never attempted."""
    return C.untaken_courses(records(spark, folder))


def first_candidates(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    """The ``k`` smallest candidate courses per student, ranked."""
    return C.first_candidates(records(spark, folder), k)


def export_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each student's attempted courses as JSON Lines; return what was written."""
    out = out_dir or work_dir(spark, "course-lists")
    C.course_lists(records(spark, folder)).write.mode("errorifexists").json(out)
    return spark.read.schema("sid bigint, courses string").json(out)


def export_candidate_lists(spark: SparkSession, folder: str, k: int = 7, out_dir: str | None = None) -> DataFrame:
    """Write each student's ``k`` smallest untaken courses as JSON Lines; return what was written."""
    out = out_dir or work_dir(spark, "candidate-lists")
    C.candidate_lists(records(spark, folder), k).write.mode("errorifexists").json(out)
    return spark.read.schema("sid bigint, courses string").json(out)


# ---- the same results as SQL (DuckDB dialect, over the raw tables), checked by the tests ----

CANDIDATE_PAIRS_SQL = f"""
WITH r AS ({RECORDS}),
cat AS (SELECT DISTINCT cid FROM r WHERE cid IS NOT NULL),
g AS (SELECT sid, gpa, min(cid) AS lo, max(cid) AS hi FROM r WHERE sid IS NOT NULL AND cid IS NOT NULL GROUP BY sid, gpa)
SELECT g.sid, cat.cid, g.gpa FROM g CROSS JOIN cat WHERE g.lo <> g.hi OR cat.cid <> g.lo
"""

UNTAKEN_COURSES_SQL = f"""
WITH r AS ({RECORDS}),
cat AS (SELECT DISTINCT cid FROM r WHERE cid IS NOT NULL),
s AS (SELECT DISTINCT sid FROM r WHERE sid IS NOT NULL)
SELECT s.sid, cat.cid FROM s CROSS JOIN cat
EXCEPT SELECT sid, cid FROM r
"""

FIRST_CANDIDATES_SQL = f"""
SELECT sid, CAST(rank AS INTEGER) AS rank, cid FROM (
  SELECT sid, cid, row_number() OVER (PARTITION BY sid ORDER BY cid) AS rank
  FROM (SELECT DISTINCT sid, cid FROM ({CANDIDATE_PAIRS_SQL})))
WHERE rank <= 7
"""

COURSE_LISTS_SQL = f"""
SELECT sid, '[' || array_to_string(list_sort(list_distinct(list(cid))), ',') || ']' AS courses
FROM ({RECORDS}) WHERE sid IS NOT NULL GROUP BY sid
"""

CANDIDATE_LISTS_SQL = f"""
WITH u AS ({UNTAKEN_COURSES_SQL}),
k AS (SELECT sid, cid FROM u QUALIFY row_number() OVER (PARTITION BY sid ORDER BY cid) <= 7),
a AS (SELECT sid, array_to_string(list_sort(list(cid)), ',') AS txt FROM k GROUP BY sid),
s AS (SELECT DISTINCT student_id AS sid FROM grade_records WHERE student_id IS NOT NULL)
SELECT s.sid, '[' || coalesce(a.txt, '') || ']' AS courses FROM s LEFT JOIN a ON a.sid = s.sid
"""
