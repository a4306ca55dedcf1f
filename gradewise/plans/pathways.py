"""Jobs on how students move through courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.functions.sqltext import RECORDS, VALID
from gradewise.operators import pathways as P
from gradewise.plans.cleaning import LATEST_PER_ATTEMPT_SQL, records


def course_paths(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Orders of three or more courses that at least ``min_share`` of the students follow."""
    return P.frequent_paths(spark, records(spark, folder), min_share)


def time_to_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Per course, the share of students who have passed it after one, two or more semesters."""
    return P.time_to_pass(records(spark, folder))


def gateway_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Courses by how much success in other courses builds on them."""
    return P.gateway_courses(spark, records(spark, folder))


# ---- the same results as SQL (DuckDB dialect, over the raw tables), checked by the tests ----

COURSE_PATHS_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED (
  SELECT sid, cid, min(semester) AS semester FROM ({RECORDS})
  WHERE {VALID} AND sid IS NOT NULL AND cid IS NOT NULL AND semester IS NOT NULL GROUP BY sid, cid),
total AS (SELECT count(DISTINCT sid) AS n FROM s),
paths(sid, path, semester, students) AS (
  SELECT sid, [cid], semester, CAST(0 AS BIGINT) FROM s
  UNION ALL
  SELECT sid, path, semester, students FROM (
    SELECT p.sid, list_append(p.path, s.cid) AS path, s.semester, count(*) OVER (PARTITION BY list_append(p.path, s.cid)) AS students
    FROM paths p JOIN s ON s.sid = p.sid AND s.semester > p.semester)
  WHERE students >= 0.01 * (SELECT n FROM total))
SELECT path, any_value(students) AS students, any_value(students) / (SELECT n FROM total) AS share
FROM paths WHERE len(path) >= 3 GROUP BY path
"""

TIME_TO_PASS_SQL = f"""
WITH l AS (SELECT sid, cid, grade, dense_rank() OVER (ORDER BY semester) AS k FROM ({LATEST_PER_ATTEMPT_SQL})),
a AS (SELECT sid, cid, min(k) AS k, min(k) FILTER (WHERE {VALID} AND grade <> 'F') AS pass FROM l GROUP BY sid, cid),
z AS (SELECT sid, max(k) AS k FROM l GROUP BY sid),
t AS (SELECT cid, coalesce(pass, z.k) - a.k + 1 AS time, pass IS NOT NULL AS passed FROM a JOIN z ON z.sid = a.sid),
n AS (SELECT cid, unnest(range(1, max(time) + 1)) AS n FROM t GROUP BY cid),
r AS (SELECT n.cid, n.n, count(*) AS at_risk, count(*) FILTER (WHERE t.time = n.n AND t.passed) AS passed
      FROM n JOIN t ON t.cid = n.cid AND t.time >= n.n GROUP BY n.cid, n.n)
SELECT cid, CAST(n AS INTEGER) AS n, at_risk, passed, 1 - product(1 - passed / at_risk) OVER (PARTITION BY cid ORDER BY n) AS passed_share FROM r
"""
