"""Fragments for SQL written in the DuckDB dialect over the raw tables.

The SQL statements beside each job restate what the job returns in plain
SQL, so tests can compare the Spark result with an independent engine.
"""

from gradewise.functions.grades import LETTERS

# The twelve letters as a SQL list literal, in score order (F first, A last).
LETTER_LIST = "[" + ", ".join(f"'{x}'" for x in LETTERS) + "]"
# The twelve letters as an IN list.
LETTER_SET = "(" + ", ".join(f"'{x}'" for x in LETTERS) + ")"

VALID = f"grade IN {LETTER_SET}"
SCORE = f"CAST(list_position({LETTER_LIST}, grade) - 1 AS INTEGER)"
POSITIVE_GPA = "(gpa > 0 AND NOT isnan(gpa))"

RECORDS = (
    "SELECT student_id AS sid, course_id AS cid, gpa, grade, semester, recorded_at, source_file, remarks "
    "FROM grade_records"
)
SCORED = (
    f"SELECT student_id AS sid, course_id AS cid, gpa, {SCORE} AS score "
    f"FROM grade_records WHERE {VALID} AND {POSITIVE_GPA}"
)
ACTIVE = f"SELECT * FROM ({SCORED}) WHERE sid IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sid) > 6"
POPULAR = f"SELECT * FROM ({ACTIVE}) WHERE cid IS NOT NULL QUALIFY count(*) OVER (PARTITION BY cid) > 20"
RATINGS = (
    "SELECT sid, cid, gpa, CAST(round_even(avg(score), 0) AS INTEGER) AS score FROM ("
    f"SELECT * FROM (SELECT * FROM ({SCORED}) WHERE sid IS NOT NULL AND cid IS NOT NULL "
    "QUALIFY count(*) OVER (PARTITION BY sid) > 6) QUALIFY count(*) OVER (PARTITION BY cid) > 20"
    ") GROUP BY sid, cid, gpa"
)


def letter_at(score: str) -> str:
    """Letter at a 0-based score, null outside 0..11."""
    return f"CASE WHEN {score} BETWEEN 0 AND 11 THEN {LETTER_LIST}[{score} + 1] END"


def clamp_round(x: str) -> str:
    """Clamp to 0..11 then round half to even; NaN and null give null."""
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL ELSE CAST(round_even(least(greatest({x}, 0.0), 11.0), 0) AS INTEGER) END"


VALID_REQUESTS = (
    "SELECT * FROM grade_requests WHERE student_id IS NOT NULL AND gpa IS NOT NULL AND NOT isnan(gpa) "
    "AND gpa <> 0 AND courses IS NOT NULL AND len(courses) > 0"
)


def expanded(requests: str) -> str:
    """One row per list element with its 0-based position."""
    return (
        "SELECT request_id, CAST(generate_subscripts(courses, 1) - 1 AS INTEGER) AS position, "
        "student_id AS sid, unnest(courses) AS cid, gpa FROM (" + requests + ")"
    )


def dot(u: str, v: str) -> str:
    """Left-to-right double sum of products."""
    return (
        f"list_reduce(list_transform(list_zip({u}, {v}), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE)), "
        "lambda a, b: a + b, 0.0)"
    )
