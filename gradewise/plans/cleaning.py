"""Jobs over the raw grade export: loading, cleaning, quarantine and record-level reports.

Every job takes the session and the folder holding the tables
(``<folder>/<name>.parquet``); jobs that write take an output folder, by
default a fresh one under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.functions.sqltext import LETTER_SET, POSITIVE_GPA, RECORDS, SCORE, VALID
from gradewise.operators import cleaning
from gradewise.session import work_dir
from gradewise.sources import tables
from gradewise.sources.records import rename_id_columns

ATTEMPTS_VIEW = "attempts"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The export with its id columns named sid and cid."""
    return rename_id_columns(tables.grade_records(spark, folder))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every record unchanged, first two columns named sid and cid by position."""
    return records(spark, folder)


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The export without rows that are null in every column."""
    return cleaning.drop_empty_rows(records(spark, folder))


def filter_valid_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose grade is one of the twelve letters exactly."""
    return cleaning.filter_valid_grades(records(spark, folder))


def load_enrollments(spark: SparkSession, folder: str, drop_empty: bool = False) -> DataFrame:
    """The export with id columns named, optionally without empty rows, valid letters only."""
    return cleaning.load_enrollments(tables.grade_records(spark, folder), drop_empty)


def encode_grade(spark: SparkSession, folder: str) -> DataFrame:
    """(grade, score) for every record, all-null and repeated rows included."""
    from gradewise.functions import grades

    return records(spark, folder).select("grade", grades.encode("grade").alias("score"))


def ingest_grade_records(spark: SparkSession, folder: str, out_dir: str | None = None,
                         view: str = ATTEMPTS_VIEW) -> DataFrame:
    """Clean the export into the attempts table, write it and register it as a SQL view."""
    out = out_dir or work_dir(spark, "attempts")
    cleaning.clean_attempts(tables.grade_records(spark, folder)).write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    written.createOrReplaceTempView(view)
    return written


def dedupe_grade_records(spark: SparkSession, folder: str) -> DataFrame:
    """The export without exact repeated rows (re-sent batches) and without empty rows."""
    return cleaning.dedupe_records(records(spark, folder))


def distinct_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (sid, cid, gpa) triples of the raw records."""
    return cleaning.distinct_triples(records(spark, folder))


def quarantine_invalid_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted rows to the cleaned table and rejected rows with their reason;
    return the quarantined rows as written."""
    out = out_dir or work_dir(spark, "quarantine")
    accepted, quarantined = cleaning.split_quarantine(records(spark, folder))
    accepted.write.mode("errorifexists").parquet(f"{out}/accepted")
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined")


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each cleaning check, to judge an export before training on it."""
    return cleaning.data_quality_report(records(spark, folder))


def late_records(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Records entered at least ``days`` days after their semester closed, with the delay."""
    return cleaning.late_records(records(spark, folder), days)


def latest_grade_per_attempt(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently recorded row per (student, course, semester): corrections replace earlier grades."""
    return cleaning.latest_per_attempt(records(spark, folder))


def student_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every student who sent a prediction request."""
    requests = tables.grade_requests(spark, folder)
    return cleaning.student_lookup(records(spark, folder), requests, "student_id")


# ---- the same results as SQL (DuckDB dialect, over the raw tables), checked by the tests ----

_ALL_NULL = (
    "(sid IS NULL AND cid IS NULL AND gpa IS NULL AND grade IS NULL AND semester IS NULL "
    "AND recorded_at IS NULL AND source_file IS NULL AND remarks IS NULL)"
)

RENAMED_RECORDS_SQL = RECORDS

NON_EMPTY_RECORDS_SQL = f"SELECT * FROM ({RECORDS}) WHERE NOT {_ALL_NULL}"

VALID_LETTER_RECORDS_SQL = f"SELECT * FROM ({RECORDS}) WHERE {VALID}"

GRADE_SCORES_SQL = f"SELECT grade, CASE WHEN {VALID} THEN {SCORE} END AS score FROM grade_records"

CLEAN_ATTEMPTS_SQL = (
    "SELECT sid, cid, CASE WHEN isnan(gpa) THEN NULL ELSE gpa END AS gpa, grade, semester, recorded_at, "
    f"source_file, remarks, {SCORE} AS score FROM ({RECORDS}) WHERE NOT {_ALL_NULL} AND {VALID}"
)

DISTINCT_RECORDS_SQL = f"SELECT DISTINCT * FROM ({RECORDS}) WHERE NOT {_ALL_NULL}"

DISTINCT_TRIPLES_SQL = f"SELECT DISTINCT sid, cid, gpa FROM ({RECORDS})"

QUARANTINED_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN sid IS NULL THEN 'no_student'
                 WHEN cid IS NULL THEN 'no_course'
                 WHEN grade IS NULL OR grade NOT IN {LETTER_SET} THEN 'bad_grade'
                 WHEN NOT coalesce({POSITIVE_GPA}, false) THEN 'bad_gpa' END AS reason
  FROM ({RECORDS}) WHERE NOT {_ALL_NULL})
WHERE reason IS NOT NULL
"""

QUALITY_REPORT_SQL = f"""
WITH r AS ({RECORDS}), ne AS (SELECT * FROM r WHERE NOT {_ALL_NULL})
SELECT 'rows' AS "check", count(*) AS n FROM r
UNION ALL SELECT 'empty', count(*) FROM r WHERE {_ALL_NULL}
UNION ALL SELECT 'repeated', (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r))
UNION ALL SELECT 'no_student', count(*) FROM ne WHERE sid IS NULL
UNION ALL SELECT 'no_course', count(*) FROM ne WHERE cid IS NULL
UNION ALL SELECT 'null_grade', count(*) FROM ne WHERE grade IS NULL
UNION ALL SELECT 'invalid_grade', count(*) FROM ne WHERE grade IS NOT NULL AND grade NOT IN {LETTER_SET}
UNION ALL SELECT 'null_gpa', count(*) FROM ne WHERE gpa IS NULL
UNION ALL SELECT 'nan_gpa', count(*) FROM ne WHERE isnan(gpa)
UNION ALL SELECT 'zero_or_negative_gpa', count(*) FROM ne WHERE NOT isnan(gpa) AND gpa <= 0
UNION ALL SELECT 'null_semester', count(*) FROM ne WHERE semester IS NULL
"""

LATE_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(floor((epoch_us(recorded_at) - epoch_us(CASE semester % 10
           WHEN 1 THEN make_timestamp(semester // 10, 7, 1, 0, 0, 0)
           WHEN 2 THEN make_timestamp(semester // 10 + 1, 2, 1, 0, 0, 0) END)) / 86400000000.0) AS INTEGER) AS days_late
  FROM ({RECORDS}) WHERE semester IS NOT NULL AND recorded_at IS NOT NULL)
WHERE days_late >= 30
"""

LATEST_PER_ATTEMPT_SQL = f"""
SELECT sid, cid, gpa, grade, semester, recorded_at, source_file, remarks FROM ({RECORDS})
WHERE sid IS NOT NULL AND cid IS NOT NULL AND semester IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sid, cid, semester ORDER BY recorded_at DESC NULLS LAST,
  grade DESC NULLS LAST, source_file DESC NULLS LAST, gpa DESC NULLS LAST, remarks DESC NULLS LAST) = 1
"""

COHORT_RECORDS_SQL = (
    f"SELECT * FROM ({RECORDS}) WHERE sid IN "
    "(SELECT student_id FROM grade_requests WHERE student_id IS NOT NULL)"
)
