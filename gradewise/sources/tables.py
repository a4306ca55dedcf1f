"""Named tables in a folder: ``<folder>/<name>.parquet`` (a file or a directory of parts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.sources.records import (
    CATALOG_SCHEMA,
    FACTOR_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    read_table,
)

GRADE_RECORDS = "grade_records"
GRADE_REQUESTS = "grade_requests"
COURSE_CATALOG = "course_catalog"
STUDENT_FACTORS = "student_factors"
COURSE_FACTORS = "course_factors"

_SCHEMAS = {
    GRADE_RECORDS: RECORD_SCHEMA,
    GRADE_REQUESTS: REQUEST_SCHEMA,
    COURSE_CATALOG: CATALOG_SCHEMA,
    STUDENT_FACTORS: FACTOR_SCHEMA,
    COURSE_FACTORS: FACTOR_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of a named table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named table with its fixed schema."""
    return read_table(spark, table_path(folder, name), _SCHEMAS.get(name))


def grade_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw grade export."""
    return load(spark, folder, GRADE_RECORDS)


def grade_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The grade-prediction requests."""
    return load(spark, folder, GRADE_REQUESTS)


def course_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The course catalog."""
    return load(spark, folder, COURSE_CATALOG)


def student_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored latent factors of students."""
    return load(spark, folder, STUDENT_FACTORS)


def course_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored latent factors of courses."""
    return load(spark, folder, COURSE_FACTORS)
