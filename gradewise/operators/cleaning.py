"""Cleaning the raw export: empty rows, letters, repeats, quarantine and quality checks.

All functions take the export with its first two columns named ``sid`` and
``cid`` (see ``sources.records.rename_id_columns``) unless stated otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions import grades
from gradewise.sources.records import rename_id_columns

RECORD_COLUMNS = ["sid", "cid", "gpa", "grade", "semester", "recorded_at", "source_file", "remarks"]


def not_empty(df: DataFrame) -> Column:
    """True when at least one column holds a value. A NaN counts as a value."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in df.columns])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows that are null in every column; all other rows pass unchanged.

    ``na.drop`` is not used because it treats NaN as missing.
    """
    return df.where(not_empty(df))


def filter_valid_grades(df: DataFrame, grade: str = "grade") -> DataFrame:
    """Keep rows whose grade is one of the twelve letters, matched exactly."""
    return df.where(grades.is_valid_letter(grade))


def with_score(df: DataFrame, grade: str = "grade", score: str = "score") -> DataFrame:
    """Add the numeric score of the letter (F=0 .. A=11; null for anything else)."""
    return df.withColumn(score, grades.encode(grade))


def load_enrollments(raw: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Name the id columns by position, optionally drop empty rows, keep valid letters."""
    df = rename_id_columns(raw)
    if drop_empty:
        df = drop_empty_rows(df)
    return filter_valid_grades(df)


def nan_gpa_to_null(df: DataFrame, gpa: str = "gpa") -> DataFrame:
    """Turn a NaN GPA into null, so that later tests treat it as missing."""
    return df.withColumn(gpa, F.when(~F.isnan(gpa), F.col(gpa)))


def clean_attempts(raw: DataFrame) -> DataFrame:
    """The cleaned attempts table: ids named, empty rows dropped, valid letters only,
    NaN GPA made null, numeric score added. Repeats and retakes are kept."""
    df = drop_empty_rows(rename_id_columns(raw))
    df = filter_valid_grades(df)
    return with_score(nan_gpa_to_null(df))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per distinct full row, with null equal to null and NaN equal to NaN;
    empty rows are dropped. Retakes differ in semester or time and stay apart."""
    return drop_empty_rows(records).dropDuplicates()


def distinct_triples(records: DataFrame) -> DataFrame:
    """Distinct (sid, cid, gpa) of the raw records, nulls and NaN compared as values."""
    return records.select("sid", "cid", "gpa").dropDuplicates()


QUARANTINE_REASONS = ["no_student", "no_course", "bad_grade", "bad_gpa"]


def rejection_reason(sid: str = "sid", cid: str = "cid", grade: str = "grade", gpa: str = "gpa") -> Column:
    """The first failed check, or null for an acceptable record."""
    return (
        F.when(F.col(sid).isNull(), F.lit("no_student"))
        .when(F.col(cid).isNull(), F.lit("no_course"))
        .when(~grades.is_valid_letter(grade), F.lit("bad_grade"))
        .when(~grades.positive_gpa(gpa), F.lit("bad_gpa"))
    )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Non-empty records with a ``reason`` column (null when accepted)."""
    return drop_empty_rows(records).withColumn("reason", rejection_reason())


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): empty rows are discarded; quarantined rows carry a reason."""
    tagged = with_rejection_reason(records)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return accepted, quarantined


QUALITY_CHECKS = [
    "rows",
    "empty",
    "repeated",
    "no_student",
    "no_course",
    "null_grade",
    "invalid_grade",
    "null_gpa",
    "nan_gpa",
    "zero_or_negative_gpa",
    "null_semester",
]


def data_quality_report(records: DataFrame) -> DataFrame:
    """Rows meeting each cleaning check, in one shuffle.

    Rows are first grouped on all their columns (map-side combined, so re-sent
    batches collapse before the shuffle); every check is then a weighted count
    over the distinct rows, and 'repeated' is the weight beyond one. Long remarks are
    compared by their SHA-256 digest, which no short remark is as long as, so they aren't shuffled.
    """
    cols = records.columns
    long_text = F.length("remarks") >= 64
    records = records.withColumn("remarks", F.when(long_text, F.sha2("remarks", 256)).otherwise(F.col("remarks")))
    grouped = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    empty = ~not_empty(records)
    present = ~empty
    g = F.col("grade")
    gpa = F.col("gpa")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    conds = {
        "rows": F.lit(True),
        "empty": empty,
        "no_student": present & F.col("sid").isNull(),
        "no_course": present & F.col("cid").isNull(),
        "null_grade": present & g.isNull(),
        "invalid_grade": present & g.isNotNull() & ~g.isin(grades.LETTERS),
        "null_gpa": present & gpa.isNull(),
        "nan_gpa": present & gpa.isNotNull() & F.isnan(gpa),
        "zero_or_negative_gpa": present & gpa.isNotNull() & ~F.isnan(gpa) & (gpa <= 0),
        "null_semester": present & F.col("semester").isNull(),
    }
    aggs = [weighted(c).alias(k) for k, c in conds.items()]
    aggs.append(F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated"))
    totals = grouped.agg(*aggs)
    stack = ", ".join(f"'{k}', `{k}`" for k in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check, n)")


def latest_per_attempt(records: DataFrame) -> DataFrame:
    """One row per (sid, cid, semester): the most recently recorded one.

    Later times win, null times are oldest; ties go to the largest grade, then the
    largest source file (nulls smallest). A struct maximum is an ordinary
    aggregate, so it combines map-side and a busy key never lands whole in one task.
    """
    keyed = records.where(F.col("sid").isNotNull() & F.col("cid").isNotNull() & F.col("semester").isNotNull())
    best = F.max(F.struct("recorded_at", "grade", "source_file", "gpa", "remarks")).alias("_best")
    return keyed.groupBy("sid", "cid", "semester").agg(best).select(
        "sid", "cid", "_best.gpa", "_best.grade", "semester", "_best.recorded_at", "_best.source_file", "_best.remarks"
    )


def semester_close(semester: Column | str) -> Column:
    """00:00 UTC on 1 July of the year for term 1, on 1 February of the next year for term 2."""
    s = F.col(semester) if isinstance(semester, str) else semester
    year = (s / 10).cast("int")
    term = s % 10
    return (
        F.when(term == 1, F.make_timestamp(year, F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
        .when(term == 2, F.make_timestamp(year + 1, F.lit(2), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
    )


def late_records(records: DataFrame, days: int = 30) -> DataFrame:
    """Records entered at least ``days`` whole days after their semester closed, with the delay."""
    close = semester_close("semester")
    micros_late = F.unix_micros("recorded_at") - F.unix_micros(close)
    days_late = F.floor(micros_late / F.lit(86_400_000_000)).cast("int")
    return (
        records.where(F.col("semester").isNotNull() & F.col("recorded_at").isNotNull())
        .withColumn("days_late", days_late)
        .where(F.col("days_late") >= days)
    )


def student_lookup(records: DataFrame, students: DataFrame, sid: str = "sid") -> DataFrame:
    """All records of a cohort of students. A semi join: each record appears at most once
    however often its student occurs in the cohort."""
    cohort = students.select(F.col(sid).alias("sid")).where(F.col("sid").isNotNull())
    return records.join(cohort, "sid", "left_semi")
