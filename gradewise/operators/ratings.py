"""From cleaned attempts to training ratings: support thresholds, retake averaging, split.

Threshold rule: keep students with more than ``min_student_rows - 1`` scored
rows (repeats and retakes count), then, counting only the rows left, keep
courses with more than ``min_course_rows - 1`` rows. Students are not
rechecked after the course step. The rating of a (student, course, GPA) is the
mean score of its rows, rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions import grades
from gradewise.session import Scratch
from gradewise.operators.cleaning import filter_valid_grades

MIN_STUDENT_ROWS = 7
MIN_COURSE_ROWS = 21
SPLIT_SEED = 12
# Training share 0.8: the first four hex digits of the split hash below 0xcccd (52429 / 65536).
TRAIN_PREFIX_BOUND = "cccd"


def scored_rows(records: DataFrame) -> DataFrame:
    """Valid-letter rows with a GPA above zero, projected to (sid, cid, gpa, score).

    ``records`` has its id columns named sid and cid. Repeated rows are kept.
    """
    valid = filter_valid_grades(records).where(grades.positive_gpa("gpa"))
    return valid.select("sid", "cid", "gpa", grades.encode("grade").alias("score"))


def student_counts(scored: DataFrame) -> DataFrame:
    """Scored rows per student before any threshold (partial aggregation, no raw shuffle)."""
    return scored.where(F.col("sid").isNotNull()).groupBy("sid").agg(F.count(F.lit(1)).alias("n"))


def course_counts(rows: DataFrame) -> DataFrame:
    """Rows per course (not distinct students)."""
    return rows.where(F.col("cid").isNotNull()).groupBy("cid").agg(F.count(F.lit(1)).alias("n"))


def filter_active_students(scored: DataFrame, min_rows: int = MIN_STUDENT_ROWS) -> DataFrame:
    """Every row of students with at least ``min_rows`` scored rows.

    Counts are aggregated map-side and the rows are filtered by a semi join, so a
    student with very many rows is split by adaptive skew handling rather than
    held in one window partition.
    """
    active = student_counts(scored).where(F.col("n") >= min_rows).select("sid")
    return scored.where(F.col("sid").isNotNull()).join(active, "sid", "left_semi")


def filter_popular_courses(rows: DataFrame, min_rows: int = MIN_COURSE_ROWS) -> DataFrame:
    """Every row of courses with at least ``min_rows`` rows among ``rows``."""
    popular = course_counts(rows).where(F.col("n") >= min_rows).select("cid")
    return rows.where(F.col("cid").isNotNull()).join(popular, "cid", "left_semi").select(*rows.columns)


def supported_triples(
    scored: DataFrame,
    min_student_rows: int = MIN_STUDENT_ROWS,
    min_course_rows: int = MIN_COURSE_ROWS,
    count_courseless_rows: bool = False,
) -> DataFrame:
    """(sid, cid, gpa, n, total) for the rows that pass both thresholds.

    Rows are summed per (sid, cid, gpa) first: the partial aggregate collapses
    retakes and re-sent rows before any shuffle. Both thresholds count rows, so
    they are sums of ``n`` over the much smaller triple table. The student sum is
    a window over triples; a student has at most one triple per course and GPA,
    so no window partition grows with the raw row count. Course totals are a tiny
    aggregate that adaptive execution broadcasts for the semi join.

    Rows without a course never reach the output. With ``count_courseless_rows``
    they still count toward their student's threshold, as in the row-level
    ``filter_active_students`` followed by ``filter_popular_courses``.
    """
    keyed = scored.where(F.col("sid").isNotNull())
    if not count_courseless_rows:
        keyed = keyed.where(F.col("cid").isNotNull())
    triples = keyed.groupBy("sid", "cid", "gpa").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")
    )
    per_student = F.sum("n").over(Window.partitionBy("sid"))
    active = triples.withColumn("_student_rows", per_student).where(F.col("_student_rows") >= min_student_rows)
    active = active.drop("_student_rows").where(F.col("cid").isNotNull())
    # The course totals also carry the score total. Its test is always true
    # (scores are never negative), but it keeps the column alive, so both uses
    # of ``active`` stay identical and share the exchange of the aggregated rows;
    # only the cheap window after it runs twice.
    popular = (
        active.groupBy("cid")
        .agg(F.sum("n").alias("_course_rows"), F.sum("total").alias("_course_total"))
        .where((F.col("_course_rows") >= min_course_rows) & (F.col("_course_total") >= 0))
    )
    return active.join(popular.select("cid"), "cid", "left_semi").select("sid", "cid", "gpa", "n", "total")


def average_retakes(triples: DataFrame) -> DataFrame:
    """Mean score and row count per (sid, cid, gpa), before rounding."""
    return triples.select(
        "sid", "cid", "gpa", (F.col("total") / F.col("n")).alias("mean_score"), F.col("n").cast("bigint").alias("n")
    )


def round_score(df: DataFrame, mean: str = "mean_score", score: str = "score") -> DataFrame:
    """Add the rounded score: nearest integer, halves to even."""
    return df.withColumn(score, grades.round_half_even(mean))


def ratings_from_triples(triples: DataFrame) -> DataFrame:
    """(sid, cid, gpa, score): the mean of each triple's rows rounded half to even."""
    return triples.select("sid", "cid", "gpa", grades.round_half_even(F.col("total") / F.col("n")).alias("score"))


def training_ratings(
    records: DataFrame, min_student_rows: int = MIN_STUDENT_ROWS, min_course_rows: int = MIN_COURSE_ROWS
) -> DataFrame:
    """The ratings every model trains on: (sid, cid, gpa, score), unique on (sid, cid, gpa).

    ``records`` has its id columns named sid and cid.
    """
    return ratings_from_triples(supported_triples(scored_rows(records), min_student_rows, min_course_rows))


def stable_support_core(
    spark: SparkSession,
    records: DataFrame,
    min_student_rows: int = MIN_STUDENT_ROWS,
    min_course_rows: int = MIN_COURSE_ROWS,
) -> DataFrame:
    """Ratings from the largest subset in which every student and every course passes.

    Both thresholds are re-applied until nothing changes. The fixpoint is unique
    (passing sets are closed under union), so removing every failing student and
    course at once in each round converges to it, however many rounds that takes.
    Each round works on the aggregated triples and is written to the shared work
    folder, so the lineage stays one round long; the table before it is removed.
    """
    scratch = Scratch(spark, "support-core")

    keyed = scored_rows(records).where(F.col("sid").isNotNull() & F.col("cid").isNotNull())
    current = keyed.groupBy("sid", "cid", "gpa").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    current = scratch.save(current, "round-0")
    size, turn = current.count(), 0
    while True:
        turn += 1
        students = current.groupBy("sid").agg(F.sum("n").alias("m")).where(F.col("m") >= min_student_rows)
        courses = current.groupBy("cid").agg(F.sum("n").alias("m")).where(F.col("m") >= min_course_rows)
        kept = current.join(students.select("sid"), "sid", "left_semi").join(courses.select("cid"), "cid", "left_semi")
        current = scratch.save(kept.select("sid", "cid", "gpa", "n", "total"), f"round-{turn}")
        scratch.drop(f"round-{turn - 1}")
        before, size = size, current.count()
        if size == before:
            break
    return ratings_from_triples(current)


def split_key(seed: int = SPLIT_SEED):
    """Hex digest of (seed, sid, cid): depends only on the pair and the seed, never on layout."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("sid").cast("string"), F.col("cid").cast("string")))


def train_test_split(ratings: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Every rating once, with ``held_out`` true for about 20% of (sid, cid) pairs."""
    return ratings.withColumn("held_out", F.substring(split_key(seed), 1, 4) >= F.lit(TRAIN_PREFIX_BOUND))


def split(ratings: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) parts of the ratings."""
    tagged = train_test_split(ratings, seed)
    return tagged.where(~F.col("held_out")).drop("held_out"), tagged.where(F.col("held_out")).drop("held_out")


def student_course_sets(ratings: DataFrame) -> DataFrame:
    """Each rated student's distinct courses, sorted, with their number.

    The list is bounded by the catalog, however many ratings a student has.
    """
    return ratings.groupBy("sid").agg(F.sort_array(F.collect_set("cid")).alias("courses")).select(
        "sid", "courses", F.size("courses").alias("n_courses")
    )


def heavy_student_pairs(ratings: DataFrame, min_courses: int = 16) -> DataFrame:
    """Distinct (sid, cid) of students with at least ``min_courses`` distinct rated courses."""
    pairs = ratings.select("sid", "cid").distinct()
    per_student = F.count(F.lit(1)).over(Window.partitionBy("sid"))
    return pairs.withColumn("_k", per_student).where(F.col("_k") >= min_courses).drop("_k")


def preview(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` ratings in (sid, cid, gpa) order; a top-k, not a full sort."""
    return ratings.orderBy("sid", "cid", "gpa").limit(n)
