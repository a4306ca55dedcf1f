"""Reports that follow students and courses over time: transcripts, course order, changed grading, requests.

Inputs are grade records with their id columns named sid and cid. What is
gathered per student is bounded by the catalog and the number of semesters,
never by the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions import grades
from gradewise.functions.vectors import dot
from gradewise.operators.cleaning import latest_per_attempt

FACTOR_LENGTH = 20


def course_difficulty_drift(records: DataFrame) -> DataFrame:
    """Per course, how its grading changed between the first and the last semester it was taught.

    ``drift`` is the change of the mean score beyond what the students' GPAs
    explain. The expected score of a GPA is read from one least-squares line
    over all courses; its intercept cancels in the difference, so only the slope
    is needed. Courses taught in a single semester give no row.
    """
    gpa = F.col("gpa")
    rows = records.where(
        grades.is_valid_letter("grade") & grades.positive_gpa("gpa") & (gpa < float("inf"))
        & F.col("cid").isNotNull() & F.col("semester").isNotNull()
    ).select("cid", "semester", "gpa", grades.encode("grade").alias("score"))
    slope = rows.agg(
        F.when(F.min("gpa") < F.max("gpa"), F.regr_slope("score", "gpa")).otherwise(0.0).alias("slope")
    ).scalar()
    per_semester = rows.groupBy("cid", "semester").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("score"), F.avg("gpa").alias("gpa")
    )
    figures = F.struct("semester", "n", "score", "gpa")
    ends = per_semester.groupBy("cid").agg(F.min(figures).alias("a"), F.max(figures).alias("z"))
    drift = (F.col("z.score") - F.col("a.score")) - slope * (F.col("z.gpa") - F.col("a.gpa"))
    return ends.where(F.col("a.semester") < F.col("z.semester")).select(
        "cid", F.col("a.semester").alias("first_semester"), F.col("z.semester").alias("last_semester"),
        F.col("a.n").alias("n_first"), F.col("z.n").alias("n_last"),
        F.col("a.score").alias("first_score"), F.col("z.score").alias("last_score"), F.round(drift, 6).alias("drift"),
    )


def student_transcripts(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per student and semester: courses, credits, credits earned, mean score, and running totals.

    The last recorded grade of an attempt counts. A course earns its credits in
    the first semester it is passed, and only then. Courses that the catalog
    lacks carry no credits. After the latest grades are found, all steps work on
    one partitioning by student.
    """
    credits = catalog.groupBy(F.col("course_id").alias("cid")).agg(F.max("credits").alias("credits"))
    latest = latest_per_attempt(records).where(grades.is_valid_letter("grade"))
    attempts = latest.join(credits, "cid", "left").select(
        "sid", "cid", "semester", grades.encode("grade").alias("score"),
        F.coalesce("credits", F.lit(0)).cast("bigint").alias("credits"), (F.col("grade") != grades.FAIL).alias("passed"),
    ).repartition("sid")
    first_pass = F.min(F.when(F.col("passed"), F.col("semester"))).over(Window.partitionBy("sid", "cid"))
    marked = attempts.withColumn("earned", F.when(F.col("semester") == first_pass, F.col("credits")).otherwise(F.lit(0)))
    terms = marked.groupBy("sid", "semester").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("credits").alias("credits"), F.sum("earned").alias("earned"),
        F.sum(F.col("score") * F.col("credits")).alias("points"),
    )
    so_far = Window.partitionBy("sid").orderBy("semester").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def mean(points, weight):
        return F.when(weight > 0, points / weight)

    return terms.select(
        "sid", "semester", "courses", "credits", "earned", mean(F.col("points"), F.col("credits")).alias("mean_score"),
        F.sum("earned").over(so_far).alias("total_earned"),
        mean(F.sum("points").over(so_far), F.sum("credits").over(so_far)).alias("total_mean_score"),
    )


def course_order_effect(records: DataFrame) -> DataFrame:
    """For two courses, how students who started ``prior_cid`` in an earlier semester score in ``cid``.

    A student's score in a course is the mean of the first semester they took it.
    ``n_with`` and ``mean_with`` cover the students who had started the prior
    course before, ``n_without`` and ``mean_without`` all others of ``cid``.
    Pairs that no student took in that order give no row. Each student is one row
    with their courses, so pairs are formed in place and summed before the shuffle.
    """
    rows = records.where(
        grades.is_valid_letter("grade") & F.col("sid").isNotNull() & F.col("cid").isNotNull() & F.col("semester").isNotNull()
    )
    per_semester = rows.groupBy("sid", "cid", "semester").agg(F.avg(grades.encode("grade")).alias("score"))
    starts = per_semester.repartition("sid").groupBy("sid", "cid").agg(F.min(F.struct("semester", "score")).alias("s"))
    taken = starts.groupBy("sid").agg(F.collect_list(F.struct("cid", "s.semester", "s.score")).alias("taken"))
    later = taken.select("taken", F.explode("taken").alias("c"))
    priors = F.filter("taken", lambda p: p["semester"] < F.col("c.semester"))
    # A null prior stands for the course as a whole, so one aggregate gives pairs and totals.
    prior_ids = F.concat(F.transform(priors, lambda p: p["cid"]), F.array(F.lit(None).cast("bigint")))
    sums = later.select(F.explode(prior_ids).alias("prior_cid"), F.col("c.cid").alias("cid"), F.col("c.score").alias("score"))
    figures = sums.groupBy("prior_cid", "cid").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    whole = Window.partitionBy("cid")
    n_all = F.max(F.when(F.col("prior_cid").isNull(), F.col("n"))).over(whole)
    total_all = F.max(F.when(F.col("prior_cid").isNull(), F.col("total"))).over(whole)
    rest = figures.withColumn("n_rest", n_all - F.col("n")).withColumn("total_rest", total_all - F.col("total"))
    return rest.where(F.col("prior_cid").isNotNull()).select(
        "prior_cid", "cid", F.col("n").alias("n_with"), (F.col("total") / F.col("n")).alias("mean_with"),
        F.col("n_rest").alias("n_without"),
        F.when(F.col("n_rest") > 0, F.col("total_rest") / F.col("n_rest")).alias("mean_without"),
    )


def request_outcomes(rows: DataFrame, records: DataFrame, student_factors: DataFrame, course_factors: DataFrame,
                     length: int = FACTOR_LENGTH) -> DataFrame:
    """Requested courses with the grade that the factors predict and the grade then earned.

    ``rows`` are (request_id, position, sid, cid, requested_at). The outcome is
    the first valid letter recorded after the request, in a semester for which the
    student had no record of the course before it (later records of such a
    semester correct an old attempt). Of equal times the latest semester counts,
    then the best grade. A semester counts whole or not at all, so one entry per
    semester is enough to decide.
    """
    known = records.where(
        F.col("sid").isNotNull() & F.col("cid").isNotNull() & F.col("semester").isNotNull() & F.col("recorded_at").isNotNull()
    )
    score = grades.encode("grade")
    per_semester = known.groupBy("sid", "cid", "semester").agg(
        F.min("recorded_at").alias("seen"),
        F.min(F.when(score.isNotNull(), F.struct("recorded_at", (-score).alias("worst_first")))).alias("first"),
    ).where(F.col("first").isNotNull())
    entry = F.struct(
        F.col("first.recorded_at").alias("at"), (-F.col("semester")).alias("neg_semester"),
        F.col("first.worst_first").alias("neg_score"), "seen",
    )
    attempts = per_semester.groupBy("sid", "cid").agg(F.collect_list(entry).alias("attempts"))
    s = student_factors.select(F.col("id").alias("sid"), F.col("features").alias("_u"))
    c = course_factors.select(F.col("id").alias("cid"), F.col("features").alias("_v"))
    joined = rows.join(attempts, ["sid", "cid"], "left").join(s, "sid", "left").join(c, "cid", "left")
    outcome = F.array_min(F.filter("attempts", lambda a: a["seen"] > F.col("requested_at")))
    return joined.withColumn("_o", outcome).select(
        "request_id", "position", "sid", "cid", grades.letter_of_prediction(dot("_u", "_v", length)).alias("predicted_grade"),
        (-F.col("_o.neg_semester")).alias("semester"), grades.decode(-F.col("_o.neg_score")).alias("actual_grade"),
    )
