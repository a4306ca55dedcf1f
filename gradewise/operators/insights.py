"""Reports on students, courses, faculties and semesters.

Inputs are grade records with their id columns named sid and cid. A record
counts as an attempt when its grade is one of the twelve letters exactly.
Per-group rankings use ``row_number`` with a rank filter, which Spark turns into
a partial top-k before the shuffle, so a large faculty never ships all its
students to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions import grades

OVERALL = -1


def _valid(records: DataFrame) -> DataFrame:
    return records.where(grades.is_valid_letter("grade"))


def _share(part, whole):
    return F.when(whole > 0, part / whole)


def top_students(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` valid-letter records with the highest GPA (rows, not students), ranked 1..n.

    Ties are broken by sid, cid, semester, recorded_at and grade, ascending, nulls last.
    """
    rows = _valid(records).where(F.col("gpa").isNotNull() & ~F.isnan("gpa"))
    order = [
        F.desc("gpa"), F.asc_nulls_last("sid"), F.asc_nulls_last("cid"), F.asc_nulls_last("semester"),
        F.asc_nulls_last("recorded_at"), F.asc_nulls_last("grade"),
    ]
    top = rows.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "sid", "cid", "gpa", "grade", "semester")


def top_distinct_students(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` students with the highest GPA on their valid-letter records, each listed once.

    Ties are broken by student id; output rank, sid, gpa.
    """
    rows = _valid(records).where(F.col("sid").isNotNull() & F.col("gpa").isNotNull() & ~F.isnan("gpa"))
    order = [F.desc("gpa"), F.asc("sid")]
    top = rows.groupBy("sid").agg(F.max("gpa").alias("gpa")).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "sid", "gpa")


def attach_clusters(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Valid-letter records with their course's cluster; unclustered courses drop out.

    ``clusters`` is (cid, cluster) with one row per course.
    """
    return _valid(records).join(clusters.select("cid", "cluster"), "cid").select(
        "sid", "cid", "gpa", "grade", "semester", F.col("cluster").cast("int").alias("cluster")
    )


def top_students_by_faculty(records: DataFrame, clusters: DataFrame, n: int = 10) -> DataFrame:
    """Per faculty, the ``n`` students with the highest GPA, then lowest id.

    A student's faculty is the cluster holding most of their valid-letter rows
    (lowest cluster on ties); their GPA is the largest above 0 on those rows.
    Output (faculty, rank, sid, gpa, n_rows in that faculty).
    """
    rows = attach_clusters(records, clusters).where(F.col("sid").isNotNull())
    per_cluster = rows.groupBy("sid", "cluster").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.when(grades.positive_gpa("gpa"), F.col("gpa"))).alias("gpa"),
    )
    per_student = per_cluster.groupBy("sid").agg(
        F.max(F.struct("n_rows", (-F.col("cluster")).alias("neg"))).alias("best"),
        F.max("gpa").alias("gpa"),
    )
    students = per_student.where(F.col("gpa").isNotNull()).select(
        "sid", (-F.col("best.neg")).cast("int").alias("faculty"), "gpa", F.col("best.n_rows").alias("n_rows")
    )
    order = Window.partitionBy("faculty").orderBy(F.desc("gpa"), F.asc("sid"))
    ranked = students.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select("faculty", "rank", "sid", "gpa", "n_rows")


def course_students(records: DataFrame) -> DataFrame:
    """(cid, students): distinct students with a valid letter per course."""
    rows = _valid(records).where(F.col("sid").isNotNull() & F.col("cid").isNotNull())
    return rows.select("cid", "sid").distinct().groupBy("cid").agg(F.count(F.lit(1)).alias("students"))


def top_taken_courses(records: DataFrame, clusters: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` courses with most distinct students per cluster, and overall as faculty -1.

    Ties go to the lower course id. The overall list includes unclustered courses.
    """
    counts = course_students(records)
    per_cluster = counts.join(clusters.select("cid", F.col("cluster").cast("int").alias("faculty")), "cid")
    overall = counts.withColumn("faculty", F.lit(OVERALL))
    both = per_cluster.unionByName(overall)
    order = Window.partitionBy("faculty").orderBy(F.desc("students"), F.asc("cid"))
    ranked = both.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select("faculty", "rank", "cid", "students")


def _attempt_figures():
    score = grades.encode("grade")
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("sid").alias("students"),
        F.avg(score).alias("mean_score"),
        F.avg(F.when(F.col("grade") == grades.FAIL, 1.0).otherwise(0.0)).alias("f_share"),
    ]


def semester_insight(records: DataFrame, semester: int | None = None) -> DataFrame:
    """Per semester: attempts, distinct students and courses, mean score, share of F."""
    rows = _valid(records).where(F.col("semester").isNotNull())
    if semester is not None:
        rows = rows.where(F.col("semester") == semester)
    figures = _attempt_figures()
    out = rows.groupBy("semester").agg(*figures[:2], F.count_distinct("cid").alias("courses"), *figures[2:])
    return out.select("semester", "attempts", "students", "courses", "mean_score", "f_share")


def department_semester_trend(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (department, semester): attempts, distinct students, mean score, share of F.

    Departments come from the catalog; courses it lacks or lists without a
    department form the null department.
    """
    rows = _valid(records).where(F.col("semester").isNotNull())
    depts = catalog.select(F.col("course_id").alias("cid"), "department")
    joined = rows.join(depts, "cid", "left")
    return joined.groupBy("department", "semester").agg(*_attempt_figures())


def grade_cube(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Grades by department, course level and semester, with all subtotals.

    (department, level, semester, totalled, attempts, students, mean_score, f_share). ``totalled`` names the columns that a row sums over,
    which tells a total from the group of courses without a department. Records are summed per student and course
    first, and each of the eight groupings per student next, so that distinct students are a plain count. All records of
    a student are brought together once, and the eight groupings are made where they are.
    """
    # Records without a student count for none, so they need not meet.
    place = F.coalesce("sid", F.xxhash64("cid", "semester"))
    rows = _valid(records).withColumn("place", place).repartition("place")
    score = grades.encode("grade")
    sums = rows.groupBy("place", "sid", "cid", "semester").agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.count(F.when(F.col("grade") == grades.FAIL, 1)).alias("fails")
    )
    courses = catalog.groupBy(F.col("course_id").alias("cid")).agg(F.max(F.struct("department", "level")).alias("c"))
    joined = sums.join(courses, "cid", "left").select("place", "sid", "semester", "n", "total", "fails", "c.department", "c.level")
    kept = ["department", "level", "semester"]
    totals = [",".join(c for i, c in enumerate(kept) if mask >> i & 1) for mask in range(8)]
    each = joined.withColumn("totalled", F.explode(F.array(*map(F.lit, totals))))
    each = each.withColumns({c: F.when(~F.contains("totalled", F.lit(c)), F.col(c)) for c in kept})
    per_student = each.groupBy("place", "sid", *kept, "totalled").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("fails").alias("fails")
    )
    return per_student.groupBy(*kept, "totalled").agg(
        F.sum("n").alias("attempts"), F.count("sid").alias("students"),
        (F.sum("total") / F.sum("n")).alias("mean_score"), (F.sum("fails") / F.sum("n")).alias("f_share"),
    )


def cluster_semester_trend(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per (faculty, semester): attempts, distinct students, mean score, share of F.

    A faculty is a course cluster; records of courses without a cluster are left out.
    """
    rows = attach_clusters(records, clusters).where(F.col("semester").isNotNull())
    out = rows.groupBy(F.col("cluster").alias("faculty"), "semester").agg(*_attempt_figures())
    return out.select("faculty", "semester", "attempts", "students", "mean_score", "f_share")


def student_grade_summary(records: DataFrame) -> DataFrame:
    """One profile row per student."""
    valid = grades.is_valid_letter("grade")
    rows = records.where(F.col("sid").isNotNull())
    return rows.groupBy("sid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, F.lit(1))).alias("attempts"),
        F.count(F.when(F.col("grade") == grades.WITHDRAWAL, F.lit(1))).alias("withdrawals"),
        F.count_distinct(F.when(valid, F.col("cid"))).alias("courses"),
        F.avg(grades.encode("grade")).alias("mean_score"),
        F.max(F.when(grades.positive_gpa("gpa"), F.col("gpa"))).alias("gpa"),
        F.min("semester").alias("first_semester"),
        F.max("semester").alias("last_semester"),
    )


def course_grade_summary(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per course: attempts, students, mean score, fail and withdrawal shares,
    catalog title and department (null for courses the catalog lacks)."""
    valid = grades.is_valid_letter("grade")
    rows = records.where(F.col("cid").isNotNull())
    per = rows.groupBy("cid").agg(
        F.count(F.when(valid, F.lit(1))).alias("attempts"),
        F.count_distinct(F.when(valid, F.col("sid"))).alias("students"),
        F.avg(grades.encode("grade")).alias("mean_score"),
        F.count(F.when(F.col("grade") == grades.FAIL, F.lit(1))).alias("_f"),
        F.count(F.when(F.col("grade") == grades.WITHDRAWAL, F.lit(1))).alias("_w"),
    )
    info = catalog.select(F.col("course_id").alias("cid"), "title", "department")
    return per.join(info, "cid", "left").select(
        "cid", "attempts", "students", "mean_score",
        _share(F.col("_f"), F.col("attempts")).alias("fail_share"),
        _share(F.col("_w"), F.col("attempts") + F.col("_w")).alias("withdrawal_share"),
        "title", "department",
    )


def grade_distribution(records: DataFrame) -> DataFrame:
    """(cid, grade, n, share) for each letter occurring in a course."""
    rows = _valid(records).where(F.col("cid").isNotNull())
    counts = rows.groupBy("cid", "grade").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("cid"))
    return counts.select("cid", "grade", "n", (F.col("n") / total).alias("share"))


def retake_improvement(records: DataFrame) -> DataFrame:
    """Per (sid, cid) attempted in two or more semesters: first and last semester and
    the mean score in each, and their difference."""
    rows = _valid(records).where(
        F.col("sid").isNotNull() & F.col("cid").isNotNull() & F.col("semester").isNotNull()
    )
    per_sem = rows.groupBy("sid", "cid", "semester").agg(F.avg(grades.encode("grade")).alias("mean"))
    per_pair = per_sem.groupBy("sid", "cid").agg(
        F.count(F.lit(1)).alias("semesters"),
        F.min(F.struct("semester", "mean")).alias("first"),
        F.max(F.struct("semester", "mean")).alias("last"),
    )
    return per_pair.where(F.col("semesters") >= 2).select(
        "sid", "cid", "semesters",
        F.col("first.semester").alias("first_semester"), F.col("last.semester").alias("last_semester"),
        F.col("first.mean").alias("first_score"), F.col("last.mean").alias("last_score"),
        (F.col("last.mean") - F.col("first.mean")).alias("delta"),
    )


def gpa_conflicts(records: DataFrame) -> DataFrame:
    """Students whose records carry two or more distinct positive GPAs, with min, max and
    the GPA of the latest recorded row (larger GPA on equal times)."""
    rows = records.where(F.col("sid").isNotNull() & grades.positive_gpa("gpa"))
    latest = F.max(F.when(F.col("recorded_at").isNotNull(), F.struct("recorded_at", "gpa")))
    per = rows.groupBy("sid").agg(
        F.count_distinct("gpa").alias("n_gpas"),
        F.min("gpa").alias("min_gpa"),
        F.max("gpa").alias("max_gpa"),
        latest.alias("_latest"),
    )
    return per.where(F.col("n_gpas") >= 2).select(
        "sid", "n_gpas", "min_gpa", "max_gpa", F.col("_latest.gpa").alias("latest_gpa")
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` visible to SQL as ``name``, replacing any view of that name; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def preview(df: DataFrame, n: int = 10, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sql_insight(spark: SparkSession, statement: str, n: int = 10, args: dict | None = None) -> DataFrame | None:
    """Run a caller's SQL over the registered views and keep its first ``n`` rows.

    An empty statement does nothing and returns None. ``args`` binds named
    parameters, so values never have to be spliced into the text.
    """
    if statement is None or not statement.strip():
        return None
    return spark.sql(statement, args=args).limit(n)
