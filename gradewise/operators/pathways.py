"""How students move through courses: usual orders of courses, how long a pass takes, and what later success builds on.

Inputs are grade records with their id columns named sid and cid.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions import grades
from gradewise.operators.cleaning import latest_per_attempt
from gradewise.operators.histories import course_order_effect
from gradewise.session import Scratch

# Frequent paths shorter than this say little about a programme and are not returned.
SHORTEST_PATH = 3

# Share of a course's importance that it hands on to the courses it builds on.
HANDED_ON = 0.85
# Differences of mean scores up to this are rounding noise.
LEAST_GAIN = 0.000001


def course_starts(records: DataFrame) -> DataFrame:
    """(sid, cid, semester): the first semester in which a student has a letter grade in a course."""
    rows = records.where(
        grades.is_valid_letter("grade") & F.col("sid").isNotNull() & F.col("cid").isNotNull() & F.col("semester").isNotNull()
    )
    return rows.groupBy("sid", "cid").agg(F.min("semester").alias("semester"))


def frequent_paths(spark: SparkSession, records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Orders of three or more courses that at least ``min_share`` of all students started one after the other.

    (path, students, share). Courses started in the same semester have no order, and others may lie in between.

    Paths grow by one course a round, as in sequential pattern mining. A student starts each course once, so a path is met at
    most once per student and a row per student and path is all that a round needs: it joins the courses which that student
    started later. Only paths that are frequent themselves grow on, and only by a course that often follows the path's last one. The
    rounds end when no path is frequent, at the latest after as many as students have semesters.
    """
    scratch = Scratch(spark, "course-paths")
    starts = scratch.save(course_starts(records), "starts")
    students = starts.select("sid").distinct().count()
    least = max(1, math.ceil(min_share * students - 1e-9))

    common = starts.groupBy("cid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("cid")
    starts = starts.join(common, "cid", "left_semi")
    later = starts.select("sid", F.col("cid").alias("next"), F.col("semester").alias("next_semester"))
    steps = starts.join(later, "sid").where("next_semester > semester")
    usual = steps.groupBy("cid", "next").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("cid", "next")
    # One row per student and two courses that often follow each other, in order.
    steps = scratch.save(steps.join(usual, ["cid", "next"], "left_semi").select("sid", "cid", "next", "next_semester"), "steps")

    rows = steps.select("sid", F.array("cid", "next").alias("path"), F.col("next").alias("cid"))
    found, length = [], 2
    while True:
        grown = rows.join(steps, ["sid", "cid"]).select("sid", F.concat("path", F.array("next")).alias("path"), F.col("next").alias("cid"))
        counts = grown.groupBy("path").agg(F.count(F.lit(1)).alias("students")).where(F.col("students") >= least)
        counts, length = scratch.save(counts, f"paths-{length + 1}"), length + 1
        found.append(counts)
        if counts.isEmpty():
            break
        rows = scratch.save(grown.join(counts.select("path"), "path", "left_semi").select("sid", "path", "cid"), f"rows-{length}")
        if length > SHORTEST_PATH:
            scratch.drop(f"rows-{length - 1}")
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    return paths.withColumn("share", F.col("students") / F.lit(max(students, 1)))


def time_to_pass(records: DataFrame) -> DataFrame:
    """Per course and number of semesters ``n``, the share of students who had passed by then.

    (cid, n, at_risk, passed, passed_share). A student's time runs from the first semester with a record of the course to the first
    passing grade, both included. Students who never pass are counted as long as they stay, up to their last
    semester with any record: they leave the students at risk without a pass (the product-limit estimate).
    Semesters are numbered in their order, so a year without records takes no time.
    """
    latest = latest_per_attempt(records)
    numbers = latest.select("semester").distinct()
    # One row per semester of the whole table, so a single task orders them.
    numbers = numbers.withColumn("number", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("semester")))
    passing = grades.is_valid_letter("grade") & (F.col("grade") != grades.FAIL)
    attempts = latest.join(F.broadcast(numbers), "semester").repartition("sid").groupBy("sid", "cid").agg(
        F.min("number").alias("start"), F.max("number").alias("last"), F.min(F.when(passing, F.col("number"))).alias("pass"),
    )
    stayed = F.max("last").over(Window.partitionBy("sid"))
    times = attempts.select("cid", (F.coalesce("pass", stayed) - F.col("start") + 1).alias("time"), F.col("pass").isNotNull().alias("passed"))
    # From here on there is a row per course and semester at most.
    counts = times.groupBy("cid", "time").agg(F.count(F.lit(1)).alias("students"), F.count(F.when(F.col("passed"), 1)).alias("passed"))
    every = counts.groupBy("cid").agg(F.max("time").alias("longest")).select("cid", F.explode(F.sequence(F.lit(1), "longest")).alias("time"))
    filled = every.join(counts, ["cid", "time"], "left").na.fill(0, ["students", "passed"])
    course = Window.partitionBy("cid").orderBy("time")
    on, up_to = course.rowsBetween(Window.currentRow, Window.unboundedFollowing), course.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = filled.withColumn("at_risk", F.sum("students").over(on))
    left = F.product(1 - F.col("passed") / F.col("at_risk")).over(up_to)
    return at_risk.select("cid", F.col("time").cast("int").alias("n"), "at_risk", "passed", (1 - left).alias("passed_share"))


def course_links(records: DataFrame) -> DataFrame:
    """(cid, prior_cid, share): courses in which students do better after another course, with each one's part in the gain.

    The weight of a link is the gain in mean score times the students who had taken the prior course; the shares of a course sum to 1.
    """
    gain = F.col("mean_with") - F.col("mean_without")
    links = course_order_effect(records).where(gain > LEAST_GAIN).select("cid", "prior_cid", (F.col("n_with") * gain).alias("weight"))
    return links.select("cid", "prior_cid", (F.col("weight") / F.sum("weight").over(Window.partitionBy("cid"))).alias("share"))


def gateway_courses(spark: SparkSession, records: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """(cid, importance): how much success in other courses builds on a course, directly or through further courses.

    Each course hands HANDED_ON of its importance to the courses it builds on, by their shares; one that builds on none hands it to
    all alike. The rest is spread evenly, so importances are above 0 and sum to 1. The links stay a table in Spark. Each round
    sums them there and brings back one number per course, until the summed error is below ``tolerance``. A round starts from the
    mix of all earlier ones that comes closest to a solution, which takes far fewer rounds than going on from the last.
    """
    scratch = Scratch(spark, "gateway-courses")
    links = scratch.save(course_links(records), "links")
    courses = [r.cid for r in course_starts(records).select("cid").distinct().sort("cid").collect()]
    place, n = {c: i for i, c in enumerate(courses)}, max(len(courses), 1)
    idle = np.ones(len(courses), bool)
    idle[[place[r.cid] for r in links.select("cid").distinct().collect()]] = False
    schema = "cid long, importance double"
    table = lambda values: spark.createDataFrame(list(zip(courses, values.tolist())), schema)

    importance, results, changes = np.full(len(courses), 1 / n), [], []
    while True:
        handed = links.join(F.broadcast(table(importance)), "cid").groupBy("prior_cid").agg(F.sum(F.col("importance") * F.col("share")))
        result = np.full(len(courses), (1 - HANDED_ON + HANDED_ON * importance[idle].sum()) / n)
        for cid, received in handed.collect():
            result[place[cid]] += HANDED_ON * received
        results.append(result)
        changes.append(result - importance)
        # Handing on shrinks any error by HANDED_ON at least, which bounds what is left by the last change.
        if np.abs(changes[-1]).sum() * HANDED_ON / (1 - HANDED_ON) <= tolerance:
            return table(result)
        steps = np.diff(changes, axis=0).T
        importance = result - np.diff(results, axis=0).T @ np.linalg.lstsq(steps, changes[-1])[0] if steps.size else result
