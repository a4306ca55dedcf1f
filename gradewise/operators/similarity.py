"""Course similarity by shared students, exact and approximate, and approximate per-course statistics.

A course's student set is the distinct students rating it. Exact pair counts
come from a self-join of distinct (student, course) pairs on the student: each
student contributes pairs of their own distinct courses only, which the
catalog bounds however many rows the student has. The approximate search uses
MinHash signatures computed as plain ``min`` aggregates (combined map-side, so a
popular course never gathers its students in one place), banded into buckets,
and every candidate pair is then verified exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions import grades

SMALL_COUNT_BOUND = 1000


def _pairs(ratings: DataFrame) -> DataFrame:
    return ratings.select("sid", "cid").where(F.col("sid").isNotNull() & F.col("cid").isNotNull()).distinct()


def course_sizes(ratings: DataFrame) -> DataFrame:
    """(cid, students): distinct students per course."""
    return _pairs(ratings).groupBy("cid").agg(F.count(F.lit(1)).alias("students"))


def coenrollment(ratings: DataFrame) -> DataFrame:
    """(cid_a, cid_b, shared, students_a, students_b) for course pairs sharing a student, cid_a < cid_b."""
    p = _pairs(ratings)
    a = p.select("sid", F.col("cid").alias("cid_a"))
    b = p.select("sid", F.col("cid").alias("cid_b"))
    shared = (
        a.join(b, "sid").where(F.col("cid_a") < F.col("cid_b")).groupBy("cid_a", "cid_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sizes = course_sizes(ratings)
    sa = sizes.select(F.col("cid").alias("cid_a"), F.col("students").alias("students_a"))
    sb = sizes.select(F.col("cid").alias("cid_b"), F.col("students").alias("students_b"))
    return shared.join(sa, "cid_a").join(sb, "cid_b").select("cid_a", "cid_b", "shared", "students_a", "students_b")


def jaccard_of(shared, students_a, students_b):
    """Intersection over union from the shared count and the two set sizes."""
    return shared / (students_a + students_b - shared)


def jaccard_neighbors(ratings: DataFrame, k: int = 5) -> DataFrame:
    """(cid, rank, neighbor, jaccard): each course's ``k`` most similar courses, similarity above 0.

    Ties on similarity go to the smaller neighbour id. A course has at most one
    row per other course, so the ranking window is bounded by the catalog.
    """
    pairs = coenrollment(ratings).withColumn(
        "jaccard", jaccard_of(F.col("shared"), F.col("students_a"), F.col("students_b"))
    )
    directions = F.array(
        F.struct(F.col("cid_a").alias("cid"), F.col("cid_b").alias("neighbor")),
        F.struct(F.col("cid_b").alias("cid"), F.col("cid_a").alias("neighbor")),
    )
    both = pairs.select(F.explode(directions).alias("d"), "jaccard").select("d.cid", "d.neighbor", "jaccard")
    order = Window.partitionBy("cid").orderBy(F.desc("jaccard"), F.asc("neighbor"))
    ranked = both.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("cid", "rank", "neighbor", "jaccard")


def minhash_signatures(ratings: DataFrame, num_hashes: int, seed: int = 7) -> DataFrame:
    """(cid, sig): per course, the minimum of each of ``num_hashes`` seeded hashes over its students."""
    p = _pairs(ratings)
    mins = [F.min(F.xxhash64(F.lit(seed * 1_000_003 + i), F.col("sid"))).alias(f"h{i}") for i in range(num_hashes)]
    sig = p.groupBy("cid").agg(*mins)
    return sig.select("cid", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def similar_courses(
    ratings: DataFrame, threshold: float = 0.5, bands: int = 25, rows_per_band: int = 3, seed: int = 7
) -> DataFrame:
    """(cid_a, cid_b, jaccard) for course pairs with exact Jaccard at least ``threshold``,
    found among MinHash band collisions rather than by comparing every pair.

    A pair with similarity s becomes a candidate with probability
    1 - (1 - s^r)^b; with r = 3 and b = 25 that is above 0.99 for s = 0.6.
    Candidates are verified with exact counts.
    """
    sig = minhash_signatures(ratings, bands * rows_per_band, seed)
    band_keys = sig.select(
        "cid",
        F.posexplode(
            F.array(*[
                F.xxhash64(*[F.col("sig")[b * rows_per_band + j] for j in range(rows_per_band)])
                for b in range(bands)
            ])
        ).alias("band", "key"),
    )
    x = band_keys.select(F.col("cid").alias("cid_a"), "band", "key")
    y = band_keys.select(F.col("cid").alias("cid_b"), "band", "key")
    candidates = x.join(y, ["band", "key"]).where(F.col("cid_a") < F.col("cid_b")).select("cid_a", "cid_b").distinct()
    p = _pairs(ratings)
    left = p.select("sid", F.col("cid").alias("cid_a")).join(candidates, "cid_a")
    both = left.join(p.select("sid", F.col("cid").alias("cid_b")), ["sid", "cid_b"])
    shared = both.groupBy("cid_a", "cid_b").agg(F.count(F.lit(1)).alias("shared"))
    sizes = course_sizes(ratings)
    sa = sizes.select(F.col("cid").alias("cid_a"), F.col("students").alias("na"))
    sb = sizes.select(F.col("cid").alias("cid_b"), F.col("students").alias("nb"))
    scored = shared.join(sa, "cid_a").join(sb, "cid_b").select(
        "cid_a", "cid_b", jaccard_of(F.col("shared"), F.col("na"), F.col("nb")).alias("jaccard")
    )
    return scored.where(F.col("jaccard") >= threshold)


def valid_attempts(records: DataFrame) -> DataFrame:
    """Records whose grade is one of the twelve letters."""
    return records.where(grades.is_valid_letter("grade"))


def approx_course_students(records: DataFrame, rsd: float = 0.01, small_bound: int = SMALL_COUNT_BOUND) -> DataFrame:
    """(cid, students): distinct students per course with valid letters, estimated by HyperLogLog.

    Courses whose estimate falls below ``small_bound`` are recounted exactly, so
    small counts are exact; the recount touches only those courses' rows.
    """
    rows = valid_attempts(records).where(F.col("sid").isNotNull() & F.col("cid").isNotNull()).select("sid", "cid")
    est = rows.groupBy("cid").agg(F.approx_count_distinct("sid", rsd).alias("est"))
    small = est.where(F.col("est") < small_bound).select("cid")
    exact = rows.join(small, "cid", "left_semi").distinct().groupBy("cid").agg(F.count(F.lit(1)).alias("exact"))
    return est.join(exact, "cid", "left").select("cid", F.coalesce("exact", "est").cast("bigint").alias("students"))


def approx_score_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(cid, q25, q50, q75) of valid-letter scores per course, repeats counted.

    Each quartile is a score occurring in the course; the sketch's rank error is
    at most 1/``accuracy`` of the course's rows.
    """
    rows = valid_attempts(records).where(F.col("cid").isNotNull()).select("cid", grades.encode("grade").alias("score"))
    q = rows.groupBy("cid").agg(F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(
        "cid", F.col("q")[0].cast("int").alias("q25"), F.col("q")[1].cast("int").alias("q50"),
        F.col("q")[2].cast("int").alias("q75"),
    )
