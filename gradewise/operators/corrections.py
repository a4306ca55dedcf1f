"""Training ratings kept as a table that later exports are merged into.

Every export adds a folder of its own, written once and never changed afterwards:

``<export>/sums``       row counts and score totals per (sid, cid, gpa) of that export alone
``<export>/ratings``    the ratings of those partitions that the export changed, partitioned by ``part``

The table ``exports`` lists them in order; its row is written last, so a merge that was interrupted leaves nothing behind that
anybody reads, and can be run again. The current ratings are, for each ``part``, those of the last export that wrote it. Students are
dealt to the parts by a hash, so a correction touches its students' parts, and others only if it lifts a course over its threshold.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.operators import ratings as R

# Partitions of the written tables. More than the students of a small correction need, few enough to list.
PARTS = 64

_SUMS = "sid bigint, cid bigint, gpa double, n bigint, total bigint, part int"
_RATINGS = "sid bigint, cid bigint, gpa double, score int, part int"
_EXPORTS = "number int, name string, path string"


def _part() -> Column:
    return F.pmod(F.xxhash64("sid"), F.lit(PARTS)).cast("int").alias("part")


def _sums(records: DataFrame) -> DataFrame:
    """Row count and score total per student, course and GPA, before any threshold."""
    rows = R.scored_rows(records).where(F.col("sid").isNotNull() & F.col("cid").isNotNull())
    sums = rows.groupBy("sid", "cid", "gpa").agg(F.count(F.lit(1)).alias("n"), F.sum("score").cast("bigint").alias("total"))
    return sums.select("*", _part())


def _write(table: DataFrame, path: str) -> None:
    table.repartition("part").write.partitionBy("part").parquet(path)


def exports(spark: SparkSession, folder: str) -> list[str]:
    """Folders of the exports merged so far, in order: one row per export reaches the driver."""
    rows = spark.read.schema(_EXPORTS).parquet(f"{folder}/exports").orderBy("number").collect()
    return [row["path"] for row in rows]


def _finish(spark: SparkSession, folder: str, number: int, name: str, path: str) -> None:
    spark.createDataFrame([(number, name, path)], _EXPORTS).coalesce(1).write.mode("append").parquet(f"{folder}/exports")


def _numbered(spark: SparkSession, paths: list[str], table: str, schema: str) -> DataFrame:
    """One of the tables of several exports, with the place of each export as ``export``."""
    parts = [spark.read.schema(schema).parquet(f"{path}/{table}").withColumn("export", F.lit(i)) for i, path in enumerate(paths)]
    return reduce(DataFrame.unionByName, parts)


def _summed(spark: SparkSession, paths: list[str]) -> DataFrame:
    return _numbered(spark, paths, "sums", _SUMS).groupBy("part", "sid", "cid", "gpa").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _active(sums: DataFrame) -> DataFrame:
    """The sums of students with enough rows."""
    rows = F.sum("n").over(Window.partitionBy("part", "sid"))
    return sums.withColumn("_rows", rows).where(F.col("_rows") >= R.MIN_STUDENT_ROWS).drop("_rows")


def _popular(active: DataFrame) -> DataFrame:
    return active.groupBy("cid").agg(F.sum("n").alias("n")).where(F.col("n") >= R.MIN_COURSE_ROWS).select("cid")


def _rated(active: DataFrame, popular: DataFrame) -> DataFrame:
    return R.ratings_from_triples(active.join(popular, "cid", "left_semi")).select("*", _part())


def write_ratings(records: DataFrame, folder: str) -> None:
    """Write the training ratings of ``records`` as the first export of an unused ``folder``."""
    spark, path = records.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    _write(_sums(records), f"{path}/sums")
    active = _active(_summed(spark, [path]))
    _write(_rated(active, _popular(active)), f"{path}/ratings")
    _finish(spark, folder, 0, "first", path)


def current_ratings(spark: SparkSession, folder: str, merges: int | None = None) -> DataFrame:
    """The ratings after all merges, or after the first ``merges``: (sid, cid, gpa, score, part)."""
    rows = _numbered(spark, exports(spark, folder)[: None if merges is None else merges + 1], "ratings", _RATINGS)
    # One row per part. Ratings never disappear, so a part that was once written has rows in each later version.
    last = rows.groupBy("part").agg(F.max("export").alias("export"))
    return rows.join(F.broadcast(last), ["part", "export"], "left_semi").select("sid", "cid", "gpa", "score", "part")


def merge_export(records: DataFrame, folder: str, name: str) -> list[int]:
    """Merge the new records of the export ``name`` into ``folder``; returns the parts that it rewrote.

    An export that was merged before, by its name, changes nothing. Only rows are added, so students and courses can rise above their
    thresholds but never fall below. A part is rewritten if one of its students is in the export, or has a course that the
    export made popular.
    """
    spark = records.sparkSession
    done = exports(spark, folder)
    if not spark.read.schema(_EXPORTS).parquet(f"{folder}/exports").where(F.col("name") == name).isEmpty():
        return []
    path = f"{folder}/{uuid.uuid4().hex}"
    _write(_sums(records), f"{path}/sums")
    # Both lists of parts have at most PARTS entries.
    touched = {row[0] for row in spark.read.schema(_SUMS).parquet(f"{path}/sums").select("part").distinct().collect()}
    after = _active(_summed(spark, [*done, path]))
    popular = _popular(after)
    if touched:
        risen = popular.join(_popular(_active(_summed(spark, done))), "cid", "left_anti")
        touched |= {row[0] for row in after.join(risen, "cid", "left_semi").select("part").distinct().collect()}
    _write(_rated(after.where(F.col("part").isin(sorted(touched))), popular), f"{path}/ratings")
    _finish(spark, folder, len(done), name, path)
    return sorted(touched)


def merged_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every current rating with the score it had before the last merge: (sid, cid, gpa, score, previous_score)."""
    before = current_ratings(spark, folder, len(exports(spark, folder)) - 2)
    before = before.select("part", "sid", "cid", "gpa", F.col("score").alias("previous_score"))
    after = current_ratings(spark, folder)
    return after.join(before, ["part", "sid", "cid", "gpa"], "left").select("sid", "cid", "gpa", "score", "previous_score")
