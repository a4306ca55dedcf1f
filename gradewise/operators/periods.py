"""Distinct students of any range of semesters, from one small stored summary per semester.

A summary is a HyperLogLog sketch: summaries can be merged, and a student who is in several
of them counts once. So a period of any length is answered without reading the records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sketches of 2^14 registers take 16 KB and are off by about 0.8 % on average.
LOG_REGISTERS = 14


def semester_summaries(records: DataFrame) -> DataFrame:
    """(semester, students): a sketch of each semester's students, whatever their grades. Repeated rows change nothing."""
    known = records.where(F.col("sid").isNotNull() & F.col("semester").isNotNull())
    return known.groupBy("semester").agg(F.hll_sketch_agg("sid", F.lit(LOG_REGISTERS)).alias("students"))


def add_summaries(records: DataFrame, path: str) -> None:
    """Add the summaries of an export to the stored ones.

    Files of earlier exports stay as they are. A semester that several exports name has a summary from each, and readers merge
    them; so late records count too, and an export that is added again after a failure changes nothing.
    """
    semester_summaries(records).coalesce(1).write.mode("append").parquet(path)


def students_in_periods(spark: SparkSession, path: str) -> DataFrame:
    """(first_semester, last_semester, students) for every two stored semesters in order, equal ones included.

    ``students`` estimates who has a record in any semester of the period. Only the stored summaries are read.
    """
    stored = spark.read.schema("semester int, students binary").parquet(path)
    stored = stored.groupBy("semester").agg(F.hll_union_agg("students").alias("students"))
    firsts = stored.select(F.col("semester").alias("first_semester"))
    # A row per two semesters; the sketch grows by one semester from row to row.
    periods = firsts.join(F.broadcast(stored), F.col("first_semester") <= F.col("semester"))
    so_far = Window.partitionBy("first_semester").orderBy("semester").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = periods.withColumn("merged", F.hll_union_agg("students").over(so_far))
    return merged.select("first_semester", F.col("semester").alias("last_semester"), F.hll_sketch_estimate("merged").alias("students"))
