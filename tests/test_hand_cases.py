"""Hand-sized cases with expected values worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gradewise.functions import grades
from gradewise.operators import cleaning, histories, models, ratings
from gradewise.sources.records import read_table, rename_id_columns

RECORD_DDL = "sid bigint, cid bigint, gpa double, grade string, semester int, recorded_at timestamp, source_file string, remarks string"


def records_of(spark, rows):
    """(sid, cid, gpa, grade) tuples as full records with the other columns null."""
    full = [(s, c, g, gr, None, None, None, None) for s, c, g, gr in rows]
    return spark.createDataFrame(full, RECORD_DDL)


def test_dirty_csv(spark):
    # Made-up export with an all-null line, codes, a zero and a missing GPA, lower case and an empty grade.
    text = "Student ID,Course ID,GPA,Grade\n1,10,3.5,A\n1,11,3.5,W\n1,12,3.5,F1\n2,10,0.0,B\n3,10,,C\n4,10,2.0,a\n5,10,2.0,\n,,,\n"
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w") as f:
        f.write(text)
    raw = read_table(spark, path, "`Student ID` bigint, `Course ID` bigint, GPA double, Grade string", "csv")
    df = rename_id_columns(raw).withColumnsRenamed({"GPA": "gpa", "Grade": "grade"})
    assert df.columns[:2] == ["sid", "cid"]
    assert df.count() == 8
    non_empty = cleaning.drop_empty_rows(df)
    assert non_empty.count() == 7
    valid = cleaning.filter_valid_grades(non_empty)
    assert valid.count() == 3
    assert ratings.scored_rows(valid).count() == 1


def threshold_rows(change=None):
    rows = [(s, c, 3.0, "B") for s in range(1, 22) for c in range(1, 8)]
    if change == "remove":
        rows.remove((21, 7, 3.0, "B"))
    elif change == "move":
        rows.remove((21, 7, 3.0, "B"))
        rows.append((21, 8, 3.0, "B"))
    elif change == "retake":
        rows.remove((21, 7, 3.0, "B"))
        rows.append((21, 6, 3.0, "B"))
    return rows


@pytest.mark.parametrize("change,expected", [(None, 147), ("remove", 0), ("move", 126), ("retake", 126)])
def test_support_thresholds(spark, change, expected):
    df = records_of(spark, threshold_rows(change))
    assert ratings.training_ratings(df).count() == expected
    core = ratings.stable_support_core(spark, df)
    assert core.count() <= expected


def test_stable_core_removes_until_settled(spark):
    # Student 21 has 7 rows but course 8 has only its row. One pass keeps student 21 with 6 rows.
    # Repeated passes drop student 21, then course 7 (20 rows), then every student (6 rows each).
    df = records_of(spark, threshold_rows("move"))
    one_pass = ratings.training_ratings(df)
    assert one_pass.where("sid = 21").count() == 6
    assert ratings.stable_support_core(spark, df).count() == 0
    # With an eighth course taken by everyone, only student 21's lone course 9 fails, and the rest is stable.
    rows = [(s, c, 3.0, "B") for s in range(1, 22) for c in range(1, 9)] + [(21, 9, 3.0, "B")]
    core = ratings.stable_support_core(spark, records_of(spark, rows))
    assert core.count() == 21 * 8


@pytest.mark.parametrize(
    "attempts,mean,score,letter",
    [
        (["A", "A-"], 10.5, 10, "A-"),
        (["A-", "B+"], 9.5, 10, "A-"),
        (["F", "D-"], 0.5, 0, "F"),
        (["F", "A"], 5.5, 6, "C+"),
        (["F", "F", "A"], 11 / 3, 4, "C-"),
    ],
)
def test_retakes_round_half_even(spark, attempts, mean, score, letter):
    rows = [(1, 5, 3.0, g) for g in attempts]
    scored = ratings.scored_rows(records_of(spark, rows))
    triples = scored.groupBy("sid", "cid", "gpa").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    out = ratings.ratings_from_triples(triples).select("score", grades.decode("score").alias("letter")).first()
    means = ratings.average_retakes(triples).first()
    assert math.isclose(means["mean_score"], mean)
    assert (out["score"], out["letter"]) == (score, letter)


def test_decoding_predictions(spark):
    values = [(-0.6,), (-0.5,), (10.5,), (11.49,), (11.5,), (float("nan"),), (None,)]
    df = spark.createDataFrame(values, "x double")
    got = [r[0] for r in df.select(grades.letter_of_prediction("x")).collect()]
    assert got == ["F", "F", "A-", "A", "A", None, None]


def test_encode_exact_letters_only(spark):
    # Made-up grade codes: padded, lower case, a look-alike minus, codes and null.
    codes = ["A", " A", "a", "B+", "A−", "W", "F1", None, "F"]
    df = spark.createDataFrame([(c,) for c in codes], "grade string")
    got = [r[0] for r in df.select(grades.encode("grade")).collect()]
    assert got == [11, None, None, 9, None, None, None, None, 0]


def test_metrics(spark):
    df = spark.createDataFrame([(11, 11.0), (8, 8.0), (5, 5.0), (0, 4.0)], "score int, prediction double")
    acc = models.accuracy(df).first()
    assert (acc["n"], acc["correct"], acc["accuracy"]) == (4, 3, 0.75)
    rmse = models.rmse_of(df).first()
    assert (rmse["n"], rmse["dropped"], rmse["rmse"]) == (4, 0, 2.0)


def test_data_quality_counts_nan_and_repeats(spark):
    # Made-up rows: two identical NaN-GPA rows, one empty row, one invalid letter.
    rows = [(1, 1, float("nan"), "A"), (1, 1, float("nan"), "A"), (None, None, None, None), (2, None, 0.0, "a")]
    df = records_of(spark, rows)
    got = {r["check"]: r["n"] for r in cleaning.data_quality_report(df).collect()}
    assert got["rows"] == 4 and got["empty"] == 1 and got["repeated"] == 1
    assert got["nan_gpa"] == 2 and got["invalid_grade"] == 1 and got["no_course"] == 1
    assert got["zero_or_negative_gpa"] == 1 and got["null_semester"] == 3
    assert cleaning.drop_empty_rows(df).count() == 3


def test_als_rejects_ids_beyond_32_bits(spark):
    # Made-up ratings with one student id above the 32-bit range.
    ratings_df = spark.createDataFrame([(2**31, 1, 3.0, 5), (1, 1, 3.0, 6)], "sid bigint, cid bigint, gpa double, score int")
    with pytest.raises(ValueError, match="32 bits"):
        models.fit_als(ratings_df)


def test_stable_core_follows_a_chain_of_removals(spark):
    """Student i takes courses i and i + 1 only; the ends fail, then their neighbours, until nobody is left."""
    rows = [(i, c, 3.0, "A") for i in range(8) for c in (i, i + 1)]
    df = spark.createDataFrame(rows, "sid long, cid long, gpa double, grade string")
    assert ratings.stable_support_core(spark, df, min_student_rows=2, min_course_rows=2).count() == 0
    loop = df.unionByName(spark.createDataFrame([(8, 8, 3.0, "B"), (8, 0, 3.0, "B")], df.schema))
    assert ratings.stable_support_core(spark, loop, min_student_rows=2, min_course_rows=2).count() == 18


def test_difficulty_drift_takes_out_what_gpas_explain(spark):
    # Records made up for the test: course 1 grades exactly by GPA, course 2 drops from A to F at one GPA.
    rows = [(1, 20201, 1.0, "D"), (1, 20202, 3.0, "B"), (2, 20201, 2.0, "A"), (2, 20202, 2.0, "F"), (3, 20201, 2.0, "B")]
    records = spark.createDataFrame(rows, "cid bigint, semester int, gpa double, grade string")
    got = {r["cid"]: r for r in histories.course_difficulty_drift(records).collect()}
    # Scores 2, 8, 11, 0 and 8; the line through all five rows rises by 3 per GPA point.
    assert set(got) == {1, 2}
    assert (got[1]["first_score"], got[1]["last_score"], got[1]["drift"]) == (2.0, 8.0, 0.0)
    assert got[2]["drift"] == -11.0
