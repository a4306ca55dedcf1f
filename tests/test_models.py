"""Properties of the trained models and of the approximate jobs, checked at sf0.01.

Trained values depend on partitioning and version, so these tests check laws
(bounds, agreement between equivalent computations, held-out quality), not
exact numbers. Models are fitted once per module.
"""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from gradewise.functions.vectors import dot
from helpers import spark_rows
from gradewise.operators import models as M
from gradewise.operators import ratings as R
from gradewise.operators import similarity as S
from gradewise.plans import insights, training
from gradewise.plans.cleaning import records
from gradewise.sources import tables


@pytest.fixture(scope="module")
def fitted(spark, folder):
    return training.fit_models(spark, records(spark, folder))


def test_split_share(fitted):
    n_test, n = fitted.test.count(), fitted.ratings.count()
    assert n >= 10_000
    assert abs(n_test / n - 0.2) <= 0.01
    assert fitted.train.count() + n_test == n


def test_split_keeps_pairs_together(spark, folder):
    tagged = R.train_test_split(R.training_ratings(records(spark, folder)))
    mixed = tagged.groupBy("sid", "cid").agg(F.count_distinct("held_out").alias("k")).where("k > 1")
    assert mixed.count() == 0


def test_als_beats_the_mean(fitted):
    hold = M.als_holdout_metrics(fitted.als, fitted.test).first()
    mean = fitted.train.agg(F.avg("score")).first()[0]
    users, items = M.als_factors(fitted.als)
    known = fitted.test.join(users.select(F.col("id").alias("sid")), "sid", "left_semi").join(
        items.select(F.col("id").alias("cid")), "cid", "left_semi"
    )
    baseline = math.sqrt(known.agg(F.avg(F.pow(F.col("score") - F.lit(mean), 2))).first()[0])
    assert hold["n"] + hold["dropped"] == fitted.test.count()
    assert hold["rmse"] < baseline


def test_factor_predictions_equal_model_transform(spark, fitted):
    users, items = M.als_factors(fitted.als)
    pairs = fitted.test.select("sid", "cid")
    ours = M.factor_predictions(pairs, users, items, fitted.als.rank).select("sid", "cid", F.col("prediction").alias("p"))
    theirs = fitted.als.transform(
        pairs.select(F.col("sid").cast("int").alias("sid"), F.col("cid").cast("int").alias("cid"))
    ).where(~F.isnan("prediction"))
    theirs = theirs.select(F.col("sid").cast("bigint"), F.col("cid").cast("bigint"), F.col("prediction").alias("q"))
    joined = ours.join(theirs, ["sid", "cid"], "full")
    assert joined.where(F.col("p").isNull() | F.col("q").isNull()).count() == 0
    assert joined.agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0] < 1e-4


def test_students_factors_go_to_few_course_blocks_with_the_same_model(fitted):
    assert M.als_estimator().getNumItemBlocks() <= 2
    data = M.dealt(fitted.train).select(F.col("sid").cast("int"), F.col("cid").cast("int"), F.col("score").cast("float"))
    other = M.als_estimator().setNumItemBlocks(10).fit(data)
    both = fitted.als.transform(fitted.test).join(
        other.transform(fitted.test).select("sid", "cid", "gpa", F.col("prediction").alias("p")), ["sid", "cid", "gpa"]
    )
    found = both.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("prediction") - F.col("p"))).alias("apart")).first()
    assert found["n"] > 1000 and found["apart"] < 0.01


def test_unrolled_dot_equals_general_dot(spark):
    df = spark.createDataFrame([([0.5, 1.5, -2.0], [2.0, 0.25, 1.0]), ([1.0], [1.0, 2.0]), (None, [1.0])], "u array<float>, v array<float>")
    got = df.select(dot("u", "v", 3).alias("a"), dot("u", "v").alias("b")).collect()
    assert got[0]["a"] == got[0]["b"] == 0.5 * 2.0 + 1.5 * 0.25 - 2.0
    assert got[1]["a"] is None and got[1]["b"] is None
    assert got[2]["a"] is None and got[2]["b"] is None


def test_forest_shape_and_reload(spark, fitted):
    summary = M.tree_summary(spark, fitted.forest).collect()
    assert len(summary) == 50
    assert all(r["depth"] <= 5 and r["nodes"] >= 1 for r in summary)
    imp = {r["feature"]: r["importance"] for r in M.feature_importances(spark, fitted.forest).collect()}
    assert set(imp) == {"cid", "gpa"} and all(0 <= v <= 1 for v in imp.values())
    assert abs(sum(imp.values()) - 1) < 1e-9
    path = tempfile.mkdtemp(prefix="run-forest-") + "/model"
    fitted.forest.write().save(path)
    reloaded = PipelineModel.load(path)
    rows = fitted.test.select("sid", "cid", "gpa")
    a = M.forest_scores(fitted.forest, rows).withColumnRenamed("prediction", "a")
    b = M.forest_scores(reloaded, rows).withColumnRenamed("prediction", "b")
    assert a.join(b, ["sid", "cid", "gpa"]).where("a <> b").count() == 0


def test_train_models_rejects_unknown_model(spark, fitted):
    with pytest.raises(ValueError):
        training.train_metrics(spark, fitted.ratings, "svm")


def purity(assignments, spark, folder):
    depts = tables.course_catalog(spark, folder).select(F.col("course_id").alias("cid"), "department")
    joined = assignments.join(depts, "cid", "left").fillna("none", ["department"])
    per = joined.groupBy("cluster", "department").count()
    best = per.groupBy("cluster").agg(F.max("count").alias("m"))
    return best.agg(F.sum("m")).first()[0] / assignments.count()


def test_approx_course_students(spark, folder):
    approx = insights.approx_course_students(spark, folder).withColumnRenamed("students", "a")
    exact = S.valid_attempts(records(spark, folder)).where("sid IS NOT NULL AND cid IS NOT NULL").groupBy("cid").agg(
        F.count_distinct("sid").alias("e")
    )
    rows = approx.join(exact, "cid", "full").collect()
    assert all(r["a"] is not None and r["e"] is not None for r in rows)
    errors = [abs(r["a"] - r["e"]) / r["e"] for r in rows]
    assert all(r["a"] == r["e"] for r in rows if r["e"] < 100)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_score_quantiles(spark, folder):
    q = {r["cid"]: r for r in insights.approx_score_quantiles(spark, folder).collect()}
    scores = S.valid_attempts(records(spark, folder)).where("cid IS NOT NULL").select(
        "cid", F.array_position(F.array(*[F.lit(x) for x in M.grades.LETTERS]), F.col("grade")).alias("p")
    ).groupBy("cid").agg(F.sort_array(F.collect_list(F.col("p") - 1)).alias("s")).collect()
    for r in scores:
        s, got = r["s"], q[r["cid"]]
        n = len(s)
        slack = max(1, math.floor(0.01 * n))
        assert got["q25"] <= got["q50"] <= got["q75"]
        for p, v in ((0.25, got["q25"]), (0.5, got["q50"]), (0.75, got["q75"])):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= slack


def test_similar_courses_precision_and_recall(spark, folder):
    found = insights.approx_similar_courses(spark, folder).collect()
    exact = insights.course_coenrollment(spark, folder).withColumn(
        "j", F.col("shared") / (F.col("students_a") + F.col("students_b") - F.col("shared"))
    )
    strong = {(r["cid_a"], r["cid_b"]) for r in exact.where("j >= 0.6").collect()}
    got = {(r["cid_a"], r["cid_b"]): r["jaccard"] for r in found}
    assert len(got) == len(found)
    assert all(v >= 0.5 for v in got.values())
    if strong:
        assert len(strong & set(got)) >= 0.9 * len(strong)


def test_cluster_purity_report(spark, folder):
    report = {r["cluster"]: r for r in training.cluster_purity(spark, folder).collect()}
    overall = report.pop(-1)
    assert 1 <= len(report) <= 9
    assert overall["n_courses"] == sum(r["n_courses"] for r in report.values())
    assert overall["n_majority"] == sum(r["n_majority"] for r in report.values())
    assert overall["purity"] >= 0.6
    assert all(0 < r["purity"] <= 1 for r in report.values())


def test_faculty_top_courses(spark, folder):
    rows = training.faculty_top_courses(spark, folder).collect()
    by_faculty = {}
    for r in rows:
        by_faculty.setdefault(r["faculty"], []).append((r["rank"], r["students"], r["cid"]))
    assert -1 in by_faculty
    for ranked in by_faculty.values():
        ranked.sort()
        assert [x[0] for x in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        assert all((a[1], -a[2]) >= (b[1], -b[2]) for a, b in zip(ranked, ranked[1:]))


def test_holdout_errors_reproduce_rmse(fitted):
    errors = M.holdout_errors(fitted.als, fitted.test)
    hold = M.als_holdout_metrics(fitted.als, fitted.test).first()
    row = errors.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")).first()
    assert row["n"] == hold["n"]
    assert abs(row["rmse"] - hold["rmse"]) < 1e-9


def test_faculty_semester_figures_are_bounded_by_semesters(spark, folder):
    per_faculty = training.faculty_semester_insight(spark, folder)
    totals = {r["semester"]: r["attempts"] for r in insights.semester_insight(spark, folder).collect()}
    sums = per_faculty.groupBy("semester").agg(F.sum("attempts").alias("a")).collect()
    assert all(r["a"] <= totals[r["semester"]] for r in sums)
    assert per_faculty.where((F.col("f_share") < 0) | (F.col("f_share") > 1)).count() == 0


def test_recommendation_coverage_adds_up(spark, folder):
    rows = training.recommendation_coverage(spark, folder).collect()
    assert rows
    assert all(r["recommended"] == r["from_factors"] + r["from_forest"] and r["recommended"] <= 7 for r in rows)


def test_kmeans_on_heavy_students_only(spark, folder, tmp_path):
    sizes = training.kmeans_fit(spark, folder, out_dir=str(tmp_path / "km"), min_courses=16).collect()
    assert 1 <= len(sizes) <= 9 and all(r["n_courses"] >= 1 for r in sizes)


def test_recommendations_equal_brute_force(spark, small_folder):
    got = {}
    for r in training.recommend_courses(spark, small_folder).collect():
        got.setdefault(r["sid"], []).append((r["rank"], r["cid"], r["score"], r["source"]))
    recs = records(spark, small_folder)
    forest = M.fit_forest(R.split(training.materialised_ratings(spark, recs))[0])
    users = {r["id"]: r["features"] for r in tables.student_factors(spark, small_folder).collect()}
    items = {r["id"]: r["features"] for r in tables.course_factors(spark, small_folder).collect()}
    taken, gpas = {}, {}
    for r in recs.where("sid IS NOT NULL").select("sid", "cid", "gpa").collect():
        taken.setdefault(r["sid"], set()).add(r["cid"])
        if r["gpa"] is not None and r["gpa"] > 0:
            gpas[r["sid"]] = max(gpas.get(r["sid"], 0.0), r["gpa"])
    catalog = set().union(*taken.values()) - {None}
    pairs = spark.createDataFrame([(g, c) for g in set(gpas.values()) for c in catalog], "gpa double, cid bigint")
    by_forest = {(r["gpa"], r["cid"]): r["prediction"] for r in M.forest_scores(forest, pairs).collect()}
    assert set(got) == {s for s in gpas if catalog - taken[s]}
    for sid, listed in got.items():
        options = []
        for cid in catalog - taken[sid]:
            known = sid in users and cid in items
            raw = sum(a * b for a, b in zip(users[sid], items[cid])) if known else by_forest[gpas[sid], cid]
            options.append((-min(max(raw, 0.0), 11.0), cid, "factors" if known else "forest"))
        want = [(i + 1, cid, -score, source) for i, (score, cid, source) in enumerate(sorted(options)[:7])]
        assert sorted(listed) == want


def test_many_ratings_share_rows_and_all_count(fitted):
    whole = fitted.train.groupBy("cid", "gpa", F.col("score").cast("double").alias("score")).agg(F.count(F.lit(1)).alias("n"))
    total = fitted.train.count()
    shared = M.weighted_ratings(fitted.train, most_rows=total // 4)
    assert shared.count() < total and shared.agg(F.max("weight")).first()[0] <= 5
    summed = shared.groupBy("cid", "gpa", "score").agg(F.sum("weight").cast("bigint").alias("n"))
    assert spark_rows(summed) == spark_rows(whole)
    model = Pipeline(stages=[M.feature_assembler(), M.forest_estimator()]).fit(shared)
    accuracy = [M.accuracy(M.forest_scores(m, fitted.test)).first()["accuracy"] for m in (model, fitted.forest)]
    assert abs(accuracy[0] - accuracy[1]) < 0.02
    single = M.weighted_ratings(fitted.train, most_rows=total)
    assert single.count() == total and single.where("weight <> 1").isEmpty()


def test_als_top_courses_are_unrated_and_in_order(spark, small_folder):
    rated = {(r["sid"], r["cid"]) for r in R.training_ratings(records(spark, small_folder)).collect()}
    per_student = {}
    for r in training.als_top_courses(spark, small_folder).collect():
        assert (r["sid"], r["cid"]) not in rated
        per_student.setdefault(r["sid"], []).append((r["rank"], -r["prediction"], r["cid"]))
    assert per_student
    for listed in per_student.values():
        listed.sort()
        assert [x[0] for x in listed] == list(range(1, len(listed) + 1)) and len(listed) <= 7
        assert [x[1:] for x in listed] == sorted(x[1:] for x in listed)


def test_forest_sweep_marks_the_first_best_count_and_returns_its_model(fitted):
    metrics, model = M.forest_sweep(fitted.train, fitted.test, [2, 2, 5])
    rows = metrics.collect()
    best = [i for i, r in enumerate(rows) if r["best"]]
    top = max(r["accuracy"] for r in rows)
    assert best == [min(i for i, r in enumerate(rows) if r["accuracy"] == top)]
    assert len(M.forest_classifier(model).trees) == rows[best[0]]["num_trees"]


def test_forest_gives_unseen_students_and_courses_a_letter(spark, fitted):
    rows = spark.createDataFrame([(-5, 999_999, 3.0), (-6, 1, 0.5)], "sid bigint, cid bigint, gpa double")
    assert all(r["predicted_grade"] in M.grades.LETTERS for r in M.forest_predict(fitted.forest, rows).collect())


def test_backtests(spark, folder):
    report = {r["source"]: r for r in training.backtest_predictions(spark, folder).collect()}
    assert report["all"]["n"] == sum(r["n"] for s, r in report.items() if s != "all")
    assert report["als"]["mean_error"] < report["als"]["baseline_error"]
    lists = {r["method"]: r for r in training.backtest_recommendations(spark, folder).collect()}
    assert set(lists) == {"factors", "popular"}
    for r in lists.values():
        assert 0 < r["hits"] <= min(r["listed"], r["new_courses"]) and r["listed"] <= 7 * r["students"]
        assert r["precision"] == r["hits"] / r["listed"] and r["recall"] == r["hits"] / r["new_courses"]


def test_forest_does_not_depend_on_how_ratings_are_partitioned(spark, small_folder):
    ratings = R.training_ratings(records(spark, small_folder))
    trees = {M.forest_classifier(M.fit_forest(ratings.repartition(n), 5)).toDebugString for n in (1, 3, 12)}
    assert len({t.split("\n", 1)[1] for t in trees}) == 1
