"""Model jobs: clustering, forest, ALS, hybrid scoring and recommendations.

Ratings are built once per job and written as a table before fitting, because
every estimator reads its input many times. Models are fitted on the training part
of one shared (sid, cid) hash split.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions import grades
from gradewise.functions.sqltext import RATINGS
from gradewise.functions.vectors import dot
from gradewise.operators import clustering as K
from gradewise.operators import models as M
from gradewise.operators import ratings as R
from gradewise.operators import requests as Q
from gradewise.operators import scoring
from gradewise.operators.candidates import catalog_ids, with_catalog
from gradewise.plans.cleaning import records
from gradewise.session import materialise, work_dir
from gradewise.sources import factors as store
from gradewise.sources import tables
from gradewise.sources.records import read_grade_records, rename_id_columns

MODEL_CHOICES = ("forest", "als", "all")


def materialised_ratings(spark: SparkSession, records_df: DataFrame) -> DataFrame:
    """Training ratings written once, so that estimators re-read a table, not the plan."""
    return materialise(spark, R.training_ratings(records_df), "ratings")


def split_ratings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ratings, training part, held-out part)."""
    ratings = materialised_ratings(spark, records(spark, folder))
    train, test = R.split(ratings)
    return ratings, train, test


# ---- clustering -------------------------------------------------------------

def _kmeans(spark: SparkSession, folder: str, hashed: bool = False, min_courses: int | None = None):
    """Fitted k-means and the course vectors it was fitted on.

    With ``min_courses`` only students with at least that many distinct rated
    courses form the matrix columns (off by default).
    """
    ratings = materialised_ratings(spark, records(spark, folder))
    if min_courses:
        ratings = ratings.join(R.heavy_student_pairs(ratings, min_courses).select("sid").distinct(), "sid", "left_semi")
    vectors = K.hashed_course_vectors(ratings) if hashed else K.course_points(ratings)
    vectors = materialise(spark, vectors, "course-vectors", min_partitions=1)
    model = K.fit_kmeans(vectors)
    return model, vectors


def kmeans_fit(spark: SparkSession, folder: str, out_dir: str | None = None,
               min_courses: int | None = None) -> DataFrame:
    """Fit nine clusters of courses, save the model, and describe the clusters."""
    out = out_dir or work_dir(spark, "kmeans")
    model, vectors = _kmeans(spark, folder, min_courses=min_courses)
    model.write().save(f"{out}/model")
    return K.cluster_sizes(K.assign_clusters(model, vectors))


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated course labelled with its nearest cluster centre."""
    model, vectors = _kmeans(spark, folder)
    return K.assign_clusters(model, vectors)


def hashed_course_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Course clusters over hashed student columns, for exports with very many students."""
    model, vectors = _kmeans(spark, folder, hashed=True)
    return K.assign_clusters(model, vectors)


def incidence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The course-by-student 0/1 matrix of the ratings, one sparse row per course."""
    return K.incidence_matrix(materialise(spark, R.training_ratings(records(spark, folder)), "ratings", min_partitions=1))


def fitted_course_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """(cid, cluster) from k-means fitted on the ratings, written once."""
    model, vectors = _kmeans(spark, folder)
    return materialise(spark, K.assign_clusters(model, vectors), "clusters", min_partitions=1)


def cluster_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the fitted course clusters with catalog departments, per cluster and overall."""
    depts = tables.course_catalog(spark, folder).select(F.col("course_id").alias("cid"), F.col("department").alias("label"))
    return K.cluster_purity(fitted_course_clusters(spark, folder), depts)


def faculty_semester_insight(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, students, mean score and F share per fitted course cluster (a faculty) and semester."""
    from gradewise.operators import insights

    return insights.cluster_semester_trend(records(spark, folder), fitted_course_clusters(spark, folder))


def als_holdout_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded ALS predictions and errors on the held-out ratings, to see where the factor model fails."""
    _, train, test = split_ratings(spark, folder)
    return M.holdout_errors(M.fit_als(train), test)


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, how many of the recommended courses came from factors and how many from the forest."""
    return scoring.recommendation_sources(recommend_courses(spark, folder))


def faculty_top_courses(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` courses with most distinct students per fitted cluster (a faculty), and overall as -1."""
    from gradewise.operators import insights

    return insights.top_taken_courses(records(spark, folder), fitted_course_clusters(spark, folder), n)


# ---- forest -----------------------------------------------------------------

def forest_fit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit the 50-tree forest on the training part, save it, and describe its trees."""
    out = out_dir or work_dir(spark, "forest")
    _, train, _ = split_ratings(spark, folder)
    model = M.fit_forest(train)
    model.write().save(f"{out}/model")
    return M.tree_summary(spark, model)


def forest_sweep(spark: SparkSession, folder: str, trees: list[int] = (M.NUM_TREES,)) -> DataFrame:
    """Held-out accuracy per tree count, with the best count marked."""
    _, train, test = split_ratings(spark, folder)
    metrics, _ = M.forest_sweep(train, test, list(trees))
    return metrics


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised importance of course id and GPA in the fitted forest."""
    _, train, _ = split_ratings(spark, folder)
    return M.feature_importances(spark, M.fit_forest(train))


def _valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.expand_valid_requests(tables.grade_requests(spark, folder), drop_null_courses=True)


def forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """A letter from the forest for every valid requested course."""
    _, train, _ = split_ratings(spark, folder)
    return M.forest_predict(M.fit_forest(train), _valid_rows(spark, folder))


def score_saved_forest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted forest, load it back and score every requested course, null ones included."""
    out = out_dir or work_dir(spark, "saved-forest")
    _, train, _ = split_ratings(spark, folder)
    M.fit_forest(train).write().save(f"{out}/model")
    loaded = PipelineModel.load(f"{out}/model")
    scored = M.forest_scores(loaded, Q.expand_valid_requests(tables.grade_requests(spark, folder)))
    return scored.select("request_id", "position", "cid", "prediction")


# ---- ALS --------------------------------------------------------------------

def als_fit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit ALS on the training part, save the model and its factors (JSON Lines)."""
    out = out_dir or work_dir(spark, "als")
    _, train, _ = split_ratings(spark, folder)
    model = M.fit_als(train)
    model.write().save(f"{out}/model")
    users, items = M.als_factors(model)
    store.write_factors(users, f"{out}/student_factors")
    store.write_factors(items, f"{out}/course_factors")
    return store.tagged(store.read_factors(spark, f"{out}/student_factors"),
                        store.read_factors(spark, f"{out}/course_factors"))


def als_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Letters from the ALS model for valid requested courses whose student and course it knows."""
    _, train, _ = split_ratings(spark, folder)
    model = M.fit_als(train)
    users, items = M.als_factors(model)
    return M.factor_predictions(_valid_rows(spark, folder), users, items, model.rank).select(
        "request_id", "position", "sid", "cid", "gpa", "prediction", "predicted_grade"
    )


def als_top_courses(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    """ALS fitted on all ratings; each rated student's ``k`` best-predicted unrated courses."""
    ratings = materialised_ratings(spark, records(spark, folder))
    model = M.fit_als(ratings)
    users, items = M.als_factors(model)
    top = scoring.top_untaken_by_factors(ratings, users, items, k, length=model.rank, precision="float")
    prediction = F.col("score")
    return top.select(
        "sid", "rank", "cid", prediction.alias("prediction"), grades.letter_of_prediction(prediction).alias("predicted_grade")
    )


# ---- hybrid -----------------------------------------------------------------

@dataclass
class FittedModels:
    ratings: DataFrame
    train: DataFrame
    test: DataFrame
    forest: PipelineModel
    als: ALSModel


def fit_concurrently(*fits):
    """Run independent fits at the same time and return their results in order.

    Each fit is a series of Spark jobs; submitting them from separate threads
    lets the scheduler interleave their tasks instead of leaving cores idle
    between the small jobs of one fit.
    """
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        futures = [pool.submit(f) for f in fits]
        return [f.result() for f in futures]


def fit_models(spark: SparkSession, records_df: DataFrame) -> FittedModels:
    """Ratings, their split, and the forest and ALS fitted on the training part."""
    ratings = materialised_ratings(spark, records_df)
    train, test = R.split(ratings)
    forest, als = fit_concurrently(lambda: M.fit_forest(train), lambda: M.fit_als(train))
    return FittedModels(ratings, train, test, forest, als)


@dataclass
class Scorer:
    """What scoring needs of a training run: the forest and the factors of students and courses."""

    forest: PipelineModel
    student_factors: DataFrame
    course_factors: DataFrame

    @classmethod
    def of(cls, als: ALSModel, forest: PipelineModel) -> Scorer:
        """A scorer over models in memory."""
        return cls(forest, *M.als_factors(als))

    @classmethod
    def load(cls, spark: SparkSession, models_dir: str) -> Scorer:
        """The forest and factors that ``train_from_file`` saved in a folder; a missing part is an error."""
        return cls(PipelineModel.load(f"{models_dir}/forest"), store.read_factors(spark, f"{models_dir}/student_factors"),
                   store.read_factors(spark, f"{models_dir}/course_factors"))

    def letters(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with sid, cid, gpa) plus predicted_grade and source.

        The factors answer when they hold both the student and the course (source
        'als'); the forest answers the rest (source 'forest'). The forest is
        evaluated on every row in the same pass, which is cheaper than a second
        scan and a union.
        """
        u = self.student_factors.select(F.col("id").alias("sid"), F.col("features").alias("_u"))
        v = self.course_factors.select(F.col("id").alias("cid"), F.col("features").alias("_v"))
        joined = rows.join(u, "sid", "left").join(v, "cid", "left")
        known = F.col("_u").isNotNull() & F.col("_v").isNotNull()
        with_pred = joined.withColumn("_als", grades.letter_of_prediction(dot("_u", "_v").cast("float")))
        forest_letter = grades.decode(F.col("prediction").cast("int"))
        return self.forest.transform(with_pred).select(
            *rows.columns,
            F.when(known, F.col("_als")).otherwise(forest_letter).alias("predicted_grade"),
            F.when(known, F.lit(scoring.SOURCE_FACTORS)).otherwise(F.lit(scoring.SOURCE_FALLBACK)).alias("source"),
        )


def hybrid_scores(rows: DataFrame, als: ALSModel, forest: PipelineModel) -> DataFrame:
    """(request_id, position, sid, cid, gpa, predicted_grade, source) for every row, from models in memory."""
    return Scorer.of(als, forest).letters(rows.select("request_id", "position", "sid", "cid", "gpa"))


def hybrid_predict(spark: SparkSession, folder: str) -> DataFrame:
    """A letter for every valid requested course: ALS where it knows both ids, the forest otherwise."""
    fitted = fit_models(spark, records(spark, folder))
    return hybrid_scores(_valid_rows(spark, folder), fitted.als, fitted.forest)


def _score_requests(spark: SparkSession, folder: str, scorer: Scorer, out: str) -> DataFrame:
    """Write the invalid requests with their reason and the predictions of the rest; returns the predictions."""
    requests = tables.grade_requests(spark, folder)
    Q.invalid_requests(requests).write.mode("errorifexists").parquet(f"{out}/quarantine")
    scorer.letters(Q.expand_valid_requests(requests)).write.mode("errorifexists").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def score_request_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit the models, quarantine the invalid requests, score the rest and write the predictions."""
    fitted = fit_models(spark, records(spark, folder))
    return _score_requests(spark, folder, Scorer.of(fitted.als, fitted.forest), out_dir or work_dir(spark, "request-scores"))


def score_with_saved_models(spark: SparkSession, folder: str, models_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score all requests with the models that ``train_from_file`` saved in ``models_dir``; nothing is fitted."""
    return _score_requests(spark, folder, Scorer.load(spark, models_dir), out_dir or work_dir(spark, "request-scores"))


# ---- backtests --------------------------------------------------------------

def _tested_semester(recs: DataFrame, semester: int | None) -> int | None:
    return semester if semester is not None else recs.agg(F.max("semester")).first()[0]


def backtest_predictions(spark: SparkSession, folder: str, semester: int | None = None) -> DataFrame:
    """Train on all semesters before the tested one (default: the latest) and compare predictions with its grades.

    One row per source ('als', 'forest') and one for 'all': cases, share predicted
    exactly, mean absolute error, and the error of always predicting the mean rating.
    """
    recs = records(spark, folder).where(
        grades.is_valid_letter("grade") & grades.positive_gpa("gpa")
        & F.col("sid").isNotNull() & F.col("cid").isNotNull() & F.col("semester").isNotNull()
    )
    tested = _tested_semester(recs, semester)
    fitted_on = materialised_ratings(spark, recs.where(F.col("semester") < tested))
    forest, als = fit_concurrently(lambda: M.fit_forest(fitted_on), lambda: M.fit_als(fitted_on))
    mean = fitted_on.agg(F.avg("score")).first()[0]
    cases = recs.where(F.col("semester") == tested).groupBy("sid", "cid").agg(
        grades.round_half_even(F.avg(grades.encode("grade"))).alias("actual"), F.max("gpa").alias("gpa")
    )
    scored = Scorer.of(als, forest).letters(cases).withColumn("predicted", grades.encode("predicted_grade"))
    both = scored.withColumn("source", F.explode(F.array(F.col("source"), F.lit("all"))))
    return both.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("exact_share"),
        F.avg(F.abs(F.col("predicted") - F.col("actual")).cast("double")).alias("mean_error"),
        F.avg(F.abs(F.lit(mean) - F.col("actual"))).alias("baseline_error"),
    )


def backtest_recommendations(spark: SparkSession, folder: str, semester: int | None = None, k: int = 7) -> DataFrame:
    """Whether students took the courses recommended to them, from factors and by popularity.

    Lists are made from the semesters before the tested one (default: the latest)
    for students with factors who took a new course in it.
    """
    recs = records(spark, folder).where(
        F.col("sid").isNotNull() & F.col("cid").isNotNull() & F.col("semester").isNotNull()
    ).select("sid", "cid", "semester")
    tested = _tested_semester(recs, semester)
    pairs = materialise(spark, recs.where(F.col("semester") <= tested).groupBy("sid", "cid").agg(
        F.min("semester").alias("semester")), "first-taken")
    factors = tables.student_factors(spark, folder)
    earlier = pairs.where(F.col("semester") < tested)
    new = pairs.where(F.col("semester") == tested).join(factors.select(F.col("id").alias("sid")), "sid", "left_semi")
    new = materialise(spark, new.select("sid", "cid"), "newly-taken")
    judged = new.select("sid").distinct()
    by_factors = scoring.top_untaken_by_factors(
        earlier, factors.join(judged, factors["id"] == judged["sid"], "left_semi"), tables.course_factors(spark, folder), k
    )
    by_popularity = scoring.top_untaken_by_popularity(earlier, judged, k)
    lists = by_factors.select(F.lit("factors").alias("method"), "sid", "cid").unionByName(
        by_popularity.select(F.lit("popular").alias("method"), "sid", "cid"))
    hits = lists.join(new.withColumn("hit", F.lit(1)), ["sid", "cid"], "left").groupBy("method").agg(
        F.count(F.lit(1)).alias("listed"), F.count("hit").alias("hits"))
    totals = new.agg(F.count_distinct("sid").alias("students"), F.count(F.lit(1)).alias("new_courses")).select(
        F.explode(F.array(F.lit("factors"), F.lit("popular"))).alias("method"), "students", "new_courses")
    listed, found = F.coalesce("listed", F.lit(0)), F.coalesce("hits", F.lit(0))
    return totals.join(hits, "method", "left").select(
        "method", "students", listed.alias("listed"), found.alias("hits"), "new_courses",
        F.when(listed > 0, found / listed).alias("precision"),
        F.when(F.col("new_courses") > 0, found / F.col("new_courses")).alias("recall"),
    )


# ---- end-to-end training and recommendations ---------------------------------

def train_metrics(spark: SparkSession, ratings: DataFrame, model: str = "als") -> tuple[DataFrame, dict]:
    """Cluster courses, then fit the chosen models on one split; (metrics, fitted objects)."""
    if model not in MODEL_CHOICES:
        raise ValueError(f"model must be one of {MODEL_CHOICES}, not {model!r}")
    train, test = R.split(ratings)
    vectors = materialise(spark, K.course_points(ratings), "course-vectors", min_partitions=1)
    fits = [lambda: K.fit_kmeans(vectors)]
    if model in ("forest", "all"):
        fits.append(lambda: M.fit_forest(train))
    if model in ("als", "all"):
        fits.append(lambda: M.fit_als(train))
    fitted_models = fit_concurrently(*fits)
    kmeans = fitted_models.pop(0)
    assignments = K.assign_clusters(kmeans, vectors)
    parts = [assignments.agg(F.count_distinct("cluster").cast("double").alias("value"))
             .select(F.lit("kmeans").alias("model"), F.lit("clusters").alias("metric"), "value")]
    fitted: dict = {"kmeans": kmeans, "clusters": assignments}
    if model in ("forest", "all"):
        forest = fitted_models.pop(0)
        fitted["forest"] = forest
        acc = M.accuracy(M.forest_scores(forest, test))
        parts.append(acc.select(F.lit("forest").alias("model"), F.lit("accuracy").alias("metric"),
                                F.col("accuracy").alias("value")))
    if model in ("als", "all"):
        als = fitted_models.pop(0)
        fitted["als"] = als
        hold = M.als_holdout_metrics(als, test)
        parts.append(hold.select(F.lit("als").alias("model"), F.lit("rmse").alias("metric"), F.col("rmse").alias("value")))
        parts.append(hold.select(F.lit("als").alias("model"), F.lit("cold_dropped").alias("metric"),
                                 F.col("dropped").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, fitted


def train_models(spark: SparkSession, folder: str, model: str = "als") -> DataFrame:
    """Cluster courses, fit the chosen models on the split ratings and return their metrics."""
    ratings = materialised_ratings(spark, records(spark, folder))
    metrics, _ = train_metrics(spark, ratings, model)
    return metrics


def train_from_file(spark: SparkSession, path: str, fmt: str = "parquet", out_dir: str | None = None) -> DataFrame:
    """End-to-end training run over one export file.

    Reads with the fixed schema, writes the ratings table, fits and saves the
    course clusters, the forest and ALS, writes the ALS factors as JSON Lines,
    and returns the metrics with the split sizes.
    """
    out = out_dir or work_dir(spark, "training")
    raw = read_grade_records(spark, path, fmt)
    R.training_ratings(rename_id_columns(raw)).write.mode("errorifexists").parquet(f"{out}/ratings")
    ratings = spark.read.parquet(f"{out}/ratings")
    metrics, fitted = train_metrics(spark, ratings, "all")
    fitted["clusters"].write.mode("errorifexists").parquet(f"{out}/clusters")
    fitted["kmeans"].write().save(f"{out}/kmeans")
    fitted["forest"].write().save(f"{out}/forest")
    fitted["als"].write().save(f"{out}/als")
    users, items = M.als_factors(fitted["als"])
    store.write_factors(users, f"{out}/student_factors")
    store.write_factors(items, f"{out}/course_factors")
    sizes = R.train_test_split(ratings).agg(
        F.count(F.when(~F.col("held_out"), F.lit(1))).alias("n_train"),
        F.count(F.when(F.col("held_out"), F.lit(1))).alias("n_test"),
    ).first()
    return metrics.select(
        "model", "metric", "value",
        F.lit(sizes["n_train"]).cast("bigint").alias("n_train"), F.lit(sizes["n_test"]).cast("bigint").alias("n_test"),
    )


def train_from_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``train_from_file`` on the folder's grade-record table."""
    return train_from_file(spark, tables.table_path(folder, tables.GRADE_RECORDS), "parquet", out_dir)


def forest_lookup(forest: PipelineModel, gpas: DataFrame, catalog: DataFrame) -> DataFrame:
    """(gpa, cid, fallback): the forest's score for every distinct GPA and catalog course.

    The forest reads only (course, GPA), so it runs once per distinct pair
    instead of once per student and course.
    """
    distinct = gpas.select("gpa").where(F.col("gpa").isNotNull()).distinct()
    joined, _ = with_catalog(distinct, catalog, key="gpa")
    pairs = joined.select("gpa", F.explode("catalog").alias("cid"))
    scored = M.forest_scores(forest, pairs)
    return scored.select("gpa", "cid", F.col("prediction").cast("int").alias("fallback"))


def recommend_courses(spark: SparkSession, folder: str, k: int = 7, out_dir: str | None = None) -> DataFrame:
    """Per student, the ``k`` best untaken courses from stored factors, with the forest where
    factors are missing; written per student and returned as written."""
    out = out_dir or work_dir(spark, "recommendations")
    recs = records(spark, folder)
    forest = M.fit_forest(R.split(materialised_ratings(spark, recs))[0])
    profiles = materialise(spark, scoring.student_profiles(recs), "student-profiles")
    fallback = materialise(spark, forest_lookup(forest, profiles, catalog_ids(recs)), "forest-lookup")
    result = scoring.recommend_with_fallback(
        profiles, tables.student_factors(spark, folder), tables.course_factors(spark, folder), fallback, k
    )
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---- the same results as SQL (DuckDB dialect, over the raw tables), checked by the tests ----

INCIDENCE_MATRIX_SQL = f"""
WITH r AS ({RATINGS}),
idx AS (SELECT sid, CAST(row_number() OVER (ORDER BY sid) - 1 AS INTEGER) AS i FROM (SELECT DISTINCT sid FROM r)),
w AS (SELECT CAST(count(*) AS INTEGER) AS size FROM idx)
SELECT p.cid, any_value(w.size) AS size, list_sort(list(idx.i)) AS indices
FROM (SELECT DISTINCT sid, cid FROM r) p JOIN idx ON idx.sid = p.sid CROSS JOIN w GROUP BY p.cid
"""
