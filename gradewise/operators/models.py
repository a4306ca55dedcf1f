"""Grade predictors: a random forest on (course id, GPA) and ALS matrix factorisation.

The forest classifies the rating's score (12 classes) from the course id, read
as a number so that an unseen course still gets a prediction, and the GPA. ALS
factorises student-by-course scores; its factors score a (student, course)
pair by their dot product. Predictions become letters by clamping to 0..11,
rounding half to even and decoding.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions import grades
from gradewise.functions.vectors import dot

FEATURE_COLUMNS = ["cid", "gpa"]
NUM_TREES = 50
# Estimators read their rows in so many partitions, or in more if these would hold more rows than FIT_ROWS.
FIT_PARTITIONS = 8
FIT_ROWS = 2_000_000
# The forest keeps its rows with a count for every tree, about 300 bytes each. Beyond so many ratings, equal ones share rows.
FOREST_ROWS = 8_000_000
# Without a constant, the default seed differs between Python processes.
FOREST_SEED = 1
MAX_DEPTH = 5
MAX_BINS = 32
ALS_RANK = 20
ALS_SEED = 12
ALS_REG = 0.1
ALS_ITERATIONS = 10
# Every iteration sends each student's factors to all blocks that hold one of the student's courses, so few blocks keep
# the shuffle small. The ratings of a block's courses are added up in one task.
ALS_COURSE_BLOCKS = 2


def feature_assembler(output: str = "features") -> VectorAssembler:
    """Course id, then GPA, packed into one vector.

    Missing values become NaN instead of failing the job, so scoring a row with
    a missing course still yields a class; training data never has them.
    """
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=output, handleInvalid="keep")


def assemble_features(ratings: DataFrame) -> DataFrame:
    """Ratings with ``features`` = [cid, gpa] as an array of doubles, for inspection."""
    assembled = feature_assembler("_vec").transform(ratings)
    return assembled.select(*ratings.columns, vector_to_array("_vec").alias("features"))


def forest_estimator(num_trees: int = NUM_TREES, seed: int = FOREST_SEED) -> RandomForestClassifier:
    """The random-forest classifier of ``score`` with the fixed tree settings."""
    return RandomForestClassifier(
        labelCol="score",
        featuresCol="features",
        weightCol="weight",
        numTrees=num_trees,
        maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS,
        impurity="gini",
        seed=seed,
    )


def dealt(ratings: DataFrame) -> DataFrame:
    """The ratings in partitions and an order that depend on them alone.

    Estimators sample and add up by partition, so the same ratings then give the same model on any machine.
    """
    parts = max(FIT_PARTITIONS, math.ceil(ratings.count() / FIT_ROWS))
    return ratings.repartition(parts, "sid", "cid").sortWithinPartitions("sid", "cid", "gpa")


def weighted_ratings(ratings: DataFrame, most_rows: int = FOREST_ROWS) -> DataFrame:
    """(cid, gpa, score, weight): all ratings, for a model that does not look at the student.

    Up to ``most_rows`` ratings, each has a row of weight 1. Of n times as many, up to n ratings with the same course, GPA and score
    share a row, whose weight is their number. So every rating counts, and the rows hardly grow with the number of students.
    """
    share = math.ceil(ratings.count() / most_rows)
    columns = ["cid", "gpa", F.col("score").cast("double").alias("score")]
    if share <= 1:
        return dealt(ratings).select(*columns, F.lit(1.0).alias("weight"))
    alike = ratings.groupBy("cid", "gpa", "score").agg(F.count(F.lit(1)).alias("n"))
    rows = alike.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(share))))
    keys = ["cid", "gpa", "score", "first"]
    spread = rows.repartition(3 * FIT_PARTITIONS, *keys).sortWithinPartitions(*keys)
    return spread.select(*columns, F.least(F.lit(share), F.col("n") - F.col("first")).cast("double").alias("weight"))


def fit_forest(train: DataFrame, num_trees: int = NUM_TREES, seed: int = FOREST_SEED) -> PipelineModel:
    """Assembler plus a classifier of ``score`` from (cid, gpa), fitted on ratings (sid, cid, gpa, score)."""
    data = weighted_ratings(train).persist()
    try:
        return Pipeline(stages=[feature_assembler(), forest_estimator(num_trees, seed)]).fit(data)
    finally:
        data.unpersist()


def forest_classifier(model: PipelineModel):
    """The fitted forest inside a fitted pipeline."""
    return model.stages[-1]


def forest_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` (with cid, gpa; a null counts as a missing value) plus ``prediction``: the class as a double."""
    return model.transform(rows).select(*rows.columns, "prediction")


def forest_predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``predicted_grade``: the forest's class as a letter."""
    scored = forest_scores(model, rows)
    return scored.select(*rows.columns, grades.decode(F.col("prediction").cast("int")).alias("predicted_grade"))


def tree_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree of the fitted forest: tree, depth, nodes."""
    trees = forest_classifier(model).trees
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(feature, importance) for cid and gpa; the importances are normalised to sum to 1."""
    imp = forest_classifier(model).featureImportances.toArray()
    values = [float(imp[i]) if i < len(imp) else 0.0 for i in range(len(FEATURE_COLUMNS))]
    return spark.createDataFrame(list(zip(FEATURE_COLUMNS, values)), "feature string, importance double")


def accuracy(scored: DataFrame, label: str = "score", prediction: str = "prediction") -> DataFrame:
    """One row: n, correct, accuracy (null when n is 0)."""
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("int")
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("correct"))
    return agg.select("n", "correct", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"))


def forest_sweep(train: DataFrame, test: DataFrame, trees: list[int] = (NUM_TREES,), seed: int = FOREST_SEED):
    """Fit one forest per tree count; (metrics, best model).

    Metrics are (num_trees, accuracy, best); the best is the highest held-out
    accuracy, the first listed count on ties.
    """
    results = []
    for count in trees:
        model = fit_forest(train, count, seed)
        acc = accuracy(forest_scores(model, test)).collect()[0]["accuracy"]
        results.append((int(count), float(acc) if acc is not None else 0.0, model))
    best_i = 0
    for i, (_, acc, _) in enumerate(results):
        if acc > results[best_i][1]:
            best_i = i
    spark = train.sparkSession
    metrics = spark.createDataFrame(
        [(c, a, i == best_i) for i, (c, a, _) in enumerate(results)], "num_trees int, accuracy double, best boolean"
    )
    return metrics, results[best_i][2]


def als_estimator(rank: int = ALS_RANK, seed: int = ALS_SEED, reg: float = ALS_REG, iterations: int = ALS_ITERATIONS,
                  cold_start: str = "drop") -> ALS:
    """Explicit-feedback ALS on (sid, cid, score) with the given rank, seed, regularisation and iterations."""
    return ALS(
        rank=rank,
        seed=seed,
        regParam=reg,
        maxIter=iterations,
        userCol="sid",
        itemCol="cid",
        ratingCol="score",
        implicitPrefs=False,
        coldStartStrategy=cold_start,
        numItemBlocks=ALS_COURSE_BLOCKS,
    )


def fit_als(train: DataFrame, rank: int = ALS_RANK, seed: int = ALS_SEED, reg: float = ALS_REG,
            iterations: int = ALS_ITERATIONS) -> ALSModel:
    """Explicit-feedback ALS of score on (sid, cid).

    Ids must fit 32 bits; one small aggregate checks that first, so a larger id
    is rejected with a clear error instead of failing deep inside the fit.
    """
    from gradewise.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(train.sparkSession)
    low, high = -(2**31), 2**31 - 1
    bounds = train.agg(F.min("sid"), F.max("sid"), F.min("cid"), F.max("cid")).first()
    for value in bounds:
        if value is not None and not low <= value <= high:
            raise ValueError(f"ALS needs student and course ids within 32 bits; found {value}")
    data = dealt(train).select(
        F.col("sid").cast("int").alias("sid"),
        F.col("cid").cast("int").alias("cid"),
        F.col("score").cast("float").alias("score"),
    )
    return als_estimator(rank, seed, reg, iterations).fit(data)


def als_factors(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """(student factors, course factors) as id bigint, features array<float>."""
    def norm(df):
        return df.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<float>"))

    return norm(model.userFactors), norm(model.itemFactors)


def factor_predictions(rows: DataFrame, student_factors: DataFrame, course_factors: DataFrame,
                       length: int | None = None) -> DataFrame:
    """Rows whose student and course both have factors, with ``prediction`` (float dot
    product, as ALS computes it) and ``predicted_grade``. Other rows give nothing."""
    s = student_factors.select(F.col("id").cast("bigint").alias("sid"), F.col("features").alias("_u"))
    c = course_factors.select(F.col("id").cast("bigint").alias("cid"), F.col("features").alias("_v"))
    joined = rows.join(s, "sid").join(c, "cid")
    pred = dot("_u", "_v", length).cast("float")
    return joined.select(*rows.columns, pred.alias("prediction")).withColumn(
        "predicted_grade", grades.letter_of_prediction("prediction")
    )


def rmse_of(scored: DataFrame, prediction: str = "prediction", label: str = "score") -> DataFrame:
    """One row: n (rows with a prediction), dropped (rows without), rmse over the n rows."""
    p = F.col(prediction).cast("double")
    has = p.isNotNull() & ~F.isnan(p)
    err = F.when(has, F.pow(p - F.col(label).cast("double"), 2))
    agg = scored.agg(
        F.count(F.when(has, F.lit(1))).alias("n"),
        F.count(F.when(~has | p.isNull(), F.lit(1))).alias("dropped"),
        F.avg(err).alias("_mse"),
    )
    return agg.select(
        F.col("n").cast("bigint"), F.col("dropped").cast("bigint"), F.when(F.col("n") > 0, F.sqrt("_mse")).alias("rmse")
    )


def factor_rmse(ratings: DataFrame, student_factors: DataFrame, course_factors: DataFrame,
                length: int = 20) -> DataFrame:
    """RMSE of the unrounded, unclamped factor dot product against the ratings; ratings
    lacking either factor are counted as dropped."""
    s = student_factors.select(F.col("id").cast("bigint").alias("sid"), F.col("features").alias("_u"))
    c = course_factors.select(F.col("id").cast("bigint").alias("cid"), F.col("features").alias("_v"))
    joined = ratings.join(s, "sid", "left").join(c, "cid", "left")
    return rmse_of(joined.select("score", dot("_u", "_v", length).alias("prediction")))


def als_holdout_metrics(model: ALSModel, test: DataFrame) -> DataFrame:
    """n, dropped (held-out rows with an unseen student or course) and rmse of unrounded predictions."""
    users, items = als_factors(model)
    s = users.select(F.col("id").alias("sid"), F.col("features").alias("_u"))
    c = items.select(F.col("id").alias("cid"), F.col("features").alias("_v"))
    joined = test.join(s, "sid", "left").join(c, "cid", "left")
    return rmse_of(joined.select("score", dot("_u", "_v", model.rank).cast("float").alias("prediction")))


def holdout_errors(model: ALSModel, test: DataFrame) -> DataFrame:
    """Each held-out rating the model can score, with its unrounded prediction and error.

    (sid, cid, gpa, score, prediction float, error = prediction - score); ratings
    of students or courses the model never saw are left out.
    """
    users, items = als_factors(model)
    u = users.select(F.col("id").alias("sid"), F.col("features").alias("_u"))
    v = items.select(F.col("id").alias("cid"), F.col("features").alias("_v"))
    joined = test.join(u, "sid").join(v, "cid")
    prediction = dot("_u", "_v", model.rank).cast("float")
    return joined.select("sid", "cid", "gpa", "score", prediction.alias("prediction")).withColumn(
        "error", F.col("prediction").cast("double") - F.col("score")
    )
