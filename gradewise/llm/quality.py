"""Quality of a text: whether good or bad sample text helps more to compress it.

Texts are compared by their shape: each run of small letters counts as one, so the
dictionaries hold habits of writing (punctuation, capitals, tables, digits) rather than
words. How far the plain text shrinks on its own is the second input, since it shows repetition.
"""

from __future__ import annotations


import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.compression import Sizes, fit_dictionaries, held_out, text_mapper, training_rows

GOOD_FROM = 0.7


_CLASSES = bytes(
    ord("a") if chr(c).islower() or c > 127 else ord("A") if chr(c).isupper() else ord("0") if chr(c).isdigit() else c
    for c in range(256)
)
_RUN = re.compile(rb"a+")

_INPUTS = pa.schema([("difference", pa.float64()), ("shrinkage", pa.float64())])


def _shape(text: str) -> bytes:
    return _RUN.sub(b"a", text.encode().translate(_CLASSES))


def compression_inputs(docs: DataFrame, dictionaries: dict, *carried: str) -> DataFrame:
    """Two numbers for every row of ``docs``, beside the carried columns.

    ``difference`` is the normalised difference of the compressed sizes, above 0 for shapes like those of good text.
    ``shrinkage`` is the logarithm of the plain text's own compression ratio. Both are 0 for an empty text.
    """

    def start() -> Callable[[str], tuple]:
        sizes_with, alone = Sizes(dictionaries), zstandard.ZstdCompressor(level=1, write_content_size=False)

        def inputs(text: str) -> tuple[float, float]:
            if not text:
                return 0.0, 0.0
            bad, good = sizes_with.of(_shape(text)) if len(dictionaries) == 2 else (1, 1)
            plain = text.encode()
            return (bad - good) / (bad + good), float(np.log(min(len(alone.compress(plain)) / len(plain), 1.0)))

        return inputs

    rows = docs.select(*carried, F.col("text").cast("string").alias("text"))
    types = ", ".join(f"{n} {t}" for n, t in rows.drop("text").dtypes)
    return rows.mapInArrow(text_mapper(start, _INPUTS, *carried), f"{types}, difference double, shrinkage double")


def calibration(inputs: np.ndarray, good: np.ndarray, weights: np.ndarray) -> list[float]:
    """Coefficients of the logistic curve from the inputs to the chance of a good label, the constant last.

    Newton's method on the weighted likelihood with a slight pull to zero, which keeps the
    coefficients finite when the classes do not overlap.
    """
    scale = np.r_[np.maximum(inputs.std(axis=0), 1e-9), 1.0]
    x = np.c_[inputs, np.ones(len(inputs))] / scale
    beta, pull = np.zeros(x.shape[1]), np.diag([1e-2] * inputs.shape[1] + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (good - p)) - pull @ beta
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + pull + 1e-9 * np.eye(len(beta)), gradient)
        beta = beta + np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-9:
            break
    return (beta / scale).tolist()


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[dict, list[float]]:
    """Dictionaries of bad (0) and good (1) text and the curve that turns the inputs into a score.

    ``labels`` has ``doc_id`` and ``quality``; held-out documents are left out. The curve is fitted on rows that
    are in neither dictionary, weighted to the classes' true shares.
    """
    labelled = labels.where(~held_out("doc_id")).where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = training_rows(labelled)
    dictionaries = fit_dictionaries(docs, chosen, _shape)
    if len(dictionaries) < 2:
        return dictionaries, [0.0, 0.0, 4.0 if 1 in dictionaries else -4.0 if 0 in dictionaries else 0.0]
    shares = dict(labelled.groupBy("label").count().collect())
    texts = docs.select("doc_id", "text")
    rest = texts.join(F.broadcast(chosen.where("place % 2 = 0")), "doc_id")
    if rest.isEmpty():
        rest = texts.join(F.broadcast(chosen), "doc_id")
    # At most TRAINING_ROWS rows of three numbers for each of the two classes.
    found = np.array(compression_inputs(rest, dictionaries, "label").collect(), float).reshape(-1, 3)
    good = found[:, 0]
    weights = np.where(good == 1, shares.get(1, 0) / max((good == 1).sum(), 1), shares.get(0, 0) / max((good == 0).sum(), 1))
    return dictionaries, calibration(found[:, 1:], good, weights * len(good) / max(weights.sum(), 1e-9))


def score_quality(docs: DataFrame, model: tuple[dict, list[float]]) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` from 0 to 1, ``predicted`` 1 from ``GOOD_FROM`` on.

    Null and empty texts get the curve's value where both inputs are 0. With labels of one class only, every
    text gets the same score. Only ``doc_id`` and ``text`` are read.
    """
    dictionaries, (by_difference, by_shrinkage, constant) = model
    rows = compression_inputs(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), dictionaries, "doc_id")
    score = 1 / (1 + F.exp(-(F.col("difference") * by_difference + F.col("shrinkage") * by_shrinkage + constant)))
    return rows.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from the rows of ``labels`` that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
