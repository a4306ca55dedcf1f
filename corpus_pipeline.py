"""Prepare a corpus for training: known languages, no near copies, no personal data, mixed sources, packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read
back as the next stage's documents. All stages but the last keep the columns of ``documents``. Every stage
fits what it needs on the documents it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm import language, mixing, near_duplicates, packing, personal_data
from gradewise.session import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is predicted with enough margin."""
    found = language.identify_languages(docs, language.fit_languages(docs), *docs.columns)
    return found.where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; of repeated rows, one stays."""
    kept = near_duplicates.near_duplicate_groups(spark, docs).where("kept").select(F.col("doc_id").alias("_kept"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (near_duplicates.hash_of("text") == F.col("_hash"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs, personal_data.fit_candidate_model(docs))
    text = found.withColumn("text", personal_data.masked(F.col("text"), F.col("spans")))
    return text.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    mixed = mixing.mix_sources(spark, docs)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, placed in token sequences."""
    return packing.pack_documents(spark, docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_to_targets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    scratch, docs = Scratch(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
