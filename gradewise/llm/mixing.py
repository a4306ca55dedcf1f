"""Mix sources to target weights by whole documents, a few words off at most.

Each source gets a budget of words. Full copies of all its documents come first; what is left
of the budget is a subset-sum problem. It is solved on the counts of documents by exact length,
not on the documents, so its size depends on how many lengths a source has. Which documents of a length are
taken then follows from a seeded hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.session import Scratch

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
SEED = 17

# Documents of one source and length that are ordered in one task.
BUCKET_ROWS = 1000
# Words of the budget that the exact search decides; the rest is taken in proportion.
SEARCH_WORDS = 50_000


def word_count(text: str) -> Column:
    """Words separated by spaces and the control characters tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source_size`` and ``target`` per ``source`` from a table with ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn. They share TOTAL_SHARE of all
    words by weight; no target passes MOST_COPIES times its source, and what is over goes to the
    others by weight. Ordered by capacity per weight, the sources that are full come first, so the level
    of the others follows from running sums over the sources: it is the level at the first that has room.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(named) - 1) % len(WEIGHTS) + 1).cast("int"))
    rows = totals.withColumn("weight", weight.cast("double")).withColumn("room", F.col("source_size") * float(MOST_COPIES))
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * TOTAL_SHARE - F.sum("room").over(filling) + F.col("room")) / (
        F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")
    )
    rows = rows.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("room"))
    reached = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    target = F.when(F.col("open"), F.least(reached * F.col("weight"), "room")).otherwise(F.col("room"))
    return rows.select("source", "source_size", target.alias("target"))


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their sizes add up as near to ``budget`` as found, never above.

    A proportional share comes first, spread evenly over all documents in order of length, and leaves about SEARCH_WORDS
    open. Bounded-knapsack dynamic programming on a bit set of reachable sums then closes the gap with the remaining
    documents. Lengths are positive and distinct.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    held = max(SEARCH_WORDS, 2 * max(lengths))
    share, seen, taken = max(budget - held, 0) / total, 0, [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        taken[i] = min(int((seen + counts[i]) * share) - int(seen * share), counts[i])
        seen += counts[i]
    gap = budget - sum(n * t for n, t in zip(lengths, taken))
    limit, reachable, steps = (1 << (gap + 1)) - 1, 1, []
    # Scattered lengths, so that the search prefers neither long nor short documents.
    for i in sorted(range(len(lengths)), key=lambda i: lengths[i] * 2654435761 % (1 << 32)):
        left, lot = min(counts[i] - taken[i], gap // lengths[i]), 1
        while left and not reachable >> gap & 1:
            lot = min(lot, left)
            steps.append((i, lot, reachable))
            reachable |= reachable << lot * lengths[i] & limit
            left, lot = left - lot, lot * 2
    at = reachable.bit_length() - 1
    for i, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += lot
            at -= lot * lengths[i]
    return taken


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    """Copies of every document and documents with one more copy, for each length of one source."""
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    copies = min(int(target // size), MOST_COPIES) if size else 0
    worded = group["size"] > 0
    group = group.assign(copies=worded.astype(int) * copies, extra=0)
    if size and copies < MOST_COPIES:
        rows = group[worded]
        group.loc[worded, "extra"] = fit_budget(rows["size"].tolist(), rows["n"].tolist(), int(target - copies * size))
    return group[["source", "size", "n", "source_size", "target", "copies", "extra"]]


def _cutoffs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """For lengths of which only some documents get one more copy: the highest ``place`` among those, as ``cutoff``.

    Places are spread evenly, so a length is cut into buckets of about BUCKET_ROWS rows; counts find the
    bucket with the cutoff and only its rows are ordered.
    """
    key = ["source", "size"]
    partly = plan.where("extra > 0 and extra < n").select(*(F.col(k).alias(f"_{k}") for k in key), "n", "extra")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    bucket = F.floor((F.col("place") / 2.0**63 + 1) / 2 * F.ceil(F.col("n") / BUCKET_ROWS))
    spread = rows.join(partly, same).select(*key, "place", "extra", bucket.alias("bucket"))
    counts = spread.groupBy(*key, "extra", "bucket").agg(F.count("*").alias("here"))
    upto = F.sum("here").over(Window.partitionBy(*key).orderBy("bucket"))
    last = counts.withColumn("upto", upto).where("upto >= extra and upto - here < extra")
    last = last.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("bucket").alias("_bucket"), F.expr("extra - upto + here").alias("wanted"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("place"))
    inside = spread.join(last, same & (F.col("bucket") == F.col("_bucket"))).select(*key, "place", "wanted")
    return inside.withColumn("rank", rank).where("rank = wanted").select(*(F.col(k).alias(f"_{k}") for k in key), F.col("place").alias("cutoff"))


def mix_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes the document.

    Columns of these names are replaced. Documents without words, or with a null text, have size 0 and are never
    taken. Rows that repeat a doc_id are documents of their own; those that repeat the text too are taken
    together. Equal inputs give equal mixes, however they are partitioned. A task holds a source's lengths, not its documents.
    """
    scratch = Scratch(spark, "mix")
    docs = docs.drop("size", "source_size", "target", "copies", "_place").withColumn("size", word_count("text"))
    docs = docs.withColumn("source", F.col("source").cast("string")).withColumn("_place", F.xxhash64(F.lit(SEED), "doc_id", "text"))
    rows = scratch.save(docs.select("source", "size", F.col("_place").alias("place")), "rows")
    targets = source_targets(rows).withColumnRenamed("source", "_source")
    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("n")).join(targets, F.col("source").eqNullSafe(F.col("_source")))
    plan = scratch.save(
        lengths.drop("_source").groupBy("source")
        .applyInPandas(_plan, "source string, size long, n long, source_size long, target double, copies int, extra long"),
        "plan",
    )
    cut = F.when(F.col("extra") == F.col("n"), F.lit((1 << 63) - 1)).otherwise(F.col("cutoff"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    plan = plan.join(_cutoffs(rows, plan), same, "left").select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target", F.col("copies").alias("_copies"), cut.alias("_cut")
    )
    copies = F.col("_copies") + F.coalesce(F.col("_place") <= F.col("_cut"), F.lit(False)).cast("int")
    plan = scratch.save(plan, "cutoffs")
    return docs.join(plan, same).withColumn("copies", copies).drop("_source", "_size", "_copies", "_cut", "_place")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each row of ``documents`` the mix takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(spark, docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
