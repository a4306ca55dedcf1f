"""License notices in whole texts, found where runs of words line up with known notices.

Every run of ``GRAM`` words of a text is joined by its hash to the places that the same words have in a notice. Words of a true
notice keep their distance to the notice's own words, so the joined places vote for the difference of the two positions, a
diagonal. Neighbouring diagonals are merged, since a word added or left out moves the rest of a notice by one. A
span counts if enough of the notice's words stand in it; short notices must be complete and in one piece.

Everything runs as DataFrame functions. The notices are a fixed list of a few hundred words, so their side of the join is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3

# Phrases that name a license by themselves, with its label.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Usual notices of common licenses, as words in small letters.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "licensed under the mit license"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0", "creative commons cc0 1 0 universal public domain dedication"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
)

# Notices of fewer words must be complete. Longer ones count from this share of their words on.
LONG_WORDS = 12
LEAST_SHARE = 0.75
# Diagonals of a long notice no further apart than this belong to one occurrence.
SLACK = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text with A-Z in small letters: ASCII letters and digits, and all other characters beyond ASCII."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS), lambda w: w != "")


def _grams(words: str) -> Column:
    """Rows ``at`` and ``gram``: the GRAM words from each word on; the last ones have nulls."""
    later = [F.slice(F.col(words), i + 1, F.greatest(F.size(words) - i, F.lit(0))) for i in range(GRAM)]
    return F.posexplode(F.arrays_zip(*(w.alias(str(i)) for i, w in enumerate(later)))).alias("at", "gram")


def _gram_hash() -> Column:
    return F.xxhash64(*(F.col("gram").getField(str(i)) for i in range(GRAM))).alias("hash")


def known_places(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Every run of GRAM words in the phrases and notices, with its place and what it belongs to."""
    entries = [(i, label, text.split(), i < len(phrases)) for i, (label, text) in enumerate((*phrases, *notices))]
    rows = F.array(*(
        F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(words).alias("words"), F.lit(exact).alias("phrase"))
        for i, label, words, exact in entries
    ))
    table = spark.range(1).select(F.inline(rows))
    grams = table.select("notice", "label", "phrase", F.size("words").alias("size"), _grams("words"))
    return grams.where(F.col("at") <= F.col("size") - GRAM).select(
        "notice", "label", "phrase", "size", F.col("at").alias("place"), F.col("gram").alias("known"), _gram_hash()
    )


def find_notices(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words`` and ``notices``.

    ``notices`` is an array, by place, of ``start`` and ``end`` (word numbers from 0, end exclusive), ``label``, ``share`` of the notice's words
    that were found, and ``phrase``: whether it is one of the phrases that name a license by themselves. ``known`` holds other
    phrases and notices to look for, made by ``known_places``. A null or empty text has no words and
    no notices. Rows that repeat a doc_id are told apart by their texts; other columns are ignored.
    """
    known = known_places(docs.sparkSession) if known is None else known
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    split = rows.select("doc_id", F.xxhash64("text").alias("version"), text_words(F.col("text")).alias("words"))
    grams = split.select("doc_id", "version", _grams("words")).select("doc_id", "version", "at", "gram", _gram_hash())
    votes = grams.join(F.broadcast(known), "hash").where(F.col("gram") == F.col("known"))

    document, occurrence = ["doc_id", "version"], ["notice", "label", "phrase", "size"]
    diagonals = (
        votes.withColumn("diagonal", F.col("at") - F.col("place"))
        .groupBy(*document, *occurrence, "diagonal")
        .agg(F.collect_set("place").alias("places"))
    )
    before = F.lag("diagonal").over(Window.partitionBy(*document, "notice").orderBy("diagonal"))
    near = (F.col("size") >= LONG_WORDS) & (F.col("diagonal") - before <= SLACK)
    opens = F.when(near, 0).otherwise(1)
    running = Window.partitionBy(*document, "notice").orderBy("diagonal").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        diagonals.withColumn("opens", opens).withColumn("span", F.sum("opens").over(running))
        .groupBy(*document, *occurrence, "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("places") + GRAM).alias("end"),
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        )
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1)))))
    share = F.when(F.size("places") == F.col("size") - GRAM + 1, 1.0).otherwise(covered / F.col("size"))
    least = F.when(F.col("size") < LONG_WORDS, 1.0).otherwise(LEAST_SHARE)
    complete = (F.col("size") >= LONG_WORDS) | (F.size("places") == F.col("size") - GRAM + 1)
    notice = F.struct(*(F.col(c).cast(t).alias(c) for c, t in (("start", "long"), ("end", "long"), ("label", "string"), ("share", "double"), ("phrase", "boolean"))))
    found = (
        spans.withColumn("share", share).where(complete & (F.col("share") >= least))
        .groupBy(*document).agg(F.array_sort(F.collect_list(notice)).alias("notices"))
        .withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    )
    counted = split.select("doc_id", "version", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("version") == F.col("_version"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,label:string,share:double,phrase:boolean>>")
    return counted.join(found, same, "left").select("doc_id", "n_words", F.coalesce("notices", empty).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every row of ``documents`` names: places of the phrases, labels of these and of all notices, and the best share."""
    found = find_notices(spark.read.parquet(f"{folder}/documents.parquet"))
    phrases = found.withColumn("phrases", F.filter("notices", lambda n: n["phrase"]))
    starts = F.transform("phrases", lambda n: n["start"])
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda n: n["label"]))), ",")
    return phrases.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("notices").alias("labels"), F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
