"""Phrases whose words stand together more often than their frequency explains, per language.

1. Each task hashes all runs of one to ``LONGEST`` words with prefix polynomials (Rabin-Karp fingerprints), over whole texts.
   Equal fingerprints are counted before they are shuffled, packed into one row per group of fingerprints.
2. Each group adds up its fingerprints' counts and keeps the frequent ones, each with a pointer to a document that has it.
3. Only these are looked up in the text. There a second hash is compared with that of all occurrences, which
   shows whether two phrases share a fingerprint. Such phrases are counted once more, by their words.
4. Frequent phrases are joined with their parts to be scored.

A phrase's parts are at least as frequent as the phrase, so all parts that scores need are among the frequent ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.packed import packed, unpacked
from gradewise.llm.words import Words, mix, text_blocks
from gradewise.session import Scratch

LONGEST = 3
LEAST_COUNT = 10
# A phrase gives way to a longer one that makes up this share of its occurrences, in percent.
COVERED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
SCALE = 1_000_000

# Words counted together before their fingerprints are sent.
WORDS_PER_SEND = 1_500_000

_SPACES = b"\x20\x09"
_BREAKS = b".,;:!?\x0A\x0B\x0C\x0D"
_UNKNOWN = "und"
# Products pass 64 bits, so they are whole numbers of up to 38 digits.
_SCORE = f"({SCALE}BD * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))"
# Marks a count of occurrences whose check values differ.
_MIXED = np.uint64(1 << 63)
_PLACES = np.array([3, 5, 9], np.uint64)

_SENT = "lang string, words int, bucket int, prints binary, counts binary, checks binary, versions binary"
_COUNTED = "lang string, words int, print long, count long, check int, version long"
# Bits of the hash that points to a document. Their packed high bytes are all zero and take no room.
_VERSION = (1 << 40) - 1


class _Grams:
    """Runs of words inside pieces of text: a fingerprint, a check value and the text of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, print_bits: int):
        self.words = Words(data, offsets, lower=True, between=_SPACES + _BREAKS, sums=True)
        is_break = np.zeros(256, bool)
        is_break[list(_BREAKS)] = True
        breaks = np.cumsum(is_break[data], dtype=np.int32)[self.words.begin] if len(self.words.begin) else np.zeros(0, np.int32)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.words.first))
        self.joined = (breaks[1:] == breaks[:-1]) & (self.text[1:] == self.text[:-1])
        self.shift = np.uint64(64 - print_bits)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words, fingerprints and check values of all runs of ``n`` words."""
        size = max(len(self.words.hashes) - n + 1, 0)
        inside = np.ones(size, bool)
        checks = np.zeros(size, np.uint64)
        for i in range(n):
            checks += self.words.sums[i : i + size] * _PLACES[i]
            if i:
                inside &= self.joined[i - 1 : i - 1 + size]
        at = np.flatnonzero(inside)
        return at, self.words.windows(n)[at] >> self.shift, (mix(checks[at]) >> np.uint64(48)).astype(np.uint16)


def _ends(values: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest value of each run that begins at one of the ``cuts``."""
    return (np.minimum.reduceat(values, cuts), np.maximum.reduceat(values, cuts)) if len(cuts) else (values, values)


def _count(buckets: int, print_bits: int) -> Callable:
    """Counts of each batch's fingerprints, packed by language, number of words and group."""

    def rows(found: dict, times: int = 1) -> Iterator[pa.RecordBatch]:
        for (lang, n), parts in found.items():
            prints, checks, versions = map(np.concatenate, zip(*parts))
            order = np.argsort(prints, kind="stable")
            prints = prints[order]
            cuts = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]][: len(prints)])
            counts = (np.diff(np.r_[cuts, len(prints)]) * times).astype(np.uint64)
            low, high = _ends(checks[order], cuts)
            counts[low != high] |= _MIXED
            first, prints = _ends(versions[order], cuts)[0], prints[cuts]
            batch = packed((mix(prints) % np.uint64(buckets)).astype(np.int32), [prints, counts, low, first], ["bucket", "prints", "counts", "checks", "versions"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(batch), pa.string()), pa.array([n] * len(batch), pa.int32()), *batch.columns], names=["lang", "words", *batch.schema.names]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, gathered, totals = {}, 0, {}
        for batch in batches:
            langs, versions = batch.column("lang").dictionary_encode(), batch.column("version").to_numpy().astype(np.uint64)
            codes, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
            for lo, hi, data, offsets in text_blocks(batch.column("text")):
                grams = _Grams(data, offsets, print_bits)
                code, version = codes[lo:hi][grams.text], versions[lo:hi][grams.text]
                for i, size in enumerate(np.bincount(code, minlength=len(names)).tolist()):
                    totals[names[i]] = totals.get(names[i], 0) + size
                for n in range(1, LONGEST + 1):
                    at, prints, checks = grams.of(n)
                    for i in np.unique(code[at]):
                        own = code[at] == i
                        found.setdefault((names[i], n), []).append((prints[own], checks[own], version[at[own]]))
                gathered += len(code)
                if gathered >= WORDS_PER_SEND:
                    yield from rows(found)
                    found, gathered = {}, 0
        yield from rows(found)
        # The number of all words of a language travels as the count of a phrase without words.
        one = lambda value, kind: np.array([value], kind)
        for lang, size in totals.items():
            yield from rows({(lang, 0): [(one(0, np.uint64), one(0, np.uint16), one(0, np.uint64))]}, size)

    return run


def _frequent(least: int) -> Callable:
    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        """Totals of one group's fingerprints; only the frequent ones stay."""
        prints, counts = unpacked(table, "prints", np.uint64), unpacked(table, "counts", np.uint64)
        checks, versions = unpacked(table, "checks", np.uint16), unpacked(table, "versions", np.uint64)
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        cuts = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]][: len(prints)])
        counts, mixed = counts[order] & ~_MIXED, counts[order] >= _MIXED
        totals = np.add.reduceat(counts.astype(np.int64), cuts)
        keep = totals >= (least if key[1].as_py() else 0)
        (low, high), (version, _) = _ends(checks[order], cuts), _ends(versions[order], cuts)
        check = np.where((low != high) | _ends(mixed, cuts)[1], -1, low.astype(np.int32))
        size = int(keep.sum())
        return pa.table({
            "lang": pa.array([key[0].as_py()] * size, pa.string()), "words": pa.array([key[1].as_py()] * size, pa.int32()), "print": prints[cuts][keep].view(np.int64),
            "count": totals[keep], "check": check[keep], "version": version[keep].view(np.int64),
        })

    return add_up


def _phrase(words: Words, first: int, n: int) -> str:
    return b" ".join(words.data[words.begin[i] : words.end[i]].tobytes().lower() for i in range(first, first + n)).decode()


def _look_up(print_bits: int) -> Callable:
    """The words behind each document's wanted fingerprints, and whether the check value fits all their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                _, _, data, offsets = next(text_blocks(pa.array([text.as_py()], pa.large_string())))
                grams = _Grams(data, offsets, print_bits)
                for n in range(1, LONGEST + 1):
                    at, prints, checks = grams.of(n)
                    order = np.argsort(prints, kind="stable")
                    for item in (w for w in wanted if w["words"] == n):
                        place = int(np.searchsorted(prints[order], np.int64(item["print"]).view(np.uint64)))
                        if place < len(order) and prints[order[place]].view(np.int64) == item["print"]:
                            fits = int(checks[order[place]]) == item["check"]
                            out.append((item["lang"], n, item["print"], item["count"], _phrase(grams.words, int(at[order[place]]), n), fits))
            columns = list(zip(*out)) or [()] * 6
            types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "words", "print", "count", "phrase", "fits"])

    return run


def _count_words(shared: dict[tuple[str, int], list[int]], print_bits: int) -> Callable:
    """Counts, by their words, of the phrases that have one of the ``shared`` fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {key: np.array(prints, np.int64).view(np.uint64) for key, prints in shared.items()}
        for batch in batches:
            found: dict[tuple, int] = {}
            langs = batch.column("lang").to_pylist()
            for lo, _, data, offsets in text_blocks(batch.column("text")):
                grams = _Grams(data, offsets, print_bits)
                for n in range(1, LONGEST + 1):
                    at, prints, _ = grams.of(n)
                    for i in at[np.isin(prints, np.concatenate([np.zeros(0, np.uint64), *(v for (_, size), v in wanted.items() if size == n)]))].tolist():
                        key = (langs[lo + grams.text[i]], n, _phrase(grams.words, i, n))
                        found[key] = found.get(key, 0) + 1
            columns = list(zip(*(k + (v,) for k, v in found.items()))) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))], names=["lang", "words", "phrase", "count"]
            )

    return run


def frequent_phrases(spark: SparkSession, docs: DataFrame, scratch: Scratch, print_bits: int = 64) -> DataFrame:
    """Every run of up to LONGEST words that occurs LEAST_COUNT times or more in its language: ``lang``, ``words``, ``phrase``, ``count``.

    ``words`` is the number of words. The row with 0 words and an empty phrase counts all words of the language. Phrases that share a
    fingerprint are named to the driver: with 64 bits, among a million million different phrases, a few ten thousand.
    """
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(_UNKNOWN)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.xxhash64("doc_id", "text").bitwiseAND(F.lit(_VERSION)).alias("version"),
    )
    counts = docs.mapInArrow(_count(groups, print_bits), _SENT).groupBy("lang", "words", "bucket").applyInArrow(_frequent(LEAST_COUNT), _COUNTED)
    counts = scratch.save(counts, "counts")
    wanted = counts.where("words > 0").groupBy("version").agg(F.collect_list(F.struct("lang", "words", "print", "count", "check")).alias("wanted"))
    seen = scratch.save(
        docs.join(wanted, "version").select("text", "wanted")
        .mapInArrow(_look_up(print_bits), "lang string, words int, print long, count long, phrase string, fits boolean").dropDuplicates(["lang", "words", "print"]),
        "phrases",
    )
    shared: dict[tuple[str, int], list[int]] = {}
    for lang, words, value in seen.where("not fits").select("lang", "words", "print").collect():
        shared.setdefault((lang, words), []).append(value)
    totals = counts.where("words = 0").select("lang", "words", F.lit("").alias("phrase"), "count")
    phrases = totals.unionByName(seen.where("fits").select("lang", "words", "phrase", "count"))
    if shared:
        again = docs.select("lang", "text").mapInArrow(_count_words(shared, print_bits), "lang string, words int, phrase string, count long")
        again = again.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST_COUNT)
        fitting = seen.where("fits").select("lang", "words", "phrase")
        phrases = phrases.unionByName(again.join(fitting, ["lang", "words", "phrase"], "left_anti"))
    return phrases


def _part(first: Column | int, n: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Score every phrase of two words or more by its weakest cut and leave out those that mostly occur inside a longer one.

    Takes the result of ``frequent_phrases`` and returns ``lang``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of the parts before
    and after the cut) and ``score``: SCALE * a * a / (l * r), rounded down. Equal scores go to the first cut.
    """
    several = phrases.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    cuts = several.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("left", _part(1, F.col("k"))).withColumn("right", _part(F.col("k") + 1, F.col("words") - F.col("k")))
    counts = lambda part, count: phrases.where("words > 0").select("lang", F.col("phrase").alias(part), F.col("count").alias(count))
    scored = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    scored = scored.withColumn("score", F.expr(_SCORE))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = several.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("first", F.explode(F.expr("sequence(1, words - size + 1)")))
    longer = inner.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    rest = weakest.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {COVERED_PERCENT} * a")
    return rest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.score").cast("long").alias("score"))


def find_collocations(spark: SparkSession, docs: DataFrame, print_bits: int = 64) -> DataFrame:
    """The PHRASES_PER_LANGUAGE best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored, and a null lang counts as ``und``. A-Z is lower-cased, phrases do
    not reach over punctuation or line ends, and null or empty texts add nothing. ``n`` counts all words of the language. Ties in score go to
    the more frequent phrase, then to the first by its bytes. Repeated rows count each time.
    """
    scratch = Scratch(spark, "collocations")
    phrases = scratch.save(frequent_phrases(spark, docs, scratch, print_bits), "frequent")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = score_phrases(phrases).withColumn("rank", rank).where(F.col("rank") <= PHRASES_PER_LANGUAGE)
    totals = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all ``documents``."""
    return find_collocations(spark, spark.read.parquet(f"{folder}/documents.parquet"))
