"""Near-duplicate documents: an LSH forest over minhash signatures, links confirmed on full shingle sets.

A document's set holds its distinct runs of ``SHINGLE_WORDS`` words, A-Z lower-cased.
Two documents are linked when their sets' Jaccard similarity is at least
``SIMILARITY_PERCENT`` percent; groups are the connected components.

1. Every document gets a minhash signature and a 128-bit fingerprint of its set.
   Documents with equal sets form one class, however many there are.
2. Each tree of the forest sorts the classes by its own order of signature values.
   Classes with the longest common prefix stand next to each other, so the depth at
   which neighbours agree adapts to how crowded a region is. Each class is
   paired with those of its next neighbours in each tree whose signatures are most alike.
3. Pairs are confirmed on the full sets, in two passes: first each class against the
   smallest class of its tentative group, then every pair whose ends are still
   in different groups. So a group of n near copies costs about n comparisons, not n².
4. The forest looks at a bounded number of neighbours, so links between groups are then searched exactly. Two sets
   that are similar enough share one of the first shingles of each, in any common order of all shingles. Rare shingles come
   first, so few classes meet. Those that meet in different groups are compared by the parities of their sets,
   which give a lower bound of how much two sets differ, and what that leaves is confirmed on the full sets.

So no link between groups is lost, however crowded a region is. In a crowd of n texts that share rare shingles without being
linked, the parities of all n² pairs are compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.components import connected_components
from gradewise.llm.words import Words, mix, text_blocks
from gradewise.session import Scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

TREES = 16
VALUES_PER_TREE = 4
SIGNATURE = TREES * VALUES_PER_TREE
# Neighbours in a tree must agree on this many first values.
LEAST_DEPTH = 2
# Next neighbours in each tree whose signatures a class is compared with, and how many of the most alike are kept.
NEIGHBOURS = 32
BEST = 2
# Pairs whose signatures agree in fewer of their SIGNATURE values are not confirmed. At the
# similarity threshold 48 agree on average with a deviation of 3.5, so 28 is over five deviations off.
LEAST_AGREEING = 28

_ODD = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)
_FLIP = mix(np.arange(1001, SIGNATURE + 1001, dtype=np.uint64))
_SHORT = np.uint64(0xD6E8FEB86659FD93)

# Shingles counted at once, and the most that are known as frequent. They only order the search: it is exact in any order.
COUNTED = 1 << 21
FREQUENT = 1 << 18
# Classes with a common shingle are compared in blocks of about this many.
BLOCK = 2048


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as only
    element; one without words, or null, has an empty set.
    """
    for lo, hi, data, offsets in text_blocks(texts):
        words = Words(data, offsets, lower=True)
        shingles = words.windows(SHINGLE_WORDS)
        for i in range(hi - lo):
            a, b = words.first[i], words.first[i + 1]
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in words.hashes[a:b]:
                    whole = mix(np.array([whole ^ h]) * _SHORT)[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)


def fingerprint(shingles: np.ndarray) -> bytes | None:
    """128 bits that are equal for equal sets; None for an empty set."""
    if not len(shingles):
        return None
    sums = np.array([shingles.sum(), mix(shingles ^ _SHORT).sum()], np.uint64)
    return mix(sums + np.uint64(len(shingles))).tobytes()


def signature(shingles: np.ndarray) -> bytes:
    """The SIGNATURE smallest values, 16 bits each, of as many scramblings of the set."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(low, ((part[None, :] ^ _FLIP[:, None]) * _ODD[:, None]).min(axis=1), out=low)
    return (mix(low) >> np.uint64(48)).astype(">u2").tobytes()


def parities(shingles: np.ndarray) -> bytes:
    """For each of at least 256 buckets, whether it holds an odd number of the shingles.

    Two sets differ in at least as many shingles as their parities differ in bits. There are about four
    to eight buckets a shingle, up to 65,536, always a power of two.
    """
    buckets = 1 << min(max(8, int(4 * len(shingles) - 1).bit_length()), 16)
    held = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, signs, odd = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            prints.append(fingerprint(s))
            signs.append(signature(s) if len(s) else None)
            odd.append(parities(s) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                pa.array(prints, pa.binary()), pa.array(signs, pa.binary()), pa.array(odd, pa.binary()),
            ],
            names=["doc_id", "text_hash", "n_shingles", "print", "signature", "parities"],
        )


def _best(rows: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """Which pairs are among the BEST most alike of their row."""
    order = np.lexsort((-alike, rows))
    ordered = rows[order]
    place = np.arange(len(rows)) - np.searchsorted(ordered, ordered)
    keep = np.zeros(len(rows), bool)
    keep[order] = place < BEST
    return keep


def _neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The most alike pairs of each row and those shortly before it in one sorted run of the forest."""
    kept = None
    for frame in frames:
        if not len(frame):
            continue
        fresh = len(frame)
        frame = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
        tree = frame["tree"].to_numpy()
        values = np.frombuffer(b"".join(frame["key"]), ">u2").reshape(len(frame), SIGNATURE)
        values = values.astype(np.uint16)
        prints = frame["print"].to_numpy()
        first = len(frame) - fresh
        early, late, alike = [], [], []
        for step in range(1, NEIGHBOURS + 1):
            b = np.arange(max(first, step), len(frame))
            a = b - step
            near = (tree[b] == tree[a]) & (values[b, :LEAST_DEPTH] == values[a, :LEAST_DEPTH]).all(axis=1)
            if not near.any():
                break
            a, b = a[near], b[near]
            agreeing = (values[b] == values[a]).sum(axis=1)
            enough = agreeing >= LEAST_AGREEING
            early.append(a[enough]), late.append(b[enough]), alike.append(agreeing[enough])
        if early:
            a, b, alike = np.concatenate(early), np.concatenate(late), np.concatenate(alike)
            keep = _best(a, alike) | _best(b, alike)
            yield pd.DataFrame({"a": prints[a[keep]], "b": prints[b[keep]]})
        kept = frame.iloc[-NEIGHBOURS:]


def search_forest(classes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that some tree of the forest puts next to each other.

    The trees are cut into sorted ranges of similar size, whatever the values, so a crowded
    region spreads over tasks. A pair at a cut is met in the other trees. ``classes`` has ``print`` and ``signature``.
    """
    chunk = lambda i: F.substring("signature", 2 * i * VALUES_PER_TREE + 1, 2 * VALUES_PER_TREE)
    keys = [
        F.struct(F.lit(t).alias("tree"), F.concat(*(chunk((t + i) % TREES) for i in range(TREES))).alias("key"))
        for t in range(TREES)
    ]
    rows = classes.select("print", F.explode(F.array(*keys)).alias("t")).select("t.tree", "t.key", "print")
    ordered = rows.repartitionByRange("tree", "key", "print").sortWithinPartitions("tree", "key", "print")
    return ordered.mapInPandas(_neighbours, "a binary, b binary")


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))
        keep = []
        for a, b in zip(left, right):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; ``texts`` has one ``text`` per ``print``."""
    both = (
        pairs.join(texts.select(F.col("print").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("print").alias("b"), F.col("text").alias("text_b")), "b")
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a binary, b binary")


def _class_texts(docs: DataFrame, sketches: DataFrame, needed: DataFrame) -> DataFrame:
    """One text for each class whose ``print`` is needed."""
    chosen = sketches.join(needed, "print").groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id")

    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated doc_id can bring texts of other classes along.
        for batch in batches:
            prints = batch.column("print").to_pylist()
            keep = [fingerprint(s) == p for s, p in zip(shingle_sets(batch.column("text")), prints)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return rows.select("print", "text").mapInArrow(matching, "print binary, text string").dropDuplicates(["print"])


def _different_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Fingerprint and shingles of each different set of a task's texts."""
    seen = set()
    for batch in batches:
        for shingles in shingle_sets(batch.column("text")):
            name = fingerprint(shingles)
            if name is not None and name not in seen:
                seen.add(name)
                yield name, shingles


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several sets of a run of texts hold, with the number of these sets."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["shingle", "n"])

    sets, size = [], 0
    for _, shingles in _different_sets(batches):
        sets.append(shingles)
        size += len(shingles)
        if size >= COUNTED:
            yield counted(sets)
            sets, size = [], 0
    if sets:
        yield counted(sets)


def frequent_shingles(docs: DataFrame, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and about how many texts hold each; at most FREQUENT."""
    counts = scratch.save(docs.select("text").mapInArrow(_repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "counts")
    levels = counts.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    least, room = 64, FREQUENT
    for row in levels:
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    top = counts.where(F.floor(F.log2("n")) >= least).toPandas()
    shingles, n = top["shingle"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(shingles)
    return shingles[order], n[order]


def _first_shingles(frequent: np.ndarray, counts: np.ndarray) -> Callable:
    """The rarest shingles of each set, so many that two sets that are similar enough have one in common."""
    frequent, counts = np.append(frequent, np.iinfo(np.uint64).max), np.append(counts, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _different_sets(batches)
        while some := list(islice(sets, 500)):
            firsts = []
            for _, shingles in some:
                at = np.searchsorted(frequent, shingles)
                often = np.where(frequent[at] == shingles, counts[at], 0)
                shared = -(-SIMILARITY_PERCENT * len(shingles) // 100)
                firsts.append(shingles[np.argsort(often, kind="stable")[: len(shingles) - shared + 1]].view(np.int64))
            prints = pa.array([name for name, _ in some], pa.binary())
            yield pa.RecordBatch.from_arrays([prints, pa.array(firsts, pa.list_(pa.int64()))], names=["print", "shingles"])

    return run


def _folded(parity: bytes, size: int) -> np.ndarray:
    """The parities of a set for fewer buckets."""
    bits = np.frombuffer(parity, np.uint64)
    while bits.nbytes > size:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def _similar_in_block(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Pairs of different groups whose parities allow them to be linked, and how far apart they seem."""
    prints, sizes, parity = block["print"].to_numpy(), block["n_shingles"].to_numpy(), block["parities"].to_numpy()
    home, part = pd.factorize(block["home"])[0], block["part"].to_numpy()
    within = block["low"].iat[0] == block["high"].iat[0]
    length = np.array([len(p) for p in parity])
    for size in np.unique(length):
        # Sets that are similar enough have at most twice as many buckets.
        others = np.flatnonzero((length == size) | (length == 2 * size))
        table = np.stack([_folded(parity[i], size) for i in others])
        for i in np.flatnonzero(length == size):
            fits = (home[others] != home[i]) & ((length[others] > size) | (others > i))
            if not within:
                fits &= part[others] != part[i]
            near = np.flatnonzero(fits)
            if not len(near):
                continue
            differ = np.bitwise_count(table[near] ^ _folded(parity[i], size)).sum(axis=1, dtype=np.int64)
            both = sizes[others[near]] + sizes[i]
            keep = (100 + SIMILARITY_PERCENT) * differ <= (100 - SIMILARITY_PERCENT) * both
            if keep.any():
                yield pd.DataFrame({"a": prints[i], "b": prints[others[near[keep]]], "apart": differ[keep] / both[keep]})


def _similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply ``_similar_in_block`` to each block of rows that are sorted by block."""
    rest = None
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame[["shingle", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        for begin, end in zip(starts[:-1], starts[1:]):
            yield from _similar_in_block(frame.iloc[begin:end])
        rest = frame.iloc[starts[-1] :]
    if rest is not None:
        yield from _similar_in_block(rest)


def pairs_between_groups(docs: DataFrame, sketches: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs ``a``, ``b`` of classes in different groups, among them every linked one; ``home_a``, ``home_b`` and ``apart`` go with them."""
    found = docs.select("text").mapInArrow(_first_shingles(*frequent_shingles(docs, scratch)), "print binary, shingles array<long>")
    rows = found.select(F.xxhash64("print").alias("class"), F.explode("shingles").alias("shingle"))
    same = Window.partitionBy("shingle")
    met = rows.withColumn("several", F.min("class").over(same) != F.max("class").over(same)).where("several").select("class", "shingle").distinct()

    classes = sketches.where("print is not null").groupBy("print").agg(F.min("n_shingles").alias("n_shingles"), F.min("parities").alias("parities"))
    placed = classes.join(groups.select(F.col("node").alias("print"), F.col("component").alias("home")), "print", "left").select(
        F.xxhash64("print").alias("class"), "print", F.coalesce("home", "print").alias("home"), "n_shingles", "parities"
    )
    placed = scratch.save(placed, "placed")
    apart = (
        met.join(placed.select("class", F.xxhash64("home").alias("group")), "class")
        .withColumn("several", F.min("group").over(same) != F.max("group").over(same))
        .withColumn("size", F.count("*").over(same)).withColumn("holders", F.bit_xor("class").over(same))
        .where("several").select("class", "shingle", "size", "holders")
    )
    # Of shingles that the same classes hold, one is enough.
    apart = scratch.save(apart, "met")
    one = apart.groupBy("size", "holders").agg(F.min("shingle").alias("shingle")).select("shingle")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = (
        apart.join(one, "shingle", "left_semi").withColumn("part", F.pmod(F.xxhash64("class"), blocks).cast("int"))
        .join(placed, "class")
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("shingle", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "print", "home", "n_shingles", "parities")
    )
    ordered = dealt.repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high")
    pairs = ordered.mapInPandas(_similar, "a binary, b binary, apart double")
    return scratch.save(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "apart").distinct(), "between")


def _different_homes(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are in different groups, with these as ``home_a`` and ``home_b``."""
    home = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"home_{end}"))
    both = pairs.join(home("a"), "a", "left").join(home("b"), "b", "left")
    return both.withColumn("home_a", F.coalesce("home_a", "a")).withColumn("home_b", F.coalesce("home_b", "b")).where("home_a <> home_b")


def join_groups(spark: SparkSession, docs: DataFrame, sketches: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """``groups`` with those joined that any link connects.

    The closest pair of each two groups is confirmed first, then all pairs whose ends are still in different groups.
    """
    pairs = pairs_between_groups(docs, sketches, groups, scratch)
    if pairs.isEmpty():
        return groups
    texts = scratch.save(_class_texts(docs, sketches, pairs.select(F.explode(F.array("a", "b")).alias("print")).distinct()), "texts-between")
    closest = _different_homes(pairs, groups).groupBy(F.least("home_a", "home_b"), F.greatest("home_a", "home_b")).agg(F.min_by(F.struct("a", "b"), "apart").alias("p"))
    for turn in ("closest", "all"):
        chosen = closest.select("p.a", "p.b") if turn == "closest" else _different_homes(pairs, groups).join(closest.select("p.a", "p.b"), ["a", "b"], "left_anti").select("a", "b")
        links = scratch.save(confirmed(chosen, texts), f"links-{turn}")
        if not links.isEmpty():
            known = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
            groups = connected_components(spark, known.unionByName(links), scratch, f"joined-{turn}")
    return groups


def hash_of(text: str) -> Column:
    """The hash by which rows with the same doc_id are told apart."""
    return F.xxhash64(F.col(text).cast("string"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest doc_id the document reaches by links, itself
    included; ``kept`` marks the document that has it. Documents without words stand
    alone. Rows that repeat a doc_id each get a row, told apart by ``text_hash`` (``hash_of`` the text); if several of a
    group have its smallest doc_id, the text with the smallest hash is kept. A null doc_id sorts after all others.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = scratch.save(
        docs.withColumn("text_hash", hash_of("text")).mapInArrow(_sketch, "doc_id long, text_hash long, n_shingles long, print binary, signature binary, parities binary"), "sketches"
    )
    classes = sketches.where("print is not null").groupBy("print").agg(F.min("signature").alias("signature"))
    pairs = scratch.save(_ordered_pairs(search_forest(classes)), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("print")).distinct()
    texts = scratch.save(_class_texts(docs, sketches, needed), "texts")

    tentative = connected_components(spark, pairs, scratch, "tentative")
    stars = tentative.where("node <> component").select(F.col("component").alias("a"), F.col("node").alias("b"))
    stars = scratch.save(confirmed(stars, texts), "stars")

    home = stars.select(F.col("b").alias("node"), F.col("a").alias("home"))
    open_pairs = (
        pairs.join(home.withColumnRenamed("node", "a").withColumnRenamed("home", "home_a"), "a", "left")
        .join(home.withColumnRenamed("node", "b").withColumnRenamed("home", "home_b"), "b", "left")
        .where("coalesce(home_a, a) <> coalesce(home_b, b)")
        .select("a", "b")
    )
    links = confirmed(open_pairs, texts).unionByName(stars)
    groups = connected_components(spark, links, scratch, "groups")

    groups = join_groups(spark, docs, sketches, groups, scratch)

    placed = sketches.select("doc_id", "text_hash", "n_shingles", "print").join(
        groups.withColumnRenamed("node", "print"), "print", "left"
    ).select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "print").alias("component"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    lowest = placed.where("component is not null").groupBy("component").agg(F.min(place).alias("first"))
    return placed.join(lowest, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        (F.col("first").isNull() | (F.col("first") == place)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    found = near_duplicate_groups(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
