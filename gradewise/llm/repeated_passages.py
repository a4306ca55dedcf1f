"""Remove passages that another document, or the same one, already had.

A window is a run of ``WINDOW`` words. A word goes when some window over it has the same
words as a window that starts earlier: in a document with a smaller doc_id, or further
up in the same document. Windows are judged on the input texts.

Comparing every window would shuffle a hash for every word. Instead, positions are
counted modulo ``PERIOD`` and only short anchors at the residues of a difference cover
are hashed. For any two positions of a repeated window there is a shift below PERIOD
that brings both onto the cover, so they share at least one anchor:

1. anchors at cover positions are hashed and shuffled; those that occur twice are marked;
2. only windows over a marked anchor are extended to their full length, hashed and
   shuffled; all but the earliest of equal windows are repeats;
3. the words under repeats are removed.

Both shuffles carry packed arrays and send each hash at most twice from a block of text, so
a passage that a third of all documents share costs one task no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.packed import packed, unpacked
from gradewise.llm.words import Words, text_blocks

WINDOW = 20
PERIOD = 13
# Every difference modulo 13 occurs between two of these residues.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

# Words gathered from one batch of texts before their hashes are sent.
WORDS_PER_SEND = 3_000_000

_SENT = "bucket int, hashes binary, ids binary, versions binary, starts binary"
_FOUND = "part int, ids binary, versions binary, starts binary"
_LAST_ID = (1 << 63) - 1


# Tells texts apart that share a doc_id.
_VERSION = (1 << 32) - 1


def _part(versions: np.ndarray, parts: int) -> np.ndarray:
    return (versions % parts).astype(np.int32)


def _runs(hashes: np.ndarray, ids: np.ndarray, versions: np.ndarray, starts: np.ndarray) -> tuple:
    """Order by hash and place; which rows open a run of equal hashes, close one, and lie elsewhere than its first."""
    order = np.lexsort((starts, versions, ids, hashes))
    h, i, v, s = hashes[order], ids[order], versions[order], starts[order]
    opens = np.r_[True, h[1:] != h[:-1]][: len(h)]
    closes = np.r_[h[1:] != h[:-1], True][-len(h) :] if len(h) else opens
    lead = np.flatnonzero(opens)[np.cumsum(opens) - 1]
    elsewhere = (i != i[lead]) | (v != v[lead]) | (s != s[lead])
    return order, opens, closes, elsewhere


def _send(hashes, ids, versions, starts, earliest: bool, buckets: int, parts: int) -> pa.RecordBatch:
    """Rows for the tasks that compare hashes, from one block of text.

    A hash's first place is always sent. Its other places are repeats already; they skip the comparison
    and go to the groups above ``buckets``. For anchors a second place is sent too, as proof that there are two.
    """
    order, opens, closes, elsewhere = _runs(hashes, ids, versions, starts)
    sent = opens if earliest else opens | (closes & elsewhere)
    compared = np.zeros(len(order), bool)
    compared[order[sent]] = True
    wanted = compared.copy()
    wanted[order[elsewhere]] = True
    order, sent = np.flatnonzero(wanted), compared[wanted]
    hashes, versions = hashes[order], versions[order]
    keys = np.where(sent, (hashes >> np.uint64(33)).astype(np.int64) % buckets, buckets + _part(versions, parts))
    short = hashes if earliest else (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return packed(keys.astype(np.int32), [short, ids[order], versions, starts[order]], ["bucket", "hashes", "ids", "versions", "starts"])


def _comparison(earliest: bool, buckets: int, parts: int) -> Callable:
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        hashes = unpacked(table, "hashes", np.uint64 if earliest else np.uint32)
        ids, versions, starts = unpacked(table, "ids", np.int64), unpacked(table, "versions", np.uint32), unpacked(table, "starts", np.int32)
        if key[0].as_py() < buckets:
            order, opens, _, elsewhere = _runs(hashes, ids, versions, starts)
            if not earliest:
                run = np.cumsum(opens) - 1
                elsewhere = np.bincount(run, elsewhere, minlength=1)[run] > 0
            order = order[elsewhere]
            ids, versions, starts = ids[order], versions[order], starts[order]
        return pa.Table.from_batches([packed(_part(versions, parts), [ids, versions, starts], ["part", "ids", "versions", "starts"])])

    return compare


def _spread(words: Words, rows: int, values: np.ndarray) -> np.ndarray:
    """Repeat a value per text for each of its words."""
    return np.repeat(values[:rows], np.diff(words.first))


def _anchors(buckets: int, parts: int) -> Callable:
    on_cover = np.zeros(PERIOD, bool)
    on_cover[list(COVER)] = True

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy().astype(np.uint32)
            found, gathered = [], 0
            for lo, hi, data, offsets in text_blocks(batch.column("text")):
                words = Words(data, offsets)
                starts = np.arange(len(words.hashes)) - _spread(words, hi - lo, words.first[:-1])
                hashes = words.windows(ANCHOR)
                inside = starts + ANCHOR <= _spread(words, hi - lo, np.diff(words.first))
                at = np.flatnonzero(on_cover[starts % PERIOD] & inside)
                found.append((hashes[at], _spread(words, hi - lo, ids[lo:hi])[at], _spread(words, hi - lo, versions[lo:hi])[at], starts[at].astype(np.int32)))
                gathered += len(words.hashes)
                if gathered >= WORDS_PER_SEND:
                    yield _send(*map(np.concatenate, zip(*found)), False, buckets, parts)
                    found, gathered = [], 0
            if found:
                yield _send(*map(np.concatenate, zip(*found)), False, buckets, parts)

    return anchors


class _Marks:
    """Word positions found for the documents of one group."""

    def __init__(self, found: pa.Table):
        versions = unpacked(found, "versions", np.uint32)
        order = np.argsort(versions, kind="stable")
        self.versions = versions[order]
        self.ids, self.starts = unpacked(found, "ids", np.int64)[order], unpacked(found, "starts", np.int32)[order]

    def of(self, doc_id: int, version: int) -> np.ndarray:
        low, high = (np.searchsorted(self.versions, np.uint32(version), side) for side in ("left", "right"))
        return self.starts[low:high][self.ids[low:high] == doc_id]


def _windows(buckets: int, parts: int) -> Callable:
    def windows(docs: pa.Table, found: pa.Table) -> pa.Table:
        marks, out = _Marks(found), []
        docs = docs.combine_chunks()
        ids, versions = docs.column("doc_id").to_numpy(), docs.column("version").to_numpy().astype(np.uint32)
        for lo, hi, data, offsets in text_blocks(_whole(docs.column("text"))) if len(marks.starts) else ():
            words = Words(data, offsets)
            hashes = words.windows(WINDOW)
            marked = np.zeros(len(words.hashes) + PERIOD + 1, np.int64)
            for row in range(lo, hi):
                marked[words.first[row - lo] + marks.of(ids[row], versions[row]) + 1] = 1
            marked = np.cumsum(marked)
            starts = np.arange(len(words.hashes)) - _spread(words, hi - lo, words.first[:-1])
            inside = starts + WINDOW <= _spread(words, hi - lo, np.diff(words.first))
            at = np.flatnonzero(inside & (marked[PERIOD:-1] > marked[: -PERIOD - 1]))
            out.append((hashes[at], _spread(words, hi - lo, ids[lo:hi])[at], _spread(words, hi - lo, versions[lo:hi])[at], starts[at].astype(np.int32)))
        empty = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int32))
        return pa.Table.from_batches([_send(*map(np.concatenate, zip(*out, empty)), True, buckets, parts)])

    return windows


def _whole(column: pa.ChunkedArray) -> pa.Array:
    """A column as one array; large strings, since a group's texts may pass 2 GB."""
    column = column.cast(pa.large_string())
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())


def _removal(docs: pa.Table, found: pa.Table) -> pa.Table:
    marks = _Marks(found)
    ids, versions = docs.column("doc_id").to_pylist(), docs.column("version").to_pylist()
    counts, removed, texts = [], [], []
    for doc_id, version, text in zip(ids, versions, docs.column("text")):
        words = (text.as_py() or "").encode().split()
        starts = marks.of(doc_id, version)
        counts.append(len(words))
        if len(starts):
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + WINDOW, -1)
            keep = np.cumsum(edges[:-1]) == 0
            words = list(compress(words, keep))
        removed.append(counts[-1] - len(words))
        texts.append(b" ".join(words))
    return pa.table({
        "doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(counts, pa.int64()),
        "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string()),
    })


def without_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    A null text has no words. A null doc_id counts as the largest one. Rows that repeat a
    doc_id with the same text count as one document, so they get the same result and
    do not remove each other; with another text they are documents of their own. Other columns are
    ignored. An empty table gives an empty result. The plan shuffles the texts once; both later
    steps read that shuffle. Texts and hashes are cut into as many groups as the session has shuffle partitions, and a task
    holds one group at a time, so that number has to suit the size of the corpus.
    """
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"), F.col("text").cast("string").alias("text")
    ).withColumn("version", F.xxhash64("doc_id", "text").bitwiseAND(F.lit(_VERSION)))
    texts = docs.withColumn("part", (F.col("version") % groups).cast("int")).groupBy("part")

    anchors = docs.mapInArrow(_anchors(groups, groups), _SENT).groupBy("bucket").applyInArrow(_comparison(False, groups, groups), _FOUND)
    windows = texts.cogroup(anchors.groupBy("part")).applyInArrow(_windows(groups, groups), _SENT)
    repeats = windows.groupBy("bucket").applyInArrow(_comparison(True, groups, groups), _FOUND)
    cleaned = texts.cogroup(repeats.groupBy("part")).applyInArrow(_removal, "doc_id long, n_words long, n_removed long, text string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST_ID)))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of each row of ``documents``."""
    cleaned = without_repeated_passages(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
