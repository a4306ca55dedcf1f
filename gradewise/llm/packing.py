"""Pack documents into token sequences of a fixed length next to documents on similar subjects.

Every document is tokenized once and ends with a separator id. Full sequences are cut off long
documents; what remains of each document goes to a shard of an inverted index with BM25
weights. Pieces with the same most telling token go to the same shard, so related texts meet however many there
are; only a token with more pieces than a shard holds is split. A shard takes its pieces in turn as seeds: the unused neighbours that score best for the seed's most
telling tokens fill its sequence, and the last one is cut to fit, its rest staying in the index.
So every sequence is full, except the last of a shard.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.session import Scratch

LENGTH = 1024
SEPARATOR = 0
VOCABULARY_FILE = "byte_bpe_50k.json"

# Remainders of documents that one shard indexes.
SHARD_ROWS = 2000
# Fewest pieces that share a token by which they are dealt to a shard: about as many as fill a sequence.
LEAST_SHARING = 8
# Most telling distinct tokens of a seed that query the index.
QUERY_TOKENS = 12
K1, B = 1.2, 0.75

# Word pieces whose ids a task remembers.
CACHED_WORDS = 800_000

# How byte-level BPE cuts a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OTHER_SPACE = re.compile(r"[^\S \n]")


def _has_plain_gaps(text: str) -> bool:
    """Whether the only white space is line feeds and single spaces, none of them next to a space or at the ends."""
    around = text[:1] + text[-1:]
    return around == around.strip() and not ("  " in text or " \n" in text or "\n " in text or _OTHER_SPACE.search(text))


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself, or the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _KnownWords(dict):
    """Ids of words after a space; a word is encoded when first asked for, and all are forgotten when there are too many."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) < 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class FastTokenizer:
    """Ids of whole texts, equal to those of the vocabulary's own tokenizer, as little-endian 32-bit numbers.

    A text is cut at single spaces between words, where the tokenizer always cuts too, and the ids of frequent words are
    remembered. Texts with other gaps next to a space are encoded whole.
    """

    def __init__(self, vocabulary: str):
        letters = _byte_letters()
        entries = json.loads(vocabulary)["model"]["vocab"].items()
        ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in entries if all(c in letters for c in token) and token != "<|endoftext|>"}
        self.ordinary = tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known = _KnownWords(self._ids)

    def _ids(self, text: str) -> bytes:
        return array("I", self.ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if not _has_plain_gaps(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.known.__getitem__, rest))


_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, row long, ids binary"


def _tokenized(vocabulary: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, names = FastTokenizer(vocabulary), [f.split()[0] for f in _PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, row, text in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), batch.column("text")):
                ids = tokenizer.encode(text.as_py() or "") + np.array([SEPARATOR], "<u4").tobytes()
                total = len(ids) // 4
                for at in range(0, total, LENGTH):
                    part = ids[4 * at : 4 * (at + LENGTH)]
                    full = len(part) == 4 * LENGTH
                    rows.append((doc_id, at, len(part) // 4, zlib.crc32(part), total, row, None if full else part))
            types = [pa.int64()] * 6 + [pa.binary()]
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per token, summed over a task's rows."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        distinct = [np.unique(np.frombuffer(i, "<u4")) for i in batch.column("ids").to_pylist()]
        if distinct:
            counts = np.bincount(np.concatenate(distinct))
            seen, counts = (seen, counts) if len(seen) >= len(counts) else (counts, seen)
            seen[: len(counts)] += counts
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(seen[at], pa.int64())], names=["token", "n"])


def _subject(ids: bytes, rarity: np.ndarray) -> int:
    """The most telling token of a piece, by its rarity and how often it is repeated."""
    tokens, counts = np.unique(np.frombuffer(ids, "<u4"), return_counts=True)
    return int(tokens[np.argmax(rarity[tokens] * counts / (counts + K1))])


def _subject_counts(rarity: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(rarity), np.int64)
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                seen[_subject(ids, rarity)] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(seen[at], pa.int64())], names=["token", "n"])

    return run


def _plan_shards(counts: dict[int, int], size: int) -> tuple[dict[int, tuple[int, int]], int]:
    """The first shard and the number of shards of each token, and the number of all shards."""
    plan, shard, filled = {}, 0, 0
    for token, n in sorted(counts.items()):
        if filled and filled + n > size:
            shard, filled = shard + 1, 0
        parts = -(-n // size)
        plan[token] = (shard, parts)
        shard, filled = (shard + parts, 0) if parts > 1 else (shard, filled + n)
    return plan, shard + 1


def _dealt(rarity: np.ndarray, plan: dict[int, tuple[int, int]]) -> Callable:
    """Adds the shard of each piece; ``spread`` deals the pieces of a token that has several."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = []
            for ids, spread in zip(batch.column("ids").to_pylist(), batch.column("spread").to_pylist()):
                first, parts = plan[_subject(ids, rarity)]
                shards.append(first + spread % parts)
            yield batch.drop_columns(["spread"]).append_column("shard", pa.array(shards, pa.int64()))

    return run


class _Shard:
    """An inverted index with BM25 weights over some pieces, from which used pieces are struck."""

    def __init__(self, pieces: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.used = np.zeros(len(pieces), bool)
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        keys, counts = np.unique(np.concatenate(pieces).astype(np.int64) * len(pieces) + owner, return_counts=True)
        tokens, self.owner = np.divmod(keys, len(pieces))
        lengths = np.array([len(p) for p in pieces])[self.owner]
        self.weight = rarity[tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / mean_length))
        self.first = np.searchsorted(tokens, np.arange(len(rarity) + 1))
        best = np.lexsort((-self.weight, self.owner))
        cuts = np.searchsorted(self.owner[best], np.arange(len(pieces)))
        ends = np.r_[cuts[1:], len(best)]
        self.telling = [tokens[best[a : min(a + QUERY_TOKENS, b)]] for a, b in zip(cuts, ends)]

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused pieces, best score first, ties and pieces without a shared token in index order."""
        scores = np.zeros(len(self.used))
        for token in self.telling[seed]:
            at = slice(self.first[token], self.first[token + 1])
            scores[self.owner[at]] += self.weight[at]
        free = np.flatnonzero(~self.used)
        scores = scores[free]
        few = min(16, len(free))
        top = np.argpartition(-scores, few - 1)[:few] if few else free
        top = top[np.lexsort((free[top], -scores[top]))]
        yield from free[top]
        left = np.ones(len(free), bool)
        left[top] = False
        yield from free[left][np.argsort(-scores[left], kind="stable")]


def _packer(rarity: np.ndarray, mean_length: float) -> Callable:
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "row", "start"], ignore_index=True)
        pieces = [np.frombuffer(i, "<u4") for i in group["ids"]]
        shard, rows, number = _Shard(pieces, rarity, mean_length), [], 0
        cut = np.zeros(len(pieces), np.int64)
        for seed in range(len(pieces)):
            if shard.used[seed]:
                continue
            offset, near = 0, None
            piece = seed
            while piece is not None:
                part = pieces[piece][cut[piece] : cut[piece] + LENGTH - offset]
                rows.append((piece, cut[piece], len(part), zlib.crc32(part.tobytes()), number, offset))
                cut[piece] += len(part)
                offset += len(part)
                shard.used[piece] = cut[piece] == len(pieces[piece])
                if offset == LENGTH:
                    break
                near = near or shard.neighbours(seed)
                piece = next(near, None)
            number += 1
            if not shard.used[seed]:
                raise AssertionError("a seed always fits into its own sequence")
        out = pd.DataFrame(rows, columns=["piece", "skipped", "length", "ids_crc32", "number", "offset"])
        source = group.loc[out["piece"]].reset_index(drop=True)
        return pd.DataFrame({
            "doc_id": source["doc_id"], "start": source["start"] + out["skipped"], "length": out["length"], "ids_crc32": out["ids_crc32"],
            "doc_tokens": source["doc_tokens"], "shard": key[0], "number": out["number"], "offset": out["offset"],
        })

    return pack


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's. ``doc_tokens`` includes the
    separator, so a null or empty text has one. Each row of ``docs`` is a document, also when it repeats a doc_id. Other
    columns are ignored. ``tokenizer_dir`` is read where the job starts; the vocabulary travels with the tasks.
    """
    with open(os.path.join(tokenizer_dir, VOCABULARY_FILE), encoding="utf-8") as f:
        vocabulary = f.read()
    scratch = Scratch(spark, "packing")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("row", F.monotonically_increasing_id())
    pieces = scratch.save(docs.mapInArrow(_tokenized(vocabulary), _PIECES), "pieces")
    rest = pieces.where("ids is not null")

    # One count per token of the vocabulary, however large the corpus is.
    counts = rest.select("ids").mapInArrow(_token_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    total, mean_length = rest.agg(F.count("*"), F.avg("length")).first()
    found = np.zeros(max([SEPARATOR, *(t for t, _ in counts)]) + 1)
    for token, n in counts:
        found[token] = n
    rarity = np.log1p((total - found + 0.5) / (found + 0.5))

    if total > SHARD_ROWS:
        shared = np.where(found >= LEAST_SHARING, rarity, 0.0)
        sizes = rest.select("ids").mapInArrow(_subject_counts(shared), "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
        plan, shards = _plan_shards({token: n for token, n in sizes}, SHARD_ROWS)
        dealt = rest.withColumn("spread", F.xxhash64("doc_id", "row")).mapInArrow(_dealt(shared, plan), f"{_PIECES}, shard long")
    else:
        shards, dealt = 1, rest.withColumn("shard", F.lit(0).cast("long"))
    packed = dealt.groupBy("shard").applyInPandas(
        _packer(rarity, mean_length or 1.0),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, shard long, number long, offset long",
    )
    # Sequences of the shards get odd numbers, full pieces of long documents even ones.
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    numbered = packed.select(*names, ((F.col("number") * shards + F.col("shard")) * 2 + 1).alias("sequence_id"), "offset")
    whole = pieces.where("ids is null").select(*names, (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(numbered)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
