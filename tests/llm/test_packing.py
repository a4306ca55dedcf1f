"""Packed pieces: ids equal to the public tokenizer's, every id once, sequences full."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from gradewise.llm import packing
from gradewise.llm.packing import LENGTH, VOCABULARY_FILE, FastTokenizer, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]


def plain():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizers():
    r, encode = random.Random(4), plain()
    with open(os.path.join(FOLDER, VOCABULARY_FILE), encoding="utf-8") as f:
        fast = FastTokenizer(f.read())
    pieces = ["a", "word", "don't", "'s", " ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "12", "²", "é", "漢字", "😀", "_", "!?", "<|endoftext|>", "Ⅷ", "　"]
    for _ in range(3000):
        text = "".join(r.choice(pieces) for _ in range(r.randrange(14)))
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == encode(text), repr(text)


def check(spark, docs, texts):
    encode, rows = plain(), pack_documents(spark, docs, FOLDER).collect()
    want = sorted((str(i), encode(t or "") + [0]) for i, t in texts)
    total, pieces, sequences = {}, {}, {}
    for r in rows:
        pieces.setdefault((str(r.doc_id), r.doc_tokens), []).append((r.start, r.length, r.ids_crc32))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        total[r.sequence_id] = total.get(r.sequence_id, 0) + r.length
    for doc, ids in want:
        mine = pieces[doc, len(ids)]
        for start, length, crc in mine:
            assert zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()) == crc
    assert sum(total.values()) == sum(len(ids) for _, ids in want)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= LENGTH
    return total


def test_packing(spark, odd_docs, odd_texts, no_docs):
    total = check(spark, odd_docs, odd_texts)
    assert sum(n < LENGTH for n in total.values()) <= 1
    assert pack_documents(spark, no_docs, FOLDER).count() == 0


def test_related_documents_share_sequences(spark):
    r = random.Random(1)
    stock = {s: [f"{s}{r.randrange(10**6)}" for _ in range(40)] for s in ("north", "south")}
    texts = [(i, " ".join(r.choices(stock["north" if i % 2 else "south"], k=40))) for i in range(60)]
    rows = pack_documents(spark, spark.createDataFrame(texts, "doc_id long, text string"), FOLDER).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row.sequence_id, set()).add(row.doc_id % 2)
    assert sum(len(g) == 1 for g in groups.values()) >= len(groups) - 2


def test_related_documents_meet_when_there_are_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 20)
    subjects, r = ["river", "engine", "music", "doctor", "garden", "football", "planet", "coffee", "castle", "winter"], random.Random(7)
    texts = [(i, " ".join(r.choices([subjects[i % 10], "the", "and", "with", "from"], k=150))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    check(spark, docs, texts)
    groups = {}
    for row in pack_documents(spark, docs, FOLDER).collect():
        groups.setdefault(row.sequence_id, []).append(row.doc_id % 10)
    assert sum(max(map(g.count, g)) for g in groups.values()) >= 0.9 * sum(map(len, groups.values()))
