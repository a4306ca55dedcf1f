"""Removed passages against a scan over all windows in order."""

import random

from conftest import words

from gradewise.llm.repeated_passages import WINDOW, without_repeated_passages


def brute(texts):
    seen, out = {}, {}
    for doc, text in sorted(set(texts), key=lambda t: (t[0] is None, t[0] or 0)):
        w = (text or "").encode().split()
        gone = [False] * len(w)
        for i in range(len(w) - WINDOW + 1):
            if seen.setdefault(tuple(w[i : i + WINDOW]), (doc, i)) != (doc, i):
                gone[i : i + WINDOW] = [True] * WINDOW
        out[doc, text] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    return sorted((str(d), *out[d, t]) for d, t in texts)


def got(spark, docs):
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in without_repeated_passages(spark, docs).collect())


def test_odd_rows(spark, odd_docs, odd_texts, no_docs):
    assert got(spark, odd_docs) == brute(odd_texts)
    assert got(spark, no_docs) == []


def test_repeats_at_any_distance_and_length(spark):
    r, stock = random.Random(7), words(9, 300)
    texts = []
    for doc in range(60):
        text = []
        for _ in range(r.randrange(6)):
            at, n = r.randrange(280), r.randrange(15, 30)
            text += words(r.random(), r.randrange(12)) + stock[at : at + n]
        texts.append((doc, " ".join(text)))
    docs = spark.createDataFrame([(i, t) for i, t in texts], "doc_id long, text string")
    want = brute(texts)
    assert got(spark, docs) == want and sum(w[2] for w in want) > 500
