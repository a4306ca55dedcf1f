"""Periodic runs against a search of every lag from every word."""

import random

import numpy as np
from conftest import words

from gradewise.llm.periodic_runs import LEAST_WORDS, find_periodic_runs, find_runs, run_digest


def brute(w):
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = q
        while i < len(w):
            j = i
            while j < len(w) and w[j] == w[j - q]:
                j += 1
            if j - i + q >= max(LEAST_WORDS, 2 * q):
                found.setdefault((i - q, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def brute_text(text):
    w = (text or "").encode().split()
    runs = brute(w)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    runs.sort(key=lambda r: (r[0], r[2]))
    return len(w), runs, b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def test_every_run_is_found_in_random_and_regular_words():
    r, texts = random.Random(2), [fibonacci(300), list("a" * 100), fibonacci(21) * 6, list(("a" * 17 + "b") * 2), [], ["a"], list("ab" * 6), list("ab" * 5)]
    for _ in range(400):
        stock, out = r.randrange(1, 5), []
        while len(out) < 150:
            part = [str(r.randrange(stock)) for _ in range(r.randrange(1, 40))]
            out += part * r.randrange(1, 5) + part[: r.randrange(len(part))]
        texts.append(out[: r.randrange(1, 170)])
    ids = np.random.default_rng(1).integers(0, 1 << 63, 64).astype(np.uint64)
    code = {w: ids[i] for i, w in enumerate(sorted({w for t in texts for w in t}))}
    first = np.cumsum([0, *map(len, texts)])
    got = list(zip(*(x.tolist() for x in find_runs(np.array([code[w] for t in texts for w in t], np.uint64), first))))
    want = [(s + at, n, q) for t, at in zip(texts, first.tolist()) for s, n, q in sorted(brute(t), key=lambda x: (x[0], x[2]))]
    assert got == want


def test_rows_keep_their_ids_and_odd_texts_have_defined_results(spark, odd_docs, odd_texts, no_docs):
    loop = words(7, 9)
    more = [(20, " ".join(words(8, 30) + loop * 5 + loop[:4] + words(9, 10))), (21, "no " * 11), (22, "no " * 12)]
    extra = spark.createDataFrame([(i, t, "", "", 0, "", "", "", "") for i, t in more], odd_docs.schema)
    rows = find_periodic_runs(odd_docs.unionByName(extra), "doc_id", "label").collect()
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows)
    texts = [t for t in odd_texts if t[0] != 13]
    assert [g for g in got if g[0] != "13"] == sorted((str(i), *brute_text(t)) for i, t in texts + more)
    assert next(r.runs for r in rows if r.doc_id == 20)[0][1:] == (49, 9)
    assert find_periodic_runs(no_docs, "doc_id").count() == 0


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 8 + "x " + "c d e " * 5 + "c y"), (2, "plain text")], "doc_id long, text string")
    first, second = sorted(run_digest(find_periodic_runs(docs, "doc_id"), "doc_id").collect())
    assert first[:6] == (1, 2, 0, 16, 2, 8000)
    assert second[:6] == (2, 0, None, None, None, None) and second.runs_sha256.startswith("e3b0c442")
