"""Collocations against counting phrases in dictionaries."""

import random
import re
from collections import Counter

from conftest import row

from gradewise.llm import collocations as C


def brute(rows):
    counts, total = {}, Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {q: a for q, a in frequent.items()}
        kept = []
        for p, a in frequent.items():
            longer = [b for q, b in inside.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 50 * a for b in longer):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:2000], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up():
    r, out = random.Random(8), []
    stock = ["red", "Tape", "né", "of", "the", "漢", "kind", "x.y", "a", "b", "İ", "end"]
    for _ in range(1500):
        out.append(("".join(r.choice(stock) + r.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(r.randrange(30))), r.choice(["en", "fr", None])))
    return out


def test_all_phrases_match_dictionaries_with_long_and_with_colliding_fingerprints(spark, odd_docs):
    rows = made_up()
    docs = spark.createDataFrame([row(i % 1250, t, lang=lang) for i, (t, lang) in enumerate(rows)], odd_docs.schema)
    want = brute(rows)
    assert len(want) > 100
    assert sorted(map(tuple, C.find_collocations(spark, docs).collect())) == want
    assert sorted(map(tuple, C.find_collocations(spark, docs, print_bits=9).collect())) == want


def test_odd_rows(spark, odd_docs, odd_texts, no_docs):
    assert sorted(map(tuple, C.find_collocations(spark, odd_docs).collect())) == brute([(t, "en") for _, t in odd_texts])
    assert C.find_collocations(spark, no_docs).count() == 0


def test_scores_of_very_frequent_phrases_are_exact(spark):
    big = 3_000_000_019
    rows = [("en", 0, "", 9 * big), ("en", 1, "x", 2 * big), ("en", 1, "y", 3 * big), ("en", 2, "x y", big)]
    got = C.score_phrases(spark.createDataFrame(rows, "lang string, words int, phrase string, count long")).first()
    assert tuple(got) == ("en", "x y", big, 2 * big, 3 * big, 166_666)
