"""Near-duplicate groups against comparing all pairs."""

import random

from conftest import row, words

from gradewise.llm import near_duplicates
from gradewise.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, a string, b string, c string, d string"


def brute(texts):
    sets = []
    for _, text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [i if i is not None else float("inf") for i, _ in texts]
    lowest = {g: min(i for i, h in zip(ids, group) if h == g) for g in group}
    return sorted((i, len(s), lowest[g]) for i, s, g in zip(ids, sets, group))


def got(spark, docs):
    rows = near_duplicate_groups(spark, docs).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    big = lambda i: float("inf") if i is None else i
    return sorted((big(r.doc_id), r.n_shingles, big(r.component_id)) for r in rows)


def test_odd_rows(spark, odd_docs, odd_texts, no_docs):
    assert got(spark, odd_docs) == brute(odd_texts)
    assert got(spark, no_docs) == []


def test_random_edits_and_a_large_group_of_near_copies(spark):
    r, texts = random.Random(5), []
    for base in range(25):
        start = words(100 + base, r.randrange(8, 90))
        for _ in range(6 if base else 120):
            copy = list(start)
            for _ in range(r.randrange(5)):
                copy[r.randrange(len(copy))] = "edit%d" % r.randrange(1000)
            texts.append((len(texts), " ".join(copy)))
    docs = spark.createDataFrame([row(*t) for t in texts], SCHEMA)
    assert got(spark, docs) == brute(texts)


def test_linked_pairs_in_a_crowd_of_similar_forms_are_found(spark):
    r, form = random.Random(1), [f"t{i}" for i in range(155)]
    own = lambda n: [f"w{r.randrange(10**7)}" for _ in range(n)]
    texts = [form + own(45) for _ in range(1500)]
    texts += [t[:175] + own(25) for t in texts[:100]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    groups = {row.doc_id: row.component_id for row in near_duplicate_groups(spark, docs).collect()}
    assert groups == {i: i % 1500 for i in range(1600)}


def test_links_that_the_forest_does_not_see_are_found(spark, monkeypatch):
    r, texts = random.Random(9), []
    for base in range(30):
        start = words(300 + base, r.choice([3, 12, 60, 400]))
        for _ in range(5):
            copy = list(start)
            for _ in range(r.randrange(1 + len(copy) // 40 + 1)):
                copy[r.randrange(len(copy))] = "edit%d" % r.randrange(1000)
            texts.append((len(texts), " ".join(copy)))
    docs = spark.createDataFrame([row(*t) for t in texts], SCHEMA)
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    search = near_duplicates.search_forest
    monkeypatch.setattr(near_duplicates, "search_forest", lambda classes: search(classes).limit(0))
    assert got(spark, docs) == brute(texts)
