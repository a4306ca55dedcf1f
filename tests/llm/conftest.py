"""Small made-up documents and vectors with the awkward rows that real tables have."""

import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, path string, label string, score string"


def words(seed, n, stock=400):
    r = random.Random(seed)
    return [f"{'abcdefgh'[r.randrange(8)]}w{r.randrange(stock)}" for _ in range(n)]


def row(doc_id, text, source="web", lang="en"):
    return (doc_id, text, lang, source, len(text or ""), "x", "y", "z", "q")


@pytest.fixture(scope="session")
def odd_texts():
    """(doc_id, text) with copies, near copies, shared passages, repeats, nulls, blanks and a very long word and text."""
    base, shared = words(1, 120), words(2, 30)
    near = base[:60] + ["changed"] + base[61:]
    return [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, "Short one"), (5, "short ONE"), (6, None), (7, ""), (8, " \t\n "),
        (9, " ".join(words(3, 40) + shared)), (10, "\n".join(shared + words(4, 40))), (11, " ".join(words(5, 25) * 4)),
        (12, "x" * 50_000), (13, " ".join(words(6, 30_000, 9000))), (14, "12 34 !!"), (15, " ".join(base)), (15, " ".join(base)), (None, "no id here at all"),
        (16, "é ü 漢字 😀 " * 12),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return spark.createDataFrame([row(i, t, [None, "web", "books"][k % 3]) for k, (i, t) in enumerate(odd_texts)], DOC_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
