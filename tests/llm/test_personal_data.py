"""Spans of personal data against Python's regular expressions. All addresses and numbers are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from gradewise.llm import personal_data as P

DIGITS = re.compile("[^0-9]")


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


RULES = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(DIGITS.sub("", v)) <= 19 and luhn(DIGITS.sub("", v))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(DIGITS.sub("", v)) <= 15),
)


def brute(text):
    return [(k, m.start(), m.end()) for k, (p, ok) in enumerate(RULES) for m in re.finditer(p, text or "") if ok(m[0])]


def strict(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", P.strict_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    return [[tuple(s) for s in r.s] for r in sorted(found)]


def test_strict_spans_match_python(spark):
    r = random.Random(3)
    pieces = ["a.b", "@", "x-y.org", ".", "..", "_", "+1 (234) 555-0199", "1", "255", "256", "007", "4539 1488-0343 6467", "4539148803436467", " ", "-", "+", "é", "😀", "(", ")", "\x01", "\n", "com"]
    texts = ["".join(r.choice(pieces) for _ in range(r.randrange(40))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "a" * 60_000, "1" * 60_000, "a." * 30_000 + "@", "x@" + "a." * 30_000 + "a", "+1" * 20_000]
    assert strict(spark, texts) == [brute(t) for t in texts]


def test_trees_add_secrets_and_masking_covers_all_spans(spark, odd_docs, no_docs):
    r = random.Random(1)
    token = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    texts = [f'some words token = "{token()}" and more' if i % 2 else "a harmlessbutverylongcompoundedword mail me@here.org now" for i in range(400)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    fitted = P.fit_candidate_model(docs)
    rows = P.find_personal_data(docs, fitted).select("doc_id", "base_spans", "spans", P.masked(F.col("text"), F.col("spans")).alias("m")).collect()
    for row in rows:
        assert set(row.base_spans) <= set(row.spans)
        assert row.m == ('some words token = "[SECRET]" and more' if row.doc_id % 2 else "a harmlessbutverylongcompoundedword mail [EMAIL] now")
    assert P.fit_candidate_model(no_docs) is None
    assert P.find_personal_data(no_docs, None).count() == 0
    assert P.find_personal_data(odd_docs, P.fit_candidate_model(odd_docs)).count() == odd_docs.count()


def test_trees_find_planted_secrets_that_no_word_names(spark):
    r = random.Random(5)
    token = lambda: "".join(r.choice("0123456789abcdef") for _ in range(r.choice((32, 40))))
    word = lambda: "".join(r.choice(("heit", "schaft", "ungen", "ver", "keit", "bau")) for _ in range(7))
    planted, texts = {}, []
    for i in range(1200):
        value = token() if i % 3 == 0 else word() if i % 3 == 1 else f"{r.randrange(10**7, 10**8)}-{r.randrange(100)}"
        before = "we saw secret: " if i % 3 == 0 and i % 4 else "we saw this: "
        texts.append((i, f"{before}{value} and went on"))
        if i % 3 == 0:
            planted[i] = (len(before), len(before) + len(value), bool(i % 4))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = P.find_personal_data(docs, P.fit_candidate_model(docs)).select("doc_id", "base_spans", "spans").collect()
    added = {(row.doc_id, s.start, s.end) for row in rows for s in row.spans if s not in row.base_spans}
    right = {(i, start, end) for i, (start, end, _) in planted.items()}
    unnamed = {(i, start, end) for i, (start, end, named) in planted.items() if not named}
    assert len(unnamed) == 100
    assert len(added & right) >= 0.95 * len(added) and len(added & right) >= 0.95 * len(right)
    assert len(added & unnamed) >= 0.9 * len(unnamed)


def test_overlapping_spans_are_masked_once(spark):
    spans = "array(named_struct('kind', 0, 'start', 2, 'end', 6), named_struct('kind', 3, 'start', 4, 'end', 8), named_struct('kind', 1, 'start', 8, 'end', 9))"
    df = spark.range(1).select(F.lit("ab😀defghijk").alias("t"), F.expr(spans).alias("s"))
    assert df.select(P.masked(F.col("t"), F.col("s"))).first()[0] == "ab[EMAIL][IP]jk"


def test_secrets_of_any_length_are_candidates(spark):
    tokens = ["a1" * n for n in (10, 100, 101, 4000)]
    rows = spark.createDataFrame([(f'token = "{t}"', len(t)) for t in tokens], "text string, n int")
    assert all([s.end - s.start for s in r.s] == [r.n] for r in rows.select("n", P._matches(F.col("text"), P.LONG_TOKEN).alias("s")).collect())


def test_what_the_text_names_is_masked_in_any_format(spark):
    cases = {
        "phone: (017) 555-7713 now": "phone: [PHONE] now", "Call me at 0171 555 7713.": "Call me at [PHONE].", "mail: me@localhost ok": "mail: [EMAIL] ok",
        "card number 4539 1488 0343 6468": "card number [CARD]", "IP address 10.0.0.256": "IP address [IP]", f'token = "{"a1" * 150}"': 'token = "[SECRET]"',
        "part 0171 555 7713": None, "order 4539148803436468": None, "version 10.0.19041.12": None, "call 2027-01-09": None, "ship 10.0.0.256": None,
    }
    filler = [("tel. 0171 555 77%02d" % i if i % 9 == 0 else "lot 12-34-56-78-%02d" % i) for i in range(90)]
    docs = spark.createDataFrame(list(enumerate([*cases, *filler])), "doc_id long, text string")
    for fitted in (None, P.fit_candidate_model(docs.where("doc_id >= 11"))):
        rows = P.find_personal_data(docs.where("doc_id < 11"), fitted).select("text", P.masked(F.col("text"), F.col("spans")).alias("m")).collect()
        found = {r.text: r.m for r in rows if fitted is None or cases[r.text]}
        assert found == {t: m or t for t, m in cases.items() if t in found}


def test_a_long_log_takes_seconds(spark):
    lines = [f"user{i}@mail.example.org from 10.0.{i % 250}.7 call 0171 555 {i % 10000:04d}" for i in range(16_000)]
    docs = spark.createDataFrame([(1, " ".join(lines))], "doc_id long, text string")
    start = time.monotonic()
    row = P.find_personal_data(docs, None).select("base_spans", "spans", P.masked(F.col("text"), F.col("spans")).alias("m")).first()
    assert time.monotonic() - start < 60
    assert (len(row.base_spans), len(row.spans)) == (32_000, 48_000)
    assert row.m == " ".join(["[EMAIL] from [IP] call [PHONE]"] * 16_000)
