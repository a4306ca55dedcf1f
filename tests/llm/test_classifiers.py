"""Language and quality by compression: accuracy on texts that were held out, and odd inputs."""

import random
import zlib

from gradewise.llm import language as L
from gradewise.llm import quality as Q
from gradewise.llm.compression import TRAINING_ROWS, training_rows

SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["eau", "ille", "oir", "ent"]}


def out(i):
    return zlib.crc32(str(i).encode()) % 4 == 2


def texts(n):
    """Texts of three made-up languages."""
    r = random.Random(2)
    for i in range(n):
        lang = r.choice(list(SOUNDS))
        yield i, " ".join("".join(r.choices(SOUNDS[lang], k=r.randrange(1, 5))) for _ in range(r.randrange(8, 80))), lang


def test_languages(spark, odd_docs, no_docs):
    rows = list(texts(600)) + [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 34!", "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in L.identify_languages(docs, L.fit_languages(docs), "doc_id").collect()}
    tested = [(found[i].lang_pred == lang) for i, _, lang in rows[:600] if out(i)]
    assert sum(tested) >= 0.98 * len(tested)
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False) for i in (1000, 1001, 1002))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert L.identify_languages(no_docs, L.fit_languages(no_docs), "doc_id").count() == 0
    assert {r.lang_pred for r in L.identify_languages(odd_docs, {}, "doc_id").collect()} == {"und"}
    carried = L.identify_languages(odd_docs, L.fit_languages(odd_docs), *(c for c in odd_docs.columns if c != "score"))
    assert carried.count() == odd_docs.count()


def test_texts_in_a_language_that_was_not_learned_are_rejected(spark):
    rows = list(texts(900))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for known in (["aa", "bb"], ["aa"]):
        found = L.identify_languages(docs, L.fit_languages(docs.where(docs.lang.isin(known))), "lang").groupBy("lang").agg({"accepted": "count_if"})
        kept = dict(found.collect())
        total = {lang: sum(r[2] == lang for r in rows) for lang in SOUNDS}
        assert all(kept[lang] >= 0.95 * total[lang] if lang in known else kept[lang] <= 0.05 * total[lang] for lang in SOUNDS), (known, kept, total)


def test_quality(spark, odd_docs, no_docs):
    rows, labels = [], []
    for i, text, _ in texts(800):
        bad = i % 5 == 0
        rows.append((i, " ".join(w.upper() + "!!" for w in text.split()) if bad else text.capitalize() + "."))
        labels.append((i, 0 if bad else 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(5, None), (9999, 1)], "doc_id long, quality int")
    model = Q.fit_quality(docs, marks)
    found = {r.doc_id: r for r in Q.score_quality(docs, model).collect()}
    tested = [found[i].predicted == label for i, label in labels if out(i)]
    assert sum(tested) >= 0.97 * len(tested)
    odd = Q.score_quality(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    for some in (marks.where("quality = 1"), marks.limit(0)):
        assert len({r.score for r in Q.score_quality(docs, Q.fit_quality(docs, some)).collect()}) == 1
    assert Q.score_quality(no_docs, model).count() == 0
    clashing = docs.selectExpr("*", "'x' as label", "'y' as place", "0 as quality", "1 as difference")
    assert Q.fit_quality(clashing, marks) == model
    Q.fit_quality(odd_docs, marks)


def test_training_rows_are_the_first_of_each_class_by_hash(spark):
    labelled = spark.range(60_000).selectExpr("id as doc_id", "if(id % 50 = 0, 'few', 'many') as label")
    ranked = labelled.selectExpr("*", "row_number() over (partition by label order by xxhash64(doc_id)) as place").where(f"place <= {2 * TRAINING_ROWS}")
    assert sorted(map(tuple, training_rows(labelled).collect())) == sorted(map(tuple, ranked.collect()))
