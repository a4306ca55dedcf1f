"""All stages on a few hundred made-up documents and on none."""

import os
import sys

from conftest import words

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from gradewise.llm import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, odd_docs, tmp_path):
    docs = [(i, " ".join(words(i, 30)) + " mail me@here.org", "en", f"s{i % 4}", 0) for i in range(200)]
    docs += [(i + 500, docs[i][1], "en", "s0", 0) for i in range(20)] + [(900, None, "en", None, 0), (901, "12", None, "s1", 0)]
    table, counts = spark.createDataFrame(docs, SCHEMA), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        made = stage(spark, table, str(tmp_path))
        assert number == 4 or made.columns == table.columns
        made.write.parquet(f"{tmp_path}/{number}")
        table = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(table.count())
        if number == 2:
            assert table.where("text like '%[EMAIL]%' and text not like '%@%' and n_chars = length(text)").count() == 200
    assert counts[:3] == [220, 200, 200] and counts[3] > 200 and counts[4] >= counts[3]


def test_a_repeated_doc_id_does_not_bring_copies_back(spark):
    one, other = " ".join(words(1, 40)), " ".join(words(2, 40))
    docs = [(1, one), (5, one), (5, other), (5, other), (7, other + " end"), (None, one), (None, "alone"), (8, None), (8, "")]
    table = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in docs], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, one), (5, other), (None, "alone"), (8, None), (8, "")]))


def test_copies_that_the_forest_does_not_see_are_dropped(spark, monkeypatch):
    docs = [(10 * i + k, " ".join(words(i, 60) + [f"end{k}"]), "en", "s", 0) for i in range(20) for k in range(3)]
    search = near_duplicates.search_forest
    monkeypatch.setattr(near_duplicates, "search_forest", lambda classes: search(classes).limit(0))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(docs, SCHEMA), "").collect()
    assert sorted(row.doc_id for row in kept) == [10 * i for i in range(20)]


def test_run_on_odd_and_empty_tables(spark, odd_docs, tmp_path):
    rows = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    rows.write.parquet(f"{tmp_path}/odd/documents.parquet")
    rows.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/odd").count() > 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
