"""License notices against a word-by-word search. The texts are made up for the tests."""

import random
import re

from gradewise.llm.license_notices import PHRASES, document_licenses, find_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text):
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(w), sorted((i, label) for label, phrase in PHRASES for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split())


def test_phrases_are_found_at_every_place(spark, odd_docs, odd_texts, tmp_path):
    r = random.Random(4)
    pieces = ["under", "the", "MIT", "license", "Apache", "License,", "Version", "2.0", "CC", "BY-NC", "cc-by-nc", "é", "K", "x1", "...", "under the MIT License", "\n"]
    texts = [" ".join(r.choice(pieces) for _ in range(r.randrange(60))) for _ in range(400)] + ["cc by nc " * 3000, "mİt", "under the\x00mit_license"]
    rows = [(i + 100, t, "", "", 0, "", "", "", "") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, odd_docs.schema).unionByName(odd_docs).write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for i, t in [(row[0], row[1]) for row in rows] + odd_texts:
        n, places = brute(t)
        starts = [s for s, _ in places]
        want.append((i, n, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    got = document_licenses(spark, str(tmp_path)).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:6]) for r in got)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_notices_with_changed_words_are_found_and_plain_text_is_not(spark, no_docs):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = {
        f"Intro words. {grant} (the Software)": {"mit"},
        grant.replace("free of charge", "wholly free of charge").replace("associated", "all related"): {"mit"},
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
        "permission is hereby granted to the person who asked for a copy of this picture": set(),
        "the license of the mit physics group was under review": set(),
        "the general public license plate version": set(),
    }
    rows = find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: {n.label for n in r.notices} for r in rows} == dict(enumerate(texts.values()))
    assert find_notices(no_docs).count() == 0
