"""Words and their hashes against plain Python splitting."""

import numpy as np
import pyarrow as pa

from gradewise.llm import words as W

TEXTS = ["a b  c d\ne", None, "", "   ", "Ab aB\x0b\x0cx", "ü" * 5 + " z", "a b", "x" * 3000 + " y", "\x1c q"]


def _all(texts, lower=False):
    out = []
    for lo, hi, data, offsets in W.text_blocks(pa.array(texts)):
        w = W.Words(data, offsets, lower)
        for i in range(hi - lo):
            s = slice(w.first[i], w.first[i + 1])
            out.append([(bytes(data[b:e]), h) for b, e, h in zip(w.begin[s], w.end[s], w.hashes[s])])
    return out


def test_words_match_python_split_and_hash_by_content(monkeypatch):
    whole = _all(TEXTS)
    assert [[w for w, _ in t] for t in whole] == [(t or "").encode().split() for t in TEXTS]
    by_word = {}
    for text in whole:
        for w, h in text:
            assert by_word.setdefault(w, h) == h
    assert len(set(by_word.values())) == len(by_word)
    monkeypatch.setattr(W, "BLOCK_BYTES", 64)
    assert _all(TEXTS) == whole


def test_lower_case_folds_ascii_only():
    (a,), (b,) = _all(["ABC"], True), _all(["abc"])
    assert a[0][1] == b[0][1]
    (a,), (b,) = _all(["Ü"], True), _all(["ü"])
    assert a[0][1] != b[0][1]


def test_windows_equal_only_for_equal_word_sequences():
    text = " ".join("abcdefgh"[i % 7] for i in range(60)) + " " + " ".join("abcdefgh"[i % 5] for i in range(60))
    (_, _, data, offsets), = W.text_blocks(pa.array([text]))
    w, plain = W.Words(data, offsets), text.split()
    for k in (1, 2, 5, 8, 20, 21):
        got = w.windows(k)
        assert len(got) == len(plain) - k + 1
        seen = {}
        for i, h in enumerate(got):
            assert seen.setdefault(tuple(plain[i : i + k]), h) == h
        assert len(set(seen.values())) == len(seen)
    assert len(w.windows(500)) == 0 and W.Words(np.zeros(0, np.uint8), np.zeros(2, np.int64)).windows(5).size == 0
