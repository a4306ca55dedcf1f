"""Source targets against filling step by step, and how near the mix comes to them."""

from itertools import product

from conftest import words

from gradewise.llm.mixing import fit_budget, mix_sources


def brute_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-9:
        room = [s for s in names if target[s] < 2 * sizes[s]]
        share = left / sum(weight[s] for s in room)
        left = 0.0
        for s in room:
            target[s] += share * weight[s]
            left += max(target[s] - 2 * sizes[s], 0)
            target[s] = min(target[s], 2 * sizes[s])
    return target


def test_mix(spark, odd_docs, no_docs):
    rows = [(i, " ".join(words(i, i % 37)), ["b", "a", None, "é", "z", "hot"][min(i % 11, 5)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(spark, docs).collect()
    assert sorted((r.doc_id, r.size) for r in found) == [(i, i % 37) for i, _, _ in rows]
    sizes = {}
    for i, _, s in rows:
        sizes[s] = sizes.get(s, 0) + i % 37
    target = brute_targets(sizes)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert all(abs(r.target - target[source]) < 1e-6 and r.source_size == sizes[source] and 0 <= r.copies <= 2 for r in own)
        assert 0 <= target[source] - sum(r.size * r.copies for r in own) < 2
    again = mix_sources(spark, docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in found)
    assert mix_sources(spark, no_docs).count() == 0
    assert mix_sources(spark, odd_docs).count() == odd_docs.count()


def test_words_are_counted_without_a_python_step_next_to_the_texts(spark, odd_docs, odd_texts):
    mixed = mix_sources(spark, odd_docs)
    assert "EvalPython" not in mixed._jdf.queryExecution().executedPlan().toString()
    expected = [(i, len((text or "").encode().split())) for i, text in odd_texts]
    assert sorted(map(str, ((r.doc_id, r.size) for r in mixed.collect()))) == sorted(map(str, expected))


def test_budget_is_met_whenever_a_subset_can():
    for lengths, counts in (([3, 5, 9], [2, 1, 2]), ([4, 6], [3, 2]), ([7], [3])):
        sums = {sum(n * k for n, k in zip(lengths, ks)) for ks in product(*(range(c + 1) for c in counts))}
        for budget in range(max(sums) + 3):
            taken = fit_budget(lengths, counts, budget)
            assert all(0 <= t <= c for t, c in zip(taken, counts))
            assert sum(n * t for n, t in zip(lengths, taken)) == max(s for s in sums if s <= budget)


def test_large_budgets_take_all_lengths_in_proportion():
    lengths, counts = list(range(1, 2001)), [5] * 2000
    budget = sum(lengths) * 3
    taken = fit_budget(lengths, counts, budget)
    assert sum(n * t for n, t in zip(lengths, taken)) == budget
    assert 0.55 < sum(taken[:1000]) / 5000 < 0.65 and 0.55 < sum(taken[1000:]) / 5000 < 0.65
