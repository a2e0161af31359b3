"""Large groups of near copies, most of them too different to be similar. All texts are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import jaccard


def family(seed=5):
    """Copies of one text with more and more words replaced, some cut short, and slight copies of heavily changed ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    first = [word() for _ in range(150)]

    def changed(words, times):
        words = list(words)
        for at in rng.sample(range(len(words)), times):
            words[at] = word()
        return words

    texts = [changed(first, rng.randrange(14)) for _ in range(160)]
    texts += [changed(text, 1) for text in texts[:25]]
    texts += [text[:rng.randrange(100, 150)] for text in texts[25:45]]
    return [" ".join(text) for text in texts]


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def similar_pairs(texts):
    sets = list(map(shingles, texts))
    return [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 90 * len(a | b)]


def test_groups_of_near_copies_equal_brute_force(spark):
    texts = family()
    root = list(range(len(texts)))
    for i, j in similar_pairs(texts):
        low, high = sorted((root[i], root[j]))
        root = [low if r == high else r for r in root]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in jaccard.similar_groups(rows, size=3, percent=90).collect()}
    assert got == dict(enumerate(root))


def test_rare_elements_pair_all_similar_sets_and_few_others(spark):
    texts = family()
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    compared = jaccard._elements(rows, 3).dropDuplicates(["set_id"]).cache()
    apart = compared.select("set_id", F.col("set_id").alias("root"))
    pairs = {(r.a, r.b) for r in jaccard._share_rare(apart, compared, 90).collect()}
    number = [jaccard.set_id(jaccard.shingle_set(t, 3)) for t in texts]
    similar = {tuple(sorted((number[i], number[j]))) for i, j in similar_pairs(texts)}
    assert {(a, b) for a, b in similar if a != b} <= pairs
    assert len(pairs) < len(texts) ** 2 / 2 / 4


def test_signatures_travel_once_in_eight_bytes_and_copies_share_none(spark):
    texts = family()[:20]
    rows = spark.createDataFrame([(i, texts[0]) for i in range(5)], "k bigint, t string").repartition(2)
    assert jaccard._shared_signatures(rows, jaccard._identified(rows, 3), 3, 90).count() == 0
    rows = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    sent = [jaccard.unpack(r.pairs) for r in jaccard._signed(rows, 3, 90, 6).collect()]
    assert 0 < sum(map(len, sent)) <= sum(len(jaccard.signatures(jaccard.shingle_set(t, 3), 90)) for t in texts)
    assert all((s[1:] > s[:-1]).all() for s in sent)


def test_sets_whose_ids_end_alike_are_still_linked(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_SHORT", np.uint64(1))
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[:i] + ["new"] + words[i + 1:]) for i in (5, 100, 200)]
    assert len({jaccard.set_id(jaccard.shingle_set(t, 3)) & 1 for t in texts}) < 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in jaccard.similar_groups(rows, size=3, percent=90).collect()} == {0}


def test_similar_sets_share_the_least_number_of_signatures_in_one_band():
    texts = family() + [" ".join(f"w{i}" for i in range(n)) for n in range(9, 40)]
    for percent in (80, 90):
        sets = [jaccard.shingle_set(t, 3) for t in texts]
        signed = [set(jaccard.signatures(s, percent).tolist()) for s in sets]
        least = [jaccard.least_shared(s, percent) for s in sets]
        pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                 if signed[i] and 100 * (common := len(np.intersect1d(a, b, True))) >= percent * (len(a) + len(b) - common)
                 and not np.array_equal(a, b)]
        assert len(pairs) > 20
        for i, j in pairs:
            both = [s & 1 for s in signed[i] & signed[j]]
            assert max(both.count(0), both.count(1)) >= max(least[i], least[j])


def test_texts_with_a_common_passage_only_are_not_compared(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = words(150)
    rows = spark.createDataFrame([(i, " ".join(passage + words(150))) for i in range(12)], "k bigint, t string")
    shared = jaccard._shared_signatures(rows, jaccard._identified(rows, 3, 90), 3, 90).cache()
    assert shared.count() > 0
    assert jaccard._enough(shared, "set_id").count() == 0
