"""Exact copies against a plain grouping, and quotient filters against a plain count."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from tidemark.llm import quotient_filter
from tidemark.llm.exact_copies import mark_copies


@pytest.mark.parametrize("width", [58, 40, 64])
def test_filters_merge_without_loss(width):
    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.lists(st.one_of(st.integers(0, 40), st.integers(0, (1 << width) - 1)), min_size=1), min_size=1))
    def check(tasks):
        slice_ = 0 if width == 64 else 5
        top = slice_ << width
        filters = []
        for values in tasks:
            found, counts = np.unique(np.array([top | v for v in values], np.uint64), return_counts=True)
            filters.append(quotient_filter.build(found, counts, width))
        merged, times = quotient_filter.merge(quotient_filter.read(f, slice_, width) for f in filters)
        assert dict(zip(merged.tolist(), times.tolist())) == Counter(top | v for values in tasks for v in values)

    check()


def test_repeated_fingerprints_equal_a_plain_count(spark):
    values = [None, 0, 0, -1, -1, -1, 5, 1 << 62, 1 << 62, *range(1000), *range(500, 700)]
    rows = spark.createDataFrame([(v,) for v in values], "f bigint").repartition(5)
    got = {r.fingerprint: r.times for r in quotient_filter.repeated_fingerprints(rows, "f").collect()}
    assert got == {v: n for v, n in Counter(values).items() if n > 1 and v is not None}
    assert quotient_filter.repeated_fingerprints(rows.limit(0), "f").count() == 0


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(key)
    found = []
    for text, keys in groups.items():
        known = [k for k in keys if k is not None]
        keep, sha = min(known) if known else None, hashlib.sha256(text.encode()).hexdigest()
        stays = keys.index(keep)
        found += [(key, keep, len(keys), i == stays, sha) for i, key in enumerate(keys)]
    return sorted(found, key=str)


TEXTS = [None, "", " ", "\n\t", "a b", "a  b", "a\nb", "a\x0bb", "a\x1cb", "a b", " a b", "a b ", "A b", "x " * 50_000, "x  " * 50_000]


@pytest.mark.parametrize("rows", [
    list(enumerate(TEXTS)),
    [(7, "same")] * 40 + [(3, "same")] * 2 + [(9, "other"), (9, "third"), (None, "same"), (None, "alone"), (None, "two"), (None, "two")],
])
def test_copies_equal_brute_force(spark, rows):
    docs = spark.createDataFrame([(k, t, "x", "y", 1) for k, t in rows], "doc_id bigint, text string, t string, k string, row int")
    got = mark_copies(docs.repartition(3))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)
    assert mark_copies(docs.limit(0)).count() == 0


def test_equal_fingerprints_of_different_texts_are_told_apart(spark, monkeypatch):
    """With a fingerprint that only counts characters, the comparison of the texts has to decide."""
    from tidemark.llm import exact_copies

    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda column: exact_copies.F.length(column).cast("bigint"))
    rows = [(1, "ab"), (2, "cd"), (3, "ab"), (4, "abc"), (5, "ef")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, mark_copies(docs).collect()), key=str) == expected(rows)
