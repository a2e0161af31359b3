"""Each operator against a plain version of it, on small rows that the tests build."""

import base64
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import jaccard, jobs, lengths, licenses, mixing, neighbours, packing, quality, sharding, url_rules, warc
from tidemark.llm.components import components
from tidemark.llm.words import shingle_set
from tidemark.sinks.storage import job_folder

DOCS = "doc_id bigint, text string, lang string, source string, k string, t string"


def prose(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rng.randrange(40))
                    for _ in range(n))


def documents(spark, texts, partitions=2):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in enumerate(texts)], DOCS).repartition(partitions)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    base = prose(rng, 120)
    words = base.split()
    near = [" ".join(words[:i] + ["new"] + words[i + 1:]) for i in (3, 60, 119)]
    return [None, "", " \n\t ", "one", "one two", "ONE two", base, base, base.upper(), *near, prose(rng, 9), prose(rng, 20_000),
            *[prose(rng, 80) for _ in range(10)], " é x \x1cb <|endoftext|> 'S", "#" * 300]


def tokens(text):
    from tokenizers import Tokenizer

    return np.array(Tokenizer.from_file(jobs.tokenizer_path()).encode(text or "", add_special_tokens=False).ids + [1], "<u4")


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_equal_brute_force(spark, odd_texts, size, percent):
    sets = [set(shingle_set(t, size).tolist()) for t in odd_texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = jaccard.similar_groups(documents(spark, odd_texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_quality_limits_follow_the_spread_of_each_source(spark):
    """The same share of capitals is ordinary where documents differ much, and not where they are alike."""
    words = lambda capitals: " ".join("Word" if i < capitals else f"word{i}" for i in range(100))
    rows = [(i, words(2 + i % (30 if source == "wide" else 3)), "en", source) for source in ("wide", "narrow") for i in range(240)]
    rows += [(999, " ".join(f"Some{i}" for i in range(100)), "en", source) for source in ("wide", "narrow")]
    kept = quality.good_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert kept.where("doc_id < 999").count() == 480
    assert [r.source for r in kept.where("doc_id = 999").collect()] == ["wide"]


def test_similar_groups_of_null_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d")], "doc_id bigint, text string")
    got = [(r.doc_id, r.component_id) for r in jaccard.similar_groups(rows).collect()]
    assert sorted(got, key=str) == [(4, 4), (4, 4), (None, None)]
    assert jaccard.similar_groups(rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (None, 1)], "a int, b int")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 60: 60, 61: 60}


def test_packing_is_an_exact_cover_without_padding(spark, odd_texts):
    whole = {i: tokens(t) for i, t in enumerate(odd_texts)}
    pieces = packing.pack(documents(spark, odd_texts), jobs.tokenizer_path()).collect()
    rows = jobs.piece_digests(packing.pack(documents(spark, odd_texts), jobs.tokenizer_path())).collect()
    at, sequences = defaultdict(list), defaultdict(list)
    for piece, row in zip(sorted(pieces, key=lambda r: (r.doc_id, r.start)), sorted(rows, key=lambda r: (r.doc_id, r.start))):
        ids = whole[piece.doc_id][piece.start:piece.start + piece.length].tobytes()
        assert bytes(piece.ids) == ids and row.ids_crc32 == zlib.crc32(ids)
        at[piece.doc_id].append((piece.start, piece.length))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    ends = lambda spans: [sum(n for _, n in sorted(spans)[:i]) for i in range(len(spans))] == [s for s, _ in sorted(spans)]
    assert all(map(ends, [*at.values(), *sequences.values()]))
    assert {i: sum(n for _, n in spans) for i, spans in at.items()} == {i: len(ids) for i, ids in whole.items()}
    total = [sum(n for _, n in spans) for spans in sequences.values()]
    assert max(total) <= 2048 and all(n & (n - 1) == 0 for n in total)


def test_packer_keeps_every_limit():
    rng = random.Random(2)
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=20)
    packer = packing.Packer(limits)
    lengths_ = [rng.randrange(1, 150) for _ in range(200)]
    free = [rng.randrange(n + 1) for n in lengths_]
    packer.add(list(range(200)), lengths_, free)
    covered = defaultdict(int)
    for sequence in packer.sequences(last=True):
        assert len(sequence) <= 4 and sum(n for _, _, n in sequence) <= 64
        assert sum(max(0, s + n - max(s, free[k])) for k, s, n in sequence) <= 20
        for k, _, n in sequence:
            covered[k] += n
    assert [covered[i] for i in range(200)] == lengths_


def test_length_sums(spark, odd_texts):
    n = np.array([len(tokens(t)) for t in odd_texts])
    sums = lengths.suffix_sums(lengths.length_histogram(documents(spark, odd_texts), jobs.tokenizer_path())).cache()
    for r in sums.collect():
        assert (r.documents, r.longer, r.tokens_kept) == (
            (n == r.n_tokens).sum(), (n > r.n_tokens).sum(), np.minimum(n, r.n_tokens).sum())
        assert r.longer_tokens == n[n > r.n_tokens].sum() and r.fits_share == pytest.approx((n <= r.n_tokens).mean())
    assert lengths.at_limit(sums, 77).first().tokens_kept == np.minimum(n, 77).sum()
    assert lengths.quantile(sums, 0.5).first()[0] == sorted(n)[(len(n) - 1) // 2]
    assert lengths.suffix_sums(sums.select("n_tokens", "documents").limit(0)).count() == 0


def test_quality_counts():
    assert quality.count_text(None)[:5] == (0, 0, 0, 0, 0)
    assert quality.count_text("a b c a b c\na b c\n\n# \n# ")[:5] == (11, 11, 2, 1, 9)
    assert quality.count_text("x x x x x")[4] == 5
    assert quality.count_text("a b c\x1cd")[:2] == (2, 6)


def test_quality_thresholds_follow_the_source(spark):
    rng = random.Random(3)
    plain = [(i, prose(rng, 80), "en", "prose") for i in range(300)]
    code = [(1000 + i, " ".join(w + "##" for w in prose(rng, 80).split()), "en", "code") for i in range(300)]
    odd = [(5000, code[0][1], "en", "prose"), (5001, None, None, None), (5002, "short", "en", "prose")]
    docs = spark.createDataFrame(plain + code + odd, "doc_id bigint, text string, lang string, source string")
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in plain + code}


def test_license_blocks(spark):
    texts = [None, "", "GNU  general-public\nLicense", "x Licensed under CC BY-NC 4.0. Apache License!", "mitlicense mit licenseé",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software", "\U0001F600 mit license"]
    got = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert got[0] == got[1] == (0, 0, None, None, "", "", 0.0)
    assert got[2][:5] == (4, 1, 0, 0, "gpl")
    assert got[3] == (10, 2, 3, 8, "apache,cc-by", "apache,cc-by,cc-by-nc-4.0", 1.0)
    assert got[4][:5] == (3, 0, None, None, "")
    assert got[5][4:] == ("", "mit", 1.0)
    assert got[6][:5] == (3, 1, 1, 1, "mit")


def test_license_words_end_at_ascii_marks_only(spark):
    marks = [*map(chr, range(128)), "\u00a0", "\u00e9", "\u2014", "\u212a", "\U0001F600"]
    got = {r.doc_id: (r.n_words, r.base_labels) for r in licenses.scan_licenses(documents(spark, [f"MIT{c}license" for c in marks])).collect()}
    assert got == {i: (2, "mit") if c.isascii() and not c.isalnum() else (1, "") for i, c in enumerate(marks)}


def test_license_notices_wrap_over_lines(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    mpl = "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"
    lgpl = "modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software\n * Foundation; either"
    filler = " ".join(f"word{i}" for i in range(300))
    scattered = " filler words between ".join(bsd.split())
    texts = [mit, bsd, mpl, lgpl, f"{filler}\n{bsd}\n{filler}", f"{filler} {mpl} {filler} {mit}", scattered, bsd.replace(" ", "\n")]
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert got == dict(enumerate([("mit", 1.0), ("bsd", 1.0), ("mpl-2.0", 1.0), ("lgpl", 1.0), ("bsd", 1.0), ("mit,mpl-2.0", 1.0),
                                  ("", 0.0), ("bsd", 1.0)]))


def test_url_rules(spark):
    urls = {"https://WWW.Example.com/en/a": ("www.example.com/en/", "allow"), "http://a.example.com/en/": ("example.com/en/", "block"),
            "http://badexample.com/en/": ("com/", "allow"), "http://x.net/es/1": ("net/es/", "block"), "http://x.net/esp": (None, "allow"),
            "http://example.com": (None, "allow"), "http://spam-farm.example.org/x": (None, "block"), "": (None, "allow"),
            "no scheme/x": (None, "allow"), None: (None, "allow"), "http://a.org/farm": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages.unionAll(pages)).collect()}
    assert got == dict(enumerate(urls.values())) and url_rules.judge_urls(pages.unionAll(pages)).count() == 2 * len(urls)


def test_url_patterns_are_general_and_can_be_a_table(spark):
    # Made-up addresses.
    urls = {"http://royal-poker.example.org/": "block", "https://cdn.tracker.example.org/a": "block", "http://a.org/adserver/x.js": "block",
            "http://PHARMACY24.org/": "allow", "http://essex.org/": "allow", "http://a.org/better?poker": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    verdicts = lambda **rules: [r.verdict for r in url_rules.judge_urls(pages, **rules).orderBy("page_id").collect()]
    assert verdicts() == list(urls.values())
    table = spark.createDataFrame([("://essex[.]", ["essex"])], "pattern string, words array<string>")
    assert verdicts(pattern_rules=table) == ["allow"] * 4 + ["block", "allow"]


def test_shards_fit_their_limit(spark, odd_texts):
    rows = sharding.shard_documents(documents(spark, odd_texts), 1000).collect()
    assert len(rows) == len(odd_texts)
    sizes = defaultdict(list)
    for r in rows:
        sizes[r.shard].append(r)
    assert all(sum(r.n_bytes for r in s) <= 1000 or len(s) == 1 for s in sizes.values())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert sharding.shard_documents(documents(spark, odd_texts).limit(0), 1000).count() == 0


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 16)))]
    rows += [(5000 + i, rows[0][1]) for i in range(9)] + [(6000, None), (6001, [0.0] * 16), (6002, [float("nan")] * 16), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(3)
    got = defaultdict(list)
    for r in sorted(neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()):
        got[r.query_id].append(r.vec_id)
    assert got[0] == [5000, 5001, 5002, 5003, 5004] and 6000 not in got
    all_ = np.array([v for _, v in rows[:1500]])
    all_ /= np.linalg.norm(all_, axis=1, keepdims=True)
    best = {q: set(np.argsort(-(all_ @ all_[q]))[1:6]) for q in range(50, 1500, 50)}
    assert np.mean([len(best[q] & set(got[q])) / 5 for q in best]) >= 0.9


@pytest.mark.parametrize("split", ["700", "128m"])
def test_archives_round_trip(spark, split):
    payloads = [None, "", "a", "a", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\nWARC/1.1\r\n", "z" * 3000]
    payloads += [f"{i} WARC/1.1\r\n" for i in range(12)]
    pages = spark.createDataFrame([(i, "http://x/\r\ny" if i % 2 else None, p) for i, p in enumerate(payloads)],
                                  "page_id bigint, url string, html string").coalesce(2)
    folder = job_folder(spark, "archive-test")
    warc.write_archives(pages, folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = {r.id: (r.type, r.refers_to, r.bytes, r.digest) for r in warc.read_archives(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    last = {p or "": i for i, p in enumerate(payloads)}
    name = "<urn:page:{}>".format
    assert got == {name(i): ("response" if last[p or ""] == i else "revisit", None if last[p or ""] == i else name(last[p or ""]),
                             len((p or "").encode()), base64.b32encode(hashlib.sha1((p or "").encode()).digest()).decode())
                   for i, p in enumerate(payloads)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 60) + (" badword" if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, "toxic" if bad else "good") for i, _, bad in rows[:200]], "doc_id bigint, domain string")
    rates = mixing.mixed_rates(docs, labels, {"good": 1.0}, jobs.tokenizer_path())
    held_out = {r.doc_id: r for r in rates.where("doc_id BETWEEN 200 AND 399").collect()}
    assert all((held_out[i].degrees["toxic"] > 0.5) == bad for i, _, bad in rows[200:])
    assert {r.doc_id for r in mixing.mix(docs, rates).collect()} == {i for i, _, bad in rows if not bad} | {900}
    even = mixing.mixed_rates(docs, labels, {"good": 0.5, "toxic": 0.5}, jobs.tokenizer_path())
    good, toxic = even.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.col("degrees")[d]) for d in ("good", "toxic")]).first()
    assert good == pytest.approx(toxic, rel=0.01)
    assert mixing.mixed_rates(docs.limit(0), labels, {"good": 1.0}, jobs.tokenizer_path()).count() == 0


def test_mix_keeps_the_tokens_of_every_rate(spark):
    given = {"hot": 0.05, "usual": 0.92, "rare": 2.07, "whole": 1.0, "none": 0.0}
    domains = list(given)
    docs = spark.range(50_000).selectExpr("id AS doc_id", f"array({str(domains)[1:-1]})[id % 5] AS domain", "10 + id % 7 AS n_tokens")
    rate = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])[F.col("domain")]
    total = lambda rows: {r.domain: r.n for r in rows.groupBy("domain").agg(F.sum("n_tokens").alias("n")).collect()}
    held, mixed = total(docs), total(mixing.mix(docs, docs.select("doc_id", rate.alias("rate"))))
    assert mixed["whole"] == held["whole"] and "none" not in mixed
    for domain in ("hot", "usual", "rare"):
        assert mixed[domain] / held[domain] == pytest.approx(given[domain], abs=0.015), domain


def test_near_copies_are_removed_by_row(spark):
    import corpus_pipeline

    rng = random.Random(6)
    text, other = prose(rng, 100), prose(rng, 100)
    rows = [(1, text)] * 3 + [(2, text + " more"), (2, other), (3, "short"), (3, "short"), (None, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, text), (2, other), (3, "short"), (None, text), (None, text)], key=str)


def test_pipeline_keeps_columns(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == source.columns, name
    assert 0 < corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() < source.count()


def test_neighbours_of_extreme_and_unusable_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    tiny, huge = 1e-200, 1e200
    rows = spark.createDataFrame([(0, [tiny, 0.0]), (1, [huge, huge]), (2, [0.0, tiny]), (3, [huge, 0.0]), (4, [0.0, 0.0]), (5, None)], schema)
    got = neighbours.nearest(rows, rows.where("vec_id = 0"), k=9).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [3, 1, 2] and np.allclose([r.score for r in got], [1, 0.5 ** 0.5, 0])
    for none in (rows.limit(0), rows.where("vec_id > 3")):
        assert neighbours.nearest(none, none).count() == 0


def test_documents_taken_once_stay_in_their_partition(spark):
    docs = spark.range(0, 60, 1, 3).select(F.when(F.col("id") != 59, F.col("id")).alias("doc_id"), F.col("id").alias("row"))
    rates = spark.range(1, 59).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, 2.0).when(F.col("id") == 8, 0.0).otherwise(1.0).alias("rate"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = mixing.mix(docs, rates).select("row", F.spark_partition_id().alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.row for r in got) == sorted([*range(1, 8), 7, *range(9, 60)])
    assert all(r.at == r.row // 20 for r in got if r.row != 7)
