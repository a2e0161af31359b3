"""Finds license notices: known phrases, and text blocks that contain a license template.

A block is any run of words, SLACK percent longer than the template, wherever
lines break. It matches a template when it holds at least CONTAINED percent of
the template's distinct words. Words are ranked by how rare they are in all
documents. Of any matching block, one of a template's few rarest words must be
part, so only the surroundings of such words are compared, and of these only
the ones with enough words left from there on.
"""

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.staging import staged

# Phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices as published by the licenses' authors, and their labels.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "Licensed under the GNU General Public License, version 2"),
    ("lgpl", "GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
CONTAINED = 90
# Room in a block for words that a template lacks, such as comment marks at line starts.
SLACK = 20
# Characters of words (all but ASCII marks), and those between words. Java matches these named
# classes many times faster than a negated list of ranges.
LETTER = r"[\p{Alnum}\P{ASCII}]"
GAP = r"[^\p{Alnum}\P{ASCII}]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _any_of(phrases) -> str:
    """A pattern for any of some phrases of lower-case words, in any ASCII case, whatever stands between the words."""
    return f"(?i)(?<!{LETTER})(?:{'|'.join((GAP + '+').join(p.split()) for p in phrases)})(?!{LETTER})"


def _n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(LETTER + "+")).cast("bigint")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates=TEMPLATES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per row: key, n_words, n_base places of phrases, first_word and last_word where these start, base_labels,
    all labels and a score.

    The score is the largest share of a template found in one block, 1 where a
    phrase stands, and 0 without either. A null text counts as empty: no words,
    no labels.
    """
    rows = docs.select(docs[key].alias("k"), F.coalesce(docs[text], F.lit("")).alias("t"))
    pattern = _any_of(phrases)
    found = F.col("n_base") > 0
    before = lambda reach: F.when(found, _n_words(F.regexp_extract("t", f"(?s)^({reach}){pattern}", 1)))
    by_phrase = [F.when(F.col("t").rlike(_any_of([p])), F.lit(label)) for p, label in phrases.items()]
    based = (rows.withColumn("n_base", F.regexp_count("t", F.lit(pattern)).cast("bigint"))
             .select("k", F.xxhash64("t").alias("h"), _n_words(F.col("t")).alias("n_words"), "n_base",
                     before(".*?").alias("first_word"), before(".*").alias("last_word"),
                     F.when(found, F.array_compact(F.array(*by_phrase))).otherwise(F.array().cast("array<string>"))
                     .alias("base")))
    blocks = _matching_blocks(rows, templates).groupBy("k", "h").agg(
        F.collect_set("label").alias("own"), F.max("contained").alias("contained")).toDF("mk", "mh", "own", "contained")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (based.join(blocks, F.col("k").eqNullSafe(F.col("mk")) & (F.col("h") == F.col("mh")), "left")
            .select(F.col("k").alias(key), "n_words", "n_base", "first_word", "last_word",
                    listed(F.col("base")).alias("base_labels"),
                    listed(F.concat("base", F.coalesce("own", F.array().cast("array<string>")))).alias("labels"),
                    F.when(found, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score")))


def _matching_blocks(rows: DataFrame, templates) -> DataFrame:
    """(k, h, label, contained) for the texts ``t`` and every template that a block of theirs contains.

    A text has a row for each place of a template's rare word in a matching block.
    """
    spark = rows.sparkSession
    notices = spark.createDataFrame(list(enumerate(templates)), "id int, notice struct<label: string, text: string>")
    notices = notices.select("id", "notice.label", _words(F.col("notice.text")).alias("words"))
    notices = notices.select("id", "label", F.ceil(F.size("words") * (100 + SLACK) / 100).cast("int").alias("length"),
                             F.explode(F.array_distinct("words")).alias("word"))
    known = [r.word for r in notices.select("word").distinct().collect()]  # bounded by the templates
    words = rows.select(F.explode(F.split(F.lower("t"), GAP + "+")).alias("word")).where(F.col("word").isin(known))
    times = {r.word: r.n for r in words.groupBy("word").agg(F.count("*").alias("n")).collect()}
    rank = {word: i for i, word in enumerate(sorted(known, key=lambda w: (times.get(w, 0), w)))}
    ranks = spark.createDataFrame(list(rank.items()), "word string, rank int")
    notices = notices.join(ranks, "word").groupBy("id", "label", "length").agg(F.sort_array(F.collect_list("rank")).alias("t"))
    least = F.ceil(F.size("t") * CONTAINED / 100).cast("int")
    index = notices.select("label", "length", "t", least.alias("least"), F.posexplode("t").alias("i", "rank"))
    index = staged(index.where("i <= size(t) - least"), "license-index")
    reach = {r.rank: r.length for r in index.groupBy("rank").agg(F.max("length").alias("length")).collect()}
    if not reach:
        return rows.select("k", F.xxhash64("t").alias("h"), F.lit("").alias("label"), F.lit(0.0).alias("contained")).limit(0)

    rare = [word for word, i in rank.items() if i in reach]
    of_word = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    side = max(reach.values()) - 1

    def surroundings(words: Column) -> Column:
        """The ranks of the words up to ``side`` before and after each rare word, null for words of no template."""
        near = lambda i: F.slice(words, F.greatest(i - side, F.lit(0)) + 1, F.least(i, F.lit(side)) + side + 1)
        return F.array_compact(F.transform(words, lambda word, i: F.when(word.isin(rare), F.struct(
            of_word[word].alias("rank"), F.transform(near(i), lambda w: of_word[w]).alias("near")))))

    # The array of one element keeps the words from being taken anew for each place.
    places = F.transform(F.array(_words(F.col("t"))), surroundings)[0]
    places = (rows.where(F.col("t").rlike(_any_of(rare))).select("k", F.xxhash64("t").alias("h"), F.explode(places).alias("p"))
              .select("k", "h", "p.*").withColumn("b", F.sort_array(F.array_distinct(F.array_compact("near")))))
    # The index has a few rows for each template, which are a parameter.
    pairs = (places.join(F.broadcast(index), "rank").where("size(b) - array_position(b, rank) + 1 >= least - i")
             .where(F.size(F.array_intersect("b", "t")) >= F.col("least")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("length") + 1, F.lit(1)))
    common = F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(F.slice("near", i, F.col("length")), "t"))))
    return (pairs.select("k", "h", "label", "least", "t", common.alias("common")).where("common >= least")
            .select("k", "h", "label", (F.col("common") / F.size("t")).alias("contained")))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTER + "+"), F.lit(0))
