"""Mixes documents so that each domain gets its target share of the tokens.

A document belongs to domains by degrees. A classifier, counted from the labelled
documents, gives those degrees. Each document then gets a rate: how often it
is expected in the mix. Projected gradient steps fit the rates by least
squares, so that the domains' expected tokens meet their targets. A step reads
all documents and sends one number per domain to the driver.
"""

import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.batches import map_texts
from tidemark.llm.marks import likely, unlikely
from tidemark.llm.staging import staged
from tidemark.llm.tokens import split, tokenizer

# Letters of a word's stem, and the numbers that stems are hashed to.
STEM, STEMS = 5, 1 << 20
# Log odds from which a stem is evidence for a domain, and the documents of the domain that must have it.
EVIDENCE, LEAST_SEEN = 3.0, 5
# Labels that the classifier is fitted on at most; a hash of their keys picks them.
SAMPLE = 50_000
# Steps of the fit, and the relative change of the expected tokens at which it ends.
STEPS, CLOSE = 30, 1e-4
# Rates this near to a whole number count as that number: sums of floating-point numbers differ by as much.
NEARLY_WHOLE = 1e-6


class Classifier(NamedTuple):
    """Log odds by domain: ``prior``, ``weights[stem]`` where a stem is evidence, and ``without`` any evidence."""

    domains: list[str]
    prior: np.ndarray
    weights: dict[int, np.ndarray]
    without: np.ndarray


def stem(word: str) -> int:
    """A number for a word's first letters, which inflected forms share."""
    return zlib.crc32(word[:STEM].lower().encode("utf-8", "surrogatepass")) % STEMS


def tokenized(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, stems): each text's token count with its end, and its distinct stems. Null counts as empty."""

    def encode(texts: list) -> dict[str, list]:
        tokens, stems = [], []
        for parts in split(texts):
            tokens.append(parts.sums(tokenizer(path).lengths(parts.words)) + 1)
            found = np.fromiter((stem(word) if word else -1 for word in parts.words), np.int64, len(parts.words))[parts.numbers]
            text_of = np.repeat(np.arange(len(parts.ends)), np.diff(parts.ends, prepend=0))
            text_of, found = np.divmod(np.unique(text_of[found >= 0] * STEMS + found[found >= 0]), STEMS)
            stems += np.split(found.astype(np.int32), np.searchsorted(text_of, np.arange(1, len(parts.ends))))
        return {"n_tokens": np.concatenate(tokens), "stems": stems}

    return map_texts(docs.select(docs[key].alias(key), docs[text].alias("_text")), "_text", encode, "n_tokens bigint, stems array<int>")


def fit_classifier(documents: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = SAMPLE) -> Classifier:
    """Finds the stems that are far more frequent in one domain, from up to ``sample`` labelled documents.

    ``labels`` has the key and a ``domain``; rows without either are ignored.
    So few labels fit into every task, so the documents are not shuffled. Only
    counts by stem and domain reach the driver, at most STEMS for each domain.
    """
    known = labels.where(F.col(key).isNotNull() & F.col("domain").isNotNull()).select(key, "domain")
    known = known.join(documents.select(key), key, "left_semi")
    picked = staged(known.orderBy(F.xxhash64(key), key, "domain").limit(sample), "labels")
    labelled = documents.join(F.broadcast(picked), key).select("domain", "stems")
    sizes = {r.domain: r.n for r in labelled.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    domains = sorted(sizes)
    if not domains:
        raise ValueError("no document has a domain label")
    counts = labelled.select("domain", F.explode("stems").alias("stem")).groupBy("stem", "domain").agg(
        F.count("*").alias("n")).where(F.col("n") >= LEAST_SEEN).toPandas()
    stems, at = np.unique(counts["stem"].to_numpy(), return_inverse=True)
    seen = np.zeros((len(stems), len(domains)))
    seen[at, counts["domain"].map(domains.index).to_numpy(int)] = counts["n"].to_numpy()
    total = np.array([sizes[d] for d in domains], float)
    odds = np.log((seen + 0.5) / (total + 1)) - np.log(
        (seen.sum(axis=1, keepdims=True) - seen + 0.5) / (total.sum() - total + 1))
    odds = np.where((odds >= EVIDENCE) & (seen >= LEAST_SEEN), odds, 0.0)
    weights = {int(stem): row for stem, row in zip(stems, odds) if row.any()}
    found = labelled.select("domain", _evidence(F.col("stems"), weights, len(domains)).alias("e"))
    none = found.groupBy("domain").agg(*[F.count_if(F.col("e")[i] == 0) for i in range(len(domains))]).collect()
    none = np.array([list(r[1:]) for r in sorted(none, key=lambda r: r[0])], float)
    own, others = none.diagonal(), none.sum(axis=0) - none.diagonal()
    without = np.log((own + 0.5) / (total + 1)) - np.log((others + 0.5) / (total.sum() - total + 1))
    return Classifier(domains, np.log(total / total.sum()), weights, without)


def _evidence(stems: Column, weights: dict[int, np.ndarray], n: int) -> Column:
    """For each domain the sum of the weights of a document's stems."""
    import pandas as pd

    nothing = np.zeros(n)

    @F.pandas_udf("array<double>")
    def add(documents: pd.Series) -> pd.Series:
        return pd.Series([sum((weights[s] for s in one.tolist() if s in weights), nothing) for one in documents])

    return add(stems)


def degrees(stems: Column, classifier: Classifier) -> Column:
    """How far a document with these stems belongs to each domain; the degrees add up to 1."""
    n = len(classifier.domains)
    odds = lambda e: F.array(*[F.when(e[i] == 0, float(classifier.without[i])).otherwise(e[i]) + float(classifier.prior[i])
                               for i in range(n)])
    strength = F.transform(F.array(_evidence(stems, classifier.weights, n)), odds)[0]
    powers = F.transform(F.array(strength), lambda o: F.transform(o, lambda x: F.exp(x - F.array_max(o))))[0]
    return F.transform(F.array(powers), lambda p: F.transform(
        p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda total, y: total + y)))[0]


def fit_rates(documents: DataFrame, weights: list[float]) -> Column:
    """A rate column for ``documents`` (n_tokens, degrees), given the weight of each domain.

    Targets are the most tokens in these proportions that the domains hold, so
    no domain is repeated on the whole. The squared error is measured in units
    of how strongly the domains move together, which makes 1 a safe step size.
    """
    n = len(weights)
    part = [F.col("degrees")[i] for i in range(n)]
    both = documents.agg(*[F.sum(F.col("n_tokens") * part[i] * part[j]) for i in range(n) for j in range(n)],
                         *[F.sum(F.col("n_tokens") * p) for p in part]).first()
    if both[0] is None:
        return F.lit(1.0)
    together, held = np.array(both[:n * n], float).reshape(n, n), np.array(both[n * n:], float)
    weight = np.array(weights, float)
    if (weight < 0).any() or not weight.any():
        raise ValueError(f"weights must not be negative, nor all zero: {weights}")
    target = weight * min(h / w for h, w in zip(held, weight) if w)
    unit = np.linalg.pinv(together, rcond=1e-9, hermitian=True)
    rate, reached = F.lit(1.0), held
    for _ in range(STEPS):
        step = unit @ (reached - target)
        rate = F.greatest(F.lit(0.0), rate - sum(p * float(s) for p, s in zip(part, step)))
        now = documents.select("n_tokens", "degrees", rate.alias("r")).agg(
            *[F.sum(F.col("n_tokens") * F.col("r") * p) for p in part]).first()
        before, reached = reached, np.array(now, float)
        if np.abs(reached - before).max() <= CLOSE * held.sum():
            break
    return rate


def mixed_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float], path: str,
                key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: key, n_tokens, ``degrees`` by domain and its ``rate``, 0 or more.

    ``labels`` has the key and a domain. Domains without a weight get 0, and a
    weight for a domain without labels is an error. Empty and null texts are
    judged by their lack of evidence. An empty table gives no row.
    """
    documents = staged(tokenized(docs, path, key), "document-tokens")
    if documents.isEmpty():
        return documents.select(key, "n_tokens", F.create_map().cast("map<string,double>").alias("degrees"),
                                F.lit(1.0).alias("rate"))
    classifier = fit_classifier(documents, labels, key)
    if unknown := set(weights) - set(classifier.domains):
        raise ValueError(f"no document is labelled {sorted(unknown)}")
    documents = staged(documents.select(key, "n_tokens", degrees(F.col("stems"), classifier).alias("degrees")),
                       "document-domains")
    rate = fit_rates(documents, [weights.get(d, 0.0) for d in classifier.domains])
    names = F.array(*map(F.lit, classifier.domains))
    return documents.select(key, "n_tokens", F.map_from_arrays(names, "degrees").alias("degrees"), rate.alias("rate"))


def copies(rate: Column, key: Column) -> Column:
    """How often a document is taken: its rate, rounded up or down by a hash of its key so that the mean is kept."""
    whole = F.round(rate)
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / float(1 << 20)
    return F.when(F.abs(rate - whole) <= NEARLY_WHOLE, whole).otherwise(F.floor(rate + chance)).cast("int")


def mix(docs: DataFrame, rates: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as their rates say, in the same columns.

    Rows with a null key stay once. Of rows that share a key, each is taken as often as the largest of their rates says.
    """
    # One struct holds each row, so its columns may have any names.
    rows = docs.select(docs[key].alias("k"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    taken = rates.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("k")).agg(F.max(copies(F.col("rate"), F.col(key))).alias("n"))
    # Rows that are taken once stay where they are. Only those with another number move, and keys without a rate count as 0.
    keys = rows.where("k IS NOT NULL").select("k").distinct()
    others = staged(keys.join(taken, "k", "left").select("k", F.coalesce("n", F.lit(0)).alias("n")).where("n <> 1"), "other-numbers")
    often = F.coalesce("n", F.lit(1))
    moved = likely(rows, "k", others).join(others, "k", "left").where(often > 0)
    moved = moved.select("row", F.explode(F.sequence(F.lit(1), often)))
    return unlikely(rows, "k", others).select("row.*").unionAll(moved.select("row.*"))
