"""Quality rules whose thresholds follow from the documents of each language and source.

Every measure of a document (symbols per character, repeated lines, and so on)
is summed up by a quantile sketch per language and source. A document fails
where it lies far outside the usual spread of its group. Sketches merge, so a
group with few documents takes the sketch of its whole language.
"""

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.batches import map_texts
from tidemark.llm.staging import staged

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
# Measures of a document, and the least distance above the median that is out of the ordinary: it only decides where a
# group hardly differs in the measure.
MEASURES = {
    "symbol_share": ("n_symbols / word_chars", 0.02),
    "mark_share": ("n_marks / word_chars", 0.08),
    "capital_share": ("n_capitals / word_chars", 0.01),
    "repeat_share": ("n_repeat_words / n_words", 0.3),
    "dup_line_share": ("n_dup_lines / n_lines", 0.35),
}
# Times the distance from the median to the upper quartile that is out of the ordinary.
SPREADS = 12
# Documents from which on a language and source has thresholds of its own.
OWN_GROUP = 200


def count_text(text: str | None) -> tuple[int, ...]:
    """COUNTS of a text; words are runs without ASCII white space. Null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        times: dict[tuple, int] = {}
        for window in windows:
            times[window] = times.get(window, 0) + 1
        covered = 0  # words up to here are counted
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines),
            sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")), sum(map(text.count, "!?|")))


def with_counts(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with the COUNTS of their texts in place of the texts."""
    return map_texts(rows, text, lambda texts: dict(zip(COUNTS, zip(*map(count_text, texts)))),
                     ", ".join(f"{name} bigint" for name in COUNTS))


def thresholds(documents: DataFrame) -> DataFrame:
    """Per language and source, the highest ordinary value of every measure as ``limits``.

    ``documents`` has lang, source and COUNTS. Null names form groups of their
    own. Documents without words say nothing about a group.
    """
    measured = documents.where("n_words > 0").select("lang", "source", *[F.expr(m).alias(k) for k, (m, _) in MEASURES.items()])
    own = staged(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in MEASURES]), "quantile-sketches")
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(k).alias(f"{k}_all") for k in MEASURES])
    both = own.join(whole.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")))
    limits = []
    for k, (_, least) in MEASURES.items():
        sketch = F.when(F.col("n") >= OWN_GROUP, F.col(k)).otherwise(F.col(f"{k}_all"))
        at = lambda rank: F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
        limits.append((at(0.5) + F.greatest(F.lit(float(least)), SPREADS * (at(0.75) - at(0.5)))).alias(k))
    return staged(both.select("lang", "source", F.struct(*limits).alias("limits")), "quality-thresholds")


def judged(documents: DataFrame, limits: DataFrame) -> DataFrame:
    """``documents`` (lang, source, COUNTS and more) with base_failed, the measures that ``exceeded`` and kept.

    base_failed: fewer than 50 words, or over half of them in repeated runs of
    three. A document without words fails.
    """
    limits = limits.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), F.col("limits").alias("_limits"))
    joined = documents.join(limits, documents["lang"].eqNullSafe(F.col("_l"))
                            & documents["source"].eqNullSafe(F.col("_s")), "left")
    exceeded = F.filter(F.array(*[F.when((F.col("n_words") > 0) & (F.expr(measure) > F.col(f"_limits.{name}")), F.lit(name))
                                  for name, (measure, _) in MEASURES.items()]), lambda name: name.isNotNull())
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (joined.withColumn("base_failed", base).withColumn("exceeded", exceeded)
            .withColumn("kept", ~F.col("base_failed") & (F.size("exceeded") == 0)).drop("_l", "_s", "_limits"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, in the same columns.

    The counts are taken once for the thresholds and again for the verdict, so
    no text is written or moved.
    """
    text = docs["text"].alias("_text")
    limits = thresholds(with_counts(docs.select("lang", "source", text), "_text"))
    rows = with_counts(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), "lang", "source", text), "_text")
    return judged(rows, limits).where("kept").select("_row.*")
