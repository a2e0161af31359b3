"""Judges URLs by domain rules and by pattern rules.

A domain rule names a host and the start of a path; the longest that fits wins.
A pattern rule is a regular expression with the literal words that any match
must contain. Each pattern is filed under the word that is rarest among all
URLs, so a URL runs only the patterns filed under one of its own words.
"""

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.staging import staged

# verdict, rule: host and start of the path.
DOMAIN_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
# Words in names of unwanted hosts: gambling, medicine, adult content, advertising and tracking, spam and fraud.
HOST_WORDS = """
    bet bets betting bingo blackjack bookmaker casino casinos gambling jackpot lottery poker roulette slots sportsbook
    cialis levitra pharma pharmacy pills steroids tramadol viagra xanax
    adult camgirls escort escorts hentai milf nude nudes porn porno sex sexy xxx
    ad ads adserver adservice advert adverts advertising affiliate affiliates banners clicks doubleclick popunder popup
    analytics beacon pixel telemetry track tracker trackers tracking
    crack cracks keygen malware phishing scam spam warez
""".split()
# Folders and files of advertising and tracking on any host.
PATH_WORDS = "adclick adserver adserv adframe banners beacon clicktrack doubleclick popunder pixel tracking xxx porn casino".split()
# Patterns of unwanted pages, and words that every match contains. They apply where no domain rule fits.
PATTERN_RULES = [
    *[(rf"://([^/?#]*[.@-])?{word}([.:/?#-]|$)", [word]) for word in HOST_WORDS],
    *[(rf"://[^/?#]*/([^?#]*/)?{word}([./?#]|$)", [word]) for word in PATH_WORDS],
    (r"[/._-](login|signin)[/._-].*[?&]redirect=https?(:|%3a)", ["redirect"]),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url):
    """Columns host (after the first ://, A-Z lower-cased) and path; both empty for null or without ://."""
    known = F.contains(url, F.lit("://"))
    part = lambda group: F.when(known, F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)).otherwise("")
    return F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path")


def judge_urls(pages: DataFrame, domain_rules=DOMAIN_RULES, pattern_rules=PATTERN_RULES, key: str = "page_id",
               url: str = "url") -> DataFrame:
    """Per row: key, host, path, the domain ``rule`` that decided (or null), verdict and the ``pattern`` that matched.

    Without a fitting domain rule, a URL is blocked if a pattern matches it and
    allowed otherwise; so are null, empty and broken URLs. Equal URLs get equal
    verdicts. Every row comes back once. ``pattern_rules`` are pairs as above or
    a table with the columns pattern and words, an array in lower case.
    """
    pages = pages.select(pages[key].alias("k"), pages[url].alias("u"))
    rows = pages.select("k", "u", *host_and_path(F.col("u")))
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(domain_rules, key=lambda r: len(r[1])):
        host, start = text.split("/", 1)
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    matched = _matched(pages, pattern_rules)
    same = (F.coalesce(F.col("k"), F.lit(0)) == matched["mk"]) & (rows["u"] == matched["mu"])
    judged = rows.join(matched, same, "left").select("k", "host", "path", rule.alias("rule"), verdict.alias("v"), "pattern")
    by_pattern = F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")
    return judged.select(F.col("k").alias(key), "host", "path", "rule", F.coalesce("v", by_pattern).alias("verdict"),
                         F.when(F.col("v").isNull(), F.col("pattern")).alias("pattern"))


def _matched(pages: DataFrame, pattern_rules) -> DataFrame:
    """(mk, mu, pattern): every key and URL that a pattern matches, with the first such pattern."""
    spark = pages.sparkSession
    if not isinstance(pattern_rules, DataFrame):
        pattern_rules = spark.createDataFrame(list(pattern_rules), "pattern string, words array<string>")
    # Written, the rules have a known size, so Spark broadcasts a few and shuffles many.
    words = staged(pattern_rules.select("pattern", F.explode("words").alias("word")), "url-pattern-words")
    tokens = pages.where("u IS NOT NULL").select(F.coalesce("k", F.lit(0)).alias("mk"), F.col("u").alias("mu"), F.explode(
        F.array_distinct(F.split(F.translate("u", UPPER, LOWER), "[^a-z0-9]+"))).alias("word"))
    times = tokens.join(words.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("n"))
    index = staged(words.join(times, "word", "left").groupBy("pattern").agg(
        F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word")), "url-pattern-index")
    return (tokens.join(index, "word").where(F.expr("mu RLIKE concat('(?i)', pattern)"))
            .groupBy("mk", "mu").agg(F.min("pattern").alias("pattern")))
