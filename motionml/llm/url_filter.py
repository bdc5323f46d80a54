"""Judge page addresses by host rules and by a weighted vocabulary.

Host rules are DataFrame expressions. The vocabulary is one Aho-Corasick automaton:
a strict term rejects an address at once, soft terms do so when several meet.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.session import ship_package
from motionml.sources.folder import read_table

#: Terms that no wanted address has as a word.
STRICT = ["adult", "casino", "porn", "sex", "spam", "viagra", "xxx", "gambling", "escort", "warez"]
#: Terms that are suspicious together.
SOFT = ["ads", "bet", "bets", "bonus", "cheap", "click", "deal", "deals", "farm", "free", "loan", "loans", "pill",
        "pills", "poker", "prize", "promo", "slots", "track", "tracker", "win", "winner"]
SOFT_LIMIT = 2
#: Verdict by host and path: a rule holds for its host and all subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def rejected_by_terms(strict: list[str] = STRICT, soft: list[str] = SOFT, limit: int = SOFT_LIMIT):
    """A column function: does an address have a strict term, or ``limit`` different soft ones?

    Terms count only as whole words, between characters that are no letters or digits.
    """
    @F.pandas_udf("boolean")
    def rejected(urls: pd.Series) -> pd.Series:
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for term in [*soft, *strict]:
            automaton.add_word(term, (term, limit if term in strict else 1))
        automaton.make_automaton()

        def judge(url: str | None) -> bool:
            url, weights = (url or "").lower(), {}
            for end, (term, weight) in automaton.iter(url):
                start = end + 1 - len(term)
                if not url[max(0, start - 1):start].isalnum() and not url[end + 1:end + 2].isalnum():
                    weights[term] = weight
            return sum(weights.values()) >= limit
        return urls.map(judge).astype(bool)
    return rejected


def _rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``page_id`` and ``url``.

    The longest of the few ``rules`` that fits decides, else the vocabulary. A null
    address or one without ``://`` has an empty host and path, which no rule fits.
    Other columns are dropped; repeated rows are judged each.
    """
    ship_package(pages.sparkSession)
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    parts = pages.select("page_id", "url", host.alias("host"),
                         F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"))
    by_terms = F.when(rejected_by_terms()(F.col("url")), "block").otherwise("allow")
    ruled = parts.withColumn("rule", _rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*(F.lit(x) for item in rules.items() for x in item))[F.col("rule")]
    return ruled.withColumn("verdict", F.coalesce(by_rule, by_terms))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(read_table(spark, folder, "pages")).drop("url")
