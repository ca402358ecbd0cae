"""Block pages by rules mined from the words of labelled URLs.

FP-growth finds combinations of URL words that labelled pages share; those
that mostly mark unwanted pages become rules.  A rule is filed under its rarest
word, so a page is compared only with rules that share that word.  Rules given
by hand for a host and path come first.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, functions as F

from staylytics.llm.storage import materialise

_BLOCKED = "label:blocked"


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` (lower-cased) and ``path`` to every row; both empty without a URL or ``://``."""
    rest = pages.drop("host", "path").withColumn("rest", F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')"))
    return (rest.withColumn("host", F.expr("translate(regexp_extract(coalesce(rest, ''), '^[^/?#]*', 0), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"))
            .withColumn("path", F.expr("regexp_extract(substring(coalesce(rest, ''), length(host) + 1), '(?s)^[^?#]*', 0)")).drop("rest"))


def _words(pages: DataFrame) -> DataFrame:
    """Distinct words of each URL, without numbers, which name single pages."""
    return pages.select("page_id", F.expr(
        r"array_distinct(filter(split(lower(coalesce(url, '')), '[^a-z0-9]+'), w -> w <> '' AND NOT w RLIKE '^[0-9]+$'))").alias("words"))


def mine_rules(pages: DataFrame, labelled: DataFrame, support: float = 0.002, confidence: float = 0.6,
               least_pages: int = 20) -> DataFrame:
    """Mine rules from ``labelled`` (page_id, blocked): (words, rule_word, confidence, lift).

    ``support`` is the least share of labelled pages that must hold a rule's
    words and be blocked, and ``least_pages`` the least number of them, so that
    a few labels don't make rules; ``confidence`` is the least share of blocked pages
    among those that hold its words.  Pages without a label are ignored.
    """
    known = labelled.where("blocked IS NOT NULL").groupBy("page_id").agg(F.max("blocked").alias("blocked"))
    baskets = materialise(_words(pages).join(known, "page_id").select(
        F.expr(f"if(blocked, array_append(words, '{_BLOCKED}'), words)").alias("items")).where("size(items) > 0"), "baskets")
    share = min(1.0, max(support, least_pages / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_BLOCKED)))
    single = model.freqItemsets.where("size(items) = 1").selectExpr("items[0] AS word", "freq")
    placed = rules.select("antecedent", "confidence", "lift", F.explode("antecedent").alias("word")).join(single, "word")
    return (placed.groupBy("antecedent").agg(F.min_by("word", F.struct("freq", "word")).alias("rule_word"),
                                             F.first("confidence").alias("confidence"), F.first("lift").alias("lift"))
            .withColumnRenamed("antecedent", "words"))


def judge_urls(pages: DataFrame, labelled: DataFrame, given: list[tuple[str, str, str]]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    ``given`` lists (verdict, host, path): such a rule fits its host and all
    subdomains if the path starts with the rule's; the longest one that fits
    decides.  All other pages are blocked if a mined rule fits, else allowed.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    given rule, or null) and ``verdict``.  Rows that repeat a page_id with
    different URLs are judged together by the mined rules.
    """
    rules = materialise(mine_rules(pages, labelled), "rules")
    words = _words(pages)
    marked = (words.select("page_id", "words", F.explode("words").alias("rule_word"))
              .join(rules.selectExpr("words AS needed", "rule_word"), "rule_word")
              .where("size(array_except(needed, words)) = 0").select(F.col("page_id").alias("marked")).distinct())
    judged = split_url(pages.select("page_id", "url"))
    verdict, rule = F.lit(None).cast("string"), F.lit(None).cast("string")
    for wanted, host, path in sorted(given, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        verdict, rule = F.when(fits, wanted).otherwise(verdict), F.when(fits, host + path).otherwise(rule)
    return (judged.join(marked, F.col("page_id") == F.col("marked"), "left")
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("marked").isNotNull(), "block").otherwise("allow")).alias("verdict")))
