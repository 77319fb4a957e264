"""URL filtering with fixed host and path rules and mined token combinations.

Fixed rules judge the URLs they fit. Their verdicts label those URLs, and all
others count as counter-examples, so that a narrow fixed rule does not spread to
a whole language or domain. FP-growth finds which combinations of URL
tokens go with a verdict. The mined
rules that have enough support and confidence judge the URLs that no fixed rule
fits. They are looked up through an inverted index: a rule is filed under its
rarest token and tried only on URLs that hold it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stage
from quarry.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
#: Verdict where neither a fixed nor a mined rule fits.
DEFAULT_VERDICT = "allow"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    """Null if the URL is null or has no ``://``."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _fits(rule: Rule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)


def tokens_of(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens: host labels with their place from the end, path parts and
    query keys, digits written as ``0`` so that page numbers count as one token."""
    plain = lambda text: F.regexp_replace(text, "[0-9]+", "0")
    labels = F.transform(F.reverse(F.split(plain(host), "[.]")),
                         lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    parts = F.transform(F.split(plain(path), "/"), lambda x: F.concat(F.lit("path:"), x))
    keys = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]+)"), 1),
                       lambda x: F.concat(F.lit("query:"), x))
    return F.array_sort(F.array_distinct(F.concat(labels, parts, keys)))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (needs, verdict, confidence, support) from rows (tokens, verdict).

    Rows with a null verdict speak against every rule that fits them. A rule must
    also do better than the verdict's share of all rows.
    """
    label = F.concat(F.lit("verdict:"), F.coalesce("verdict", F.lit("")))
    baskets = labelled.select(F.array_append("tokens", label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.element_at("consequent", 1)
    return model.associationRules.where(verdict.rlike("^verdict:.") & (F.col("lift") > 1)).select(
        F.col("antecedent").alias("needs"), F.substring_index(verdict, ":", -1).alias("verdict"),
        "confidence", "support")


def match_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, verdict) for each distinct token set that a rule fits.

    The most confident rule wins, then the longest, then the best supported;
    what is still tied goes to the verdict that comes last in the alphabet.
    """
    sets = tokens.select("tokens").distinct()
    held = sets.select("tokens", F.explode("tokens").alias("token"))
    counts = held.groupBy("token").agg(F.count("*").alias("urls"))
    filed = (rules.withColumn("rule", F.monotonically_increasing_id())
             .select("*", F.explode("needs").alias("token")).join(counts, "token")
             .groupBy("rule").agg(F.min_by("token", F.struct("urls", "token")).alias("token"),
                                  *(F.first(c).alias(c) for c in rules.columns)))
    rank = F.struct("confidence", F.size("needs"), "support", "verdict")
    return (held.join(filed, "token").where(F.size(F.array_except("needs", "tokens")) == 0)
            .groupBy("tokens").agg(F.max_by("verdict", rank).alias("verdict")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    Of the fixed rules that fit, the longest wins. ``rule`` is null where none
    does, and the verdict is then the mined one, or DEFAULT_VERDICT. Null URLs
    and URLs without ``://`` have an empty host and path and are judged alike.
    Repeated rows are each judged; an empty table gives an empty result.
    """
    longest_first = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    pick = lambda value: F.coalesce(*(F.when(_fits(r), F.lit(value(r))) for r in longest_first))
    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = stage(parsed.select(
        "page_id", "host", "path", pick(lambda r: r.host + r.path).alias("rule"),
        pick(lambda r: r.verdict).alias("fixed"),
        tokens_of(F.col("host"), F.col("path"), F.col("url")).alias("tokens")), "judged-urls")
    fixed, rest = judged.where("fixed IS NOT NULL"), judged.where("fixed IS NULL")
    if fixed.isEmpty() or rest.isEmpty():
        mined = F.lit(None).cast("string")
    else:
        found = stage(match_rules(rest, stage(mine_rules(judged.select("tokens", F.col("fixed").alias("verdict"))),
                                              "url-rules")), "url-verdicts")
        judged, mined = judged.join(found, "tokens", "left"), F.col("verdict")
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("fixed", mined, F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
