"""Judge page URLs by fixed rules first and by mined association rules where none fits.

Labelled pages are transactions: the tokens of their URL, plus one item for a bad label. FP-growth
finds frequent token combinations; those that imply the bad label with enough confidence and support
become blocking rules. Rules match through an inverted index from tokens to rules: a page that has as
many of a rule's tokens as the rule needs is blocked.

The number of combinations doubles with every token that goes along with the others. Two kinds of token can be
taken out beforehand without losing a rule: those that too few bad pages have, and all but one of the tokens that
occur on exactly the same labelled pages.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.common import ascii_lower, staged, table

# (host, path prefix, verdict). A rule holds for its host and every subdomain; the longest wins.
HOST_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
# A mined rule needs this share of the labelled pages and this share of bad ones among its matches.
SUPPORT, CONFIDENCE = 0.001, 0.8
BAD = "label:bad"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, lower-cased in A-Z; empty without one and for null."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path; numbers are left out, as they name single pages."""
    words = F.regexp_extract_all(F.concat_ws("/", host, ascii_lower(path)), F.lit(r"([\p{L}][\p{L}\p{N}_-]*)"))
    return F.array_distinct(words)


def host_rule(host: Column, path: Column, rules=HOST_RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None)
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def token_groups(known: DataFrame, least: float) -> DataFrame:
    """``token, item`` for the tokens of ``known(page_id, tokens, bad)`` that at least ``least`` bad pages have.

    Tokens on exactly the same pages share an item, the first of them: a rule that needs one of them is as frequent
    and telling as with any other or all of them.
    """
    same = [F.count("*").alias("n"), *(F.sum(F.xxhash64("page_id", F.lit(i)).cast("decimal(20,0)")).alias(f"h{i}") for i in (1, 2))]
    tokens = (known.select("page_id", "bad", F.explode("tokens").alias("token")).groupBy("token")
              .agg(*same, F.count_if("bad").alias("n_bad")).where(F.col("n_bad") >= least))
    first = tokens.groupBy("n", "h1", "h2").agg(F.min("token").alias("item"))
    return tokens.join(first, ["n", "h1", "h2"]).select("token", "item")


def mined_rules(pages: DataFrame, labels: DataFrame, support: float = SUPPORT,
                confidence: float = CONFIDENCE) -> DataFrame:
    """``rule_id, item, n_items, token``: the inverted index of blocking rules learnt from ``labels``.

    A rule fits a page that has a token of each of its ``n_items`` items. ``labels`` marks a page bad by
    ``quality`` 0 or ``toxic`` 1. Without labelled pages, or when no combination is frequent and telling enough,
    the index is empty.
    """
    bad = labels.groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad"))
    known = staged(pages.groupBy("page_id").agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("tokens"))
                   .join(bad, "page_id"), "labelled-urls")
    groups = staged(token_groups(known, support * known.count()), "url-tokens")
    items = (known.select("page_id", F.explode("tokens").alias("token")).join(groups, "token")
             .groupBy("page_id").agg(F.collect_set("item").alias("found")))
    found = F.coalesce("found", F.array().cast("array<string>"))
    baskets = known.join(items, "page_id", "left").select(F.when(F.col("bad"), F.array_append(found, BAD)).otherwise(found).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(staged(baskets, "url-items"))
    rules = model.associationRules.where(F.array_contains("consequent", BAD)).select(F.sort_array("antecedent").alias("items"))
    return staged(rules.select(F.xxhash64("items").alias("rule_id"), F.explode("items").alias("item"), F.size("items").alias("n_items"))
                  .join(groups, "item"), "url-rules")


def judge_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    ``rule`` and its verdict come from ``HOST_RULES``; where none fits, ``rule`` is null and mined rules
    decide (``block`` if one matches, else ``allow``). URLs that are null or lack ``://`` have an empty
    host and path and are allowed. Rows with equal ``page_id`` are judged by all their tokens together.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.withColumn("fixed", host_rule(F.col("host"), F.col("path"))).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path")))
    index = mined_rules(rows, labels)
    hits = (rows.where("fixed IS NULL").select("page_id", F.explode("tokens").alias("token")).distinct()
            .join(index, "token").groupBy("page_id", "rule_id", "n_items").agg(F.count_distinct("item").alias("n"))
            .where("n = n_items").select("page_id").distinct().withColumn("mined", F.lit(True)))
    mined = F.when(F.col("mined"), F.lit("block")).otherwise(F.lit("allow"))
    return rows.join(hits, "page_id", "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", mined).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    return judge_urls(table(spark, root, "pages"), table(spark, root, "labels"))
