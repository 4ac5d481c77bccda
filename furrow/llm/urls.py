"""URL filtering by a rule list and by association rules mined from the URLs it judges.

Everything here is built-in column functions and Spark's FP-growth. URLs that a rule of the list
judges are the labelled examples: FP-growth finds token combinations that go with blocked ones, and
rules that are frequent and confident enough judge the URLs on which the list is silent.

Where the list can only block, every word goes with blocked URLs, whatever it means. Blocked URLs are
therefore examples only on hosts for which the list has an allow rule too, and the words of the list's
own rules are left out. So are the folders down to the depth of the list's paths: if the list allows only
/en/, that says nothing about pages in /es/ elsewhere.

The number of frequent combinations doubles with every word that a frequent URL adds. Words that occur in
exactly the same examples are therefore mined as one, and a rule with them asks for all of them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.storage import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.9
# How many standard errors a rule's confidence must lie above what chance gives.
STANDARD_ERRORS = 3.0
_BLOCKED = "=blocked"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, in lower case, or ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end, or ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def on_host(rule: Rule, host: Column) -> Column:
    return (host == rule.host) | host.endswith("." + rule.host)


def judged_by(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """`rule` (host and path) and `verdict` of the longest rule that fits, else NULL."""

    def fits(r: Rule) -> Column:
        return on_host(r, host) & path.startswith(r.path)

    best = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        best = F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(best)
    return best


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of a URL's host and path; numbers are left out."""
    words = F.split(F.concat(host, F.lit("/"), F.translate(path, _UPPER, _LOWER)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: w.rlike(r"\p{L}")))


def may_be_allowed(rules: Sequence[Rule], host: Column) -> Column:
    """True for hosts on which some rule of the list allows pages."""
    found = F.lit(False)
    for r in rules:
        if r.verdict == "allow":
            found = found | on_host(r, host)
    return found


def named_tokens(rules: Sequence[Rule]) -> list[str]:
    """The words of the list's own hosts and paths, as `url_tokens` has them."""
    return sorted({w for r in rules for w in re.split(r"[\W_]+", f"{r.host}/{r.path}".lower()) if w})


def below_rules(rules: Sequence[Rule], path: Column) -> Column:
    """What follows the folders that the deepest path of the list could name."""
    depth = max((len([f for f in r.path.split("/") if f]) for r in rules), default=0)
    return F.regexp_replace(path, rf"\A(/+[^/]*){{0,{depth}}}", "")


def words_as_one(sets: DataFrame, least: float) -> DataFrame:
    """`tokens` and `items` of every row of `sets`, which has distinct `tokens` and their number `n`. An
    item is all the words, joined by blanks, that occur in the same rows, `least` times or more in all."""
    each = sets.select("tokens", "n", F.xxhash64("tokens").alias("set"), F.explode("tokens").alias("token"))
    where = each.groupBy("token").agg(F.sum("n").alias("n"), F.count("*").alias("n_sets"), F.bit_xor("set").alias("sets")).where(F.col("n") >= least)
    items = where.groupBy("n", "n_sets", "sets").agg(F.array_sort(F.collect_list("token")).alias("words"))
    named = items.select(F.array_join("words", " ").alias("item"), F.col("words")[0].alias("token"))
    return each.join(named, "token").groupBy("tokens").agg(F.collect_list("item").alias("items"))


def lower_bound(share: Column, n: Column) -> Column:
    """The smallest true share (Wilson score) that fits `share` of `n` examples."""
    z = STANDARD_ERRORS
    return (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def mine_block_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that go with blocked URLs, from `tokens` and `blocked`.

    Columns: `tokens`, `confidence`, `support`, `anchor` (the token by which the rule is looked up).
    The lower bound of a rule's confidence must exceed one half and the share of blocked URLs, so that
    a few chance hits make no rule.
    A combination that contains a shorter rule says nothing new and is left out.
    """
    spark = labelled.sparkSession
    n, n_blocked = labelled.agg(F.count("*"), F.count_if("blocked")).first()
    if not n:
        return spark.createDataFrame([], "tokens array<string>, confidence double, support double, anchor string")
    items = words_as_one(labelled.groupBy("tokens").agg(F.count("*").alias("n")), min_support * n)
    known = labelled.join(items, "tokens", "left").select("blocked", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    baskets = materialize(known.select(F.when(F.col("blocked"), F.array_append("items", F.lit(_BLOCKED))).otherwise(F.col("items")).alias("items")), "url-baskets")
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    sure = lower_bound(F.col("confidence"), F.col("support") * n / F.col("confidence"))
    words = F.array_sort(F.flatten(F.transform("antecedent", lambda item: F.split(item, " "))))
    rules = materialize(
        found.where(F.array_contains("consequent", _BLOCKED) & (sure > max(0.5, n_blocked / n))).select(words.alias("tokens"), "confidence", "support"), "url-rules"
    )
    short = rules.select(F.col("tokens").alias("inner"))
    extended = rules.select("tokens", F.explode("tokens").alias("token")).join(short.select("inner", F.explode("inner").alias("token")), "token")
    wider = extended.where((F.size("inner") < F.size("tokens")) & (F.size(F.array_except("inner", "tokens")) == 0)).select("tokens").distinct()
    return materialize(rules.join(wider, "tokens", "left_anti").withColumn("anchor", F.col("tokens")[0]), "url-rules")


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url",
    min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict` and `mined_rule` of every row of `pages`.

    The longest fitting rule of the list decides, else the mined rule with the highest confidence
    (its tokens are in `mined_rule`), else the URL is allowed. A URL that is NULL or has no `://`
    has an empty host and path, fits no rule and is allowed. Repeated rows and NULL ids are kept.
    Other columns are not read; an empty table gives an empty result.
    """
    host, path = F.col("host"), F.col("path")
    parsed = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = materialize(parsed.withColumn("by", judged_by(rules, host, path)).withColumn("tokens", url_tokens(host, path)), "url-judged")
    blocked = F.col("by.verdict") == "block"
    examples = judged.where(F.col("by").isNotNull() & (~blocked | may_be_allowed(rules, host)))
    telling = F.array_except(url_tokens(host, below_rules(rules, path)), F.array(*map(F.lit, named_tokens(rules))).cast("array<string>"))
    mined = mine_block_rules(examples.select(telling.alias("tokens"), blocked.alias("blocked")), min_support, min_confidence)
    index = mined.select("anchor", F.col("tokens").alias("needed"), "confidence")
    open_sets = judged.where("by is null").select("tokens").distinct()
    matched = (
        open_sets.select("tokens", F.explode("tokens").alias("anchor")).join(index, "anchor")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens").agg(F.max(F.struct("confidence", "needed"))["needed"].alias("needed"))
    )
    return judged.join(matched, "tokens", "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", F.when(F.col("needed").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        F.when(F.col("by").isNull(), F.array_join("needed", " ")).alias("mined_rule"),
    )
