"""Allowing and blocking URLs: by a list of host and path rules, and by rules mined from what the list decides.

URLs that the list decides are labelled examples. FP-growth finds the combinations of URL tokens that are frequent among them,
and association rules keep those that nearly always go with one verdict. Each mined rule is filed under its rarest token, so
that the remaining URLs meet only the rules that share it. Only built-in functions are used. URLs are first reduced to their
distinct sets of tokens, so a host of any size is looked up once for each kind of URL that it has.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molspark.functions.store import stored

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both are empty without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.substr(rest, F.length(host) + 1)


def listed(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest of a short list of rules (verdict, host, path) that fits; else null.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    longest = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, h, p in longest])


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Host labels, path words and parameter names, each once and marked with its kind; numbers are left out."""
    parameters = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), "&")
    kinds = [
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(F.split(path, r"[/.]"), lambda x: F.concat(F.lit("path:"), x)),
        F.transform(parameters, lambda x: F.concat(F.lit("parameter:"), F.substring_index(x, "=", 1))),
    ]
    return F.array_sort(F.array_distinct(F.filter(F.concat(*kinds), lambda x: ~x.rlike(r":\d*$"))))


def mined_rules(examples: DataFrame, support: float, confidence: float) -> DataFrame:
    """(token, tokens, verdict, confidence, support) from examples (tokens, verdict); `token` is the rarest of `tokens`."""
    verdict = lambda value: F.concat(F.lit("verdict:"), value)
    baskets = examples.select(F.array_append("tokens", verdict(F.col("verdict"))).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    filed = rules.select(F.explode("antecedent").alias("token"), "antecedent", "consequent", "confidence", "support").join(single, "token")
    return filed.groupBy(F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support").agg(
        F.min_by("token", F.struct("freq", "token")).alias("token")
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id: str = "page_id", url: str = "url", support: float = 0.005, confidence: float = 0.9) -> DataFrame:
    """(id, host, path, rule, verdict) for each row.

    `rule` is the listed rule that decided, like `net/`, else null. Other URLs get the verdict of the surest mined rule whose
    tokens they have (then of the most frequent one, then of the longest), and are allowed if there is none. A mined rule holds
    for at least `support` of the listed URLs, and for `confidence` of those that have its tokens.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.select("id", "host", "path", url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"), listed(F.col("host"), F.col("path"), rules).alias("listed"))
    judged = stored(judged.select("id", "host", "path", "tokens", "listed.rule", "listed.verdict"))

    mined = mined_rules(judged.where("verdict is not null"), support, confidence)
    open_kinds = judged.where("verdict is null").select("tokens").distinct()
    met = open_kinds.select("tokens", F.explode("tokens").alias("token")).join(mined.withColumnRenamed("tokens", "needed"), "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    verdicts = met.groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", "support", F.size("needed"), "verdict")).alias("mined"))
    return judged.join(verdicts, "tokens", "left").select(
        F.col("id").alias(id), "host", "path", "rule", F.coalesce("verdict", F.when(F.col("rule").isNull(), F.col("mined")), F.lit(ALLOW)).alias("verdict")
    )
