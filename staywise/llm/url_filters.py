"""Which pages to fetch or keep, judged by their URL alone.

A list of known rules decides for the hosts and paths that it names. For all other
URLs, rules are mined from those decisions: FP-growth finds combinations of URL tokens
that go with one verdict, and a URL takes the verdict of the surest rule whose tokens
it has. An index from one token of each rule finds the rules of a URL.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A verdict (``allow`` or ``block``) on a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without host part."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; NULL when none does."""
    fitting = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{r.host}") & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: Column) -> Column:
    """The distinct parts of a URL: labels of the host, folders of the path and names of query fields.

    Numbers are written as ``0``, so that pages of one kind have a token in common.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    parts = [
        F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host "), x)),
        F.transform(F.split(url_path(url), "/"), lambda x: F.concat(F.lit("path "), F.regexp_replace(x, "[0-9]+", "0"))),
        F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query "), F.regexp_replace(x, "(?s)=.*", ""))),
    ]
    return F.array_distinct(F.filter(F.concat(*parts), lambda x: ~x.endswith(" ")))


def mine_url_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that go with a verdict in the ``labelled`` URLs (``url``, ``verdict``).

    ``min_support`` is the least share of labelled URLs that have the combination and its
    verdict, ``min_confidence`` the least share with the verdict among those that have the
    combination. Tokens that the same labelled URLs have are one to the miner, since each of them more would double
    the combinations, and any of them stands for all. Returns ``tokens`` (groups of tokens, of which a URL must have one
    each), ``verdict, confidence, support``; without labels, no rows.
    """
    marked = labelled.filter("url is not null and verdict is not null").select(url_tokens(F.col("url")).alias("tokens"), "url", "verdict")
    groups = _tokens_by_first(marked, min_support)
    first_of = F.from_json(F.lit(json.dumps({token: first for first, tokens in groups.items() for token in tokens})), "map<string,string>")
    firsts = F.array_compact(F.array_distinct(F.transform("tokens", lambda token: F.try_element_at(first_of, token))))
    items = marked.select(F.array_append(firsts, F.concat(F.lit("verdict "), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    verdict = F.col("consequent")[0]
    tokens_of = F.from_json(F.lit(json.dumps(groups)), "map<string,array<string>>")
    return rules.filter(verdict.startswith("verdict ")).select(
        F.transform("antecedent", lambda first: F.element_at(tokens_of, first)).alias("tokens"), F.substring(verdict, 9, 99).alias("verdict"), "confidence", "support"
    )


def _tokens_by_first(marked: DataFrame, min_support: float) -> dict[str, list[str]]:
    """Tokens of at least the least share of URLs, grouped by the URLs that have them, under the first of each group.

    There are no more of them than a URL has tokens on average, divided by ``min_support``.
    """
    least = marked.count() * min_support
    urls = F.sum(F.xxhash64("url").cast("decimal(20,0)")).alias("urls")
    counts = marked.select("url", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("count"), urls)
    groups = counts.filter(F.col("count") >= least).groupBy("count", "urls").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    return {row["tokens"][0]: row["tokens"] for row in groups.collect()}


def apply_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest mined rule for each distinct ``url`` that has a token of each of its groups.

    Rules are indexed by the group of their longest token. Of equally sure rules the one with more support
    decides, then the one with fewer groups. Returns ``url, verdict, tokens`` of the deciding rule.
    """
    by_length = F.array_sort(F.transform("tokens", lambda group: F.struct((-F.length(group[0])).alias("n"), group.alias("group"))))
    index = rules.withColumn("token", F.explode(by_length[0]["group"]))
    tokens = urls.select("url").filter("url is not null").distinct().withColumn("own", url_tokens(F.col("url")))
    found = tokens.withColumn("token", F.explode("own")).join(index, "token")
    found = found.filter(F.forall("tokens", lambda group: F.arrays_overlap(group, "own")))
    surest = F.struct("confidence", "support", (-F.size("tokens")).alias("n"), "verdict", "tokens")
    best = found.groupBy("url").agg(F.max(surest).alias("best"))
    return best.select("url", "best.verdict", "best.tokens")


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Judge the ``url`` of every page.

    Returns one row per row of ``pages``: ``page_id, host, path``, ``rule`` (the listed rule
    that fits, else NULL), ``verdict`` (its verdict, else that of the surest mined rule,
    else ``allow``) and ``mined`` (tokens of the mined rule when that decided). The URLs
    with a listed rule are the labels that rules are mined from. NULL and malformed URLs
    have an empty host and path.
    """
    url = F.col("url")
    judged = pages.select("page_id", url.cast("string").alias("url"))
    judged = judged.withColumns({"host": url_host(url), "path": url_path(url)})
    judged = judged.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    mined = mine_url_rules(judged.select("url", "listed.verdict"), min_support, min_confidence)
    others = apply_url_rules(judged.filter("listed is null"), mined)
    return judged.join(others.toDF("url", "other", "mined"), "url", "left").select(
        "page_id", "host", "path", "listed.rule",
        F.coalesce("listed.verdict", "other", F.lit("allow")).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("mined")).alias("mined"),
    )
