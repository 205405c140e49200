"""Allow and block rules for URLs, looked up by their rarest literal token.

A rule is written as in common filter lists: ``||host/path`` fits the host, all
its subdomains and every path that starts with the rule's; a pattern without
``||`` fits anywhere; ``*`` stands for any characters and ``^`` for a separator
or the end. No URL is tried against all rules: each rule is filed under the one
of its literal tokens that the fewest URLs contain, a URL's own tokens fetch the
rules to try, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import ascii_lower

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
TOKEN = "[a-z0-9]+"


class UrlRule(NamedTuple):
    action: str
    pattern: str


#: Rules on sites and their language sections; the longest that fits decides.
SITE_RULES = (
    UrlRule("allow", "||com/"),
    UrlRule("block", "||example.com/en/"),
    UrlRule("allow", "||www.example.com/en/"),
    UrlRule("block", "||net/es/"),
    UrlRule("block", "||net/fr/"),
)

#: Paths and hosts that rarely hold prose; they decide where no site rule fits.
CONTENT_RULES = tuple(
    UrlRule("block", pattern)
    for pattern in (
        "/ads/", "/adserver/", "/banner/", "/banners/", "/tracking/", "/pixel/", "/login^", "/signin^", "/signup^", "/register^",
        "/logout^", "/cart^", "/checkout^", "/basket^", "/wp-admin/", "/wp-login.php", "/cgi-bin/", "/search^", "/tag/*/page/",
        "/feed^", "/rss^", ".rss^", ".xml^", ".exe^", ".zip^", ".apk^", ".torrent^", "/torrent/", "/warez/", "/crack/", "/keygen/",
        "||casino.", ".casino/", "-casino-", "/casino/", "/poker/", "/slots/", "/betting/", "||bet365.", "/porn/", "||porn.",
        ".porn/", ".xxx/", ".sex/", ".adult/", "/escort/", "/viagra/", "/cialis/", "/payday-loan", "/replica-watches",
    )
)


def rule_regex(pattern: str) -> str:
    """The regular expression of a rule over host and path written together."""
    anchored = pattern.startswith("||")
    body = re.escape(pattern[2 * anchored :]).replace(r"\*", ".*").replace(r"\^", "(?:[^A-Za-z0-9_.%-]|$)")
    return f"(?s)^(?:[^/]*\\.)?{body}" if anchored else f"(?s){body}"


def rule_tokens(pattern: str) -> list[str]:
    """Tokens that every fitting URL has whole: runs with a fixed separator on both sides."""
    anchored = pattern.startswith("||")
    body = pattern[2 * anchored :].lower()
    return sorted({
        m[0]
        for m in re.finditer(TOKEN, body)
        if (body[m.start() - 1] != "*" if m.start() else anchored) and body[m.end() : m.end() + 1] not in ("", "*")
    })


def index_rules(urls: DataFrame, rules: Sequence[UrlRule], weight: int) -> DataFrame:
    """One row per rule under its rarest token in ``urls`` (column ``tokens``); "" where it has none.

    ``weight`` ranks this list against others: a higher one wins over any length.
    """
    spark = urls.sparkSession
    rows = [(r.pattern.removeprefix("||"), r.action, rule_regex(r.pattern), weight, t) for r in rules for t in rule_tokens(r.pattern) or [""]]
    listed = spark.createDataFrame(rows, "rule string, action string, regex string, weight int, token string")
    counts = urls.select(F.explode("tokens").alias("token")).join(F.broadcast(listed.select("token").distinct()), "token", "left_semi")
    counts = counts.groupBy("token").count()
    return (
        listed.join(counts, "token", "left")
        .groupBy("rule", "action", "regex", "weight")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
    )


def judge_urls(
    pages: DataFrame, site_rules: Sequence[UrlRule] = SITE_RULES, content_rules: Sequence[UrlRule] = CONTENT_RULES, default: str = "allow"
) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule, verdict, content_rule. The longest
    fitting site rule decides (of equal length, the later in text order), else
    the longest fitting content rule, else ``default``; ``rule`` names site
    rules only. A null URL and one without ``://`` have an empty host and path
    and get ``default``. Repeated URLs are judged once and repeated rows all
    returned; null or repeated page IDs do no harm, other columns are ignored.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = pages.select("url").distinct().select(
        "url", ascii_lower(F.regexp_extract("url", HOST, 1)).alias("host"), F.regexp_extract("url", PATH, 1).alias("path")
    )
    urls = urls.withColumn("place", F.concat("host", "path"))
    urls = urls.withColumn("tokens", F.array_distinct(F.concat(F.regexp_extract_all(ascii_lower("place"), F.lit(TOKEN), 0), F.array(F.lit("")))))
    index = index_rules(urls, site_rules, 1).unionByName(index_rules(urls, content_rules, 0))
    fits = urls.select("url", "place", F.explode("tokens").alias("token")).join(index, "token").where("place rlike regex")
    best = fits.groupBy("url").agg(F.max(F.struct("weight", F.length("rule").alias("length"), "rule", "action")).alias("best"))
    site = F.col("best.weight") == 1
    return pages.join(best, "url", "left").select(
        "page_id",
        ascii_lower(F.regexp_extract("url", HOST, 1)).alias("host"),
        F.regexp_extract("url", PATH, 1).alias("path"),
        F.when(site, F.col("best.rule")).alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
        F.when(~site, F.col("best.rule")).alias("content_rule"),
    )
