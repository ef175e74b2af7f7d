"""Allow and block verdicts for web pages, carried over to pages that redirect to each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
Rule = tuple[str, str]  # host and path start, verdict
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAG = r"(?is)<{tag}\s[^>]*{attribute}[^>]*>"


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host up to ``/``, ``?`` or ``#``, and the path up to ``?`` or ``#``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def _matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, with its verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """A url without scheme and fragment, its host in lower case: what servers redirect between http and https."""
    host, _ = _host_and_path(url)
    return F.when(host != "", F.concat(host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)))


def _targets(url: Column, html: Column) -> Column:
    """Addresses that a page names as its canonical one or sends its readers on to."""
    html = F.coalesce(html, F.lit(""))
    canonical = F.regexp_extract(html, _TAG.format(tag="link", attribute=r"rel\s*=\s*[\"']?canonical"), 0)
    refresh = F.regexp_extract(html, _TAG.format(tag="meta", attribute=r"http-equiv\s*=\s*[\"']?refresh"), 0)
    links = F.array(
        F.regexp_extract(canonical, r"(?i)href\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(refresh, r"(?i)url\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    origin = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return F.transform(links, lambda link: _address(F.when(link.startswith("//"), F.concat(F.lit("http:"), link)).when(link.startswith("/"), F.concat(origin, link)).otherwise(link)))


def judge_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` is a short list of ``(host/path start, verdict)``.  A rule fits its
    host and all hosts under it; the longest that fits decides.  A page without a
    rule follows the pages that it is the same as: those it is linked with, also
    through others, by a redirect or a canonical link.  It is allowed if one of
    them is allowed by a rule, else blocked if one is blocked, else allowed.
    Pages without a host are allowed.  Repeated rows are judged one by one.
    """
    url = pages["url"].cast("string")
    host, path = _host_and_path(url)
    judged = pages.select(pages["page_id"].alias("page_id"), host.alias("host"), path.alias("path"), _address(url).alias("address"), _targets(url, pages["html"].cast("string")).alias("targets"))
    judged = judged.withColumn("found", _matching_rule(F.col("host"), F.col("path"), rules))
    links = judged.select("address", F.explode("targets").alias("target")).where(F.col("target").isNotNull())
    groups = connected_components(links)
    # Pages that no other address is linked with form a group by address.
    named = judged.drop("targets").join(groups, judged["address"] == groups["node"], "left")
    named = named.withColumn("group", F.coalesce("component", "address"))
    ruled = named.where(F.col("found").isNotNull() & F.col("group").isNotNull())
    decided = ruled.groupBy("group").agg(F.min("found.verdict").alias("shared"))  # "allow" sorts before "block"
    verdict = F.coalesce("found.verdict", "shared", F.lit(ALLOW))
    return named.join(decided, "group", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
