"""Judge urls by explicit rules, and urls without a rule by what the rules say of pages built alike.

The paths of each host form a tree of templates. At every depth, segments that many of the host's urls share are
branches of their own; all others (numbers, titles) are generalised into ``*``. Branches of one depth whose shares of
blocked urls can't be told apart statistically are merged, so that their evidence counts together. The urls that a rule
decides are the labelled ones. A template is rejected if its share of blocked labelled urls is high enough, smoothed
towards the same template on other hosts and that towards the share over all urls, so a few labels never decide alone.

Hosts and templates are counted by grouped aggregation; a host with any share of all urls is spread over many tasks.
A url that is null or has no ``://`` has an empty host and path and is judged like others of that host. Repeated rows
are judged alike and each keeps its row. Only the named columns of the input are read, whatever else it holds.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tradeloom._shipping import ship_by_value
from tradeloom.llm.joins import attach_facts
from tradeloom.session import cut_lineage


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Rules of the registered job, for language sections of hosts.
SECTION_RULES = (
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``, or null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _alike(blocked: int, labelled: int, other_blocked: int, other_labelled: int) -> bool:
    """Whether two shares of blocked urls pass for equal in a test of proportions at the 5 % level."""
    both = (blocked + other_blocked) / (labelled + other_labelled)
    spread = both * (1 - both) * (1 / labelled + 1 / other_labelled)
    return (blocked / labelled - other_blocked / other_labelled) ** 2 <= 3.84 * spread


@F.pandas_udf(MapType(StringType(), StringType()))
def _merged(branches: pd.Series) -> pd.Series:
    """The name of each segment's branch: its own, or those of all segments merged with it. Segments without labelled
    urls stay alone."""
    def names(segments) -> dict[str, str]:
        groups = []
        for s in sorted(segments, key=lambda s: (s["blocked"] / max(s["labelled"], 1), s["segment"])):
            if groups and s["labelled"] and groups[-1][2] and _alike(s["blocked"], s["labelled"], *groups[-1][1:]):
                members, blocked, labelled = groups[-1]
                groups[-1] = (members + [s["segment"]], blocked + s["blocked"], labelled + s["labelled"])
            else:
                groups.append(([s["segment"]], s["blocked"], s["labelled"]))
        return {segment: "|".join(sorted(members)) for members, _, _ in groups for segment in members}

    return branches.map(names)


def _branches(urls: DataFrame, min_uses: int, min_share: float) -> DataFrame:
    """(host, branches): for each depth and segment (``2/news``) that enough of the host's urls share, its branch."""
    segments = urls.select("host", "blocked", F.posexplode("segments").alias("depth", "segment"))
    counts = segments.groupBy("host", "depth", "segment").agg(
        F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked"))
    totals = segments.groupBy("host", "depth").agg(F.count("*").alias("total"))
    # No more than 1 / min_share segments of a host and depth pass, so each group below is small.
    shared = attach_facts(counts.filter(F.col("n") >= min_uses), totals, ["host", "depth"], F.col("segment")).filter(F.col("n") >= min_share * F.col("total"))
    merged = shared.groupBy("host", "depth").agg(_merged(F.collect_list(F.struct("segment", "labelled", "blocked"))).alias("names"))
    keyed = F.transform(F.map_entries("names"), lambda e: F.struct(F.concat_ws("/", F.col("depth"), e["key"]), e["value"]))
    return merged.groupBy("host").agg(F.map_from_entries(F.flatten(F.collect_list(keyed))).alias("branches"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ("page_id",), url: str = "url", min_uses: int = 5,
               min_share: float = 0.05, strength: float = 5.0, purity: float = 0.9) -> DataFrame:
    """(*keep, host, path, rule, verdict, template, blocked_share) for every row; the last two are null where a rule decides.

    A segment is a branch of its own if ``min_uses`` urls and a share of ``min_share`` at its depth have it. ``strength``
    is the number of labels that the evidence from elsewhere weighs; ``purity`` is the share of blocked urls from which
    a template is rejected.
    """
    parsed = pages.select(F.struct(*keep).alias("row"), host_of(url).alias("host"), path_of(url).alias("path"))
    decided = parsed.withColumn("_rule", longest_rule(rules))
    urls = decided.select(
        "row", "host", "path", "_rule.rule", "_rule.verdict", (F.col("_rule.verdict") == "block").alias("blocked"),
        F.filter(F.split("path", "/"), lambda s: s != "").alias("segments"))
    placed = attach_facts(urls, _branches(urls, min_uses, min_share), ["host"], F.col("path"))

    def template(generalised) -> Column:
        named = F.transform("segments", lambda s, depth: F.coalesce(generalised(F.concat_ws("/", depth, s), s), F.lit("*")))
        return F.concat(F.lit("/"), F.array_join(named, "/"))

    known = F.coalesce("branches", F.create_map().cast("map<string, string>"))
    placed = cut_lineage(placed.select(
        "row", "host", "path", "rule", "verdict", "blocked",
        template(lambda key, s: F.when(F.map_contains_key(known, key), s)).alias("template"),
        template(lambda key, s: F.try_element_at(known, key)).alias("branch")))

    counted = placed.groupBy("host", "branch", "template").agg(F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked"))
    everywhere = counted.groupBy("template").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    overall = counted.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("labelled")), F.lit(0.0)).alias("overall"))
    alike = Window.partitionBy("host", "branch")
    elsewhere = (F.col("all_blocked") - F.col("blocked") + strength * F.col("overall")) / (F.col("all_labelled") - F.col("labelled") + strength)
    share = (F.sum("blocked").over(alike) + strength * elsewhere) / (F.sum("labelled").over(alike) + strength)
    judged = attach_facts(counted, everywhere, ["template"], F.col("host")).join(F.broadcast(overall), F.lit(True)).select("host", "branch", "template", share.alias("share"))
    found = attach_facts(placed, judged, ["host", "branch", "template"], F.col("path"))
    by_method = F.when(F.col("share") >= purity, "block").otherwise("allow")
    unruled = F.col("rule").isNull()
    return found.select("row.*", "host", "path", "rule", F.coalesce("verdict", by_method).alias("verdict"),
                        F.when(unruled, F.col("branch")).alias("template"), F.when(unruled, F.col("share")).alias("blocked_share"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored page's url is allowed or blocked, by the rules for language sections."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SECTION_RULES)


ship_by_value(__name__)
