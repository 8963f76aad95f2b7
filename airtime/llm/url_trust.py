"""URL filter: fixed rules, and for all other hosts trust that flows along links.

Hosts whose pages the rules allow are trusted seeds, and those whose pages
they block are blocked seeds.  Trust is a personalised PageRank from the
trusted seeds along links between hosts; distrust is one from the blocked
seeds against the links, since who links to a bad host is suspect.  A host is
blocked when its distrust outweighs its trust.

Links are added up per pair of hosts before anything else, so a host with
very many pages is one node with weighted edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.plans.workspace import ensure_checkpoint_dir

#: (verdict, host and path prefix); the longest rule that fits wins.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: Share of rank that follows links; the rest returns to the seeds.
DAMPING = 0.85
#: Ranks are settled when a round moves less than this share of them.
TOLERANCE = 0.001
#: A host is blocked when its distrust exceeds this many times its trust.
RATIO = 2.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased (A-Z) host and the path; both empty for a null or a url without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    return (
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""

    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)

    ordered = sorted(rules, key=lambda r: (-len(r[1]), r[0] != "block"))
    none = F.lit(None).cast("string")
    return tuple(F.coalesce(none, *(F.when(fits(r[1]), F.lit(r[k])) for r in ordered)) for k in (1, 0))


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) urls of the absolute links in the pages' HTML."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([a-z]+://[^"'\s>]+)"""), F.lit(1))
    return pages.select(F.col("url").alias("source"), F.explode(links).alias("target"))


def host_ranks(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) from weighted ``edges`` (source, target, n)
    between hosts and ``seeds`` (host, allowed, blocked), which name every host."""
    ensure_checkpoint_dir(edges.sparkSession)
    forward = edges.select(F.lit("trust").alias("kind"), "source", "target", "n")
    backward = edges.select(F.lit("distrust"), "target", "source", "n")
    flows = forward.union(backward)
    total = flows.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    flows = flows.join(total, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("total")).alias("share")).checkpoint()

    sums = seeds.agg(F.sum("allowed"), F.sum("blocked")).first()
    weight = lambda column, total: (F.col(column) / F.lit(float(total or 1))).alias("seed")
    nodes = (
        seeds.select(F.lit("trust").alias("kind"), "host", weight("allowed", sums[0]))
        .union(seeds.select(F.lit("distrust"), "host", weight("blocked", sums[1])))
        .checkpoint()
    )
    ranks = nodes.withColumns({"arrived": F.lit(0.0), "rank": F.col("seed")})
    while True:
        arrived = (
            ranks.where("rank > 0")
            .join(flows, (ranks["kind"] == flows["kind"]) & (ranks["host"] == flows["source"]))
            .groupBy(flows["kind"], F.col("target").alias("host"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("now"))
        )
        moved = (
            ranks.join(arrived, ["kind", "host"], "left")
            .select("kind", "host", "seed", F.col("arrived").alias("before"), F.coalesce("now", F.lit(0.0)).alias("arrived"))
            .checkpoint()
        )
        # What did not arrive anywhere returns to the seeds.
        stats = moved.groupBy("kind").agg(F.sum("arrived").alias("sum"), F.sum(F.abs(F.col("arrived") - F.col("before"))).alias("change")).collect()
        back = F.lit(0.0)
        for row in stats:
            back = F.when(F.col("kind") == row["kind"], 1 - DAMPING * row["sum"]).otherwise(back)
        ranks = moved.select("kind", "host", "seed", "arrived", (DAMPING * F.col("arrived") + back * F.col("seed")).alias("rank"))
        if all(row["change"] <= TOLERANCE for row in stats):
            of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
            return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judged_pages(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every page.

    ``links`` has ``source`` and ``target`` urls; those without a host and
    those within a host are ignored.  A page without a host, or whose host no
    rank reaches, is allowed unless a rule blocks it.  ``rules`` become part
    of the query, so they should be hundreds at most.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "ruled": verdict})
    count = lambda verdict: F.count(F.when(F.col("ruled") == verdict, 1))
    seeds = parsed.where("host != ''").groupBy("host").agg(count("allow").alias("allowed"), count("block").alias("blocked"))
    edges = (
        links.select(host_and_path(F.col("source"))[0].alias("source"), host_and_path(F.col("target"))[0].alias("target"))
        .where("source != '' AND target != '' AND source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("n"))
    )
    suspect = F.col("distrust") > RATIO * F.col("trust")
    return parsed.join(host_ranks(edges, seeds), "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
