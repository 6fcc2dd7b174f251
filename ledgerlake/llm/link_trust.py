"""URL filtering by host and path rules, and by trust and distrust spread over the link graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.spread import join_spread
from ledgerlake.session import checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOISE = 0.001  # differences of scores below this come from rounding and from where the rounds end
HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in ASCII lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def covers(rule_host: str, host: Column) -> Column:
    return (host == rule_host) | host.endswith("." + rule_host)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and starts the path; else null."""
    fits = [F.when(covers(rule.partition("/")[0], host) & path.startswith("/" + rule.partition("/")[2]), F.lit(rule))
            for rule in sorted(rules, key=lambda r: (-len(r), r))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_edges(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per pair of linked hosts: ``src``, ``dst`` and the number of links. Links within a host are left out."""
    links = pages.select(host_of(url_col).alias("src"),
                         F.explode(F.regexp_extract_all(F.col(html_col), F.lit(HREF), F.lit(1))).alias("link"))
    return (links.filter(F.col("link").contains("://")).select("src", host_of("link").alias("dst"))
            .filter("src != '' and dst != '' and src != dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))


def verdict_of(rule: Column, rules: dict[str, str]) -> Column:
    """What ``rules`` says for a rule's text; null for null."""
    return reduce(lambda e, r: e.when(rule == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))


def spread_trust(seeds: DataFrame, edges: DataFrame, damping: float = 0.85,
                 tolerance: float = 1e-4) -> DataFrame:
    """Trust and distrust of every host in ``seeds`` (``host``, ``trusted``, ``blocked``: seed weights from 0 to 1).

    A personalised PageRank starts at trusted hosts and follows links, and
    another starts at all hosts alike.  Trust is the share of the first in what
    a host's incoming links bring it, times ``damping``; a full seed has 1.
    Distrust is the chance that a walk along a host's own links, which goes on
    with ``damping`` at each host, comes to a blocked one.  Both lie between 0
    and 1, however many hosts link to this one or to the same blocked host.
    The rounds end when no host changes by more than ``tolerance``;
    ``damping``, below 1, shrinks what moves in each.
    """
    total = edges.groupBy("src").agg(F.sum("links").alias("total"))
    shares = edges.join(total, "src").withColumn("share", F.col("links") / F.col("total"))

    def along(source: str, target: str, kind: str) -> DataFrame:
        return shares.select(F.col(source).alias("host"), F.col(target).alias("to"), F.lit(kind).alias("kind"), "share")

    scores = checkpoint(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trusted"), F.lit("rank"), F.lit(1.0), F.lit("distrust"), F.col("blocked"))).alias("kind", "seed"))
        .withColumn("score", F.col("seed")))
    flows = checkpoint(along("src", "dst", "trust").unionByName(along("src", "dst", "rank"))
                       .unionByName(along("dst", "src", "distrust")))
    takes = F.when(F.col("kind") == "distrust", 1 - F.col("seed")).otherwise(1.0)
    if not flows.isEmpty():
        while True:
            given = (scores.filter("score > 0").join(flows, ["host", "kind"])
                     .groupBy(F.col("to").alias("host"), "kind")
                     .agg((F.sum(F.col("score") * F.col("share")) * damping).alias("given")))
            after = checkpoint(scores.join(given, ["host", "kind"], "left").select(
                "host", "kind", "seed", (F.col("seed") + takes * F.coalesce("given", F.lit(0.0))).alias("score"),
                F.col("score").alias("before")))
            moved = after.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
            scores = after.drop("before")
            if moved is None or moved <= tolerance:
                break

    def of(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("kind") == kind, value))

    seed, score = F.col("seed"), F.col("score")
    brought = F.coalesce(F.try_divide(of("trust", score - seed), of("rank", score - seed)), F.lit(0.0))
    own = of("trust", seed)
    return scores.groupBy("host").agg((own + (1 - own) * damping * brought).alias("trust"), of("distrust", score).alias("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", threshold: float = 0.5) -> DataFrame:
    """Allow or block every page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; a rule fits its
    host and all subdomains where the path starts with the rule's, and the
    longest decides.  The share of a host's pages that rules allow or block
    makes it a seed of trust or distrust (:func:`spread_trust`).  A page that
    no rule fits is blocked when its host's distrust is over ``threshold``
    and not below its trust, and allowed otherwise.

    A null url, or one without ``://``, has an empty host and path, fits no
    rule and is allowed.  Null html has no links.  Repeated rows each give a
    row.  Extra columns are ignored, and an empty table gives an empty result.
    """
    rows = (pages.select(F.col(id_col), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
            .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)))
    edges = checkpoint(host_edges(pages, url_col, html_col))
    linked = edges.select(F.explode(F.array("src", "dst")).alias("host")).distinct().select(
        "host", longest_rule(F.col("host"), F.lit("/"), rules).alias("rule"), F.lit(0).alias("own"))
    ruled = (rows.filter("host != ''").select("host", "rule", F.lit(1).alias("own")).unionByName(linked)
             .withColumn("says", verdict_of(F.col("rule"), rules)))
    own, there = F.sum("own"), F.count(F.lit(1))

    def share(verdict: str) -> Column:
        said = F.coalesce((F.col("says") == verdict).cast("int"), F.lit(0))
        return F.when(own > 0, F.sum(said * F.col("own")) / own).otherwise(F.sum(said) / there)

    scores = checkpoint(spread_trust(ruled.groupBy("host").agg(
        share("allow").alias("trusted"), share("block").alias("blocked")), edges))
    judged = join_spread(rows.withColumn("_row", F.struct(id_col, "path")), scores, ["host"], "_row")
    by_graph = F.when((F.col("distrust") > threshold) & (F.col("distrust") > F.col("trust") - NOISE), "block").otherwise("allow")
    return judged.select(id_col, "host", "path", "rule",
                         F.coalesce(verdict_of(F.col("rule"), rules), by_graph).alias("verdict"),
                         F.coalesce("trust", F.lit(0.0)).alias("trust"),
                         F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
