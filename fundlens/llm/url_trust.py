"""URL filtering by rules, and by trust that spreads over the links between hosts.

Hosts that rules allow give trust to the hosts they link to; hosts that rules block
give distrust to the hosts that link to them.  Both are personalised PageRank over the
host graph, distrust on its reverse.  A URL that no rule fits is judged by its host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import LOWER, UPPER
from fundlens.sources.storage import stored

#: Share of rank that follows links, and the sum of changes at which ranks have settled.
DAMPING, SETTLED = 0.85, 1e-6
#: A host is blocked when distrust is more than this share of its trust and distrust.
BLOCKED_SHARE = 0.5


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """From the first '://' to '/', '?', '#' or the end, lower-cased; '' for null or no '://'."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; '' for null or no '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) URLs of the absolute links in each page's html."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?(https?://[^"'\s>]+)"""), F.lit(1))
    return pages.select(F.col("url").alias("source"), F.explode(links).alias("target"))


def host_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) for every host that either reaches.

    ``seeds`` has (host, trust, distrust) weights, ``links`` (source, target) URLs.
    Links within a host and those without one are ignored.  Rounds go on until the ranks
    have settled, which takes 90 at most, as each changes 0.85 of what the last one did.  Each
    is stored, so a lost executor repeats one round at most, and busy hosts are split between tasks.
    """
    pairs = (
        links.select(host_of(F.col("source")).alias("a"), host_of(F.col("target")).alias("b"))
        .where((F.col("a") != F.col("b")) & (F.col("a") != "") & (F.col("b") != ""))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = stored(pairs, "url_trust")
    ways = pairs.select(F.lit("trust").alias("kind"), "a", "b", "n").unionByName(
        pairs.select(F.lit("distrust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b"), "n")
    )
    out = stored(ways.groupBy("kind", "a").agg(F.sum("n").alias("all")), "url_trust")
    edges = stored(
        ways.join(out, ["kind", "a"]).select(
            F.concat_ws(" ", "kind", "a").alias("from"),
            F.concat_ws(" ", "kind", "b").alias("node"),
            (F.col("n") / F.col("all")).alias("share"),
        ),
        "url_trust",
    )
    weights = seeds.select(F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, weight)"), "host").where("weight > 0")
    total = weights.groupBy("kind").agg(F.sum("weight").alias("sum"))
    start = stored(
        weights.join(F.broadcast(total), "kind")  # two rows
        .select(F.concat_ws(" ", "kind", "host").alias("node"), (F.col("weight") / F.col("sum")).alias("rank")),
        "url_trust",
    )
    ranks = start
    given = start.select("node", (F.col("rank") * (1 - DAMPING)).alias("rank"))
    change = 1.0
    while change > SETTLED:
        flow = edges.join(ranks.select(F.col("node").alias("from"), "rank"), "from").select(
            "node", (F.col("rank") * F.col("share") * DAMPING).alias("rank")
        )
        before = ranks.select("node", F.lit(0.0).alias("rank"), F.col("rank").alias("before"))
        parts = flow.unionByName(given).withColumn("before", F.lit(0.0)).unionByName(before)
        ranks = stored(parts.groupBy("node").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")), "url_trust")
        change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0] or 0.0
    part = F.split("node", " ", 2)
    rank = {kind: F.sum(F.when(part[0] == kind, F.col("rank"))) for kind in ("trust", "distrust")}
    return ranks.groupBy(part[1].alias("host")).agg(*(F.coalesce(r, F.lit(0.0)).alias(k) for k, r in rank.items()))


def judge(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for each page's URL.

    The longest rule that fits decides; ``rule`` is null where none does, and the host's
    trust and distrust decide then.  Hosts that neither reaches, and pages without a
    host, are allowed.  Repeated rows give repeated results; other columns are ignored.
    """
    ordered = sorted(rules, key=lambda r: len(r.host) + len(r.path), reverse=True)
    rule = F.coalesce(*(F.when(r.fits(), F.lit(r.host + r.path)) for r in ordered))
    ruled = F.coalesce(*(F.when(r.fits(), F.lit(r.verdict)) for r in ordered))
    judged = stored(
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).select(
            "*", rule.alias("rule"), ruled.alias("ruled")
        ),
        "url_trust",
    )
    seeds = judged.where(F.col("ruled").isNotNull() & (F.col("host") != "")).groupBy("host").agg(
        F.count(F.when(F.col("ruled") == "allow", 1)).alias("trust"),
        F.count(F.when(F.col("ruled") == "block", 1)).alias("distrust"),
    )
    trust = stored(host_trust(seeds, links), "url_trust")
    blocked = F.col("distrust") > BLOCKED_SHARE * (F.col("trust") + F.col("distrust"))
    return judged.join(trust, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
