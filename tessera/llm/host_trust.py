"""URL filter: explicit rules first, then trust and distrust spread over the link graph of hosts.

Trust starts at hosts whose pages the rules allow and follows links; distrust
starts at hosts whose pages the rules block and follows links backwards, to
those that link there. Both are personalised PageRank vectors over one weighted
edge per pair of hosts, so every round works on hosts, not pages. A host with
more distrust than trust is blocked; one that neither reaches is allowed.

Defined results: a null url, or one without ``://``, has an empty host and path,
fits no rule and is allowed; repeated pages are judged alike.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read, stored

#: The share of its trust that a host hands on; what is left after ROUNDS links is below half a percent.
DAMPING = 0.5
ROUNDS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Fits a host with its subdomains where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.coalesce(F.instr(url, "://"), F.lit(0)) > 0, F.substring_index(url, "://", 1))
    rest = F.substr(url, F.length(rest) + 4)
    part = lambda group: F.coalesce(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest fitting rule as a struct of ``size``, ``rule`` and ``verdict``; null if none fits."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and number of links ``n`` between different hosts, for (host, html) rows."""
    found = F.regexp_extract_all("html", F.lit("(?i)href\\s*=\\s*[\"']?[a-z]+://([^/?#\"'\\s>]+)"), F.lit(1))
    return (pages.filter("host != ''").select(F.col("host").alias("src"), F.explode(found).alias("dst"))
            .select("src", F.translate("dst", UPPER, LOWER).alias("dst")).filter("src != dst")
            .groupBy("src", "dst").agg(F.count("*").alias("n")))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: ``host``, ``score`` after ROUNDS steps from (host, seed) rows whose seeds sum to one."""
    out = links.groupBy("src").agg(F.sum("n").alias("total"))
    shares = stored(links.join(out, "src").select("src", "dst", (F.col("n") / F.col("total") * DAMPING).alias("share")))
    start = seeds.select("host", (F.col("seed") * (1 - DAMPING)).alias("score"))
    score = start
    if shares.isEmpty():
        return start
    for _ in range(ROUNDS):
        passed = shares.join(score, shares.src == score.host).select(F.col("dst").alias("host"), (F.col("share") * F.col("score")).alias("score"))
        score = passed.unionByName(start).groupBy("host").agg(F.sum("score").alias("score"))
    return score


def judge(pages: DataFrame, rules: list[UrlRule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, ``verdict``, and the host's ``trust`` and ``distrust``."""
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rows = rows.withColumn("best", longest_rule(F.col("host"), F.col("path"), rules))
    count = lambda verdict: F.count_if(F.col("best.verdict") == verdict)
    hosts = stored(rows.filter("host != ''").groupBy("host").agg(count("allow").alias("allow"), count("block").alias("block")))
    total = hosts.agg(F.sum("allow"), F.sum("block")).first()
    links = stored(host_links(rows))
    seeds = lambda name, n: hosts.filter(F.col(name) > 0).select("host", (F.col(name) / float(n or 1)).alias("seed"))
    trust = spread(links, seeds("allow", total[0])).withColumnRenamed("score", "trust")
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    distrust = spread(back, seeds("block", total[1])).withColumnRenamed("score", "distrust")
    scores = stored(trust.join(distrust, "host", "full"))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return (rows.drop("html").join(scores, "host", "left")
            .select("page_id", "host", "path", "best.rule",
                    F.coalesce("best.verdict", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
                    trust.alias("trust"), distrust.alias("distrust")))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge(read(spark, tables_dir, "pages"))
