"""URL filter: explicit rules first, trust along links for the rest.

A rule names a host and a path; it covers the host's subdomains and every URL whose
path starts with its path. The longest rule that fits decides.

Pages without a rule get the verdict of their host. Hosts whose pages the rules mostly
allow are trusted seeds, hosts with blocked pages are distrusted ones, by their share.
Trust flows along links (whom trusted hosts link to), distrust against them (who links
to blocked hosts), both as personalised PageRank over the host graph. A host is blocked
when its distrust reaches ``BLOCK_SCORE`` and exceeds its trust. Unless the rules block
most of a host's pages, only distrust from other hosts counts against it: neither its own
seed nor what comes back of that through circles of links. To find what comes back, such
hosts are spread over ``GROUPS`` random groups and distrust is traced once per group, so
the work does not grow with the square of their number. A host's own group is left out;
of two such groupings the one that leaves more distrust counts, since a host rarely shares
both with another that distrusts it. Hosts that neither trust nor distrust reaches are
allowed.

A null URL, or one without ``://``, has an empty host and path, fits no rule and is
allowed. Repeated rows get a row each; null pages have no links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import attach, checkpointed, read, stored

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
DAMPING = 0.85
# A seed host has at least 1 - DAMPING; a host reached by half of a seed's links about half of that.
BLOCK_SCORE = 0.05
TOLERANCE = 1e-4
MAX_STEPS = 60
GROUPS = 64

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\shref\s*=\s*["']?\s*((?:https?:)?//[^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def best_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct of the longest fitting rule (size, rule, verdict), null without one."""
    fitting = [
        F.when(
            F.concat(F.lit("."), host).endswith("." + rule.partition("/")[0])
            & path.startswith("/" + rule.partition("/")[2]),
            F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule in rules
    ]
    return F.array_max(F.array(*fitting))


def host_links(pages: DataFrame) -> DataFrame:
    """Edges of the host graph: source, target and ``share``, the part of the
    source's links to other hosts that go there."""
    linked = F.regexp_extract_all("html", F.lit(LINK), F.lit(1))
    found = pages.select(F.col("host").alias("source"), F.explode(linked).alias("link")).select(
        "source", F.translate(F.regexp_extract("link", "//(.*)", 1), UPPER, LOWER).alias("target")
    )
    edges = stored(found.where("source != target").groupBy("source", "target").count(), "host-links")
    total = edges.groupBy("source").agg(F.sum("count").alias("total"))
    return edges.join(total, "source").select("source", "target", (F.col("count") / F.col("total")).alias("share"))


def propagated(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of ``kind`` trust along, distrust against the links.

    ``seeds`` has kind, origin, host and weight; scores of different origins stay apart.
    Steps repeat until no score moves by more than ``TOLERANCE``; each works on one row
    per origin and host or edge, never on pages.
    """
    back = edges.join(edges.groupBy("target").agg(F.sum("share").alias("total")), "target")
    routes = checkpointed(
        edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "share")
        .unionByName(
            back.select(
                F.lit("distrust").alias("kind"),
                F.col("target").alias("host"),
                F.col("source").alias("to"),
                (F.col("share") / F.col("total")).alias("share"),
            )
        )
    )
    key = ["kind", "origin", "host"]
    start = checkpointed(seeds.select(*key, (F.col("weight") * (1 - DAMPING)).alias("score")))
    scores = start
    for _ in range(MAX_STEPS):
        passed = scores.join(routes, ["kind", "host"]).select(
            "kind", "origin", F.col("to").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")
        )
        new = checkpointed(passed.unionByName(start).groupBy(*key).agg(F.sum("score").alias("score")))
        moved = (
            new.unionByName(scores.withColumn("score", -F.col("score")))
            .groupBy(*key)
            .agg(F.abs(F.sum("score")).alias("by"))
            .agg(F.max("by"))
            .first()[0]
        )
        scores = new
        if (moved or 0) < TOLERANCE:
            break
    return scores


def _group(grouping: int) -> Column:
    """Random group of a host, one of ``GROUPS`` in each grouping."""
    return F.concat_ws(":", F.lit(grouping), F.pmod(F.xxhash64("host", F.lit(grouping)), F.lit(GROUPS)))


def _share(verdict: str) -> Column:
    return F.avg(F.coalesce(F.col("best.verdict") == verdict, F.lit(False)).cast("double"))


def judged(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Verdict on every page: page_id, host, path, rule and verdict."""
    located = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = stored(
        located.select("page_id", "host", "path", best_rule(F.col("host"), F.col("path"), rules).alias("best")), "ruled-pages"
    )
    hosts = stored(
        ruled.groupBy("host").agg(F.count("*").alias("pages"), _share("allow").alias("allowed"), _share("block").alias("blocked")),
        "page-hosts",
    )
    seeds = (
        hosts.where("host != '' and allowed > 0.5")
        .selectExpr("'trust' as kind", "'' as origin", "host", "allowed as weight")
        .unionByName(
            hosts.where("host != '' and blocked > 0").selectExpr("'distrust' as kind", "'' as origin", "host", "blocked as weight")
        )
    )
    edges = host_links(located)
    scores = propagated(edges, seeds)
    by_host = scores.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0)).alias("distrust"),
    )
    bad = (F.col("distrust") >= BLOCK_SCORE) & (F.col("distrust") > F.col("trust"))
    # Without the seed itself; what comes back of it is only traced for hosts that would be blocked.
    seed = F.when(F.col("blocked") <= 0.5, F.col("blocked") * (1 - DAMPING)).otherwise(0)
    scored = checkpointed(hosts.join(by_host, "host", "left").withColumn("distrust", F.col("distrust") - seed))
    doubtful = scored.where(bad & (F.col("blocked") > 0) & (F.col("blocked") <= 0.5))
    seeds = doubtful.withColumn("origin", F.explode(F.array(_group(0), _group(1))))
    own = propagated(edges, seeds.selectExpr("'distrust' as kind", "origin", "host", "blocked as weight"))
    returned = own.join(seeds.select("host", "origin"), ["host", "origin"]).groupBy("host").agg(F.min("score").alias("own"))
    told = stored(
        scored.join(returned, "host", "left")
        .withColumn("distrust", F.col("distrust") - F.coalesce(F.col("own") - seed, F.lit(0)))
        .select("host", "pages", F.when(bad, "block").otherwise("allow").alias("host_verdict")),
        "host-verdicts",
    )
    return attach(ruled, told, ["host"], "pages").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", "host_verdict").alias("verdict")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL filter on every page."""
    return judged(read(spark, folder, "pages"))
