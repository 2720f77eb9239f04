"""URL filtering by rules and, where no rule fits, by trust that spreads over links.

Pages that a rule allows make their host a trusted seed, pages that a rule
blocks a distrusted one; hosts known from links only are judged by the addresses
that the links name.  Trust follows the links between hosts (personalised
PageRank); distrust runs against them, to the hosts that link to bad ones.  A
host is blocked when its distrust exceeds its trust and more than a small share of
its links lead to blocked hosts, so one bad link among many does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.plans.workspace import work_dir

#: (host, path, verdict): a rule fits its host, all subdomains, and paths that begin with its path.
Rules = Sequence[tuple[str, str, str]]

DAMPING = 0.85
#: Steps between two looks at the change, and the summed change at which trust has settled.
STEPS, TOLERANCE = 6, 1e-4
#: A host is blocked for its links only if at least this share of them leads to blocked hosts, directly or by others.
BAD_SHARE = 0.1


def ascii_lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _rule(rules: Rules) -> Column:
    """The longest rule that fits host and path, as a struct of its text and verdict, else null."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.startswith(F.col("path"), F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def linked_addresses(pages: DataFrame) -> DataFrame:
    """(source, host, path, n) for every address on another host that pages of the host ``source`` link to."""
    address = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^"'\s>]+)"""), 1)
    written = pages.where("html LIKE '%//%'").select(F.col("host").alias("source"), F.explode(address).alias("address"))
    host, path = url_parts(F.concat(F.lit("://"), "address"))
    written = written.select("source", host.alias("host"), path.alias("path")).where("source <> host AND source <> '' AND host <> ''")
    return written.groupBy("source", "host", "path").agg(F.count("*").alias("n"))


def host_links(hosts: DataFrame, addresses: DataFrame) -> DataFrame:
    """(source, target, n) for every link between two of ``hosts`` (host).

    Besides hyperlinks, a host is linked both ways with its nearest parent
    domain among the hosts, as the same people run the two.
    """
    written = addresses.select("source", F.col("host").alias("target"), "n")
    domains = "transform(sequence(2, size(split(host, '[.]')) - 1), labels -> substring_index(host, '.', -labels))"
    parents = hosts.where("size(split(host, '[.]')) > 2").select(F.col("host").alias("child"), F.explode(F.expr(domains)).alias("parent"))
    parents = parents.join(hosts.withColumnRenamed("host", "parent"), "parent", "left_semi")
    parents = parents.groupBy("child").agg(F.max_by("parent", F.length("parent")).alias("parent"))
    related = parents.selectExpr("child AS source", "parent AS target", "1L AS n").unionByName(
        parents.selectExpr("parent AS source", "child AS target", "1L AS n")
    )
    links = written.unionByName(related).groupBy("source", "target").agg(F.sum("n").alias("n"))
    return links


def spread(links: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """(host, trust, distrust, bad_links) by PageRank over ``links`` (source, target, n), with working data in ``folder``.

    ``seeds`` (host, trusted, blocked) says where the walks start: trust follows
    the links and distrust runs against them.  ``bad_links`` is the chance that a
    reader who follows links from the host comes to a blocked page, giving up at
    each step as often as the walks of trust do; for seeds it is the blocked share
    of their judged pages.  Hosts that nothing reaches are left out.  The steps
    end when the values have settled and no new host is reached.
    """
    read = links.sparkSession.read.parquet
    ways = links.selectExpr("'trust' AS kind", "source AS host", "target", "n").unionByName(
        links.selectExpr("'distrust' AS kind", "target AS host", "source AS target", "n")
    )
    ways = ways.join(ways.groupBy("kind", "host").agg(F.sum("n").alias("whole")), ["kind", "host"])
    # The share of a host's links that lead to bad ones: a link weighs by the links of the host that has it.
    shares = ways.where("kind = 'trust'").selectExpr("'bad_links' AS kind", "target AS host", "host AS target", "n", "whole")
    shares = shares.join(seeds.selectExpr("host AS target"), "target", "left_anti")
    ways.unionByName(shares).write.parquet(f"{folder}/ways")
    start = seeds.selectExpr("host", "stack(2, 'trust', trusted, 'distrust', blocked) AS (kind, pages)").where("pages > 0")
    start = start.join(F.broadcast(start.groupBy("kind").agg(F.sum("pages").alias("whole"))), "kind").selectExpr("kind", "host", "pages / whole AS value")
    judged = seeds.where("blocked > 0").selectExpr("'bad_links' AS kind", "host", "blocked / (trusted + blocked) AS value")
    start = start.unionByName(judged)
    start.write.parquet(f"{folder}/0")
    ways, start = read(f"{folder}/ways"), read(f"{folder}/0")
    fresh = start.selectExpr("kind", "host", f"if(kind = 'bad_links', 1D, {1 - DAMPING}D) * value AS value")
    before, settled, steps = start, False, 0
    while not settled:
        state = before
        for _ in range(STEPS):
            moved = state.join(ways, ["kind", "host"]).selectExpr("kind", "target AS host", f"{DAMPING}D * value * n / whole AS value")
            state = moved.unionByName(fresh).groupBy("kind", "host").agg(F.sum("value").alias("value"))
        steps += STEPS
        state.write.parquet(f"{folder}/{steps}")
        state = read(f"{folder}/{steps}")
        changes = state.unionByName(before.selectExpr("kind", "host", "-value AS value")).groupBy("kind", "host")
        changes = changes.agg(F.abs(F.sum("value")).alias("change"), (F.count("*") == 1).alias("new"))
        # Trust and distrust add up to 1 over all hosts; shares of links stand for themselves.
        ranks, shares = (F.when(F.col("kind") != "bad_links", F.col("change")), F.when(F.col("kind") == "bad_links", F.col("change")))
        moving = F.greatest(F.coalesce(F.sum(ranks), F.lit(0.0)), F.coalesce(F.max(shares), F.lit(0.0)))
        settled = changes.agg((moving < TOLERANCE) & ~F.coalesce(F.max("new"), F.lit(False))).first()[0]
        before = state
    value = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)
    return state.groupBy("host").agg(value("trust"), value("distrust"), value("bad_links"))


def judge_urls(pages: DataFrame, rules: Rules, threshold: float = 1.0) -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url, html; other columns are ignored).

    Returns page_id, host, path, rule (the longest that fits, else null),
    verdict (``allow`` or ``block``), trust, distrust and bad_links.  Without a
    rule, a page is blocked when the distrust of its host exceeds ``threshold``
    times its trust and ``bad_links`` is BAD_SHARE or more, so pages that no link
    connects with a blocked one are allowed.  An empty table gives an empty result.
    A null url, or one without ``://``, has an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    folder = work_dir(pages.sparkSession, "link-trust")
    read = pages.sparkSession.read.parquet
    linked_addresses(parted).write.parquet(f"{folder}/addresses")
    addresses = read(f"{folder}/addresses")
    crawled = parted.where("host <> ''").select("host").distinct()
    host_links(crawled.union(addresses.select("host")).distinct(), addresses).write.parquet(f"{folder}/links")
    judged = parted.select("page_id", "host", "path", _rule(rules).alias("found")).select("page_id", "host", "path", "found.*")
    others = addresses.select("host", "path").distinct().join(crawled, "host", "left_anti").select("host", _rule(rules).alias("found"))
    ruled = judged.select("host", "rule", "verdict").unionByName(others.select("host", "found.*"))
    ruled.where("rule IS NOT NULL AND host <> ''").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").alias("trusted"), F.count_if(F.col("verdict") == "block").alias("blocked")
    ).write.parquet(f"{folder}/seeds")
    scores = spread(read(f"{folder}/links"), read(f"{folder}/seeds"), f"{folder}/steps")
    distrusted = (F.col("distrust") > threshold * F.col("trust")) & (F.col("bad_links") >= BAD_SHARE)
    by_links = F.when(distrusted, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_links).alias("verdict"), "trust", "distrust", "bad_links"
    )
