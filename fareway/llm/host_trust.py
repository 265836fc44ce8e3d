"""Verdicts on urls by rules and, where no rule fits, by the company a host keeps.

Trust spreads along links: what trusted hosts link to is likely fine. Distrust
spreads against them: a host that links to blocked ones is likely bad. Both are
personalised PageRanks over the graph of hosts, restarted at the hosts with pages
that the rules settle: trust by the share of a host's pages that are allowed,
distrust by the share that are blocked. A host is blocked when it has more distrust than trust.

Only DataFrame functions are used; links are added up per pair of hosts before
they are joined.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.workspace import Workspace

#: Share of its score that a host passes on, and the change relative to a host's own score below which it counts as settled.
DAMPING, TOLERANCE = 0.85, 1e-6
#: Hosts and paths of rules that are sent whole to every executor, in characters.
BROADCAST_CHARACTERS = 50_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.\-]*:)?//([^/?#"'\s>]+)"""

_RULE = "struct<length int, rule string, verdict string, path string>"


@dataclass(frozen=True)
class UrlRule:
    """A verdict, allow or block, on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a url without its query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(urls: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``urls (host, path, ...)`` with the longest ``rule`` that fits and what it says, ``ruled``; of equally long ones, the last in the alphabet.

    Rules for hosts of ``n`` labels are looked up by a url's last ``n`` labels,
    and urls stay where they are read. Only rules of more than
    ``BROADCAST_CHARACTERS`` are joined as a table that Spark may shuffle.
    """
    small = sum(len(r.host + r.path) for r in rules) <= BROADCAST_CHARACTERS
    by_host = defaultdict(list)
    for r in rules:
        by_host[r.host].append((len(r.host + r.path), r.host + r.path, r.verdict, r.path))
    found = []
    for n in sorted({host.count(".") + 1 for host in by_host}):
        known = [(host, fits) for host, fits in by_host.items() if host.count(".") + 1 == n]
        found.append(f"rules_{n}")
        table = urls.sparkSession.createDataFrame(known, f"host_{n} string, rules_{n} array<{_RULE}>")
        urls = urls.join(F.broadcast(table) if small else table, F.substring_index("host", ".", -n) == F.col(f"host_{n}"), "left").drop(f"host_{n}")
    none = F.array().cast(f"array<{_RULE}>")
    fitting = F.filter(F.concat(none, *(F.coalesce(c, none) for c in found)), lambda r: F.startswith(F.col("path"), r["path"]))
    best = urls.withColumn("best", F.array_max(fitting)).drop(*found)
    return best.withColumns({"rule": F.col("best.rule"), "ruled": F.col("best.verdict")}).drop("best")


def spread(seeds: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """``(host, trust, distrust)`` of every host that either reaches.

    ``seeds (host, kind)`` name the trusted hosts with kind ``trust`` and the
    blocked ones with kind ``distrust``, a host with both in two rows. Each has
    a weight of 1, or what a column ``weight`` says. ``links (source, target,
    n)`` have one row per pair of hosts. A host shares its score among its links
    by their number. The spread goes on until it reaches no new host and every
    score is settled: a verdict compares two scores of one host, which are both
    tiny far from the seeds.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n").unionAll(
        links.select(F.lit("distrust"), "target", "source", "n")
    )
    whole = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    shares = work.save(ways.join(whole, ["kind", "host"]).select("kind", "host", "to", (DAMPING * F.col("n") / F.col("all")).alias("share")), "shares")
    weight = F.col("weight") if "weight" in seeds.columns else F.lit(1.0)
    start = work.save(seeds.select("kind", "host", ((1 - DAMPING) * weight).alias("score")).distinct(), "seeds")
    scores, moving = start, not shares.isEmpty()
    while moving:
        passed = scores.join(shares, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"), F.lit(0.0).alias("was"))
        parts = start.withColumn("was", F.lit(0.0)).unionAll(passed).unionAll(scores.select("kind", "host", F.lit(0.0), F.col("score")))
        new = work.save(parts.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("was").alias("was")), "scores")
        # A host that is newly reached had no score, so it has moved by all of its own.
        moving = not new.where(F.col("score") - F.col("was") > TOLERANCE * F.col("score")).isEmpty()
        if scores is not start:
            work.drop(scores)
        scores = new
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages (page_id, url, html)``.

    The longest fitting rule decides; ``rule`` is its host and path, or null.
    Where none fits, the host's scores decide: block if distrust exceeds trust,
    else allow. Every host with pages that a rule settles starts the spread, of
    trust with the share of its pages that are allowed and of distrust with the
    share that are blocked. Links within a host don't count. A null url or
    one without ``://`` has an empty host and path and no scores, so it is
    allowed. Null pages have no links. Repeated rows are each returned, and
    their links count each time. Other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "host-trust")
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = with_rules(urls, rules)

    of = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    shares = judged.where("host <> ''").groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))
    seeds = shares.unpivot("host", ["trust", "distrust"], "kind", "weight").where("weight > 0")
    targets = F.regexp_extract_all("html", F.lit(_LINK), 1)
    links = (
        pages.select(host_of(F.col("url")).alias("source"), F.explode(targets).alias("target"))
        .select("source", F.translate("target", _UPPER, _LOWER).alias("target")).where("source <> '' and source <> target")
        .groupBy("source", "target").agg(F.count("*").alias("n"))
    )
    scores = spread(seeds, links, work)
    by_host = F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
