"""Judging urls by host rules and by templates learned from labelled urls.

The paths of each host form a tree. A segment that is one of many under its parent becomes a
wildcard, so that thousands of urls share a template. Sibling templates with statistically
similar shares of bad urls are merged, and a template is blocked when its smoothed share of
bad urls is high. Everything is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.operators.joins import join_bounded
from larder.session import ensure_checkpoint_dir

DEPTH = 4
MAX_BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class HostRule:
    """Allow or block a host, its subdomains, and below them all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null and without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def apply_rules(rules: list[HostRule], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. Meant for a short list of rules."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        chosen = F.when(rule.fits(host, path), F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                                        F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def add_templates(urls: DataFrame, least_share: float = 0.02, least_urls: int = 3,
                  depth: int = DEPTH) -> DataFrame:
    """``urls`` (host, path, ...) with the ``parent`` and ``template`` of each path.

    Level by level, a segment stays as it is if at least ``least_urls`` urls and ``least_share``
    of those below its parent have it, and is ``*`` otherwise. What lies deeper than ``depth`` segments is ``**``.
    """
    nodes = urls.withColumn("parent", F.col("host")).withColumn("template", F.col("host")).withColumn(
        "segments", F.slice(F.split("path", "/"), 2, depth + 1))
    for level in range(depth):
        segment = F.get("segments", F.lit(level))
        below = nodes.where(segment.isNotNull()).select(F.col("template").alias("_above"), segment.alias("_segment"))
        whole = below.groupBy("_above").agg(F.count("*").alias("whole"))
        # Rare segments, nearly all of a busy host's, leave before the join.
        common = below.groupBy("_above", "_segment").count().where(F.col("count") >= least_urls).join(whole, "_above").where(
            F.col("count") >= least_share * F.col("whole")).select("_above", "_segment").checkpoint()
        joined = join_bounded(nodes.withColumn("_above", F.col("template")).withColumn("_segment", segment),
                              common.withColumn("_common", F.lit(True)), ["_above", "_segment"], "left", MAX_BROADCAST_ROWS)
        step = F.concat(F.col("template"), F.lit("/"), F.when(F.col("_common"), segment).otherwise("*"))
        nodes = joined.withColumn("parent", F.when(segment.isNotNull(), F.col("template")).otherwise(F.col("parent"))).withColumn(
            "template", F.when(segment.isNotNull(), step).otherwise(F.col("template"))).drop("_above", "_segment", "_common")
    deeper = F.size("segments") > depth
    return nodes.withColumn("parent", F.when(deeper, F.col("template")).otherwise(F.col("parent"))).withColumn(
        "template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("segments")


def template_purity(urls: DataFrame, prior: float = 0.1, strength: float = 5.0, margin: float = 1.96) -> DataFrame:
    """(template, bad_share) of ``urls`` (parent, template, bad: true, false or null if not labelled).

    Siblings are ordered by their share of bad urls; one joins the group of the one before it
    unless their shares differ by more than ``margin`` standard errors. A group's share is
    smoothed by ``strength`` urls of which ``prior`` are bad, so few labels decide nothing, and
    templates without labels get ``prior``.
    """
    counts = urls.groupBy("parent", "template").agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    share = F.col("bad") / F.nullif(F.col("labelled"), F.lit(0))
    siblings = Window.partitionBy("parent").orderBy(F.col("share").asc_nulls_first(), "template")
    before = F.lag(F.struct("share", "labelled", "bad")).over(siblings)
    shared = (F.col("bad") + F.col("last.bad") + 1) / (F.col("labelled") + F.col("last.labelled") + 2)
    error = F.sqrt(shared * (1 - shared) * (1 / F.col("labelled") + 1 / F.col("last.labelled")))
    similar = F.when((F.col("labelled") > 0) & (F.col("last.labelled") > 0),
                     F.abs(F.col("share") - F.col("last.share")) <= margin * error)
    grouped = (counts.withColumn("share", share).withColumn("last", before)
               .withColumn("opens", F.when(F.coalesce(similar, F.lit(False)), 0).otherwise(1))
               .withColumn("branch", F.sum("opens").over(siblings)))
    branch = Window.partitionBy("parent", "branch")
    return grouped.select("template", ((F.sum("bad").over(branch) + prior * strength)
                                       / (F.sum("labelled").over(branch) + strength)).alias("bad_share"))


def judge_urls(pages: DataFrame, rules: list[HostRule], labels: DataFrame | None = None, reject_from: float = 0.5) -> DataFrame:
    """Verdict on each of ``pages`` (page_id, url).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` ("allow" or "block"), ``template`` and ``bad_share``. A rule decides where one
    fits; elsewhere the url's template is blocked if its share of bad urls is ``reject_from``
    or more. ``labels`` (url, bad boolean) are what templates learn from, one row for each
    label; without them, urls that a rule blocks count as bad and all others as not bad, so a few
    blocked urls do not condemn the rest of their template. Null urls and urls
    without ``://`` have an empty host and path and share one template.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = apply_rules(rules, F.col("host"), F.col("path"))
    own = parsed.select("page_id", "host", "path", ruled.alias("ruled"), F.lit(True).alias("page"))
    if labels is None:
        urls = own.withColumn("bad", F.coalesce(F.col("ruled.verdict") == "block", F.lit(False)))
    else:
        known = labels.select(F.lit(None).alias("page_id"), host.alias("host"), path.alias("path"), F.lit(None).alias("ruled"),
                              F.lit(False).alias("page"), F.col("bad").cast("boolean").alias("bad"))
        urls = own.withColumn("bad", F.lit(None).cast("boolean")).unionByName(known)
    placed = add_templates(urls).checkpoint()
    judged = join_bounded(placed.where("page"), template_purity(placed).checkpoint(), ["template"], "left", MAX_BROADCAST_ROWS)
    learned = F.when(F.col("bad_share") >= reject_from, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                         F.coalesce("ruled.verdict", learned).alias("verdict"), "template", "bad_share")
