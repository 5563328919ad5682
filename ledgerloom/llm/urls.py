"""Allow or block pages using host and path rules, falling back to the host's link graph scores.

Hosts matched by the rules form the seed set. Trust propagates forward along links, as in
TrustRank (Gyöngyi et al., 2004). Distrust propagates backward (Krishnan and Raj, 2006): linking
to a blocked host is penalized, but being linked from one is not.
A host and its parent domain are treated as linking to each other, so new subdomains inherit the domain's reputation.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.llm.tasks import materialize_and_coalesce
from ledgerloom.rules import require

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Match the host in a hyperlink or a copyright notice.
_LINK_START = r"""href\s*+=\s*+["']?(?:https?:)?//"""
_CREDIT_START = r"(?:&copy;|©)[\s0-9]{0,12}\s"
_HOST_REFERENCE_PATTERN = (
    rf"(?i)(?:{_LINK_START}|{_CREDIT_START})([a-z0-9-]++\.[a-z0-9.-]*[a-z0-9])"
)
# Maximum number of labels in a DNS name, and therefore in a rule's host.
_MAX_LABELS = 127
# All domain suffixes of a host's ``labels``, from the top-level domain down to the host itself.
_DOMAIN_SUFFIXES = f"transform(sequence(1, least(size(labels), {_MAX_LABELS})), n -> array_join(slice(labels, -n, n), '.'))"
_HOPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and host blocking thresholds.

    Scores are degree-normalized personalized PageRanks (see ``compute_host_scores``), so a host whose pages are
    all allowed, or all blocked, by the rules starts at 1. The thresholds are therefore independent of crawl size.

    Attributes:
        damping: Fraction of its score that a host propagates.
        hops: Number of power iterations. Truncation omits ``damping ** (hops + 1)`` of the total score.
        domain_ties: Weight, in linking pages, of the edge between a host and its parent domain. 0 disables it.
        min_distrust: Minimum distrust required to block a host.
        distrust_ratio: Minimum ratio of distrust to trust, also required to block a host.
    """

    damping: float = 0.75
    hops: int = 12
    domain_ties: int = 1
    min_distrust: float = 0.5
    distrust_ratio: float = 3.0

    def __post_init__(self) -> None:
        require(
            0 < self.damping < 1 and self.hops > 0,
            "damping must lie between 0 and 1, and hops be positive",
        )


def filter_urls(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Classify each page as allowed or blocked by its ``url``, using links extracted from its full ``html``.

    ``rules`` has a lowercase ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its
    host and all subdomains by path prefix. The longest match takes precedence, and ties resolve to block.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` or null, the ``verdict``, and the host's
    ``trust`` and ``distrust``. A url that is null or lacks ``://`` has an empty host and path, is excluded
    from the graph and is allowed. Null html has no links. Every row is returned, including duplicates and
    rows with a null id. Other columns are ignored regardless of their names. With no rules every page
    is allowed, and empty input returns no rows.
    """
    parsed = materialize_and_coalesce(parse_pages(pages))
    referenced_hosts = parsed.selectExpr("explode(targets) AS host", "false AS crawled")
    host_occurrences = parsed.selectExpr("host", "true AS crawled").union(
        referenced_hosts
    )
    hosts = materialize_and_coalesce(
        host_occurrences.groupBy("host").agg(F.max("crawled").alias("crawled"))
    )
    host_rules = materialize_and_coalesce(_rules_by_host(hosts, rules))
    page_verdicts = _with_matching_rule(parsed.drop("targets"), host_rules)
    # Hosts that are linked to but not crawled are evaluated on their root path.
    root_verdicts = _with_matching_rule(
        hosts.filter("NOT crawled").withColumn("path", F.lit("/")), host_rules
    )
    seeds = _compute_seed_scores(
        page_verdicts.select("host", "verdict").union(
            root_verdicts.select("host", "verdict")
        )
    )
    links = build_host_links(parsed).unionByName(
        build_domain_links(hosts, config.domain_ties)
    )
    scores = compute_host_scores(materialize_and_coalesce(links), seeds, config)
    scored = skew_join(page_verdicts, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    threshold = F.greatest(
        F.lit(config.min_distrust), config.distrust_ratio * F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("distrust") >= threshold, "block").otherwise("allow")
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Extract each page's ``page_id``, ``host``, ``path`` and ``targets`` (the distinct hosts it references)."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    referenced_hosts = F.transform(
        F.regexp_extract_all("html", F.lit(_HOST_REFERENCE_PATTERN), 1), _ascii_lower
    )
    return pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.array_distinct(referenced_hosts).alias("targets"),
    )


def build_host_links(parsed: DataFrame) -> DataFrame:
    """Build edges from each ``host`` to other ``target`` hosts, weighted by the number of linking ``pages``."""
    references = parsed.selectExpr("host", "explode(targets) AS target").filter(
        "host != '' AND host != target"
    )
    return references.groupBy("host", "target").agg(F.count("*").alias("pages"))


def build_domain_links(hosts: DataFrame, weight: int) -> DataFrame:
    """Build bidirectional edges along each DNS ``host``'s chain of parent domains, excluding the top-level domain."""
    dns_hosts = hosts.filter(F.col("host").rlike("[.][a-z-]+$") & F.lit(weight > 0))
    subdomains = dns_hosts.selectExpr("split(host, '[.]') AS labels").filter(
        "size(labels) > 2"
    )
    suffix_chains = subdomains.selectExpr(f"{_DOMAIN_SUFFIXES} AS chain")
    levels = suffix_chains.selectExpr(
        "chain", "explode(sequence(2, size(chain) - 1)) AS n"
    )
    edges = levels.selectExpr(
        "stack(2, chain[n], chain[n - 1], chain[n - 1], chain[n]) AS (host, target)"
    )
    return edges.distinct().withColumn("pages", F.lit(weight))


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute each host's ``trust`` and ``distrust`` as its seed score plus its degree-normalized propagated score.

    Standard PageRank divides a blocked host's distrust among all hosts linking to it, so larger link farms would
    be penalized less. Instead, each seed score is multiplied by the weighted degree it propagates over, and received
    scores are divided by the receiving degree (Andersen et al., 2006). ``links`` is scanned several times.
    """
    endpoints = links.selectExpr(
        "stack(2, host, pages, 0L, target, 0L, pages) AS (host, outgoing, incoming)"
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("trust", "distrust", "outgoing", "incoming")
    )
    host_totals = (
        endpoints.unionByName(seeds, allowMissingColumns=True)
        .groupBy("host")
        .agg(*sum_exprs)
        .fillna(0)
    )
    hosts = materialize_and_coalesce(
        host_totals.selectExpr(
            "*",
            "trust * outgoing AS trust_sent",
            "distrust * incoming AS distrust_sent",
        )
    )
    ranks = propagate_scores(
        links,
        hosts.selectExpr("host", "trust_sent AS trust", "distrust_sent AS distrust"),
        config,
    )
    ranked = hosts.join(
        ranks.toDF("host", "trust_rank", "distrust_rank"), "host", "left"
    ).fillna(0)
    score_template = "round({0} + ({0}_rank - {0}_sent) / greatest({1}, 1), 6) AS {0}"
    return ranked.selectExpr(
        "host",
        score_template.format("trust", "incoming"),
        score_template.format("distrust", "outgoing"),
    )


def propagate_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate seed ``trust`` and ``distrust`` over the ``build_host_links`` edges. Unreached hosts are omitted.

    Both scores share the same joins. Results are rounded to nine decimals so summation order does not affect them.
    """
    node_keys = ["kind", "host"]
    edges_expr = "stack(2, 'trust', host, target, 'distrust', target, host) AS (kind, host, receiver)"
    edges = links.selectExpr(edges_expr, "pages")
    out_degrees = edges.groupBy(*node_keys).agg(F.sum("pages").alias("total"))
    damped_weight = (config.damping * F.col("pages") / F.col("total")).alias("share")
    transitions = materialize_and_coalesce(
        skew_join(edges, out_degrees, node_keys).select(
            *node_keys, "receiver", damped_weight
        )
    )
    seed_scores = seeds.selectExpr(
        "stack(2, 'trust', trust, 'distrust', distrust) AS (kind, score)", "host"
    )
    scores = seed_scores = materialize_and_coalesce(seed_scores.filter("score > 0"))
    for hop in range(1, config.hops + 1):
        contributions = skew_join(transitions, scores, node_keys).selectExpr(
            "kind", "receiver AS host", "share * score AS score"
        )
        scores = (
            contributions.unionByName(seed_scores)
            .groupBy(*node_keys)
            .agg(F.sum("score").alias("score"))
        )
        if hop % _HOPS_PER_CHECKPOINT == 0:
            scores = materialize_and_coalesce(scores)
    pivot_exprs = (
        F.expr(f"round(sum(IF(kind = '{kind}', score, 0D)), 9) AS {kind}")
        for kind in ("trust", "distrust")
    )
    return scores.groupBy("host").agg(*pivot_exprs)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains into ``choices``, highest precedence first."""
    host_labels = hosts.selectExpr("host", "split(host, '[.]') AS labels")
    rule_expr = "struct(length(host || path) AS size, verdict, host || path AS rule, path AS prefix) AS choice"
    valid_rules = rules.filter(
        "path IS NOT NULL AND verdict IN ('allow', 'block')"
    ).selectExpr("host AS domain", rule_expr)
    matches = skew_join(
        host_labels.selectExpr("host", f"explode({_DOMAIN_SUFFIXES}) AS domain"),
        valid_rules,
        ["domain"],
    )
    return matches.groupBy("host").agg(
        F.sort_array(F.collect_set("choice"), asc=False).alias("choices")
    )


def _with_matching_rule(urls: DataFrame, host_rules: DataFrame) -> DataFrame:
    best_match_expr = (
        "get(filter(choices, choice -> startswith(path, choice.prefix)), 0) AS winner"
    )
    matched = skew_join(urls, host_rules, ["host"], "left").selectExpr(
        *urls.columns, best_match_expr
    )
    return matched.select(*urls.columns, "winner.rule", "winner.verdict")


def _compute_seed_scores(verdicts: DataFrame) -> DataFrame:
    """Compute each host's seed scores as the fractions of its pages that the rules allow and block."""
    fractions = F.expr("avg(int(verdict <=> 'allow')) AS trust"), F.expr(
        "avg(int(verdict <=> 'block')) AS distrust"
    )
    return verdicts.groupBy("host").agg(*fractions)
