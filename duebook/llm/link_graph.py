"""Filter URLs by rules, falling back to link-based host reputation when no rule matches.

Trust propagates along links from trusted hosts (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them
(Krishnan and Raj, 2006). Both are personalised PageRank over the host graph, computed together
with joins and aggregations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from duebook.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    longest_matching_rule,
    url_host,
    url_path,
)
from duebook.operators.skew import broadcast_if_small, lookup_join
from duebook.storage import materialize

# Captures the href of links to absolute URLs. Comments and scripts are matched only to skip them.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|a(?![^<>]*\bnofollow\b)(?=\s)[^<>]*?\shref\s*=\s*[\"']?(?:https?:)?//([^\s\"'<>]+))"
)


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the blocking threshold.

    Attributes:
        damping: the probability that a random walk follows another link.
        tolerance: the maximum error of any score, as a fraction of ``min_distrust``.
        min_distrust: a host is blocked if its distrust is at least this and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.05

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError("damping must be from 0 to below 1.")
        if not (self.tolerance > 0 and self.min_distrust > 0):
            raise ValueError("tolerance and min_distrust must be above 0.")

    def is_settled(self, residual_mass: float) -> bool:
        """Return whether the residual mass is within tolerance, even if it all reached one host.

        The bound is absolute, like the threshold, so adding seeds never loosens it.
        """
        return (
            residual_mass * self.damping / (1 - self.damping)
            <= self.tolerance * self.min_distrust
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``, with
    its host's ``trust`` and ``distrust``.

    The verdict comes from the longest matching rule, or from the host's scores if none matches.
    ``seeds`` has ``host`` and ``verdict`` columns and defaults to ``seeds_from_rules``. A URL that
    is null or has no ``://`` gets an empty host and path and is allowed, as are hosts unreachable
    from the seeds. Null HTML has no links. Duplicate rows are kept, and other columns are ignored.
    """
    matched_pages = _with_matching_rule(pages.select("page_id", "url"), rules)
    links = materialize(build_host_graph(pages, rules))
    if seeds is None:
        seeds = seeds_from_rules(matched_pages, links)
    scores = materialize(compute_trust_scores(links, seeds, propagation))
    scored_pages = lookup_join(matched_pages, broadcast_if_small(scores), ["host"])
    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    is_distrusted = (distrust >= propagation.min_distrust) & (distrust > trust)
    return scored_pages.select(
        "page_id",
        "url",
        "host",
        "path",
        col("rule.pattern").alias("rule"),
        coalesce("rule.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def build_host_graph(pages: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
    """Build an edge list with one row per distinct ``origin`` and ``host``, excluding self-loops.

    ``urls`` counts the links; ``allowed`` and ``blocked`` count them by their target's rule
    verdict. ``nofollow`` links are not endorsements and are excluded.
    """
    hrefs = regexp_extract_all("html", lit(_LINK_PATTERN))
    targets = pages.select(
        url_host(col("url")).alias("origin"),
        explode(array_remove(hrefs, "")).alias("target"),
    )
    matched_links = _with_matching_rule(
        targets.withColumn("url", concat(lit("://"), "target")), rules
    )
    return _count_verdicts(
        matched_links.filter("origin NOT IN ('', host)"), "origin", "host"
    )


def seeds_from_rules(matched_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Derive blocked and trusted seed hosts from the rule verdicts of their URLs.

    A host is blocked if most of its URLs are, so a rule against one section does not block the
    whole host. It is trusted if more URLs are allowed than blocked. A host's URLs are its crawled
    pages or, if it has none, its inbound links.
    """
    count_cols = ["urls", "allowed", "blocked"]
    link_counts = links.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    page_counts = _count_verdicts(matched_pages, "host").withColumn(
        "crawled", lit(True)
    )
    verdict_sql = f"""CASE WHEN 2 * known.blocked > known.urls THEN '{BLOCK}'
        WHEN known.allowed > known.blocked THEN '{ALLOW}' END"""
    return (
        page_counts.unionByName(link_counts.withColumn("crawled", lit(False)))
        .groupBy("host")
        .agg(max_by(struct(count_cols), "crawled").alias("known"))
        .selectExpr("host", f"{verdict_sql} AS verdict")
        .dropna()
    )


def compute_trust_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached from the seeds.

    ``links`` must be distinct. A random walk that terminates or hits a dangling node restarts at a
    seed. Each score is PageRank times its seed count, so thresholds are independent of graph size.
    """
    node_keys = ["verdict", "host"]
    bidirectional_sql = f"stack(2, '{ALLOW}', origin, host, '{BLOCK}', host, origin)"
    edges = links.selectExpr(f"{bidirectional_sql} AS (verdict, host, next)")
    edges = materialize(lookup_join(edges, edges.groupBy(node_keys).count(), node_keys))

    def sum_mass_by_verdict(frontier: DataFrame) -> dict[str, float]:
        return dict(frontier.groupBy("verdict").sum("mass").collect())

    seed_nodes = (
        seeds.select(node_keys)
        .dropna()
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    frontiers = [materialize(seed_nodes.withColumn("mass", lit(1.0)))]
    masses = [sum_mass_by_verdict(frontiers[0])]
    while not all(map(propagation.is_settled, masses[-1].values())):
        next_frontier = (
            lookup_join(edges, frontiers[-1], node_keys, "inner")
            .groupBy("verdict", col("next").alias("host"))
            .agg(F.sum(propagation.damping * col("mass") / col("count")).alias("mass"))
        )
        frontiers.append(materialize(next_frontier))
        masses.append(sum_mass_by_verdict(frontiers[-1]))

    def score_sql(verdict: str) -> str:
        scale = masses[0].get(verdict, 0) / max(
            sum(mass.get(verdict, 0) for mass in masses), 1
        )
        # Round off floating-point noise from summation order, so equal scores compare as equal.
        return f"round(sum(if(verdict = '{verdict}', mass, 0)) * {scale}D, 10)"

    by_host = reduce(DataFrame.unionByName, frontiers).groupBy("host")
    return by_host.agg(
        expr(f"{score_sql(ALLOW)} AS trust"), expr(f"{score_sql(BLOCK)} AS distrust")
    )


def _with_matching_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    parsed = df.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    return parsed.withColumn(
        "rule", longest_matching_rule(col("host"), col("path"), rules)
    )


def _count_verdicts(matched_urls: DataFrame, *keys: str) -> DataFrame:
    return (
        matched_urls.filter("host != ''")
        .groupBy(*keys)
        .agg(
            count("*").alias("urls"),
            count_if(col("rule.verdict") == ALLOW).alias("allowed"),
            count_if(col("rule.verdict") == BLOCK).alias("blocked"),
        )
    )
