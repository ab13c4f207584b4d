"""URL filtering using explicit rules and trust and distrust propagation over the host link graph.

Trust propagates from trusted seeds along links, as personalised PageRank (TrustRank). Distrust propagates
in reverse, from blocked seeds to the hosts that link to them. Only DataFrame operations are used.
"""

import re
import string
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from costloom.functions.sql import any_of, join_expressions, literal, to_named_columns
from costloom.llm.corpus import materialize_stage, sanitize_text
from costloom.operators.joins import salted_lookup_join
from costloom.session import shuffle_partitions

DAMPING = 0.85
ITERATIONS = 20
MIN_DISTRUST = 0.02
SLICE_LINKS = 1_000
# Words that mark a host name as gambling, adult, pharmacy, advertising or link spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_NODE_KEY = ["trusted", "host"]
_SLICE_KEY = [*_NODE_KEY, "slice"]
_LINK_HOST_PATTERN = (
    r"""(?i)<a(?:\s[^<>]*?)?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block `verdict` for URLs with the prefix `path` on `host` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def covers_host(self) -> str:
        """Return a SQL predicate that matches the `host` column against this rule's host and its subdomains."""
        return f"(host = {literal(self.host)} OR endswith(host, {literal('.' + self.host)}))"


def _lower_ascii(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_HOST = _lower_ascii(f"regexp_extract({sanitize_text('url')}, '://([^/?#]*)')")
_PATH = f"regexp_extract({sanitize_text('url')}, '://[^/?#]*([^?#]*)')"


def _longest_matching_rule(rules: Sequence[UrlRule], path_expr: str) -> str:
    """Return SQL for the name and verdict of the longest matching rule, or null. Block rules win ties."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    rule_exprs = [
        f"if({rule.covers_host()} AND startswith({path_expr}, {literal(rule.path)}), "
        f"struct({literal(rule.host + rule.path)} AS name, '{rule.verdict}' AS verdict), NULL)"
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return f"coalesce({join_expressions([*rule_exprs, 'CAST(NULL AS struct<name: string, verdict: string>)'])})"


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (origin, target) host pairs from the links in each page's HTML, excluding self-links."""
    targets_expr = f"array_distinct(regexp_extract_all({sanitize_text('html')}, {literal(_LINK_HOST_PATTERN)}))"
    return (
        pages.selectExpr(f"{_HOST} AS origin", f"explode({targets_expr}) AS target")
        .selectExpr("origin", f"{_lower_ascii('target')} AS target")
        .filter("origin NOT IN ('', target)")
        .distinct()
    )


def select_seed_hosts(
    hosts: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return `host` and `trusted` for the `hosts` that qualify as trusted or blocked seeds.

    A host is a blocked seed if its name contains a blocked word, or if its root path is blocked and no
    allow rule covers the host. Otherwise it is a trusted seed if any allow rule covers it.
    """
    has_allow_rule = any_of(
        rule.covers_host() for rule in rules if rule.verdict == "allow"
    )
    pattern = (
        f"(?<![a-z])({'|'.join(map(re.escape, blocked_words)) or '(?!)'})(?![a-z])"
    )
    root_rule = _longest_matching_rule(rules, "'/'")
    is_blocked = any_of(
        [
            f"host RLIKE {literal(pattern)}",
            f"{root_rule}.verdict = 'block' AND NOT {has_allow_rule}",
        ]
    )
    return hosts.filter(f"{has_allow_rule} OR {is_blocked}").selectExpr(
        "host", f"NOT {is_blocked} AS trusted"
    )


@contextmanager
def _cached_graph(
    links: DataFrame, slice_links: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield node degrees with slice counts, and sliced adjacency lists partitioned once for all iterations.

    Each host has two nodes: a trust node with its outgoing links and a distrust node with its incoming links.
    The cache is built from materialized rows, so it can be recomputed if an executor is lost.
    """
    edges = links.selectExpr(
        "inline(array(struct(true AS trusted, origin AS host, target AS onward), "
        "struct(false AS trusted, target AS host, origin AS onward)))"
    )
    degrees = materialize_stage(
        edges.groupBy(*_NODE_KEY).agg(
            *to_named_columns(
                degree="count(*)", slices=f"ceil(count(*) / {slice_links:d})"
            )
        )
    )
    sliced_edges = salted_lookup_join(
        edges, degrees, _NODE_KEY, "degree", "onward", "inner"
    ).selectExpr(*_NODE_KEY, "pmod(xxhash64(onward), slices) AS slice", "onward")
    adjacency = (
        materialize_stage(sliced_edges)
        .repartition(shuffle_partitions(links.sparkSession), *_SLICE_KEY)
        .groupBy(*_SLICE_KEY)
        .agg(*to_named_columns(onward="collect_list(onward)"))
        .sortWithinPartitions(*_SLICE_KEY)
        .persist()
    )
    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        adjacency.count()
        yield degrees, adjacency
    finally:
        adjacency.unpersist()


def _propagate_step(
    frontier: DataFrame, degrees: DataFrame, adjacency: DataFrame, damping: float
) -> DataFrame:
    """Split each `frontier` node's `mass` evenly across its edges and return the damped sum per receiving node."""
    contributions = frontier.join(degrees, _NODE_KEY).selectExpr(
        *_NODE_KEY,
        "explode(sequence(0, slices - 1)) AS slice",
        "mass / degree AS share",
    )
    messages = adjacency.join(contributions, _SLICE_KEY).selectExpr(
        "trusted", "explode(onward) AS host", "share"
    )
    return messages.groupBy(*_NODE_KEY).agg(
        *to_named_columns(mass=f"{damping!r}D * sum(share)")
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    steps: int = ITERATIONS,
    slice_links: int = SLICE_LINKS,
) -> DataFrame:
    """Return host, trust, distrust and `blocked_seed` for hosts within `steps` hops of `seeds` (host, trusted).

    Each seed has restart weight 1, so adding seeds doesn't dilute scores. Mass that reaches a dangling
    node is not redistributed. Each iteration shuffles only scores, not links. The links of a high-degree
    host are spread across tasks in slices of about `slice_links`, which doesn't affect the result.
    """
    frontiers = [
        materialize_stage(
            seeds.select(*_NODE_KEY)
            .dropna()
            .distinct()
            .selectExpr("*", f"{1 - damping!r}D AS mass", "0 AS step")
        )
    ]
    with _cached_graph(links, slice_links) as (degrees, adjacency):
        while len(frontiers) <= steps and not frontiers[-1].isEmpty():
            next_frontier = _propagate_step(frontiers[-1], degrees, adjacency, damping)
            frontiers.append(
                materialize_stage(
                    next_frontier.selectExpr("*", f"{len(frontiers)} AS step")
                )
            )
    # Round so that floating-point summation order doesn't affect comparisons.
    scores = to_named_columns(
        trust="round(sum(if(trusted, mass, 0)), 12)",
        distrust="round(sum(if(trusted, 0, mass)), 12)",
        blocked_seed="bool_or(step = 0 AND NOT trusted)",
    )
    return reduce(DataFrame.union, frontiers).groupBy("host").agg(*scores)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
    steps: int = ITERATIONS,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, trust and distrust for each row of `pages` (page_id, url, html).

    The longest matching rule sets the verdict. If none matches, a page is blocked when its host is a blocked
    seed, or its distrust is at least `min_distrust` and strictly greater than its trust. `seeds` defaults to
    the result of `select_seed_hosts`.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Null or empty HTML has no
    links, and long HTML is searched in full. Duplicate rows are each classified but add no extra links.
    IDs may be null, other columns are ignored, and empty input returns no rows.
    """
    urls = pages.selectExpr("page_id", f"{_HOST} AS host", f"{_PATH} AS path")
    hosts = materialize_stage(
        urls.groupBy("host").agg(*to_named_columns(pages="count(*)"))
    )
    links = materialize_stage(extract_host_links(pages))
    if seeds is None:
        seeds = select_seed_hosts(
            hosts.select("host").union(links.select("target")), rules
        )
    host_scores = materialize_stage(
        hosts.join(propagate_trust(links, seeds, steps=steps), "host", "left")
    )
    is_blocked = (
        f"blocked_seed OR distrust >= {float(min_distrust)!r}D AND distrust > trust"
    )
    return (
        salted_lookup_join(urls, host_scores, ["host"], "pages", "page_id, path")
        .selectExpr("*", f"{_longest_matching_rule(rules, 'path')} AS fitting")
        .selectExpr(
            *urls.columns,
            "fitting.name AS rule",
            f"coalesce(fitting.verdict, if({is_blocked}, 'block', 'allow')) AS verdict",
            "coalesce(trust, 0D) AS trust",
            "coalesce(distrust, 0D) AS distrust",
        )
    )
