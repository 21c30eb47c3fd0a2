"""URL filtering with allow and block rules, falling back to link-based host reputation.

Trust propagates along links, since good hosts seldom link to bad ones (TrustRank; Gyongyi et al.,
2004). Distrust propagates in reverse, since hosts that link to bad hosts are suspect
(Anti-TrustRank; Krishnan and Raj, 2006). Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.corpus import ascii_lower, text_or_empty
from tallyhouse.llm.rows import look_up
from tallyhouse.operators.graphs import Graph
from tallyhouse.operators.joins import balanced_join
from tallyhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each URL's ``host`` and ``path``, and the longest matching ``rule`` with its ``verdict``.

    Ties prefer the longer host, then block over allow. ``rule`` and ``verdict`` are null if no rule
    matches. A null URL, or one without ``://``, has an empty host and path.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    sorted_rules = sorted(
        rules, key=lambda r: (len(str(r)), len(r.host), r.verdict), reverse=True
    )

    def matches_rule(rule: Rule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        return host_matches & col("path").startswith(rule.path)

    def select_first_match(values: Sequence[str]) -> Column:
        cases = [
            when(matches_rule(rule), value) for rule, value in zip(sorted_rules, values)
        ]
        return coalesce(*cases, lit(None).cast("string"))

    return parsed_pages.withColumns(
        {
            "rule": select_first_match([str(rule) for rule in sorted_rules]),
            "verdict": select_first_match([rule.verdict for rule in sorted_rules]),
        }
    )


def extract_host_links(parsed_pages: DataFrame) -> DataFrame:
    """Extract ``src`` to ``dst`` edges between different hosts; ``weight`` counts linking pages."""
    linked_hosts = regexp_extract_all(
        text_or_empty("html"), lit(_LINKED_HOST_PATTERN), 1
    )
    targets = explode(array_distinct(transform(linked_hosts, ascii_lower)))
    links = parsed_pages.select(col("host").alias("src"), targets.alias("dst"))
    external_links = links.filter((col("src") != "") & (col("src") != col("dst")))
    return external_links.groupBy("src", "dst").agg(count("*").alias("weight"))


def derive_seed_hosts(rule_results: DataFrame) -> DataFrame:
    """Return each ``host`` where over half of the pages share a rule-based ``verdict``."""
    majority_verdict = coalesce(
        *[
            when(2 * count_if(col("verdict") == v) > count("*"), v)
            for v in (ALLOW, BLOCK)
        ]
    )
    return (
        rule_results.filter(col("host") != "")
        .groupBy("host")
        .agg(majority_verdict.alias("verdict"))
        .dropna()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached by propagation from the seeds.

    Both are personalised PageRank scores in units of one seed's initial score, so thresholds are
    independent of crawl size. They are computed together on the disjoint union of the link graph
    and its reverse. A host propagates its residual score once it exceeds ``tolerance``.
    """

    def make_node(host_col: str, side: Column) -> Column:
        return struct(col(host_col).alias("host"), side.alias("side"))

    def build_edges(src_col: str, dst_col: str, side: str) -> DataFrame:
        totals = links.groupBy(src_col).agg(F.sum("weight").alias("total"))
        return balanced_join(links, totals, [src_col]).select(
            make_node(src_col, lit(side)).alias("src"),
            make_node(dst_col, lit(side)).alias("dst"),
            (damping * col("weight") / col("total")).alias("share"),
        )

    graph = Graph(
        build_edges("src", "dst", ALLOW).union(build_edges("dst", "src", BLOCK))
    )
    seed_nodes = (
        seeds.dropna()
        .select(make_node("host", col("verdict")).alias("node"))
        .distinct()
    )
    received = zeroifnull("inbox")
    residual = received + when(~col("active"), col("pending")).otherwise(0.0)
    scores = graph.settle(
        seed_nodes.withColumns(
            {"score": lit(1.0), "pending": lit(1.0), "active": lit(True)}
        ),
        message=col("pending") * col("share"),
        combine=F.sum,
        update={
            "score": zeroifnull("score") + received,
            "pending": residual,
            "active": residual > tolerance,
        },
    )

    def get_score(side: str) -> Column:
        return zeroifnull(F.max(when(col("node.side") == side, col("score"))))

    by_host = scores.groupBy(col("node.host").alias("host"))
    return by_host.agg(
        get_score(ALLOW).alias("trust"), get_score(BLOCK).alias("distrust")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    seeds: DataFrame | None = None,
    threshold: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    Seed hosts are those with a majority rule verdict, plus those in ``seeds`` (``host``,
    ``verdict``), which may be any size. A page with no matching rule is blocked if its host's
    distrust is at least ``threshold`` and exceeds its trust, so ties, unlinked hosts and URLs
    without a host are allowed by default. Null HTML is treated as having no links.
    """
    rule_results = apply_rules(pages, rules)
    seed_hosts = derive_seed_hosts(rule_results)
    if seeds is not None:
        seed_hosts = seed_hosts.union(seeds.select(ascii_lower(col("host")), "verdict"))
    links = materialize(extract_host_links(rule_results))
    reputation = materialize(
        compute_host_reputation(links, seed_hosts, damping, tolerance)
    )
    reputation_lookup = reputation.withColumnRenamed("host", "key")
    joined, lookup_col = look_up(rule_results, col("host"), reputation_lookup, ["url"])
    trust, distrust = (
        zeroifnull(col(lookup_col)[name]) for name in ("trust", "distrust")
    )
    reputation_verdict = when(
        (distrust >= threshold) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    result_columns = {
        "verdict": coalesce("verdict", reputation_verdict),
        "trust": trust,
        "distrust": distrust,
    }
    return joined.withColumns(result_columns).drop(lookup_col)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawled page's allow or block verdict, matching rule and host reputation."""
    classified = classify_urls(corpus.pages(spark, data_dir))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )
