"""URL filtering using explicit rules and path templates learned from labelled pages.

Each host's paths form a tree, built one level at a time. Numbers and long hex ids are first
replaced with placeholders. A branch stays separate only if it has enough pages and its bad-page
rate differs significantly from that of any siblings. Other branches and their subtrees merge into
``*``, pooling their counts. A template is blocked if its smoothed bad-page rate is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import sum_columns
from tidegauge.llm.expressions import ascii_lower, matches
from tidegauge.operators.skew import Lookup
from tidegauge.scratch import Snapshot, stored


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for learning path templates.

    Everything after the first ``max_depth`` segments is one final branch, with wildcard ``**``.
    A branch needs ``min_pages`` pages and an absolute z-score of ``min_z`` to stay separate.
    ``prior_bad`` and ``prior_good`` are pseudocounts that smooth each template's bad-page rate.
    A template is blocked when that rate reaches ``reject_purity``.
    """

    max_depth: int = 6
    min_pages: int = 5
    min_z: float = 2.58
    prior_bad: float = 1
    prior_good: float = 3
    reject_purity: float = 0.7


_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = "(?<![0-9a-f-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify the ``url`` of each ``page_id``, training on ``is_bad`` (null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the page's ``template``
    and its ``purity``, and the ``verdict``. A matching rule takes precedence over the template.
    Ties between equal-length rules go to the first one listed. Other columns are ignored.

    A null URL, or one without ``://``, gets an empty host and path. Every row is returned and
    counted, including those with null or duplicate ids. Paths are never truncated. Templates
    without labels are allowed. Empty input produces no rows.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed = stored(
        pages.select(
            "page_id",
            "is_bad",
            ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
        .withColumn("segments", _split_path(F.col("path"), settings.max_depth))
        .withColumn("shape", F.concat_ws("/", "host", "segments"))
    )
    rule = _match_longest_rule(rules)
    template_verdict = F.when(
        F.col("purity") >= settings.reject_purity, "block"
    ).otherwise("allow")
    return (
        _learn_templates(parsed, settings)
        .attach(parsed.select("shape", "page_id", "host", "path"), "shape")
        .select(
            "page_id",
            "host",
            "path",
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], template_verdict).alias("verdict"),
            "template",
            "purity",
        )
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _split_path(path: Column, max_depth: int) -> Column:
    """Mask ids and numbers, then split into up to ``max_depth`` segments plus the remainder."""
    normalised = F.regexp_replace(ascii_lower(path), _HEX_ID_PATTERN, "{id}")
    segments = matches(F.regexp_replace(normalised, "[0-9]+", "{n}"), "[^/]+")
    return F.array_remove(F.split(F.array_join(segments, "/"), "/", max_depth + 1), "")


def _learn_templates(parsed: DataFrame, settings: TreeSettings) -> Lookup:
    """Learn the ``template`` and its ``purity`` for each ``shape`` (host and normalised path)."""
    shapes = Snapshot(
        parsed.groupBy("shape", "segments", F.col("host").alias("template")).agg(
            F.count("*").alias("pages"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        ),
        depth=F.max(F.size("segments")),
    )
    for level in range(shapes.stats["depth"] or 0):
        previous = shapes
        shapes = _extend_templates(shapes.rows, level, settings)
        previous.discard()

    leaves = shapes.rows
    prior_total = settings.prior_bad + settings.prior_good
    purity = F.try_divide(
        F.sum("bad") + settings.prior_bad, F.sum("labelled") + prior_total
    )
    purities = Lookup(leaves.groupBy("template").agg(purity.alias("purity")))
    templates = Lookup(purities.attach(leaves.select("template", "shape"), "template"))
    shapes.discard()
    purities.discard()
    return templates


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> Snapshot:
    """Append the segment at ``level`` to each ``template``, or a wildcard for merged branches."""
    shapes = shapes.withColumn(
        "branch", F.concat("template", F.lit("/"), F.get("segments", level))
    )
    active_paths = shapes.where("branch IS NOT NULL")
    parents = Lookup(
        active_paths.groupBy("template")
        .agg(*(F.sum(name).alias(f"all_{name}") for name in _COUNT_COLUMNS))
        .where(F.col("all_pages") >= settings.min_pages)
    )
    branches = active_paths.groupBy("template", "branch").agg(
        *sum_columns(*_COUNT_COLUMNS)
    )
    is_only_child = F.col("pages") == F.col("all_pages")
    distinct_branches = Lookup(
        parents.attach(branches.where(F.col("pages") >= settings.min_pages), "template")
        .where(is_only_child | (F.abs(_sibling_z_score()) >= settings.min_z))
        .selectExpr("branch", "true AS is_distinct")
    )
    wildcard_template = F.concat(
        "template", F.lit("/*" if level < settings.max_depth else "/**")
    )
    extended_paths = distinct_branches.attach(
        active_paths, "branch", "left"
    ).withColumn(
        "template",
        F.when(F.col("is_distinct"), F.col("branch")).otherwise(wildcard_template),
    )
    completed_paths = shapes.where("branch IS NULL")
    next_shapes = Snapshot(
        extended_paths.drop("is_distinct").unionByName(completed_paths).drop("branch")
    )
    parents.discard()
    distinct_branches.discard()
    return next_shapes


def _sibling_z_score() -> Column:
    """Return the two-proportion z-score of a branch's bad-page rate against its siblings' rate.

    The score is null if either group has no labels or all labels are the same.
    """
    n_branch = F.col("labelled")
    n_siblings = F.col("all_labelled") - F.col("labelled")
    rate_diff = F.try_divide("bad", n_branch) - F.try_divide(
        F.col("all_bad") - F.col("bad"), n_siblings
    )
    pooled = F.try_divide("all_bad", "all_labelled")
    variance = (
        pooled
        * (1 - pooled)
        * F.try_divide("all_labelled", n_branch.cast("double") * n_siblings)
    )
    return F.try_divide(rate_diff, F.sqrt(variance))
