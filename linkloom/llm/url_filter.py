"""Allow or block URLs using manual rules, falling back to learned path templates.

Each host's paths form a prefix tree. Variable segments become wildcards, branches with
statistically similar labels are merged, and a template is blocked if nearly all of its labelled
pages are bad. Only built-in expressions and aggregates are used, so host skew adds no extra cost,
even if one host has a third of all pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    try_divide,
    when,
)

from linkloom.operators.skew import skew_join
from linkloom.workspace import discard, materialize, materialize_with_metrics

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches long hexadecimal tokens (including UUIDs) and numbers.
_IDENTIFIER_PATTERN = "[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+"
_COUNT_COLS = ("urls", "labelled", "bad")
# The 95th percentile of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_THRESHOLD = 3.84


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the prefix ``path`` on ``host`` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return whether the rule matches a row's ``host`` and ``path``."""
        matches_host = concat(lit("."), "host").endswith(f".{self.host}")
        return matches_host & col("path").startswith(self.path)


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and classifying path templates.

    A segment shared by fewer than ``min_support`` URLs becomes the wildcard ``*``. A branch has no
    depth limit while it meets that support. Otherwise it is truncated to at most ``max_depth``
    segments, and its suffix collapses to ``**``. A template's purity is its fraction of bad labels
    after adding ``smoothing`` pseudo-counts at the corpus-wide bad rate. Templates with a purity of
    at least ``block_purity`` are blocked.
    """

    min_support: int = 3
    max_depth: int = 6
    smoothing: float = 2.0
    block_purity: float = 0.7


def _path_shape(path: Column) -> Column:
    """Split a path into segments, replacing identifiers with ``{id}``."""
    segments = split(regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "/")
    return F.filter(segments, lambda _, i: i > 0)


def _wildcard_at(level: int) -> Column:
    return transform(
        "template", lambda segment, i: when(i == level, "*").otherwise(segment)
    )


def _sum_counts_by(df: DataFrame, key: str) -> DataFrame:
    """Sum the count columns by host and ``key``, naming each ``<key>_<column>``."""
    return df.groupBy("host", key).agg(
        *(F.sum(name).alias(f"{key}_{name}") for name in _COUNT_COLS)
    )


def _with_totals(shapes: DataFrame, *keys: str) -> DataFrame:
    joined = shapes
    for key in keys:
        joined = skew_join(joined, _sum_counts_by(shapes, key), ["host", key])
    return joined


def _apply_wildcard(
    shapes: DataFrame, df: DataFrame, level: int, condition: Column
) -> DataFrame:
    """Materialize ``df`` with a wildcard wherever ``condition`` holds, and discard ``shapes``."""
    template = when(condition, _wildcard_at(level)).otherwise(col("template"))
    result = materialize(df.withColumn("template", template).select(shapes.columns))
    discard(shapes)
    return result


def _generalise_rare_segments(
    shapes: DataFrame, level: int, min_support: int
) -> DataFrame:
    df = _with_totals(
        shapes.withColumn("branch", F.slice("template", 1, level + 1)), "branch"
    )
    return _apply_wildcard(shapes, df, level, col("branch_urls") < min_support)


def _collapse_rare_suffixes(
    shapes: DataFrame, level: int, min_support: int
) -> DataFrame:
    """Replace a branch's suffixes with ``**`` if too few of its URLs reach ``level``.

    Discards the materialized ``shapes`` input.
    """
    prefix = when(size("template") > level, F.slice("template", 1, level))
    df = _with_totals(shapes.withColumn("stem", prefix), "stem")
    is_rare = col("stem").isNotNull() & (col("stem_urls") < min_support)
    template = when(is_rare, array_append("stem", "**")).otherwise(col("template"))
    result = materialize(df.withColumn("template", template).select(shapes.columns))
    discard(shapes)
    return result


def _find_next_branch_level(
    shapes: DataFrame, level: int, min_support: int
) -> int | None:
    """Return the first level at or after ``level`` where a branch forks or lacks support, or None.

    Templates cannot change at earlier levels, so a long common prefix needs no extra passes.
    """
    deeper_shapes = shapes.where(size("template") > level)
    branches = deeper_shapes.groupBy("host", F.slice("template", 1, level)).agg(
        F.sum("urls").alias("urls"),
        F.min("template").alias("low"),
        F.max("template").alias("high"),
    )
    # The common prefix of a branch's min and max templates is shared by all templates between them.
    fork = expr(
        "nullif(array_position(zip_with(low, high, (a, b) -> a <=> b), false), 0) - 1"
    )
    return branches.agg(
        F.min(when(col("urls") < min_support, level).otherwise(fork))
    ).head()[0]


def _merge_similar_branches(shapes: DataFrame, level: int) -> DataFrame:
    """Merge templates that differ only at ``level`` and have similar label distributions.

    A chi-squared test compares each template's labels with those of its siblings. If either side
    has no labels, the test is undefined and the template is not merged.
    """
    df = _with_totals(
        shapes.withColumn("family", _wildcard_at(level)), "template", "family"
    )
    count = col("template_labelled")
    total = col("family_labelled")
    bad_rate = try_divide("family_bad", total)
    variance = count * bad_rate * (1 - bad_rate) * (1 - try_divide(count, total))
    is_similar = (
        col("template_bad") - count * bad_rate
    ) ** 2 <= _CHI_SQUARED_THRESHOLD * variance
    return _apply_wildcard(
        shapes, df, level, (count > 0) & (count < total) & is_similar
    )


def learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn (host, shape, template, purity) from (host, shape, is_bad) rows, counting every row.

    ``is_bad`` is null for unlabelled pages, and ``purity`` is null for templates with no labels.
    """
    shape_counts = pages.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    shapes, depth, bad_rate = materialize_with_metrics(
        shape_counts.withColumn("template", col("shape")),
        F.max(size("shape")),
        try_divide(F.sum("bad"), F.sum("labelled")),
    )
    levels = list(range(min(depth or 0, settings.max_depth)))
    for level in levels:
        shapes = _generalise_rare_segments(shapes, level, settings.min_support)
    level = _find_next_branch_level(shapes, len(levels), settings.min_support)
    while level is not None:
        shapes = _generalise_rare_segments(shapes, level, settings.min_support)
        shapes = _collapse_rare_suffixes(shapes, level, settings.min_support)
        levels.append(level)
        level = _find_next_branch_level(shapes, level + 1, settings.min_support)
    for level in reversed(levels):
        shapes = _merge_similar_branches(shapes, level)
    smoothed_total = nullif(col("template_labelled"), lit(0)) + settings.smoothing
    smoothed_bad = col("template_bad") + settings.smoothing * (bad_rate or 0.0)
    template = concat_ws("/", "host", "template").alias("template")
    scored = _with_totals(shapes, "template").withColumn(
        "purity", smoothed_bad / smoothed_total
    )
    templates = materialize(scored.select("host", "shape", template, "purity"))
    discard(shapes)
    return templates


def _match_longest_rule(rules: Sequence[Rule], attribute: str) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = [when(rule.fits(), getattr(rule, attribute)) for rule in ranked]
    return coalesce(*matches, lit(None).cast("string"))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, template, purity) for each (page_id, url) row.

    ``is_bad`` is a page's label, or null. The host runs from the first ``://`` to ``/``, ``?`` or
    ``#``, with A-Z lower-cased, and the path from there to ``?`` or ``#``; both are empty if the
    URL is null or has no ``://``. The longest matching rule takes precedence, with ties resolved in
    favour of blocking. If no rule matches, the learned template determines the verdict; templates
    with no labels are allowed.

    Duplicate rows and null ids are classified and counted like any other row. Extra columns are
    ignored, and empty input gives an empty result.
    """
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        _path_shape(path).alias("shape"),
        is_bad.alias("is_bad"),
    )
    parsed = materialize(parsed)
    learned_verdict = when(col("purity") >= settings.block_purity, "block").otherwise(
        "allow"
    )
    return skew_join(
        parsed, learn_templates(parsed, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        _match_longest_rule(rules, "name").alias("rule"),
        coalesce(_match_longest_rule(rules, "verdict"), learned_verdict).alias(
            "verdict"
        ),
        "template",
        "purity",
    )
