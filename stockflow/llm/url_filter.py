"""Filter URLs with explicit rules, falling back to a per-host tree of path templates.

The tree is built top-down, one path level per pass, from counts per normalized path (``shape``). Under each
node, many rare children collapse into the wildcard ``*``, and children with statistically similar labels merge
into one branch. A node's purity is its fraction of unwanted URLs, smoothed towards its parent's purity.
Only DataFrame operations are used, and a hot host key is only ever aggregated or looked up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    format_string,
    least,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from stockflow.llm.frames import workspace
from stockflow.llm.web import url_host, url_path
from stockflow.operators.joins import join_on, salted_join
from stockflow.storage import stage

_COUNT_COLUMNS = ("urls", "labelled", "unwanted")
_RARE, _RATE_BANDS = -1, 4
# Matches a hex hash or UUID. Applied before plain numbers are replaced.
_HEX_ID_PATTERN = r"(?<![^\W_])(?=\p{XDigit}{0,63}[a-fA-F])(?=[a-fA-F]*+[0-9])\p{XDigit}{8,}+(?:-\p{XDigit}{4,}+)*+(?![^\W_])"


@dataclass(frozen=True)
class Rule:
    """Allow or block URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is allow or block, not {self.verdict!r}."
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and applying a template tree.

    At least ``min_variants`` siblings with fewer than ``min_support`` URLs each collapse into a wildcard. Siblings
    with at least ``min_support`` labels merge if their unwanted rates fall in the same 25% band and the chi-square
    statistic of each against the others is at most ``max_chi_square``. The parent's purity acts as a prior with
    the weight of ``smoothing`` labels, and a template is blocked when its purity is at least ``reject_from``.
    Path levels beyond ``max_depth`` are treated as a single segment.
    """

    min_variants: int = 8
    min_support: int = 5
    max_chi_square: float = 3.84
    smoothing: float = 4.0
    reject_from: float = 0.8
    max_depth: int = 8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    unwanted_col: str | None = None,
) -> DataFrame:
    """Classify each row's URL, returning its id and ``host, path, rule, verdict, template, purity, tree_verdict``.

    The longest matching rule sets the verdict, with block rules winning ties; if none matches, the tree is used.
    The tree is trained on the boolean ``unwanted_col``, or on the rule verdicts where that is null or omitted.

    A URL that is null or has no ``://`` gets an empty host and path. If there are no labels, all URLs are allowed.
    Null and duplicate ids pass through, and duplicate rows are each counted. Other columns are ignored, and
    empty input produces empty output.
    """
    url = pages[url_col]
    label = (pages[unwanted_col] if unwanted_col else lit(None)).cast("boolean")
    urls = pages.select(pages[id_col], url_host(url), url_path(url), label).toDF(
        "id", "host", "path", "given"
    )
    urls = urls.withColumns(
        {"rule": _match_longest_rule(rules), "shape": _normalize_path(col("path"))}
    )
    is_unwanted = coalesce("given", col("rule.verdict") == "block")
    shape_counts = urls.groupBy("host", "shape").agg(
        count("*"), count(is_unwanted), count_if(is_unwanted)
    )
    tree = build_template_tree(
        shape_counts.toDF("host", "shape", *_COUNT_COLUMNS), settings
    )
    tree_verdict = when(col("purity") >= settings.reject_from, "block").otherwise(
        "allow"
    )
    return salted_join(urls, tree, ["host", "shape"]).select(
        col("id").alias(id_col),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", tree_verdict).alias("verdict"),
        "template",
        "purity",
        tree_verdict.alias("tree_verdict"),
    )


def build_template_tree(
    shapes: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Compute ``template`` and ``purity`` per ``host`` and ``shape`` from the ``urls, labelled, unwanted`` counts."""
    with workspace(shapes.sparkSession) as materialize:
        segments = array_remove(split("shape", "/", settings.max_depth + 1), "")
        shapes = materialize(shapes.withColumn("segments", segments))
        depth, labelled, unwanted = shapes.agg(
            F.max(size("segments")), F.sum("labelled"), F.sum("unwanted")
        ).first()
        global_rate = (unwanted or 0) / ((labelled or 0) + settings.smoothing)
        roots = _totals(shapes, "host").select(
            "host", _purity(lit(global_rate), settings)
        )
        frontier, completed_dfs = (
            join_on(shapes, roots, ["host"]).withColumn("template", lit("")),
            [],
        )
        for level in range(depth or 0):
            completed_dfs.append(frontier.where(size("segments") == level))
            remaining = frontier.where(size("segments") > level).withColumn(
                "segment", col("segments")[level]
            )
            transitions = _update_child_purity(
                materialize(_assign_child_templates(remaining, settings)), settings
            )
            joined = join_on(
                remaining.drop("purity"), transitions, ["host", "template", "segment"]
            )
            frontier = materialize(
                joined.withColumn("template", col("child")).drop("segment", "child")
            )
        for completed_df in completed_dfs:
            frontier = frontier.unionByName(completed_df)
        template = when(col("template") == "", "/").otherwise(col("template"))
        return stage(
            frontier.select("host", "shape", template.alias("template"), "purity")
        )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    path = col("path")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule)),
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _normalize_path(path: Column) -> Column:
    return regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _purity(parent_purity: Column, settings: TreeSettings) -> Column:
    unwanted = col("unwanted") + settings.smoothing * parent_purity
    labelled = col("labelled") + settings.smoothing
    return (unwanted / labelled).alias("purity")


def _assign_child_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each distinct segment under each node, with its counts and the ``child`` template it maps to."""
    rate_band = least(
        floor(_RATE_BANDS * col("unwanted") / col("labelled")), lit(_RATE_BANDS - 1)
    )
    band = when(col("urls") < settings.min_support, _RARE).when(
        col("labelled") >= settings.min_support, rate_band
    )
    branches = _totals(shapes, "host", "template", "purity", "segment").withColumn(
        "band", band
    )
    band_stats = branches.groupBy("host", "template", "band").agg(
        count("*").alias("siblings"),
        F.min("segment").alias("first"),
        F.sum("labelled").cast("double").alias("all_labelled"),
        F.sum("unwanted").cast("double").alias("all_unwanted"),
    )
    # Pearson's chi-square for the 2 x 2 contingency table of this branch against its siblings; 0 if all labels agree.
    chi_square = expr(
        """coalesce(try_divide(
        all_labelled * pow(unwanted * all_labelled - labelled * all_unwanted, 2),
        labelled * (all_labelled - labelled) * all_unwanted * (all_labelled - all_unwanted)), 0)"""
    )
    is_wildcard = (col("band") == _RARE) & (col("siblings") >= settings.min_variants)
    is_mergeable = (
        (col("band") != _RARE)
        & (col("siblings") > 1)
        & (chi_square <= settings.max_chi_square)
    )
    child_segment = (
        when(is_wildcard, "*")
        .when(is_mergeable, format_string("{%s|...}", "first"))
        .otherwise(col("segment"))
    )
    assigned = join_on(branches, band_stats, ["host", "template", "band"]).withColumn(
        "child", concat_ws("/", "template", child_segment)
    )
    return assigned.select(
        "host", "template", "purity", "segment", "child", *_COUNT_COLUMNS
    )


def _update_child_purity(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Replace the parent's purity with that of the merged child."""
    node_keys = ["host", "template", "child"]
    children = _totals(branches, *node_keys, "purity").select(
        *node_keys, _purity(col("purity"), settings)
    )
    return join_on(branches.select(*node_keys, "segment"), children, node_keys)
