"""Filter URLs using explicit rules and a tree of path templates learned from labelled URLs.

Each host's tree is built one path level at a time with aggregations and joins, so no task holds an entire host:

- Variable segments become wildcards. Digit runs and long hexadecimal ids are detected by pattern; any other segment is
  variable if few URLs use it.
- Each labelled branch is tested against its siblings. Branches with no significant difference merge into the wildcard,
  and the rest merge with branches that have a similar rate of bad URLs.
- A template is rejected if its purity (smoothed rate of bad URLs) is high. Unlabelled templates are never rejected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerbook.llm.corpus import text_or_empty
from brokerbook.operators.joins import join_lookup
from brokerbook.sources.workspace import materialize

ALLOW = "allow"
BLOCK = "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VARIABLE_PATTERN = r"[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+"
_NODE_KEY = ("host", "template")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for paths that start with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    A segment with fewer than `min_urls` URLs is variable. A branch differs significantly from its siblings beyond
    `z_score` standard errors. Purity is smoothed with `prior_weight` pseudo-counts at a bad rate of `prior_purity`, and
    a template is rejected at or above `reject_purity`. The segment at `max_depth` contains the rest of the path.
    """

    min_urls: int = 3
    z_score: float = 2.0
    prior_purity: float = 0.2
    prior_weight: float = 3.0
    reject_purity: float = 0.8
    max_depth: int = 6


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule`, `verdict`, `template` and template `purity`.

    The longest matching rule sets the verdict, with ties going to the first listed; otherwise the template does. The
    tree is trained on rule verdicts, falling back to `is_bad`, a nullable label expression over `pages`.
    A null URL, or one without `://`, has an empty host and path. Duplicate rows are each counted and returned.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        "page_id",
        F.translate(
            F.regexp_extract(url, _URL_PATTERN, 1), _UPPER_CASE, _UPPER_CASE.lower()
        ).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        F.lit(is_bad).cast("boolean").alias("is_bad"),
    )
    with_rules = parsed.withColumns(
        {
            "fit": _longest_matching_rule(rules),
            "shape": F.regexp_replace("path", _VARIABLE_PATTERN, "{id}"),
        }
    )
    urls = materialize(
        with_rules.withColumn(
            "is_bad", F.coalesce(F.col("fit").verdict == BLOCK, "is_bad")
        )
    )
    template_verdict = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    return join_lookup(
        urls, _classify_shapes(urls, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        F.col("fit").rule.alias("rule"),
        F.coalesce(F.col("fit").verdict, template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _classify_shapes(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template`, `purity` and `rejected` flag for each host and normalized path (`shape`)."""
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    leaves = _build_template_trees(shapes, settings)
    prior_bad_count = settings.prior_weight * settings.prior_purity
    purity = (F.col("bad") + prior_bad_count) / (
        F.col("labelled") + settings.prior_weight
    )
    is_rejected = (F.col("labelled") > 0) & (purity >= settings.reject_purity)
    templates = _sum_url_counts(leaves, *_NODE_KEY).select(
        *_NODE_KEY, purity.alias("purity"), is_rejected.alias("rejected")
    )
    return join_lookup(leaves.select(*_NODE_KEY, "shape"), templates, _NODE_KEY)


def _build_template_trees(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    segments = F.split(F.substr("shape", F.lit(2)), "/", settings.max_depth)
    pending = shapes.withColumns({"segments": segments, "template": F.lit("")})
    leaves = []
    for level in range(settings.max_depth):
        at_level = pending.withColumn("segment", F.col("segments")[level])
        named = join_lookup(
            at_level, _assign_branch_names(at_level, settings), [*_NODE_KEY, "segment"]
        )
        extended = materialize(
            named.withColumn("template", F.concat_ws("/", "template", "name")).drop(
                "name", "segment"
            )
        )
        leaves.append(extended.filter(F.size("segments") == level + 1))
        pending = extended.filter(F.size("segments") > level + 1)
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, leaves)


def _assign_branch_names(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each child `segment` of a node to its `name` in the template. Branches with the same `name` are merged."""
    parents = _sum_url_counts(shapes, *_NODE_KEY).select(
        *_NODE_KEY, F.col("labelled").alias("all"), F.col("bad").alias("all_bad")
    )
    branch_count = F.col("labelled")
    sibling_count = F.col("all") - F.col("labelled")
    branch_rate = F.try_divide("bad", branch_count)
    pooled_rate = F.try_divide("all_bad", "all")
    rate_diff = branch_rate - F.try_divide(
        F.col("all_bad") - F.col("bad"), sibling_count
    )
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), branch_count) + F.try_divide(F.lit(1), sibling_count))
    )
    name = (
        F.when(F.col("urls") < settings.min_urls, "*")
        .when(rate_diff.isNull(), F.col("segment"))
        .when(F.abs(rate_diff) <= settings.z_score * std_error, "*")
        .otherwise(
            F.format_string("{%d%% bad}", (F.round(branch_rate * 4) * 25).cast("int"))
        )
    )
    return join_lookup(
        _sum_url_counts(shapes, *_NODE_KEY, "segment"), parents, _NODE_KEY
    ).select(*_NODE_KEY, "segment", name.alias("name"))


def _sum_url_counts(shapes: DataFrame, *group_cols: str) -> DataFrame:
    return shapes.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("urls", "labelled", "bad"))
    )
