"""Main text extraction using site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages". All pages of a host are
merged into one tree. Nodes that vary between pages have high entropy and are important; subtrees
with the same style and content on every page are the site's template.

Each page is parsed once. The tree is a DataFrame with one row per node, built by aggregation, so
even a very large host is distributed across all tasks. Pages with the same layout then share one
list of nodes to remove.
"""

import math
import sys
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    count,
    desc,
    element_at,
    explode,
    inline,
    lit,
    sort_array,
    when,
    xxhash64,
)

from duebook.llm.page_outline import (
    ARTICLE_BODY,
    FURNITURE,
    IN_MAIN,
    PLAIN,
    PRESENTATION,
    TITLE,
    build_outline,
)
from duebook.llm.texts import as_bytes, apply_in_chunks
from duebook.llm.urls import url_host
from duebook.operators.skew import broadcast_if_small, lookup_join
from duebook.storage import materialize, materialize_as_parquet

_NODE_KEYS = ["site", "node"]
_ID_LIST_TYPE = pa.list_(pa.int64())
_NODE_FIELDS = {
    "path": _ID_LIST_TYPE,
    "kind": pa.int8(),
    "chars": pa.int64(),
    "features": _ID_LIST_TYPE,
}
_OUTLINE_TYPE = pa.struct(
    {
        "nodes": pa.list_(
            pa.struct({**_NODE_FIELDS, "start": pa.int32(), "stop": pa.int32()})
        ),
        "blocks": pa.list_(pa.struct({"node": pa.int64(), "text": pa.string()})),
    }
)


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning unimportant nodes. Importance scores range from 0 to 1.

    Attributes:
        min_content: content nodes below this importance are removed.
        min_branch: subtrees below this composite importance are removed entirely, including any
            content that varies between pages.
        attenuation: decay factor for a node's descendants, applied once per style of the node.
    """

    min_content: float = 0.5
    min_branch: float = 0.25
    attenuation: float = 0.9

    @property
    def reach(self) -> int:
        """The number of levels after which a node's weight in an ancestor is below machine epsilon.

        Tracking more ancestors would not change any score, and its cost is quadratic in page depth.
        """
        if not 0 < self.attenuation < 1:
            return sys.maxsize
        return math.ceil(math.log(sys.float_info.epsilon, self.attenuation))


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``: the article's blocks in page order, one per line.

    Pages are parsed in full, even if very long, deeply nested or malformed. Whitespace within a
    block, including a single ``<br>``, collapses to one space. Null HTML and pages with no article
    produce ''. A page whose URL has no host is treated as its own site, so only its markup can
    identify boilerplate. Duplicate rows are preserved in the output but counted once in the tree.
    Other columns are ignored.
    """
    outlines = materialize_as_parquet(outline_pages(pages, config))
    tree = materialize(
        with_composite_importance(materialize(build_style_tree(outlines)), config)
    )
    noise = materialize(_noise_by_layout(outlines, tree, config))
    main_blocks = "filter(blocks, block -> noise IS NULL OR NOT array_contains(noise, block.node))"
    return lookup_join(outlines, broadcast_if_small(noise), ["layout"]).selectExpr(
        "page_id", "url", f"concat_ws('\\n', {main_blocks}.text) AS text"
    )


def outline_pages(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Parse each page into ``nodes`` and ``blocks``, and add ``site`` and ``layout`` hash keys."""
    host, html = url_host(col("url")), col("html")
    return pages.select(
        "page_id",
        "url",
        xxhash64(host, when(host == "", html)).alias("site"),
        apply_in_chunks(
            partial(_build_outline_array, config.reach), _OUTLINE_TYPE, html
        ).alias("page"),
    ).selectExpr(
        "page_id", "url", "site", "page.*", "xxhash64(site, page.nodes.path) AS layout"
    )


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Return one row per site and node, with its ``importance`` over the ``pages`` containing it.

    For a presentation node, importance is the entropy of its styles. For a content node, it is 1
    minus the mean entropy of its blocks' distributions across pages. Both use the page count as the
    log base, and a node on only one page scores 1. Nodes marked up as boilerplate (``FURNITURE``)
    score 0.
    """
    nodes = (
        outlines.select("site", "nodes")
        .distinct()
        .selectExpr("site", "inline(nodes)")
        .withColumn("node", element_at("path", -1))
    )
    node_stats = nodes.groupBy(*_NODE_KEYS, "path", "kind").agg(
        count("*").alias("pages"), F.sum("chars").alias("chars")
    )
    feature_stats = (
        nodes.select(*_NODE_KEYS, explode("features").alias("feature"))
        .groupBy(*_NODE_KEYS, "feature")
        .count()
        .groupBy(_NODE_KEYS)
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("sum(count * ln(count)) / sum(count) AS style_spread"),
            F.expr("avg(ln(count)) AS block_spread"),
        )
    )
    importance = f"""CASE WHEN kind = {FURNITURE} THEN 0 WHEN pages = 1 THEN 1
        ELSE round(1 - if(kind = {PRESENTATION}, style_spread, block_spread) / ln(pages), 9) END"""
    return node_stats.join(feature_stats, _NODE_KEYS).selectExpr(
        *node_stats.columns,
        f"if(kind = {PRESENTATION}, variants, NULL) AS styles",
        f"{importance} AS importance",
    )


def with_composite_importance(
    tree: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Add ``composite``, a weighted average of a node's importance and that of its children.

    The children share a total weight of ``attenuation ** styles`` in proportion to their text
    length. The recursion is unrolled into a sum over all descendants, so the number of passes does
    not depend on tree depth.
    """
    attenuation = f"{config.attenuation}D"
    own_score = f"chars * importance * (1 - coalesce(pow({attenuation}, styles), 0))"
    ancestors = tree.selectExpr(
        "site",
        "node AS origin",
        f"{own_score} AS own",
        "posexplode(path) AS (depth, node)",
    )
    path_window = Window.partitionBy("site", "origin").orderBy(desc("depth"))
    weighted_sums = (
        lookup_join(ancestors, tree.select(*_NODE_KEYS, "styles"), _NODE_KEYS)
        .withColumn(
            "crossed", F.sum(F.expr("if(node = origin, 0, styles)")).over(path_window)
        )
        .groupBy(_NODE_KEYS)
        .agg(F.expr(f"sum(own * pow({attenuation}, crossed)) AS blend"))
    )
    composite = "round(blend / chars, 9) AS composite"
    return tree.join(weighted_sums, _NODE_KEYS).selectExpr(*tree.columns, composite)


def _noise_by_layout(
    outlines: DataFrame, tree: DataFrame, config: PruningConfig
) -> DataFrame:
    """Return the content nodes to remove for each layout.

    These are nodes in unimportant subtrees with no anchor node, plus nodes outside the article.

    Anchors prevent a short article from being pruned with a large surrounding template, and
    near-duplicate pages from being mistaken for a template. An anchor is a node marked up as the
    article body, the site's most informative node, or an important node that is either marked up as
    main content or the most informative on most of its pages.
    """
    information = (
        f"if(kind > {FURNITURE}, struct(chars * importance, chars, node), NULL)"
    )
    tree = tree.withColumn("information", F.expr(information)).drop("path")
    site_main_nodes = tree.groupBy("site").agg(
        F.max("information").node.alias("site_main")
    )
    node_span = "struct(element_at(each.path, -1) AS node, each.start AS start, each.stop AS stop)"
    node_spans = F.expr(f"transform(nodes, each -> {node_span}) AS members")
    layouts = outlines.groupBy("layout", "site", node_spans).count()
    nodes = layouts.select("layout", "site", "count", inline("members"))
    is_top_node = "information <=> max(information) OVER (PARTITION BY layout)"
    nodes = materialize(
        lookup_join(nodes, tree, _NODE_KEYS).withColumn("leads", F.expr(is_top_node))
    )
    top_node_flags = nodes.groupBy(_NODE_KEYS).agg(
        F.expr("sum(if(leads, count, -count)) > 0 AS mostly_leads")
    )
    nodes = lookup_join(
        lookup_join(nodes, top_node_flags, _NODE_KEYS), site_main_nodes, ["site"]
    )

    is_anchor = f"""kind = {ARTICLE_BODY} OR node = site_main
        OR importance >= {config.min_content} AND (kind >= {IN_MAIN} OR mostly_leads)"""
    below_threshold = f"composite < if(kind = {PRESENTATION}, {config.min_branch}, {config.min_content})"
    is_title = f"kind = {TITLE} AND importance >= {config.min_content}"
    by_layout = "PARTITION BY layout"
    spans_article = (
        "start <= title_at AND title_at < stop AND start <= lead_at AND lead_at < stop"
    )
    # A subtree is contiguous in depth-first order, so a running min or max can cover all its nodes.
    column_exprs = {
        "next_anchor": f"min(if({is_anchor}, start, NULL)) OVER ({by_layout} ORDER BY start DESC)",
        "unimportant": f"{below_threshold} AND coalesce(next_anchor >= stop, true)",
        "pruned": f"max(if(unimportant, stop, 0)) OVER ({by_layout} ORDER BY start) > start",
        "title_at": f"max_by(start, if({is_title}, information, NULL)) OVER ({by_layout})",
        "lead_at": f"max_by(start, if(kind != {TITLE}, information, NULL)) OVER ({by_layout})",
        "article": f"max(if({spans_article}, struct(start, stop), NULL)) OVER ({by_layout})",
        "outside": f"kind = {PLAIN} AND (start < article.start OR start >= article.stop)",
    }
    for name, expr in column_exprs.items():
        nodes = nodes.withColumn(name, F.expr(expr))
    content_struct = (
        "struct(node, pruned, outside, chars * importance / pages AS weight)"
    )
    layout_contents = nodes.groupBy("layout").agg(
        F.expr(
            f"collect_list({content_struct}) FILTER (WHERE kind != {PRESENTATION}) AS contents"
        )
    )
    pruned_ids = F.expr("filter(contents, each -> each.pruned).node")
    noise = array_union(pruned_ids, _is_outside_article(col("contents")))
    return layout_contents.select("layout", noise.alias("noise")).filter(
        "size(noise) > 0"
    )


def _is_outside_article(contents: Column) -> Column:
    """Return the ids of ``PLAIN`` nodes outside the article subtree.

    The article is the smallest subtree containing both the title and the most informative non-title
    node. Comments and rotating ads vary as much as an article, so only their position identifies
    them. If the outside nodes hold more than half of the total weight, none are returned.
    """
    outside_nodes = F.filter(contents, lambda node: node.outside)

    def sum_weights(nodes: Column) -> Column:
        return aggregate(sort_array(nodes.weight), lit(0.0), lambda acc, w: acc + w)

    return when(
        2 * sum_weights(outside_nodes) <= sum_weights(contents), outside_nodes.node
    ).otherwise(array())


def _build_outline_array(reach: int, pages: pa.Array) -> pa.Array:
    outlines = [
        build_outline(html.decode(errors="replace"), reach) for html in as_bytes(pages)
    ]
    return pa.array(outlines, _OUTLINE_TYPE)
