"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged by assigning each container a path that is identical on all pages
that present it the same way. The tree is a table with one row per path, built by aggregation, so even
a very large host is distributed across all tasks. A node is important if its content or presentation
varies between pages. Each distinct layout is pruned once, and the result is applied to all its pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgersift.llm.batches import (
    map_arrow_slices,
    make_slice_udf,
    readable,
    to_tuple_lists,
)
from ledgersift.llm.columns import null_to_empty
from ledgersift.llm.html_hints import PLAIN, TITLE
from ledgersift.llm.html_outline import Outline
from ledgersift.llm.html_pruning import SiteNode, select_content_nodes
from ledgersift.llm.tables import materialize, unpack_row, pack_row
from ledgersift.operators.joins import lookup

_PAGE_FEATURES_SCHEMA = """page bigint, layout bigint,
    nodes array<struct<
        path:bigint, parent:int, signature:bigint, mark:int, is_box:boolean, is_list:boolean, is_part:boolean>>,
    features array<struct<path:bigint, feature:bigint, chars:int, link_chars:int>>"""


@dataclass(frozen=True)
class PruningSettings:
    """Settings for pruning boilerplate from a page.

    A subtree is boilerplate if its importance is below ``threshold`` times the article's, or if its link
    density exceeds ``max_link_share``.

    Entropy is normalized by a node's page count, capped at ``template_pages``: text repeated on that many
    pages is a template regardless of site size. ``trust_markup`` enables hints from elements such as
    ``nav`` and classes such as ``comments``. Entropy alone gives no signal on a single-page host, and
    cannot distinguish comments from an article.
    """

    threshold: float = 0.4
    max_link_share: float = 0.7
    template_pages: int = 8
    trust_markup: bool = True


class SiteStyleTree:
    """Style trees for all hosts in a DataFrame with ``url`` and ``html`` columns.

    A page whose host cannot be parsed is treated as its own site. Null, empty or malformed HTML is parsed
    on a best-effort basis and may yield empty text. Duplicate rows are preserved, and empty input gives
    empty output. Pages from one host with the same layout and text are counted once, so duplicates do not
    cause an article to be classified as a template.
    """

    def __init__(
        self, pages_df: DataFrame, settings: PruningSettings = PruningSettings()
    ) -> None:
        self._pages = pages_df
        self._outlined = materialize(
            map_arrow_slices(
                pages_df.select(*_input_columns()),
                _extract_page_features,
                _PAGE_FEATURES_SCHEMA,
            )
        ).rows
        distinct_pages_df = self._outlined.groupBy("page").agg(
            F.first("features").alias("features")
        )
        self._nodes = materialize(
            _compute_node_importance(
                distinct_pages_df.select(F.inline("features")), settings.template_pages
            )
        )
        layouts_df = self._outlined.groupBy("layout").agg(
            F.first("nodes").alias("nodes")
        )
        layout_nodes_df = layouts_df.select("layout", F.posexplode("nodes")).select(
            "layout", "pos", "col.*"
        )
        scored_nodes_df = lookup(
            layout_nodes_df, self._nodes.rows, "path", "inner", size=self._nodes.count
        )
        self._verdicts = materialize(
            _prune_layouts(scored_nodes_df, settings), nodes=F.sum(F.size("is_kept"))
        )

    def nodes(self) -> DataFrame:
        """Return ``pages``, ``styles``, mean lengths, and ``presentation`` and ``content`` importance per ``path``."""
        return self._nodes.rows

    def main_texts(self) -> DataFrame:
        """Return all pages with their main content in ``text``, replacing any existing column of that name.

        Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
        """
        parse_udf = make_slice_udf(
            _read, "layout bigint, blocks array<struct<node:int, text:string>>"
        )
        parsed_df = pack_row(
            self._pages, parse_udf(*_input_columns()).alias("page")
        ).select("row", "page.*")
        num_nodes = self._verdicts.metrics["nodes"] or 0
        joined_df = lookup(
            parsed_df,
            self._verdicts.rows,
            "layout",
            size=num_nodes,
            skewed_like=self._outlined,
        )
        content_blocks = F.filter(
            "blocks", lambda block: F.col("is_kept")[block["node"]]
        )
        return unpack_row(joined_df, text=F.array_join(content_blocks["text"], " "))


def _input_columns() -> tuple[Column, Column]:
    host = F.lower(
        F.regexp_extract(
            readable("url"), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
        )
    )
    fallback_host = F.xxhash64(null_to_empty("html")).cast("string")
    return F.coalesce(F.nullif(host, F.lit("")), fallback_host).alias("host"), readable(
        "html"
    ).alias("text")


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _compute_node_paths(host: str, outline: Outline) -> list[int]:
    """Hash each node's parent path, signature, text type and position among matching siblings into a path."""
    text_types = [0] * len(outline.nodes)
    for node, text, link_chars in outline.blocks:
        text_types[node] = max(text_types[node], 1 if 2 * link_chars > len(text) else 2)
    sibling_keys = [
        (node.parent, node.kind.signature, text_type)
        for node, text_type in zip(outline.nodes, text_types)
    ]
    totals = Counter(sibling_keys)
    seen = Counter()
    paths = []
    for key in sibling_keys:
        seen[key] += 1
        paths.append(
            _hash(
                f"{paths[key[0]] if paths else host} {key[1]} {key[2]} {seen[key]}/{totals[key]}"
            )
        )
    return paths


def _parse_outlines(batch: pa.RecordBatch) -> Iterator[tuple[int, list[int], Outline]]:
    """Yield the layout hash, node paths and outline of each page."""
    kind_cache = {}
    for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
        outline = Outline(html, kind_cache)
        paths = _compute_node_paths(host, outline)
        yield _hash(
            f"{paths} {[node.kind.mark for node in outline.nodes]}"
        ), paths, outline


def _extract_page_features(batch: pa.RecordBatch) -> list:
    """Return the hash, layout, nodes and features of each page.

    The features are each node's style (recorded with zero length) and its distinct text blocks.
    """
    rows = []
    for layout, paths, outline in _parse_outlines(batch):
        nodes = []
        features = {
            (paths[node], _hash(text), len(text), link_chars)
            for node, text, link_chars in outline.blocks
        }
        for path, node in zip(paths, outline.nodes):
            name, mark, is_box, *_ = node.kind
            # Bare <td> and <div> elements are layout containers, but a text-only <div> acts as a paragraph.
            is_part = name not in ("div", "td") or (
                name == "div" and node.parent > 0 and not node.style
            )
            nodes.append(
                (
                    path,
                    node.parent,
                    _hash(name),
                    mark,
                    is_box,
                    name in ("ul", "ol"),
                    is_part,
                )
            )
            features.add((path, _hash("/".join(node.style)), 0, 0))
        rows.append((_hash(str(sorted(features))), layout, nodes, list(features)))
    return list(zip(*rows))


def _read(batch: pa.RecordBatch) -> list:
    return list(
        zip(
            *(
                (layout, [block[:2] for block in outline.blocks])
                for layout, _, outline in _parse_outlines(batch)
            )
        )
    )


def _compute_node_importance(features_df: DataFrame, template_pages: int) -> DataFrame:
    """Compute each node's presentation importance (style entropy) and content importance (1 - block entropy over pages)."""
    page_count = F.col("count")
    is_style = F.col("chars") == 0
    totals_df = (
        features_df.groupBy("path", "feature", "chars", "link_chars")
        .count()
        .groupBy("path")
        .agg(
            F.sum(F.when(is_style, page_count)).alias("pages"),
            F.count_if(is_style).alias("styles"),
            F.sum(F.when(is_style, page_count * F.log(page_count))).alias("style_logs"),
            F.sum(
                page_count
                * F.col("chars")
                * F.log(F.least(page_count, F.lit(template_pages)))
            ).alias("block_logs"),
            F.sum(page_count * F.col("chars")).alias("chars"),
            F.sum(page_count * F.col("link_chars")).alias("link_chars"),
        )
    )
    normalizer = F.log(F.least("pages", F.lit(template_pages)))
    presentation = F.least(
        F.try_divide(F.log("pages") - F.col("style_logs") / F.col("pages"), normalizer),
        F.lit(1.0),
    )
    content = 1 - F.coalesce(
        F.try_divide("block_logs", normalizer * F.col("chars")), F.lit(0.0)
    )
    # Round so that results do not depend on floating-point summation order.
    importance_cols = (
        F.round(presentation, 6).alias("presentation"),
        F.round(content, 6).alias("content"),
    )
    mean_cols = (
        (F.col(name) / F.col("pages")).alias(name) for name in ("chars", "link_chars")
    )
    return totals_df.select("path", "pages", "styles", *importance_cols, *mean_cols)


def _prune_layouts(nodes_df: DataFrame, settings: PruningSettings) -> DataFrame:
    """Return one row per layout, with an ``is_kept`` flag for each of its nodes."""

    def prune(batch: pa.RecordBatch) -> tuple:
        layouts = (
            [SiteNode(*node[1:]) for node in layout]
            for layout in to_tuple_lists(batch["nodes"])
        )
        keep_masks = [
            select_content_nodes(layout, settings.threshold, settings.max_link_share)
            for layout in layouts
        ]
        return batch["layout"], keep_masks

    if not settings.trust_markup:
        nodes_df = nodes_df.withColumn(
            "mark", F.when(F.col("mark") == TITLE, TITLE).otherwise(PLAIN)
        )
    sorted_nodes = F.sort_array(F.collect_list(F.struct("pos", *SiteNode._fields)))
    layouts_df = nodes_df.groupBy("layout").agg(sorted_nodes.alias("nodes"))
    return map_arrow_slices(layouts_df, prune, "layout bigint, is_kept array<boolean>")
