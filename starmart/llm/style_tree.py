"""Main text extraction from web pages using site style trees.

The pages of a host are merged into one tree. A node's importance measures how much it varies across
pages. Presentation importance is the entropy of its styles (the sequences of its children), and
content importance is one minus the entropy of its text blocks over the pages. Low-importance subtrees
are site boilerplate and are removed from every page (Yi, Liu and Li, "Eliminating noisy information
in web pages for data mining", KDD 2003).

The tree is never collected. Nodes are keyed by a hash of their path and merged by aggregating on that
key, so a host of any size is distributed across all tasks. Pruning runs once per distinct page layout.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.batches import slices
from starmart.llm.dom import parse_page
from starmart.llm.rows import ROW, pack_row, row_schema_with, unpack_row
from starmart.llm.urls import url_host
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize

# A node's children are weighted by ATTENUATION ** (number of styles), and its own presentation by the remainder.
ATTENUATION = 0.9
# A later sibling continues the article if it has at least this fraction of the main node's importance-weighted text.
CONTINUATION_THRESHOLD = 0.2

_OUTLINE_SCHEMA = """layout bigint,
    nodes array<struct<place: int, parent: int, node: bigint, path: bigint, style: bigint, is_furniture: boolean,
                       in_article: boolean, is_article: boolean, is_plain: boolean, is_prose: boolean>>,
    features array<struct<node: bigint, feature: bigint, chars: int, linked: int>>"""
_HINTS = attrgetter("is_furniture", "in_article", "is_article", "is_plain", "is_prose")
_BLOCKS_SCHEMA = "layout bigint, blocks array<struct<place: int, text: string>>"


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning subtrees whose importance is below ``threshold`` times that of the main node.

    A page's main node has the most importance-weighted text. A relative threshold preserves the
    article on a host whose pages are all duplicates. Entropy can't distinguish reader comments or
    rotating adverts from an article, and gives no signal on a single-page host. With ``markup_hints``,
    importance is therefore zero for nodes whose tags or class names indicate boilerplate and for
    lower-weight nodes that follow the main node without continuing it, and link text doesn't count as
    content. Nodes inside an ``<article>`` that encloses the main node are never pruned for their size.
    """

    threshold: float = 0.6
    markup_hints: bool = True

    def kept(self, nodes: list[dict]) -> bytes:
        """Return a byte mask over one layout's nodes (ordered parents first): 1 to keep the text, 0 to drop it."""
        content = self._content_importance(nodes)
        main_idx = max(
            range(len(nodes)), key=lambda idx: content[idx] * nodes[idx]["chars"]
        )
        if self.markup_hints:
            for idx in _find_nodes_outside_article(nodes, content, main_idx):
                content[idx] = 0.0
        composite = _composite_importance(nodes, content)
        cutoff = self.threshold * content[main_idx]

        main_path, idx = {0}, main_idx
        while idx > 0:
            main_path.add(idx)
            idx = nodes[idx]["parent"]
        # Plain lists and tables in the main node are part of its text, even if they repeat across pages.
        body, retained = {main_idx}, set()
        for idx, node in enumerate(nodes):
            if node["is_plain"] and node["parent"] in body:
                body.add(idx)
            if (
                idx in main_path
                or idx in body
                or node["parent"] in retained
                and composite[idx] >= cutoff
            ):
                retained.add(idx)
        return bytes(
            idx in retained and score > 0 and (idx in body or score >= cutoff)
            for idx, score in enumerate(content)
        )

    def _content_importance(self, nodes: list[dict]) -> list[float]:
        if not self.markup_hints:
            return [node["content"] for node in nodes]
        boilerplate = set()
        for idx, node in enumerate(nodes):
            if node["is_furniture"] or node["parent"] in boilerplate:
                boilerplate.add(idx)
        return [
            node["content"] * node["unlinked"] * (idx not in boilerplate)
            for idx, node in enumerate(nodes)
        ]


def extract_main_text(
    pages: DataFrame,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
    pruning: PruningConfig = PruningConfig(),
) -> DataFrame:
    """Return the ``passthrough_cols`` and main ``text`` of each page, given its ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages produce empty text; long
    and malformed pages are parsed in full. A page without a host is treated as its own site.
    Duplicate pages are all counted and each get an output row. Ties for the main node go to the
    first one. Empty input returns no rows, and other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    site = F.coalesce(url_host(F.col("url")), F.sha2(html, 256))
    site_pages = pages.select(
        pack_row(passthrough_cols), site.alias("site"), html.alias("text")
    )
    outlines = materialize(_extract_outlines(site_pages.drop(ROW)))
    layout_nodes = materialize(
        outlines.groupBy("layout").agg(
            F.count("*").alias("pages"), F.first("nodes").alias("nodes")
        )
    )
    layout_nodes = layout_nodes.select("layout", "pages", F.inline("nodes"))
    site_trees = materialize(
        _build_site_trees(layout_nodes, outlines.select(F.inline("features")))
    )
    keep_masks = materialize(
        _prune_layouts(
            lookup_join(layout_nodes, site_trees, "node", spread_by=["layout"]), pruning
        )
    )

    joined = lookup_join(
        _extract_text_blocks(site_pages),
        keep_masks,
        "layout",
        spread_by=[ROW],
        keys_from=outlines,
    )
    main_blocks = F.filter(
        "blocks",
        lambda block: F.col("kept").substr(block["place"] + 1, F.lit(1))
        == F.lit(b"\x01"),
    )
    return unpack_row(joined, {"text": F.array_join(main_blocks["text"], "\n")})


def _build_site_trees(layout_nodes: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each ``node``'s number of ``styles``, importance scores, mean ``chars`` and ``unlinked`` text fraction.

    Entropies use the node's page count plus one as the log base, so that few pages count as weak evidence.
    """
    style_counts = layout_nodes.groupBy("node", "style").agg(
        F.sum("pages").alias("uses")
    )
    presentation_stats = style_counts.groupBy("node").agg(
        F.count("*").alias("styles"),
        F.sum("uses").alias("pages"),
        F.expr("sum(uses * ln(uses))").alias("sameness"),
    )
    block_counts = features.groupBy("node", "feature", "chars").agg(
        F.count("*").alias("uses"), F.sum("linked").alias("links")
    )
    content_stats = block_counts.groupBy("node").agg(
        F.expr("sum(chars * ln(uses)) / sum(chars)").alias("spread"),
        F.expr("sum(chars * uses)").alias("volume"),
        F.sum("links").alias("links"),
    )
    return presentation_stats.join(content_stats, "node", "left").selectExpr(
        "node",
        "styles",
        "(ln(pages) - sameness / pages) / ln(pages + 1) AS presentation",
        "coalesce(1 - spread / ln(pages + 1), 0) AS content",
        "coalesce(volume / pages, 0) AS chars",
        "coalesce(1 - links / (volume + 1), 1) AS unlinked",
    )


def _find_nodes_outside_article(
    nodes: list[dict], content: list[float], main_idx: int
) -> list[int]:
    """Find nodes outside the main node's article element, and lower-weight nodes that follow without continuing it.

    Any node in the same ``<article>`` as the main node is a continuation, regardless of size or nesting.
    """
    path_weights: Counter[int] = Counter()
    for node, score in zip(nodes, content):
        path_weights[node["path"]] += score * node["chars"]
    article_path = nodes[main_idx]["path"]
    last_idx = max(
        idx for idx, node in enumerate(nodes) if node["path"] == article_path
    )
    outside = [
        idx
        for idx, node in enumerate(nodes)
        if nodes[main_idx]["in_article"] and not node["in_article"]
    ]
    continuations = {last_idx} | _find_enclosing_article_nodes(nodes, main_idx)
    for idx, node in enumerate(nodes[last_idx + 1 :], last_idx + 1):
        is_substantial = (
            node["is_prose"]
            or path_weights[node["path"]]
            >= CONTINUATION_THRESHOLD * path_weights[article_path]
        )
        if (
            node["parent"] in continuations
            or node["parent"] == nodes[last_idx]["parent"]
            and is_substantial
        ):
            continuations.add(idx)
        elif path_weights[node["path"]] < path_weights[article_path]:
            outside.append(idx)
    return outside


def _find_enclosing_article_nodes(nodes: list[dict], main_idx: int) -> set[int]:
    """Return the indices of all nodes in the outermost ``<article>`` that contains the main node, if any."""
    article_nodes, idx = set(), main_idx
    while idx > 0:
        if nodes[idx]["is_article"]:
            article_nodes.add(idx)
        idx = nodes[idx]["parent"]
    for idx, node in enumerate(nodes):
        if node["parent"] in article_nodes:
            article_nodes.add(idx)
    return article_nodes


def _composite_importance(nodes: list[dict], content: list[float]) -> list[float]:
    """Score each subtree by blending its presentation with the length-weighted mean of its content and children."""
    chars = [node["chars"] for node in nodes]
    weighted_sums = [score * size for score, size in zip(content, chars)]
    parents = {node["parent"] for node in nodes}
    composite = [0.0] * len(nodes)
    for idx, node in reversed(list(enumerate(nodes))):
        child_weight = ATTENUATION ** node["styles"] if idx in parents else 1
        composite[idx] = (1 - child_weight) * node[
            "presentation"
        ] + child_weight * weighted_sums[idx] / (chars[idx] or 1)
        if idx:
            chars[node["parent"]] += chars[idx]
            weighted_sums[node["parent"]] += chars[idx] * composite[idx]
    return composite


def _prune_layouts(layout_nodes: DataFrame, pruning: PruningConfig) -> DataFrame:
    """Return each ``layout`` with its ``kept`` mask, one byte per node. Each group holds only one page's nodes."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = pa.array(
                (pruning.kept(nodes.as_py()) for nodes in batch["nodes"]), pa.binary()
            )
            yield pa.record_batch({"layout": batch["layout"], "kept": masks})

    node_struct = F.struct(
        *layout_nodes.drop("layout", "pages", "node", "style").columns
    )
    layouts = layout_nodes.groupBy("layout").agg(
        F.sort_array(F.collect_list(node_struct)).alias("nodes")
    )
    return layouts.mapInArrow(compute_masks, "layout bigint, kept binary")


def _extract_outlines(site_pages: DataFrame) -> DataFrame:
    """Extract each page's layout hash, its nodes, and the hashes of its distinct text blocks."""
    schema = to_arrow_schema(StructType.fromDDL(_OUTLINE_SCHEMA))

    def parse_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pages = _read_pages(batch)
            rows = [
                {
                    "layout": page.layout,
                    "nodes": page.nodes,
                    "features": page.features(),
                }
                for page in pages
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return site_pages.mapInArrow(parse_outlines, _OUTLINE_SCHEMA)


def _extract_text_blocks(site_pages: DataFrame) -> DataFrame:
    """Extract each page's layout hash and text blocks. Reparsing is cheaper than materializing all the text."""
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [
                {"layout": page.layout, "blocks": page.texts()}
                for page in _read_pages(batch)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema).add_column(
                0, ROW, batch[ROW]
            )

    return site_pages.mapInArrow(
        parse_blocks, row_schema_with(site_pages, _BLOCKS_SCHEMA)
    )


def _read_pages(batch: pa.RecordBatch) -> Iterator[_Page]:
    sites, pages = (
        batch[name].cast(pa.large_binary()).to_pylist() for name in ("site", "text")
    )
    return (
        _Page(site.decode(errors="replace"), html.decode(errors="replace"))
        for site, html in zip(sites, pages)
    )


class _Page:
    """A parsed page with its elements mapped to nodes of the site style tree.

    Elements of different pages map to the same node if they have the same parent node, label, rank
    among siblings with that label, and number of such siblings. A ``path`` hashes only the labels.
    """

    def __init__(self, site: str, html: str) -> None:
        elements, self._blocks = parse_page(html)
        sibling_counts = Counter((elem.parent, elem.label) for elem in elements)
        child_labels: list[list[str]] = [[] for _ in elements]
        self._keys = [_hash(site)]
        paths = [0]
        ranks = Counter()
        for elem in elements[1:]:
            group = elem.parent, elem.label
            ranks[group] += 1
            child_labels[elem.parent].append(elem.label)
            self._keys.append(
                _hash(
                    f"{self._keys[elem.parent]} {elem.label} {ranks[group]} {sibling_counts[group]}"
                )
            )
            paths.append(_hash(f"{paths[elem.parent]} {elem.label}"))
        self.nodes = [
            (
                idx,
                elem.parent,
                self._keys[idx],
                paths[idx],
                _hash(",".join(child_labels[idx])),
                *_HINTS(elem),
            )
            for idx, elem in enumerate(elements)
        ]
        self.layout = _hash(repr(self.nodes))

    def texts(self) -> list[tuple[int, str]]:
        return [(block.element, block.text) for block in self._blocks]

    def features(self) -> list[tuple[int, int, int, int]]:
        distinct = {(block.element, block.text): block.linked for block in self._blocks}
        return [
            (self._keys[idx], _hash(text), len(text), link_chars)
            for (idx, text), link_chars in distinct.items()
        ]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)
