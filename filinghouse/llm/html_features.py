"""Extract site- and language-independent numeric features from HTML tree nodes."""

from collections.abc import Sequence
from itertools import chain

import numpy as np

from filinghouse.llm.arrays import lengths_to_bounds, owners
from filinghouse.llm.html_tree import CONTENT, FURNITURE, TEXT, Tree
from filinghouse.llm.tree_crf import Forest, group_nodes_by_depth

# Two edge types, because text nodes correlate more strongly with their parent than elements do.
LINK_KINDS = 2

_TAG_GROUPS = {
    "text": (TEXT,),
    "paragraph": ("p", "blockquote", "pre"),
    "title": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "item": ("li", "dd", "dt", "caption", "figcaption"),
    "cell": ("td", "th"),
    "list": ("ul", "ol", "dl", "table", "tbody", "thead", "tr", "figure"),
    "header": ("header", "hgroup"),
    "article": ("article",),
    "main": ("main",),
}
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS.values()) for tag in tags
}
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


def extract_features(trees: Sequence[Tree]) -> Forest:
    """Combine the trees into a single forest with a feature vector for each node."""
    nodes = _NodeArrays(trees)
    is_text = nodes.is_a["text"]
    prose_chars = nodes.sum_below(nodes.own_prose)
    total_chars = nodes.sum_below(nodes.own_chars)
    link_density = 1 - (prose_chars + 1e-9) / (total_chars + 1e-9)

    in_content = nodes.any_above(nodes.hints == CONTENT)
    is_candidate = ~_in_boilerplate(nodes, in_content, prose_chars)
    candidate_chars = nodes.sum_below(nodes.own_prose * is_candidate)
    is_title = nodes.is_a["title"] & (candidate_chars > 0)
    in_article = _in_lead_article(nodes)
    is_main_container = _find_main_container(
        nodes, nodes.own_prose * is_candidate, is_title, in_article
    )
    in_main_container = nodes.any_above(is_main_container)
    is_main_title = _find_in_or_before_zone(nodes, is_title, in_main_container)
    is_common_ancestor = (nodes.sum_below(is_main_container) > 0) & (
        nodes.sum_below(is_main_title) > 0
    )
    in_story = nodes.any_above(
        (nodes.sum_below(is_common_ancestor) == 1) & (nodes.depths > 0)
    )

    def is_outside_zone(in_zone: np.ndarray) -> np.ndarray:
        """Flag nodes outside the zone, on pages where it holds some of the main container's text."""
        return ~in_zone & nodes.page_max(
            in_zone & in_main_container & is_text & is_candidate
        )

    element_ids = np.where(is_text, nodes.parents, np.arange(len(total_chars)))
    shared_features = [
        np.ones(len(total_chars)),
        link_density,
        link_density > 0.7,
        np.log1p(prose_chars) / 5 * is_candidate,
        ~is_candidate,
        *(
            in_zone & is_candidate
            for in_zone in (in_content, in_article, in_main_container, in_story)
        ),
        *map(is_outside_zone, (in_content, in_article, in_story)),
        is_main_title[element_ids],
        *(
            nodes.is_a[name][element_ids]
            for name in ("paragraph", "heading", "item", "cell")
        ),
    ]
    text_features = [
        [text.endswith(_SENTENCE_ENDS) for text in nodes.texts],
        ["©" in text for text in nodes.texts],
    ]
    element_features = [
        candidate_chars / np.maximum(candidate_chars[nodes.roots], 1),
        nodes.is_a["list"],
    ]
    features = np.hstack(
        [
            np.array(shared_features + text_features, np.float32).T * is_text[:, None],
            np.array(shared_features + element_features, np.float32).T
            * (~is_text & (total_chars > 0))[:, None],
        ]
    )
    return Forest(nodes.parents, nodes.depths, is_text.astype(np.int64), features)


class _NodeArrays:
    """Columnar view of the nodes of multiple trees, with subtree and ancestor aggregations.

    A root is its own parent. Prose is text outside links.
    """

    def __init__(self, trees: Sequence[Tree]):
        def concat_field(name: str) -> list:
            return list(chain.from_iterable(getattr(tree, name) for tree in trees))

        bounds = lengths_to_bounds([len(tree.parents) for tree in trees])
        self.roots = bounds[owners(bounds)]
        self.parents = ancestors = (
            np.array(concat_field("parents"), np.int64) + self.roots
        )
        self.depths = (ancestors != np.arange(len(ancestors))).astype(np.int64)
        while np.any(ancestors != self.roots):
            self.depths = self.depths + self.depths[ancestors]
            ancestors = ancestors[ancestors]
        self._levels = group_nodes_by_depth(self.depths)

        group_ids = np.array(
            [_TAG_TO_GROUP.get(tag, -1) for tag in concat_field("tags")]
        )
        self.is_a = {
            name: group_ids == group_id for group_id, name in enumerate(_TAG_GROUPS)
        }
        self.is_a["other"] = group_ids < 0
        self.texts = concat_field("texts")
        self.hints = np.array(concat_field("hints"))
        self.own_chars = np.array([len(text) for text in self.texts], np.float64)
        self.own_prose = self.own_chars - concat_field("link_chars")

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.float64)
        for nodes in reversed(self._levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def any_above(self, mask: np.ndarray) -> np.ndarray:
        mask = mask.copy()
        for nodes in self._levels:
            mask[nodes] |= mask[self.parents[nodes]]
        return mask

    def nearest_above(self, mask: np.ndarray) -> np.ndarray:
        nearest = np.arange(len(mask))
        for nodes in self._levels:
            nearest[nodes] = np.where(mask[nodes], nodes, nearest[self.parents[nodes]])
        return nearest

    def page_max(self, values: np.ndarray) -> np.ndarray:
        max_by_root = np.zeros_like(values)
        np.maximum.at(max_by_root, self.roots, values)
        return max_by_root[self.roots]


def _in_boilerplate(
    nodes: _NodeArrays, in_content: np.ndarray, prose_chars: np.ndarray
) -> np.ndarray:
    """Flag boilerplate, exempting wrappers (a form, "sidebar-layout") of most of the page and its title."""
    has_title = nodes.sum_below(nodes.is_a["title"] | nodes.is_a["main"]) > 0
    wraps_page = prose_chars > np.where(has_title, 0.5, 0.95) * prose_chars[nodes.roots]
    wraps_page &= nodes.sum_below((nodes.hints == CONTENT) | nodes.is_a["title"]) > 0
    is_boilerplate = (nodes.hints == FURNITURE) | (nodes.is_a["header"] & ~in_content)
    return nodes.any_above(is_boilerplate & ~wraps_page)


def _in_lead_article(nodes: _NodeArrays) -> np.ndarray:
    """Flag nodes in an ``article``, skipping untitled ones as teasers if the page has a titled one."""
    is_titled_article = nodes.is_a["article"] & (
        nodes.sum_below(nodes.is_a["title"]) > 0
    )
    return nodes.any_above(
        is_titled_article | (nodes.is_a["article"] & ~nodes.page_max(is_titled_article))
    )


def _find_main_container(
    nodes: _NodeArrays,
    prose_chars: np.ndarray,
    is_title: np.ndarray,
    is_boosted: np.ndarray,
) -> np.ndarray:
    """Flag each page's top container by weighted prose length. Child containers count partially."""
    is_a = nodes.is_a
    # Treat a table cell with multiple text nodes as a layout container.
    is_layout_cell = is_a["cell"] & (nodes.sum_below(is_a["text"]) > 1)
    containers = nodes.nearest_above(
        is_a["other"] | is_a["article"] | is_a["main"] | is_layout_cell
    )
    parent_containers = containers[nodes.parents[containers]]
    score = np.bincount(containers, prose_chars, len(containers))
    score += 0.7 * np.bincount(
        parent_containers,
        prose_chars * (parent_containers != nodes.roots),
        len(containers),
    )
    score[np.unique(containers[is_title])] *= 5
    score[is_boosted] *= 5
    return (score > 0) & (score == nodes.page_max(score))


def _find_in_or_before_zone(
    nodes: _NodeArrays, mask: np.ndarray, in_zone: np.ndarray
) -> np.ndarray:
    """Select each page's flagged nodes in the zone, falling back to the last one before it."""
    positions = np.arange(len(mask))
    is_candidate = mask & (positions <= nodes.page_max(positions * in_zone))
    return is_candidate & (
        in_zone | (positions == nodes.page_max(positions * is_candidate))
    )
