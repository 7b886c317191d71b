"""Classifier features for a page's text blocks and for the edges between them.

Each feature family yields named columns with one value per block or per edge, for a whole batch of
pages. A page's feature values never depend on the other pages in the batch.
"""

import numpy as np

from pinpost.llm.block_classifier import Features
from pinpost.llm.html_blocks import HINTS, SECTION_KEYWORDS, ParsedPages

_SENTENCE_ENDS = tuple('.!?…。:"”')
_BOILERPLATE_CHARS = "©|·»"
_BLOCK_TYPES = ("title", "heading", "paragraph")
# Individual hints, plus each section's match levels pooled so rare levels benefit from common ones.
_CONTAINER_HINTS = {hint: [hint] for hint in HINTS if hint not in _BLOCK_TYPES} | {
    f"any {section} name": [hint for hint in HINTS if hint.startswith(f"{section} ")]
    for section in SECTION_KEYWORDS
}
_ARTICLE_HINTS = ("article", "article named")
_MAIN_CONTENT_HINTS = (*_ARTICLE_HINTS, "main", "content named")


class Layout:
    """Structural features of the element trees for a batch of pages.

    Elements that only wrap another carry no information about proximity. A node's ``unit`` is
    therefore the outermost element with the same blocks, and its ``group`` is the nearest ancestor
    with more blocks.
    """

    def __init__(self, pages: ParsedPages):
        self.pages = pages
        self.nodes = np.arange(len(pages.parents))
        self.page_of = np.repeat(
            np.arange(len(pages.bounds) - 1), np.diff(pages.bounds)
        )
        self.lengths = np.array([len(text) for text in pages.texts], np.int64)
        self._roots = np.flatnonzero(pages.parents == self.nodes)[self.page_of]
        self._blocks, self._characters = self._inside(1), self._inside(self.lengths)
        self._linked = self._inside(np.rint(self.lengths * pages.link_shares))
        self._has_controls = pages.inside(pages.controls) > 0
        self._is_title = (pages.above(pages.has("title")) > 0) & (
            pages.link_shares < 0.5
        )
        self._has_title = self._inside(self._is_title) > 0

        is_wrapped = self._blocks[pages.parents] == self._blocks
        units = np.where(is_wrapped, pages.parents, self.nodes)
        while (units[units] != units).any():
            units = units[units]
        self._units = units
        self._groups = pages.parents[units]
        self._shapes = list(self._block_shapes())

    def is_prose(self) -> np.ndarray:
        """Return a mask of the blocks outside any heading, list, inset or header."""
        return (
            self.pages.above(
                self.pages.has("title", "heading", "list", "inset", "header")
            )
            == 0
        )

    def own_features(self) -> Features:
        """Yield features of each block's text, its enclosing groups and its ancestors' hints."""
        pages = self.pages
        group = self._groups[self.pages.leaves]
        yield from self._shapes
        for prefix, nodes in (("group", group), ("wider group", self._groups[group])):
            yield from self._contents(prefix, nodes)
            yield f"{prefix}: share of page", self._characters[
                nodes
            ] / self._characters[self._roots]
        for container, hints in _CONTAINER_HINTS.items():
            yield f"in titled {container}", pages.above(
                pages.has(*hints) & self._has_title
            ) > 0
            yield f"in untitled {container}", pages.above(
                pages.has(*hints) & ~self._has_title
            ) > 0

    def features_beside(self, leads: np.ndarray) -> Features:
        """Yield features of each block's text and of the tree path to it from its page's lead block.

        ``leads`` holds the lead's index for each block. The path ascends to the lowest common
        ancestor (LCA) and then descends a branch. This distinguishes hints on shared ancestors,
        such as a layout wrapper named after its sidebar, from hints that separate the two blocks.
        """
        pages = self.pages
        block_indices = np.arange(len(leads))
        contains_lead = self._inside(block_indices == leads) > 0
        branches = pages.above(
            self.nodes * (~contains_lead & contains_lead[pages.parents])
        )
        branches[leads] = pages.leaves[leads]
        lead_child_by_node = self.nodes.copy()
        np.maximum.at(
            lead_child_by_node, pages.parents[contains_lead], self.nodes[contains_lead]
        )
        lca_nodes = pages.parents[branches]
        lead_branches = lead_child_by_node[lca_nodes]
        in_lead_group = self._blocks[lead_branches] == 1

        def count_path_nodes(
            mask: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Count the nodes in ``mask`` that enclose both blocks, only the lead, and only the block."""
            total = pages.above(mask)
            shared = pages.above(mask & contains_lead)
            return shared, total[leads] - shared, total - shared

        _, steps_up, steps_down = count_path_nodes(
            (self._units == self.nodes) & (self._blocks > 1)
        )
        in_article = count_path_nodes(pages.has(*_ARTICLE_HINTS))[0] > 0
        for name, values in (*self._shapes, *self._contents("branch", branches)):
            yield name, values
            yield f"in the lead's article, {name}", values * in_article
        yield from self._contents("fork", lca_nodes)
        yield "is the lead", block_indices == leads
        yield "groups climbed", np.log1p(steps_up)
        yield "groups descended", np.log1p(steps_down)
        yield "in the lead's group", in_lead_group
        yield "leaves the title's group", self._has_title[
            lead_branches
        ] & ~in_lead_group
        yield "size of the lead's branch", _saturate_lengths(
            self._characters[lead_branches] / 4
        ) * ~in_lead_group
        yield "leaves a title and a line", self._has_title[lead_branches] & (
            self._blocks[lead_branches] == 2
        )
        yield "share of the fork", self._characters[branches] / self._characters[
            lca_nodes
        ]
        yield "styled like the lead's branch", pages.styles[branches] == pages.styles[
            lead_branches
        ]
        title_counts = np.cumsum(self._is_title)
        yield "before the lead's title", title_counts < title_counts[leads]
        yield "is the lead's title", self._is_title & (
            title_counts == title_counts[leads]
        )
        lead_lacks_context = (
            pages.above(pages.has(*_MAIN_CONTENT_HINTS) | self._has_title) == 0
        )[leads]
        branch_link_density = self._linked[branches] / self._characters[branches]
        for container, hints in _CONTAINER_HINTS.items():
            within, exited, entered = (
                count > 0 for count in count_path_nodes(pages.has(*hints))
            )
            yield f"within {container}", within
            yield f"within {container}, without title or article", within & lead_lacks_context
            yield f"leaves {container}", exited
            yield f"enters {container}", entered
            yield f"enters {container}, in the lead's article", entered & in_article
            yield f"enters {container}, by the branch's link share", entered * branch_link_density

    def ties(self) -> np.ndarray:
        """Return a (2, n) array of edges linking each block to its predecessors in the page and group."""
        groups = self._groups[self.pages.leaves]
        group_order = np.argsort(groups, kind="stable")
        group_edges = np.stack((group_order[:-1], group_order[1:]))
        group_edges = group_edges[
            :,
            (groups[group_edges[0]] == groups[group_edges[1]])
            & (group_edges[1] > group_edges[0] + 1),
        ]
        adjacent = np.flatnonzero(self.page_of[:-1] == self.page_of[1:])
        edges = np.hstack((np.stack((adjacent, adjacent + 1)), group_edges))
        return edges[:, np.argsort(edges[0], kind="stable")]

    def tie_features(self, edges: np.ndarray) -> Features:
        """Yield edge features measuring the proximity of two blocks in the text and in the tree."""
        leaves = self.pages.leaves[edges]
        (src_group, dst_group), styles = (
            self._groups[leaves],
            self.pages.styles[self._units[leaves]],
        )
        ancestor_hints = self.pages.above(self.pages.hints * (self._blocks > 1))[edges]
        yield "adjacent", edges[1] == edges[0] + 1
        yield "same group", src_group == dst_group
        yield "same style in one group", (src_group == dst_group) & (
            styles[0] == styles[1]
        )
        yield "same wider group", self._groups[src_group] == self._groups[dst_group]
        yield "same hints around", ancestor_hints[0] == ancestor_hints[1]

    def _inside(self, values: np.ndarray | int) -> np.ndarray:
        """Sum per-block integer values over each node's subtree."""
        node_values = np.zeros(len(self.nodes), np.int64)
        node_values[self.pages.leaves] = values
        return self.pages.inside(node_values)

    def _block_shapes(self) -> Features:
        texts = self.pages.texts
        has_separators = [
            any(char in text for char in _BOILERPLATE_CHARS) for text in texts
        ]
        yield "any block", np.ones(len(texts))
        yield "length", _saturate_lengths(self.lengths)
        yield "link share", self.pages.link_shares
        yield "link share, of several links", self.pages.link_shares * (
            self.pages.links > 1
        )
        yield "ends a sentence", np.array(
            [text.endswith(_SENTENCE_ENDS) for text in texts], bool
        )
        yield "has separators", np.array(has_separators, bool)
        for block_type in _BLOCK_TYPES:
            yield f"is a {block_type}", self.pages.above(self.pages.has(block_type)) > 0

    def _contents(self, prefix: str, nodes: np.ndarray) -> Features:
        yield f"{prefix}: link share", self._linked[nodes] / self._characters[nodes]
        yield f"{prefix}: mean length", _saturate_lengths(
            self._characters[nodes] / self._blocks[nodes]
        )
        yield f"{prefix}: one block", self._blocks[nodes] == 1
        yield f"{prefix}: has controls", self._has_controls[nodes]
        yield f"{prefix}: has a title", self._has_title[nodes]


def _saturate_lengths(lengths: np.ndarray) -> np.ndarray:
    """Map lengths to a saturating scale of 0 to 3, so that long paragraphs get similar values."""
    return 3 * lengths / (lengths + 80)
