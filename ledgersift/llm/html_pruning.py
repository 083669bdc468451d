"""Select the main-content branches of a page layout using site-level statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from ledgersift.llm.html_hints import ARTICLE, FURNITURE, HEADER, MAIN, TITLE

# The more styles a node has, the more its presentation is weighted relative to its content (Yi, Liu and Li, 2003).
_ATTENUATION = 0.9

# Importance floor for text that never varies, so a site of identical pages still yields main content.
_MIN_IMPORTANCE = 0.05

# Text weight decays to a third at each ancestor level, which distinguishes one article from many comments.
_PARENT_SHARE = 1 / 3

# Branches marked up as the article, or containing a title, get a bonus of a few words' weight and a score multiplier.
_CLAIM_CHARS = 50
_CLAIM_FACTOR = 4
_TITLE_FACTOR = 2

# A container whose direct text exceeds this fraction of a branch's weight belongs to the same text flow.
_FLOW_SHARE = 0.2


class SiteNode(NamedTuple):
    """A layout node with its statistics from the site style tree. Character counts are per-page averages.

    ``is_part`` indicates whether siblings with the same signature continue the same text.
    """

    parent: int
    signature: int
    mark: int
    is_box: bool
    is_list: bool
    is_part: bool
    styles: int
    presentation: float
    content: float
    chars: float
    link_chars: float

    @property
    def prose_chars(self) -> float:
        """Number of non-link characters in the node's direct text."""
        return self.chars - self.link_chars


def select_content_nodes(
    nodes: Sequence[SiteNode], threshold: float, max_link_density: float
) -> list[bool]:
    """Return a mask of the nodes whose text is kept. Parents must precede their children in ``nodes``.

    The main branch is the one with the most important text, plus continuation siblings with the same signature.
    Everything outside it is pruned, except the nodes from its title up to the branch. Within it, a container is
    pruned if it is mostly links, or if nothing in it reaches ``threshold`` times the main branch's importance.
    """
    is_eligible, is_in_article = _resolve_roles(nodes)
    direct_weights = [
        eligible * node.prose_chars * max(node.content, _MIN_IMPORTANCE)
        for node, eligible in zip(nodes, is_eligible)
    ]
    subtree_weights = list(direct_weights)
    weighted_chars = [node.content * node.chars for node in nodes]
    chars = [node.chars for node in nodes]
    link_chars = [node.link_chars for node in nodes]
    max_importance = [node.content * bool(node.chars) for node in nodes]
    importance_sums = list(weighted_chars)
    for i, node in reversed(list(enumerate(nodes))):
        content_factor = _ATTENUATION**node.styles
        composite_importance = (
            1 - content_factor
        ) * node.presentation + content_factor * importance_sums[i] / (chars[i] or 1)
        max_importance[i] = max(
            max_importance[i], composite_importance * bool(chars[i])
        )
        if i and is_eligible[i]:
            parent = node.parent
            subtree_weights[parent] += _PARENT_SHARE * subtree_weights[i]
            importance_sums[parent] += composite_importance * chars[i]
            max_importance[parent] = max(max_importance[parent], max_importance[i])
            for totals in (chars, link_chars, weighted_chars):
                totals[parent] += totals[i]

    titles = [
        i for i, node in enumerate(nodes) if node.mark == TITLE and is_eligible[i]
    ]
    title_parents = {nodes[i].parent for i in titles if nodes[i].content >= threshold}
    main_index = _find_main_branch(
        nodes, direct_weights, subtree_weights, is_in_article, title_parents
    )
    importance_cutoff = (
        threshold * weighted_chars[main_index] / (chars[main_index] or 1)
    )
    sibling_key = (nodes[main_index].parent, nodes[main_index].signature)
    content_roots = {main_index} | {
        i
        for i, node in enumerate(nodes)
        if node.is_part and (node.parent, node.signature) == sibling_key
    }
    keep_mask = [False] * len(nodes)

    def keep_subtrees(roots: set[int]) -> None:
        for i, node in enumerate(nodes):
            is_menu = (node.is_box or node.is_list) and link_chars[
                i
            ] > max_link_density * chars[i]
            is_noise = i != main_index and (
                is_menu or (node.is_box and max_importance[i] < importance_cutoff)
            )
            is_reachable = (i in roots and node.parent not in roots) or (
                i > 0 and keep_mask[node.parent]
            )
            keep_mask[i] |= is_reachable and is_eligible[i] and not is_noise

    keep_subtrees(content_roots)
    preceding_titles = [
        i
        for i in titles
        if i < min(content_roots) and nodes[i].content >= importance_cutoff
    ]
    if preceding_titles and not any(keep_mask[i] for i in titles):
        keep_subtrees(
            set(range(preceding_titles[-1], min(content_roots)))
            - set(_iter_ancestors(nodes, main_index))
        )
    return keep_mask


def _iter_ancestors(nodes: Sequence[SiteNode], i: int) -> Iterator[int]:
    while (i := nodes[i].parent) >= 0:
        yield i


def _resolve_roles(nodes: Sequence[SiteNode]) -> tuple[list[bool], list[bool]]:
    """Return two masks: the nodes outside boilerplate, and the subset of those inside a main or article element."""
    prose_chars = [node.prose_chars for node in nodes]
    subtree_roles = [{node.mark} for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        prose_chars[nodes[i].parent] += prose_chars[i]
        subtree_roles[nodes[i].parent] |= subtree_roles[i]
    required_roles = {TITLE} | (subtree_roles[0] & {ARTICLE, MAIN})
    is_eligible, is_in_article = [True], [False]
    for i, node in enumerate(nodes[1:], 1):
        # Some sites wrap the whole page in a form, or in a container named after its sidebar.
        is_wrapper = MAIN in subtree_roles[i] or (
            required_roles <= subtree_roles[i] and 2 * prose_chars[i] > prose_chars[0]
        )
        has_content_parent = is_in_article[node.parent] or (
            node.parent > 0 and nodes[node.parent].prose_chars > 0
        )
        is_boilerplate = node.mark == FURNITURE or (
            node.mark == HEADER and not has_content_parent
        )
        is_eligible.append(
            is_eligible[node.parent] and (is_wrapper or not is_boilerplate)
        )
        is_in_article.append(
            is_eligible[i]
            and (is_in_article[node.parent] or node.mark in (MAIN, ARTICLE))
        )
    return is_eligible, is_in_article


def _find_main_branch(
    nodes: Sequence[SiteNode],
    direct_weights: list[float],
    subtree_weights: list[float],
    is_in_article: list[bool],
    title_parents: set[int],
) -> int:
    """Return the index of the highest-scoring node, expanded to its enclosing article element or text flow."""

    def score(i: int) -> float:
        boost = _CLAIM_FACTOR ** is_in_article[i] * _TITLE_FACTOR ** (
            i in title_parents and i > 0
        )
        return (subtree_weights[i] + _CLAIM_CHARS * (boost > 1)) * boost

    main_index = best_index = max(range(len(nodes)), key=score)
    for i in [best_index, *_iter_ancestors(nodes, best_index)]:
        if nodes[i].mark == ARTICLE:
            return i
        if direct_weights[i] > _FLOW_SHARE * subtree_weights[best_index]:
            main_index = i
        if nodes[i].mark == MAIN:
            break
    return main_index
