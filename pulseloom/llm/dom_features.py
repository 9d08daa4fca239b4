"""Per-node DOM features for the main-text classifier."""

import numpy as np

from pulseloom.llm.dom import HINT_WORDS, KINDS, Forest


def node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix of shape (features, nodes). Each page's features are independent of other pages."""
    node_chars = np.fromiter(map(len, forest.texts), np.int64, len(forest.texts))
    roots = np.flatnonzero(forest.is_kind("page"))[
        np.cumsum(forest.is_kind("page")) - 1
    ]
    subtree = _density_features(forest, node_chars, roots) + _sibling_features(
        forest, forest.below(node_chars)
    )
    parents = forest.parents
    ancestor_features = [
        values[nodes] for nodes in (parents, parents[parents]) for values in subtree
    ]
    return np.array(
        _markup_features(forest)
        + _position_features(forest, node_chars, roots)
        + subtree
        + ancestor_features,
        np.float32,
    )


def _markup_features(forest: Forest) -> list[np.ndarray]:
    """Compute features from the kinds and attribute hints of each node and its ancestors."""
    kind_flags = [forest.is_kind(kind) for kind in ("text", "box")]
    ancestor_counts = [forest.above(forest.is_kind(kind)) for kind in KINDS[2:]]
    hint_flags = [forest.hints >> bit & 1 for bit in range(len(HINT_WORDS))]
    is_content = (
        forest.is_kind("article") | forest.is_kind("main") | (forest.hints == 1)
    )
    is_boilerplate = forest.is_kind("margin") | (forest.hints >> 2 > 0)
    summary = [
        forest.above(is_boilerplate),
        forest.above(is_content),
        forest.below(is_content),
    ]
    # A layout wrapper such as "with-sidebar" contains the headline, whereas an actual sidebar does not.
    summary.append(
        forest.above(is_boilerplate & (forest.below(forest.is_kind("title")) == 0))
    )
    return (
        kind_flags
        + ancestor_counts
        + [forest.above(values) for values in hint_flags]
        + summary
    )


def _density_features(
    forest: Forest, node_chars: np.ndarray, roots: np.ndarray
) -> list[np.ndarray]:
    """Compute text length, link density, text density and related features for each subtree."""
    chars = forest.below(node_chars)
    link_chars = forest.below(forest.link_chars)
    non_link_chars = np.maximum(chars - link_chars, 0)
    paragraph_chars = np.bincount(
        forest.parents, non_link_chars * forest.is_kind("paragraph"), len(chars)
    )
    return [
        chars,
        _safe_ratio(link_chars, chars),
        _safe_ratio(chars, forest.ends - np.arange(len(chars))),
        _safe_ratio(non_link_chars, non_link_chars[roots]),
        _safe_ratio(paragraph_chars, non_link_chars[roots]),
        forest.below(forest.is_kind("title")),
        forest.below(forest.controls),
    ]


def _sibling_features(forest: Forest, chars: np.ndarray) -> list[np.ndarray]:
    """Compute features that compare each node with its siblings."""
    parents = forest.parents
    nodes = np.arange(len(chars))
    n_siblings = np.bincount(parents, parents != nodes, len(nodes))[parents]
    _, group_ids, group_sizes = np.unique(
        parents * len(KINDS) + forest.kinds, return_inverse=True, return_counts=True
    )
    return [
        n_siblings,
        _safe_ratio(group_sizes[group_ids], n_siblings),
        _safe_ratio(chars, chars[parents]),
        _safe_ratio(nodes - parents - 1, forest.ends[parents] - parents),
    ]


def _position_features(
    forest: Forest, node_chars: np.ndarray, roots: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position in the page and relative to the headline, plus page-level landmark counts."""

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[roots]

    is_title = forest.is_kind("title")
    is_box = forest.is_kind("box")
    n_titles = forest.below(is_title)
    return [
        forest.above(np.ones(len(roots))),
        _safe_ratio(sum_preceding(node_chars), forest.below(node_chars)[roots]),
        sum_preceding(is_title),
        n_titles[roots] - sum_preceding(is_title),
        n_titles[roots],
        forest.above(n_titles == 0),
        forest.above((n_titles == 0) & is_box),
        forest.below(forest.is_kind("article"))[roots],
        forest.below(forest.is_kind("main"))[roots],
        forest.below(forest.hints & 1)[roots],
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
