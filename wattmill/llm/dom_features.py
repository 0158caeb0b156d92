"""Compute language-independent numeric features for each DOM node."""

import numpy as np

from wattmill.llm.dom import BOILERPLATE_HINTS, DomForest, NodeHint

SENTENCE_TERMINATORS = tuple(".!?。")


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix with one row per feature and one column per node."""
    depth = forest.above(np.ones(len(forest)))
    is_wrapper = _find_content_wrappers(forest)
    features = [
        depth,
        *_density_features(forest),
        *_hint_features(forest, is_wrapper),
        *_sibling_features(forest),
    ]
    return np.array(
        [*features, *_position_features(forest, depth, is_wrapper)], np.float32
    )


def _find_content_wrappers(forest: DomForest) -> np.ndarray:
    """Return a mask of the nodes that contain a title, a main element or the page's first article.

    Boilerplate hints on these nodes are ignored, since a wrapper may be a form or be named after a
    sidebar or comment section that it also contains.
    """
    is_boilerplate = forest.marked(BOILERPLATE_HINTS)
    contains_title = (
        forest.below(forest.tag_marks & (NodeHint.TITLE | NodeHint.MAIN).value != 0) > 0
    )
    in_boilerplate = forest.above(is_boilerplate & ~contains_title)[forest.parent] > 0
    has_article_keyword = forest.word_marks & NodeHint.ARTICLE.value != 0
    is_article = (
        (forest.tag_marks == NodeHint.ARTICLE.value)
        & ~in_boilerplate
        & (has_article_keyword | ~is_boilerplate)
    )
    return contains_title | (
        forest.below(np.arange(len(forest)) == _argmax_per_page(forest, is_article)) > 0
    )


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _density_features(forest: DomForest) -> list[np.ndarray]:
    """Compute each subtree's text length and its density of links, markup, sentences and form fields."""
    is_text = forest.chars > 0
    chars = forest.below(forest.chars)
    blocks = forest.below(is_text)
    fields = forest.below(forest.fields)
    link_density = _share(forest.below(forest.link_chars), chars)
    sentences = forest.below(
        np.array([text.endswith(SENTENCE_TERMINATORS) for text in forest.text])
    )
    copyrights = forest.below(np.array(["©" in text for text in forest.text]))
    grandparent = forest.parent[forest.parent]
    return [
        is_text,
        chars,
        blocks,
        link_density,
        link_density[grandparent],
        _share(chars, chars[forest.roots][forest.page]),
        _share(chars, blocks),
        _share(chars, forest.below(forest.inline_tags + ~is_text)),
        _share(sentences, blocks),
        _share(copyrights, blocks),
        _share(fields, blocks),
        _share(fields, blocks)[forest.parent],
        _share(fields, blocks)[grandparent],
    ]


def _hint_features(forest: DomForest, is_wrapper: np.ndarray) -> list[np.ndarray]:
    """Compute features from the tag and keyword hints on a node's ancestors, descendants and page."""
    landmarks = [
        forest.tag_marks & hint.value != 0
        for hint in (NodeHint.ARTICLE, NodeHint.MAIN, NodeHint.TITLE)
    ]
    landmarks.append(forest.marked(NodeHint.ARTICLE | NodeHint.MAIN | NodeHint.CONTENT))
    ancestor_counts = [forest.above(mask) for mask in landmarks]
    subtree_counts = [forest.below(mask) for mask in landmarks]
    only_elsewhere = [
        (below[forest.roots][forest.page] > 0) & (below + above == 0)
        for above, below in zip(ancestor_counts, subtree_counts)
    ]
    inherited = [
        forest.above(forest.marked(hint) & ~(is_wrapper & (hint in BOILERPLATE_HINTS)))
        for hint in NodeHint
    ]
    return [*inherited, *ancestor_counts, *subtree_counts, *only_elsewhere]


def _sibling_features(forest: DomForest) -> list[np.ndarray]:
    """Compute features that compare a node and its parent with their respective siblings."""
    chars = forest.below(forest.chars)
    ones = np.ones(len(forest))
    sibling_count = forest.among_children(ones)[forest.parent]
    signature_groups = np.unique_all(forest.parent << 32 | forest.signature)
    paragraphs = forest.among_children(
        forest.marked(NodeHint.PARAGRAPH | NodeHint.TITLE)
    )[forest.parent]
    preceding_chars = np.cumsum(forest.chars) - forest.chars
    node_features = [
        sibling_count,
        signature_groups.counts[signature_groups.inverse_indices],
        _share(paragraphs, sibling_count),
        _share(chars, chars[forest.parent]),
        _share(preceding_chars - preceding_chars[forest.parent], chars[forest.parent]),
    ]
    return [*node_features, *(values[forest.parent] for values in node_features)]


def _position_features(
    forest: DomForest, depth: np.ndarray, is_wrapper: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to the most likely headline and the densest prose container."""
    nodes = np.arange(len(forest))
    prose_chars = forest.below(forest.chars - forest.link_chars)
    in_landmark = (
        forest.above(forest.marked(NodeHint.ARTICLE | NodeHint.MAIN | NodeHint.CONTENT))
        > 0
    )
    in_boilerplate = forest.above(forest.marked(BOILERPLATE_HINTS) & ~is_wrapper) > 0
    in_header = forest.above(forest.marked(NodeHint.HEADER)) > 0

    score = (
        1
        + 8 * forest.marked(NodeHint.TITLE) * (in_landmark | ~in_header)
        + 2 * in_landmark
    )
    headline = _argmax_per_page(
        forest,
        score
        * (
            forest.marked(NodeHint.TITLE | NodeHint.HEADING)
            & ~in_boilerplate
            & (prose_chars > 0)
        ),
    )
    direct_prose = forest.among_children(
        prose_chars * (forest.below(forest.chars > 0) == 1)
    )
    direct_prose[
        forest.marked(
            NodeHint.PARAGRAPH
            | NodeHint.TITLE
            | NodeHint.HEADING
            | NodeHint.ITEM
            | NodeHint.EXHIBIT
        )
    ] = 0
    contains_headline = (nodes <= headline) & (headline < forest.end)
    boost = np.where(in_boilerplate, 0, 1 + 3 * in_landmark) * (
        1 + forest.above(contains_headline) ** 2
    )
    densest_container = _argmax_per_page(forest, direct_prose * boost)

    features = [in_boilerplate, forest.below(forest.chars * ~in_boilerplate)]
    for landmark in (headline, densest_container):
        contains_landmark = (nodes <= landmark) & (landmark < forest.end)
        common_ancestor_depth = forest.above(contains_landmark)
        features += [contains_landmark, depth[landmark] > 1, np.sign(nodes - landmark)]
        features += [
            depth[landmark] - common_ancestor_depth,
            depth - common_ancestor_depth,
        ]
    # The article is usually the lowest common ancestor of the two landmarks.
    contains_both = contains_landmark & (contains_headline | (depth[headline] == 1))
    return [
        *features,
        forest.below(contains_both)[forest.roots][forest.page]
        - forest.above(contains_both),
    ]


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the first highest-scoring node on its page, or the root if all scores are 0."""
    max_indices = np.flatnonzero(
        scores == np.maximum.reduceat(scores, forest.roots)[forest.page]
    )
    return max_indices[np.searchsorted(max_indices, forest.roots)][forest.page]
