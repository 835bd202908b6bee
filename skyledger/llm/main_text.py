"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path with long, punctuated text, while menus and notices have
other paths. Scoring paths instead of individual blocks keeps short paragraphs together with their
longer siblings.

1. Aggregate the text length, punctuation count and block count of each root-to-leaf path.
2. Smooth each ratio over the path tree, so that headings and lists benefit from nearby paragraphs.
   Ratios decay at each container and stop at boilerplate such as ``nav`` or ``class="ad"``.
3. Combine the smoothed ratios by geometric mean, weighted by proximity to the page title.
4. Select the paths that score at least a given fraction of the page's highest score.
"""

import math
from collections import defaultdict
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.llm.html_blocks import HEADING_TAGS, parse_blocks
from skyledger.llm.tag_paths import TagPath, build_tag_paths
from skyledger.llm.texts import text_or_empty

THRESHOLD = 0.5

# Decay factors for a ratio crossing a container boundary, outside and inside an article element.
_DECAY = 0.2
_DECAY_IN_ARTICLE = 0.9

# Weight of a path that is far from every h1. A path next to an h1 has weight 1.
_MIN_TITLE_PROXIMITY_WEIGHT = 0.3

# Paths above this link density are treated as link lists, except for article prose.
_MAX_LINK_DENSITY = 0.6

_PROSE_TAGS = HEADING_TAGS | {"p"}


def main_text(html: str | Column, threshold: float = THRESHOLD) -> Column:
    """Return each page's main text blocks in document order, joined by single spaces.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only
    pages return an empty string, and malformed HTML is parsed on a best-effort basis. Tied paths
    are selected together. Each page is processed independently and in full, with no shuffle.
    """

    @arrow_udf("string")
    def extract_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py(), threshold) for page in pages), pa.string()
        )

    return extract_pages(text_or_empty(html))


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page. See ``main_text``."""
    elements, blocks = parse_blocks(html)
    path_by_element = build_tag_paths(elements, blocks)
    scores = _score_paths(
        _remove_boilerplate(list(dict.fromkeys(path_by_element.values())))
    )
    min_score = threshold * max(scores.values(), default=0)
    # Lower the cutoff for h1, since the title is often just outside the paragraphs' container.
    selected = {
        p
        for p, score in scores.items()
        if score >= min_score * _DECAY ** (p.like.tag == "h1")
    }
    return " ".join(
        block.text for block in blocks if path_by_element[block.element] in selected
    )


def _score_paths(paths: list[TagPath]) -> dict[TagPath, float]:
    candidates = _select_candidate_paths(paths)
    text_ratios = {
        p: (p.chars - p.link_chars) / _normalisation_factor(p) for p in candidates
    }
    text_scores = _smooth(paths, text_ratios)
    punct_scores = _smooth(
        paths, {p: (1 + p.marks) / _normalisation_factor(p) for p in candidates}
    )
    titles = {p: 1.0 for p in candidates if p.like.tag == "h1"}
    # Title weight enters the highest-scoring child without decay, even if it is a container.
    subtree_sums = _aggregate_subtrees(
        paths, {p: ratio for p, ratio in text_ratios.items() if p not in titles}
    )
    best_child = {
        path.parent: path for path in sorted(paths, key=subtree_sums.__getitem__)
    }
    title_scores = _smooth(paths, titles, unfaded=set(best_child.values()))
    return {
        p: math.sqrt(text_scores[p] * punct_scores[p])
        * min(1, _MIN_TITLE_PROXIMITY_WEIGHT + title_scores[p])
        for p in candidates
    }


def _select_candidate_paths(paths: list[TagPath]) -> list[TagPath]:
    """Return the paths that contain text and are not link lists.

    If ``article`` elements contain paragraphs and every ``h1``, only paths inside them are
    returned, so a comment thread after the article cannot outscore it, however long it is.
    """
    candidates = [path for path in paths if path.blocks and not _is_link_list(path)]
    tag_contexts = {(path.like.tag, path.like.in_article) for path in candidates}
    if {("h1", True), ("p", True)} <= tag_contexts and (
        "h1",
        False,
    ) not in tag_contexts:
        return [path for path in candidates if path.like.in_article]
    return candidates


def _normalisation_factor(path: TagPath) -> float:
    """Return the divisor used to normalise a path's totals.

    The square root gives equal weight to the total and the per-block mean. Blocks that each have
    their own parent, such as teasers and comments, are scored by their mean only.
    """
    return math.sqrt(path.blocks * (path.parent or path).elements)


def _is_link_list(path: TagPath) -> bool:
    is_prose = path.like.in_article and path.like.tag in _PROSE_TAGS
    return path.link_chars > _MAX_LINK_DENSITY * path.chars and not is_prose


def _remove_boilerplate(paths: list[TagPath]) -> list[TagPath]:
    """Remove boilerplate paths and their descendants, except for page wrappers.

    A wrapper contains either ``main``, or the title and most of the text. If there is no ``h1``
    outside boilerplate, an ``article`` without siblings is treated as the title.
    """
    prose_chars = {
        path: 0 if path.like.tag == "h1" else path.chars - path.link_chars
        for path in paths
    }
    landmarks = {path: {path.like.tag} & {"main", "h1"} for path in paths}
    if not any(
        path.like.tag == "h1" and not path.parent.like.is_furniture for path in paths
    ):
        landmarks |= {
            p: {"h1"} for p in paths if p.like.tag == "article" and p.elements == 1
        }
    for path in reversed(paths[1:]):
        prose_chars[path.parent] += prose_chars[path]
        landmarks[path.parent] |= landmarks[path]

    content_paths = {paths[0]}
    for path in paths[1:]:
        has_most_text = (
            path.like.tag != "header" and 2 * prose_chars[path] > prose_chars[paths[0]]
        )
        wraps_page = (
            "main" in landmarks[path] or "h1" in landmarks[path] and has_most_text
        )
        if path.parent in content_paths and (wraps_page or not path.like.is_furniture):
            content_paths.add(path)
    return [path for path in paths if path in content_paths]


def _aggregate_subtrees(
    paths: list[TagPath], values: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Sum the values in each path's subtree bottom-up, applying decay at each container."""
    subtree_sums = defaultdict(float, values)
    for path in reversed(paths[1:]):
        subtree_sums[path.parent] += _outbound_decay(path) * subtree_sums[path]
    return subtree_sums


def _smooth(
    paths: list[TagPath],
    values: dict[TagPath, float],
    unfaded: Collection[TagPath] = (),
) -> dict[TagPath, float]:
    """For each path, sum all values in the tree, applying decay at each container crossed."""
    subtree_sums = _aggregate_subtrees(paths, values)
    smoothed = {paths[0]: subtree_sums[paths[0]]}
    for path in paths[1:]:
        outside_sum = max(
            0.0, smoothed[path.parent] - _outbound_decay(path) * subtree_sums[path]
        )
        smoothed[path] = (
            subtree_sums[path]
            + (1 if path in unfaded else _inbound_decay(path)) * outside_sum
        )
    return smoothed


def _inbound_decay(path: TagPath) -> float:
    if not path.is_container:
        return 1.0
    return (
        _DECAY_IN_ARTICLE
        if path.parent.like.in_article and path.like.tag != "article"
        else _DECAY
    )


def _outbound_decay(path: TagPath) -> float:
    """Return the child-to-parent decay. Repeated text-only containers count as paragraphs."""
    is_paragraph = path.elements > path.parent.elements and path.like.holds <= {"p"}
    return 1.0 if is_paragraph else _inbound_decay(path)
