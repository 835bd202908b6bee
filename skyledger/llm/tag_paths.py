"""Build a page's tag path tree, with aggregate text statistics for each path."""

from dataclasses import dataclass

import regex

from skyledger.llm.html_blocks import CONTAINER_TAGS, TextBlock, Element

_PUNCTUATION = regex.compile(r"\p{Terminal_Punctuation}")


@dataclass(eq=False, repr=False, slots=True)
class TagPath:
    """Statistics for elements with the same path from the root; ``like`` is a representative."""

    parent: "TagPath | None"
    like: Element
    is_container: bool
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0


def build_tag_paths(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, TagPath]:
    """Map each element to its tag path. In value order, a path first appears after its parent."""
    paths_by_element: dict[Element, TagPath] = {}
    paths_by_key: dict[tuple, TagPath] = {}
    for element in elements:
        parent = paths_by_element.get(element.parent)
        is_container = _is_container(element)
        key = (
            parent,
            element.tag,
            element.is_furniture,
            is_container and _container_signature(element),
        )
        if key not in paths_by_key:
            paths_by_key[key] = TagPath(parent, element, is_container)
        paths_by_element[element] = paths_by_key[key]
        paths_by_key[key].elements += 1
    for block in blocks:
        path = paths_by_element[block.element]
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.marks += len(_PUNCTUATION.findall(block.text))
    return paths_by_element


def _is_container(element: Element) -> bool:
    """Return whether the element has a container tag or is a layout cell.

    A table cell counts as layout if it is named or contains blocks, unless it is in an article.
    """
    is_layout = element.tag == "td" and bool(element.names or element.holds)
    return element.tag in CONTAINER_TAGS or is_layout and not element.in_article


def _container_signature(container: Element) -> frozenset:
    """Return the key that distinguishes same-tag containers: names, or else contained tags."""
    return container.names or frozenset(
        () if container.tag == "section" else container.holds
    )
