"""Parse an HTML page into visible text blocks and their enclosing block elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by role. Any other tag is treated as inline and does not split a text block.
CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav "
    "section".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

# Words in those attributes that indicate boilerplate. Names that start with a modifier word, such
# as "has-sidebar", are ignored.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """A block element. ``holds`` contains the tags of its direct block-level children."""

    parent: "Element | None"
    tag: str
    names: frozenset[tuple[str, ...]] = frozenset()
    is_furniture: bool = False
    in_article: bool = False
    holds: set[str] = field(default_factory=set)


@dataclass(slots=True)
class TextBlock:
    """A block of whitespace-normalised text and the number of its characters inside links."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the page's block elements (body first) and text blocks, both in document order."""
    parser = _BlockParser()
    # Neutralise marked sections, because HTMLParser raises on ones it does not recognise.
    parser.feed(html.replace("<![", "<! ["))
    # Flush trailing text with whitespace. Calling close() would parse an unterminated tag or
    # comment as text, in quadratic time; browsers drop it.
    parser.feed("\n")
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    """Linear-time HTML parser that tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element(None, "body")]
        self.blocks: list[TextBlock] = []
        # Stack of open tags, as (tag, block element that owns its text, is hidden).
        self._open = [("", self.elements[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)

        _, element, hidden = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        # Heading ids reflect the heading text and classes in code reflect syntax, not page layout.
        is_content = (
            tag in HEADING_TAGS and "class" not in attributes or self._open_tags["pre"]
        )
        names = (
            _tokenize_element_names(attributes)
            if attrs and not is_content
            else frozenset()
        )
        is_boilerplate = _is_boilerplate(tag, names, element.in_article)
        if is_block:
            element.holds.add(tag)
            in_article = element.in_article or tag == "article"
            self.elements.append(
                element := Element(element, tag, names, is_boilerplate, in_article)
            )
        hidden = hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        self._open.append((tag, element, hidden or is_boilerplate and not is_block))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
        closes_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
        while self._open_tags[tag]:
            open_tag, element, _ = self._open[-1]
            if open_tag == element.tag and not closes_blocks:
                return
            self._open.pop()
            self._open_tags[open_tag] -= 1
            if open_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _tokenize_element_names(attributes: dict[str, str]) -> frozenset[tuple[str, ...]]:
    """Split each class, id, role and itemprop name into lowercase words, dropping digits."""
    names = " ".join(attributes.get(attr, "") for attr in _NAMING_ATTRIBUTES).split()
    tokenized_names = (
        tuple(word.lower() for word in _NAME_WORD.findall(name)) for name in names
    )
    return frozenset(name for name in tokenized_names if name)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _is_boilerplate(
    tag: str, names: frozenset[tuple[str, ...]], in_article: bool
) -> bool:
    """Check for boilerplate markers. An article's header is exempt, as it contains the title."""
    markers = {tag} & _BOILERPLATE_TAGS
    for name in names:
        if name[0] not in _MODIFIER_WORDS:
            markers |= _BOILERPLATE_WORDS.intersection(name)
    return bool(markers - {"header"} if in_article else markers)
