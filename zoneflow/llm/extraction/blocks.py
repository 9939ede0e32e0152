"""Parse an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is never rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li
    main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)

_WRAPPER_TAGS = ("div", "form", "main", "section")

# Elements implicitly closed by each start tag. Any block-level start tag also closes a paragraph.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Page section types (cues), with the tag names and class, id and role keywords that indicate them.
ARTICLE = "article"
CONTENT = "content"
HEADER = "header"
MAIN_CUES = frozenset((ARTICLE, CONTENT))
CUE_WORDS = {
    ARTICLE: "article",
    CONTENT: "content entry main post story",
    HEADER: "header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "footer": "colophon contentinfo copyright foot footer",
    "sidebar": "aside complementary recommended related share side sidebar social tags widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads advert advertisement banner promo sponsor sponsored",
    "form": "button form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply respond responses",
}
_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}

# These keywords identify a section even inside a compound name such as ``sitefooter``.
_CUE_IN_COMPOUND = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|sidebar|nav$"
)

# Names like ``has-sidebar``, ``tag-cookies`` or ``comments-open`` describe the surrounding layout,
# the topic or the page state, so they are not used as cues.
_DESCRIPTIVE_NAME = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|(?<!\S)\S*[-_](?:open|closed|enabled|disabled)(?!\S)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Ancestry(NamedTuple):
    """The enclosing block-level ``tags``, the ``cues`` in their names, and the innermost cues."""

    tags: frozenset[str] = frozenset()
    cues: frozenset[str] = frozenset()
    nearest_cues: frozenset[str] = frozenset()


class Element(NamedTuple):
    """A block-level element, numbered in document order. ``parent`` is its parent's number."""

    tag: str
    number: int
    parent: int
    ancestry: Ancestry


class Block(NamedTuple):
    """Whitespace-normalised text, its containing ``element`` and its link density."""

    text: str
    element: Element
    link_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in document order. Malformed HTML is tolerated.

    A *frame* is a layout wrapper around the page's ``<main>``, or around the content introduced by
    its only headline. It may be a form or have a name like ``sidebar-left``, so its cues are
    ignored.
    """
    # Browsers treat marked sections as comments, whereas the parser would reject most of them.
    html = html.removeprefix("\ufeff").replace("<![", "<! [")
    reader = _BlockReader().read(html)
    if frames := reader.misnamed_frames():
        reader = _BlockReader(frames).read(html)
    return reader.blocks


@lru_cache(maxsize=4096)
def _extract_cues(tag: str, *labels: str | None) -> frozenset[str]:
    if tag in ("html", "body"):
        return frozenset()
    names = " ".join([tag, *filter(None, labels)])
    words = [
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    ]
    words += [keyword for word in words for keyword in _CUE_IN_COMPOUND.findall(word)]
    return frozenset(_CUE_BY_WORD[word] for word in words if word in _CUE_BY_WORD)


def _is_block(tag: str) -> bool:
    """Return True for block-level tags and custom elements with a cue, like ``<cookie-banner>``."""
    return tag in BLOCK_TAGS or "-" in tag and bool(_extract_cues(tag))


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    unshown: bool


class _BlockReader(HTMLParser):
    def __init__(self, frames: frozenset[int] = frozenset()) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._frames = frames
        self._around_main: list[Element] | None = None
        self._around_headlines: list[list[Element]] = []
        self._stack = [_OpenElement("", Element("", 0, 0, Ancestry()), False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._elements = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> "_BlockReader":
        self.feed(html)
        self.close()
        self._end_block()
        return self

    def misnamed_frames(self) -> frozenset[int]:
        """Return the element numbers of layout wrappers whose names suggest boilerplate."""
        ancestors = self._around_main or []
        if len(self._around_headlines) == 1:
            ancestors = ancestors + self._around_headlines[0]
        return frozenset(
            element.number
            for element in ancestors
            if element.tag in _WRAPPER_TAGS
            and not element.ancestry.nearest_cues <= MAIN_CUES
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = _is_block(tag)
        if is_block:
            self._end_block()
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in _CLOSED_BY.get(tag, ()):
                self._close(open_tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        element = (
            self._new_element(tag, attributes, parent.element)
            if is_block
            else parent.element
        )
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_invisible = parent.unshown or tag in NON_RENDERED_TAGS or bool(hidden)
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, element, parent.in_link or "href" in attributes, is_invisible
            )
        )
        if self._around_main is None and "main" in (tag, attributes.get("role")):
            self._around_main = [entry.element for entry in self._stack]
        elif tag == "h1" and len(self._around_headlines) < 2:
            self._note_headline(element.ancestry.cues)

    def handle_endtag(self, tag: str) -> None:
        if is_block := _is_block(tag):
            self._end_block()
        if not self._depths[tag]:
            return
        # An inline end tag cannot close an element opened outside the current block.
        in_block = (
            self._depths[tag][-1] >= self._depths[self._stack[-1].element.tag][-1]
        )
        if in_block or is_block or tag in NON_RENDERED_TAGS:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unshown:
            self._pieces.append(data)
            if current.in_link:
                self._link_chars += len(data.strip())

    def _note_headline(self, cues: frozenset[str]) -> None:
        """Record the elements enclosing a headline's content, skipping site titles."""
        if HEADER in cues and ARTICLE not in cues:
            return
        ancestors = [entry.element for entry in self._stack]
        while (
            ancestors
            and not frozenset() < ancestors[-1].ancestry.nearest_cues <= MAIN_CUES
        ):
            ancestors.pop()
        self._around_headlines.append(ancestors)

    def _new_element(
        self, tag: str, attributes: dict[str, str | None], parent: Element
    ) -> Element:
        self._elements += 1
        if self._elements in self._frames:
            attributes = {}
            if tag == "form":
                return Element(tag, self._elements, parent.number, parent.ancestry)
        cues = _extract_cues(tag, *map(attributes.get, ("class", "id", "role")))
        inherited = parent.ancestry
        ancestry = Ancestry(
            inherited.tags | {tag},
            inherited.cues | cues,
            cues or inherited.nearest_cues,
        )
        return Element(tag, self._elements, parent.number, ancestry)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        depth = self._depths[tag][-1]
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._stack[-1].element, self._link_chars / len(text))
            )
        self._pieces, self._link_chars = [], 0
