"""Generate synthetic training pages with ground-truth main text.

Pages labelled from their own semantic tags provide no training signal for sites without such tags.
These pages place filler text in common web layouts, using one of three markup styles: semantic
tags, class names, or neither.
"""

import random
from collections.abc import Callable

from zoneflow.llm.extraction.blocks import CONTENT, CUE_WORDS

_SEMANTIC, _NAMED, _BARE = range(3)
_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
}
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut".split()


def composed_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its main text, with one block per line."""
    page = _SyntheticPage(seed)
    return page.compose(), "\n".join(page.main_blocks)


class _SyntheticPage:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._manner = self._random.choice(
            (_SEMANTIC, _SEMANTIC, _NAMED, _NAMED, _BARE)
        )
        self._texts = 0
        self.main_blocks: list[str] = []

    def compose(self) -> str:
        content = self._article() + self._some(
            self._comments, self._sidebar, self._form
        )
        if self._manner != _BARE and self._chance(0.5):
            is_semantic = self._manner == _SEMANTIC
            content = (
                _tag("main", content) if is_semantic else self._part(CONTENT, content)
            )
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        body = (
            top
            + content
            + self._some(self._sidebar, self._advert, self._footer, self._notice)
        )
        if self._chance(0.1):
            body = _tag("table", _tag("tr", _tag("td", body)))
        return _tag(
            "html", _tag("body", _tag("div", body) if self._chance(0.4) else body)
        )

    def _article(self) -> str:
        parts = [self._main("h1", self._phrase())] if self._chance(0.85) else []
        if parts and self._manner != _BARE and self._chance(0.15):
            parts = [self._part("header", parts[0])]
        for _ in range(self._random.choice((1, 1, 2, 3, 5, 8, 12))):
            parts.append(self._paragraph())
            if self._chance(0.25):
                parts.append(self._insert())
            if self._manner != _BARE and self._chance(0.1):
                parts.append(
                    self._random.choice((self._advert, self._sidebar, self._form))()
                )
        if self._chance(0.2):
            parts[1:] = [
                _tag(self._random.choice(("div", "section")), "".join(parts[1:]))
            ]
        if self._manner != _BARE and self._chance(0.3):
            parts.append(
                self._some(self._footer, self._menu, self._comments, self._notice)
            )
        if self._manner == _SEMANTIC and self._chance(0.85):
            return _tag("article", "".join(parts))
        content = "".join(parts)
        return (
            self._part(CONTENT, content) if self._chance(0.7) else _tag("div", content)
        )

    def _paragraph(self) -> str:
        is_prose = self._chance(0.75)
        text = (
            self._prose()
            if is_prose
            else self._phrase() + self._random.choice(("", "."))
        )
        if self._chance(0.02):
            text = f"© {text}"
        first_word, _, rest = text.partition(" ")
        self.main_blocks.append(text)
        tag = "p" if self._chance(0.9) else "div"
        return _tag(
            tag, f"{_link(first_word)} {rest}" if rest and self._chance(0.2) else text
        )

    def _insert(self) -> str:
        """Generate a subheading, blockquote, code block, list or table for the article."""
        tag = self._random.choice("h2 h2 h3 h4 blockquote pre ul ol table".split())
        if tag in ("ul", "ol"):
            return _tag(tag, self._several(lambda: self._main("li", self._phrase())))
        if tag == "table":
            return _tag(
                tag, _tag("tr", self._several(lambda: self._main("td", self._phrase())))
            )
        return self._main(tag, self._phrase() if tag.startswith("h") else self._prose())

    def _header(self) -> str:
        title = _tag(
            self._random.choice(("h1", "div", "p")), self._maybe_linked(self._phrase())
        )
        return self._part("header", title + self._some(self._menu, self._form))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _sidebar(self) -> str:
        heading = _tag(self._random.choice(("h2", "h3", "h4")), self._phrase())
        teaser = (
            _tag("p", self._prose())
            if self._manner != _BARE and self._chance(0.5)
            else ""
        )
        return self._part("sidebar", heading + teaser + self._links())

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(self._links) + self._line(f"© {self._phrase()}")
        )

    def _notice(self) -> str:
        button = self._some(lambda: _tag("button", self._words(1, 2)))
        return self._part("notice", self._line(f"{self._words(6, 25)}.") + button)

    def _advert(self) -> str:
        text = f"{self._words(3, 25)}."
        content = _link(text) if self._manner == _BARE else self._maybe_linked(text)
        return self._part("advert", self._line(content))

    def _form(self) -> str:
        prompt = self._some(lambda: _tag("p", f"{self._words(4, 20)}."))
        fields = (
            _tag("label", self._words(1, 3))
            + "<input>"
            + _tag("button", self._words(1, 2))
        )
        if self._manner == _NAMED and self._chance(0.5):
            return self._part("form", prompt + fields)
        return _tag("form", prompt + fields)

    def _comments(self) -> str:
        tag = self._random.choice(
            ("div", "li", "article" if self._manner == _SEMANTIC else "div")
        )

        def build_comment() -> str:
            author = self._some(
                lambda: _tag("div", self._maybe_linked(self._words(1, 3)))
            )
            return _tag(tag, author + _tag("p", f"{self._words(3, 40)}."))

        heading = _tag(self._random.choice(("h2", "h3")), self._words(1, 3))
        return self._part("comments", heading + self._several(build_comment))

    def _links(self) -> str:
        if self._chance(0.7):
            return _tag(
                "ul", self._several(lambda: _tag("li", _link(self._words(1, 6))))
            )
        return _tag("div", self._several(lambda: _link(self._words(1, 3)) + " "))

    def _part(self, cue: str, content: str) -> str:
        if self._manner == _BARE:
            return _tag("div", content)
        if self._manner == _SEMANTIC and cue in _SEMANTIC_TAGS and self._chance(0.8):
            return _tag(_SEMANTIC_TAGS[cue], content)
        tag = self._random.choice(("div", "div", "div", "section"))
        class_name = (
            self._random.choice(CUE_WORDS[cue].split()) if self._chance(0.93) else "box"
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return _tag(tag, text)

    def _line(self, content: str) -> str:
        return _tag("p", content) if self._chance(0.5) else content

    def _maybe_linked(self, text: str) -> str:
        return _link(text) if self._chance(0.5) else text

    def _prose(self) -> str:
        return f"{self._words(10, 80)}."

    def _phrase(self) -> str:
        return self._words(1, 10)

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text with a sequence number suffix to keep a page's blocks unique."""
        self._texts += 1
        words = self._random.choices(
            _FILLER_WORDS, k=self._random.randint(min_words, max_words)
        )
        return f"{' '.join(words)}{self._texts}"

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(0.5))

    def _several(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._random.randint(2, 4)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _tag(name: str, content: str) -> str:
    return f"<{name}>{content}</{name}>"


def _link(text: str) -> str:
    return f'<a href="/">{text}</a>'
