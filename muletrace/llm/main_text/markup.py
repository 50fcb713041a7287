"""Strip HTML markup and split a page into lines of text.

Lines are delimited by block elements rather than source newlines, which minified pages lack. Every layout tag
and every stripped element leaves an empty line, which lowers the text density where the page is mostly markup.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements whose content is code or is never rendered, and may itself look like markup.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe"
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORDS_RE = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|([A-Z]+(?![a-z])|[A-Z]?[a-z]+)"
)

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center details div footer form header main nav section summary td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar""".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines ``start`` to ``end`` (exclusive)."""

    tag: str
    start: int
    parent: Element | None = None
    style: str = ""
    furniture: bool = False
    headline: bool = False
    end: int = 0


@dataclass(slots=True)
class Line:
    """A line of text. ``length`` excludes link text, and ``box`` is its container: the nearest enclosing layout element."""

    text: str = ""
    length: int = 0
    box: Element | None = None
    headline: bool = False


def strip_markup(html: str) -> list[Line]:
    """Parse a page into lines of text in linear time. Malformed markup is handled on a best-effort basis."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_RE.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    """Collects lines of text while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._box = Element("page", 0)
        self._stack = [self._box]
        self._depth = Counter(page=1)
        self._furniture: list[Element] = []
        self._pieces: list[str] = []
        self._linked = self._hidden_inline = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._hidden_inline:
            self._pieces.append(text := _decode_entities(raw_text))
            self._linked += len(" ".join(text.split())) if self._depth["a"] else 0

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _PROSE_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end_line()
        if tag in _VOID_TAGS or (
            not is_block and raw_attributes.endswith(('"/', "'/", " /"))
        ):
            return
        if is_block and self._depth["p"]:
            self.close("p")
        if (tag == "a" and self._depth["a"]) or (
            tag in ("li", "dd", "dt", "td") and self._stack[-1].tag == tag
        ):
            self.close(tag)
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        if tag == "a" and "href" not in attributes:
            return
        element = Element(
            tag,
            len(self.lines),
            self._box,
            attributes.get("class", ""),
            self._is_furniture(tag, attributes),
        )
        self._stack.append(element)
        self._depth[tag] += 1
        self._hidden_inline += element.furniture and not is_block
        if tag in _LAYOUT_TAGS:
            self._box = element
            self.lines.append(Line())

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in _PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._end_line()
        target_depth = self._depth[tag] - 1
        while self._depth[tag] > target_depth >= 0 and len(self._stack) > 1:
            self._close_innermost()

    def finish(self) -> list[Line]:
        """Close any open elements and return the lines with boilerplate blanked out.

        A container that holds the headline and most of the text is treated as a page wrapper and kept.
        """
        self._end_line()
        while len(self._stack) > 1:
            self._close_innermost()
        self._box.end = len(self.lines)
        prefix_sums = [0]
        for line in self.lines:
            prefix_sums.append(prefix_sums[-1] + line.length)
        cleared_start = len(self.lines)
        for element in reversed(self._furniture):
            is_wrapper = (
                element.headline
                and 2 * (prefix_sums[element.end] - prefix_sums[element.start])
                > prefix_sums[-1]
            )
            if element.start < cleared_start and not (
                is_wrapper and element.tag in ("div", "form", "section", "td")
            ):
                self.lines[element.start : element.end] = [Line()] * (
                    element.end - element.start
                )
                cleared_start = element.start
        return self.lines

    def _close_innermost(self) -> None:
        element = self._stack[-1]
        is_block = element.tag in _PROSE_TAGS or element.tag in _LAYOUT_TAGS
        if is_block:
            self._end_line()
        self._stack.pop()
        self._depth[element.tag] -= 1
        self._stack[-1].headline |= element.headline or element.tag in ("h1", "main")
        if element.tag in _LAYOUT_TAGS:
            self._box = element.parent
            self.lines.append(Line())
        element.end = len(self.lines)
        if element.furniture and is_block:
            self._furniture.append(element)
        elif element.furniture:
            self._hidden_inline -= 1

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(
                        text,
                        max(len(text) - self._linked, 0),
                        self._box,
                        self._depth["h1"] > 0,
                    )
                )
            self._pieces, self._linked = [], 0

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return True
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        words = {word.lower() for word in _NAME_WORDS_RE.findall(names)}
        boilerplate_markers = ({tag} & _BOILERPLATE_TAGS) | (words & _BOILERPLATE_NAMES)
        # Unlike the page header, an article header contains the title and is not boilerplate.
        in_article = self._depth["article"] or words & {
            "article",
            "entry",
            "post",
            "story",
        }
        return bool(
            boilerplate_markers - {"header"} if in_article else boilerplate_markers
        )


def _decode_entities(text: str) -> str:
    """Decode HTML character references. Numbers too long to be a code point decode to the replacement character."""
    if "&#" in text:
        text = re.sub(r"&#0*+(\d++)", lambda match: f"&#{match[1][:8]}", text)
    return unescape(text)
