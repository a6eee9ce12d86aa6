"""Parse HTML into a well-formed tree of block elements and text nodes."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
        (?:[^<>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |<[!?][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d)")

# Tags grouped by HTML layout behavior.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q ruby s samp small span strike strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LEAF_BLOCK_TAGS = HEADING_TAGS | {"p"}
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags and class, id or role keywords that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies search share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_MAX_DEPTH = 64


@dataclass(slots=True)
class Text:
    """A text node between block tags; ``position`` is its index in document order."""

    position: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element and its children. ``label`` is ``tag`` plus its first class or id."""

    tag: str
    label: str
    is_furniture: bool = False
    has_title: bool = False
    chars: int = 0
    children: list[Element | Text] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse HTML, fixing unbalanced tags, decoding entities and dropping comments, scripts and styles.

    Inline tags are stripped. Blocks past the depth limit become siblings, with no loss of text.
    """
    builder = _PageBuilder()
    tokens = _TOKEN.split(html)
    builder.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        *(tokens[start::5] for start in (2, 3, 4, 5))
    ):
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _PageBuilder:
    def __init__(self) -> None:
        self.open = [Element("body", "body")]
        self.open_tags = ["body"]
        self.named_furniture: list[Element] = []
        self.pending: list[str] = []
        self.runs = self.link_chars = 0
        self.in_link = False

    def add_text(self, raw_text: str) -> None:
        if "&#" in raw_text:
            raw_text = _OVERLONG_REFERENCE.sub(r"&#0\1", raw_text)
        self.pending.append(unescape(raw_text))
        self.link_chars += len(self.pending[-1]) * self.in_link

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.pending.append(" ")
            return
        if tag in _NON_TEXT_TAGS:
            return
        self.in_link |= tag == "a"
        element = self._element(tag, attributes)
        if (
            tag in _INLINE_TAGS
            and not element.is_furniture
            and tag not in self.open_tags
        ):
            return
        self._flush()
        while tag not in _INLINE_TAGS and self.open_tags[-1] in _LEAF_BLOCK_TAGS:
            self._close()
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            nearest = next(
                (
                    t
                    for t in reversed(self.open_tags)
                    if t in tags_to_close or t in scope_tags
                ),
                None,
            )
            if nearest in tags_to_close:
                self.end_tag(nearest)
        if len(self.open) > _MAX_DEPTH:
            self._close()
        self.open[-1].children.append(element)
        self.open.append(element)
        self.open_tags.append(tag)

    def end_tag(self, tag: str) -> None:
        self.in_link &= tag in _INLINE_TAGS and tag != "a"
        if tag in self.open_tags[1:]:
            self._flush()
            while self._close() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.pending.append(" ")

    def finish(self) -> Element:
        self._flush()
        while len(self.open) > 1:
            self._close()
        # A form or "sidebar-layout" with the title and most text is a wrapper, not boilerplate.
        for element in self.named_furniture:
            has_most_text = 2 * element.chars > self.open[0].chars
            element.is_furniture = not (element.has_title and has_most_text)
        return self.open[0]

    def _element(self, tag: str, attributes: str) -> Element:
        element = Element(tag, tag, has_title=tag in ("h1", "main"))
        attr_values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        names = [
            name
            for key in ("class", "id", "role")
            for name in attr_values.get(key, "").split()
        ]
        words = {
            word.lower() for name in names for word in re.findall("[A-Z]?[a-z]+", name)
        }
        if names:
            element.label += "." + re.sub(r"\d+", "", names[0])
        if attr_values.get("role") in ("main", "article"):
            element.tag = attr_values["role"]
        style = attr_values.get("style", "").replace(" ", "")
        if "hidden" in attr_values or "display:none" in style:
            element.is_furniture = True
        elif "header" in (tag, *words) and "article" in self.open_tags:
            pass
        elif tag in _BOILERPLATE_TAGS:
            element.is_furniture = True
        elif tag == "form" or words & _BOILERPLATE_WORDS:
            element.is_furniture = True
            self.named_furniture.append(element)
        return element

    def _flush(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            self.open[-1].children.append(
                Text(self.runs, text, min(self.link_chars, len(text)))
            )
            self.open[-1].chars += len(text)
            self.runs += 1
        self.pending, self.link_chars = [], 0

    def _close(self) -> str:
        element = self.open.pop()
        if element.tag not in _BOILERPLATE_TAGS or not element.is_furniture:
            self.open[-1].chars += element.chars
            self.open[-1].has_title |= element.has_title
        return self.open_tags.pop()
