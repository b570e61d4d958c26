"""Parse HTML into lines with character and tag counts, using the standard library's HTML parser.

Most pages are minified, so a line is one block as a browser would render it, not a line of the source.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain, takewhile

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Container tags wrap other blocks; block tags form or separate blocks of text.
_CONTAINER_TAGS = frozenset(
    "html body main article section div center td header footer nav aside form dialog".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    HEADINGS,
    "p pre blockquote address ul ol menu li dl dt dd table caption tr th".split(),
    "figure figcaption details summary fieldset br hr".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset("""
    title script style noscript noframes template svg iframe object canvas video audio
    select datalist textarea button label
    """.split())
# List and table elements with optional end tags, mapped to the open elements their start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "th": ("th", "td"),
    "td": ("th", "td"),
    "tr": ("th", "td", "tr"),
}

# Boilerplate is identified by tag, or by a keyword in the custom tag name, class, id, role or itemprop.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search
    header masthead banner footer contentinfo sidebar complementary widget related recommended share sharing social
    notice cookie cookies consent alert dialog modal popup newsletter subscribe signup login
    ad ads advert adverts advertisement advertising advertorial adsense sponsor sponsored promo
    comment comments commentlist reply replies respond discussion disqus
    """.split())
# Words after a qualifier describe an element's contents or topic, not its role: "has-sidebar", "category-social".
_QUALIFIERS = frozenset("has with without no category tag topic".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_CLASSES = frozenset("sr-only visually-hidden screen-reader-text".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines `first` to `end` (exclusive). `container` is its nearest enclosing container.

    `anchor` holds the words of a section's id when a partial keyword match on that id is the only boilerplate signal.
    """

    tag: str
    first: int
    end: int = 0
    classes: str = ""
    anchor: tuple[str, ...] = ()
    container: "Element | None" = None
    is_unseen: bool = False
    is_in_link: bool = False
    is_furniture: bool = False
    is_header: bool = False
    is_content: bool = False
    has_end_tag: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, its non-link character count, and the number of tags since the previous line.

    `listing` is the list or table row the block belongs to, if any.
    """

    text: str
    plain_chars: int
    tags: int
    block: Element
    container: Element
    listing: Element | None

    @property
    def stands_alone(self) -> bool:
        """Whether this line is the only text in its container, which then acts as a paragraph."""
        return (
            self.block is self.container
            and self.block.end - self.block.first == 1
            and bool(self.block.container)
        )


class LineParser(HTMLParser):
    """HTML parser that collects `lines` and the elements `marked` as boilerplate or content, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.marked: list[Element] = []
        root = Element("", first=0)
        self._open = [root]
        self._blocks = [root]
        self._containers = [root]
        self._open_tags = Counter()
        self._text = []
        self._plain_chars = 0
        self._tags = 0

    def handle_starttag(self, tag, attrs):
        is_widget = "-" in tag and bool(_find_boilerplate_words(tag))
        if is_block := tag in _BLOCK_TAGS or is_widget:
            if tag != "br" and not is_widget and self._blocks[-1].tag == "p":
                self._close("p")
            self._end_line()
            while self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._blocks[-1].tag)
        elif tag == self._open[-1].tag == "a":
            self._close(tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        element = self._element(tag, dict(attrs))
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._blocks.append(element)
            if element.is_furniture or element.is_content:
                self.marked.append(element)
        if tag in _CONTAINER_TAGS or is_widget:
            self._containers.append(element)

    def handle_endtag(self, tag):
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag).has_end_tag = True
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data):
        if not self._open[-1].is_unseen:
            self._text.append(data)
            if not self._open[-1].is_in_link:
                self._plain_chars += len(data.strip())

    def parse_marked_section(self, i, report=True):
        """Skip `<![...]>` as browsers do. Some Python versions raise an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Discard an unterminated trailing comment or tag. Some Python versions would emit it as text.
        if re.match("<[!/?a-zA-Z]", self.rawdata):
            self.reset()
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _element(self, tag: str, attributes: dict) -> Element:
        # Inside code blocks, classes such as "comment" are only for syntax highlighting.
        check_attrs = attributes and not (
            tag in ("html", "body") or self._open_tags["pre"] or self._open_tags["code"]
        )
        name_attrs = ("class", "id", "role", "itemprop") if check_attrs else ()
        names = {attr: attributes.get(attr) for attr in name_attrs} | {
            "tag": tag if "-" in tag else None
        }
        # aria-label is free text, so it only counts if it consists entirely of boilerplate keywords.
        if (label := attributes.get("aria-label")) and _BOILERPLATE_NAMES.issuperset(
            split_identifier(label)
        ):
            names["label"] = label
        matches = {
            attr: words
            for attr, value in names.items()
            if value and (words := _find_boilerplate_words(value))
        }
        has_keyword = bool(matches)
        classes = attributes.get("class") or ""
        anchor = (
            split_identifier(attributes["id"])
            if tag == "section" and list(matches) == ["id"]
            else ()
        )
        is_main = (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_hidden = is_hidden or not _HIDDEN_CLASSES.isdisjoint(classes.split())
        is_link_target = "href" not in attributes and (
            "name" in attributes or "id" in attributes
        )
        return Element(
            tag,
            first=len(self.lines),
            classes=classes,
            anchor=() if _BOILERPLATE_NAMES.issuperset(anchor) else anchor,
            container=self._containers[-1],
            is_unseen=self._open[-1].is_unseen
            or tag in _SKIPPED_TAGS
            or is_hidden
            or (has_keyword and tag in ("span", "ins")),
            is_in_link=self._open[-1].is_in_link or (tag == "a" and not is_link_target),
            is_furniture=tag in _BOILERPLATE_TAGS
            or (has_keyword and tag not in HEADINGS),
            is_header=tag == "header" or set().union(*matches.values()) == {"header"},
            is_content=tag in ("article", "main") or is_main,
        )

    def _close(self, tag: str) -> Element:
        """Close and return the innermost open element with this tag, closing any open descendants first."""
        while True:
            element = self._open.pop()
            if element is self._blocks[-1]:
                self._end_line()
                self._blocks.pop()
            if element is self._containers[-1]:
                self._containers.pop()
            self._open_tags[element.tag] -= 1
            element.end = len(self.lines)
            if element.tag == tag:
                return element

    def _end_line(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            block = self._blocks[-1]
            list_parent = self._blocks[-2] if block.tag in _IMPLIED_END_TAGS else None
            self.lines.append(
                Line(
                    text,
                    self._plain_chars,
                    self._tags,
                    block,
                    self._containers[-1],
                    list_parent,
                )
            )
            self._tags = 0
        self._text, self._plain_chars = [], 0


def split_identifier(name: str) -> tuple[str, ...]:
    """Split an identifier like "cookieNotice" or "ad-slot2" into lowercase words, stripping trailing digits."""
    return tuple(
        filter(
            None,
            (
                word.lower().rstrip("0123456789")
                for word in _NAME_WORD_PATTERN.findall(name)
            ),
        )
    )


@lru_cache(maxsize=1024)
def _find_boilerplate_words(names: str) -> frozenset[str]:
    unqualified = (
        takewhile(lambda word: word not in _QUALIFIERS, split_identifier(name))
        for name in names.split()
    )
    return _BOILERPLATE_NAMES.intersection(chain.from_iterable(unqualified))
