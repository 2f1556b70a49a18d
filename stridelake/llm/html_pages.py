"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh64_intdigest

# HTML tag categories used for extraction.
LAYOUT_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_BOILERPLATE_BLOCKS = frozenset("aside dialog fieldset footer header menu nav".split())
_TEXT_BLOCKS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary tfoot th "
    "thead ul".split()
)
_BLOCK_TAGS = LAYOUT_TAGS | _BOILERPLATE_BLOCKS | _TEXT_BLOCKS
_PAGE_TAGS = ("html", "body", "main")
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCKS | frozenset(
    "audio button canvas object select svg video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noscript",
        "script",
        "style",
        "template",
        "textarea",
        "title",
    )
}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related replies search share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# The subset that marks a site header, whose headline belongs to the site rather than the article.
_MASTHEAD_WORDS = frozenset("banner masthead navbar".split())
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_NUMBER = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")
_HEADLINE_END = re.compile(r"</?h[1-6]\b|\Z", re.IGNORECASE)
# Matches the count in a caption such as "3 comments" or "Replies (12)".
_CAPTION_COUNT = re.compile(r"^\d+(?= \w+$)|(?<=\()\d+(?=\)$)")


def _hash_token(name: str, parent_token: int) -> int:
    return xxh64_intdigest(name.encode(), parent_token) >> 1


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `token` is a hash of its path from the root, and `position` is its index among all tokens.

    `is_numbered` is true if only its sibling index distinguishes it from its siblings.
    """

    tag: str
    token: int
    position: int
    parent: Element | None
    is_numbered: bool = False
    children: list[Element] = field(default_factory=list)

    def lineage(self) -> Iterator[Element]:
        """Yield this element and then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False, slots=True)
class Block:
    """Text between two block tags. `token` is a hash of the text and its path."""

    text: str
    token: int
    position: int
    parent: Element
    n_plain_chars: int


ROOT_TOKEN = _hash_token("", 0)


@lru_cache(maxsize=4096)
def _classify_element(attributes: str) -> tuple[str, bool, bool]:
    """Return the element's name (without digits, which vary by page) and its definite and likely boilerplate flags."""
    attrs = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    words = [re.findall("[a-z]+", name) for name in names]
    style = attrs.get("style", "")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(style)
    )
    has_boilerplate_word = any(
        _BOILERPLATE_WORDS.intersection(name) and _QUALIFIERS.isdisjoint(name)
        for name in words
    )
    is_masthead = has_boilerplate_word and any(
        _MASTHEAD_WORDS.intersection(name) for name in words
    )
    return (
        "-".join(words[0]) if words else "",
        bool(is_hidden or is_masthead),
        has_boilerplate_word,
    )


def _decode_entities(raw: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and nine already exceed Unicode.
    return unescape(_OVERLONG_NUMBER.sub(r"\1", raw) if "&#" in raw else raw)


def _to_plain_text(html: str) -> str:
    return " ".join(_decode_entities(_MARKUP.sub("", html)).split())


@dataclass(slots=True)
class _OpenTag:
    """State of an open tag. Most keywords and `<form>` only suggest boilerplate, as they may wrap the whole page."""

    tag: str
    element: Element
    in_furniture: bool = False
    in_sure_furniture: bool = False
    in_article: bool = False
    in_link: bool = False


class Page:
    """A parsed page with `elements` and `blocks` in page order. Text marked up as boilerplate is excluded."""

    def __init__(self, html: str):
        self.elements = [Element("", ROOT_TOKEN, 0, None)]
        self.blocks = []
        self._open = [_OpenTag("", self.elements[0])]
        self._n_open = Counter()
        self._texts = []
        self._n_link_chars = 0
        self._after_break = False
        self._n_numbered = Counter()
        position, title = 0, ""
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _NON_RENDERED_END_PATTERNS:
                end_match = _NON_RENDERED_END_PATTERNS[tag].search(html, position)
                if tag == "title" and not title and not self.blocks:
                    title = _to_plain_text(html[position : end_match.start()])
                position = end_match.end()
            elif tag:
                if tag == "h1" and title and not self._open[-1].in_sure_furniture:
                    headline = html[
                        position : _HEADLINE_END.search(html, position).start()
                    ]
                    title = (
                        ""
                        if self._accept_headline(_to_plain_text(headline), title)
                        else title
                    )
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._finish_block()

    def totals(self, values: Iterable[tuple[Element, int]]) -> dict[Element, int]:
        """Sum `values` over each element's subtree, including the element itself."""
        totals = dict.fromkeys(self.elements, 0)
        for element, value in values:
            totals[element] += value
        for element in reversed(self.elements[1:]):
            totals[element.parent] += totals[element]
        return totals

    def plain_chars(self, blocks: Iterable[Block]) -> dict[Element, int]:
        """Count the non-link characters of `blocks` in each element's subtree."""
        return self.totals((block.parent, block.n_plain_chars) for block in blocks)

    def _accept_headline(self, headline: str, title: str) -> bool:
        """Return whether `headline` matches the page title. If so, clear its ancestors' likely boilerplate flags."""
        if headline and (
            title.startswith(headline)
            or headline in title
            and 2 * len(headline) > len(title)
        ):
            for ancestor in self._open:
                ancestor.in_furniture = ancestor.in_sure_furniture
            return True
        return False

    def _add_text(self, raw: str) -> None:
        if not self._open[-1].in_furniture:
            text = _decode_entities(raw)
            self._texts.append(text)
            self._n_link_chars += len(text) * self._open[-1].in_link
            self._after_break &= text.isspace()

    def _break_line(self) -> None:
        """Treat one line break as whitespace, and end the block on a second with no text in between."""
        if self._after_break:
            self._finish_block()
        self._add_text(" ")
        self._after_break = True

    def _finish_block(self) -> None:
        if self._texts:
            parent = self._open[-1].element
            position = len(self.elements) + len(self.blocks)
            if text := " ".join("".join(self._texts).split()):
                n_plain_chars = max(len(text) - self._n_link_chars, 0)
                normalised = (
                    _CAPTION_COUNT.sub("0", text) if parent.tag in SUBHEADINGS else text
                )
                self.blocks.append(
                    Block(
                        text,
                        _hash_token(f">{normalised}", parent.token),
                        position,
                        parent,
                        n_plain_chars,
                    )
                )
            self._texts, self._n_link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while (
                current_tag := self._open[-1].element.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(current_tag)
        if tag == "br":
            self._break_line()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        name, is_definite, has_boilerplate_word = _classify_element(attributes)
        is_boilerplate = (
            is_definite
            or tag in _BOILERPLATE_TAGS
            and not (tag == "header" and parent.in_article)
        )
        in_definite_boilerplate = tag not in _PAGE_TAGS and (
            is_boilerplate or parent.in_sure_furniture
        )
        is_likely_boilerplate = (
            has_boilerplate_word or tag == "form" or parent.in_furniture
        )
        in_boilerplate = (
            in_definite_boilerplate or tag not in _PAGE_TAGS and is_likely_boilerplate
        )
        element = (
            self._new_element(tag, name, parent.element)
            if tag in _BLOCK_TAGS
            else parent.element
        )
        in_article = parent.in_article or tag == "article"
        in_link = parent.in_link or tag == "a"
        self._open.append(
            _OpenTag(
                tag,
                element,
                in_boilerplate,
                in_definite_boilerplate,
                in_article,
                in_link,
            )
        )
        self._n_open[tag] += 1

    def _new_element(self, tag: str, name: str, parent: Element) -> Element:
        is_numbered = not name and tag in ("div", "table", "td", "tr")
        if is_numbered:
            self._n_numbered[parent, tag] += 1
            name = str(self._n_numbered[parent, tag])
        position = len(self.elements) + len(self.blocks)
        element = Element(
            tag,
            _hash_token(f"{tag}.{name}", parent.token),
            position,
            parent,
            is_numbered,
        )
        parent.children.append(element)
        self.elements.append(element)
        return element

    def _end(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        if tag in _BLOCK_TAGS:
            self._finish_block()
        # An inline end tag never closes a block element.
        while tag in _BLOCK_TAGS or self._open[-1].tag not in _BLOCK_TAGS:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break
