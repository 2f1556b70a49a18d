"""Match a host's template against a page and extract the article from the slot that contains it."""

from __future__ import annotations

import math
from bisect import bisect
from collections import Counter
from itertools import groupby

from stridelake.llm.html_pages import (
    LAYOUT_TAGS,
    ROOT_TOKEN,
    SUBHEADINGS,
    Block,
    Element,
    Page,
)

# Weight multiplier for an element that contains the title or is marked up as the article.
_TITLE_BONUS = 5
_ARTICLE_TAGS = ("article", "main")
_BOX_TAGS = ("div", "section", "ul", "ol")


class Template:
    """A host's frequent tokens grouped by equivalence class, with the typical text length of each element."""

    def __init__(self, class_ids: list[int], token: list[int], n_chars: list[float]):
        groups = groupby(zip(class_ids, token), key=lambda pair: pair[0])
        self._classes = [[token for _, token in group] for _, group in groups]
        self.usual_chars = dict(zip(token, n_chars))

    def valid_classes(self, page: Page) -> dict[int, int]:
        """Map each token to its class ID, for the equivalence classes that are valid on this page."""
        tag_positions = {
            element.token: element.position for element in reversed(page.elements)
        }
        first_positions = tag_positions | {
            block.token: block.position for block in reversed(page.blocks)
        }
        class_by_token, matched_positions = {}, []
        for class_id, tokens in enumerate(self._classes):
            positions = [first_positions.get(token, -1) for token in tokens]
            if (
                positions[0] < 0
                or positions != sorted(positions)
                or tag_positions.keys().isdisjoint(tokens)
            ):
                continue
            # A class is properly nested if it lies within a single slot of the previously matched classes.
            if (slot := bisect(matched_positions, positions[0])) == bisect(
                matched_positions, positions[-1]
            ):
                matched_positions[slot:slot] = positions
                class_by_token |= dict.fromkeys(tokens, class_id)
        return class_by_token


class Slots:
    """A page split into template boilerplate and slot content."""

    def __init__(self, page: Page, template: Template | None):
        self._page, self._template = page, template
        self._class_of = template.valid_classes(page) if template else {}
        boilerplate = set(filter(self._is_template_text, page.blocks))
        self._template_chars = page.plain_chars(boilerplate)
        if (
            self._class_of
            and template.usual_chars[ROOT_TOKEN]
            == self._template_chars[page.elements[0]]
        ):
            # If all pages have identical text, boilerplate can't be distinguished from content.
            self._class_of, boilerplate = {}, set()
        self._filling = [block for block in page.blocks if block not in boilerplate]
        self._chars = page.plain_chars(self._filling)
        self._body_chars = page.plain_chars(
            block for block in self._filling if block.parent.tag != "h1"
        )
        self._headlines = [
            block.parent for block in self._filling if block.parent.tag == "h1"
        ]
        self._titles = page.totals(
            (element, 1) for element in self._headlines + self._marked_as_article()
        )
        self._with_prose = {
            block.parent.parent for block in self._filling if block.parent.tag == "p"
        }
        self._captions = page.totals((block.parent, 1) for block in boilerplate)
        headings = (
            block.parent for block in boilerplate if block.parent.tag in SUBHEADINGS
        )
        self._captioned = {
            heading.parent
            for heading in headings
            if heading.position == heading.parent.position + 1
        }

    def _marked_as_article(self) -> list[Element]:
        """Return the elements marked up as the main article.

        Teasers and comments use the same tags, but they repeat or occur independently of the headline.
        """
        tagged = [
            element
            for element in self._page.elements
            if element.tag in _ARTICLE_TAGS and self._chars[element]
        ]
        if not self._headlines:
            return tagged
        n_headlines = self._page.totals((headline, 1) for headline in self._headlines)
        with_headline = [element for element in tagged if n_headlines[element]]
        if any(element.tag == "article" for element in with_headline):
            return with_headline
        counts = Counter(element.token for element in tagged)
        class_id = self._class_of.get(self._headlines[0].token)
        return with_headline + [
            e
            for e in tagged
            if counts[e.token] == 1 and self._class_of.get(e.token) == class_id
        ]

    def _is_template_text(self, block: Block) -> bool:
        """Return whether the text co-occurs with its enclosing markup, which a widely duplicated article does not."""
        class_id = self._class_of.get(block.token)
        return class_id is not None and any(
            self._class_of.get(ancestor.token) == class_id
            for ancestor in block.parent.lineage()
        )

    def _weight(self, element: Element) -> float:
        weight = self._chars[element]
        if element.token in self._class_of:
            # Take the geometric mean with the slot's typical length, since this page's article may be very short.
            weight = math.sqrt(
                weight
                * max(
                    self._template.usual_chars[element.token]
                    - self._template_chars[element],
                    1,
                )
            )
        if self._titles[element]:
            return weight * _TITLE_BONUS
        # An element that starts with the same heading on every page is probably a sidebar.
        return weight / _TITLE_BONUS if element in self._captioned else weight

    def _inner_slot(self, slot: Element) -> Element | None:
        """Return the child that contains the entire article body, or None if there is none."""
        candidates = [
            child
            for child in slot.children
            if child.tag in LAYOUT_TAGS and self._body_chars[child]
        ]
        if not candidates or slot.tag == "article":
            return None
        best = max(candidates, key=self._weight)
        has_title = any(
            child.tag == "h1" and self._titles[child] for child in slot.children
        )
        if self._titles[best] and (best.tag in _ARTICLE_TAGS or not has_title):
            return best
        remaining_chars = self._body_chars[slot] - sum(
            self._body_chars[child] for child in candidates
        )
        if remaining_chars >= self._chars[best] or has_title and remaining_chars:
            return None
        return None if self._is_one_of_many(best, candidates) else best

    def _is_one_of_many(self, element: Element, siblings: list[Element]) -> bool:
        """Return whether the element is a repeated item, such as a section or paragraph, rather than a layout field."""
        if not element.is_numbered:
            return sum(sibling.token == element.token for sibling in siblings) > 1
        leaves = [
            sibling
            for sibling in siblings
            if sibling.is_numbered and not sibling.children
        ]
        is_fixed = all(
            self._class_of.get(leaf.token, -1)
            == self._class_of.get(element.parent.token)
            for leaf in leaves
        )
        under_title = any(
            headline.parent is element.parent for headline in self._headlines
        )
        return (
            not element.children and len(leaves) > 1 and (under_title or not is_fixed)
        )

    def _is_box(self, element: Element, article: Element) -> bool:
        """Return whether the element is link-only, an embedded post, or a nested template captioned e.g. 'Comments'."""
        if element.tag == "article":
            return not self._titles[element] and article in self._with_prose
        if element.tag not in _BOX_TAGS or self._titles[element]:
            return False
        if not element.children:
            return not self._chars[element] and element.parent in self._with_prose
        is_aside = (
            element.parent in self._with_prose
            or 2 * self._chars[element] < self._chars[article]
        )
        return not self._chars[element] or bool(self._captions[element]) and is_aside

    def article(self) -> str:
        body = self._page.elements[0]
        while inner := self._inner_slot(body):
            body = inner
        included = {body}
        for element in self._page.elements:
            if element.parent in included and not self._is_box(element, body):
                included.add(element)
        if not self._titles[body]:
            # The headline may be in a separate slot before the body.
            included.update(
                [
                    headline
                    for headline in self._headlines
                    if headline.position < body.position
                ][-1:]
            )
        return "\n\n".join(
            block.text for block in self._filling if block.parent in included
        )
