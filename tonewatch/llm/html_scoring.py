"""Main content extraction: score the containers of a single HTML page to find its article."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property
from itertools import accumulate

from tonewatch.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse_blocks,
)

# Fraction of a container's score that propagates to its parent.
_SCORE_DECAY = 0.6
_TAG_BONUS = {"article": 2.0, "main": 1.3}
_HEADLINE_BONUS = 1.5
# Expand to an ancestor with the headline only if it adds at most this fraction of other text.
_MAX_TEXT_RATIO_BESIDE_HEADLINE = 0.25
# Minimum block count and link density to treat an element as a menu, regardless of its name.
_MENU_BLOCKS = 3
_MENU_LINK_DENSITY = 0.9


class Page:
    def __init__(self, html: str) -> None:
        self.elements, self.blocks = parse_blocks(html)
        self._is_content = self._content_flags()
        lengths = (
            len(block.text) * is_content
            for block, is_content in zip(self.blocks, self._is_content)
        )
        self._text_before = [0, *accumulate(lengths)]
        headline_lengths = (
            len(block.text) * (is_content and block.element.tag == "h1")
            for block, is_content in zip(self.blocks, self._is_content)
        )
        self._headline_before = [0, *accumulate(headline_lengths)]

    @cached_property
    def best(self) -> Element | None:
        """The main container by depth-decayed text score, or None if the page has no prose."""
        scores: dict[Element, float] = defaultdict(float)
        for block, is_content in zip(self.blocks, self._is_content):
            scores[block.element] += is_content * max(
                0, len(block.text) - 2 * block.link_characters
            )
        for element in reversed(self.elements[1:]):
            scores[element.parent] += scores[element] * (
                _SCORE_DECAY if element.tag in CONTAINER_TAGS else 1
            )

        def boosted_score(element: Element) -> float:
            bonus = _HEADLINE_BONUS if self._headline(element) else 1
            return scores[element] * bonus * _TAG_BONUS.get(element.tag, 1)

        containers = (
            elem
            for elem in self.elements
            if elem.tag in CONTAINER_TAGS or elem.parent is None
        )
        best = max(containers, key=boosted_score)
        return self._widened(best) if scores[best] else None

    def text(
        self,
        preferred_paths: Sequence[int] = (),
        boilerplate_paths: Collection[int] = (),
    ) -> str:
        """Extract the text at the first usable preferred path, falling back to the best container.

        Elements at ``boilerplate_paths`` are excluded.
        """
        if self.best is None:
            return ""
        for path in [*preferred_paths, self.best.path]:
            selected = [
                elem for elem in self.elements if elem.path == path and self.size(elem)
            ]
            has_headline = any(map(self._headline, selected))
            if selected and (has_headline or not self._headline(self.best)):
                break
        # Unnamed containers share a path only by coincidence, so keep just the best one.
        if (
            self.best in selected
            and self.best.tag != "section"
            and not self.best.is_named
        ):
            selected = [self.best]
        excluded = {
            i
            for elem in self.elements
            if elem.path in boilerplate_paths
            for i in elem.blocks
        }
        return self._joined(
            [i for elem in selected for i in elem.blocks if i not in excluded]
        )

    def inserts(self) -> dict[int, str]:
        """Return the text of small, named elements inside the best container, keyed by path."""
        blocks_by_path: dict[int, list[int]] = defaultdict(list)
        traversed = {self.best}
        for element in self.elements:
            if element.parent not in traversed:
                continue
            is_small = self.size(element) < self.size(self.best) / 2
            if element.is_named and is_small and element.tag not in HEADING_TAGS:
                blocks_by_path[element.path].extend(element.blocks)
            else:
                traversed.add(element)
        return {path: self._joined(indices) for path, indices in blocks_by_path.items()}

    def size(self, element: Element) -> int:
        """Return the number of non-boilerplate characters in an element."""
        return (
            self._text_before[element.blocks.stop]
            - self._text_before[element.blocks.start]
        )

    def _headline(self, element: Element) -> int:
        prefix_sums = self._headline_before
        return prefix_sums[element.blocks.stop] - prefix_sums[element.blocks.start]

    def _joined(self, indices: Sequence[int]) -> str:
        return "\n".join(self.blocks[i].text for i in indices if self._is_content[i])

    def _widened(self, body: Element) -> Element:
        """Expand ``body`` to its enclosing article, or else to a container adding its headline."""
        ancestor, headline_container = body, None
        while ancestor is not None and ancestor.tag != "article":
            extra_chars = (
                self.size(ancestor) - self._headline(ancestor) - self.size(body)
            )
            is_within_limit = (
                extra_chars <= _MAX_TEXT_RATIO_BESIDE_HEADLINE * self.size(body)
            )
            if (
                headline_container is None
                and self._headline(ancestor)
                and is_within_limit
            ):
                headline_container = ancestor
            ancestor = ancestor.parent
        return ancestor or headline_container or body

    def _content_flags(self) -> list[bool]:
        """Flag the blocks that are not boilerplate. Within a header, only headings are content.

        An element containing the page's main element, or both a headline and most of the text, is a
        wrapper rather than boilerplate, even if it is a form or its class mentions a sidebar.
        """
        cum_chars = [0, *accumulate(len(block.text) for block in self.blocks)]
        cum_link_chars = [
            0,
            *accumulate(block.link_characters for block in self.blocks),
        ]
        contains_main = set()
        contains_headline = set()
        contains_prose = set()
        for element in reversed(self.elements):
            if element.tag == "main" or element in contains_main:
                contains_main.update([element, element.parent])
            if element.tag == "h1" or element in contains_headline:
                contains_headline.add(element.parent)
            if element.tag in ("p", "h1") or element in contains_prose:
                contains_prose.add(element.parent)
        boilerplate, headers = set(), set()
        for element in self.elements:
            start = element.blocks.start
            stop = element.blocks.stop
            size = cum_chars[stop] - cum_chars[start]
            link_chars = cum_link_chars[stop] - cum_link_chars[start]
            is_wrapper = element in contains_main or (
                2 * size > cum_chars[-1] and element in contains_headline
            )
            is_menu = (
                stop - start >= _MENU_BLOCKS and link_chars >= _MENU_LINK_DENSITY * size
            )
            is_boilerplate = element.furniture or (
                is_menu and element not in contains_prose
            )
            if element.parent in boilerplate or (is_boilerplate and not is_wrapper):
                boilerplate.add(element)
            if element.parent in headers or (element.is_header and not is_wrapper):
                headers.add(element)
        return [
            element not in boilerplate
            and (element not in headers or element.tag in HEADING_TAGS)
            for element in (block.element for block in self.blocks)
        ]
