"""Feature extraction for text blocks, based on their ancestors, text and position in the page."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import takewhile

from roadpulse.llm.pages.dom import BLOCK_TAGS, HEADING_TAGS, Block, Element, Page

# Tags, and words in class names, ids and roles, that usually indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus feedback foot footer gdpr legal login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended
    related replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe tags toolbar topbar widget widgets""".split()
)
# Words that usually indicate the main content.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Headings that usually introduce a boilerplate section.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"\W*\d* ?(readers?'? |leave a |your )?(comments?|responses?|repl(y|ies)|advertisement"
    r"|related( articles| posts| stories)?|most read|newsletter|share( this)?)[\W\d]*",
    re.IGNORECASE,
)

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+[0-9a-z]*|[A-Z]+|[0-9][0-9a-z]*")
# Elements that never count as containers; their text belongs to the enclosing container.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# A heading starts an article if about a paragraph of prose follows it within a few blocks.
_PARAGRAPH_CHARS, _LEAD_BLOCKS = 120, 4
_SENTENCE_ENDS = tuple('.!?…。"”')


@dataclass
class FeatureSequence:
    """Each block's feature names, and whether it shares a container with the previous block."""

    features: list[list[str]]
    joined: list[bool]


class PageOutline:
    """Page structure, with a set of markers per element for its ancestor tags and page regions.

    The ``"furniture"`` marker denotes boilerplate.
    """

    def __init__(self, page: Page) -> None:
        self._page = page
        self._containers = self._find_containers()
        self._firsts = {
            self._containers[b.element.number]: b for b in reversed(page.blocks)
        }
        self._marks = self._mark_elements(
            self._find_wrappers(), self._find_titled_furniture()
        )
        self._plain = [
            block for block in page.blocks if "furniture" not in self.marks(block)
        ]
        self._headline = self._find_headline()
        self._in_story = self._below(self._find_story())
        # The landmark is the most specific semantic tag that the page uses for its article.
        article_markers = [
            self.marks(block)
            for block in self._plain
            if self._in_story[block.element.number]
        ]
        self.landmark = next(
            (t for t in ("article", "main") if any(t in m for m in article_markers)),
            None,
        )

    def marks(self, block: Block) -> frozenset[str]:
        return self._marks[block.element.number]

    def chain(self) -> FeatureSequence:
        blocks = self._page.blocks
        prose_chars = [0] * len(self._page.elements)
        for block in self._plain:
            if not self.landmark or self.landmark in self.marks(block):
                prose_chars[
                    self._containers[block.element.number].number
                ] += block.prose_chars
        max_prose_chars = max(prose_chars)
        in_densest = self._below(
            self._page.elements[prose_chars.index(max_prose_chars)]
        )
        headline_state = "before-headline" if self._headline else "no-headline"
        first_block_types = {
            container: _classify_block(first)
            for container, first in self._firsts.items()
        }

        features = []
        same_container = []
        previous_container = None
        for position, block in enumerate(blocks):
            markers = self.marks(block)
            element_idx = block.element.number
            container = self._containers[element_idx]
            headline_state = (
                "after-headline" if block is self._headline else headline_state
            )
            landmark = f"landmark:{self.landmark and self.landmark in markers}"
            story = f"story:{self._headline and self._in_story[element_idx]}"
            features.append(
                [
                    *markers,
                    *_text_features(block),
                    landmark,
                    f"{landmark}/{story}/dense:{in_densest[element_idx]}",
                    f"{landmark}/furniture:{'furniture' in markers}",
                    "headline" if block is self._headline else headline_state,
                    f"container:{container.tag}",
                    f"opener:{first_block_types[container]}/{container.tag}/{story}/{landmark}",
                    f"prose:{4 * prose_chars[container.number] // max(max_prose_chars, 1)}",
                    f"from-end:{min(len(blocks) - position, 3)}/{landmark}",
                ]
            )
            same_container.append(container is previous_container)
            previous_container = container
        return FeatureSequence(features, same_container)

    def _find_containers(self) -> list[Element]:
        """Return each element's nearest ancestor, or itself, that groups multiple blocks."""
        block_counts = self._totals((block.element, 1) for block in self._page.blocks)
        root, *elements = self._page.elements
        containers = [root]
        for element in elements:
            is_grouping = element.holder is element and element.tag not in _TEXT_TAGS
            is_container = is_grouping and block_counts[element.number] > 1
            containers.append(
                element if is_container else containers[element.parent.number]
            )
        return containers

    def _totals(self, element_values: Iterable[tuple[Element, int]]) -> list[int]:
        """Sum the values over each element's subtree."""
        totals = [0] * len(self._page.elements)
        for element, value in element_values:
            totals[element.number] += value
        for element in self._page.elements[:0:-1]:
            totals[element.parent.number] += totals[element.number]
        return totals

    def _below(self, root: Element) -> list[bool]:
        in_subtree: list[bool] = []
        for element in self._page.elements:
            in_subtree.append(
                element is root
                or bool(element.parent and in_subtree[element.parent.number])
            )
        return in_subtree

    def _find_wrappers(self) -> list[bool]:
        """Flag elements that contain an ``<h1>`` or ``<main>`` and most of the paragraph text.

        These are never marked as boilerplate, regardless of their tag, class, id or role.
        """
        blocks = self._page.blocks
        elements = self._page.elements
        paragraph_chars = self._totals(
            (b.element, len(b.text)) for b in blocks if b.tag == "p"
        )
        h1_or_main_counts = self._totals(
            (element, 1) for element in elements if element.tag in ("h1", "main")
        )
        return [
            bool(count) and 2 * chars > paragraph_chars[0]
            for count, chars in zip(h1_or_main_counts, paragraph_chars)
        ]

    def _find_titled_furniture(self) -> set[Element]:
        """Return the containers that begin with a boilerplate heading such as "3 comments"."""
        return {
            container
            for container, first in self._firsts.items()
            if first.tag in HEADING_TAGS
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(first.text)
        }

    def _mark_elements(
        self, is_wrapper: list[bool], boilerplate_containers: set[Element]
    ) -> list[frozenset[str]]:
        markers = [frozenset({"html"})]
        for element in self._page.elements[1:]:
            inherited = markers[element.parent.number]
            tag = element.tag
            if tag not in BLOCK_TAGS and not element.names:
                markers.append(inherited)
                continue
            tokens = {
                token.lower() for token in _NAME_TOKEN_PATTERN.findall(element.names)
            }
            own_markers = {tag} & BLOCK_TAGS | tokens & {"header"}
            # A header is treated as the site header unless it is inside the article.
            is_site_header = (
                "header" in own_markers
                and not {"article", "main", "content"} & inherited
            )
            if (
                tag in BOILERPLATE_TAGS
                or tokens & BOILERPLATE_WORDS
                or is_site_header
                or element in boilerplate_containers
            ):
                own_markers = (
                    set() if is_wrapper[element.number] else own_markers | {"furniture"}
                )
            elif tokens & CONTENT_WORDS:
                own_markers.add("content")
            markers.append(
                inherited if own_markers <= inherited else inherited | own_markers
            )
        return markers

    def _find_headline(self) -> Block | None:
        """Return the first highest-level unlinked heading, preferring one that starts an article."""
        blocks, candidates = self._page.blocks, []
        for position, block in enumerate(blocks):
            markers = self.marks(block)
            if (
                block.tag in ("h1", "h2")
                and not block.link_chars
                and "furniture" not in markers
            ):
                next_blocks = blocks[position + 1 : position + 1 + _LEAD_BLOCKS]
                lead_blocks = takewhile(lambda b: b.prose_chars, next_blocks)
                lead_chars = sum(
                    b.prose_chars
                    for b in lead_blocks
                    if "furniture" not in self.marks(b)
                )
                starts_article = "article" in markers or lead_chars >= _PARAGRAPH_CHARS
                candidates.append(
                    (not starts_article, block.tag, "article" not in markers, position)
                )
        return blocks[min(candidates)[-1]] if candidates else None

    def _find_story(self) -> Element:
        """Return the innermost element containing the headline and prose, or else the page root.

        An element with a sibling of the same tag and names is treated as part of a larger article.
        """
        elements = self._page.elements
        if not self._headline:
            return elements[0]
        body_blocks = (block for block in self._plain if block is not self._headline)
        prose_chars = self._totals(
            (block.element, block.prose_chars) for block in body_blocks
        )
        sibling_counts = Counter(
            (e.parent, e.tag, e.names) for e in elements if prose_chars[e.number]
        )
        node = self._headline.element
        while node.parent:
            has_similar_sibling = sibling_counts[node.parent, node.tag, node.names] > 1
            is_subsection = (
                node.tag == "header"
                or has_similar_sibling
                and (node.names or node.tag == "section")
            )
            if (
                prose_chars[node.number] > min(_PARAGRAPH_CHARS, prose_chars[0] // 10)
                and not is_subsection
            ):
                break
            node = node.parent
        return node


def _classify_block(block: Block) -> str:
    """Classify a block as a heading, prose, or a short label such as a comment author's name."""
    if block.tag in HEADING_TAGS:
        return "heading"
    return "label" if block.tag != "p" and block.text.count(" ") < 4 else "prose"


def _text_features(block: Block) -> list[str]:
    text, tag = block.text, block.tag
    link_density = f"links:{-(-3 * block.link_chars // len(text))}"
    length_bucket = f"words:{min((text.count(' ') + 1).bit_length(), 7)}"
    return [
        f"tag:{tag}",
        link_density,
        length_bucket,
        f"{tag}/{link_density}",
        f"{length_bucket}/sentence:{text.endswith(_SENTENCE_ENDS)}",
        f"copyright:{'©' in text}",
    ]
