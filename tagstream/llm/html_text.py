"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. Element scores are then penalized by link density. The article consists of the
highest-scoring element and any siblings that appear to continue it.
"""

from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tagstream.llm import html_rules as rules
from tagstream.llm.frames import make_text_udf

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Maps (has article markup, has headline) to an element's (score multiplier, bonus).
_MARKUP_BOOSTS = {
    (False, False): (1, 0),
    (True, False): (1.5, 3),
    (False, True): (2, 3),
    (True, True): (2, 25),
}
_SENTENCE_CHARS = 25
_ARTICLE_CHARS = 200
_SIBLING_SCORE_RATIO = 0.2


@dataclass(slots=True, eq=False)
class _Element:
    """A parsed HTML element. ``chars`` and ``link_chars`` include the text of its descendants.

    ``parts`` counts direct child blocks and line breaks; ``headed`` is set if it has a headline.
    """

    tag: str
    parent: "_Element | None" = None
    attributes: str = ""
    hint: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0
    parts: int = 0
    headed: bool = False
    block: "_Element" = field(init=False)
    in_link: bool = field(init=False)

    def __post_init__(self) -> None:
        self.block = (
            self
            if self.tag in rules.BLOCK_TAGS or "-" in self.tag
            else self.parent.block
        )
        self.in_link = self.tag == "a" and "href" in self.attributes.lower()
        self.in_link |= bool(self.parent and self.parent.in_link)

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_paragraph(self) -> bool:
        """Whether the element holds body text. Many pages use a plain ``div`` as a paragraph."""
        if self.tag == "div":
            return not self.parts and not self.hint and self.parent.block.tag != "body"
        return self.tag in rules.TEXT_BLOCK_TAGS

    @property
    def score(self) -> float:
        multiplier, bonus = _MARKUP_BOOSTS[self.hint > 0, self.headed]
        return (self.points * multiplier + bonus * (self.points > 0)) * (
            1 - self.link_density
        )


# The text runs between two block boundaries, as (containing element, text) pairs.
_Paragraph = list[tuple[_Element, str]]


def _parse(html: str) -> tuple[list[_Element], list[_Paragraph]]:
    """Parse elements and paragraphs in document order, closing unclosed tags as a browser would."""
    current = _Element("body")
    elements, paragraphs, open_by_tag = [current], [[]], defaultdict(list)

    def close_element(element: _Element) -> None:
        nonlocal current
        while current is not element.parent:
            current = open_by_tag[current.tag].pop().parent

    for token in rules.TOKEN.finditer(html):
        text, end_slash, tag, attributes = token.group(
            "text", "end", "tag", "attributes"
        )
        tag = tag and tag.lower()
        current.block.parts += not end_slash and (
            tag == "br" or tag in rules.BLOCK_TAGS
        )
        if text or tag == "br":
            paragraphs[-1].append(
                (current, unescape(rules.HUGE_NUMBER.sub("\ufffd", text or " ")))
            )
        elif tag and tag not in rules.IGNORED_TAGS:
            if tag in rules.BLOCK_TAGS and paragraphs[-1]:
                paragraphs.append([])
            if (end_slash or tag == "a") and open_by_tag[tag]:
                innermost = open_by_tag[tag][-1]
                if tag not in rules.FORMATTING_TAGS or innermost.block is current.block:
                    close_element(innermost)
            if not end_slash:
                while tag in rules.IMPLICITLY_CLOSED_BY.get(current.block.tag, ()):
                    close_element(current.block)
                if tag not in rules.VOID_TAGS and not rules.SELF_CLOSING.search(
                    attributes[-2:]
                ):
                    hint = rules.hint(
                        tag,
                        "" if open_by_tag["pre"] or open_by_tag["code"] else attributes,
                    )
                    # Unlike the page header, an article header contains the headline, so keep it.
                    is_article_header = (
                        hint < 0
                        and open_by_tag["article"]
                        and rules.is_header(tag, attributes)
                    )
                    current = _Element(
                        tag, current, attributes, 0 if is_article_header else hint
                    )
                    elements.append(current)
                    open_by_tag[tag].append(current)
    return elements, paragraphs


def _count_chars(elements: list[_Element], paragraphs: list[_Paragraph]) -> None:
    for element in elements:
        element.chars = element.link_chars = 0
    for paragraph in paragraphs:
        for element, text in paragraph:
            element.chars += len(text.strip())
            element.link_chars += len(text.strip()) * element.in_link
    for element in elements[:0:-1]:
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _with_descendants(
    selected: set[_Element], elements: list[_Element]
) -> set[_Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _find_boilerplate(elements: list[_Element]) -> set[_Element]:
    """Return boilerplate elements and their descendants, exempting wrappers around the article."""
    non_link_chars = {
        element: element.chars - element.link_chars for element in elements
    }
    wrapper_threshold = max(non_link_chars[elements[0]] / 2, _ARTICLE_CHARS)
    landmarks = defaultdict(set)
    for element in elements[:0:-1]:
        if element.tag in ("main", "article", "h1"):
            landmarks[element].add(element.tag)
        if element in landmarks:
            landmarks[element.parent] |= landmarks[element]

    def wraps_article(element: _Element) -> bool:
        landmark_tags = landmarks.get(element, set())
        if (
            "main" in landmark_tags
            or {"article", "h1"} <= landmark_tags
            and element.tag != "aside"
        ):
            return True
        return non_link_chars[element] > wrapper_threshold and (
            "h1" in landmark_tags or element.tag == "form"
        )

    boilerplate = {
        element
        for element in elements
        if element.hint < 0 and not wraps_article(element)
    }
    return _with_descendants(boilerplate, elements)


def _score_ancestors(paragraph: _Paragraph) -> None:
    text = "".join(text for element, text in paragraph if not element.in_link).strip()
    comma_count = sum(map(text.count, rules.COMMAS))
    points = min(len(text) / _SENTENCE_CHARS, 1) * (
        1 + comma_count + min(len(text) / 100, 3)
    )
    container = block = max(paragraph, key=lambda run: len(run[1]))[0].block
    while container.is_paragraph:
        container = container.parent.block
    container.own_points += points
    if block.tag == "h1" and container.chars >= 2 * block.chars:
        container.headed = container.parent is not None
    for weight in _ANCESTOR_WEIGHTS:
        container.points += points * weight
        if not container.parent:
            break
        container = container.parent.block


def _select_article(elements: list[_Element]) -> set[_Element]:
    """Return the highest-scoring container and the siblings that continue it."""
    body, *descendants = elements
    best = ancestor = max([*descendants, body], key=lambda element: element.score)
    # The best element may be one section of an <article>, or be nested in wrappers with no other text.
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    best = ancestor or best
    is_complete = best.tag in ("article", "main") or best.headed
    while best.parent and best.parent.chars == best.chars:
        best = best.parent

    def is_continuation(sibling: _Element) -> bool:
        if sibling.link_density > 0.25:
            return False
        if sibling.tag == best.tag == "article":
            return sibling.points >= best.points / 2
        same_markup = (sibling.tag, sibling.attributes) == (best.tag, best.attributes)
        if same_markup and (best.attributes or best.tag == "section"):
            return True
        if is_complete or sibling.tag in rules.TEXT_BLOCK_TAGS:
            return not is_complete or sibling.tag == "h1" and sibling.parent.headed
        points = (
            sibling.points
            if sibling.hint > 0
            else sibling.own_points * (best.hint <= 0)
        )
        return points >= max(best.points * _SIBLING_SCORE_RATIO, 10)

    siblings = (element for element in elements if element.parent is best.parent)
    return {best, *filter(is_continuation, siblings)}


def main_text(html: str | None) -> str:
    """Extract the article text of one page as a single line."""
    elements, paragraphs = _parse((html or "").removeprefix("\ufeff"))
    _count_chars(elements, paragraphs)
    boilerplate = _find_boilerplate(elements)
    paragraphs = [
        [run for run in runs if run[0] not in boilerplate] for runs in paragraphs
    ]
    paragraphs = [runs for runs in paragraphs if any(text.strip() for _, text in runs)]
    _count_chars(elements, paragraphs)
    for paragraph in paragraphs:
        _score_ancestors(paragraph)

    article = _with_descendants(_select_article(elements), elements)
    menus = {
        e for e in article if e.tag in rules.MENU_BLOCK_TAGS and e.link_density > 0.7
    }
    content = article - _with_descendants(menus, elements)
    texts = (
        "".join(text for element, text in runs if element in content)
        for runs in paragraphs
    )
    return b" ".join(" ".join(texts).encode().split()).decode()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's ``html`` into ``text``, with its length in ``n_chars``.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user
    comments. Character references are decoded, and block boundaries and whitespace collapse to a
    single space. Ties go to the first container. Null or empty pages, and pages with no article,
    produce empty text. Malformed, deeply nested or long markup is parsed in full. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output.
    Existing ``text`` and ``n_chars`` columns are replaced.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(map(main_text, htmls.to_pylist()), pa.string())

    extracted = pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))
    return extracted.withColumn("n_chars", length("text").cast("long"))
