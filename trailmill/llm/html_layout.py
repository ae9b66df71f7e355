"""Locate a page's boilerplate, headline and body text to provide features for block classification."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import dropwhile, islice, pairwise, takewhile
from os.path import commonprefix

from trailmill.llm import html_names
from trailmill.llm.html_blocks import Block, Element, parse_page
from trailmill.llm.html_names import (
    HEADING_TAGS,
    WEAK_SIGNAL_SCORE,
    ROOT_TAGS,
    split_name,
)

ITEM_TAGS = ("dd", "dt", "li", "td", "th")
# Ignore an ambiguous boilerplate name if it would remove over this many times the prose in the rest of the page.
_DOMINANCE_RATIO = 4
# Site names rarely have more words than this, and article headlines rarely have fewer.
_SITE_NAME_WORDS = 3


def page_blocks(html: str) -> list[Block]:
    """Return the page's blocks in document order, annotated with layout signals."""
    title, elements, blocks = parse_page(html)
    headlines, title_match = _find_headlines(blocks, title)
    headline_boosts = {headline.parent: 1 + title_match for headline in headlines}
    _mark_boilerplate(elements, blocks, headlines, title_match)
    _mark_openings(blocks, headline_boosts)
    _mark_body_text(elements, blocks, headline_boosts)
    _mark_running_text(blocks)
    _mark_isolated_boilerplate(blocks)
    return blocks


def _find_headlines(blocks: list[Block], title: str) -> tuple[list[Element], bool]:
    """Return the headings that best match the page title and True, or fall back to the ``h1`` headings and False."""

    def title_overlap(block: Block) -> int:
        return (
            len(block.text)
            if block.text in title
            else len(commonprefix([block.text, title]))
        )

    heading_scores = {
        block.element: title_overlap(block) for block in blocks if block.is_heading
    }
    best_score = max(heading_scores.values(), default=0)
    if 2 * best_score > len(title):
        return [
            heading for heading, score in heading_scores.items() if score == best_score
        ], True
    return [heading for heading in heading_scores if heading.tag == "h1"], False


def _mark_boilerplate(
    elements: list[Element],
    blocks: list[Block],
    headlines: list[Element],
    title_match: bool,
) -> None:
    """Propagate boilerplate scores down the DOM, except from article wrappers and the article's own header.

    If the page has no headline and exactly one article, that article is used in its place. If the page has no article
    or main element, a header without navigation links counts as content when it has a lead paragraph or a headline
    that matches the page title (``title_match``).
    """
    root = elements[0]
    articles = [element for element in elements if element.tag == "article"]
    for headline in headlines or [
        article for article in articles if len(articles) == 1 and not article.marked
    ]:
        headline.holds_headline = True
    _aggregate_element_stats(elements, blocks)
    _unmark_sections(blocks)
    _mark_by_headings(
        elements, {block.element: block.text for block in blocks if block.is_heading}
    )
    _mark_by_forms(elements)
    for element in (element for element in elements if element.marked):
        is_large = 2 * element.prose > root.prose or (
            element.signs.doubts and element.passages > 1
        )
        wraps_text = is_large and element.tag not in html_names.BOILERPLATE_TAGS
        if element.tag == "header" and not (
            articles or root.holds_main or element.holds_links
        ):
            element.opens_text |= title_match or element.passages > 0
        is_article_header = (
            element.in_article or element.opens_text
        ) and element.tag in ("article", "header", "div")
        if element.holds_main or (
            element.holds_headline and (wraps_text or is_article_header)
        ):
            element.marked = 0.0
    _propagate_marks(elements)
    if _unmark_wrappers(elements, blocks, headlines):
        _propagate_marks(elements)
    if len(headlines) == 1 and _unmark_header(headlines[0], blocks, title_match):
        _propagate_marks(elements)


def _aggregate_element_stats(elements: list[Element], blocks: list[Block]) -> None:
    """Roll up text counts and content flags from each element to its ancestors."""
    for block in blocks:
        block.element.prose += block.prose
        block.element.passages += block.is_passage
        block.element.holds_links |= block.link_share >= 0.5
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.passages += element.passages
        element.parent.holds_main |= element.holds_main
        element.parent.holds_headline |= element.holds_headline
        element.parent.holds_links |= element.holds_links


def _propagate_marks(elements: list[Element]) -> None:
    for element in elements[1:]:
        element.furniture = max(element.parent.furniture, element.marked)


def _unmark_sections(blocks: list[Block]) -> None:
    """Unmark headings and sections whose id is just a slug of the heading text, such as "binary-search"."""
    for block, next_block in pairwise(blocks):
        heading, parent = block.element, block.element.parent
        is_marked = block.is_heading and (heading.marked or parent.marked)
        if is_marked and not html_names.BOILERPLATE_HEADING.fullmatch(block.text):
            words = split_name(block.text)
            precedes_text = (
                next_block.is_passage and next_block.element.parent is parent
            )
            is_topic = (
                heading.in_article
                and not html_names.BOILERPLATE_WORDS.issuperset(words)
            )
            if (is_topic or precedes_text) and split_name(heading.id) == words:
                heading.marked = 0.0
            is_topic |= precedes_text and html_names.AMBIGUOUS_WORDS.issuperset(words)
            if (
                is_topic
                and split_name(parent.id) == words
                and (parent.tag == "section" or len(parent.names) > 1)
            ):
                names = tuple(name for name in parent.names if name != parent.id)
                parent.marked = html_names.signs_of(
                    parent.tag, names, "", parent.parent.tag, parent.in_article
                ).mark


def _mark_by_headings(elements: list[Element], headings: dict[Element, str]) -> None:
    """Mark containers with a boilerplate heading, and trailing comment sections that have no container of their own."""
    last_heading_by_parent = {}
    for heading, text in headings.items():
        parent = heading.parent
        last_heading_by_parent[parent] = heading
        if html_names.BOILERPLATE_HEADING.fullmatch(text):
            if not parent.holds_headline and parent.tag not in ("article", *ROOT_TAGS):
                may_be_section = (
                    text.lower() in html_names.AMBIGUOUS_HEADINGS and parent.passages
                )
                parent.marked = max(
                    parent.marked, WEAK_SIGNAL_SCORE if may_be_section else 1.0
                )
    comment_parents = set()
    for element in elements[1:]:
        if (
            last_heading_by_parent.get(element.parent) is element
            and not element.holds_headline
        ):
            if html_names.COMMENTS_HEADING.fullmatch(headings[element]):
                comment_parents.add(element.parent)
        element.marked = 1.0 if element.parent in comment_parents else element.marked


def _mark_by_forms(elements: list[Element]) -> None:
    """Mark the small box around a form, whose words invite the reader to fill it in."""
    for parent in (element.parent for element in elements if element.tag == "form"):
        if (
            parent.passages <= 1
            and 3 * parent.prose < elements[0].prose
            and not parent.holds_headline
        ):
            parent.marked = (
                parent.marked
                if parent.tag == "article" or parent.signs.names_text
                else 1.0
            )


def _unmark_wrappers(
    elements: list[Element], blocks: list[Block], headlines: list[Element]
) -> bool:
    """Unmark containers whose ambiguous names would remove nearly all the text. Return True if any are found.

    If the text starts in the headline's article or parent, only that subtree is searched, however short its text is.
    A form counts as a content wrapper only if it also contains navigation links.
    """
    if not any(
        element.signs.doubts and element.marked == 1 and element.passages
        for element in elements
    ):
        return False
    scopes = (
        headline.article or headline.parent
        for headline in headlines
        if headline.furniture < 1
    )
    # Map each element to the ambiguous words that flag it as boilerplate. Definite boilerplate is excluded.
    flagged_by = {
        next(
            (scope for scope in scopes if scope.passages and not scope.opens_text),
            elements[0],
        ): frozenset()
    }
    for element in elements[1:]:
        may_wrap = element.signs.doubts and (
            element.tag != "form" or element.holds_links
        )
        if element.parent in flagged_by and (element.marked < 1 or may_wrap):
            flagged_by[element] = flagged_by[element.parent].union(
                element.signs.doubts if element.marked == 1 else ()
            )
    weights = defaultdict(list)
    for block in blocks:
        if block.is_passage and block.element in flagged_by:
            weights[flagged_by[block.element]].append(
                block.prose * 3**block.element.in_article
            )
    unflagged_weight = sum(weights.pop(frozenset(), ()))
    dominant_words = max(weights, key=lambda words: sum(weights[words]), default=None)
    if (
        len(weights[dominant_words]) < 2
        or sum(weights[dominant_words]) <= _DOMINANCE_RATIO * unflagged_weight
    ):
        return False
    for element in flagged_by:
        if element.signs.doubts and element.signs.doubts <= dominant_words:
            element.marked = 0.0
    return True


def _unmark_header(headline: Element, blocks: list[Block], title_match: bool) -> bool:
    """Unmark the header around a headline too long to be a site name, unless the text starts with its own heading.

    The header may contain at most a lead paragraph. A header with links is still treated as the site header unless
    the headline matches the page title (``title_match``). Return True if the header was unmarked.
    """
    if headline.furniture < 1:
        return False
    headline_block, *rest = dropwhile(
        lambda block: block.element is not headline, blocks
    )
    next_block = next(
        (b for b in rest if b.element.furniture < 1 and b.link_share < 0.5),
        headline_block,
    )
    containers = [container for container in headline.lineage() if container.marked]
    is_article_header = containers[-1].passages <= 1 and (
        title_match or not containers[-1].holds_links
    )
    if (
        next_block.is_heading
        or len(headline_block.text.split()) <= _SITE_NAME_WORDS
        or not is_article_header
    ):
        return False
    for container in containers:
        container.marked, container.opens_text = 0.0, True
    return True


def _mark_openings(blocks: list[Block], headline_boosts: dict[Element, int]) -> None:
    """Mark a headline's container as an intro if the next group of passages has more prose after deduplication."""
    passages = [
        block for block in blocks if block.is_passage and block.element.furniture < 1
    ]
    groups = defaultdict(dict)
    for block in passages:
        groups[block.element.parent][block.text] = block.prose
    prose_by_parent = {
        parent: sum(group.values())
        for parent, group in groups.items()
        if len(group) > 1
    }
    for previous, current in pairwise(block.element for block in passages):
        for container in (
            islice(previous.lineage(), 4)
            if previous.parent is not current.parent
            else ()
        ):
            if container in headline_boosts and container.article is current.article:
                container.opens_text |= (
                    prose_by_parent.get(current.parent, 0) > container.prose
                )


def _mark_body_text(
    elements: list[Element], blocks: list[Block], headline_boosts: dict[Element, int]
) -> None:
    """Mark the most text-dense element, expanded to its article or headline, and its related parts as body text.

    Scores are boosted inside an article, for containers named as content, and for containers in ``headline_boosts``
    that have more than a lead paragraph. If no article or headline bounds the body text, elements are not flagged
    ``is_apart`` just for being outside it.
    """
    text_scores = Counter()
    for block in blocks:
        if block.element.furniture < 1:
            container = block.element.parent or block.element
            if (
                block.element.tag in ("article", "main")
                or block.element.prose > block.prose
            ):
                container = block.element
            weight = 0.01 if block.is_heading else block.prose + 1
            for height, ancestor in enumerate(islice(container.lineage(), 2), start=1):
                text_scores[ancestor] += weight / height
    if not text_scores:
        return

    def score_candidate(element: Element) -> float:
        has_text = element.exceeds_lead or (
            element.tag == "article" and element.passages > 0
        )
        boost = (
            element.in_article
            + element.signs.names_text
            + headline_boosts.get(element, 0) * has_text
        )
        return text_scores[element] * 3**boost

    lineage = list(max(text_scores, key=score_candidate).lineage())
    article = lineage[0].article
    with_headline = [
        element
        for element in lineage[:4]
        if element.holds_headline and element.tag not in ROOT_TAGS
    ]
    in_main = [element for element in lineage if element.in_article]
    bounds = (
        [article]
        if article
        else [element for element in with_headline if element.exceeds_lead]
        or in_main[-1:]
    )
    body = (bounds or lineage)[0]
    parts = [
        body,
        *_find_lead_passages(elements, body),
        *(element for element in elements if element.signs.names_text),
    ]
    if not article:
        parts += [
            *_find_text_sections(elements, body),
            *_find_continuations(elements, blocks, lineage[0]),
        ]
    if not bounds:
        parts += _find_comparable_branches(elements, body)
    if not (bounds and body.holds_headline):
        headline_elements = (element for element in elements if element.holds_headline)
        parts += [
            el
            for el in headline_elements
            if el.tag in HEADING_TAGS or (el.opens_text and not el.holds_links)
        ]
    for part in parts:
        part.in_body_text = True

    def is_teaser(other_article: Element | None) -> bool:
        if other_article in (None, article) or other_article.holds_headline:
            return False
        return (
            not other_article.parent.in_body_text
            or 3 * other_article.prose < text_scores[lineage[0]]
        )

    for element in elements[1:]:
        element.in_body_text = (
            element.in_body_text or element.parent.in_body_text
        ) and not is_teaser(element.article)
        element.is_apart = is_teaser(element.article) or (
            bool(bounds) and not element.in_body_text
        )


def _find_lead_passages(elements: list[Element], body: Element) -> list[Element]:
    """Return the passages between the headline and ``body`` when the headline is outside ``body``."""
    leads = []
    for element in reversed(
        elements[: 0 if body.holds_headline else elements.index(body)]
    ):
        if element.holds_headline and element.tag in HEADING_TAGS:
            return leads
        if element.passages and element.tag == "p":
            leads.append(element)
    return []


def _mark_running_text(blocks: list[Block]) -> None:
    """Mark the body blocks that are running text, which exempts them from the link density penalty.

    These are blocks between passages, the headline, headings followed by non-link text, list items and table cells
    whose parent has non-link items, and paragraphs that end a sentence.
    """
    body_blocks = [
        block
        for block in blocks
        if block.element.in_body_text and block.element.furniture < 1
    ]
    headline_index = next(
        (i for i, block in enumerate(body_blocks) if block.element.holds_headline), 0
    )
    passage_indices = [
        i
        for i, block in enumerate(body_blocks)
        if block.is_passage and i >= headline_index
    ] or [0]
    text_item_parents = {
        b.element.parent
        for b in body_blocks
        if b.link_share < 0.5 and b.element.tag in ITEM_TAGS
    }
    for i, (block, next_block) in enumerate(
        zip(body_blocks, body_blocks[1:] + body_blocks[-1:])
    ):
        element = block.element
        block.is_woven_in = (
            passage_indices[0] < i < passage_indices[-1]
            or (
                block.is_heading
                and (element.holds_headline or next_block.link_share < 0.5)
            )
            or (element.tag in ITEM_TAGS and element.parent in text_item_parents)
            or (element.tag == "p" and block.ends_sentence)
        )


def _mark_isolated_boilerplate(blocks: list[Block]) -> None:
    """Mark ad labels, legal notices, and headings with no content after them."""
    has_text_after = False
    for block in reversed(blocks):
        element = block.element
        if element.furniture == 1 or (block.is_heading and element.holds_headline):
            continue
        if block.text in html_names.ADVERT_LABELS:
            block.is_stray = element.tag not in ITEM_TAGS
        elif block.is_heading:
            block.is_stray = not (
                has_text_after
                or element.parent.passages
                or element.parent.holds_headline
            )
        elif element.article is None and html_names.LEGAL_NOTICE.match(block.text):
            block.is_stray = not (has_text_after and element.in_body_text)
        else:
            has_text_after |= element.in_body_text and (
                block.link_share < 0.5 or block.is_woven_in
            )


def _find_continuations(
    elements: list[Element], blocks: list[Block], densest: Element
) -> Iterator[Element]:
    """Yield containers from the headline onward that share a DOM path or the main content area with ``densest``.

    DOM paths match if they have the same tags and names from the root, ignoring digits. Passages duplicated on the
    page are skipped, and a container that only shares the main content area needs at least two passages.
    """
    id_by_key, path_ids = {}, {elements[0]: -1}
    for element in elements[1:]:
        path_key = (
            path_ids[element.parent],
            element.tag,
            re.sub(r"\d+", "", " ".join(element.names)),
        )
        path_ids[element] = id_by_key.setdefault(path_key, len(id_by_key))
    start = next(
        (i for i, block in enumerate(blocks) if block.element.holds_headline), 0
    )
    text_counts = Counter(block.text for block in blocks)
    tags_by_parent = defaultdict(list)
    for block in blocks[start:]:
        if (
            block.is_passage
            and block.element.furniture < 1
            and block.element.parent
            and text_counts[block.text] == 1
        ):
            tags_by_parent[block.element.parent].append(block.element.tag)
    densest_tags = set(tags_by_parent.pop(densest, ()))
    for parent, tags in tags_by_parent.items():
        shares_main = parent.in_article and densest.in_article and len(tags) > 1
        if not densest_tags.isdisjoint(tags) and (
            shares_main or path_ids[parent] == path_ids[densest]
        ):
            yield from takewhile(
                lambda container: container.passages == parent.passages,
                islice(parent.lineage(), 3),
            )


def _find_text_sections(elements: list[Element], body: Element) -> Iterator[Element]:
    """Yield sibling sections if one of them contains ``body`` or their combined prose exceeds that of ``body``."""
    sections_by_parent = defaultdict(list)
    lineage = set(body.lineage())
    for element in elements:
        if (
            element.tag == "section"
            and element.furniture < 1
            and element.in_article == body.in_article
        ):
            sections_by_parent[element.parent].append(element)
    for sections in sections_by_parent.values():
        exceeds_body = (
            len(sections) > 1
            and sum(section.prose for section in sections) > body.prose
        )
        if exceeds_body or not lineage.isdisjoint(sections):
            yield from sections


def _find_comparable_branches(
    elements: list[Element], body: Element
) -> Iterator[Element]:
    """Yield ``body`` or any ancestor together with each same-tag sibling that has at least a third of its prose."""
    branch_by_parent = {element.parent: element for element in body.lineage()}
    for element in elements:
        branch = branch_by_parent.get(element.parent, element)
        if (
            branch is not element
            and branch.tag == element.tag
            and element.furniture < 1
        ):
            if 3 * element.prose >= branch.prose:
                yield from (branch, element)
