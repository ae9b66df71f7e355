"""Infer an element's role in a page from its tag, classes, id and heading."""

import re
from functools import lru_cache
from typing import NamedTuple

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
ROOT_TAGS = ("", "html", "body")
# Attributes whose values name an element's role in the page.
NAMING_ATTRIBUTES = frozenset(
    "class data-component data-module data-testid id itemprop role".split()
)
# Tags and name keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Ad and consent keywords are reliable enough to also apply to ARIA labels and inline elements.
AD_AND_POPUP_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts consent cookie cookies dfp gdpr outbrain "
    "promo publicidad publicite sponsored taboola werbung".split()
)
COMMENT_WORDS = frozenset(
    "comentarios comment commentaires comments disqus kommentare".split()
)
BOILERPLATE_WORDS = (AD_AND_POPUP_WORDS | COMMENT_WORDS).union(
    "adv alert aside banner breadcrumb breadcrumbs complementary contentinfo copyright cta dialog disclaimer "
    "discussion foot footer header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popular popup recommended related replies reply respond responses search share sharing side sidebar "
    "signup social sponsor subscribe tags toolbar topbar trending widget".split()
)
# Keywords that can also be topics. Next to an unknown word, as in "social-science", they are only a weak signal.
AMBIGUOUS_WORDS = frozenset(
    "alert copyright dialog discussion foot legal popular recommended replies reply respond responses search share "
    "sharing side social sponsor tags trending".split()
)
# Keywords for article content containers, as in "entry-content", and generic layout keywords for any container.
CONTENT_WORDS = frozenset("article body content entry post story text".split())
LAYOUT_WORDS = frozenset(
    "area bar block bottom box btn button buttons col column container form icons inner left links list main media "
    "panel posts right site top wrap wrapper".split()
)
# Keywords for the container of a headline and its lead paragraph.
INTRO_WORDS = frozenset(
    "abstract head header hero intro lead lede standfirst summary".split()
)
# Boilerplate score for a weak signal, where 1 means definite boilerplate.
WEAK_SIGNAL_SCORE = 0.15

# Heading patterns for comment sections and for boilerplate sections in general.
_COMMENTS = r"(?:reader |user )?comments?|leave a (?:comment|reply)|kommentare|commentaires|comentarios"
COMMENTS_HEADING = re.compile(rf"[\d\s]*+(?:{_COMMENTS})[\d\s():]*", re.IGNORECASE)
BOILERPLATE_HEADING = re.compile(
    rf"[\d\s]*+(?:{_COMMENTS}|responses?|replies|most read|read (?:more|next)|newsletter|advertisement|sponsored"
    r"|share this(?: \w+)?|you (?:may|might) also like"
    r"|(?:related|(?:most )?popular)(?: (?:articles|content|links|news|pages|posts|stories|topics))?)[\d\s():]*",
    re.IGNORECASE,
)
# Boilerplate headings that can also be legitimate section titles in an article.
AMBIGUOUS_HEADINGS = ("popular", "related", "replies", "response", "responses")
# Labels shown above ads, and the prefix of a copyright or cookie notice.
ADVERT_LABELS = frozenset(
    "Advertisement ADVERTISEMENT Anzeige Publicidad Publicité".split()
)
LEGAL_NOTICE = re.compile(
    r"©|copyright (?:©|(?:\(c\) )?\d{4})|(?:we|this (?:web)?site) uses? cookies",
    re.IGNORECASE,
)

_KNOWN_WORDS = BOILERPLATE_WORDS | CONTENT_WORDS | LAYOUT_WORDS
_WORD_PARTS = _KNOWN_WORDS | {"page", "reader", "slot", "sub", "unit", "user"}
# Map compound words, such as "pagefooter", to their two parts.
_COMPOUNDS = {
    first + second: (first, second)
    for word in sorted(BOILERPLATE_WORDS)
    for other in sorted(_WORD_PARTS)
    for first, second in ((word, other), (other, word))
    if first + second not in _KNOWN_WORDS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar", "category-social" or "comments-open" describe a property, not a role.
_MODIFIER = re.compile(
    r"(?:category|has|no|tag|topic|with|without)[-_].*|.*[-_](?:allowed|closed|disabled|enabled|free|open)"
)


class MarkupSignals(NamedTuple):
    """Signals derived from an element's own markup. ``mark`` is its boilerplate score, from 0 to 1.

    If the score is based only on names that a content wrapper could also have, such as "widget" or
    "layout-sidebar-right", ``doubts`` contains the ambiguous words.
    """

    mark: float = 0.0
    doubts: frozenset[str] = frozenset()
    names_text: bool = False
    names_opening: bool = False
    names_intrusion: bool = False


@lru_cache(maxsize=1_024)
def signs_of(
    tag: str, values: tuple[str, ...], label: str, parent_tag: str, in_article: bool
) -> MarkupSignals:
    """Derive markup signals from an element's tag, naming attribute ``values`` and ARIA ``label``."""
    raw_names = (
        name for name in " ".join(values).split() if not _MODIFIER.fullmatch(name)
    )
    names = [
        set(tag.split("-")),
        *map(_split_compound_words, raw_names),
        {label.lower()} & AD_AND_POPUP_WORDS,
    ]
    is_intro = any(_is_intro_name(words, in_article) for words in names)
    if parent_tag in ("blockquote", "figure"):
        names = [words - {"footer", "header"} for words in names]
    elif in_article:
        is_content_header = (
            tag in (*HEADING_TAGS, "thead", "tr", "th") or parent_tag == "section"
        )
        names = [
            (
                words - {"header"}
                if is_content_header or not words <= _KNOWN_WORDS
                else words
            )
            for words in names
        ]
    is_content = any(len(words) > 1 and words <= CONTENT_WORDS for words in names)
    if tag == "form":
        score, ambiguous = 1.0, {tag}
    elif BOILERPLATE_HEADING.fullmatch(label):
        score, ambiguous = 1.0, ()
    else:
        score = max(map(_boilerplate_score, names)) * (
            WEAK_SIGNAL_SCORE if is_content else 1
        )
        ambiguous = BOILERPLATE_WORDS & set().union(*names)
    ambiguous = frozenset(
        () if any(map(_is_definite_boilerplate, names)) else ambiguous
    )
    return MarkupSignals(
        score,
        ambiguous,
        is_content,
        is_intro,
        any(words & AD_AND_POPUP_WORDS for words in names),
    )


def split_name(name: str) -> list[str]:
    """Split a name in any case style (camelCase, kebab-case, snake_case) into lowercase words."""
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _split_compound_words(name: str) -> set[str]:
    return {part for word in split_name(name) for part in _COMPOUNDS.get(word, (word,))}


def _boilerplate_score(words: set[str]) -> float:
    """Return the boilerplate score, from 0 to 1, for the words of a single name."""
    if not (matched_words := words & BOILERPLATE_WORDS):
        return 0.0
    return (
        WEAK_SIGNAL_SCORE
        if matched_words <= AMBIGUOUS_WORDS and not words <= _KNOWN_WORDS
        else 1.0
    )


def _is_definite_boilerplate(words: set[str]) -> bool:
    if not words <= _KNOWN_WORDS:
        return bool(words & {*AD_AND_POPUP_WORDS, *COMMENT_WORDS, "footer"})
    return bool(
        words
        & BOILERPLATE_WORDS.difference(
            {"widget"}, AMBIGUOUS_WORDS if words & CONTENT_WORDS else ()
        )
    )


def _is_intro_name(words: set[str], in_article: bool) -> bool:
    """Return whether a name identifies an intro container.

    Outside an article, a header is treated as the site header unless its name has a content word, as in "post-header".
    """
    if words.isdisjoint(INTRO_WORDS):
        return False
    return (
        in_article
        or words.isdisjoint(BOILERPLATE_WORDS)
        or not words.isdisjoint(CONTENT_WORDS)
    )
