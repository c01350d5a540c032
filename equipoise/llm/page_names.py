"""Derive boilerplate, content and header hints from an element's class names, ids and roles."""

from __future__ import annotations

import re
from typing import NamedTuple

# Keywords that indicate boilerplate or main content, in English, German, French and Spanish.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsbygoogle alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus "
    "foot footer gdpr legal login masthead menu meta modal nav navbar navigation newsletter notice pager pagination "
    "paywall popular popup promo promoted recommended related replies reply respond search share sharing side sidebar "
    "signup social sponsor sponsored subscribe tags teaser toolbar topbar trending widget "
    "anzeige kommentar kommentare werbung commentaire commentaires publicite comentario comentarios publicidad".split()
)
_CONTENT_NAMES = frozenset(
    "article body content entry main post prose story text inhalt contenu contenido".split()
)
# Position and layout affixes often combined with those keywords, as in `topnav` and `commentlist`.
_PREFIXES = "top bottom left right main page site sub user".split()
_SUFFIXES = "area bar block box container form links list panel section slot unit wrap wrapper".split()

_COMPOUND_NAME = re.compile(
    f"(?:{'|'.join(_PREFIXES)})?({'|'.join(sorted(_BOILERPLATE_NAMES | _CONTENT_NAMES))}|header)(?:{'|'.join(_SUFFIXES)})?"
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names such as `has-sidebar` and `comments-open` describe the layout or topic, not the element itself.
_MODIFIER = re.compile(
    r"\b(?:(?:has|with|without|no|tag|category)[-_]\S*|[a-z]+-(?:open|closed|enabled|disabled)\b)"
)


class NameHints(NamedTuple):
    furniture: bool
    content: bool
    header: bool


def name_hints(names: str) -> NameHints:
    words = map(str.lower, _WORD.findall(_MODIFIER.sub("", names)))
    keywords = {match[1] for match in map(_COMPOUND_NAME.fullmatch, words) if match}
    return NameHints(
        not _BOILERPLATE_NAMES.isdisjoint(keywords),
        not _CONTENT_NAMES.isdisjoint(keywords),
        "header" in keywords,
    )
