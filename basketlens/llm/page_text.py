"""The blocks and containers of HTML pages, and which of them are not part of the page's own text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+[^>]*)>"
    r"|<[!?/][^>]*>"
    r"|<[a-z/!][^<>]*\Z",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
#: Elements that end a line of text.
_BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold lines of text but not a whole article.
_LINES = frozenset("dd dl dt figcaption h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody td tfoot th thead tr ul".split())
#: An open element of the key ends where one of the value starts.
_ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}
_SIDE_TAGS = frozenset("aside button dialog footer form menu nav search select".split())
_SIDE_ROLES = frozenset("banner complementary contentinfo dialog navigation search".split())
#: Words in a class or id that mark menus, adverts, notices, comments and the like.
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted promotion related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Words that turn a side word into a trait of the element: `no-sidebar`, `comments-open`, `ad-free`.
_TRAIT_WORDS = frozenset("closed disabled enabled free has no not open with without".split())
#: Elements that hold the whole page, whatever their classes say about its parts.
_PAGE_TAGS = frozenset("body html main".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Containers by number, each after its parent, and lines of text with their container and their linked share."""

    parents: list[int] = field(default_factory=lambda: [-1])
    paths: list[str] = field(default_factory=lambda: [""])
    lines: list[tuple[int, str, int]] = field(default_factory=list)


def _marks(tag: str, names: list[str]) -> set[str]:
    """Words in the classes and id of an element that say what it is, not what it has."""
    if tag in _PAGE_TAGS:
        return set()
    if tag == "article":  # the page's article or a reader's comment, which then is a class of its own
        return {name.lower() for name in names}
    words = [{w.lower() for w in _WORD.findall(name)} for name in names]
    return set().union(*(own for own in words if tag in _LINES or not own & _TRAIT_WORDS))


def _is_side(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in _SIDE_TAGS or "hidden" in attributes or attributes.get("role", "").lower() in _SIDE_ROLES:
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style", ""), re.I):
        return True
    words = _marks(tag, attributes.get("class", "").split() + attributes.get("id", "").split())
    # The header of an article holds its title; that of a page holds its name and menu.
    return bool(words & _SIDE_WORDS) or (not in_article and (tag == "header" or "header" in words))


def parse_page(html: str) -> Page:
    """Read a page leniently: unclosed elements end with their parents, stray end tags are skipped."""
    page = Page()
    # Open blocks: tag, container, whether it is beside the page's text, whether it is in an article.
    stack = [("", 0, False, False)]
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_line() -> None:
        nonlocal linked
        line = " ".join(unescape("".join(text)).split()) if text else ""
        if line and not stack[-1][2]:
            page.lines.append((stack[-1][1], line, linked))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            text.append(html[at : token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["close"]
        elif tag == "br":
            text.append(" ")
        if tag not in _BLOCKS:
            continue
        end_line()
        in_link = False
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), len(stack))
            del stack[depth:]
            continue
        while stack[-1][0] == "p" or tag in _ENDED_BY.get(stack[-1][0], ()):
            stack.pop()
        if tag == "hr":
            continue
        _, container, side, in_article = stack[-1]
        attributes = {}
        if token["attributes"].strip(" /\n"):
            attributes = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(token["attributes"])}
        side = side or _is_side(tag, attributes, in_article)
        if tag not in _LINES and not side:
            classes = sorted(re.sub(r"\d+", "#", c) for c in attributes.get("class", "").split())
            page.parents.append(container)
            page.paths.append("/".join([page.paths[container], ".".join([tag, *classes])]))
            container = len(page.paths) - 1
        stack.append((tag, container, side, in_article or tag in ("article", "main")))
    text.append(html[at:])
    end_line()
    return page


def best_container(page: Page) -> int | None:
    """The container with the most unlinked text directly in it, where text one level down counts half."""
    scores: dict[int, float] = {}
    for container, line, linked in page.lines:
        own = max(0, len(line) - 2 * linked)
        scores[container] = scores.get(container, 0) + own
        if (parent := page.parents[container]) > 0:
            scores[parent] = scores.get(parent, 0) + own / 2
    return max(scores, key=lambda c: (scores[c], -c), default=None)


def text_under(page: Page, chosen: set[int]) -> str:
    """Lines in any of the chosen containers or below them, in page order."""
    inside = [False] * len(page.parents)
    for i, parent in enumerate(page.parents):
        inside[i] = i in chosen or (parent >= 0 and inside[parent])
    return "\n".join(line for container, line, _ in page.lines if inside[container])
