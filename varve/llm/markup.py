"""Tokenize HTML into a flat sequence of tags and text runs. Malformed markup is parsed best-effort, in linear time."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</(?P=raw)(?![\w-])[^>]*+>?|\Z)"
    rf"|(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NUMERIC_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# HTML elements grouped by structural role. Unlisted elements default to "box".
TAG_KINDS = {
    "inline": "abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q s samp "
    "select small span strike strong sub sup svg time tt u var wbr".split(),
    "link": ["a"],
    "paragraph": [*HEADINGS, "blockquote", "br", "p", "pre"],
    "list": ["dd", "dl", "dt", "li", "ol", "ul"],
    "table": ["caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"],
    "landmark": ["article", "main"],
}
TAG_TO_KIND = {name: kind for kind, names in TAG_KINDS.items() for name in names}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

# Tag names, and keywords in a class, id or role, that indicate boilerplate around the main content.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Modifier classes such as "has-sidebar" describe an element's contents or topic rather than its role.
MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")


class Token(NamedTuple):
    """A tag, or a run of "text" or "link text". ``marked`` is true inside a landmark (``article`` or ``main``)."""

    kind: str
    marked: bool
    text: str = ""
    words: int = 0


class Element(NamedTuple):
    name: str
    start: int
    is_furniture: bool


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a page, dropping comments, scripts and styles.

    Each boilerplate element is collapsed into a single "furniture" token.
    """
    collector = _TokenCollector()
    for text, tag in _iter_texts_and_tags(html):
        if text:
            collector.add_text(
                unescape(NUMERIC_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
        if tag and tag["closing"]:
            collector.end_tag(tag["name"].lower())
        elif tag and tag["name"]:
            collector.start_tag(tag["name"].lower(), tag["attributes"])
    return collector.without_furniture()


class _TokenCollector:
    """Collects a page's tokens and tracks which token ranges are boilerplate."""

    def __init__(self):
        self._tokens, self._furniture = [], []
        self._open = []
        self._open_counts = defaultdict(int)
        self._in_link = False
        self._starts = {"h1": [], "main": [], "article": []}

    def add_text(self, text: str) -> None:
        self._add("link text" if self._in_link else "text", text, len(text.split()))

    def start_tag(self, name: str, attributes: str) -> None:
        kind = TAG_TO_KIND.get(name, "box")
        is_block = (
            kind not in ("inline", "link")
            and name != "br"
            and not self._open_counts["svg"]
        )
        if is_block:
            self._close("p")
        if name == "li" and self._open and self._open[-1].name == name:
            self._close(name)
        if name == "a":
            self._in_link = "href" in attributes.lower()

        element = Element(name, len(self._tokens), _is_boilerplate(name, attributes))
        self._starts.get(name, []).append(element.start)
        self._add(kind)
        # Plain inline elements are not tracked: they are often unclosed, and a late end tag would also close blocks.
        should_track = is_block or element.is_furniture or self._open_counts[name]
        if should_track and name not in VOID_TAGS and not attributes.endswith("/"):
            self._open.append(element)
            self._open_counts[name] += 1

    def end_tag(self, name: str) -> None:
        self._in_link &= name != "a"
        if not self._close(name):
            self._add(TAG_TO_KIND.get(name, "box"))

    def without_furniture(self) -> list[Token]:
        """Return the tokens with boilerplate collapsed.

        False positives are preserved: an article's own header, and a form or container wrapping the whole article.
        """
        tokens, starts = self._tokens, self._starts
        while self._open:
            self._close(self._open[-1].name)
        headline = [start for start in starts["h1"] if tokens[start].marked][:1]
        title_starts = (
            headline or sorted(starts["h1"] + starts["main"]) or starts["article"][:1]
        )
        words_before = [0, *accumulate(token.words for token in tokens)]

        result, position = [], 0
        for start, end, name in sorted(self._furniture):
            has_title = bisect_left(title_starts, start) < bisect_left(
                title_starts, end
            )
            has_most_words = (
                2 * (words_before[end] - words_before[start]) > words_before[-1]
            )
            is_content = has_title and (
                tokens[start].marked or has_most_words and name != "header"
            )
            if start >= position and not is_content:
                result += [
                    *tokens[position:start],
                    Token("furniture", tokens[start].marked),
                ]
                position = end
        return result + tokens[position:]

    def _add(self, kind: str, text: str = "", n_words: int = 0) -> None:
        self._tokens.append(
            Token(
                kind,
                bool(self._open_counts["article"] or self._open_counts["main"]),
                text,
                n_words,
            )
        )

    def _close(self, name: str) -> bool:
        """Close the innermost open ``name`` element, if any, and its descendants. Return whether it was boilerplate."""
        while self._open_counts[name]:
            element = self._open.pop()
            self._open_counts[element.name] -= 1
            if element.is_furniture:
                self._furniture.append((element.start, len(self._tokens), element.name))
            if element.name == name:
                return element.is_furniture
        return False


def _iter_texts_and_tags(html: str) -> Iterator[tuple[str, re.Match | None]]:
    position = 0
    for tag in MARKUP.finditer(html):
        yield html[position : tag.start()], tag
        position = tag.end()
    yield html[position:], None


def _is_boilerplate(name: str, attributes: str) -> bool:
    if name in BOILERPLATE_TAGS:
        return True
    if not attributes or name in ("html", "body", "main", "h1"):
        return False
    values = dict(ATTRIBUTE.findall(attributes.lower()))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return is_hidden or any(
        _has_boilerplate_word(values[key])
        for key in values.keys() & {"class", "id", "role"}
    )


@lru_cache(maxsize=4096)
def _has_boilerplate_word(value: str) -> bool:
    return not BOILERPLATE_WORDS.isdisjoint(
        re.findall("[a-z]+", MODIFIER_CLASS.sub("", value))
    )
