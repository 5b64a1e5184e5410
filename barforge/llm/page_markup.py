"""Reading one page's markup as tags with their paths and blocks of text."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Every alternative consumes what it has looked at, so reading takes time in proportion to the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|select)\b.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|(?P<open>\Z))"
    r"|<[!?/][^>]*+(?:>|(?P<cut>\Z))"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup td th time tt u var wbr".split())
CHROME_TAGS = frozenset("aside button dialog footer form menu nav".split())
# Words in class, id and role attributes that mark what is not part of an article.
CHROME_WORDS = frozenset(
    "ad ads advert advertisement adverts alert breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form login menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted promotion related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget widgets".split())
HEADER_WORDS = frozenset("banner header masthead".split())
# Words that name a part of the page but not what it holds: "comments-area" is all chrome, "related-work" is not.
PART_WORDS = frozenset("area bar block box button buttons container link links list post posts section wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


MAX_DEPTH = 512  # elements nested deeper count as parts of the one that holds them


class Block(NamedTuple):
    """Text between two block-level tags: its container's path, and whether page chrome holds it.

    ``article`` is the path of the outermost ``article`` or ``main`` element around it, or empty.
    """

    path: str
    text: str
    article: str
    chrome: bool


class _Element(NamedTuple):
    tag: str
    path: str
    article: str
    chrome: bool
    holder: _Element | None = None  # the nearest block-level element around an inline one


def _names_chrome(name: str) -> bool:
    """Whether all of a class or role names page chrome, not just one of its words."""
    words = {w.lower() for w in _WORDS.findall(name)}
    return not words.isdisjoint(CHROME_WORDS) and words <= CHROME_WORDS | PART_WORDS


def _open(tag: str, attributes: str, parent: _Element) -> _Element:
    label, chrome = tag, parent.chrome or tag in CHROME_TAGS
    article = parent.article or (f"{parent.path}/{tag}" if tag in ("article", "main") else "")
    words: set[str] = set()
    named = False
    if "=" in attributes:
        for kind, *values in _NAMES.findall(attributes):
            value = "".join(values)
            is_id = kind.lower() == "id"
            if not is_id:
                label += "." + re.sub(r"\d+", "0", value)
            if article:  # ids and classes in an article often repeat words of its titles
                named = named or not is_id and any(map(_names_chrome, value.split()))
            elif not (is_id and tag in HEADINGS):
                words.update(w.lower() for w in _WORDS.findall(value))
    if tag not in ("html", "body", "main"):
        chrome = chrome or named or not words.isdisjoint(CHROME_WORDS)
        if not parent.article and tag != "article":
            chrome = chrome or tag == "header" or not words.isdisjoint(HEADER_WORDS)
    return _Element(tag, f"{parent.path}/{label}", article, chrome, (parent.holder or parent) if tag in INLINE else None)


def read_page(html: str | None) -> tuple[list[str], list[Block]]:
    """The paths of the page's block-level tags and its text blocks, both in page order.

    White space inside a block becomes one space; character references are
    decoded; raw-text elements and comments are left out. Elements left open are
    closed by the end of what holds them; a tag that never ends is text.
    """
    root = _Element("", "", "", False)
    stack, tags, blocks, text = [root], [], [], []

    def finish(holder: _Element) -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words:
                blocks.append(Block(holder.path, words, holder.article, holder.chrome))

    def holder() -> _Element:
        return stack[-1].holder or stack[-1]

    for m in _TOKEN.finditer(html or ""):
        if m["text"] or m["open"] is not None or m["cut"] is not None:
            if stack[-1].chrome and not holder().chrome:
                continue  # an inline advert or button within running text
            text.append(m[0])
            continue
        tag = m["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                text.append(" ")
            if m["close"]:
                if stack[-1].tag == tag:
                    stack.pop()
            elif tag not in VOID and len(stack) < MAX_DEPTH:
                stack.append(_open(tag, m["attrs"], stack[-1]))
            continue
        finish(holder())
        if m["close"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if at:
                del stack[at:]
        elif tag not in VOID:
            while stack[-1].tag in INLINE or stack[-1].tag == "p" or stack[-1].tag == tag == "li":
                stack.pop()
            if len(stack) < MAX_DEPTH:
                stack.append(_open(tag, m["attrs"], stack[-1]))
            tags.append(stack[-1].path)
    finish(holder())
    return tags, blocks
