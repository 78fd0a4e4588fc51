"""Main text of web pages by composite text density.

Every element gets the characters it holds per tag, weighed down by its share of link text.
The element whose children have the largest sum of such densities is the core of the page.
What lies around it, up to the article or else to the body, belongs to the text where it is
as dense as the thinnest element between the core and the root; within an article, all but
thin parts made of links does.
"""

from __future__ import annotations

import html
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from monthwise.llm.common import add_columns

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>""", re.DOTALL)
NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that are never part of the main text.
LEFT_OUT = frozenset("head nav footer aside form script style textarea title noscript iframe template svg button select dialog menu".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split()
)
#: An opening tag ends open elements of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar comment comments disqus cookie cookies "
    "consent gdpr notice newsletter subscribe popup modal menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social "
    "related recommended widget pagination pager toolbar complementary contentinfo search login signup".split()
)
WHOLE = frozenset(("article", "main"))


def _left_out(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not inside_article:
        return True
    if tag in ("main", "html", "body") or not attributes:
        return False
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or "").strip("\"'").lower()
        if tag == "article":  # classes of the whole story may mention its menus, adverts or number of comments
            if name != "style" and "comment" in re.split(r"[^a-z]+", value):
                return True
            continue
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none", value):
                return True
        elif not MARKED.isdisjoint(re.split(r"[^a-z]+", value)):
            return True
    return False


def _unclosed(tag: str, source: str) -> bool:
    """Whether a page opens more elements of a kind than it ends."""
    found = re.findall(rf"<(/?){re.escape(tag)}(?=[\s/>])", source, re.IGNORECASE)
    return 2 * found.count("/") < len(found)


class Page:
    """Elements of a page in order, with the text and tags they hold."""

    def __init__(self, source: str) -> None:
        self.parent, self.tag, self.out = [-1], ["#page"], [False]
        self.texts: list[tuple[int, str]] = []  # element and text; an empty text parts two blocks
        open_, done, end = [0], 0, len(source)
        while done < end:
            m = TAG.search(source, done)
            if m is None:
                self._text(open_[-1], source[done:])
                break
            if m.start() > done:
                self._text(open_[-1], source[done : m.start()])
            done = m.end()
            name = m[2] or ((n := NAME.match(m[0])) and n[1])
            if not name:
                continue
            tag = name.lower()
            if tag not in INLINE:
                self.texts.append((open_[-1], ""))
            elif tag == "br":
                self.texts.append((open_[-1], " "))
            if m[0][1] == "/":
                at = next((i for i in range(len(open_) - 1, 0, -1) if self.tag[open_[i]] == tag), 0)
                if at:
                    del open_[at:]
                continue
            self._close(open_, tag, source)
            inside = any(self.tag[i] in WHOLE for i in open_)
            self.parent.append(open_[-1])
            self.tag.append(tag)
            self.out.append(self.out[open_[-1]] or _left_out(tag, m[3] or "", inside))
            if tag in RAW:
                stop = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(source, done)
                done = stop.end() if stop else end
            elif tag not in VOID and not m[0].endswith("/>"):
                open_.append(len(self.tag) - 1)

    def _text(self, element: int, text: str) -> None:
        if not self.out[element]:
            self.texts.append((element, html.unescape(text)))

    def _close(self, open_: list[int], tag: str, source: str) -> None:
        """End elements that the new one can't lie in."""
        if tag in WHOLE:  # an unclosed menu or advert doesn't swallow the article
            at = next((i for i, e in enumerate(open_) if self.out[e]), 0)
            if at and _unclosed(self.tag[open_[at]], source):
                del open_[at:]
            return
        ended = ENDS.get(tag) or (set() if tag in INLINE else {"p"})
        for i in range(len(open_) - 1, 0, -1):
            held = self.tag[open_[i]]
            if held in ended:
                del open_[i:]
                if tag != "tr":
                    return
            elif held not in INLINE and held not in ended:
                return

    def main_text(self) -> str:
        """Blocks of the main part in page order, with an empty line between them."""
        n = len(self.tag)
        chars, links, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
        linked = [False] * n
        for i in range(1, n):
            linked[i] = self.tag[i] == "a" or linked[self.parent[i]]
        for e, text in self.texts:
            size = len(text) - text.count(" ") if text else 0
            chars[e] += size
            links[e] += size if linked[e] else 0
        for i in range(n - 1, 0, -1):
            if not self.out[i]:
                p = self.parent[i]
                chars[p] += chars[i]
                links[p] += links[i]
                tags[p] += tags[i] + 1
                link_tags[p] += link_tags[i] + linked[i]
        whole = chars[0] or 1
        share = links[0] / whole
        density, sums = [0.0] * n, [0.0] * n
        for i in range(n - 1, 0, -1):
            if chars[i] and not self.out[i]:
                c, lc, t, lt = chars[i], links[i] or 1, tags[i] or 1, link_tags[i] or 1
                base = math.log(c * links[i] / max(1, c - links[i]) + share * c + math.e)
                density[i] = c / t * max(0.0, math.log(c * t / (lc * lt) + 1) / base)
                if self.tag[i] not in INLINE:
                    sums[self.parent[i]] += density[i]
        weight = [0.0 if self.tag[i] in INLINE else sums[i] or density[i] for i in range(n)]
        core = list(range(n))  # the heaviest element within each
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            if (weight[core[i]], -core[i]) > (weight[core[p]], -core[p]):
                core[p] = core[i]
        path = [core[0]]
        while self.parent[path[-1]] > 0:
            path.append(self.parent[path[-1]])
        threshold = min(density[i] for i in path)
        declared = next((i for i in reversed(path) if self.tag[i] in WHOLE), None)
        top = next((i for i in reversed(path) if self.tag[i] not in ("html", "body")), path[0]) if declared is None else declared
        dense, kept = [False] * n, [False] * n
        for i in range(top, n):
            prose = declared is not None and 2 * links[i] <= chars[i]
            dense[i] = i == top or dense[self.parent[i]] and (prose or density[i] >= threshold)
            if dense[i]:
                kept[core[i]] = True
        for i in range(top + 1, n):
            kept[i] = kept[i] or kept[self.parent[i]]
        around = kept[:]  # elements that hold kept ones, and the words in their own text
        for i in range(n - 1, top, -1):
            around[self.parent[i]] |= around[i]
        for i in range(top + 1, n):
            around[i] = around[i] or self.tag[i] in INLINE and around[self.parent[i]]
        blocks, held, loose = [], [], 0
        for e, text in [*self.texts, (0, "")]:
            if text and around[e]:
                held.append(text)
                loose += 0 if kept[e] else len(text.strip()) * (1 if linked[e] else -1)
            elif not text and held:
                if loose <= 0:  # a row of links beside the kept elements is a menu
                    blocks.append(" ".join("".join(held).split()))
                held, loose = [], 0
        return "\n\n".join(filter(None, blocks))


def extract_main_text(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each whole page; null, empty and textless pages give ''.

    White space within a block becomes one space. A column already called `text` is replaced.
    """
    return add_columns(
        pages, markup, [T.StructField(text, T.StringType())], lambda: lambda rows: [[Page(x).main_text() if x else "" for x in rows]]
    )
