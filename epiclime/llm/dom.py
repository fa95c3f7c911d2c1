"""Blocks of text of an HTML page, with the branches that they lie in."""

from __future__ import annotations

import re
from hashlib import blake2b
from html.parser import HTMLParser

#: Elements whose text is no page text at all.
SKIPPED = set("head script style noscript template iframe object svg canvas audio video select textarea".split())
#: Elements that say themselves that they don't belong to the article.
ASIDE = set("nav footer aside form menu dialog button".split())
BLOCKS = ASIDE | SKIPPED | set(
    "html body header main article section div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption thead tbody tfoot tr td th"
    " blockquote pre figure figcaption address details summary fieldset hr center".split()
)
#: Open elements that the start of another one ends.
_ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "head": {"body"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"},
}
#: Words in class, id and role that mark a branch as no part of the article.
_MARKS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notification"
    " alert newsletter subscribe subscription signup login sidebar aside complementary menu nav navbar navigation breadcrumb breadcrumbs"
    " pagination pager footer contentinfo masthead comment comments commentlist respond replies disqus share sharing social related"
    " recommended popup modal overlay dialog search widget toolbar skip".split()
)
#: Marks of what readers wrote, which can be longer than the article.
_READERS = set("comment comments commentlist respond replies disqus".split())
#: Lists and tables, which belong to the article as a whole or not at all.
_WHOLE = set("ul ol dl table".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Names that begin or end so tell what state the page is in, not what an element holds: ``no-sidebar``, ``comments-open``.
_STATE_FIRST = set("has no with without is".split())
_STATE_LAST = set("open closed on off".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DECLARATION = re.compile(r"<(?:!(?!--)|\?)[^>]*(?:>|\Z)")


def stable_hash(*parts: object) -> int:
    """A signed 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _marks_of(names: str) -> set[str]:
    """The words in class, id and role that mark an element as no part of the article."""
    found: set[str] = set()
    for name in names.split():
        words = [w.lower() for w in _WORDS.findall(name)]
        if words and words[0] not in _STATE_FIRST and words[-1] not in _STATE_LAST:
            found |= _MARKS.intersection(words)
    return found


class Page(HTMLParser):
    """The block elements of a page as a tree, and its runs of text in order.

    Missing end tags are supplied as browsers do. ``blocks`` holds (element,
    text) with white space made one space each; ``parent``, ``label`` and
    ``role`` describe the elements, of which number 0 is the page. Elements
    above the main content keep their place in the article whatever their
    class says: names like ``has-sidebar`` speak of the page's layout.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.label, self.parent, self.role = ["page"], ["page"], [-1], [""]
        self._marks: list[set[str]] = [set()]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._text = [0], []
        self.feed(_DECLARATION.sub("", html))
        self.close()
        self._end_block()
        self._give_roles()
        self._part_own_text()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1], text))
        self._text = []

    def _main_content(self) -> set[int]:
        """Elements that hold the main content: all above the largest article, ``main`` and the first headline, and what fills most of them."""
        size = [0] * len(self.tag)
        for i, text in self.blocks:
            size[i] += len(text)
        for i in range(len(size) - 1, 0, -1):
            size[self.parent[i]] += size[i]
        outside = [False] * len(self.tag)
        for i, tag in enumerate(self.tag):
            outside[i] = i > 0 and outside[self.parent[i]] or tag in ASIDE - {"form"} or tag == "header" or bool(self._marks[i] & _READERS) and tag != "article"
        inner = [i for i, tag in enumerate(self.tag) if not outside[i]]
        found = [max((i for i in inner if self.tag[i] == "article"), key=size.__getitem__, default=0)]
        found += [next((i for i in inner if self.tag[i] == tag), 0) for tag in ("main", "h1")]
        core = next((i for i in found if i and size[i]), 0)
        if not core or self.tag[core] in _HEADINGS:
            core = 0
        for i in inner:  # elements come after those around them
            if self.parent[i] == core and 2 * size[i] > size[core]:
                core = i
        held = {0}
        for i in (*found, core):
            while i not in held:
                held.add(i)
                i = self.parent[i]
        return held

    def _give_roles(self) -> None:
        held = self._main_content() if any(self._marks) or "form" in self.tag else set()
        for i, tag in enumerate(self.tag[1:], 1):
            inside = self.role[self.parent[i]]
            if self.role[i] == "skipped":
                continue
            if inside == "noise" or (tag in ASIDE and not (tag == "form" and i in held)) or (tag == "header" and inside != "article"):
                self.role[i] = "noise"
            elif tag not in ("html", "body", "main") and self._marks[i] and i not in held:
                self.role[i] = "noise"
            else:
                self.role[i] = "article" if tag == "article" else inside

    def _part_own_text(self) -> None:
        """Give text that stands beside other elements an element of its own, so that only leaves have text."""
        inner, own = set(self.parent), {}
        for n, (i, text) in enumerate(self.blocks):
            if i in inner:
                if i not in own:
                    own[i] = len(self.tag)
                    self.tag.append("text")
                    self.label.append("text")
                    self.parent.append(i)
                    self.role.append(self.role[i])
                self.blocks[n] = (own[i], text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in BLOCKS:
            return
        self._end_block()
        while tag in _ENDED_BY.get(self.tag[self._open[-1]], ()):
            self._open.pop()
        above = self._open[-1]
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.tag.append(tag)
        self.label.append(tag + "." + re.sub(r"\d+", "#", marks))
        self.parent.append(above)
        self.role.append("skipped" if tag in SKIPPED or self.role[above] == "skipped" else "")
        self._marks.append(_marks_of(marks))
        if tag != "hr":
            self._open.append(len(self.tag) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCKS:
            return
        self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self.tag[self._open[depth]] == tag:
                del self._open[depth:]
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in BLOCKS and tag != "hr":
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if self.role[self._open[-1]] != "skipped":
            self._text.append(data)

    def parts(self, site: str) -> list[tuple[int, int]]:
        """For each block, its place in the site's style tree and a hash of its text there.

        Elements of different pages share a place when those above them have
        the same names and classes; repeated siblings lie in one place.
        """
        places = [stable_hash(site)]
        for i in range(1, len(self.tag)):
            places.append(stable_hash(places[self.parent[i]], self.label[i]))
        return [(places[i], stable_hash(places[i], text)) for i, text in self.blocks]

    def article(self, template: set[int], parts: list[tuple[int, int]]) -> list[str]:
        """Texts of all blocks that are neither noise nor ``template``.

        A list or table goes only if most of it is template: what its rows have
        in common with other pages, like an ingredient, is content too. A
        heading stays if the text that it stands over does.
        """
        size: dict[int, int] = {}
        low: dict[int, int] = {}
        units = []
        for (i, text), (_, part) in zip(self.blocks, parts):
            unit, above = i, i
            while above:
                above = self.parent[above]
                if self.tag[above] in _WHOLE:
                    unit = above
            # Outside lists, each block is judged by itself.
            unit = unit if self.tag[unit] in _WHOLE else -1 - len(units)
            units.append(unit)
            size[unit] = size.get(unit, 0) + len(text)
            low[unit] = low.get(unit, 0) + len(text) * (part in template)
        keep = [self.role[i] not in ("noise", "skipped") and low[u] <= 0.7 * size[u] for (i, _), u in zip(self.blocks, units)]
        for n in range(len(keep) - 2, -1, -1):
            heading, below = self.blocks[n][0], self.blocks[n + 1][0]
            if not keep[n] and keep[n + 1] and self.role[heading] not in ("noise", "skipped") and self.tag[heading] in _HEADINGS:
                around = self.parent[heading]
                while below > around:
                    below = self.parent[below]
                keep[n] = below == around
        return [text for (_, text), kept in zip(self.blocks, keep) if kept]
