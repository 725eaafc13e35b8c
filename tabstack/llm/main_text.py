"""Main text of web pages by tag-path ratios.

Paragraphs of an article share a path of tags from the root, and hold long text with
punctuation; menus and teasers have other paths with short text. Text length and punctuation
are summed for each path, fused into one score, smoothed over neighbouring blocks and
compared with the page's own level. The element around the blocks that pass is the article,
of which everything is kept except parts that are marked as something else. Where an id may
as well name a part of the article, the mark only lowers the score of the paths under it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""(?s)<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)"""
)
MARKS = re.compile(r"""(?is)(?<![^\s"'])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?<![^\s"'])(hidden)(?=[\s/]|\Z)""")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟]")
NO_CONTENT = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Their content is no markup; it ends at the closing tag alone.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var".split()
)
# Where an element of the first kind begins, an open one of the second kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "figcaption", "tr", "ul", "ol"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE = {"article", "main"}
# These never hold an article; the others are only marked as beside it.
NO_ARTICLE = {"head", "button", "select", "template", "svg", "math", "object", "canvas", "audio", "video"}
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "form"}
# Words of a class or id that name something beside the article.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices newsletter "
    "subscribe subscription popup modal overlay comment comments commentlist reply replies disqus discussion sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer share sharing social related recommended recommendations pagination pager login signup search widget skip".split()
)
# Those that may also be the subject of an article's own part, and what an id of this kind divides its paths' scores by.
DOUBTFUL_WORDS = set("ads advertising banner consent cookies discussion menu navigation notice notices promotion recommended recommendations related search sharing social subscription".split())
DOUBTFUL_SHARE = 2
# Characters from which a block with punctuation counts as prose.
PROSE_CHARS = 40
# An element around the article has more than this many times the text that no mark covers.
WRAPPED = 4


class Element:
    """An open tag of the page: its place in the tree and whether it is beside the article."""

    __slots__ = ("aside", "block", "chosen", "doubted", "in_article", "inside", "marked", "name", "parent", "path", "prose")

    def __init__(self, name: str, parent: Element | None, aside: bool, marked: bool, path: int) -> None:
        self.name, self.parent, self.aside, self.marked, self.path = name, parent, aside, marked, path
        self.chosen, self.inside, self.prose = 0, False, 0
        self.in_article = name in ARTICLE or bool(parent and parent.in_article)
        # The nearest element that is no inline one, and the outermost one with a doubtful id.
        self.block: Element = parent.block if parent and name in INLINE else self
        self.doubted: Element | None = parent and parent.doubted

    def up(self) -> Iterator[Element]:
        """The element and those around it."""
        at: Element | None = self
        while at:
            yield at
            at = at.parent


def is_hidden(name: str, marks: str, inside: Element) -> bool:
    """Whether a new element holds nothing that a page shows as text."""
    return inside.aside or name in NO_ARTICLE or any(hidden for _, _, hidden in MARKS.findall(marks))


def is_marked(name: str, marks: str, inside: Element) -> bool | None:
    """Whether a new element is marked as a menu, notice, advert, form or the like; null if in doubt."""
    if name in ASIDE:
        return True
    in_article, doubted = name in ARTICLE or inside.in_article, False
    if name == "header" and not in_article:
        return True
    for kind, value, _ in MARKS.findall(marks):
        kind, words = kind.lower(), set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
        if kind == "role" and words & ASIDE_ROLES:
            return True
        if not kind or kind == "role" or name in ("html", "body", *ARTICLE) or kind == "id" and name in HEADINGS:
            continue  # an id of a heading repeats its text
        found = words & ASIDE_WORDS or in_article is False and words & {"header"}
        if found and kind == "id" and in_article and found <= DOUBTFUL_WORDS:
            doubted = True
        elif found:
            return True
    return None if doubted else False


def set_asides(elements: list[Element], blocks: list[tuple[Element, list[tuple[Element, str]]]]) -> None:
    """Settles which marked elements are beside the article.

    Wrappers of a whole page carry such marks too: a form around the body, or a class that
    says the page has a sidebar. So a mark does not count on an element that holds most of the
    page's prose, less what marked elements hold that are beside the article themselves. It
    counts where the text without marks is an article of its own, if a short one: in an element
    of that name, or not much shorter than the prose.
    """
    for element in elements[1:]:
        element.inside = element.marked or element.aside or element.parent.inside
    left = plain = 0
    has_article = False
    for _, parts in blocks:
        text = "".join(part for _, part in parts)
        for element, part in parts:
            if not element.inside and (n := len(part.strip())):
                plain += n
                has_article = has_article or element.in_article
        if len(text) >= PROSE_CHARS and PUNCTUATION.search(text):
            for element, part in parts:
                element.prose += len(part)
                left += len(part)
    for element in reversed(elements[1:]):
        wraps = 2 * element.prose > left and element.prose > WRAPPED * plain and (element.in_article or not has_article)
        if element.marked and not wraps:
            element.aside = True
            left -= element.prose
        else:
            element.parent.prose += element.prose
    for element in elements[1:]:
        element.aside = element.aside or element.parent.aside


def text_blocks(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The elements of a page, outer before inner ones, and its (element, text) blocks.

    Text beside the article is left out.
    """
    root = at = Element("", None, False, False, 0)
    elements = [root]
    paths: dict[tuple[int, str], int] = {}
    opened: Counter[str] = Counter()
    blocks: list[tuple[Element, list[tuple[Element, str]]]] = []
    parts: list[tuple[Element, str]] = []

    def end_block() -> None:
        if parts:
            blocks.append((at.block, parts.copy()))
        parts.clear()

    def close(element: Element) -> Element:
        for e in at.up():
            opened[e.name] -= 1
            if e is element:
                return element.parent or root

    done = 0
    while True:
        tag = MARKUP.search(html, done)
        text = html[done : tag.start() if tag else len(html)]
        if text and not at.aside:
            parts.append((at, unescape(text)))
        if not tag:
            break
        done = tag.end()
        name, closing, marks = (tag[2] or tag[5] or "").lower(), tag[1] or tag[4], tag[3] or tag[6] or ""
        if not name:
            continue
        if name in RAW and not closing:
            end = re.compile(rf"(?i)</{name}\b[^>]*>?").search(html, done)
            done = end.end() if end else len(html)
            continue
        if name in NO_CONTENT:
            if name == "hr":
                end_block()
            elif name == "br" and not at.aside:
                parts.append((at, " "))
            continue
        if name not in INLINE:
            end_block()
        if closing:
            for e in at.up() if opened[name] else ():
                if e.name == name:
                    at = close(e)
                    break
                if name in INLINE and e.name not in INLINE:
                    break
            continue
        if name not in INLINE:
            if at.block.name == "p":
                at = close(at.block)
            for e in at.up() if any(opened[n] for n in ENDS.get(name, ())) else ():
                if e.name in ENDS[name]:
                    at = close(e)
                    if name != "tr" or e.name == "tr":
                        break
                elif e.name in LISTS:
                    break
        opened[name] += 1
        hidden = is_hidden(name, marks, at)
        marked = not hidden and is_marked(name, marks, at)
        at = Element(name, at, hidden, marked is True, paths.setdefault((at.path, name), len(paths) + 1))
        if marked is None:
            at.doubted = at.doubted or at
        elements.append(at)
    end_block()
    set_asides(elements, blocks)
    shown = ((element, " ".join("".join(part for e, part in parts if not e.aside).split())) for element, parts in blocks)
    return elements, [(element, text) for element, text in shown if text]


def main_text(html: str | None) -> str:
    """The article's blocks, each on a line; empty for a null page or one without an article."""
    elements, blocks = text_blocks(html or "")
    if not blocks:
        return ""
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for element, text in blocks:
        total = sums[element.path]
        for k, n in enumerate((len(text), len(PUNCTUATION.findall(text)), 1)):
            total[k] += n
    fused = {path: chars / n * (1 + marks / n) for path, (chars, marks, n) in sums.items()}
    scores = [fused[element.path] for element, _ in blocks]
    around = [scores[0], *scores, scores[-1]]
    smooth = [(around[i] + 2 * around[i + 1] + around[i + 2]) / 4 for i in range(len(scores))]
    level = sum(s * len(text) for s, (_, text) in zip(scores, blocks, strict=True)) / sum(len(text) for _, text in blocks)
    under: dict[Element | None, list[float]] = defaultdict(lambda: [0, 0])
    for (element, text), score in zip(blocks, scores, strict=True):
        under[element.doubted][0] += score * len(text)
        under[element.doubted][1] += len(text)
    beside = {e for e, (score, n) in under.items() if e and score / n / DOUBTFUL_SHARE < level / 4}
    chosen = [e for e, s, own in zip((e for e, _ in blocks), smooth, scores, strict=True) if min(s, own) >= level / 4]
    chosen = [e for e in chosen if e.doubted not in beside] or [e for e, _ in blocks if e.doubted not in beside] or [e for e, _ in blocks]

    for element in chosen:
        element.chosen += 1
    for element in reversed(elements[1:]):
        element.parent.chosen += element.chosen
    article = next(e for e in reversed(elements) if e.chosen == len(chosen))
    while article.parent and article.name in PARAGRAPHS | INLINE:
        article = article.parent
    article = next((e for e in article.up() if e.name in ARTICLE), article)
    for element in elements:
        element.inside = element is article or bool(element.parent and element.parent.inside)
    return "\n".join(text for element, text in blocks if element.inside and element.doubted not in beside)


def extract_main_text(html: Column) -> Column:
    """Main text of each page: blocks in page order joined by line breaks, nothing cut off.

    White space inside a block becomes one blank. A null or empty page gives an empty text.
    """

    @F.arrow_udf("string")
    def each(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return each(html)
