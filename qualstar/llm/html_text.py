"""Main text of web pages by composite text density.

A page is parsed into its block elements; inline markup belongs to the text around it. Elements
marked as menus, forms, adverts and the like are left out, unless they turn out to wrap an article
or, where the page marks none, most of its text. A name that only hints at such an element, like
"related-work", leaves it to the density. Every other element gets a density: its characters per tag, lowered by
the share that stands in links. The element whose children have the largest sum of densities holds
the article, or its largest part. What stands next to it and around it is then judged piece by
piece: headings, text blocks and sections belong to the article unless they are mostly links, and
other elements if they have at least half as many unlinked characters per tag as the thinnest
element on the way from the article to the body.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualstar.sources.tables import read_table

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody td tfoot th"
    " thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset("article blockquote details dl figure ol p pre section table ul".split())
ARTICLES = frozenset(("article", "main"))
#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "audio button canvas head iframe noscript object script select style svg template textarea title video".split()
)
#: Elements that stand beside an article, though some pages wrap it in one.
MARKED = frozenset("aside dialog fieldset footer form menu nav search".split())
#: Words in a class, id or role that mark the same kinds of elements, if a name has no others than
#: these and those of LAYOUT_WORDS: "related-posts" is a mark, "related-work" may head a chapter.
SKIPPED_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " contentinfo cookie cookies disclaimer disqus footer masthead menu menubar modal nav navbar navigation"
    " newsletter notice notification pagination popup promo promotion related replies search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons col column container content form global inner item items left links list main outer"
    " page panel post posts right row section site slot stories text thread top unit user view widget widgets wrap wrapper".split()
)
#: Names such as has-sidebar tell what stands beside an element.
_BESIDE = re.compile(r"\b(?:has|no|with|without)[-_][a-z]+")
#: A start tag of the first kind ends an open element of the second.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "tbody": ("thead", "tbody", "tr", "td", "th"), "tfoot": ("tbody", "tr", "td", "th"), "option": ("option",),
}
_ENDS_STOP = frozenset(("ul", "ol", "dl", "table", "select"))
_SPACES = re.compile(r"\s+")


class Element:
    """`own` counts characters, those in links, tags and links outside inner elements. `hinted`
    elements have a name that may tell what they are; their density decides."""

    __slots__ = ("chars", "children", "hinted", "link_chars", "link_tags", "marks", "own", "parent", "tag", "tags")

    def __init__(self, tag: str, parent: Element | None, marks: frozenset[str] = frozenset(), hinted: bool = False):
        self.tag, self.parent, self.marks, self.hinted, self.children = tag, parent, marks, hinted, []
        self.own = [0, 0, 0, 0]
        self.chars = self.link_chars = self.tags = self.link_tags = 0

    def elements(self) -> list[Element]:
        return [x for x in self.children if isinstance(x, Element)]

    def mostly_text(self) -> bool:
        return self.chars > 2 * self.link_chars


class PageTree(HTMLParser):
    """Block elements of a page with their texts (as strings among the children) and counts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = self.at = Element("body", None)
        self.open: list[tuple[str, Element, bool]] = []  # tag, element before it, left out
        self.count: Counter[str] = Counter()  # of open elements by tag
        self.skipping = self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if self.open and self.open[-1][0] == "head" and tag in BLOCKS:
            self._close(len(self.open) - 1)
        if tag in BLOCKS:
            self._end("p", ("table", "td", "th", "button"))
        if tag in _ENDS:
            for other in _ENDS[tag]:
                self._end(other, _ENDS_STOP)
        if tag in VOID:
            if not self.skipping:
                self.at.own[2] += 1
                if tag in ("br", "hr"):
                    self.at.children.append(" ")
            return
        out = tag in SKIPPED or _hidden(attrs)
        self.open.append((tag, self.at, out))
        self.count[tag] += 1
        self.skipping += out
        self.links += tag == "a"
        if self.skipping:
            return
        marks, hinted = self._marks(tag, attrs)
        if tag in BLOCKS or marks or hinted:
            inner = Element(tag, self.at, marks, hinted)
            self.at.children.append(inner)
            self.at = inner
        self.at.own[2] += 1
        self.at.own[3] += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, ())

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.at.children.append(data)
            n = len(data) - data.count(" ")
            self.at.own[0] += n
            self.at.own[1] += n * (self.links > 0)

    def _marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[frozenset[str], bool]:
        """What tells that an element stands beside the article, and whether its name hints at it."""
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        names = [frozenset(re.findall(r"[a-z]+", name)) for name in _BESIDE.sub(" ", named).split()]
        words = frozenset().union(*(n & SKIPPED_WORDS for n in names if n <= SKIPPED_WORDS | LAYOUT_WORDS))
        hinted = any(n & SKIPPED_WORDS for n in names) and tag not in ARTICLES
        marks = words if tag not in ARTICLES else words & {"comment"} if tag == "article" else frozenset()
        if tag in MARKED:
            marks |= {tag}
        in_article = any(self.count[t] > (t == tag) for t in ARTICLES)
        if (tag == "header" or any("header" in n for n in names)) and tag not in ARTICLES and not in_article:
            marks |= {"header"}
        return marks, hinted

    def _end(self, tag: str, stop: tuple | frozenset) -> None:
        if not self.count[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self._close(k)
                return
            if self.open[k][0] in stop:
                return

    def _close(self, k: int) -> None:
        for tag, _, out in self.open[k:]:
            self.skipping -= out
            self.links -= tag == "a"
            self.count[tag] -= 1
        self.at = self.open[k][1]
        del self.open[k:]


def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(k == "hidden" or k == "aria-hidden" and v == "true" or k == "style" and "display:none" in (v or "").replace(" ", "") for k, v in attrs)


def _counted(body: Element) -> list[Element]:
    """All elements, parents before their children, with the counts of all they hold."""
    nodes = [body]
    for node in nodes:  # grows while it runs
        node.chars, node.link_chars, node.tags, node.link_tags = node.own
        nodes += node.elements()
    for node in reversed(nodes):
        if outer := node.parent:
            outer.chars += node.chars
            outer.link_chars += node.link_chars
            outer.tags += node.tags
            outer.link_tags += node.link_tags
    return nodes


def _holders(nodes: list[Element]) -> set[int]:
    """Elements that are or hold an article or main element with more text than links."""
    found = set()
    for node in reversed(nodes):
        if node.tag in ARTICLES and not node.marks and node.mostly_text():
            found.add(id(node))
        if id(node) in found and node.parent:
            found.add(id(node.parent))
    return found


def _drop_marked(nodes: list[Element]) -> None:
    """Take out marked elements, except those around an article or, on pages without one, around
    most of the unlinked text. Next to a short article, a footer or discussion can be longer."""
    body, holders = nodes[0], _holders(nodes)
    for node in nodes:
        if node.marks and id(node) not in holders:
            if id(body) in holders or 2 * (node.chars - node.link_chars) <= body.chars - body.link_chars:
                node.children, node.own = [], [0, 0, 0, 0]


def _density(node: Element, body: Element) -> float:
    """Composite text density: characters per tag, times a logarithm that shrinks with links."""
    if not node.chars:
        return 0.0
    tags, link_tags, link_chars = max(node.tags, 1), max(node.link_tags, 1), max(node.link_chars, 1)
    other = max(node.chars - node.link_chars, 1)
    base = math.log(node.chars / other * node.link_chars + body.link_chars / body.chars * node.chars + math.e)
    return node.chars / tags * max(math.log(node.chars / link_chars * tags / link_tags) / math.log(max(base, 1.0001)), 0.0)


def _keep_article(body: Element) -> None:
    """Reduce a page to its article."""
    nodes = _counted(body)
    whole_page = {id(n): (n.chars - n.link_chars) / max(n.tags, 1) for n in nodes}
    _drop_marked(nodes)
    nodes = _counted(body)
    density = {id(n): _density(n, body) for n in nodes}
    inner = [n for n in nodes if n.elements()]
    if not inner:
        return
    path = [max(inner, key=lambda n: sum(density[id(x)] for x in n.elements()))]
    while path[-1].parent:
        path.append(path[-1].parent)
    # Half of the least density on the way from the article's core to the body, menus included.
    least = min(whole_page[id(n)] for n in path) / 2
    whole = max((k for k, n in enumerate(path) if n.tag in ARTICLES), default=0)
    in_article, holders = path[whole].tag in ARTICLES, _holders(nodes)
    headed = {id(n) for n in nodes if n.tag in HEADINGS and n.chars}
    for node in reversed(nodes):
        if id(node) in headed and node.parent:
            headed.add(id(node.parent))

    def dense(chars: int, link_chars: int, tags: int) -> bool:
        return chars > 2 * link_chars and (chars - link_chars) / max(tags, 1) >= least

    def belongs(x: Element, beside: bool) -> bool:
        if in_article:  # the page marks its articles, so only others and a title are added
            return x.tag in ARTICLES and id(x) in holders or beside and x.tag in HEADINGS and x.mostly_text()
        return beside and x.mostly_text() and (x.tag in TEXT_BLOCKS or id(x) in headed) or dense(x.chars, x.link_chars, x.tags)

    todo = [(outer, within) for outer, within in zip(path[whole + 1 :], path[whole:])]
    while todo:
        outer, within = todo.pop()
        text = not in_article and dense(*outer.own[:3])
        kept = []
        for x in outer.children:
            if isinstance(x, str):
                kept.append(x if text else " ")
                continue
            kept.append(x)
            if x is not within and not belongs(x, within is not None):
                todo.append((x, None))  # parts of it may still belong
        outer.children = kept
    for node in _counted(body):
        if node.hinted and id(node) not in holders and not dense(node.chars, node.link_chars, node.tags):
            node.children = []


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line, white space collapsed."""
    if not html:
        return ""
    page = PageTree()
    page.feed(html)
    page.close()
    _keep_article(page.body)
    lines, held = [], []
    todo: list[Element | str | None] = [page.body]
    while todo:  # None marks the end of a block
        x = todo.pop()
        if isinstance(x, str):
            held.append(x)
            continue
        if x is not None and x.tag not in BLOCKS:
            todo += reversed(x.children)
            continue
        if text := _SPACES.sub(" ", "".join(held)).strip():
            lines.append(text)
        held = []
        if x is not None:
            todo.append(None)
            todo += reversed(x.children)
    return "\n".join(lines)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add column `out`, the main text of the page in column `html` (replaced if it exists).
    Null, empty and text-free pages give an empty text, equal pages equal texts. Whole pages are
    read, however long or deeply nested. All other columns are kept."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    return pages.withColumn(out, extract(F.col(html).cast("string")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
