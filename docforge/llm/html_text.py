"""Main-text extraction from web pages by scoring the containers of the element tree.

Paragraph-like blocks earn points for their length and commas and pass them up to their
ancestors, halved and then thinned with each level. A container's score is discounted by the
share of its text that sits in links. The best container wins; siblings that look like more of
the same text are kept with it.

Names such as "sidebar" and forms hint at page furniture, but also occur on wrappers of a whole
page. Such elements are left out only if they don't hold most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docforge.llm.work import table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
#: Elements whose content is never running text.
SKIPPED = {
    "aside", "button", "canvas", "datalist", "dialog", "footer", "head", "iframe", "input", "math", "menu",
    "nav", "noscript", "object", "option", "script", "select", "style", "svg", "template", "textarea", "title",
}
SKIPPED_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "menu", "navigation", "search"}
#: Words in a class or id that mark page furniture, adverts, notices or reader comments.
FURNITURE = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "notification", "pager", "pagination", "popup", "promo",
    "promotion", "recommended", "related", "replies", "respond", "responses", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Elements that an opening tag of the same group closes, up to the element that bounds them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
SCORING_CHARS = 25
#: Times the points of the other text that a doubtful element without a headline needs to count as the article.
#: Long reader comments have no headline and often more text than the article.
DOUBT = 4
LEVELS = 5


class _Node:
    __slots__ = ("tag", "parent", "skipped", "in_article", "score", "chars", "link_chars", "branch", "kept")

    def __init__(self, tag: str, parent: _Node | None, skipped: object):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.score, self.chars, self.link_chars = 0.0, 0, 0
        self.branch: _Node | None = None
        self.kept = False


def _points(text: str, links: int = 0) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))


class _Page(HTMLParser):
    """Collects the text blocks of a page, each with the element that holds it.

    An element is skipped for good (``True``) or in doubt, then under a key: its place in the page,
    or "widget" for all widgets, as page builders put every part of an article into one. What lies
    in it has that key and those of the doubtful elements around it, outermost first. ``trusted`` has
    the keys to read nevertheless.
    """

    def __init__(self, trusted: set):
        super().__init__(convert_charrefs=True)
        self.trusted = trusted
        self.doubtful: dict[object, float] = {}
        self.outermost: dict = {}
        self.headed: set = set()
        self.open = [_Node("html", None, False)]
        #: All elements, parents before their children, and how many of each kind are open.
        self.nodes = list(self.open)
        self.n_open = Counter({"html": 1})
        self.blocks: list[tuple[_Node, str, int]] = []
        self.parts: list[str] = []
        self.link_chars = 0
        self.links = 0

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                holder = next(n for n in reversed(self.open) if n.tag in BLOCK)
                self.blocks.append((holder, text, min(self.link_chars, len(text))))
            self.parts, self.link_chars = [], 0

    def close_until(self, at: int) -> None:
        """Close the open elements from position ``at`` on."""
        if any(n.tag in BLOCK for n in self.open[at:]):
            self.end_block()
        self.links -= sum(n.tag == "a" for n in self.open[at:])
        self.n_open.subtract(n.tag for n in self.open[at:])
        del self.open[at:]

    def close_open(self, tags: set[str], bounds: set[str]) -> None:
        if not any(self.n_open[t] for t in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                self.close_until(at)
                return
            if self.open[at].tag in bounds:
                return

    def furniture(self, tag: str, attrs: list) -> object:
        """``True`` or a key if the element is to be skipped, else ``False``."""
        if tag in SKIPPED:
            return True
        in_article = self.open[-1].in_article
        if tag == "header":
            return not in_article
        if tag in ("html", "body", "main"):
            return False
        values = dict(attrs)
        if "hidden" in values or values.get("aria-hidden") == "true":
            return True
        if (values.get("role") or "").lower() in SKIPPED_ROLES or "display:none" in (values.get("style") or "").replace(" ", ""):
            return True
        place = self.getpos()
        if place in self.trusted:
            return False
        if tag == "form":
            return place
        names = f"{values.get('class') or ''} {values.get('id') or ''}"
        if not names.strip():
            return False
        named = set(re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower()))
        found = named & FURNITURE
        if found == {"widget"}:
            return "widget" not in self.trusted and "widget"
        return bool(found or not in_article and "header" in named) and place

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK:
            self.end_block()
            self.close_open({"p"}, BLOCK - {"p"})
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        if tag == "a":
            self.close_open({"a"}, BLOCK)
        if tag in VOID:
            if tag == "br" and self.parts:
                self.parts.append(" ")
            return
        if tag in ("html", "body") and self.n_open[tag]:
            return
        self.links += tag == "a"
        skipped = self.open[-1].skipped
        if skipped is not True:
            own = self.furniture(tag, attrs)
            if own is True:
                skipped = True
            elif own and own not in (skipped or ()):
                skipped = (*(skipped or ()), own)
        if tag == "h1" and skipped and skipped is not True:
            self.headed.update(skipped)
        if skipped and not self.open[-1].skipped:
            self.end_block() if tag in BLOCK else self.parts.append(" ")
        self.open.append(_Node(tag, self.open[-1], skipped))
        self.nodes.append(self.open[-1])
        self.n_open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.n_open[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self.close_until(at)
                return
            if tag not in BLOCK and self.open[at].tag in BLOCK:
                return

    def handle_data(self, data):
        if not self.open[-1].skipped:
            self.parts.append(data)
            if self.links > 0:
                self.link_chars += len(data)
        elif self.open[-1].skipped is not True and not self.links and len(data.strip()) >= SCORING_CHARS:
            keys = self.open[-1].skipped
            for key in keys:
                self.doubtful[key] = self.doubtful.get(key, 0) + _points(data.strip())
                self.outermost.setdefault(key, keys[0])

    def articles(self) -> set:
        """Keys of the doubtful elements that hold most of the page's text."""
        other = sum(_points(text, links) * min(1, len(text) / SCORING_CHARS) for _, text, links in self.blocks)
        weight = {k: v if k in self.headed else v / DOUBT for k, v in self.doubtful.items()}
        most = max((weight[k] for k in self.outermost.values()), default=0)
        around = {k: other + self.doubtful[top] - self.doubtful[k] for k, top in self.outermost.items() if weight[top] == most > other}
        return {k for k, rest in around.items() if weight[k] > rest}


def _ancestors(node: _Node | None) -> Iterator[_Node]:
    while node is not None:
        yield node
        node = node.parent


def _density(node: _Node) -> float:
    return node.link_chars / node.chars if node.chars else 0.0


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by line feeds; may be empty."""
    if not html:
        return ""
    trusted: set = set()
    while True:
        page = _Page(trusted)
        page.feed(html)
        page.close()
        page.end_block()
        more = page.articles()
        if not more:
            break
        trusted |= more
    if not page.blocks:
        return ""
    scored: dict[int, _Node] = {}
    long_enough = any(len(text) >= SCORING_CHARS for _, text, _ in page.blocks)
    for holder, text, links in page.blocks:
        holder.chars += len(text)
        holder.link_chars += links
        if len(text) < SCORING_CHARS and long_enough:
            continue
        points = _points(text, links)
        # A paragraph's points go to what contains it; text that lies directly in a container counts there.
        first = holder.parent if holder.tag not in ("article", "body", "div", "html", "main", "section", "td") and holder.parent else holder
        for level, node in enumerate(_ancestors(first)):
            if level == LEVELS:
                break
            node.score += points / (1, 2, 6, 9, 12)[level]
            scored[id(node)] = node
    for node in reversed(page.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
    best = max(scored.values(), key=lambda n: n.score * (1 - _density(n)))
    whole = [n for n in _ancestors(best) if n.tag in ("article", "main")]
    best = next((n for n in reversed(whole) if n.tag == "article"), whole[-1] if whole else best)
    best.kept = True
    if not whole and best.parent is not None and best.tag not in ("html", "body"):
        _keep_siblings(page, best)
    for node in page.nodes[1:]:
        node.kept |= node.parent.kept
    return "\n".join(text for holder, text, _ in page.blocks if holder.kept)


def _keep_siblings(page: _Page, best: _Node) -> None:
    """Keep the siblings of the best container that are paragraphs or score well, and all running text between kept ones."""
    enough = max(3.0, 0.2 * best.score)
    for node in page.nodes[1:]:
        node.branch = node if node.parent is best.parent else node.parent.branch
    siblings = list(dict.fromkeys(holder.branch for holder, _, _ in page.blocks if holder.branch is not None))
    for node in siblings:
        paragraph = node.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") and _density(node) < 0.25
        node.kept |= paragraph or node.score * (1 - _density(node)) >= enough
    places = [k for k, node in enumerate(siblings) if node.kept]
    for node in siblings[places[0]:places[-1]]:
        node.kept |= _density(node) < 0.5


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``html`` replaced by a ``text`` column holding each page's main text.

    A NULL or empty page and a page without running text get an empty string. Repeated rows stay
    repeated; an existing ``text`` column is replaced. No other column is touched.
    """
    others = [c for c in pages.columns if c not in (html, "text")]
    source = pages.select(*others, pages[html].alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return source.mapInArrow(extract, source.schema)


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page with its length in characters."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) as long) AS n_chars")
