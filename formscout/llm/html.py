"""The main text of a web page, by scoring the tree of its elements.

Paragraphs earn points for being there, for their length and for commas, and pass them to
the elements around them, the full points to the parent and less to those further out. An
element's points are discounted by the share of its text that is link text. The best element
is the article; neighbours of it that score well are kept with it. Menus, adverts and other
furniture are recognised by their tags, roles and class names and do not take part. Forms and
class names can also be those of a wrapper around the article: the one that holds most of the
page's points is no furniture.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from formscout.llm.common import read_table, rows_of, strings

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a block of text of their own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
# Elements whose content is no reading text.
HIDDEN = frozenset("""aside button canvas dialog footer head iframe input menu nav noscript object script select style
svg template textarea""".split())
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*"
    r"|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|reply|share|sharing|sidebar|signup|social|sponsor\w*"
    r"|subscribe|toolbar)(?:$|[\s_-])", re.I)
# Names that page builders give to any block; it is furniture only if it consists of links.
VAGUE = re.compile(r"(?:^|[\s_-])widget(?:$|[\s_-])", re.I)
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog menu navigation search".split())
# Names of what readers add, which can be longer than the article.
DISCUSSION = re.compile(r"(?:^|\s)(?:comment|disqus|repl(?:y|ies))", re.I)
# Start tags that end an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Elements that keep such an end from reaching further out.
FENCES = frozenset("article aside body div dl footer header main nav ol section table ul".split())
# Points of tags that say themselves that they hold the article.
ARTICLE_POINTS = {"article": 25.0, "main": 10.0}
# Share of the best element's points from which a neighbour is kept.
NEIGHBOUR = 0.2
DISTANT = (1.0, 0.5, 0.25)


class Element:
    __slots__ = ("tag", "parent", "parts", "hidden", "suspect", "vague", "discussion", "points", "size", "linked", "letters", "commas")

    def __init__(self, tag: str, parent: Element | None, hidden: bool):
        self.tag, self.parent, self.hidden = tag, parent, hidden
        self.suspect = self.vague = self.discussion = False
        # Of the text that stands in the element outside of blocks.
        self.letters = self.commas = 0
        self.parts: list[Element | str] = []
        self.points, self.size, self.linked = ARTICLE_POINTS.get(tag, 0.0), 0, 0


class TreeBuilder(HTMLParser):
    """A page's elements, with unclosed and misplaced tags put right as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)
        self.suspects = False
        self.open: Counter[str] = Counter()

    def _end(self, tags: set[str] | frozenset[str], fences: frozenset[str] = frozenset()) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in fences:
                return
            node = node.parent
        if node.parent:
            while self.at is not node.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end({"p"}, FENCES)
        if tag in CLOSES:
            self._end(CLOSES[tag], FENCES)
        if tag == "body":
            self._end({"head"})
        if tag in VOID:
            if tag != "wbr":
                self.at.parts.append(" ")
            return
        given = {name: value or "" for name, value in attrs}
        hidden = self.at.hidden or tag in HIDDEN or "hidden" in given or given.get("role", "").lower() in FURNITURE_ROLES
        if tag == "header":
            # A page's head is furniture, an article's holds its title.
            hidden = hidden or not (self.open["article"] or self.open["main"])
        node = Element(tag, self.at, hidden)
        if not hidden and tag not in ("html", "body", "article", "main"):
            names = given.get("class", ""), given.get("id", "")
            node.suspect = tag == "form" or given.get("role", "").lower() == "form" or any(map(FURNITURE.search, names))
            node.discussion = node.suspect and any(map(DISCUSSION.search, names))
            node.vague = not node.suspect and any(map(VAGUE.search, names))
            self.suspects |= node.suspect or node.vague
        self.at.parts.append(node)
        self.at = node
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end({tag}, FENCES - {tag} if tag not in FENCES else frozenset())

    def handle_data(self, data: str) -> None:
        if not self.at.hidden:
            self.at.parts.append(data)


def blocks(element: Element) -> list[str]:
    """Texts of the blocks under an element in page order, white space as single spaces."""
    found, run = [], []

    def finish() -> None:
        if text := " ".join("".join(run).split()):
            found.append(text)
        run.clear()

    todo: list[Element | str | None] = [element]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
        elif part is None:
            finish()
        elif not part.hidden:
            if part.tag in BLOCKS:
                finish()
                todo.append(None)
            todo += reversed(part.parts)
    finish()
    return found


def visible(root: Element) -> list[Element]:
    """Every visible element, each before those inside it."""
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.hidden:
            order.append(node)
            todo += [p for p in node.parts if isinstance(p, Element)]
    return order


def measure(order: list[Element]) -> None:
    """Give each element the sizes of its text, given every element before those inside it."""
    for node in order:
        node.size = node.linked = node.letters = node.commas = 0
    for node in reversed(order):
        for part in node.parts:
            if isinstance(part, str):
                size = len(part.strip())
                node.size, node.letters, node.commas = node.size + size, node.letters + size, node.commas + part.count(",")
        if node.tag == "a":
            node.linked = node.size
        if node.parent:
            node.parent.size += node.size
            node.parent.linked += node.linked
            if node.tag not in BLOCKS:
                node.parent.letters += node.letters
                node.parent.commas += node.commas


def paragraph_points(node: Element) -> float:
    """Points for the text that stands in a block directly."""
    return 1 + node.commas + min(node.letters / 100, 3) if node.tag in BLOCKS and node.letters else 0.0


def hide_furniture(root: Element) -> None:
    """Hide the elements that look like furniture, but not those around the article.

    A paragraph belongs to the innermost such element around it, or else to the page. The
    owner of most points holds the article. A discussion only does if it has the title too.
    """
    order = visible(root)
    measure(order)
    for node in order:
        node.suspect |= node.vague and 2 * node.linked > node.size
    owner: dict[Element, Element] = {}
    points: dict[Element, float] = {root: 0.0}
    titled = set()
    for node in order:
        owner[node] = node if node.suspect or node is root else owner[node.parent]
        points[owner[node]] = points.get(owner[node], 0.0) + paragraph_points(node) + ARTICLE_POINTS.get(node.tag, 0.0)
        if node.tag == "h1":
            titled.add(owner[node])
    node = max((n for n in points if not n.discussion or n in titled), key=points.get)
    around = set()
    while node:
        around.add(node)
        node = node.parent
    for node in order:
        node.hidden = node.suspect and node not in around


def score_tree(root: Element) -> list[Element]:
    """Every visible element, after giving each its points and text sizes."""
    order = visible(root)
    measure(order)
    for node in reversed(order):
        if (points := paragraph_points(node)):
            # Text that stands in a container directly counts for that container.
            around = node.parent if node.tag in ("p", "pre", "li", "td", "blockquote") or node.tag[0] == "h" else node
            for share in DISTANT:
                if around is None:
                    break
                around.points += share * points
                around = around.parent
    return order


def main_text(page: str) -> str:
    """The blocks of a page's article, one on each line; empty if the page has no text."""
    builder = TreeBuilder()
    builder.feed(page)
    builder.close()
    if builder.suspects:
        hide_furniture(builder.root)

    def worth(node: Element) -> float:
        return node.points * (1 - node.linked / node.size) if node.size else 0.0

    order = [n for n in score_tree(builder.root) if n.tag in FENCES or n.tag in ("html", "td", "form", "center")]
    best = max(order, key=worth)
    if not worth(best):
        return "\n".join(blocks(builder.root))
    # Whatever stands in an element that says it holds the article belongs to it.
    node = best
    while node:
        best = node if node.tag in ARTICLE_POINTS else best
        node = node.parent

    def kept(node: Element, inside: bool) -> bool:
        """Does a neighbour of the best element, or of one around it, belong to the article?"""
        plain = node.size and node.linked * 4 < node.size
        return (worth(node) >= NEIGHBOUR * worth(best) or node.tag == "h1"
                or plain and best.tag not in ARTICLE_POINTS and (inside or node.tag == "p"))

    texts, node = blocks(best), best
    while node.parent:
        around, at = node.parent, next(i for i, part in enumerate(node.parent.parts) if part is node)
        # Next to the article's own container, outside of any, stand other parts of the page.
        inside = around.tag not in ("html", "body")
        before, after = ([block for part in parts if isinstance(part, Element) and not part.hidden and kept(part, inside) for block in blocks(part)]
                         for parts in (around.parts[:at], around.parts[at + 1:]))
        texts, node = [*before, *texts, *after], around
    return "\n".join(texts)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows_of(batches):
        texts = [main_text(page) for page in strings(batch, "html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    A null or empty page gives an empty text, a repeated row is returned as often, and other
    columns are ignored.
    """
    kinds = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_articles(read_table(spark, data_dir, "pages"))
