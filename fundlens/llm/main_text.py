"""Main text of web pages by composite text density.

For every element the density is its characters per tag, lowered by the share of
linked characters and tags.  The element whose children have the largest summed
density holds the main text; how dense its parts must be to stay is set by the
smallest density on the path from the body to it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements without text for readers, and those that frame an article.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea", "button"}
FRAMES = {"nav", "footer", "aside", "dialog", "menu"}
#: Names in class, id and role that mark menus, notices, adverts and reader comments.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|comments?|respond|replies|disqus|sidebar|side|widget|related|recommend\w*|share|sharing|social|nav\w*|menu|breadcrumbs?"
    r"|footer|masthead|header|toolbar|skip|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Of these, the names that articles also give to their own parts.
OWN_PARTS = re.compile(r"header|masthead|banner|notice|side|search", re.IGNORECASE)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph.
BLOCKS = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main"
    " menu nav ol p pre section table ul".split()
)
#: Elements that end an open one of their own kind, and what keeps that one open.
ITEMS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}


class Node:
    """An element with its text and child elements in page order."""

    __slots__ = ("tag", "article", "hidden", "marked", "parts", "parent", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None = None, hidden: bool = False, marked: bool = False):
        self.tag, self.parent, self.hidden, self.marked, self.parts = tag, parent, hidden, marked, []
        self.article = tag in ("article", "main") or bool(parent and parent.article)

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


class PageTree(HTMLParser):
    """Builds the element tree; closes what pages leave open as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html")

    def _close_to(self, tags: set[str], keep: set[str]) -> None:
        node = self.node
        while node and node.tag not in tags:
            if node.tag in keep or node.tag in BLOCKS and "p" in tags:
                return
            node = node.parent
        if node and node.parent:
            self.node = node.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close_to({"p"}, {"button", "td", "th", "li"})
        if tag in ITEMS:
            self._close_to(*ITEMS[tag])
        values = dict(attrs)
        names = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        hidden = "hidden" in values or values.get("aria-hidden") == "true"
        found = MARKS.findall(names) if names.strip() else []
        if self.node.article:
            found = [name for name in found if not OWN_PARTS.search(name)]
        node = Node(tag, self.node, hidden, tag == "form" or bool(found))
        self.node.parts.append(node)
        if tag not in VOID:
            self.node = node

    def handle_endtag(self, tag: str) -> None:
        node = self.node
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.node = node.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Unknown declarations count as comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.parse_bogus_comment(i)
            return len(self.rawdata) if end < 0 else end

    def handle_data(self, data: str) -> None:
        self.node.parts.append(data)


def dropped(node: Node) -> bool:
    """Whether readers do not see an element, or its tag says that it frames the article."""
    if node.tag in HIDDEN or node.tag in FRAMES:
        return True
    if node.tag == "header":
        return not node.article
    return node.hidden and node.tag not in ("article", "main")


def in_order(root: Node) -> list[Node]:
    """The elements that stay, parents before children."""
    out, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        node.parts = [p for p in node.parts if isinstance(p, str) or not dropped(p)]
        out.append(node)
        open_nodes.extend(reversed(node.children()))
    return out


def drop_marked(nodes: list[Node]) -> None:
    """Takes out marked elements, but none that the densest element is in."""
    node, around = max(nodes, key=lambda n: (n.total, n.chars)), set()
    while node:
        around.add(node)
        node = node.parent
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.marked or p in around or p.tag in ("article", "main")]


def measure(root: Node) -> list[Node]:
    """Sets the densities of all elements that stay and returns them."""
    nodes = in_order(root)
    for node in reversed(nodes):
        below = node.children()
        node.chars = sum(len(p.strip()) for p in node.parts if isinstance(p, str)) + sum(c.chars for c in below)
        node.tags = len(below) + sum(c.tags for c in below)
        linked = node.tag == "a"
        node.link_chars = node.chars if linked else sum(c.link_chars for c in below)
        node.link_tags = node.tags + 1 if linked else sum(c.link_tags for c in below)
    chars, link_chars = max(1, root.chars), root.link_chars
    for node in nodes:
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars * node.link_chars / plain + link_chars * node.chars / chars + math.e)
        ratio = node.chars * max(1, node.tags) / (max(1, node.link_chars) * max(1, node.link_tags))
        node.density = node.chars / max(1, node.tags) * max(0.0, math.log(max(1.0, ratio)) / math.log(max(base, math.e)))
    for node in nodes:
        node.total = sum(c.density for c in node.children()) or node.density
    return nodes


def main_node(nodes: list[Node]) -> tuple[Node, float]:
    """The element with the largest summed density, and the smallest density above it."""
    best = max(nodes, key=lambda n: (n.total, n.chars))
    while best.tag in INLINE or best.tag in ("p", "h1", "h2", "h3", "li", "blockquote") and best.parent:
        best = best.parent
    least, node = best.density, best
    while node.parent:
        node = node.parent
        least = min(least, node.density)
    return _whole_article(best, least), least


def _whole_article(best: Node, least: float) -> Node:
    """The densest element, or the one around it that holds the other sections and the title too."""
    whole, node = best, best
    while node.parent:
        beside = [n for n in node.parent.children() if n is not node and n.tag not in INLINE and n.link_chars * 2 <= n.chars]
        if node.parent.tag in ("article", "main"):
            return node.parent
        if any(n.tag in ("h1", "h2") and n.chars or n.density >= least and n.chars * 5 >= best.chars for n in beside):
            whole = node.parent
        node = node.parent
    return whole


def blocks(node: Node, least: float) -> Iterator[str]:
    """The texts of an element's blocks in page order, without blocks that are thin and mostly links."""
    line: list[str] = []
    open_parts = [iter([node])]
    while open_parts:
        part = next(open_parts[-1], None)
        if part is None:
            open_parts.pop()
        elif isinstance(part, str):
            line.append(part)
        elif part is END:
            yield "".join(line)
            line.clear()
        elif part.tag in INLINE:
            line.append(" " * (part.tag == "br"))
            open_parts.append(iter(part.parts))
        elif part is node or part.article or part.density >= least or part.link_chars * 2 <= part.chars:
            yield "".join(line)
            line.clear()
            open_parts.append(iter([*part.parts, END]))
    yield "".join(line)


#: Follows the parts of a block.
END = Node("")


def extract(html: str | None) -> str:
    """The main text of a page: one line for each block."""
    if not html:
        return ""
    page = PageTree()
    page.feed(html)
    page.close()
    drop_marked(measure(page.root))
    nodes = measure(page.root)
    if not page.root.chars:
        return ""
    lines = (" ".join(b.split()) for b in blocks(*main_node(nodes)))
    return "\n".join(line for line in lines if line)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each page; '' where a page is null, empty or has no text.

    Whole pages are read, whatever their length or markup faults.  Repeated rows give
    repeated results; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {kind}, url string, text string")
