"""Main text of web pages by composite text density.

Every element gets a density: characters per tag, lowered by the share that stands in links. The
densities of an element's children are added up, and the subtree with the highest sum holds the article
(Sun, Song and Liao, "DOM Based Content Extraction via Text Density", 2011). The lowest density on the path
from there to the body is the threshold that other subtrees must reach to belong to the article too; paragraphs,
lists and other prose right beside the article belong to it whatever their density.
Elements that stand beside the article, by tag or by what their class says, are left out beforehand,
unless they hold the page's only article or most of its text, as a form or layout around a whole page does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_TEXT = frozenset("script style noscript template svg iframe object canvas textarea title head select button math".split())
RAW = frozenset("script style textarea title noscript iframe".split())
FURNITURE = frozenset("nav footer aside form dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
CLOSES_P = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
                     "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
SAME_LEVEL = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
              "option": ("option",)}
LISTS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
# classes, ids and roles that mark something beside the article: site-footer, but not has-sidebar
_BESIDE = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|"
           r"comments?|disqus|replies|respond|sidebar|side|widget|menu|navbar|nav|navigation|breadcrumbs?|footer|masthead|"
           r"share|sharing|social|related|recommended|pagination|login|search|complementary|contentinfo)")
_PLACE = (r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|article|posts|articles|stories|news|list|links?|items?|"
          r"box|block|bar|buttons?|icons?|body|area|section|form|wrapper|container|inner|content|signup|slot|unit|text|"
          r"readers?|users?|visitors?|threads?|google|\d+)")
BESIDE = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_BESIDE}(?:[_-]+(?:{_BESIDE}|{_PLACE}))*(?!\S)", re.I)
# a part that is enough to tell comments and adverts, unless another part makes the name a state: has-comments, ad-free
_STATE = r"(?:has|no|with|without|show|free|enabled|disabled|open|closed|ready)"
REMARKS = re.compile(rf"(?<!\S)(?!(?:\S*[_-])?{_STATE}(?:[_-]|(?!\S)))(?:\S*[_-])?(?:comments?|commentlist|disqus|ads?|adsense|adsbygoogle|"
                     r"advert\w*|sponsored)(?:[_-]\S*)?(?!\S)", re.I)
MOST_TEXT = 0.75  # share of the page's text outside links
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
# a quote opens a value only after an equals sign, so <a href=/it's> ends where it seems to
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\s"'>][^\s>]*)?|[^>=])*+"""
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)", re.S)
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


class Node:
    __slots__ = ("tag", "parent", "children", "skip", "beside", "remarks", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: "Node | None", skip: bool, beside: bool = False, remarks: bool = False):
        self.tag, self.parent, self.skip, self.beside, self.remarks, self.children = tag, parent, skip, beside, remarks, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def parse(html: str) -> Node:
    """A tree of elements and texts. Missing end tags are put where browsers put them."""
    root = node = Node("body", None, False)
    at = 0
    while at < len(html):
        tag = TOKEN.search(html, at)
        if tag is None:
            node.children.append(html[at:])
            break
        if tag.start() > at:
            node.children.append(html[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if tag[1]:
            match = node
            while match is not None and match.tag != name:
                match = match.parent
            if match is not None and match.parent is not None:
                node = match.parent
            continue
        opened = node
        if name in CLOSES_P:
            while opened is not None and (opened.tag == "p" or opened.tag in INLINE):
                if opened.tag == "p":
                    node = opened.parent
                    break
                opened = opened.parent
        elif name in SAME_LEVEL:
            while opened is not None and opened.tag not in LISTS[name]:
                if opened.tag in SAME_LEVEL[name]:
                    node = opened.parent
                opened = opened.parent
        attributes = tag[3]
        label = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)) if attributes else ""
        child = Node(name, node, name in NO_TEXT or bool(attributes and HIDDEN.search(attributes)),
                     name in FURNITURE or bool(label and BESIDE.search(label)), bool(label and REMARKS.search(label)))
        node.children.append(child)
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
        if name not in VOID and not attributes.endswith("/"):
            node = child
    _leave_out_beside(root)
    return root


def _leave_out_beside(root: Node) -> None:
    """Skip what stands beside the article, but nothing that the article itself is in."""
    nodes = _in_order(root)
    if not any(n.beside or n.remarks for n in nodes):
        return
    inside, holds, apart = {}, {}, {id(root): False}  # characters outside links, an article, below something beside
    for node in nodes[1:]:
        apart[id(node)] = node.beside or apart[id(node.parent)]
    is_article = lambda n: n.tag in ("article", "main") and not n.beside
    stands_free = any(is_article(n) and not apart[id(n)] for n in nodes)
    for node in reversed(nodes):
        below = [c for c in node.children if isinstance(c, Node) and not c.skip]
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        inside[id(node)] = 0 if node.tag == "a" else own + sum(inside[id(c)] for c in below)
        holds[id(node)] = is_article(node) or any(holds[id(c)] for c in below)
    for node in nodes:
        small = not holds[id(node)] and inside[id(node)] <= MOST_TEXT * inside[id(root)]
        if node.beside and (stands_free or small) or node.remarks and small:
            node.skip = True


def _in_order(root: Node) -> list[Node]:
    """Elements that may hold article text, parents first."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        todo += [c for c in reversed(node.children) if isinstance(c, Node) and not c.skip]
    return out


def weigh(root: Node) -> list[Node]:
    """Fill in densities and the sums over children; returns the elements, parents first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif not child.skip:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.chars if child.tag == "a" else child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
    body_links, body_chars = root.link_chars, max(root.chars, 1)
    for node in nodes:
        if not node.chars:
            continue
        c, t, lc, lt = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        base = math.log(c / max(c - node.link_chars, 1) * node.link_chars + body_links / body_chars * c + math.e)
        node.density = c / t * math.log(c / lc * t / lt + 1) / max(math.log(base + 1), 1e-9)
    for node in nodes:
        node.total = sum(c.density for c in node.children if isinstance(c, Node) and not c.skip)
    return nodes


def article(root: Node) -> list[Node]:
    """The subtrees that make up the article, in page order."""
    nodes = weigh(root)
    best = max(nodes, key=lambda n: n.total or n.density / 2)
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    whole = next((n for n in path if n.tag in ("article", "main")), None)
    if whole is not None:  # the page says itself how far its article goes
        return [whole]
    threshold = min(n.density for n in path)
    above = set(map(id, path))

    def belongs(node: Node) -> bool:
        """Dense enough, or prose in an element that is mostly article: short paragraphs and lists aren't dense."""
        return node.density >= threshold or (
            node.tag in PROSE and 2 * node.link_chars <= node.chars and 2 * best.chars >= node.parent.chars)

    return [n for n in nodes if n is best or n.parent is not None and id(n.parent) in above - {id(best)}
            and id(n) not in above and belongs(n)]


def blocks(nodes: list[Node]) -> list[str]:
    """Texts of the blocks below the nodes, white space turned into single spaces."""
    out, held = [], []

    def close() -> None:
        text = " ".join(unescape("".join(held)).split())
        if text:
            out.append(text)
        held.clear()

    todo: list[Node | str | None] = list(reversed(nodes))
    while todo:
        item = todo.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            held.append(item)
        elif item.tag == "br":
            held.append(" ")
        elif not item.skip and not (item.tag == "header" and not _titles(item)):
            if item.tag not in INLINE:
                close()
                todo.append(None)
            todo += reversed(item.children)
    close()
    return out


def _titles(header: Node) -> bool:
    """Is it the header of an article, not of the page?"""
    node = header.parent
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    return node is not None


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty for null, empty or text-free pages."""
    return "\n".join(blocks(article(parse(html)))) if html else ""


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                               "n_chars": pa.array(map(len, texts), pa.int64())})


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A null or empty html gives an empty text. Repeated pages are kept, pages of any length are read whole, other
    columns are ignored, and an empty table gives no rows.
    """
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        _texts, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
