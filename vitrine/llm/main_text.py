"""Main text of web pages by tree scoring.

Paragraphs give points for their length and commas to the elements around them,
less with each level. Link-heavy elements are marked down. From the element with
most points the article reaches up to the one that holds nearly all paragraphs and
every part that continues the text. All of it is kept but page furniture and lists
of links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd div section article main".split())
FURNITURE = frozenset("aside button dialog footer form head header menu nav select".split())
# Words that name menus, adverts, notices, comments and the like in class, id or role.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|header"
    r"|masthead|menu|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|search"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo|dialog|modal)(?:$|[\s_-])",
    re.I)
# Those that have no place in an article either, even as a part of a name.
NEVER_CONTENT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|comment-?list|consent|cookies?|disqus|newsletter|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.I)
# Names that only say what a page has or allows, as in ``comments-open``.
STATES = re.compile(r"(?<!\S)(?:has|no|with|without|show|hide)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled|on|off)(?!\S)", re.I)
COMMENTS = re.compile(r"(?:(?:reader|user)[_-]?)?comments?(?:[_-]?(?:area|body|item|list|section|thread))?", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
UNNAMED = HEADINGS | {"html", "body", "article", "main"}  # never furniture by name
# Elements of running text: where one stands beside a part of the article, the article goes on.
FLOW = HEADINGS | frozenset("p section ul ol dl table pre blockquote figure".split())
NEARLY_ALL = 0.9
ARTICLES = frozenset(("article", "main"))
WALLS = ARTICLES | {"td"}  # no closing tag inside ends an element outside


class Node:
    """An element with its children in order; text is kept as strings among them."""

    __slots__ = ("tag", "parent", "children", "furniture", "score", "chars", "linked", "points", "names", "inside",
                 "within", "heading", "titled", "doubtful", "headed", "depth", "block", "wall", "articles")

    def __init__(self, tag: str, parent: Node | None, furniture: bool = False):
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.children: list[Node | str] = []
        self.score, self.chars, self.linked, self.points = 0.0, 0, 0, 0.0
        self.names, self.doubtful, self.headed = "", False, 0
        self.inside: bool = parent is not None and (parent.inside or parent.tag in ARTICLES)
        self.within: bool = parent is not None and (parent.within or parent.tag == "article")
        self.depth: int = parent.depth + 1 if parent else 0
        # The nearest block and the depth of the nearest wall, this element included.
        self.block: Node = self if parent is None or tag in BLOCKS else parent.block
        self.wall: int = self.depth if parent is None or tag in WALLS else parent.wall
        self.heading: Node | None = None  # the first one below
        self.titled = False  # holds the page's title or main part
        self.articles = False  # holds an article that isn't made of links


def _text(node: Node) -> str:
    out, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        else:
            stack.extend(reversed(item.children))
    return "".join(out)


def _name(node: Node, attributes: str, unsure: list[tuple[Node, str, bool]]) -> None:
    """Mark furniture by its names; what depends on the element's content goes to ``unsure``.

    A whole class or role counts everywhere. A part of one, as in ``article-header``, says little inside an article,
    unless it names comments, adverts or the like.
    """
    found = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in NAMES.finditer(attributes)]
    ident = " ".join(value for kind, value in found if kind == "id").strip()
    node.names = " ".join(value for kind, value in found if kind != "id")
    if node.tag == "article":
        node.furniture = any(COMMENTS.fullmatch(name) for name in node.names.split())
    if node.furniture or node.tag in UNNAMED:
        return
    if any(FURNITURE_NAMES.fullmatch(name) for name in node.names.split()):
        node.furniture = True
    elif NEVER_CONTENT.search(STATES.sub(" ", node.names)):
        unsure.append((node, "", True))
    elif FURNITURE_NAMES.search(node.names):
        if node.inside:
            node.doubtful = True
        else:
            unsure.append((node, "", True))
    elif FURNITURE_NAMES.fullmatch(ident) or (NEVER_CONTENT if node.inside else FURNITURE_NAMES).search(ident):
        unsure.append((node, ident, not FURNITURE_NAMES.fullmatch(ident)))


def _settle(unsure: list[tuple[Node, str, bool]]) -> None:
    """Furniture by id, unless the id was made from a heading, or by a part of a name, unless the title is in it.

    Reader comments are furniture under any heading.
    """
    slugs: dict[Node, str] = {}
    for node, ident, by_part in unsure:
        slug = None
        if ident and node.heading and not COMMENTS.fullmatch(ident):
            if node.heading not in slugs:
                slugs[node.heading] = re.sub(r"[\W_]+", "-", _text(node.heading).lower()).strip("-")
            slug = slugs[node.heading]
        node.furniture = not (by_part and node.titled) and (slug is None or slug != re.sub(r"[\W_]+", "-", ident.lower()))


def parsed(html: str) -> Node:
    """The element tree. Unclosed paragraphs and items end where the next one or their container does."""
    root = here = Node("html", None)
    unsure: list[tuple[Node, str, bool]] = []
    opened: defaultdict[str, list[Node]] = defaultdict(list)  # the elements around ``here`` by tag, outermost first

    def left(node: Node) -> Node:
        """What encloses ``node``, which ends here with everything open in it."""
        at = here
        while at is not node.parent:
            opened[at.tag].pop()
            at = at.parent
        return at

    for m in TOKEN.finditer(html):
        tag = m[3]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                here.children.append(unescape(m[0]))
            continue
        tag = tag.lower()
        if m[2]:
            # A closing inline tag can't end a block, and none ends an element outside its article.
            if opened[tag] and opened[tag][-1].depth >= (here.wall if tag in BLOCKS else here.block.depth):
                here = left(opened[tag][-1])
            continue
        if tag in BLOCKS and (here.block.tag == "p" or here.block.tag == tag == "li"):
            here = left(here.block)
        outer = here.tag in ARTICLES
        node = Node(tag, here, tag in FURNITURE and not (tag == "header" and outer))
        _name(node, m[4] or "", unsure)
        up = here
        while tag in HEADINGS and up is not None and up.heading is None:
            up.heading, up = node, up.parent
        up = here
        while tag in ("h1", "main") and up is not None and not up.titled:
            up.titled, up = True, up.parent
        here.children.append(node)
        if tag not in VOID:
            opened[tag].append(node)
            here = node
    _settle(unsure)
    return root


def _weigh(root: Node) -> list[Node]:
    """Measure texts and links bottom-up and pass the paragraphs' points on; returns what got any."""
    order, stack, scored = [], [root], []
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in node.children if isinstance(c, Node) and not c.furniture)
    for node in reversed(order):
        own = "".join(c for c in node.children if isinstance(c, str))
        inline = [c for c in node.children if isinstance(c, Node) and not c.furniture]
        node.chars = len(own.strip()) + sum(c.chars for c in inline)
        node.linked = node.chars if node.tag == "a" else sum(c.linked for c in inline)
        node.headed = node.linked if node.tag in HEADINGS else sum(c.headed for c in inline)
        direct = len(own.strip()) + sum(c.chars for c in inline if c.tag not in BLOCKS)
        if node.tag in PARAGRAPHS and direct and node.parent is not None:
            commas = own.count(",") + own.count("،") + own.count("，")
            points = (1 + commas + min(direct / 100, 3)) * (1 - node.linked / max(node.chars, 1))
            node.points += points
            share, up = 1.0, node.parent
            while up is not None and share > 0.1:
                up.score += points * share
                scored.append(up)
                share, up = share / 2, up.parent
        if node.parent is not None:
            node.parent.points += node.points
            node.parent.articles |= node.articles or node.tag == "article" and node.chars > 0 and not _linked(node)
    return scored


def _linked(node: Node) -> bool:
    return 2 * node.linked > node.chars


def _beside(node: Node, apart: bool) -> bool:
    """Whether the element belongs to the page and not to its text.

    Outside an article any list of links does, inside only one named like furniture. Headings may be links to
    themselves and don't count. With ``apart`` the main part has articles of its own: what stands outside them is
    judged like the rest of the page, and an article made of links only points to another page.
    """
    outside = not node.inside or apart and not node.within
    if apart and outside and (node.tag == "article" and _linked(node) or node.doubtful and not node.titled):
        return True
    return (node.doubtful or outside and node.tag in ("ul", "ol")) and 2 * (node.linked - node.headed) > node.chars


def _goes_on(node: Node) -> bool:
    """Whether running text, or an element of the same kind, stands beside this one."""
    return node.tag in FLOW or any(
        c is not node and isinstance(c, Node) and c.chars and not c.furniture and 2 * c.linked <= c.chars
        and (c.tag in FLOW or (c.tag, c.names) == (node.tag, node.names)) for c in node.parent.children)


def _blocks(node: Node, out: list[list[str]], apart: bool) -> None:
    """Gather the visible text below ``node``, a new entry at each block's edge."""
    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            out.append([])
        elif isinstance(item, str):
            out[-1].append(item)
        elif item.tag == "br":
            out[-1].append(" ")
        elif not item.furniture and not _beside(item, apart):
            edge = item.tag in BLOCKS
            if edge:
                stack.append(None)
            stack.extend(reversed(item.children))
            if edge:
                stack.append(None)


def extracted(html: str | None) -> str:
    """The article's blocks, one a line, white space inside a block as one space. Empty for pages without text."""
    if not html:
        return ""
    root = parsed(html)
    scored = _weigh(root)
    best = max(scored, key=lambda n: n.score * (1 - n.linked / max(n.chars, 1)), default=root)
    if best.inside or best.tag in ARTICLES:
        up = best
        while up is not None:
            best, up = up if up.tag in ARTICLES else best, up.parent
        # An article's own element holds its headings and parts; other articles and the title may stand beside it.
        parts = [c for c in best.parent.children if c is best or isinstance(c, Node) and not c.furniture and (
            c.tag == "h1" or c.tag == "article" and not _linked(c))]
    else:
        while best.parent is not None and (best.points < NEARLY_ALL * root.points or _goes_on(best)):
            best = best.parent
        parts = [best]
    out: list[list[str]] = [[]]
    for part in parts:
        _blocks(part, out, part.tag == "main" and part.articles)
    return "\n".join(line for parts in out if (line := " ".join("".join(parts).split())))


@F.pandas_udf(T.StringType())
def _extract(pages: pd.Series) -> pd.Series:
    return pages.map(extracted)


def main_text(html: Column) -> Column:
    """Main text of each page; an empty string for a null or empty page or one without text."""
    return _extract(html)
