"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comments and declarations; the raw content of scripts, styles and the like; start and end tags.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that start a new block of text; others run on within their line.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
# An element that ends by itself when one of these starts inside the same parent.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}, "p": BLOCKS - {"br"}}
CLOSERS = frozenset().union(*CLOSED_BY.values())
# Elements and roles that never hold the article; class or id words of areas that seldom do.
SKIPPED = frozenset("head nav header footer aside button select menu dialog".split())
ROLES = re.compile(r"""\brole\s*=\s*["']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert)\b""", re.I)
NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|"
    r"nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|masthead|comments?|disqus|replies|respond|related|"
    r"recommend\w*|share|sharing|social|newsletter|subscribe|signup|login|widget|pagination|pager|legal|copyright)"
    r"(?![a-z])", re.I)
# Words in the names of areas that readers write.
REMARK = re.compile(r"(?<![a-z])(?:comments?|disqus|replies|respond)(?![a-z])", re.I)
# Names that tell what an element has or is about, not what it is.
TRAITS = re.compile(r"(?:has|with|without|no|category|tag)-|comments?-(?:open|closed|on|off|enabled|disabled|allowed)$", re.I)
# What tells that an element is boilerplate: a part of a name, a whole name, a name for readers' comments, or its tag or role.
PART, NAME, REMARKS, KIND = 1, 2, 3, 4
# The share of the page's text up to which an area is left out for a part of its name.
LITTLE = 0.25


class Node:
    """An element with its counts of characters and tags, in all and inside links."""

    __slots__ = ("tag", "parent", "parts", "sign", "ended", "chars", "tags", "link_chars", "link_tags", "density",
                 "total")

    def __init__(self, tag: str, parent: Node | None, sign: int = 0):
        self.tag, self.parent, self.sign = tag, parent, sign
        # Whether it is known where the element ends; some need no end tag.
        self.ended = tag in CLOSED_BY or tag == "head"
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def boilerplate(tag: str, attributes: str) -> int:
    """What tells that an element is a menu, header, footer, sidebar, notice, advert, form or comment area; 0: nothing."""
    if tag in SKIPPED:
        return KIND
    if tag in ("html", "body", "main"):
        return 0
    if attributes and ROLES.search(attributes):
        return KIND
    sign = NAME if tag == "form" else 0
    for match in NAMES.findall(attributes):
        for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(match)).split():
            if WORDS.search(name) and not TRAITS.match(name):
                plain = PART if WORDS.sub("", name).strip("-_0123456789") else NAME
                sign = max(sign, REMARKS if REMARK.search(name) else plain)
    return sign if tag != "article" or sign == REMARKS else 0


def parse(html: str) -> Node:
    """The page's element tree; tags left open close where HTML closes them.

    Takes time in step with the page's length, however deep or broken it is.
    """
    root = Node("body", None)
    # The open elements, and where in this path each tag, each certain boilerplate and each one that matters to CLOSED_BY is.
    path, places, walls, holds = [root], defaultdict(list), [], []

    def close(place: int) -> None:
        while len(path) > place:
            node = path.pop()
            places[node.tag].pop()
            for marks in (walls, holds):
                if marks and marks[-1] == len(path):
                    marks.pop()

    at = 0
    # The added end closes a tag that the page breaks off in, so no tag is searched for an end in vain.
    for match in TOKEN.finditer(html + ">"):
        tag = (match[3] or "").lower()
        if tag and match.end() > len(html):
            break
        text, at = html[at:match.start()], match.end()
        # The head ends at the first text or element that it cannot hold.
        if path[-1].tag == "head" and (text.strip() or tag and not match[2] and tag not in VOID):
            close(len(path) - 1)
        if text:
            path[-1].parts.append(text)
        if tag in ("", "html", "body"):
            continue
        if match[2]:
            # End tags of inline elements do not reach out of menus and the like.
            if places[tag] and (tag in BLOCKS or not walls or walls[-1] <= places[tag][-1]):
                place = places[tag][-1]
                path[place].ended = True
                close(place)
        elif tag in VOID:
            path[-1].parts.append(Node(tag, path[-1]))
        else:
            sign = boilerplate(tag, match[4])
            if sign and match[4].endswith("/"):
                continue
            place = len(holds) - 1 if tag in CLOSERS else -1
            while place >= 0:
                up = path[holds[place]]
                if tag in CLOSED_BY.get(up.tag, ()):
                    close(holds[place])
                elif up.sign == KIND or up.tag not in CLOSED_BY:
                    break
                place -= 1
            child = Node(tag, path[-1], sign)
            path[-1].parts.append(child)
            places[tag].append(len(path))
            if sign == KIND:
                walls.append(len(path))
            if sign == KIND or tag in BLOCKS or tag in CLOSED_BY:
                holds.append(len(path))
            path.append(child)
    if at < len(html):
        if path[-1].tag == "head":
            close(len(path) - 1)
        path[-1].parts.append(html[at:])
    return root


def without_boilerplate(root: Node) -> Node:
    """The tree without its menus, adverts and the like.

    Names can mislead, and an element left open can take in what follows it.
    Such areas stay, for their density to decide, if they hold an article or
    main element or much of the page's text.  Areas named as boilerplate and
    nothing else also go when large, if the page marks its article elsewhere.
    Readers' comments go however long they are and wherever they stand, unless
    they are all the text, or hold the only article element.
    """
    for node in in_order(root):
        node.parts = [p for p in node.parts if isinstance(p, str) or p.sign != KIND or not p.ended]
    size: dict[Node, int] = {}
    articles = set()
    for node in reversed(in_order(root)):
        inner = [p for p in node.parts if not isinstance(p, str)]
        size[node] = sum(len(p.strip()) for p in node.parts if isinstance(p, str)) + sum(size[p] for p in inner)
        if size[node] and node.tag in ("article", "main") or any(p in articles for p in inner):
            articles.add(node)

    def written(node: Node) -> bool:
        """Whether the element holds readers' comments, by its name and a known end."""
        return node.sign == REMARKS and node.ended

    # The page without any comments: whether it has text, and whether an article or main element has.
    text = marked = False
    stack = [(root, False)]
    while stack:
        node, inside = stack.pop()
        inside = inside or node.tag in ("article", "main")
        if any(isinstance(p, str) and p.strip() for p in node.parts):
            text, marked = True, marked or inside
        stack += [(p, inside) for p in node.parts if not isinstance(p, str) and not written(p)]

    def dropped(area: Node, inside: bool) -> bool:
        if written(area) and text and (marked or area not in articles):
            return True
        if not area.sign or area in articles:
            return False
        return (size[area] <= size[root] * (0.5 if area.sign == KIND else LITTLE)
                or area.sign == NAME and area.ended and not inside and root in articles)

    stack = [(root, False)]
    while stack:
        node, inside = stack.pop()
        inside = inside or node.tag in ("article", "main")
        node.parts = [p for p in node.parts if isinstance(p, str) or not dropped(p, inside)]
        stack += [(p, inside) for p in node.parts if not isinstance(p, str)]
    return root


def in_order(root: Node) -> list[Node]:
    """All elements, each before those inside it."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack += [p for p in reversed(node.parts) if not isinstance(p, str)]
    return found


def weigh(root: Node) -> list[Node]:
    """Compute every element's composite text density and the sum over its children."""
    nodes = in_order(root)
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            else:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    share = root.link_chars / max(1, root.chars)
    for node in reversed(nodes):
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            links = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            # One more in the base keeps pages without any link finite.
            node.density = node.chars / max(1, node.tags) * math.log(max(links, 1.0)) / math.log(base + 1)
        node.total = sum(p.density for p in node.parts if not isinstance(p, str))
        if any(isinstance(p, str) and p.strip() for p in node.parts):
            node.total += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
    return nodes


def main_node(root: Node) -> Node:
    """The subtree with the greatest density sum, widened while its neighbours are as dense as the path to the body."""
    nodes = weigh(root)
    best = max(nodes, key=lambda n: n.total)
    path, node = [best], best
    while node.parent is not None:
        node = node.parent
        path.append(node)
    threshold = min(n.density for n in path)
    # Up from the best subtree as long as an ancestor's other parts are as dense as the path.
    top = best
    for node in path[1:]:
        others = [p for p in node.parts if not isinstance(p, str) and p is not top and p.chars]
        if any(p.density >= threshold for p in others):
            top = node
    return top


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space squeezed; "" if there is none."""
    if not html:
        return ""
    lines, line = [], []
    stack: list = [None, main_node(without_boilerplate(parse(html)))]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None:
            lines.append("".join(line))
            line = []
        elif part.tag in BLOCKS:
            stack += [None, *reversed(part.parts), None]
        else:
            stack += reversed(part.parts)
    squeezed = (" ".join(unescape(x).split()) for x in lines if x)
    return "\n".join(x for x in squeezed if x)


def extract_text(pages: DataFrame, html: str = "html", keep: list[str | Column] | None = None,
                 out: str = "text") -> DataFrame:
    """``keep`` columns of every page plus the main text of its whole HTML.

    Elements are weighed by characters per tag, adjusted for links; the
    element whose children have the greatest sum of densities is the main
    text, widened to neighbours at least as dense as the path to the body.
    Menus, headers, footers, sidebars, notices, adverts, forms and comment
    areas are left out before, unless only a name tells and they may hold the
    article.  NULL, empty and text-free pages give "".
    """
    kept = pages.select(*(keep or []), F.col(html).alias("__html"))
    schema = kept.drop("__html").schema.add(out, "string")

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("__html")]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], schema.names)

    return kept.mapInArrow(run, schema)
