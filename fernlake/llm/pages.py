"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page becomes a tree of its block
elements, in which repeated siblings (paragraphs, list items) are one node.
Aligning the trees of same-host pages by simple tree matching shows which
nodes stay constant (the template) and which vary (the slots).  The content
is the article element with most of the varying text, or else the smallest
container that holds all of it outside of menus, headers, adverts and the
like; its text is returned block by block.  An article is returned with the
parts that it shares with others, another container only with its headings.  An element named like a menu that
holds the article, or most of a page without one, is no menu.

A host's pages are dealt into groups of bounded size, so a large host is
spread over many tasks, and every page takes part in the alignment.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fernlake.llm.common import stored

#: Pages of a host that are aligned together, about.
GROUP = 32
#: Hosts of more than one group are broadcast up to this number (some tens of MB), and joined beyond.
BROADCAST_HOSTS = 500_000
#: A node is template if this share of the differing pages (that many at least) agree on its text.
CONSTANT, WITNESSES = 0.8, 5
#: Share of the varying text that an article element has to hold to be the content.
MAIN_SHARE = 0.8

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|select|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
VALUE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
LABEL = re.compile(r"\b(?:class|id|role)" + VALUE, re.IGNORECASE)
#: Ids within an article are mostly made from its headings and name a subject, not a purpose.
LABEL_IN_ARTICLE = re.compile(r"\b(?:class|role)" + VALUE, re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section
summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset(["hr"])
#: An open element of the key is closed by a start tag of the value.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"}}
CONTAINERS = frozenset("article main section div body html td center form".split())
ARTICLES = ("article", "main")
CHROME_TAGS = frozenset("nav aside footer header form menu dialog head".split())
CHROME_LABEL = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|side-?bar|footer|"
    r"site-?header|page-?header|masthead|cookies?|consent|notices?|alert|pop-?up|modal|newsletter|subscribe|"
    r"sign-?up|log-?in|share|sharing|social|related|recommended|comments?|comment-?list|disqus|replies|respond|"
    r"widget|toolbar|pagination|pager|complementary|contentinfo|navigation|search)(?:$|[\s_-])", re.IGNORECASE)

#: Comments may be articles and longer than what they comment on.
REMARKS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)


class Node:
    """A block element: its own text and child elements in order, and its place in the merged tree."""

    __slots__ = ("tag", "kind", "chrome", "inside_article", "inside_other", "items", "slot")

    def __init__(self, tag: str, attributes: str, inside_article: bool, inside_other: bool = False):
        labels = (LABEL_IN_ARTICLE if inside_article else LABEL).findall(attributes) if attributes else ()
        label = " ".join(filter(None, (g for m in labels for g in m)))
        self.tag, self.kind = tag, (tag, re.sub(r"\d+", "#", label))
        # A header or footer inside an article belongs to the article.
        # An article is named after its subject; only one within another may be a comment or the like.
        self.chrome = (tag in CHROME_TAGS and not (inside_article and tag in ("header", "footer"))
                       ) or bool(label and tag not in HEADINGS and tag not in ("html", "body", "main") and not (tag == "article" and not inside_other)
                     and CHROME_LABEL.search(label))
        self.inside_article, self.inside_other = inside_article, inside_other
        self.items: list = []
        self.slot: Slot | None = None


def parse(html: str) -> Node:
    """The block elements of a page; unclosed and misplaced tags are tolerated."""
    root = Node("html", "", False)
    stack, at = [root], 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            stack[-1].items.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br" or m[1]:
            stack[-1].items.append(" ")
        if tag not in BLOCKS or tag == "html":
            continue
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        while len(stack) > 1 and tag in CLOSED_BY.get(stack[-1].tag, ()):
            stack.pop()
        above = stack[-1]
        node = Node(tag, m[4], above.inside_article or above.tag in ARTICLES,
                    above.inside_other or above.tag == "article")
        stack[-1].items.append(node)
        if tag not in VOID:
            stack.append(node)
    if at < len(html):
        stack[-1].items.append(html[at:])
    return root


class Slot:
    """A node of the merged tree: all siblings of one kind, with their text.

    ``marked`` tells whether it is itself a menu or the like, ``chrome`` whether it is or lies in one.
    """

    __slots__ = ("kind", "tag", "marked", "chrome", "parts", "below")

    def __init__(self, node: Node, chrome: bool):
        self.kind, self.tag, self.marked, self.chrome = node.kind, node.tag, node.chrome, chrome or node.chrome
        self.parts: list[str] = []
        self.below: dict[tuple, Slot] = {}

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def merged(root: Node) -> Slot:
    """The page's tree with siblings of one kind merged; every node learns its slot."""
    root.slot = top = Slot(root, False)
    waiting = [root]
    while waiting:
        node = waiting.pop()
        for item in node.items:
            if isinstance(item, str):
                node.slot.parts.append(item)
                continue
            slot = node.slot.below.get(item.kind)
            if slot is None:
                slot = node.slot.below[item.kind] = Slot(item, node.slot.chrome)
            item.slot = slot
            waiting.append(item)
    return top


def align(a: Slot, b: Slot) -> list[tuple[Slot, Slot]]:
    """Simple tree matching: most node pairs of equal kind that keep order and ancestry."""
    # Siblings differ in kind, so a node has one possible partner.
    possible = [(a, b)] if a.kind == b.kind else []
    for x, y in possible:
        possible.extend((s, y.below[kind]) for kind, s in x.below.items() if kind in y.below)
    sizes: dict[int, int] = {}
    chosen: dict[int, list[tuple[Slot, Slot]]] = {}
    for x, y in reversed(possible):
        pairs = [(s, y.below[kind]) for kind, s in x.below.items() if kind in y.below]
        place = {kind: n for n, kind in enumerate(y.below)}
        places = [place[s.kind] for s, _ in pairs]
        if places != sorted(places):
            pairs = _in_order(pairs, places, [sizes[id(s)] for s, _ in pairs])
        chosen[id(x)] = pairs
        sizes[id(x)] = 1 + sum(sizes[id(s)] for s, _ in pairs)
    matched = possible[:1]
    for x, _ in matched:
        matched.extend(chosen[id(x)])
    return matched


def _in_order(pairs: list, places: list[int], sizes: list[int]) -> list:
    """The pairs of largest summed size whose places increase."""
    best: list[tuple[int, int]] = []
    for n, place in enumerate(places):
        size, before = max(((best[m][0], m) for m in range(n) if places[m] < place), default=(0, -1))
        best.append((size + sizes[n], before))
    at, kept = max(range(len(best)), key=lambda n: best[n][0]), []
    while at >= 0:
        kept.append(pairs[at])
        at = best[at][1]
    return kept[::-1]


def unmark_content(top: Slot, weight: dict[int, int]) -> None:
    """Takes the mark of menus and the like off the elements around the page's content.

    The content is the heaviest article or main element, if it outweighs what
    is left of the others; on pages without one, it is what holds most of the weight.
    """
    order, above, remarks = [top], {id(top): None}, set()
    for slot in order:
        for s in slot.below.values():
            above[id(s)] = slot
            if id(slot) in remarks or s.marked and REMARKS.search(s.kind[1]):
                remarks.add(id(s))
            order.append(s)
    total: dict[int, int] = {}
    for slot in reversed(order):
        total[id(slot)] = weight.get(id(slot), 0) + sum(total[id(s)] for s in slot.below.values())
    inside, left = set(), 0
    for slot in order:
        if slot.tag in ARTICLES or id(above[id(slot)]) in inside:
            inside.add(id(slot))
            left += 0 if slot.chrome else weight.get(id(slot), 0)
    articles = [s for s in order if s.tag in ARTICLES and total[id(s)]]
    hidden = [s for s in articles if s.chrome and (id(s) not in remarks or not left)]
    content = max(hidden, key=lambda s: total[id(s)], default=None)
    if content and total[id(content)] <= left:
        content = None
    if not articles:
        content = top
        while inner := [s for s in content.below.values() if 2 * total[id(s)] > total[id(top)]]:
            content = inner[0]
    while content:
        content.marked = False
        content = above[id(content)]
    for slot in order:
        slot.chrome = slot.marked or above[id(slot)] is not None and above[id(slot)].chrome


def container(top: Slot, weight: dict[int, int]) -> Slot:
    """The article with ``MAIN_SHARE`` of the weight outside of menus and the like, or the deepest container with all."""
    total: dict[int, int] = {}
    for slot in reversed(_all(top)):
        total[id(slot)] = weight.get(id(slot), 0) + sum(total.get(id(s), 0) for s in slot.below.values())
    everything = total[id(top)]
    for share in (MAIN_SHARE, 1):
        at = top
        while everything:
            inner = [s for s in at.below.values() if s.tag in CONTAINERS and not s.chrome
                     and total[id(s)] >= share * everything]
            if not inner:
                break
            at = max(inner, key=lambda s: total[id(s)])
            if at.tag in ARTICLES:
                return at
    return at


def main_text(root: Node, chosen: Slot, template: set[int]) -> str:
    """Text blocks under the chosen container in page order, one per line."""
    blocks, current = [], []

    def flush() -> None:
        block = " ".join(unescape("".join(current)).split())
        if block:
            blocks.append(block)
        current.clear()

    stack = [(root, iter(root.items), root.slot is chosen)]
    while stack:
        node, items, inside = stack[-1]
        item = next(items, None)
        if item is None:
            stack.pop()
            flush()
        elif isinstance(item, str):
            if inside and id(node.slot) not in template:
                current.append(item)
        else:
            flush()
            if not item.slot.chrome:
                stack.append((item, iter(item.items), inside or item.slot is chosen))
    return "\n".join(blocks)


def extract_group(pages: list[str]) -> list[str]:
    """Main text of pages that share a host."""
    roots = [parse(p) for p in pages]
    tops = [merged(r) for r in roots]
    # The page with the most usual structure is the wrapper the others are aligned to.
    shapes = [tuple(sorted(map(str, t.below))) for t in tops]
    usual = Counter(shapes).most_common(1)[0][0]
    wrapper = tops[shapes.index(usual)]
    partners = [{id(w): s for w, s in align(wrapper, t)} for t in tops]
    # Copies of a page say nothing about the template, so equal pages count once.
    texts: dict[int, Counter] = defaultdict(Counter)
    different = set()
    for partner in partners:
        own = {w: s.text() for w, s in partner.items()}
        if (seen := hash(tuple(own.values()))) in different:
            continue
        different.add(seen)
        for w, text in own.items():
            texts[w][text] += 1
    constant = {w for w, seen in texts.items() if len(different) >= WITNESSES
                and (top := seen.most_common(1)[0])[0] and top[1] >= CONSTANT * len(different)}
    varying = {w: sum(len(t) * n for t, n in seen.items()) for w, seen in texts.items() if w not in constant}
    unmark_content(wrapper, varying)
    chosen = container(wrapper, varying)
    marked = {id(w): w.marked for w in _all(wrapper, with_chrome=True)}
    out = []
    for root, top, partner in zip(roots, tops, partners):
        own = partner.get(id(chosen))
        template = {id(s) for w, s in partner.items() if w in constant}
        for w, s in partner.items():
            s.marked = marked[w]
        sizes = _sizes(top)
        unmark_content(top, {s: n for s, n in sizes.items() if s not in template})
        if own is None:
            own = container(top, sizes)
        # An article may share its subheadings, or any part, with others of its host.
        template = {id(s) for s in _all(own) if id(s) in template and s.tag not in HEADINGS
                    } if own.tag not in ARTICLES else set()
        # Where most of the text agrees, the pages are copies of one article, not a template.
        fixed = sum(len(s.text()) for s in _all(own) if id(s) in template)
        if 2 * fixed > sum(len(s.text()) for s in _all(own)):
            template = set()
        out.append(main_text(root, own, template))
    return out


def _all(slot: Slot, with_chrome: bool = False) -> list[Slot]:
    found = [slot]
    for s in found:
        found.extend(x for x in s.below.values() if with_chrome or not x.chrome)
    return found


def _sizes(top: Slot) -> dict[int, int]:
    return {id(s): len(s.text()) for s in _all(top, with_chrome=True)}


def extract_main_text(df: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """Main text of every whole page.

    Returns ``(key, url, text, n_chars)``, one row per input row.  Character
    references are decoded, white space within a block is one space, and
    blocks are joined by line breaks.  A null or empty page has empty text.
    Pages without a host in their address are aligned with each other.
    """
    rows = df.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"),
                     F.lower(F.coalesce(F.regexp_extract(url, "^[^/?#]*//([^/?#]+)", 1), F.lit(""))).alias("host"))
    large = stored(df.sparkSession, rows.groupBy("host").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
                   .where("groups > 1"), "large-hosts")
    if large.count() <= BROADCAST_HOSTS:
        large = F.broadcast(large)
    part = F.pmod(F.xxhash64("key", "url"), F.coalesce("groups", F.lit(1)))
    # One column names the group: a layout by host alone would leave a large host in one task.
    dealt = rows.join(large, "host", "left").select(
        F.concat_ws(" ", "host", part).alias("group"), "key", "url", "html")

    def extract(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("url", "ascending")])
        texts = extract_group([h or "" for h in table.column("html").to_pylist()])
        return pa.table({"key": table.column("key"), "url": table.column("url"), "text": texts,
                         "n_chars": pa.array(map(len, texts), pa.int64())})

    schema = (f"key {df.schema[key].dataType.simpleString()}, url string, text string, n_chars long")
    return dealt.groupBy("group").applyInArrow(extract, schema).toDF(key, url, "text", "n_chars")
