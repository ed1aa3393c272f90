"""Main text of web pages by wrapper induction over the pages of a host.

Each page becomes a tree of its elements and texts. Simple tree matching aligns
it with the tree of one page of the host: nodes match if their kind (tag and
class, without numbers) is the same and their parents match, in an order that
both trees share, so that as many nodes as possible have a partner. A partner's
place is the node's slot. What has no partner gets a slot of its own between its
matched neighbours, which pages with the same addition share.

A slot whose text is the same on all pages that have it is template, if these
are different pages: copies of one page say nothing about its template. Near
copies also agree in most of their text. So a slot in a marked article (or main
element) needs pages that differ in most of their text, and so does any slot
that fewer than half of the host's pages have.

A page's text is what stands outside the template, without menus, headers,
footers, sidebars, notices, adverts, forms and comments. If one marked article
holds most of it, only text in marked articles counts. What a class, an id or a
form would leave out stays if it holds most of the page's text.

Null pages have no text. Pages without an address form a host of their own, and
a host with a single page has no template. Repeated rows each get a result.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_batches, stored
from .simhash import fingerprint

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: What never holds an article's text.
SKIPPED = frozenset(
    "head script style noscript template iframe object svg math canvas audio video nav footer aside button "
    "select textarea menu dialog".split()
)
SKIPPED_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert alertdialog menu".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice notices comment "
    "comments disqus sidebar nav navbar navigation menu breadcrumb breadcrumbs footer share sharing social related "
    "newsletter subscribe popup modal".split()
)
ARTICLE = frozenset(("article", "main"))
#: Never left out, whatever their attributes say.
KEPT = ARTICLE | {"html", "body"}
#: A start of these ends an open element of the same group, up to the list or table around it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}
SCOPES = frozenset("ul ol dl table html body div article section main".split())
_NUMBERS = re.compile(r"[0-9]+")
#: The share of a host's pages whose trees are no larger than the one that stands for the host.
HOST_TREE_SHARE = 0.9
#: Fingerprints of texts that have little in common differ in about 32 of 64 bits.
DIFFERENT_BITS = 16
#: A slot that fewer than one in so many pages of the host have is no template: two pages may share a quotation.
RARE = 100


class PageText(HTMLParser):
    """A page's tree and texts, read as browsers do: any markup gives some tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Parent and kind of each node, parents first; texts have no kind.
        self.parents, self.kinds = [-1], ["/"]
        #: Elements left out unless they hold most of the text, each with the one around it.
        self.doubtful = [0]
        self.articles = 0
        #: Open elements: tag, node, skipped, doubtful element, outermost article.
        self.open: list[tuple[str, int, bool, int, int]] = [("", 0, False, 0, 0)]
        #: Node, doubtful element, outermost article and text.
        self.blocks: list[tuple[int, int, int, str]] = []
        self.text: list[str] = []
        self.place = self.open[0]

    def node(self, parent: int, kind: str) -> int:
        self.parents.append(parent)
        self.kinds.append(kind)
        return len(self.kinds) - 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, parent, _, doubtful, article = self.place
            self.blocks.append((self.node(parent, ""), doubtful, article, text))
        self.text.clear()

    def close(self, tags: tuple[str, ...] = (), within: frozenset = frozenset()) -> None:
        """End the innermost open element of these tags, unless one of ``within`` lies between; all without tags."""
        if not tags:
            super().close()
            self.end_block()
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i][0]
            if tag in tags:
                if tag not in INLINE:
                    self.end_block()
                del self.open[i:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                self.text.append(" " if tag == "br" else "")
                return
        else:
            self.end_block()
            self.close(("p",), SCOPES)
            if tag in ENDS:
                self.close(ENDS[tag], SCOPES)
        if tag in VOID:
            return
        _, node, skipped, doubtful, article = self.open[-1]
        about = {k: v or "" for k, v in reversed(attrs)}
        names = about.get("class", "").lower()
        if not skipped and tag not in KEPT:
            skipped = (
                tag in SKIPPED
                or (tag == "header" and not article)
                or about.get("role", "").lower() in SKIPPED_ROLES
                or "hidden" in about
            )
            if tag == "form" or not SKIPPED_NAMES.isdisjoint([*names.split(), about.get("id", "").strip().lower()]):
                self.doubtful.append(doubtful)
                doubtful = len(self.doubtful) - 1
        if tag in ARTICLE and not article and not skipped:
            self.articles += 1
            article = self.articles
        if not skipped and tag not in INLINE and tag not in ("html", "body"):
            node = self.node(node, _NUMBERS.sub("", f"{tag}.{names}"))
        self.open.append((tag, node, skipped, doubtful, article))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        self.close((tag,))

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            if not self.text:
                self.place = self.open[-1]
            self.text.append(data)


def page_tree(html: str | None) -> tuple[str, list[dict]]:
    """The page's tree as JSON, and its blocks of text in page order: node, outermost article (or 0), text."""
    reader = PageText()
    reader.feed(html or "")
    reader.close()
    # Where articles are marked, only their text tells what holds most of the page.
    marked = any(article for _, _, article, _ in reader.blocks)
    held = [0] * len(reader.doubtful)
    for _, doubtful, article, text in reader.blocks:
        held[doubtful] += len(text) if article or not marked else 0
    for i in range(len(held) - 1, 0, -1):
        held[reader.doubtful[i]] += held[i]
    kept = [True]
    for i in range(1, len(held)):
        kept.append(kept[reader.doubtful[i]] and 2 * held[i] > held[0])
    blocks = [{"node": n, "article": a, "text": text} for n, doubtful, a, text in reader.blocks if kept[doubtful]]
    return json.dumps([reader.parents, reader.kinds], separators=(",", ":")), blocks


class Tree:
    """Nodes by number: kind, children, size, and a hash that equal subtrees share."""

    def __init__(self, written: str):
        parents, self.kinds = json.loads(written)
        self.children: list[list[int]] = [[] for _ in parents]
        for node, parent in enumerate(parents[1:], 1):
            self.children[parent].append(node)
        self.sizes, self.shapes = [1] * len(parents), [0] * len(parents)
        depths = [0] * len(parents)
        for node, parent in enumerate(parents[1:], 1):
            depths[node] = depths[parent] + 1
        self.height = max(depths)
        for node in range(len(parents) - 1, -1, -1):
            below = self.children[node]
            self.sizes[node] += sum(self.sizes[c] for c in below)
            self.shapes[node] = hash((self.kinds[node], *(self.shapes[c] for c in below)))


class Matching:
    """Simple tree matching of two trees."""

    def __init__(self, a: Tree, b: Tree):
        self.a, self.b = a, b
        # Each level takes four calls; calls between Python functions need no stack of the machine.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 4 * min(a.height, b.height)))
        self.known: dict[tuple[int, int], int] = {}

    def size(self, x: int, y: int) -> int:
        """How many nodes match in the subtrees of x and y."""
        if self.a.kinds[x] != self.b.kinds[y]:
            return 0
        key = self.a.shapes[x], self.b.shapes[y]
        if key[0] == key[1]:
            return self.a.sizes[x]
        if key not in self.known:
            self.known[key] = 1 + sum(n for _, _, n in self.pairs(self.a.children[x], self.b.children[y]))
        return self.known[key]

    def pairs(self, xs: list[int], ys: list[int]) -> list[tuple[int, int, int]]:
        """(x, y, matching nodes) of the best alignment of two lists of siblings."""
        a, b = self.a.shapes, self.b.shapes
        start, end, short = 0, 0, min(len(xs), len(ys))
        # Equal subtrees at either end belong to a best alignment.
        while start < short and a[xs[start]] == b[ys[start]]:
            start += 1
        while end < short - start and a[xs[-1 - end]] == b[ys[-1 - end]]:
            end += 1
        equal = [*zip(xs[:start], ys[:start], strict=True), *zip(xs[len(xs) - end :], ys[len(ys) - end :], strict=True)]
        found = [(x, y, self.a.sizes[x]) for x, y in equal]
        xs, ys = xs[start : len(xs) - end], ys[start : len(ys) - end]
        return found + self.best(xs, ys)

    def totals(self, xs: list[int], ys: list[int]) -> list[int]:
        """How many nodes match at best between xs and the first 0, 1, 2, ... of ys."""
        above = [0] * (len(ys) + 1)
        for x in xs:
            line = [0]
            for j, y in enumerate(ys):
                n = self.size(x, y)
                line.append(max(above[j + 1], line[j], above[j] + n if n else 0))
            above = line
        return above

    def best(self, xs: list[int], ys: list[int]) -> list[tuple[int, int, int]]:
        """The best alignment of two whole lists, by halving the first, so that memory grows with their length only."""
        found, todo = [], [(xs, ys)]
        while todo:
            xs, ys = todo.pop()
            if not xs or not ys:
                continue
            if len(xs) == 1:
                n, _, y = max((self.size(xs[0], y), -i, y) for i, y in enumerate(ys))
                found += [(xs[0], y, n)] if n else []
                continue
            half = len(xs) // 2
            ahead, behind = self.totals(xs[:half], ys), self.totals(xs[half:][::-1], ys[::-1])
            cut = max(range(len(ys) + 1), key=lambda i: ahead[i] + behind[len(ys) - i])
            todo += [(xs[:half], ys[:cut]), (xs[half:], ys[cut:])]
        return found


def slots(page: Tree, host_tree: Tree, host: str) -> list[int]:
    """The slot of each node of the page, as a number that no other host shares."""
    matching = Matching(page, host_tree)
    found = [0] * len(page.kinds)
    todo: list[tuple[int, int | None]] = [(0, 0)]
    while todo:
        node, partner = todo.pop()
        below = page.children[node]
        partners = {} if partner is None else {x: y for x, y, _ in matching.pairs(below, host_tree.children[partner])}
        before, seen = -1, Counter()
        for child in below:
            match = partners.get(child)
            if match is None:
                kind = page.kinds[child]
                seen[before, kind] += 1
                name = f"{found[node]} {before} {seen[before, kind]} {kind}"
            else:
                before, name = match, str(match)
            digest = xxhash.xxh64_intdigest(f"{host}\n{name}")
            found[child] = digest - (digest >> 63 << 64)
            todo.append((child, match))
    return found


def main_text(blocks: list[dict], template: set[int]) -> str:
    """Text of the blocks whose positions aren't in the template; see the module's description for articles."""
    rest = [b for i, b in enumerate(blocks) if i not in template]
    held = Counter()
    for b in rest:
        held[b["article"]] += len(b["text"])
    in_one = max((n for article, n in held.items() if article), default=0)
    only_articles = 2 * in_one > held.total()
    return "\n".join(b["text"] for b in rest if b["article"] or not only_articles)


def template_slots(nodes: DataFrame) -> DataFrame:
    """(slot) of the template; see the module's description."""
    found = nodes.groupBy("slot").agg(
        F.expr("min(text) = max(text) and min(page) < max(page)").alias("constant"),
        F.expr(f"bit_count(bit_or(sketch) ^ bit_and(sketch)) > {DIFFERENT_BITS} and {RARE} * count(*) >= max(host_pages)").alias("differ"),
        F.expr("not bool_or(marked) and 2 * count(*) >= max(host_pages)").alias("common"),
    )
    return found.filter("constant and (differ or common)").select("slot")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every page."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.monotonically_increasing_id().alias("row"), F.col(html_col).alias("html")
    )
    types = {f.name: f.dataType for f in rows.schema.fields[:4]}
    more = {"tree": "string", "blocks": "array<struct<node:int,article:int,text:string>>", "page": "bigint", "sketch": "bigint", "digests": "array<bigint>"}

    def number(text: str) -> int:
        return xxhash.xxh64_intdigest(text) >> 1

    def read(batch: pa.RecordBatch) -> list:
        trees, blocks = zip(*(page_tree(html.as_py()) for html in batch.column(4)), strict=True)
        texts = ["\n".join(b["text"] for b in page) for page in blocks]
        digests = [[number(b["text"]) for b in page] for page in blocks]
        return [*batch.columns[:4], trees, blocks, list(map(number, texts)), list(map(fingerprint, texts)), digests]

    trees = stored(map_batches(rows, types | more, read), "page-trees")
    # A tree that is among the larger ones has partners for most nodes; the largest of many may be an odd page.
    size = F.length("tree")
    sizes = trees.groupBy("host").agg(F.percentile_approx(size, HOST_TREE_SHARE).alias("size"), F.count(F.lit(1)).alias("host_pages"))
    hosts = trees.join(sizes, "host").filter(size == F.col("size")).groupBy("host").agg(
        F.max_by("tree", "page").alias("host_tree"), F.first("host_pages").alias("host_pages")
    )
    hosts = stored(hosts, "host-trees")

    def align(batch: pa.RecordBatch) -> list:
        tree_of = lru_cache(64)(Tree)
        out: list[tuple] = []
        for row, host, page, sketch, n, tree, host_tree, places, articles, digests in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if places:
                slot = slots(Tree(tree), tree_of(host_tree), host)
                out += [(row, i, slot[p], a > 0, d, page, sketch, n) for i, (p, a, d) in enumerate(zip(places, articles, digests, strict=True))]
        return [list(c) for c in zip(*out, strict=True)] or [[]] * 8

    placed = trees.join(hosts, "host").select(
        "row", "host", "page", "sketch", "host_pages", "tree", "host_tree", "blocks.node", "blocks.article", "digests"
    )
    columns = {"row": "bigint", "block": "int", "slot": "bigint", "marked": "boolean", "text": "bigint", "page": "bigint", "sketch": "bigint", "host_pages": "bigint"}
    nodes = stored(map_batches(placed, columns, align), "page-slots")
    template = stored(template_slots(nodes), "template-slots")
    constant = nodes.join(template, "slot").groupBy("row").agg(F.collect_list("block").alias("template"))
    constant = stored(constant, "template-blocks")

    def write(batch: pa.RecordBatch) -> list:
        ids, urls, blocks, template = batch.columns
        texts = [main_text(b.as_py(), set(t.as_py() or ())) for b, t in zip(blocks, template, strict=True)]
        return [ids, urls, texts]

    joined = trees.join(constant, "row", "left").select("id", "url", "blocks", "template")
    return map_batches(joined, {k: types[k] for k in ("id", "url")} | {"text": "string"}, write)
