"""HTML tokenizing for the page extraction operators.

Spark has no tolerant HTML parser (its XPath functions reject ordinary HTML),
so each page is tokenized once, on the executors, with the standard library's
``html.parser`` inside ``mapInArrow``. The tokenizer only reduces a page to
the few facts the extractors need (anchors, headings, buttons, list-table
cells); every selection rule is then a Spark expression over those arrays.

Parsing follows a tolerant browser-style reading: entities are decoded, and
markup inside comments, scripts and style sheets is not markup.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import types as T

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen frame basefont isindex".split()
)
RAW_TEXT_TAGS = frozenset({"script", "style"})

ANCHOR = T.StructType(
    [
        T.StructField("href", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("in_feed", T.BooleanType()),
    ]
)
BUTTON = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("text", T.StringType())])
CELL = T.StructType([T.StructField("text", T.StringType()), T.StructField("link", T.StringType())])
TABLE = T.StructType(
    [
        T.StructField("table_pos", T.IntegerType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(CELL))),
    ]
)

PARSED_FIELDS = {
    "anchors": T.ArrayType(ANCHOR),
    "has_feed": T.BooleanType(),
    "title_text": T.StringType(),
    "h1_text": T.StringType(),
    "buttons": T.ArrayType(BUTTON),
    "tables": T.ArrayType(TABLE),
    "error": T.StringType(),
}


class _Element:
    __slots__ = ("tag", "text", "kind", "ref")

    def __init__(self, tag: str, kind: str | None = None, ref=None):
        self.tag = tag
        self.kind = kind
        self.ref = ref
        self.text: list[str] | None = [] if kind in ("title", "h1", "button") else None


class PageTokenizer(HTMLParser):
    """Collects anchors, the first title and h1, buttons, the first feed and wikitable cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.live: list[_Element] = []  # the open elements whose text is wanted
        self.open_tags: Counter[str] = Counter()
        self.anchors: list[tuple] = []
        self.buttons: list[list] = []
        self.title: str | None = None
        self.h1: str | None = None
        self.tables: list[dict] = []
        self.feed_depth: int | None = None
        self.feed_seen = False
        self.raw = 0

    # -- tree bookkeeping -------------------------------------------------
    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # as browsers read <![...]>

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._end_in_table("td", "th")
        elif tag == "tr":
            self._end_in_table("tr")
        # Of a repeated attribute, the first counts.
        self._open(tag, {k: v or "" for k, v in reversed(attrs)}, void=tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def _end_in_table(self, *tags):
        """End an open cell or row of the innermost table whose end tag was left out."""
        if not any(self.open_tags[t] for t in tags):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag in tags:
                self._end(i)
                return
            if self.stack[i].tag == "table":
                return

    def _open(self, tag, a, void):
        kind, ref = None, None
        if not self.feed_seen and a.get("role") == "feed":
            self.feed_seen = True
            if not void:
                self.feed_depth = len(self.stack)
        if tag == "a":
            self.anchors.append((a.get("href"), a.get("data-item-id"), self.feed_depth is not None))
            cell = self._open_cell()
            if cell is not None and cell["link"] is None:
                kind, ref = "cell_link", cell
                cell["link"] = []
        elif tag == "title" and self.title is None:
            kind = "title"
        elif tag == "h1" and self.h1 is None:
            kind = "h1"
        elif tag == "button":
            entry = [a.get("data-item-id"), None]
            self.buttons.append(entry)
            kind, ref = "button", entry
        elif tag == "table" and "wikitable" in a.get("class", "").split():
            table = {"rows": []}
            self.tables.append(table)
            kind, ref = "table", table
        elif tag == "tr":
            for t in self._open_tables():
                t["rows"].append([])
        elif tag in ("td", "th"):
            cells = []
            for t in self._open_tables():
                if t["rows"] and self._row_open_for(t):
                    cell = {"text": [], "link": None}
                    t["rows"][-1].append(cell)
                    cells.append(cell)
            if cells:
                kind, ref = "cell", cells
        if tag in RAW_TEXT_TAGS and not void:
            self.raw += 1
        if void:
            return
        element = _Element(tag, kind, ref)
        self.stack.append(element)
        self.open_tags[tag] += 1
        if kind is not None:
            self.live.append(element)

    def _open_tables(self):
        return [e.ref for e in self.live if e.kind == "table"]

    def _row_open_for(self, table) -> bool:
        # A cell belongs to a table's last row when a <tr> is open inside that table.
        inside = False
        for e in self.stack:
            if e.kind == "table":
                inside = e.ref is table
            elif inside and e.tag == "tr":
                return True
        return False

    def _open_cell(self):
        for e in reversed(self.live):
            if e.kind == "cell":
                return e.ref[-1]
        return None

    def handle_endtag(self, tag):
        if self.open_tags[tag]:
            self._end(next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i].tag == tag))

    def _end(self, depth: int):
        while len(self.stack) > depth:
            self._close(self.stack.pop())

    def _close(self, e: _Element):
        self.open_tags[e.tag] -= 1
        if e.kind is not None:
            self.live.pop()
        if e.tag in RAW_TEXT_TAGS:
            self.raw -= 1
        if self.feed_depth is not None and len(self.stack) == self.feed_depth:
            self.feed_depth = None
        if e.text is None:
            return
        text = "".join(e.text)
        if e.kind == "title":
            self.title = text
        elif e.kind == "h1":
            self.h1 = text
        elif e.kind == "button":
            e.ref[1] = text

    def handle_data(self, data):
        if self.raw:
            return
        for e in self.live:
            if e.text is not None:
                e.text.append(data)
            if e.kind == "cell":
                for cell in e.ref:
                    cell["text"].append(data)
            elif e.kind == "cell_link":
                e.ref["link"].append(data)

    def finish(self):
        self.close()
        self._end(0)


def _stripped_join(pieces: list[str]) -> str:
    return "".join(p.strip() for p in pieces if p.strip())


def page_facts(html: str | None) -> dict:
    """The page's facts; a page that can't be parsed has only an ``error``."""
    nothing = dict.fromkeys(PARSED_FIELDS)
    try:
        return nothing | tokenize(html) if html is not None else nothing
    except Exception as error:  # of any kind: one bad page is not to end the whole run
        return nothing | {"error": f"{type(error).__name__}: {error}"}


def tokenize(html: str) -> dict:
    """The page facts as plain Python values."""
    p = PageTokenizer()
    p.feed(html)
    p.finish()
    tables = []
    for pos, t in enumerate(p.tables):
        rows = [
            [{"text": _stripped_join(c["text"]), "link": None if c["link"] is None else _stripped_join(c["link"])} for c in row]
            for row in t["rows"]
        ]
        tables.append({"table_pos": pos, "rows": rows})
    return {
        "anchors": [{"href": h, "item_id": i, "in_feed": f} for h, i, f in p.anchors],
        "has_feed": p.feed_seen,
        "title_text": p.title,
        "h1_text": p.h1,
        "buttons": [{"item_id": i, "text": t if t is not None else ""} for i, t in p.buttons],
        "tables": tables,
    }
