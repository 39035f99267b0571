"""The visible text of web pages, laid out as a browser would show it.

The markup is read once. A stack of open elements adds the end tags that HTML lets
authors leave out, and every element is laid out when it closes, from what its children
left behind: runs of text, blocks with their spacing, list items, and rows of cells.
"""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.frames import batch, texts, type_of

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INVISIBLE = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe", "object", "svg", "canvas",
             "audio", "video"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address",
                   "form", "fieldset", "li", "dt", "dd", "figcaption", "details", "summary", "hr", "caption",
                   "thead", "tbody", "tfoot", "tr", "td", "th"}
#: Opening one of these closes open elements of the given kinds, up to the element that bounds them.
CLOSES = ({"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
           "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, set()),
           "option": ({"option"}, {"select", "datalist"}),
           "thead": ({"caption"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"})}
          | {tag: ({"p"}, {"td", "th", "table", "li", "div", "blockquote"})
             for tag in BLOCKS - {"html", "body", "li", "dt", "dd", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}})
WIDEST_COLUMN = 60  # cells with longer lines are wrapped, except for single long words
DEEPEST = 20  # lists are indented no further within so many items
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class Block:
    text: str
    gap: bool


@dataclass
class Element:
    tag: str
    hidden: bool = False
    spaces: bool = False  # white space counts, as in <pre>
    parts: list = field(default_factory=list)  # str or Block
    rows: list = field(default_factory=list)  # of a table: lists of cells; of a row: cells
    items: int = 0
    span: int = 1  # columns that a cell takes


class Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.counts: Counter[str] = Counter()  # open elements by tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES:
            self._close_open(*CLOSES[tag])
        above, given = self.open[-1], dict(attrs)
        if tag == "br":
            above.parts.append("\0")
        elif tag == "hr":
            above.parts.append(Block("", True))
        if tag in VOID:
            return
        hidden = (above.hidden or tag in INVISIBLE or "hidden" in given or bool(HIDDEN.search(given.get("style") or "")))
        element = Element(tag, hidden, above.spaces or tag == "pre")
        if tag == "ol" and (given.get("start") or "").isdecimal():
            element.items = int(given["start"]) - 1
        elif tag in ("td", "th") and (given.get("colspan") or "").isdecimal():
            element.span = min(max(int(given["colspan"]), 1), 1000)
        self.open.append(element)
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.counts[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        above = self.open[-1]
        if not above.hidden:
            data = data.replace("\0", "")
            above.parts.append(data.replace("\n", "\0").replace(" ", "\1") if above.spaces else data)

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._close()
        return flow(self.open[0].parts)

    def _close_open(self, kinds: set[str], bounds: set[str]) -> None:
        if not any(map(self.counts.__getitem__, kinds)):
            return
        for element in reversed(self.open[1:]):
            if element.tag in kinds:
                while self._close() != element.tag:
                    pass
                return
            if element.tag in bounds:
                return

    def _close(self) -> str:
        """Lays out the innermost open element into the one around it."""
        element = self.open.pop()
        above, tag = self.open[-1], element.tag
        self.counts[tag] -= 1
        if element.hidden:
            return tag
        if tag in ("td", "th"):
            row = next((e for e in reversed(self.open) if e.tag in ("tr", "table")), above)
            if row.tag == "tr":
                row.rows += [flow(element.parts), *[""] * (element.span - 1)]
            else:
                above.parts.append(Block(flow(element.parts), False))
        elif tag == "tr":
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table:
                table.rows.append(element.rows)
                table.parts += [p for p in element.parts if isinstance(p, Block) or p.strip()]
            else:
                above.parts.append(Block("  ".join([*element.rows, flow(element.parts)]).strip(), False))
        elif tag == "table":
            above.parts.append(Block("\n".join(x for x in (flow(element.parts), aligned(element.rows)) if x), True))
        elif tag == "li":
            above.items += 1
            mark = f"{above.items}. " if above.tag == "ol" else "- "
            body = flow(element.parts)
            if body:
                indent = " " * len(mark) if self.counts["li"] < DEEPEST else ""
                above.parts.append(Block(mark + body.replace("\n", "\n" + indent), False))
        elif tag == "dd":
            above.parts.append(Block("  " + flow(element.parts).replace("\n", "\n  "), False))
        elif tag in BLOCKS and tag not in ("thead", "tbody", "tfoot"):
            nested = tag in ("ul", "ol") and self.counts["li"] > 0
            above.parts.append(Block(flow(element.parts), tag in SPACED and not nested))
        elif tag == "option":
            above.parts += [" ", *element.parts, " "]
        else:
            above.parts += element.parts
        return tag


def flow(parts: list) -> str:
    """Text and blocks below one another: white space collapsed, blank lines where a block asks for them."""
    blocks, run = [], []
    for part in [*parts, Block("", False)]:
        if isinstance(part, str):
            run.append(part)
            continue
        if run:
            lines = (" ".join(line.split()) for line in "".join(run).split("\0"))
            blocks.append(Block("\n".join(lines).replace("\1", " ").strip("\n"), False))
            run = []
        blocks.append(part)
    out, gap = [], False
    for block in blocks:
        gap |= block.gap
        if block.text.strip():
            out += ["\n\n" if gap else "\n", block.text] if out else [block.text]
            gap = block.gap
    return "".join(out)


def aligned(rows: list[list[str]]) -> str:
    """Table rows with their cells in columns. Cells with several lines take as many lines."""
    cells = [[cell.split("\n") if len(row) == 1 else wrapped(cell) for cell in row] for row in rows]
    widths = [0] * max(map(len, cells), default=0)
    for row in cells:
        for i, cell in enumerate(row if len(row) > 1 else ()):  # a lone cell may run on over the other columns
            widths[i] = max(widths[i], *map(len, cell))
    lines = []
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths)).rstrip())
    return "\n".join(line for line in lines if line)


def wrapped(cell: str) -> list[str]:
    """The lines of a cell, none longer than a column may be wide unless a single word is."""
    return [part for line in cell.split("\n") for part in (
        [line] if len(line) <= WIDEST_COLUMN else
        textwrap.wrap(line, WIDEST_COLUMN, break_long_words=False, break_on_hyphens=False))]


def visible_text(html: str) -> str:
    page = Page()
    page.feed(html)
    return page.text()


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The visible text of every page: the id and ``text``, one row per input row.

    A null or empty page, or one that shows nothing, gives an empty text. Broken markup
    is read as far as it goes, as a browser does.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, 500):
                some = rows.slice(at, 500)
                yield batch([id_column, "text"],
                            [some.column(0), pa.array([visible_text(h) for h in texts(some.column(1))], pa.string())])

    return pages.select(id_column, html_column).mapInArrow(
        work, f"`{id_column}` {type_of(pages, id_column)}, text string")
