"""Visible text of web pages, laid out as a browser would: blocks, lists and aligned table cells."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style template noscript iframe object svg canvas audio video datalist title".split())
#: All that can stand in a head; anything else ends it.
HEAD_PARTS = set("html base basefont bgsound link meta title noscript noframes script style template".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = PARAGRAPHS | set("address article aside body dd details dialog div dt fieldset figcaption footer form header "
                          "html legend li main nav option section summary tr caption".split())
#: Open elements that a start tag ends, and the ancestors behind which they stay open.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
                "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
                **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})
                   for t in ("thead", "tbody", "tfoot")}}
#: An end tag never closes elements outside the cell or table that it stands in.
SCOPES = {"td", "th", "caption", "table"}
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
COMMENT = re.compile(r"/\*.*?(\*/|\Z)", re.S)
BRACE = re.compile(r"([^{}]*)([{}])")
#: Media queries that no screen meets: those for another medium, and those that exclude screens.
OFF_SCREEN = re.compile(r"(only\s+)?(?!(screen|all|only|not)\b)[a-z-]+\b.*|not\s+(screen|all)", re.I | re.S)
#: A selector for one element by its tag, classes and id, and the parts of it.
COMPOUND, PART = re.compile(r"[\w-]*([.#][\w-]+)*"), re.compile(r"[.#]?[\w-]+")
SPACES = re.compile(r"[ \t\n\r\f]+")
NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})(?![0-9])")
#: Elements nested deeper than this become siblings, as in browsers, so that broken pages take no longer than others.
DEEPEST = 512
#: Table columns up to this width are padded so that their cells align.
ALIGNED_WIDTH = 60


def on_screen(media: str) -> bool:
    """Whether a list of media queries applies to screens; an empty one does."""
    return not media.strip() or any(not OFF_SCREEN.fullmatch(query.strip()) for query in media.split(","))


def hiding_selectors(css: str) -> set[frozenset[str]]:
    """Selectors of the rules that hide elements on screens, each as the tag, .class and #id parts that an element must have."""
    found: set[frozenset[str]] = set()
    blocks: list[tuple[str, bool]] = []  # what stands before each open block, and whether it applies
    for text, brace in BRACE.findall(COMMENT.sub(" ", css)):
        if brace == "{":
            head = text.rpartition(";")[2].strip()
            media = head[6:] if head[:6].lower() == "@media" else ""
            blocks.append((head, on_screen(media) and (not blocks or blocks[-1][1])))
        elif blocks:
            head, applies = blocks.pop()
            if applies and HIDING.search(text):
                found |= {frozenset(part if part[0] in ".#" else part.lower() for part in PART.findall(name))
                          for name in map(str.strip, head.split(",")) if name and COMPOUND.fullmatch(name)}
    return found


class Flow:
    """Text being laid out: collapses white space and keeps the gaps between blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap, self.space = 0, False
        self.in_lines = False  # whether the text before is preformatted and of the same block

    def block(self, lines: int) -> None:
        self.gap, self.space, self.in_lines = max(self.gap, lines), False, False

    def write(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.gap if self.gap else " " * self.space)
        self.parts.append(text)
        self.gap, self.space = 0, False

    def inline(self, data: str) -> None:
        text = SPACES.sub(" ", data)
        if text.strip(" "):
            self.space |= text[0] == " "
            self.write(text.strip(" "))
        self.space |= text[-1:] == " "

    def preformatted(self, data: str) -> None:
        """Keep white space; line breaks at the ends of a block count as its gap."""
        lines = data.replace("\r\n", "\n")
        text = lines.lstrip("\n")
        breaks = len(lines) - len(text)
        self.gap = self.gap + breaks if self.in_lines else max(self.gap, breaks)
        self.in_lines = True
        if text:
            self.write(text.rstrip("\n"))
            self.gap = len(text) - len(text.rstrip("\n"))

    def text(self) -> str:
        return "".join(self.parts)


class PageText(HTMLParser):
    """Builds the branch of open elements, with implied ends, and lays out visible text as it comes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.hidden_from: int | None = None  # depth of the outermost hidden element
        self.flows = [Flow()]
        self.tables: list[list[list[str]]] = []
        self.lists: list[int | None] = []  # next number of each open list, None for bullets
        self.hiding_rules: dict[str, set[frozenset[str]]] = {}  # by one of the parts of each
        self.style_applies = True  # whether the last style sheet is for screens

    def parse_html_declaration(self, i: int) -> int:
        """Marked sections are comments up to the next ``>`` or the end of the page, whatever their keyword."""
        if self.rawdata.startswith("<![", i):
            return self.rawdata.find(">", i) + 1 or len(self.rawdata)
        return super().parse_html_declaration(i)

    def is_hidden(self, tag: str, given: dict[str, str]) -> bool:
        if tag in UNSEEN or "hidden" in given or HIDING.search(given.get("style", "")):
            return True
        parts = {tag, f"#{given.get('id', '')}", *(f".{c}" for c in given.get("class", "").split())} if self.hiding_rules else ()
        return any(rule <= parts for part in parts for rule in self.hiding_rules.get(part, ()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self.end_head()
        ends, behind = IMPLIED_ENDS.get(tag, ({"p"}, SCOPES) if tag in BLOCKS else (set(), set()))
        for depth in range(len(self.open) - 1 if ends else -1, -1, -1):
            if self.open[depth] in behind:
                break
            if self.open[depth] in ends:
                self.end(depth)
                if tag not in ("tr", "thead", "tbody", "tfoot"):
                    break
        given = {k: v or "" for k, v in attrs}
        hidden = self.is_hidden(tag, given)
        if tag == "style":
            self.style_applies = on_screen(given.get("media", ""))
        if tag not in VOID:
            if len(self.open) == DEEPEST:
                if self.hidden_from == DEEPEST - 1:
                    return
                self.end(DEEPEST - 1)
            self.open.append(tag)
            if hidden and self.hidden_from is None:
                self.hidden_from = len(self.open) - 1
        if self.hidden_from is not None or hidden:
            return
        flow = self.flows[-1]
        if tag == "br":
            flow.gap, flow.space = flow.gap + 1, False
        elif tag in BLOCKS:
            flow.block(2 if tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.lists) else 1)
        if tag in ("ul", "ol"):
            start = NUMBER.match(given.get("start", ""))
            self.lists.append((int(start[1]) if start else 1) if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                self.lists[-1] = number + 1
            flow.write("  " * (len(self.lists) - 1) + ("-" if number is None else f"{number}."))
            flow.space = True
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and not self.tables:
            flow.space = True
        elif tag in ("td", "th"):
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())

    def end_head(self) -> None:
        """End a head whose end tag was left out."""
        if self.open and self.open[-1] == "head":
            self.end(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth] == tag:
                return self.end(depth)
            if self.open[depth] in SCOPES and tag not in SCOPES | {"tr", "thead", "tbody", "tfoot"}:
                return None
        return None

    def end(self, depth: int) -> None:
        """End the open element at ``depth`` and all inside it."""
        while len(self.open) > depth:
            tag = self.open.pop()
            if self.hidden_from is not None:
                if self.hidden_from == len(self.open):
                    self.hidden_from = None
                continue
            if tag in ("td", "th") and self.tables and len(self.flows) > 1:
                self.tables[-1][-1].append(SPACES.sub(" ", self.flows.pop().text()))
            elif tag == "table" and self.tables:
                self.lay_out(self.tables.pop())
            elif tag in ("ul", "ol") and self.lists:
                self.lists.pop()
            if tag in BLOCKS:
                self.flows[-1].block(2 if tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.lists) else 1)

    def lay_out(self, rows: list[list[str]]) -> None:
        widths: list[int] = []
        for row in rows:
            widths += [0] * (len(row) - len(widths))
            for i, cell in enumerate(row):
                if len(cell) <= ALIGNED_WIDTH:
                    widths[i] = max(widths[i], len(cell))
        for row in rows:
            if any(row):
                self.flows[-1].write("  ".join(cell.ljust(w) for cell, w in zip(row, widths)).rstrip())
                self.flows[-1].block(1)

    def handle_data(self, data: str) -> None:
        if SPACES.sub("", data):
            self.end_head()
        if self.open and self.open[-1] == "style":
            if self.style_applies:
                for rule in hiding_selectors(data):
                    self.hiding_rules.setdefault(min(rule), set()).add(rule)
        elif self.hidden_from is not None:
            return
        elif "pre" in self.open:
            self.flows[-1].preformatted(data)
        else:
            self.flows[-1].inline(data)


def visible_text(html: str | None) -> str:
    """All visible text of one page; null and empty pages give an empty text, broken markup what can be read of it."""
    page = PageText()
    page.feed(html or "")
    page.close()
    page.end(0)
    return page.flows[0].text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the visible text of each whole page; other columns pass through.

    Repeated rows are rendered alike. A former column ``text`` is replaced.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(visible_text, na_action=None)

    return pages.withColumn("text", F.pandas_udf(run, "string")("html")).drop("html")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every stored page."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text"))
