"""Per-page HTML parser. Handles nested tags, which Spark expressions cannot parse.

Cells are returned as written. Span expansion, header detection, cell positioning and link
selection all happen downstream in Spark.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from touchline.functions.markup import (
    ATTRIBUTES,
    DECLARATION,
    SCRIPT_OR_STYLE,
    TAG_NAME,
)

# A cell duplicates the content of its nested tables. This caps how much nesting can inflate a page.
_MAX_REPEATED = 2**26
# Void elements, and elements that are implicitly closed by the next sibling with the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("p li dt dd option".split())
# Nesting depth within a table. A start tag closes all open elements at the same depth or deeper.
_TAG_DEPTH = {
    "table": 0,
    "caption": 1,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}
_CONTENT_DEPTH = 4
_CELL_TAGS = ("td", "th")

_MARKUP = (
    rf"<!--(?P<comment>.*?)(?:-->|\Z)|{SCRIPT_OR_STYLE}|{DECLARATION}"
    rf"|<(?P<start>(?P<tag>{TAG_NAME})(?P<attributes>{ATTRIBUTES}))>?"
    rf"|</(?P<end>{TAG_NAME}){ATTRIBUTES}>?"
)
# Fast path: nearly all rows are properly closed, lowercase and free of span or style attributes.
# Matching consecutive such rows as one token keeps the per-cell work inside the regex engine.
_PLAIN_ATTRIBUTES = r'(?: (?!style|colspan|rowspan)[a-z-]++="[^"<>]*+")*+>'
_CELL_END, _ROW_END = "\x00", "\x01"
_TEXT = f"[^<{_CELL_END}{_ROW_END}]*+"
_INLINE = "|".join(
    [
        f"img{_PLAIN_ATTRIBUTES}",
        *(f"{n}{_PLAIN_ATTRIBUTES}{_TEXT}</{n}>" for n in ("a", "b", "span")),
    ]
)
_PLAIN_CELL = "|".join(
    rf"<{n}{_PLAIN_ATTRIBUTES}{_TEXT}(?:</{n}>|(?:<(?:{_INLINE}){_TEXT})++</{n}>)"
    for n in _CELL_TAGS
)
_PLAIN_ROW = rf"tr{_PLAIN_ATTRIBUTES}(?:{_PLAIN_CELL})++</tr>"
_PLAIN_ROWS = rf"<(?P<rows>(?-i:{_PLAIN_ROW}(?:\s*+<{_PLAIN_ROW})*+))"
_TOKEN = re.compile(f"{_PLAIN_ROWS}|{_MARKUP}", re.ASCII | re.DOTALL | re.IGNORECASE)
_PLAIN_TAG = re.compile("<[^>]*+>")
_PLAIN_LINK = re.compile("<a([^>]*+)>([^<]*+)")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_QUOTED_ID = re.compile('id="(?=([^"]*+)")')
# Eight digits already exceed the Unicode range, and `unescape` fails on thousands of digits.
_LONG_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_EXTRA_WHITE_SPACE = re.compile(
    r"\s(?:(?<=[\r\n])[\r\n]*|\s+)"
)  # Line breaks or repeated whitespace.


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source)) if source else ()
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


def _parse_plain_links(content: str) -> list[tuple[str | None, list[str]]]:
    links = _PLAIN_LINK.findall(content) if "<" in content else ()
    return [
        (_parse_attributes(tag).get("href"), [unescape(text)] if text else [])
        for tag, text in links
    ]


class _Row(NamedTuple):
    """A row's cell `texts`, distinct cell `tags`, and raw `spans` up to the last spanning cell."""

    section: str
    tags: set[str]
    texts: list[str]
    spans: list[tuple[str | None, str | None] | None]


class _Table:
    """A table's rows in document order, and the markup errors the parser recovered from."""

    def __init__(self, table_id: str | None):
        self.table_id = table_id
        self.has_text = False
        self.rows = []
        self.repairs = set()


class _Element(NamedTuple):
    """An open element, with its enclosing table and row and its offset in the text buffer."""

    tag: str
    hidden: bool = False
    between_cells: bool = False
    table: _Table | None = None
    row: _Row | None = None
    text_start: int = 0


class _Reader:
    """Parser that collects the tables, comments and marked cells of an HTML fragment."""

    def __init__(self, markup: str, as_browser: bool, mark: str | None = None):
        self.tables = []
        self.comments = []
        self.marked_cells = []
        self.ends_in_comment = False
        self._as_browser = as_browser
        self._mark = mark
        self._room = _MAX_REPEATED + len(markup)
        self._text = []
        self._links = []
        self._link_text = None
        self._open_marked = {}
        # The stack starts with a sentinel for the page. Like a table, no child element closes it.
        self._open = [_Element("table")]
        self._places = defaultdict(list)
        markup, position = _LONG_ENTITY.sub(r"&#\1", markup), 0
        if as_browser:
            markup = markup.removesuffix("</")
        else:
            head, last_close, tail = markup.rpartition("-->")
            markup = head + last_close + tail.replace("<!--", "&lt;!--")
        for token in _TOKEN.finditer(markup):
            if token.start() > position:
                self._add_text(unescape(markup[position : token.start()]))
            position = token.end()
            self._take(token.lastgroup, token)
        if position < len(markup):
            self._add_text(unescape(markup[position:]))
        self._close_down_to(1)

    def _take(self, kind: str | None, token: re.Match) -> None:
        if kind == "rows":
            self._plain_rows(token[0])
        elif kind == "comment":
            self.comments.append(token["comment"])
            self.ends_in_comment = token.end("comment") == token.end()
        elif kind and self._as_browser and token[0][-1] != ">":
            self._note("cut_off_tag")
        elif kind:
            tag = (token["tag"] or token["end"]).lower()
            if tag == "a" or tag in _TAG_DEPTH:
                self._link_text = None
            if kind == "end":
                self._end(tag)
            elif self._make_way(tag):
                self._start(tag, _parse_attributes(token["attributes"]))

    def _note(self, repair: str) -> None:
        if table := self._open[-1].table:
            table.repairs.add(repair)

    def _add_text(self, text: str) -> None:
        _, hidden, between_cells, table, _, _ = self._open[-1]
        if self._link_text is not None:
            self._link_text.append(text)
        if table and not hidden:
            if between_cells and text.strip():
                self._note("text_between_cells")
                text = "" if self._as_browser else text
            self._text.append(text)
            table.has_text = table.has_text or bool(text.strip())

    def _make_way(self, tag: str) -> bool:
        """Apply the end and start tags implied by `tag`. Return False if it is not allowed here."""
        parent = self._open[-1]
        if tag == "table":
            if self._as_browser and parent.between_cells:
                self._close_down_to(self._places["table"][-1])
        elif tag in _TAG_DEPTH and parent.table is None:
            self._end("td")
            return tag == "td" and self._mark is not None
        elif tag in _TAG_DEPTH:
            while _TAG_DEPTH.get(self._open[-1].tag, _CONTENT_DEPTH) >= _TAG_DEPTH[tag]:
                self._close_down_to(len(self._open) - 1)
            if tag in _CELL_TAGS and self._open[-1].tag != "tr":
                self._note("implied_row")
                self._start("tr", {})
        elif tag in _SIBLING_CLOSED_TAGS and parent.tag == tag:
            self._close()
        return True

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        _, hidden, between_cells, table, row, _ = self._open[-1]
        hidden = hidden or "display:none" in attributes.get("style", "").replace(
            " ", ""
        )
        if tag == "table":
            self.tables.append(table := _Table(attributes.get("id")))
        elif tag == "tr" and not hidden:
            table.rows.append(row := _Row(self._section(), set(), [], []))
        elif tag in _CELL_TAGS and row and not hidden:
            row.tags.add(tag)
            if "colspan" in attributes or "rowspan" in attributes:
                row.spans.extend([None] * (len(row.texts) - len(row.spans)))
                row.spans.append((attributes.get("colspan"), attributes.get("rowspan")))
        elif tag == "br" and not hidden:
            self._text.append("\n")
        elif tag == "a" and self._open_marked:
            self._link_text = []
            self._links.append((attributes.get("href"), self._link_text))
        if tag in _CELL_TAGS and self._mark in attributes:
            self.marked_cells.append((tag, attributes[self._mark], links := []))
            self._open_marked[len(self._open)] = links, len(self._links)
        if tag in _TAG_DEPTH:
            between_cells = tag not in (*_CELL_TAGS, "caption")
        if tag not in _VOID_TAGS:
            self._places[tag].append(len(self._open))
            self._open.append(
                _Element(tag, hidden, between_cells, table, row, len(self._text))
            )

    def _plain_rows(self, markup: str) -> None:
        self._link_text, in_table = None, self._make_way("tr")
        if self._mark:
            cell_pattern = rf'(?s)<(t[dh])[^>]*? {re.escape(self._mark)}="([^"]*+)"[^>]*+>(.*?)</t[dh]>'
            self.marked_cells += [
                (tag, unescape(value), _parse_plain_links(content))
                for tag, value, content in re.findall(cell_pattern, markup)
            ]
            self._links += _parse_plain_links(markup) if self._open_marked else ()
        if not in_table or self._open[-1].hidden:
            return
        table = self._open[-1].table
        section = self._section()
        text = markup.replace("</td>", _CELL_END).replace("</th>", _CELL_END)
        text = unescape(_PLAIN_TAG.sub("", text.replace(f"{_CELL_END}</tr>", _ROW_END)))
        self._text.append(text.replace(_CELL_END, "").replace(_ROW_END, ""))
        table.has_text = table.has_text or bool(self._text[-1].strip())
        for source, row in zip(
            markup.split("</tr>")[:-1],
            _EXTRA_WHITE_SPACE.sub(" ", text).split(_ROW_END),
        ):
            tags = {
                "td" if "<td" in source else "th",
                "th" if "<th" in source else "td",
            }
            table.rows.append(
                (section, tags, list(map(str.strip, row.split(_CELL_END))), [])
            )

    def _section(self) -> str:
        return (
            self._open[-1].tag if self._open[-1].tag in ("thead", "tfoot") else "tbody"
        )

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag`, unless a shallower table element is open inside it."""
        index, depth = (self._places[tag] or [0])[-1], _TAG_DEPTH.get(
            tag, _CONTENT_DEPTH
        )
        if 0 < index < len(self._open) - 1:
            shallower = (
                self._places[name] for name in _TAG_DEPTH if _TAG_DEPTH[name] < depth
            )
            index = (
                0
                if any(indices and indices[-1] > index for indices in shallower)
                else index
            )
        if index:
            self._close_down_to(index + 1)
            self._close()
        else:
            self._note("unmatched_end_tag")

    def _close_down_to(self, stack_size: int) -> None:
        while len(self._open) > stack_size:
            self._note(
                "unclosed_table" if self._open[-1].tag == "table" else "implied_end_tag"
            )
            self._close()

    def _close(self) -> None:
        tag, hidden, _, table, row, start = self._open.pop()
        self._places[tag].pop()
        if tag in _CELL_TAGS and row and not hidden:
            self._text[start:] = [text := "".join(self._text[start:])]
            row.texts.append(_EXTRA_WHITE_SPACE.sub(" ", text.strip()))
            self._room -= len(text)
        elif (
            tag == "table" and table.has_text and (outer_table := self._open[-1].table)
        ):
            outer_table.has_text = True
        if len(self._open) in self._open_marked:
            links, link_start = self._open_marked.pop(len(self._open))
            links += self._links[link_start:]
            self._room -= sum(len(repr(link)) for link in links)
        if self._room < 0:
            raise OverflowError(
                "tables nest so deeply that their cells repeat too much text"
            )


def scan_page(
    html: str, as_browser: bool = False, mark: str | None = None
) -> tuple[list, list]:
    """Return a page's tables (visible ones first) and the cells that have the attribute `mark`."""
    page = _Reader(html, as_browser, mark)
    fragments = [(-1, [], page)] + [
        (position, _QUOTED_ID.findall(comment), _Reader(comment, as_browser))
        for position, comment in enumerate(page.comments)
    ]
    for table in fragments[-1][2].tables if page.ends_in_comment else ():
        table.repairs.add("unclosed_comment")
    tables = [
        (comment_pos, table_pos, ids, table.table_id, sorted(table.repairs), table.rows)
        for comment_pos, ids, fragment in fragments
        for table_pos, table in enumerate(
            table for table in fragment.tables if table.has_text
        )
    ]
    return tables, page.marked_cells
