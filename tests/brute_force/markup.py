"""Extract tables and links from a full element tree built with the standard library HTML parser."""

import re
from functools import cache
from html.parser import HTMLParser
from itertools import takewhile
from types import SimpleNamespace

from tests.brute_force.common import is_full_match, make_names_unique

_CELLS = {"td", "th"}
_SECTIONS = {"thead", "tbody", "tfoot", "caption"}
_IMPLIED_END_TAGS = {"td": _CELLS, "th": _CELLS, "tr": _CELLS | {"tr"}}
_IMPLIED_END_TAGS |= {section: _CELLS | {"tr"} | _SECTIONS for section in _SECTIONS}


class Node:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.hidden = "display:none" in (attributes.get("style") or "").replace(" ", "")

    def find(self, tags, stop_tags=(), with_hidden=False):
        for child in self.children:
            if isinstance(child, Node) and (with_hidden or not child.hidden):
                if child.tag in tags:
                    yield child
                if child.tag not in stop_tags:
                    yield from child.find(tags, stop_tags, with_hidden)

    def pieces(self, with_hidden=False):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif with_hidden or not child.hidden:
                yield from "\n" if child.tag == "br" else child.pieces(with_hidden)


class Tree(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.root, self.comments = Node("", {}), []
        self.path = [self.root]
        self.feed(markup + "</end>")

    def _close(self, tags):
        outermost = None
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag in tags:
                outermost = depth
            if self.path[depth].tag == "table" or (outermost and len(tags) == 1):
                break
        self.path = self.path[:outermost]

    def handle_starttag(self, tag, attrs):
        self._close(_IMPLIED_END_TAGS.get(tag, ()))
        node = Node(tag, dict(attrs))
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        self._close({tag})

    def handle_data(self, data):
        self.path[-1].children.append(data)

    def handle_comment(self, data):
        self.comments.append(data)


class BrowserTree(Tree):
    """Element tree that applies the HTML standard's error recovery rules for tables."""

    def __init__(self, markup):
        if "<!--" in markup.rpartition("-->")[2]:
            markup += "-->"
        super().__init__(re.sub(r"</?[a-zA-Z][^>]*\Z", "", markup))

    def _part(self):
        table_nodes = [
            node for node in self.path if node.tag in {*_IMPLIED_END_TAGS, "table"}
        ]
        return table_nodes[-1] if table_nodes else self.root

    def handle_starttag(self, tag, attrs):
        if tag == "table" and self._part().tag not in {*_CELLS, "caption"}:
            self._close({"table"})
        if tag in _IMPLIED_END_TAGS:
            if self._part() is self.root:
                return
            self._close(_IMPLIED_END_TAGS[tag])
            del self.path[self.path.index(self._part()) + 1 :]
            if tag in _CELLS and self._part().tag != "tr":
                super().handle_starttag("tr", [])
        super().handle_starttag(tag, attrs)

    def handle_data(self, data):
        if self._part().tag in {*_CELLS, "caption"}:
            super().handle_data(data)


def _parse_cell_spans(cell, lenient):
    spans = [cell.attributes.get(span) or "1" for span in ("colspan", "rowspan")]
    if not lenient:
        return max(int(spans[0]), 0), max(int(spans[1]), 1)
    colspan, rowspan = (
        int(re.match(r"\s*\+?([0-9]*)", span)[1] or 1) for span in spans
    )
    return min(max(colspan, 1), 1000), rowspan or 10**9


def _build_grid(rows, lenient):
    grid = [{} for _ in rows]
    for row_pos, row in enumerate(rows):
        for cell in row:
            text = re.sub(r"[\r\n]+|\s{2,}", " ", "".join(cell.pieces()).strip())
            colspan, rowspan = _parse_cell_spans(cell, lenient)
            col_pos = min(set(range(len(grid[row_pos]) + 1)) - set(grid[row_pos]))
            for grid_row in grid[row_pos : row_pos + rowspan]:
                for column in range(col_pos, col_pos + colspan):
                    grid_row.setdefault(column, text)
    return grid


def _read_table(node, as_browser, **location):
    def extract_rows(parents, *stop_tags):
        rows = [
            row
            for parent in parents
            for row in parent.find({"tr"}, {"table", *stop_tags})
        ]
        return [list(row.find(_CELLS, {"table"})) for row in rows]

    header, footer = (
        extract_rows(node.find({section}, {"table"})) for section in ("thead", "tfoot")
    )
    body = extract_rows([node], "thead", "tfoot")
    cells = [cell for row in header + body + footer for cell in row]
    spans = [
        (span, cell.attributes.get(span))
        for cell in cells
        for span in ("colspan", "rowspan")
    ]
    bad_spans = [
        span
        for span in spans
        if span[1] and not is_full_match(r"\s*[+-]?[0-9]+\s*", span[1])
    ]
    if not header:
        header = list(
            takewhile(lambda row: all(cell.tag == "th" for cell in row), body)
        )
        body = body[len(header) :]
    grid = [
        grid_row
        for rows in (header, body, footer)
        for grid_row in _build_grid(rows, as_browser or bad_spans)
    ]
    width = max((column + 1 for grid_row in grid for column in grid_row), default=0)
    grid = [[grid_row.get(column, "") for column in range(width)] for grid_row in grid]
    levels = [
        grid_row
        for grid_row in grid[: len(header)]
        if any(grid_row) or len(header) == 1
    ]

    def get_column_name(column):
        if len(levels) < 2:
            return (
                (levels[0][column] or f"Unnamed: {column}") if levels else str(column)
            )
        parts = [
            level[column] or f"Unnamed: {column}_level_{i}"
            for i, level in enumerate(levels)
        ]
        return "_".join(parts).strip("_")

    return SimpleNamespace(
        **location,
        id=node.attributes.get("id"),
        broken=bool(bad_spans),
        bad_spans=bad_spans,
        n_header_rows=len(header),
        levels=levels,
        names=make_names_unique(map(get_column_name, range(width))),
        rows=grid[len(header) :],
        sections=["body"] * len(body) + ["foot"] * len(footer),
    )


def comments(html):
    return Tree(html or "").comments


@cache
def tables_of(html, as_browser=False):
    parser_cls = BrowserTree if as_browser else Tree
    page, parsed_tables = parser_cls(html or ""), []
    fragments = [(-1, "", page)] + [
        (i, text, parser_cls(text)) for i, text in enumerate(page.comments)
    ]
    for comment_pos, comment, tree in fragments:
        non_empty_tables = [
            node for node in tree.root.find({"table"}) if "".join(node.pieces()).strip()
        ]
        for table_pos, node in enumerate(non_empty_tables):
            location = dict(
                comment_pos=comment_pos, table_pos=table_pos, comment=comment
            )
            parsed_tables.append(_read_table(node, as_browser, **location))
    return parsed_tables


def extract_team_links(html):
    """Yield (href, link text, team ID) for each team cell."""
    for cell in Tree(html or "").root.find({"td"}, with_hidden=True):
        if cell.attributes.get("data-stat") != "team":
            continue
        for anchor in cell.find({"a"}, with_hidden=True):
            href = anchor.attributes.get("href") or ""
            if "/en/squads" in href:
                id_match = re.search("/en/squads/([0-9a-f]{8})/", href)
                yield href, "".join(
                    map(str.strip, anchor.pieces(True))
                ), id_match and id_match[1]
                break
        else:
            yield None, None, None
