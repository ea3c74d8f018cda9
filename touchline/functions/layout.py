"""Compute cell positions in an HTML table by resolving rowspans and colspans.

A few bytes of markup can declare millions of columns, so columns are *compressed*: a range in which
no cell of any row starts or ends is stored as one slot, and `edges` holds each slot's first column.
Processing cost therefore depends on the number of cells, not on the span values. All functions
return SQL fragments over the tables produced by `read_tables`.
"""

from touchline.functions.binding import let_sql

# Maximum expanded text size of one table, matching the size limit of a Spark value.
MAX_TEXT_BYTES = 2**31
# Maximum cost of resolving one table's spans, in steps and bytes copied: a few seconds of CPU time.
_MAX_LAYOUT_COST = 2**27
# Number of columns after each edge that keep their own slot, so ordinary tables stay uncompressed.
_UNCOMPRESSED_COLUMNS = 8
_PLACED_CELLS_TYPE = "array<struct<start bigint, stop bigint, text string, below int>>"
_NO_CELLS = f"cast(array() AS {_PLACED_CELLS_TYPE})"


def _split_row_groups(lines: str) -> str:
    """Split `lines` wherever no rowspan crosses, and return each group's `top` and `bottom` index.

    A line's reach is the index of the last line it spans, at least its own. With reaches sorted in
    ascending order, the nth equals n if and only if none of the first n lines extends past line n.
    """
    span_ends = f"transform({lines}, (line, at) -> at + coalesce(array_max(line.cells.below), 0))"
    return let_sql(
        """transform(bottoms, (bottom, n) ->
            named_struct('top', coalesce(get(bottoms, n - 1) + 1, 0), 'bottom', bottom))""",
        bottoms=f"filter(sort_array({span_ends}), (reach, at) -> reach = at)",
    )


def _place_line_cells(line: str, result: str) -> str:
    """Place the cells of `line` around the active rowspans in `walk.above` and append `result`."""
    next_free_column = """aggregate(blocked, coalesce(try_element_at(own, -1).stop, 0L),
        (free, tall) -> if(tall.start <= free, greatest(free, tall.stop), free))"""
    default_cell = "named_struct('text', text, 'width', 1L, 'below', 0)"
    placed_cell = let_sql(
        """named_struct(
            'start', start, 'stop', start + cell.width, 'text', cell.text, 'below', cell.below)""",
        start=next_free_column,
    )
    line_cells = f"""aggregate(
        coalesce({line}.cells, transform({line}.texts, text -> {default_cell})),
        {_NO_CELLS},
        (own, cell) -> concat(own, array({placed_cell})))"""
    active_rowspans = """transform(filter(cover, cell -> cell.below > 0), cell -> named_struct(
        'start', cell.start, 'stop', cell.stop, 'text', cell.text, 'below', cell.below - 1))"""
    return let_sql(
        f"named_struct('above', {active_rowspans}, 'results', concat(walk.results, array({result})))",
        blocked="sort_array(walk.above)",
        cover=f"concat(walk.above, {line_cells})",
    )


def _map_line_layouts(
    lines: str, row_groups: str, result: str, result_type: str
) -> str:
    """Evaluate `result` for each line, with the line's layout bound to the SQL variable `cover`.

    A layout lists the cells visible in a line with their column ranges. Lines unaffected by any
    span have no layout and yield null. Cells from earlier lines come first and take precedence on
    overlap. Each of the `row_groups` is processed independently. Appending to an array copies it,
    so a group of n lines is processed in chunks of about sqrt(n), and only completed chunks are
    appended to the full result.
    """
    empty_results = f"cast(array() AS array<{result_type}>)"
    chunk_size = "(int(sqrt(stretch.bottom - stretch.top)) + 1)"
    group_results = f"""aggregate(
        sequence(stretch.top, stretch.bottom, {chunk_size}),
        named_struct('above', {_NO_CELLS}, 'results', {empty_results}),
        (done, top) -> aggregate(
            sequence(top, least(top + {chunk_size} - 1, stretch.bottom)),
            named_struct('above', done.above, 'results', {empty_results}),
            (walk, at) -> {_place_line_cells(f"{lines}[at]", result)},
            walk -> named_struct('above', walk.above, 'results', concat(done.results, walk.results))
        )).results"""
    has_no_spans = f"{lines}[stretch.top].cells IS NULL"
    return f"flatten(transform({row_groups}, stretch -> if({has_no_spans}, array(NULL), {group_results})))"


def _max_cell_count(lines: str) -> str:
    return f"coalesce(array_max(transform({lines}, line -> size(line.texts))), 0)"


def table_width(lines: str) -> str:
    """Compute the column count of the widest line without retaining the placed cells."""
    widths = _map_line_layouts(
        lines, _split_row_groups(lines), "array_max(cover.stop)", "bigint"
    )
    return f"greatest(array_max({widths}), {_max_cell_count(lines)})"


def _estimate_layout_cost(lines: str, row_groups: str) -> str:
    """Estimate an upper bound on the number of steps in `_map_line_layouts`."""
    max_height = (
        f"array_max(transform({row_groups}, stretch -> stretch.bottom - stretch.top))"
    )
    cost_per_cell = f"32 + widest / 16 + sqrt(coalesce({max_height}, 0)) / 4"
    return let_sql(
        f"(size(spanning) + n_copies * widest) * ({cost_per_cell})",
        spanning=f"flatten(filter({lines}.cells, cells -> cells IS NOT NULL))",
        n_copies="aggregate(spanning.below, 0D, (total, below) -> total + below)",
        widest=f"{_max_cell_count(lines)} + 1",
    )


def compute_line_layouts(lines: str) -> str:
    """Compute each line's layout, or return null if the cost would stall other pages."""
    within_budget = f"{_estimate_layout_cost(lines, 'stretches')} <= {_MAX_LAYOUT_COST}"
    layouts = _map_line_layouts(lines, "stretches", "cover", _PLACED_CELLS_TYPE)
    return let_sql(
        f"if({within_budget}, {layouts}, NULL)", stretches=_split_row_groups(lines)
    )


def table_shape(lines: str, layouts: str) -> str:
    """Build a struct of `placed` cells, `n_plain` (max width of span-free lines) and `n_cols`."""
    return let_sql(
        """named_struct(
            'placed', placed, 'n_plain', plain, 'n_cols', greatest(plain, array_max(placed.stop)))
        """,
        placed=f"flatten(filter({layouts}, cover -> cover IS NOT NULL))",
        plain=f"""coalesce(array_max(zip_with({lines}, {layouts},
            (line, cover) -> if(cover IS NULL, bigint(size(line.texts)), 0L))), 0L)""",
    )


def compute_compressed_edges(
    shape: str, header_lines: str, numbers_are_names: bool
) -> str:
    """Return each slot's first column followed by the column count, or null to skip compression.

    Compression is skipped if the header contains text resembling generated names, such as
    'Unnamed: 3' or 'Gls.1', because the names within a slot might then not be consecutive.
    """
    generated_name_pattern = r"Unnamed: |\.[0-9]+_*\z" + (
        r"|\A_*[0-9]+_*\z" if numbers_are_names else ""
    )
    boundaries = (
        f"concat({shape}.placed.start, {shape}.placed.stop, array({shape}.n_plain))"
    )
    padded_boundaries = f"""flatten(transform(array_distinct({boundaries}),
        corner -> sequence(corner, least(corner + {_UNCOMPRESSED_COLUMNS}L, {shape}.n_cols))))"""
    return f"""if(
        exists(flatten({header_lines}.texts), text -> text RLIKE r'{generated_name_pattern}'),
        NULL,
        sort_array(array_union(sequence(0L, {shape}.n_plain), {padded_boundaries})))"""


def select_edges_within_limits(
    shape: str, compressed_edges: str, n_lines: str, max_bytes: int
) -> str:
    """Return the slot edges, or null if the table exceeds `max_bytes` of text or the cost limit."""
    n_slots = f"coalesce(array_size({compressed_edges}) - 1L, {shape}.n_cols)"
    text_bytes = f"""aggregate({shape}.placed, {shape}.n_cols * (32D + {n_lines}),
        (total, cell) -> total + double(cell.stop - cell.start) * octet_length(cell.text))"""
    copy_bytes = (
        f"least(cell.stop - cell.start, {n_slots}) * (16D + octet_length(cell.text))"
    )
    cost = f"""aggregate({shape}.placed, 256D * ({n_slots} - {shape}.n_plain),
        (total, cell) -> total + {n_slots} + {copy_bytes})"""
    edges = f"cast(coalesce({compressed_edges}, sequence(0L, {shape}.n_cols)) AS array<int>)"
    return f"if({text_bytes} <= {max_bytes} AND {cost} <= {_MAX_LAYOUT_COST}, {edges}, NULL)"


def fill_line_slots(lines: str, layouts: str, edges: str) -> str:
    """Return each line's text per slot, or null without edges. Span-free lines are not padded."""
    text = "get(filter(cover, cell -> cell.start <= edge AND edge < cell.stop), 0).text"
    slot_texts = (
        f"transform(slice({edges}, 1, size({edges}) - 1), edge -> coalesce({text}, ''))"
    )
    fill_line = f"(line, cover) -> if(cover IS NULL, line.texts, {slot_texts})"
    return f"if({edges} IS NULL, NULL, zip_with({lines}, {layouts}, {fill_line}))"


def slot_width(slot: str, edges: str = "edges") -> str:
    """Return the number of columns in a slot; 1 for uncompressed grids and appended slots."""
    return f"coalesce(get({edges}, {slot} + 1) - get({edges}, {slot}), 1)"
