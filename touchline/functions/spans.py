"""Interpret raw HTML table cells: parse and validate spans, and detect header rows.

The functions return SQL fragments because Spark parses SQL much faster than it builds the same
nested lambdas through individual Column API calls.
"""

from touchline.functions.binding import let_sql

_INTEGER = r"r'(?U)\A\s*+([+-]?[0-9]++)\s*+\z'"
_LEADING_DIGITS = r"r'\A\s*+\+?([0-9]++)'"
# Browsers clamp colspan to this value.
_MAX_BROWSER_COLSPAN = 1000
# Column indexes are ints, so all spans beyond this width are equivalent.
_UNBOUNDED_COLSPAN = 2**32


def _parse_span(span: str, pattern: str) -> str:
    return f"coalesce(try_cast(regexp_extract({span}, {pattern}) AS double), 1)"


def _find_first_invalid_span(rows: str) -> str:
    span_attrs = """array(named_struct('name', 'colspan', 'value', span.colspan),
                    named_struct('name', 'rowspan', 'value', span.rowspan))"""
    return f"""get(filter(
        flatten(transform(flatten({rows}.spans), span -> {span_attrs})),
        span -> span.value != '' AND NOT span.value RLIKE {_INTEGER}
    ), 0)"""


def _build_line(row: str, remaining_rows: str, lenient: str) -> str:
    """Build a row's `texts` and, if it has spans, `cells` with their width and rows `below`."""
    width = f"""if({lenient},
        least(greatest({_parse_span("span.colspan", _LEADING_DIGITS)}, 1), {_MAX_BROWSER_COLSPAN}),
        least(greatest({_parse_span("span.colspan", _INTEGER)}, 0), {_UNBOUNDED_COLSPAN}))"""
    # `least` ignores nulls, so a rowspan of 0 extends to the end of its section.
    height = f"""if({lenient},
        nullif({_parse_span("span.rowspan", _LEADING_DIGITS)}, 0),
        greatest({_parse_span("span.rowspan", _INTEGER)}, 1))"""
    spanning_line = let_sql(
        """named_struct(
            'texts', filter(sized, cell -> cell.width > 0).text,
            'cells', if(exists(sized, cell -> cell.width != 1 OR cell.below > 0), sized, NULL))""",
        sized=f"""zip_with({row}.texts, {row}.spans, (text, span) -> named_struct(
            'text', text, 'width', bigint({width}), 'below', int(least({height} - 1, {remaining_rows}))
        ))""",
    )
    plain_line = f"named_struct('texts', {row}.texts, 'cells', NULL)"
    return f"if(size({row}.spans) = 0, {plain_line}, {spanning_line})"


def read_tables(raw_tables: str, as_browser: bool = False) -> str:
    """Convert scanner output into tables with `lines` ordered as header, body and footer rows.

    The header consists of the thead rows or, if there are none, the leading rows of only th cells.
    A table is `broken` if any span is neither empty nor an integer; `bad_span` holds the first one.
    In a valid table, a rowspan below 1 is treated as 1 and a colspan below 1 occupies no columns.
    For broken tables, or all tables if `as_browser` is set, spans are parsed from their leading
    digits, as in a browser. Spans never extend beyond their section.
    """
    remaining_rows = """CASE WHEN at < n_head THEN n_head WHEN at < size(parts.upper)
        THEN size(parts.upper) ELSE size(raw.rows) END - at - 1"""
    line = _build_line(
        "written",
        remaining_rows,
        "true" if as_browser else "parts.bad_span IS NOT NULL",
    )
    head, body, foot = (
        f"filter(raw.rows, written -> written.section = '{section}')"
        for section in ("thead", "tbody", "tfoot")
    )
    is_data = """written.section = 'tbody'
        AND (parts.upper[0].section = 'thead' OR array_contains(written.tags, 'td'))"""
    table = let_sql(
        f"""named_struct(
            'comment_pos', raw.comment_pos, 'table_pos', raw.table_pos,
            'comment_ids', raw.comment_ids, 'table_id', raw.table_id,
            'broken', parts.bad_span IS NOT NULL, 'bad_span', parts.bad_span,
            'repairs', {_add_span_repairs("raw") if as_browser else "raw.repairs"},
            'n_header_rows', n_head, 'n_body_rows', size(parts.upper) - n_head,
            'lines', transform(concat(parts.upper, {foot}), (written, at) -> {line}))""",
        parts=f"""named_struct(
            'upper', concat({head}, {body}), 'bad_span', {_find_first_invalid_span("raw.rows")})""",
        n_head=f"""int(array_position(
            concat(transform(parts.upper, written -> {is_data}), array(true)), true)) - 1""",
    )
    return f"transform({raw_tables}, raw -> {table})"


def _add_span_repairs(raw_table: str) -> str:
    """Add 'odd_span' to the scanner's repairs if any span value had to be coerced."""
    needs_coercion = rf"""NOT span.colspan RLIKE r'\A(?:[1-9][0-9]{{0,2}}|{_MAX_BROWSER_COLSPAN})\z'
        OR NOT span.rowspan RLIKE r'\A[1-9][0-9]*+\z'"""
    has_coerced_span = (
        f"exists(flatten({raw_table}.rows.spans), span -> {needs_coercion})"
    )
    return f"sort_array(concat({raw_table}.repairs, if({has_coerced_span}, array('odd_span'), array())))"
