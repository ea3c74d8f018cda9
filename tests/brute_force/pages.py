"""Reference implementations of the reports on individual team pages."""

from itertools import pairwise

from tests.brute_force.common import (
    MISSING_TOKENS,
    index_cells_by_name,
    parse_date,
    group_by_key,
    strip_thousands_separators,
)
from tests.brute_force.markup import comments, tables_of

TABLE_SPECS = {
    "matches": ("matchlogs_for", ["Date", "Comp", "Round", "Venue", "Result"]),
    "players": ("stats_standard", ["Player", "Nation", "Pos", "Age", "Starts"]),
}


def fetch_order(page):
    return page.fetched_at, page.page_id


def find_table_by_keywords(candidates, words, how=any):
    for table in candidates:
        cells = [cell for level in table.levels for cell in level]
        if table.comment_pos < 0 and how(
            any(word in cell for cell in cells) for word in words
        ):
            return table
    return None


def locate_table(html, table_id, words, salvage=False, how=any):
    candidates = [table for table in tables_of(html) if salvage or not table.broken]
    id_match = next(
        (table for table in candidates if f'id="{table_id}"' in table.comment), None
    )
    table = id_match or find_table_by_keywords(candidates, words, how)
    if table or html is None:
        return "ok" if table else "page_missing", table
    return (
        "parse_error" if any(t.broken for t in tables_of(html)) else "table_not_found"
    ), None


def clean_table_rows(table):
    """Return (position, cleaned cells) for each row with at least one non-null value."""
    rows = table.rows if table else []
    rows = [
        [
            None if cell in MISSING_TOKENS else strip_thousands_separators(cell)
            for cell in row
        ]
        for row in rows
    ]
    return [(position, row) for position, row in enumerate(rows) if any(row)]


def iter_cleaned_cells(table):
    for row_pos, row in clean_table_rows(table):
        for col_pos, cell in enumerate(row):
            yield row_pos, col_pos, table.sections[row_pos], table.names[col_pos], cell


def iter_page_tables(tables):
    for page in tables.team_pages:
        for table in tables_of(page.html):
            yield (page.page_id, table.comment_pos, table.table_pos), table


def page_comments(tables):
    for source in ("team_pages", "pages"):
        for page in getattr(tables, source):
            for position, text in enumerate(comments(page.html)):
                yield source, page.page_id, position, text, "<table" in text.lower()


def table_catalog(tables):
    for key, table in iter_page_tables(tables):
        shape = table.n_header_rows, len(table.rows), len(table.names)
        yield *key, table.id, table.broken, *([None] * 3 if table.broken else shape)


def table_cells(tables):
    for key, table in iter_page_tables(tables):
        for row_pos, row in enumerate([] if table.broken else table.rows):
            for col_pos, cell in enumerate(row):
                yield *key, row_pos, col_pos, table.sections[row_pos], cell


def table_headers(tables):
    for key, table in iter_page_tables(tables):
        for col_pos, name in enumerate([] if table.broken else table.names):
            yield *key, col_pos, len(table.levels), name


def locate_tables(tables):
    for page in tables.team_pages:
        for dataset, spec in TABLE_SPECS.items():
            status, table = locate_table(page.html, *spec)
            location = table and (
                "header" if table.comment_pos < 0 else "comment",
                table.comment_pos,
                table.table_pos,
            )
            yield page.page_id, dataset, status, *(location or [None] * 3)


def page_match_logs(tables):
    for page in tables.team_pages:
        _, table = locate_table(page.html, *TABLE_SPECS["matches"])
        for row_pos, col_pos, _, name, cell in iter_cleaned_cells(table):
            yield page.page_id, row_pos, col_pos, name, cell


def page_player_stats(tables):
    for page in tables.team_pages:
        for cell in iter_cleaned_cells(
            locate_table(page.html, *TABLE_SPECS["players"])[1]
        ):
            yield page.page_id, *cell


def header_keyword_audit(tables):
    extra_keywords = {"matches": ["Time", "Opponent"], "players": ["MP", "Min"]}
    for page in (page for page in tables.team_pages if page.html is not None):
        candidates = [table for table in tables_of(page.html) if not table.broken]
        for dataset, (_, keywords) in TABLE_SPECS.items():
            rules = (
                (keywords, any),
                (keywords, all),
                (keywords + extra_keywords[dataset], any),
            )
            selected_tables = [
                find_table_by_keywords(candidates, *rule) for rule in rules
            ]
            any_pos, all_pos, extended_pos = (
                selected and selected.table_pos for selected in selected_tables
            )
            yield page.page_id, dataset, any_pos, all_pos, extended_pos, any_pos not in (
                None,
                all_pos,
            )


def header_drift(tables):
    for dataset, spec in TABLE_SPECS.items():
        page_tables = [
            (p, table)
            for p in tables.team_pages
            if (table := locate_table(p.html, *spec)[1])
        ]
        columns = [
            (name, i, page)
            for page, table in page_tables
            for i, name in enumerate(table.names)
        ]
        for name, occurrences in group_by_key(
            columns, lambda column: column[0]
        ).items():
            _, positions, pages = zip(*occurrences)
            n_pages = len({p.page_id for p in pages})
            fetch_times = [p.fetched_at for p in pages]
            counts = n_pages, len({p.url for p in pages}), n_pages / len(page_tables)
            yield dataset, name, *counts, min(fetch_times), max(fetch_times), min(
                positions
            ), max(positions)


def match_page_changes(tables):
    def index_matches_by_date(table):
        rows = [
            index_cells_by_name(table.names, row) for _, row in clean_table_rows(table)
        ]
        return {
            parse_date(r["Date"]): [r[c] for c in ("Result", "Opponent", "GF", "GA")]
            for r in rows
        }

    for url, pages in group_by_key(
        sorted(tables.team_pages, key=fetch_order), lambda p: p.url
    ).items():
        page_tables = [
            (p.page_id, locate_table(p.html, *TABLE_SPECS["matches"])[1]) for p in pages
        ]
        versions = [
            (page_id, index_matches_by_date(table))
            for page_id, table in page_tables
            if table
        ]
        for (previous_id, before), (page_id, after) in pairwise(versions):
            for match_date in {*before, *after} - {None}:
                old = before.get(match_date)
                new = after.get(match_date)
                if old != new:
                    change_type = (
                        "changed" if old and new else "added" if new else "removed"
                    )
                    yield page_id, match_date, url, previous_id, change_type, old and old[
                        0
                    ], new and new[
                        0
                    ]


def broken_markup_recovery(tables):
    for source in ("team_pages", "raw_pages"):
        for page in getattr(tables, source):
            parsed_tables = tables_of(page.html, as_browser=True)
            for table in (
                table
                for table in parsed_tables
                if table.broken or source == "raw_pages"
            ):
                header = "\n".join(cell for level in table.levels for cell in level)
                matching_datasets = [
                    name
                    for name in TABLE_SPECS
                    if all(word in header for word in TABLE_SPECS[name][1])
                ]
                location = source, page.page_id, table.comment_pos, table.table_pos
                for row_pos, col_pos, _, name, cell in iter_cleaned_cells(table):
                    yield *location, row_pos, col_pos, next(
                        iter(matching_datasets), None
                    ), name, cell
