"""Reference implementations of exports that preserve source columns or read other jobs' output."""

import csv
import io
from datetime import datetime
from types import SimpleNamespace

from tests.brute_force import files, runs
from tests.brute_force.common import (
    index_cells_by_name,
    parse_date,
    is_full_match,
    group_by_key,
    parse_leading_int,
)
from tests.brute_force.pages import TABLE_SPECS, clean_table_rows, locate_table


def team_page_csv(tables):
    pages = runs.get_latest_pages(tables.team_pages)
    for url in {page.url for page in tables.team_pages}:
        for dataset, spec in TABLE_SPECS.items():
            page = pages.get(url)
            status, table = locate_table(page and page.html, *spec)
            content = [None] * 3
            if table:
                rows = [row for _, row in clean_table_rows(table)]
                buffer = io.StringIO()
                csv.writer(buffer, lineterminator="\n").writerows([table.names, *rows])
                content = len(rows), len(table.names), buffer.getvalue()
            yield url, dataset, page and page.page_id, status, *content


def page_store_export(tables):
    def get_row_cells(team):
        return [{*zip(team.table.names, row)} for _, row in team.rows]

    def drop_null_cells(rows):
        return [{pair for pair in row if pair[1] is not None} for row in rows]

    initial_pages = [
        page for page in tables.team_pages if page.fetched_at < datetime(2025, 6, 1)
    ]
    initial_tables = SimpleNamespace(
        team_pages=initial_pages, team_manifest=tables.team_manifest
    )
    for dataset in TABLE_SPECS:
        for initial, final in zip(
            runs.run(initial_tables, dataset), runs.run(tables, dataset)
        ):
            old, new = drop_null_cells(get_row_cells(initial)), drop_null_cells(
                get_row_cells(final)
            )
            page_ids = [team.page and team.page.page_id for team in (initial, final)]
            counts = len(old), len(new), sum(row not in old for row in new)
            yield final.line.team_seq, dataset, *page_ids, final.status, *counts


def standings_all_columns(tables):
    team_ids = {
        (page_id, name): team_id
        for page_id, name, team_id, *_ in runs.league_team_ids(tables)
    }
    keywords = ["Rk", "Squad", "Attendance", "Top Team Scorer", "Goalkeeper"]
    column_positions = {}
    for page in sorted(
        runs.get_latest_pages(tables.league_pages).values(),
        key=lambda page: page.page_id,
    ):
        _, table = locate_table(
            page.html, f"results{page.season}{page.comp_id}1_overall", keywords
        )
        for row_pos, row in clean_table_rows(table):
            normalized_row = [
                cell[1:] if is_full_match(r"\+[0-9]+(\.[0-9]*)?", cell) else cell
                for cell in row
            ]
            cells = dict(zip(table.names, normalized_row))
            if "Squad" in cells:
                cells["team_id"] = team_ids.get((page.page_id, cells["Squad"]))
            for name, cell in cells.items():
                col_pos = column_positions.setdefault(name, len(column_positions))
                yield page.page_id, row_pos, col_pos, page.comp_id, page.season, name, cell


def match_archive_export(tables):
    headers = "team_id Date Comp Venue Opponent Result GF GA".split()
    cells_by_row = group_by_key(
        (c for c in files.stack_grids(tables) if c[0] == "matches"), lambda c: c[1]
    )
    archived_records = [
        ("grid", index_cells_by_name(*list(zip(*cells_by_row[row]))[3:]))
        for row in sorted(cells_by_row)
    ]
    file_records = sorted(
        files.records(tables, "matches"), key=lambda record: record[0]
    )
    archived_records += [("file", cells) for _, cells in file_records]
    rows = [
        (
            cells["team_id"],
            parse_date(cells["Date"]),
            *(cells[name] for name in headers[2:]),
            origin,
        )
        for origin, cells in archived_records
    ]
    rows += [(*row[:8], "history") for row in runs.match_log_upsert(tables)]
    for key, versions in group_by_key(rows, lambda row: row[:2]).items():
        *labels, result, goals_for, goals_against, origin = versions[-1][2:]
        goals = parse_leading_int(goals_for), parse_leading_int(goals_against)
        outcome = result if result in ("W", "D", "L") else None, *goals
        if None not in key:
            yield *key, *labels, *outcome, origin, len(versions)
