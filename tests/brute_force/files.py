"""Reference implementations of the jobs that read saved CSV files and raw grids."""

import csv
import io
from collections import Counter

from tests.brute_force.common import (
    MISSING_TOKENS,
    index_cells_by_name,
    infer_column_type,
    parse_date,
    is_full_match,
    group_by_key,
    is_repeated_header,
    suffix_duplicates,
    build_typed_rows,
    strip_thousands_separators,
)


def normalize_cells(cells, width):
    return [
        None if cell in MISSING_TOKENS else cell
        for cell in (cells + [None] * width)[:width]
    ]


def parse_files(tables, dataset=None):
    for file in sorted(tables.csv_files, key=lambda file: file.file_id):
        buffer = io.StringIO((file.csv_text or "").removeprefix("\ufeff"), newline="")
        lines = [line for line in csv.reader(buffer) if line]
        if lines and dataset in (None, file.dataset):
            names = suffix_duplicates(
                name or f"Unnamed: {i}" for i, name in enumerate(lines[0])
            )
            valid_rows = [
                (i, line) for i, line in enumerate(lines[1:]) if len(line) <= len(names)
            ]
            yield file.file_id, names, [
                (i, normalize_cells(line, len(names))) for i, line in valid_rows
            ]


def records(tables, dataset):
    for file_id, names, rows in parse_files(tables, dataset):
        for position, cells in rows:
            yield (file_id, position), index_cells_by_name(names, cells)


def csv_file_cells(tables):
    for file_id, names, rows in parse_files(tables):
        for position, cells in rows:
            yield from (
                (file_id, position, i, names[i], cell) for i, cell in enumerate(cells)
            )


def csv_column_types(tables):
    for file_id, names, rows in parse_files(tables):
        for i, name in enumerate(names):
            values = [cells[i] for _, cells in rows if cells[i] is not None]
            yield file_id, i, name, infer_column_type(name, values), len(values), len(
                rows
            ) - len(values)


def player_file_preview(tables):
    for file_id, names, rows in parse_files(tables, "players"):
        for i, name in enumerate(names):
            yield file_id, i, name, len(rows), *normalize_cells(
                [cells[i] for _, cells in rows], 5
            )


def injury_file_leagues(tables):
    counts = Counter(record["league"] for _, record in records(tables, "injuries"))
    return [
        (position, *league_count)
        for position, league_count in enumerate(counts.items())
    ]


def injury_file_scan(tables):
    files = parse_files(tables, "injuries")
    keyed_rows = [
        ((file_id, position, is_repeated_header(names, row)), dict(zip(names, row)))
        for file_id, names, rows in files
        for position, row in rows
    ]
    return build_typed_rows(keyed_rows)


def injury_file_load(tables):
    def parse_iso_or_dmy_date(text):
        return parse_date(text) or parse_date(
            text, "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"
        )

    for key, record in records(tables, "injuries"):
        names = "season league club player injury injured_on returned_on".split()
        *text_fields, raw_start, raw_end = [
            (record[name] or "").strip(" ") or None for name in names
        ]
        injured_on = parse_iso_or_dmy_date(raw_start)
        returned_on = parse_iso_or_dmy_date(raw_end)
        errors = {
            "no_player": not text_fields[3],
            "no_club": not text_fields[2],
            "bad_start": not injured_on,
            "bad_return": injured_on
            and raw_end
            and (not returned_on or returned_on < injured_on),
        }
        status = next((name for name in errors if errors[name]), "ok")
        days_out = (
            (returned_on - injured_on).days if status == "ok" and returned_on else None
        )
        yield *key, *text_fields, injured_on, returned_on, days_out, status


def match_file_load(tables):
    for key, record in records(tables, "matches"):
        xg = (
            float(record["xG"])
            if is_full_match(r"[0-9]+(\.[0-9]+)?", record["xG"])
            else None
        )
        attendance = record["Attendance"]
        attendance = (
            int(float(attendance))
            if is_full_match(r"[0-9]+(\.0)?", attendance)
            else None
        )
        text_fields = [record[name] for name in ("Comp", "Result", "GF", "Opponent")]
        yield *key, parse_date(record["Date"]), *text_fields, xg, attendance, record[
            "team"
        ], record["team_id"]


def manifest_file_read(tables):
    required_columns = ("team_name", "team_id", "url")
    seen_urls = set()
    accepted_records = [
        record
        for record in records(tables, "manifest")
        if set(required_columns) <= set(record[1])
    ]
    for team_seq, ((file_id, _), cells) in enumerate(accepted_records):
        name, team_id, url = (cells[column] for column in required_columns)
        errors = {
            "no_url": url is None,
            "no_name": name is None,
            "bad_id": not is_full_match("[0-9a-f]{8}", team_id),
            "id_not_in_url": f"/en/squads/{team_id}/" not in (url or ""),
            "repeated_url": url in seen_urls,
        }
        seen_urls.add(url)
        yield team_seq, file_id, name, team_id, url, next(
            (e for e in errors if errors[e]), None
        )


def standings_id_backfill(tables):
    entries = [record for _, record in records(tables, "manifest")]
    valid_entries = [
        record for record in entries if is_full_match("[0-9a-f]{8}", record["team_id"])
    ]
    team_ids = {
        record["team_name"]: record["team_id"]
        for record in valid_entries
        if record["team_name"] is not None
    }
    for key, record in records(tables, "standings"):
        existing_id = record["team_id"]
        lookup_id = team_ids.get(record["Squad"])
        yield *key, record["Squad"], existing_id or lookup_id, (
            "file" if existing_id else "lookup" if lookup_id else "none"
        )


def grid_rows(tables):
    def flatten_header(levels):
        joined = "_".join(level or "" for level in levels or [])
        return joined.strip("_") if len(levels or []) > 1 else joined

    for grid in sorted(tables.table_grids, key=lambda grid: grid.grid_id):
        names = suffix_duplicates(map(flatten_header, grid.header_levels or []))
        for row_pos, row in enumerate(grid.body_rows or []):
            cells = normalize_cells(row or [], len(names))
            if any(cells):
                yield grid, row_pos, names, [cell and cell.strip() for cell in cells]


def clean_grids(tables):
    for grid, row_pos, names, cells in grid_rows(tables):
        yield from (
            (grid.grid_id, row_pos, i, names[i], cell) for i, cell in enumerate(cells)
        )


def grid_column_types(tables):
    rows = grid_rows(tables)
    cells = [
        (grid.dataset, *named_cell)
        for grid, _, names, row in rows
        for named_cell in zip(names, row)
    ]
    for (dataset, name), column_cells in group_by_key(
        cells, lambda cell: cell[:2]
    ).items():
        values = [
            strip_thousands_separators(cell)
            for *_, cell in column_cells
            if cell is not None
        ]
        dtype = infer_column_type(name, values)
        numbers = list(map(float, values)) if dtype in ("bigint", "double") else [None]
        yield dataset, name, dtype, len(values), len(column_cells) - len(values), min(
            numbers
        ), max(numbers)


def stack_grids(tables):
    for dataset, dataset_rows in group_by_key(
        grid_rows(tables), lambda row: row[0].dataset
    ).items():
        rows = [
            dict(zip([*names, "team", "team_id"], [*cells, grid.team, grid.team_id]))
            for grid, _, names, cells in dataset_rows
        ]
        columns = list(dict.fromkeys(name for row in rows for name in row))
        for index, row in enumerate(rows):
            yield from (
                (dataset, index, i, name, row.get(name))
                for i, name in enumerate(columns)
            )
