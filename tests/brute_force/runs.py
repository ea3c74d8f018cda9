"""Reference implementations of the jobs that process league pages and team manifests."""

import re
from collections import namedtuple
from types import SimpleNamespace

from tests.brute_force.common import (
    index_cells_by_name,
    get_latest_matches,
    get_latest_players,
    parse_date,
    parse_decimal,
    group_by_key,
    is_player,
    is_repeated_header,
    parse_leading_int,
    build_typed_rows,
    whole,
)
from tests.brute_force.markup import tables_of, extract_team_links
from tests.brute_force.pages import (
    TABLE_SPECS,
    clean_table_rows,
    fetch_order,
    locate_table,
)

TEAM_COLUMNS = ("team", "team_id")
Line = namedtuple("Line", "team_seq page_id season team_name team_id url")
Standing = namedtuple(
    "Standing",
    "page_id row_pos comp_id season rk squad mp w d l gf ga gd pts pts_per_mp xg xga xgd per_90 "
    "attendance top_scorer goalkeeper notes team_id",
)
Match = namedtuple(
    "Match",
    "team_seq row_pos index date time comp week venue result gf ga opponent attendance "
    "team team_id",
)
Player = namedtuple(
    "Player",
    "team_seq row_pos index player nation pos age mp starts mins goals assists yellow red "
    "team team_id",
)


def get_latest_pages(pages):
    return {
        page.url: page
        for page in sorted(pages, key=fetch_order)
        if page.html is not None
    }


def deduplicate_by_url(entries):
    entries_desc = sorted(entries, key=lambda entry: -entry.team_seq)
    return {entry.url: entry for entry in entries_desc if entry.url is not None}


def run(tables, dataset, entries=None):
    pages = get_latest_pages(tables.team_pages)
    for entry in sorted(
        tables.team_manifest if entries is None else entries, key=lambda x: x.team_seq
    ):
        page = pages.get(entry.url)
        status, table = locate_table(page and page.html, *TABLE_SPECS[dataset])
        yield SimpleNamespace(
            line=entry,
            page=page,
            status=status,
            table=table,
            rows=clean_table_rows(table),
        )


def iter_run_rows(tables, dataset):
    for team in run(tables, dataset):
        for row_pos, row in team.rows:
            team_fields = team.line.team_name, team.line.team_id
            yield (team.line.team_seq, row_pos), team.table.names, row, team_fields


def failure_diagnosis(tables):
    fetched_urls = {page.url for page in tables.team_pages}
    for dataset in TABLE_SPECS:
        for team in (team for team in run(tables, dataset) if team.status != "ok"):
            entry, page = team.line, team.page
            findings = [
                (
                    (
                        "bad_span"
                        if t.broken
                        else "no_keyword" if t.comment_pos < 0 else "no_id"
                    ),
                    *(t.comment_pos, t.table_pos, t.id),
                    *(t.bad_spans or [(None, None)])[0],
                )
                for t in tables_of(page and page.html)
            ]
            causes = {
                "no_url": entry.url is None,
                "never_fetched": entry.url not in fetched_urls,
                "no_html": page is None,
                "empty_page": page and page.html == "",
                "no_table": True,
            }
            fallback_finding = (next(filter(causes.get, causes)), *[None] * 5)
            for position, finding in enumerate(findings or [fallback_finding]):
                yield entry.team_seq, dataset, position, entry.team_name, page and page.page_id, *finding


def team_cell_links(tables):
    for page in tables.league_pages:
        for position, (href, text, team_id) in enumerate(extract_team_links(page.html)):
            yield page.page_id, position, href, text, team_id, bool(team_id and text)


def league_team_ids(tables):
    for page in sorted(
        get_latest_pages(tables.league_pages).values(), key=lambda page: page.page_id
    ):
        cells = enumerate(extract_team_links(page.html))
        links = [
            (text, team_id, i) for i, (_, text, team_id) in cells if team_id and text
        ]
        for name, team_links in group_by_key(links, lambda link: link[0]).items():
            yield page.page_id, name, team_links[-1][1], team_links[0][2], len(
                {link[1] for link in team_links}
            )


def league_table_export(tables):
    team_ids = {
        (page_id, name): team_id
        for page_id, name, team_id, *_ in league_team_ids(tables)
    }
    keywords = ["Rk", "Squad", "Attendance", "Top Team Scorer", "Goalkeeper"]
    for page in get_latest_pages(tables.league_pages).values():
        _, table = locate_table(
            page.html, f"results{page.season}{page.comp_id}1_overall", keywords
        )
        for row_pos, row in clean_table_rows(table):
            record = index_cells_by_name(table.names, row)
            yield Standing(
                *(page.page_id, row_pos, page.comp_id, page.season),
                *(whole(record["Rk"]), record["Squad"]),
                *(whole(record[name]) for name in "MP W D L GF GA GD Pts".split()),
                *(
                    parse_decimal(record[name])
                    for name in "Pts/MP xG xGA xGD xGD/90".split()
                ),
                whole(record["Attendance"]),
                *(record[name] for name in ("Top Team Scorer", "Goalkeeper", "Notes")),
                team_ids.get((page.page_id, record["Squad"])),
            )


def team_manifest_export(tables):
    seasons = {page.page_id: page.season for page in tables.league_pages}
    for team_seq, (page_id, name, team_id, *_) in enumerate(league_team_ids(tables)):
        path = f"{team_id}/{seasons[page_id]}/{name.replace(' ', '-')}-Stats"
        url = f"https://stats.example.com/en/squads/{path}"
        yield Line(team_seq, page_id, seasons[page_id], name, team_id, url)


def all_matches_export(tables):
    for index, (key, names, row, team_fields) in enumerate(
        iter_run_rows(tables, "matches")
    ):
        record = index_cells_by_name(names, row)
        text_fields = [
            record[name]
            for name in "Date Time Comp Round Venue Result GF GA Opponent".split()
        ]
        yield Match(
            *key, index, *text_fields, whole(record["Attendance"]), *team_fields
        )


def all_players_export(tables):
    for index, (key, names, row, team_fields) in enumerate(
        iter_run_rows(tables, "players")
    ):
        values = [
            next(
                (
                    c
                    for n, c in zip(names, row)
                    if n == label or n.endswith(f"_{label}")
                ),
                None,
            )
            for label in "Player Nation Pos Age MP Starts Min Gls Ast CrdY CrdR".split()
        ]
        yield Player(*key, index, *values[:4], *map(whole, values[4:]), *team_fields)


def stacked(tables, dataset):
    rows = iter_run_rows(tables, dataset)
    return [
        (key, dict(zip([*names, *TEAM_COLUMNS], [*row, *team_fields])))
        for key, names, row, team_fields in rows
    ]


def build_typed_dataset(tables, dataset):
    keyed_rows = []
    for key, names, row, team_fields in iter_run_rows(tables, dataset):
        repeated_values = (a for a, b, c in zip(row, row[1:], row[2:]) if a == b == c)
        banner = next(
            (text for text in repeated_values if text and any(map(str.isalpha, text))),
            None,
        )
        cells = zip(
            [*names, *TEAM_COLUMNS],
            [*(None if cell == banner else cell for cell in row), *team_fields],
        )
        keyed_rows.append(((*key, banner, is_repeated_header(names, row)), dict(cells)))
    return build_typed_rows(keyed_rows)


def all_matches(tables):
    return build_typed_dataset(tables, "matches")


def all_players(tables):
    return build_typed_dataset(tables, "players")


def trial_match_run(tables):
    for m in all_matches_export(tables):
        if m.team_seq > min(entry.team_seq for entry in tables.team_manifest):
            break
        yield *m[
            :2
        ], m.date, m.comp, m.venue, m.result, m.gf, m.ga, m.opponent, m.team, m.team_id


def resume_match_run(tables):
    for m in all_matches_export(tables):
        yield *m[:2], m.date, m.comp, m.result, m.opponent, m.team, m.team_id


def run_status_report(tables):
    for dataset in TABLE_SPECS:
        for team in run(tables, dataset):
            outcome = (
                team.page and team.page.page_id,
                team.status,
                team.table and len(team.rows),
            )
            yield team.line.team_seq, dataset, team.line.team_name, *outcome


def run_totals(tables):
    for dataset in TABLE_SPECS:
        teams = list(run(tables, dataset))
        n_ok = sum(t.status == "ok" for t in teams)
        n_rows = sum(len(t.rows) for t in teams)
        team_names = {team.line.team_name for team in teams if team.rows} - {None}
        yield dataset, len(teams), n_ok, len(teams) - n_ok, n_rows, len(
            team_names
        ), n_ok > 0


def league_to_datasets_run(tables):
    standings = group_by_key(league_table_export(tables), lambda row: row.page_id)
    entries = list(team_manifest_export(tables))
    runs = [
        group_by_key(run(tables, dataset, entries), lambda t: t.line.page_id)
        for dataset in TABLE_SPECS
    ]
    for page in get_latest_pages(tables.league_pages).values():
        page_runs = [teams[page.page_id] for teams in runs]
        yield (
            *(
                page.page_id,
                page.comp_id,
                page.season,
                len(standings[page.page_id]),
                len(page_runs[0]),
            ),
            *(sum(team.status == "ok" for team in teams) for teams in page_runs),
            *(sum(len(team.rows) for team in teams) for teams in page_runs),
        )


def match_rule_comparison(tables):
    for team in run(tables, "matches"):
        _, table = locate_table(
            team.page and team.page.html, *TABLE_SPECS["matches"], salvage=True, how=all
        )
        if table is not team.table:
            effect = (
                "swapped" if table and team.table else "gained" if table else "lost"
            )
            row_counts = team.table and len(team.rows), table and len(
                clean_table_rows(table)
            )
            yield team.line.team_seq, team.line.team_name, team.page.page_id, effect, *row_counts


def get_valid_fetches(pages):
    page_tables = [
        (p, locate_table(p.html, *TABLE_SPECS["matches"])[1])
        for p in sorted(pages, key=fetch_order)
    ]
    return [(page, table) for page, table in page_tables if table]


def failed_team_worklist(tables):
    fetches = group_by_key(tables.team_pages, lambda page: page.url)
    for team in run(
        tables, "matches", deduplicate_by_url(tables.team_manifest).values()
    ):
        if team.status != "ok":
            entry = team.line
            valid_fetches = get_valid_fetches(fetches[team.line.url])
            history = len(fetches[entry.url]), (
                valid_fetches[-1][0].page_id if valid_fetches else None
            )
            yield entry.url, entry.team_seq, entry.team_name, entry.team_id, team.status, *history


def stream_match_ingest(tables):
    fetches = group_by_key(tables.team_pages, lambda page: page.url)
    for entry in tables.team_manifest:
        for page, table in get_valid_fetches(fetches[entry.url])[-1:]:
            for row_pos, row in clean_table_rows(table):
                record = index_cells_by_name(table.names, row)
                values = [
                    record[name] for name in "Date Comp Result GF GA Opponent".split()
                ]
                yield entry.team_seq, row_pos, page.page_id, *values, entry.team_name, entry.team_id


def match_log_upsert(tables):
    target = {}
    for key, r in get_latest_matches(tables).items():
        values = r.comp, r.venue, r.opponent, r.match_result, r.gf, r.ga, r.attendance
        target[key] = tuple(None if value == "nan" else value for value in values)
    source = {
        (m.team_id, parse_date(m.date)): (
            m.comp,
            m.venue,
            m.opponent,
            m.result,
            m.gf,
            m.ga,
            m.attendance,
        )
        for m in all_matches_export(tables)
        if m.team_id is not None and parse_date(m.date)
    }
    for key, values in (target | source).items():
        if key in source and key in target:
            yield *key, *values, "unchanged" if values == target[key] else "updated"
        else:
            yield *key, *values, "inserted" if key in source else "kept"


def player_season_refresh(tables):
    urls = {entry.team_seq: entry.url for entry in tables.team_manifest}
    new_rows = {}
    for row in all_players_export(tables):
        season_match = re.search("/([0-9]{4}-[0-9]{4})/", urls[row.team_seq])
        if season_match and row.team_id is not None and is_player(row.player):
            new_rows[season_match[1], row.team_id, row.player] = row
    refreshed_partitions = {key[:2] for key in new_rows}
    retained_rows = {
        key: row
        for key, row in get_latest_players(tables).items()
        if key[:2] not in refreshed_partitions
    }
    for origin, rows in (("fresh", new_rows), ("saved", retained_rows)):
        for key, row in rows.items():
            yield *key, row.mp, row.mins, row.goals, row.assists, origin


def manifest_merge(tables):
    target = deduplicate_by_url(tables.team_manifest)
    source = deduplicate_by_url(team_manifest_export(tables))
    for url, entry in target.items():
        new_entry = source.get(url, entry)
        is_unchanged = (new_entry.team_name, new_entry.team_id) == (
            entry.team_name,
            entry.team_id,
        )
        action = (
            "kept"
            if url not in source
            else "confirmed" if is_unchanged else "corrected"
        )
        yield url, entry.team_seq, new_entry.team_name, new_entry.team_id, action
    max_seq = max((entry.team_seq for entry in tables.team_manifest), default=-1)
    for team_seq, new_entry in enumerate(
        sorted(x for x in source.values() if x.url not in target), max_seq + 1
    ):
        yield new_entry.url, team_seq, new_entry.team_name, new_entry.team_id, "added"


def standings_validation(tables):
    for r in league_table_export(tables):
        has_rate = None not in (r.mp, r.pts, r.pts_per_mp) and r.mp > 0
        violations = {
            "rank": r.rk is None,
            "team_id": r.team_id is None,
            "played": None not in (r.mp, r.w, r.d, r.l) and r.mp != r.w + r.d + r.l,
            "goal_difference": None not in (r.gd, r.gf, r.ga) and r.gd != r.gf - r.ga,
            "points": None not in (r.pts, r.w, r.d) and r.pts != 3 * r.w + r.d,
            "points_per_match": has_rate and abs(r.pts_per_mp - r.pts / r.mp) > 0.0051,
        }
        yield from (
            (r.page_id, r.row_pos, name, r.squad)
            for name in violations
            if violations[name]
        )


def standings_reconciliation(tables):
    fetch_dates = {page.page_id: page.fetched_at.date() for page in tables.league_pages}
    matches_by_team_season = group_by_key(
        get_latest_matches(tables).values(), lambda m: (m.team_id, m.season)
    )
    for row in (row for row in league_table_export(tables) if row.team_id is not None):
        match_stats = [
            (
                1,
                parse_leading_int(m.gf),
                parse_leading_int(m.ga),
                {"W": 3, "D": 1, "L": 0}.get(m.match_result),
            )
            for m in matches_by_team_season[row.team_id, row.season]
            if (m.match_round or "").startswith("Matchweek ")
            and parse_date(m.match_date) < fetch_dates[row.page_id]
        ]
        diffs = [
            (
                None
                if reported is None
                else reported - sum(m[i] for m in match_stats if None not in m)
            )
            for i, reported in enumerate((row.mp, row.gf, row.ga, row.pts))
        ]
        yield row.page_id, row.row_pos, row.season, row.team_id, *diffs, diffs == [
            0
        ] * 4


def top_scorer_split(tables):
    for rows in group_by_key(
        league_table_export(tables), lambda row: row.page_id
    ).values():
        parse_results = [
            (row, re.fullmatch("(.+) - ([0-9]+)", row.top_scorer or "")) for row in rows
        ]
        parsed_rows = [(row, match) for row, match in parse_results if match]
        for row, match in parsed_rows:
            is_league_top_scorer = int(match[2]) == max(
                int(other[2]) for _, other in parsed_rows
            )
            scorer_fields = (
                int(match[2]),
                match[1].endswith("..."),
                is_league_top_scorer,
            )
            for position, name in enumerate(match[1].removesuffix("...").split(", ")):
                yield row.page_id, row.row_pos, position, row.season, row.squad, name, *scorer_fields
