"""Small input tables that cover edge cases and malformed data.

All clubs, players and pages are synthetic, and their defects are deliberate. Values are sampled
from short lists so that duplicates, ties, nulls and near-duplicates occur in every combination.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_html_table

TEAMS = [
    ("Alder Town", "00123456"),
    ("Étoile Birch", "1234567d"),
    ("St Cedar's", "12345e12"),
    ("Dale & District", "abcdef01"),
    ("Elm", "ffffffff"),
]
NAMES, IDS = (list(values) for values in zip(*TEAMS))
PLAYERS = ["Ana Løw", "Ana Lów", "ana low ", "Bo", "B"]
PLAYERS += ["Cy D'Été-Ra", "Cy D'Ete-Ro", "Dee Quill", ""]
SEASONS = ["2022-2023", "2023-2024", "2024-2025"]
VALID_DATES = [
    str(date(2023, 5, 20) + timedelta(days))
    for days in (0, 3, 7, 14, 28, 29, 42, 43, 50, 400)
]
INVALID_DATES = [
    "2023-02-30",
    "20/05/2023",
    "2023-5-20",
    "2023-05-20\n",
    "0000-01-01",
    "Date",
    "nan",
]
GOALS = ["0", "1", "1", "2", "2", "3", "1 (4)", "10", "nan", " 1", "(3)", None]


def build_team_url(name: str, team_id: str, season: str = "2024-2025") -> str:
    return f"https://stats.example.com/en/squads/{team_id}/{season}/{name.replace(' ', '-')}-Stats"


URLS = [build_team_url(*team) for team in TEAMS]


def write(folder: Path, empty: bool = False, seed: int = 7) -> None:
    generators = (
        league_pages,
        team_pages,
        raw_pages,
        pages,
        team_manifest,
        match_logs,
        player_seasons,
        injuries,
        csv_files,
        table_grids,
    )
    for generator in generators:
        rows = [] if empty else generator(random.Random(seed))
        pq.write_table(
            make_arrow_table(generator.__name__, rows),
            folder / f"{generator.__name__}.parquet",
        )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp around the daylight saving time gap in the session time zone."""
    minutes = rng.choice([0, 0, 30, 60, 61, 91, 125, 600, -43200, -43201, -90000])
    return datetime(2024, 10, 6, 1, 45) + timedelta(minutes=minutes)


def _random_html_table(
    rng: random.Random, columns: dict[str, list], attributes: str = ""
) -> str:
    names = [name for name in columns if rng.random() < 0.9]
    if rng.random() < 0.3:
        rng.shuffle(names)
    rows = [
        [rng.choice(columns[name]) or "" for name in names]
        for _ in range(rng.randrange(7))
    ]
    rows += rng.sample(
        [["N/A", "&nbsp;"], names, ["x"] * (len(names) + 1)], rng.randrange(3)
    )
    return make_html_table(
        [name.rstrip("*") for name in names], *rows, attributes=attributes
    )


def _corrupt_table(rng: random.Random, table_html: str) -> str:
    replacement = rng.choice(
        [("", "")] * 8
        + [
            ("</td>", ""),
            ("</tr>", ""),
            ("td>", "TD>"),
            ("<thead>", ""),
            ("<tbody>", "<tfoot>"),
            ("<td>W", '<td colspan="all">W'),
            ("<td>1<", '<td rowspan="2px">1<'),
            ("<td>2<", "<td colspan=2 rowspan=3>2<"),
            ("<td>L", '<td style="color:red; display: none">L'),
            ("</td>", "&nbsp;\n<span style='display:none'>9</span></td>"),
            (
                "<thead>",
                '<thead><tr><th colspan="3"></th><th colspan="5">Top_</th></tr>',
            ),
            ("<thead>", "<thead><tr><th> </th></tr>"),
        ]
    )
    return table_html.replace(*replacement)


def _random_table_fragment(
    rng: random.Random, columns: dict[str, list], table_id: str
) -> str:
    id_attribute = rng.choice(
        ['id="{}"'] * 4 + ['data-id="{}"', "id='{}'", 'id="{}_9"']
    ).format(table_id)
    table_html = _corrupt_table(rng, _random_html_table(rng, columns, id_attribute))
    return rng.choice(["{}", "{}", "<!--\n<div>{}</div>\n-->"]).format(table_html)


_DECOY_MARKUP = [
    "",
    "<!-- slot --><!-- slot -->",
    "<script>x = '<!-- <table id=\"matchlogs_for\"><tr><th>Date</th></tr></table> -->'</script>",
    '<a title="<!-- no comment -->">x</a><STYLE>/* <!-- */</STYLE>',
    '<!-- <div id="matchlogs_for">Loading</div> -->',
    '<table style="display:none"><tr><th>Date</th></tr></table><table><tr><td> </td></tr></table>',
    (
        "<table><tr><td>Out<table><tr><td>in</td></tr>\n"
        "<tr><td>ner</td></tr></table></td></tr></table>"
    ),
    "<table><tr><th>Info<th><tr><td colspan=x>Ground<td>Old<br>Park</table>",
    "<table><caption>Only a caption</caption></table>",
]


def team_pages(rng: random.Random) -> list[tuple]:
    match_columns = {
        "Date": VALID_DATES[:4] + INVALID_DATES[:2],
        "Time": ["15:00", None],
        "Comp": ["League", "Cup &amp; Shield"],
        "Round": ["Matchweek 1"],
        "Venue": ["Home", "Away"],
        "Result": ["W", "L", None],
        "GF": GOALS,
        "GA": GOALS,
        "Opponent": ['<a href="/x">St Cedar&#x27;s</a>', "Elm", "Two  \t spaces"],
        "Poss": ["51", "nan"],
        "Attendance": ["1,234", "+7", "12.5", "1,2x", None, "9" * 25],
        "Team": ["own"],
        "team": ["overwritten"],
    }
    player_columns = {
        "Player": [*PLAYERS, "Squad Total"],
        "Nation": ["xa XAN", None],
        "Pos": ["GK", "DF,MF"],
        "Age": ["27-123"],
        "MP": ["2"],
        "Min": ["1,080", "x"],
        "Gls": ["1", "2"],
        "Gls*": ["0.50"],
        "CrdY": ["0"],
    }

    def make_page() -> str:
        tables = [
            _random_table_fragment(rng, player_columns, "stats_standard"),
            _random_table_fragment(rng, match_columns, "matchlogs_for"),
        ]
        html = rng.choice(_DECOY_MARKUP) + "".join(tables[rng.random() < 0.15 :])
        return html.removesuffix("</tbody></table>") if rng.random() < 0.2 else html

    failed_responses = [None, "", "<p>Slow down</p>", "<TABLE"]
    urls = URLS + [f"{URLS[0]}/{n}" for n in range(12)]
    fetches = [
        (rng.choice(urls[:1] * 8 + urls), _random_timestamp(rng), make_page())
        for _ in range(70)
    ]
    fetches += [
        (rng.choice(urls), _random_timestamp(rng), html)
        for html in failed_responses * 2
    ]
    fetches += [
        ("only-null", _random_timestamp(rng), None),
        ("old", datetime(2020, 1, 1), make_page()),
    ]
    valid_html = make_html_table(
        ["Date", "Result", "Player"], [VALID_DATES[0], "W", "Bo"]
    )
    fetches.append((URLS[0], datetime(2024, 10, 6, 11, 45), valid_html))
    fetches += [
        (url, _random_timestamp(rng), html) for url, html in _INVALID_PAGES.items()
    ]
    return [(page_id - 3, *fetch) for page_id, fetch in enumerate(fetches)]


_INVALID_PAGES = {
    "blank": "",
    "blocked": "<title>Slow &amp; steady</title><p>Come back later",
    "bad-spans": (
        "<table id=a><tr><th>Date<tr><td rowspan=' 2&#59;' colspan=''>x<td colspan=y></table>"
        "<table><tr><th>Other</table><!-- <table><tr><td rowspan=a colspan=' '>x</table> -->"
        "<!-- <table id=b><tr><th>Player</table> -->"
    ),
    "small-spans": (
        "<table><tr><th>Date<th colspan=0>Player<th colspan=''>Comp<th colspan=' +2'>GF"
        "<tr><td rowspan=0>a<td colspan=-2>b<td rowspan=-1>c<tr><td>d<td colspan=30>e"
    ),
}
_RAW_MARKUP_FAULTS = [
    ("<td>b</td>", "<td><b><i>b</b>c</i></td>"),
    ("<td>b</td>", "<td><span><b>b</td><td></b></span>c</td>"),
    ("<td>b</td>", "<td></div>b</td></td>"),
    ("b</td>", "b</th>c"),
    ("b</td>", "b</td>stray"),
    ("</td></tr>", "</tr></td>"),
    ("</tr>\n<tr>", "</tr><p>stray</p>"),
    ("</tr>\n<tr>", "</tr><div><tr>"),
    ("</table>", ""),
    *(
        ("<td>b", f'<td colspan="{n}">b')
        for n in ("", 0, -2, "two", " 2;", "+2 cols", 2.0, 5000)
    ),
    *(("<td>b", f'<td rowspan="{n}">b') for n in ("", 0, 2, 99)),
]


def raw_pages(rng: random.Random) -> list[tuple]:
    headers = [
        ["Date", "Comp", "Round", "Venue", "Result"],
        ["Player Nation", "Pos Age Starts"],
    ]

    def make_page(page_index: int) -> str:
        rows = [["a", "b", "1,200"], ["N/A"], [], ["c", "d", "b"]]
        replacements = _RAW_MARKUP_FAULTS[
            page_index % len(_RAW_MARKUP_FAULTS)
        ], rng.choice(_RAW_MARKUP_FAULTS)
        tables = [
            make_html_table(rng.choice([*headers, ["Date"]]), *rows).replace(*pair)
            for pair in replacements
        ]
        html = "".join(map(rng.choice(["{}", "<!-- {} -->"]).format, tables))
        return html[: -rng.randrange(4, 90)] if rng.random() < 0.3 else html

    html_pages = [
        *map(make_page, range(60)),
        None,
        "",
        "<p>Slow down",
        "<table><tr><td>a<td class='cut",
    ]
    return [
        (page_id, "raw", _random_timestamp(rng), html)
        for page_id, html in enumerate(html_pages)
    ]


def pages(rng: random.Random) -> list[tuple]:
    edge_cases = [
        None,
        "<!--a--><!-- <TaBlE --><!-- never closed",
        "a < b <!---->&amp;<!--&lt;-->",
    ]
    html_pages = _DECOY_MARKUP + edge_cases
    return [(page_id, None, html) for page_id, html in enumerate(html_pages)]


def league_pages(rng: random.Random) -> list[tuple]:
    def make_squad_cell() -> str:
        name = rng.choice(NAMES).replace("&", "&amp;")
        correct_id = dict(TEAMS)[name.replace("&amp;", "&")]
        team_id = rng.choice([correct_id] * 5 + ["ABCDEF01", "0badc0de"])
        link = f'<a href="/en/squads/{team_id}/?a&amp;b">'
        content = rng.choice(
            [f"<img src=x> {link}{name}</a>"] * 5
            + [
                name,
                f"{link}<img></a>{link}{name}</a>",
                f'<a href="/x">x</a>{link} A <b>B</b></a>',
            ]
        )
        return f"\0{content}"

    def make_page(comp_id: str, season: str) -> str:
        columns = {
            "Rk": ["1", "2", None],
            "Squad": [make_squad_cell() for _ in range(6)],
            **{
                name: ["0", "1", "1", "3"]
                for name in ("MP", "W", "D", "L", "GF", "GA", "Pts")
            },
            "GD": ["+2", "-1", "0"],
            "Pts/MP": ["1.00", "0.33", "3", "1d"],
            "xGD/90": ["-0.5", "+.5"],
            "Attendance": ["60,324"],
            "Top Team Scorer": [
                "A - 9",
                "A-B, C D'É - 9",
                "A, B... - 4",
                "A - B - 3",
                "A -",
                None,
            ],
            "Notes": ['Says "up", twice', None],
        }
        table_html = _random_table_fragment(
            rng, columns, f"results{season}{comp_id}1_overall"
        )
        table_html = table_html.replace(">\0", ' data-stat="team">')
        return rng.choice(_DECOY_MARKUP) + table_html

    leagues = [(str(comp_id), season) for comp_id in range(6) for season in SEASONS[1:]]
    fetches = [
        (*league, _random_timestamp(rng), make_page(*league)) for league in leagues * 2
    ]
    fetches += [
        ("8", SEASONS[0], _random_timestamp(rng), None),
        ("9", SEASONS[0], _random_timestamp(rng), ""),
    ]
    link_only_html = (
        f'<table><tr><td data-stat="team"><a href="/en/squads/{IDS[0]}/">{NAMES[0]}</a>'
    )
    fetches.append(("10", SEASONS[2], _random_timestamp(rng), link_only_html))
    return [
        (i, f"league/{fetch[0]}/{fetch[1]}", *fetch) for i, fetch in enumerate(fetches)
    ]


def team_manifest(rng: random.Random) -> list[tuple]:
    entries = [(*team, url) for team, url in zip(TEAMS[:4], URLS)]
    entries += [
        (f"Side {n % 9}", f"0000000{n % 9}", f"{URLS[0]}/{n}") for n in range(11)
    ]
    entries += [
        entries[0],
        (" Alder Town ", "0000aaaa", URLS[0]),
        (None, None, URLS[1]),
        ("", "ABCDEF01", URLS[3].upper()),
        ("Nowhere", "0000bbbb", None),
        ("Elm", "0000bbbb", "only-null"),
        ("Old", "0000cccc", "old"),
        *((url.title(), "0000dddd", url) for url in _INVALID_PAGES),
    ]
    rows = [(3 * i - 2, *entry) for i, entry in enumerate(entries)]
    return rng.sample(rows, len(rows))


def match_logs(rng: random.Random) -> list[dict]:
    def make_row(row_id: int) -> dict:
        same_name_team = rng.choice(NAMES), f"0000000{row_id % 9}"
        team, team_id = rng.choice(TEAMS[:1] * 4 + TEAMS + [same_name_team] * 9)
        return {
            "row_id": row_id,
            "saved_at": _random_timestamp(rng)
            + timedelta(microseconds=rng.choice([0, 0, 1])),
            "season": rng.choice(SEASONS * 3 + ["", "nan"]),
            "team": rng.choice([team] * 12 + [None, f" {team}"]),
            "team_id": rng.choice([team_id] * 20 + [None, team_id.upper()]),
            "match_date": rng.choice(VALID_DATES * 6 + INVALID_DATES + [None]),
            "comp": rng.choice(["League"] * 5 + ["Cup", "nan", "unknown", None]),
            "match_round": rng.choice(
                [f"Matchweek {week}" for week in (1, 1, 2, 2, "02", 7, 100, "x")]
                + ["Final", None]
            ),
            "venue": rng.choice(["Home", "Home", "Away", "Neutral", "home", None]),
            "match_result": rng.choice([*"WWWDDDLLL", "w", "nan", None]),
            "gf": rng.choice(GOALS),
            "ga": rng.choice(GOALS),
            "opponent": rng.choice(NAMES * 2 + ["Alder T.", "nan", None]),
            "xg": rng.choice([0.1, 1e-7, 12345678.9, None]),
            "xga": [0.5, 2.25, float("nan"), None][row_id % 4],
            "attendance": rng.choice([0, 1234, None]),
            "notes": rng.choice(
                [None, "", "N/A", ' a "b", \\"c\\', "l1\r\nl2\nl3\r", "#→", '"\0', " "]
            ),
        }

    return [make_row(row_id) for row_id in rng.sample(range(-50, 2000), 500)]


def player_seasons(rng: random.Random) -> list[dict]:
    def make_row(row_id: int) -> dict:
        team, team_id = rng.choice(TEAMS[:1] * 3 + TEAMS)
        season = rng.choice(SEASONS * 4 + ["unknown"])
        age = 25 + (SEASONS.index(season) if season in SEASONS else 0)
        extra_players = [f"Extra {letter * 4}" for letter in "abcdefgh"]
        return {
            "row_id": row_id,
            "saved_at": datetime(2025, 1, rng.choice([1, 2, 2, 2])),
            "season": season,
            "team": rng.choice([team] * 9 + [None, team.upper()]),
            "team_id": rng.choice([team_id] * 20 + [None]),
            "player": rng.choice(
                PLAYERS
                + extra_players
                + ["Squad Total"] * 2
                + ["Opponent Total", "Player", None]
            ),
            "nation": rng.choice(["xa XAN"] * 4 + ["unknown", None]),
            "pos": rng.choice(["DF", "DF", "DF,MF", "GK", "", None]),
            "age": rng.choice([f"{age}", f"{age}.0", f"{age}-123", "19", "Age", None]),
            "mp": rng.choice([3, None]),
            "mins": rng.choice([None, -5, 0, 449, 450, 900, 900, 1800, 2000]),
            **{
                metric: rng.choice([0, 1, 2, 2, 4, 7, 9, None])
                for metric in ("goals", "assists", "yellow_cards", "red_cards")
            },
        }

    return [make_row(row_id) for row_id in rng.sample(range(2000), 500)]


def injuries(rng: random.Random) -> list[dict]:
    sunday_night = datetime(2024, 9, 29, 23)
    start_dates = [date.fromisoformat(day) for day in VALID_DATES] * 2
    start_dates += [
        date(2020, 6, 25),
        date(2025, 6, 29),
        date(2025, 6, 30),
        date(2025, 7, 2),
    ]

    def make_row(report_id: int) -> dict:
        start_date = rng.choice(start_dates)
        return_dates = [
            start_date + timedelta(days) for days in (-2, 0, 1, 3, 4, 7, 28, 29)
        ]
        return {
            "report_id": report_id,
            "reported_at": sunday_night
            + timedelta(hours=rng.choice([0, 1, 170, 673, 900])),
            "season": rng.choice(SEASONS * 3 + [" 2023-2024", "", "v2", None]),
            "league": rng.choice(
                ["League"] * 3 + [" LEAGUE ", "Cup", "\tCup", " ", None]
            ),
            "club": rng.choice(
                NAMES[:1] * 5 + NAMES + ["ETOILE BIRCH", "Elm FC", None]
            ),
            "player": rng.choice(
                PLAYERS + ["Ana Lo\u0301w", "Dee Qiull", "D. Quill", "Extra aabb", None]
            ),
            "pos": rng.choice(["Defender", "defender ", "", None]),
            "age": rng.choice([22, 23, 29, 30, None]),
            "injury": rng.choice(["Knock", " knock", "Tear, deep", "", None]),
            "injured_on": rng.choice([start_date] * 20 + [None]),
            "returned_on": rng.choice(
                return_dates * 2 + [None, date(2099, 12, 31), date(2025, 6, 30)]
            ),
        }

    rows = [make_row(report_id) for report_id in rng.sample(range(2000), 400)]
    return rows + rows[:30] + rows[:1] * 100


def csv_files(rng: random.Random) -> list[tuple]:
    dates = [*VALID_DATES[:3], "21/05/2023", " 2023-05-22 ", "31/02/2023", "?", "", " "]
    columns_by_dataset = {
        "manifest": {
            "team_name": [*NAMES, ""],
            "team_id": [*IDS, "ABC", ""],
            "url": [*URLS, "nan"],
        },
        "standings": {
            "Rk": ["1", "+2"],
            "Squad": [*NAMES, " Elm", ""],
            "team_id": ["", "", "007"],
        },
        "matches": {
            "Date": VALID_DATES[:2] + INVALID_DATES[:3],
            "Comp": ['"Cup, ""big""\r\nfinal"', "League"],
            "GF": ["1", "1 (4)"],
            "xG": ["1", "0.5", ".5", "1e3", "-1.5"],
            "Attendance": ["4210.0", "4210", '"4,210"', "4210.5"],
            "Team": ["True", "FALSE"],
            "team": ['a"b', '"a"b', "back\\", '"nan"', '""'],
            "team_id": IDS,
        },
        "players": {
            "Player": PLAYERS,
            "": ["0"],
            "Gls": ["1", "N/A"],
            "Gls*": ["0.5", "9" * 19],
        },
        "injuries": {
            "league": ["League", "league", " League", "NULL"],
            "club": ["Elm", "Elm", " Elm ", " "],
            "player": ["Bo", "Bo", "Bo", ""],
            "injured_on": dates,
            "returned_on": dates,
        },
    }

    def make_csv(columns: dict[str, list]) -> str:
        names = rng.sample(list(columns), len(columns) - (rng.random() < 0.25))
        header = ",".join(name.rstrip("*") for name in names)
        rows = [
            [rng.choice(columns[name]) for name in names]
            for _ in range(rng.randrange(12))
        ]
        lines = [",".join(row) for row in rows]
        lines += rng.sample(
            [header, "", "short", '""', "," * len(names)], rng.randrange(3)
        )
        rng.shuffle(lines)
        newline = rng.choice(["\n", "\r\n"])
        suffix = rng.choice(
            ["", newline, newline * 2, f'{newline}"never closed,{newline}x']
        )
        return (
            rng.choice(["", "", "\ufeff", newline])
            + newline.join([header, *lines])
            + suffix
        )

    files = [
        (dataset, make_csv(columns))
        for dataset, columns in columns_by_dataset.items()
        for _ in range(6)
    ]
    edge_cases = (None, "", "\ufeff\n", "a,b", "a\n1,2")
    files += [
        (dataset, content) for dataset in columns_by_dataset for content in edge_cases
    ]
    rng.shuffle(files)
    return [
        (i * 2, "x.csv", dataset, _random_timestamp(rng), content)
        for i, (dataset, content) in enumerate(files)
    ]


def table_grids(rng: random.Random) -> list[tuple]:
    columns = [
        (["Gls"], ["1", "\t2\u00a0", "1,000", None]),
        (["Gls"], ["0.5", "1e3", "N/A"]),
        (["", "Player"], ["Bo", " N/A ", "\u2003", ""]),
        (["_Top", "Min_"], ["90", "x"]),
        ([None, "Live"], ["True", "false"]),
        (["_lone_"], [None]),
        ([None], ["a"]),
        (["team"], ["own"]),
        (["Team"], ["kept"]),
        (["team_id"], ["007"]),
    ]

    def make_grid() -> tuple:
        sampled_columns = [column for column in columns if rng.random() < 0.6]
        rows = [
            [rng.choice(values) for _, values in sampled_columns]
            for _ in range(rng.randrange(4))
        ]
        malformed_rows = [
            [],
            None,
            ["nan"],
            [None] * len(sampled_columns) + ["beyond"],
            *(row[:2] for row in rows),
        ]
        return [levels for levels, _ in sampled_columns], rng.sample(
            malformed_rows, 2
        ) + rows

    grids = [make_grid() for _ in range(16)] + [
        (None, [["a"]]),
        ([["a"]], None),
        ([], [["a"]]),
    ]
    rng.shuffle(grids)
    teams = [*TEAMS, (None, None)]
    return [
        (50 - i, rng.choice(["matches", "players", "../x"]), *rng.choice(teams), *grid)
        for i, grid in enumerate(grids)
    ]
