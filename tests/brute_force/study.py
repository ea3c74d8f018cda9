"""Brute-force reference implementations of fuzzy name matching, injury rates and team ratings."""

import math
import unicodedata
from collections import defaultdict
from functools import cache

import numpy as np

from tests.brute_force.common import (
    get_latest_injuries,
    get_latest_matches,
    get_latest_players,
    parse_date,
    group_by_key,
    get_injury_duration,
    parse_leading_int,
)


def normalize_name(name):
    letters = [
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)
    ]
    return "".join(letters).lower().strip(" ")


@cache
def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def injury_player_link(tables):
    players = [
        player
        for player in get_latest_players(tables).values()
        if player.team is not None
    ]
    squads = group_by_key(
        players, lambda player: (player.season, normalize_name(player.team))
    )
    for injury in get_latest_injuries(tables).values():
        candidates = [
            (
                edit_distance(
                    normalize_name(injury.player), normalize_name(player.player)
                ),
                player.row_id,
                player.team_id,
            )
            for player in squads[injury.season, normalize_name(injury.club)]
        ]
        distance, *best_match = min(
            (c for c in candidates if c[0] <= 2), default=[None] * 3
        )
        yield injury.report_id, *best_match, distance


def player_injury_dataset(tables):
    links = {report_id: row_id for report_id, row_id, *_ in injury_player_link(tables)}
    injuries = group_by_key(
        get_latest_injuries(tables).values(), lambda injury: links[injury.report_id]
    )
    for key, player in get_latest_players(tables).items():
        player_injuries = injuries[player.row_id]
        days_lost = sum(get_injury_duration(injury) or 0 for injury in player_injuries)
        first_injury_date = min(
            (injury.injured_on for injury in player_injuries), default=None
        )
        yield *key, player.pos, parse_leading_int(player.age), player.mins, len(
            player_injuries
        ), days_lost, first_injury_date


def injury_rate_ratios(tables):
    """Estimate Poisson injury rate ratios by iterative proportional fitting.

    Both the fit and the Fisher information are computed from unaggregated player rows.
    """
    injury_dates = {injury.report_id: injury.injured_on for injury in tables.injuries}
    links_by_player = group_by_key(injury_player_link(tables), lambda link: link[1])
    rows = []
    for player in get_latest_players(tables).values():
        age = parse_leading_int(player.age)
        position = (player.pos or "")[:2]
        if (
            (player.mins or 0) > 0
            and age is not None
            and position in ("GK", "DF", "MF", "FW")
        ):
            age_group = "under 23" if age < 23 else "23-29" if age < 30 else "30+"
            player_injury_dates = [
                injury_dates[link[0]] for link in links_by_player.get(player.row_id, [])
            ]
            levels = {
                ("season", player.season),
                ("position", position),
                ("age", age_group),
            }
            rows.append(
                (
                    levels,
                    player.mins,
                    sum(
                        injured_on <= player.saved_at.date()
                        for injured_on in player_injury_dates
                    ),
                )
            )
    levels = sorted(
        {level for row_levels, _, count in rows if count for level in row_levels}
    )
    rows = [row for row in rows if row[0] <= set(levels)]
    if not rows:
        return
    indicators = np.array([[level in row[0] for level in levels] for row in rows])
    means, counts = (
        np.array([row[column] for row in rows], float) for column in (1, 2)
    )
    scales = np.ones(len(levels))
    for i in [*range(len(levels))] * 3000:
        adjustment = counts[indicators[:, i]].sum() / means[indicators[:, i]].sum()
        scales[i] *= adjustment
        means[indicators[:, i]] *= adjustment
    baseline_indices = [
        [factor for factor, _ in levels].index(factor) for factor, _ in levels
    ]
    free_indices = [i for i, baseline in enumerate(baseline_indices) if i != baseline]
    design = np.column_stack([indicators[:, free_indices], np.ones(len(rows))])
    std_errors = np.sqrt(np.diag(np.linalg.inv(design.T * means @ design)))
    for i, level in enumerate(levels):
        ratio, std_error = scales[i] / scales[baseline_indices[i]], dict(
            zip(free_indices, std_errors)
        ).get(i)
        interval = [
            std_error and ratio * math.exp(z * std_error) for z in (-1.96, 1.96)
        ]
        totals = int(indicators[:, i].sum()), int(counts[indicators[:, i]].sum())
        yield *level, *totals, *(value and float(value) for value in (ratio, *interval))


def get_matches_with_team_names(tables):
    played = [
        m
        for m in get_latest_matches(tables).values()
        if m.match_result in ("W", "D", "L")
    ]
    return [match for match in played if None not in (match.team, match.opponent)]


def elo_ratings(tables):
    ratings = defaultdict(lambda: 1500.0)
    matches_by_month = group_by_key(
        get_matches_with_team_names(tables),
        lambda match: parse_date(match.match_date).replace(day=1),
    )
    for month in sorted(matches_by_month):
        prev_ratings = ratings.copy()
        for team, matches in group_by_key(
            matches_by_month[month], lambda match: match.team
        ).items():
            for match in matches:
                expected = 1 / (
                    1
                    + 10 ** ((prev_ratings[match.opponent] - prev_ratings[team]) / 400)
                )
                ratings[team] += 20 * (
                    {"W": 1, "D": 0.5, "L": 0}[match.match_result] - expected
                )
            yield team, month, len(matches), ratings[team]


def attack_defence_strengths(tables):
    scored_matches = [
        m
        for m in get_matches_with_team_names(tables)
        if None not in (parse_leading_int(m.gf), parse_leading_int(m.ga))
    ]
    for season, matches in group_by_key(
        scored_matches, lambda match: match.season
    ).items():
        mean_goals = sum(parse_leading_int(match.gf) for match in matches) / len(
            matches
        )
        matches_by_team = group_by_key(matches, lambda match: match.team)
        goals_for = {
            team: sum(parse_leading_int(m.gf) for m in team_matches)
            for team, team_matches in matches_by_team.items()
        }
        goals_against = {
            team: sum(parse_leading_int(m.ga) for m in team_matches)
            for team, team_matches in matches_by_team.items()
        }
        attack, defence, changed = (
            dict.fromkeys(matches_by_team, 1.0),
            dict.fromkeys(matches_by_team, 1.0),
            True,
        )
        while changed:
            changed = False
            update_steps = (attack, goals_for, defence), (
                defence,
                goals_against,
                attack,
            )
            for strengths, goals, opponent_strengths in update_steps:
                for team, team_matches in matches_by_team.items():
                    opponent_total = sum(
                        opponent_strengths.get(match.opponent, 1)
                        for match in team_matches
                    )
                    new_strength = (goals[team] + 10) / (
                        mean_goals * opponent_total + 10
                    )
                    changed |= not math.isclose(
                        new_strength, strengths[team], rel_tol=1e-9
                    )
                    strengths[team] = new_strength
        yield from (
            (season, t, len(matches_by_team[t]), attack[t], defence[t])
            for t in matches_by_team
        )
