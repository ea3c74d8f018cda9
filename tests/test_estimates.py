"""Tests that compare sketch estimates with exact counts."""

from collections import Counter, defaultdict
from itertools import product

from tests.brute_force.common import get_latest_injuries, is_player, get_injury_duration
from tests.support import collect_sorted_rows
from touchline.analytics import sketches


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_players(spark, tables):
    groups = defaultdict(list, {("(ALL)", "(ALL)"): []})
    for row in (row for row in tables.player_seasons if is_player(row.player)):
        nation = "unknown" if row.nation is None else row.nation
        for key in product((nation, "(ALL)"), (row.season, "(ALL)")):
            groups[key].append(row.player)
    result = collect_sorted_rows(sketches.approx_distinct_players(spark, tables.folder))
    assert [row[:3] for row in result] == sorted(
        (*key, len(players)) for key, players in groups.items()
    )
    assert all(is_close(row[3], len(set(groups[row[:2]]))) for row in result)


def test_absence_quantiles(spark, tables):
    groups = defaultdict(list, {"(ALL)": []})
    for injury in get_latest_injuries(tables).values():
        if get_injury_duration(injury) is not None:
            for injury_type in (
                (injury.injury or "").strip(" ").lower() or "unknown",
                "(ALL)",
            ):
                groups[injury_type].append(get_injury_duration(injury))
    result = collect_sorted_rows(
        sketches.approx_absence_quantiles(spark, tables.folder)
    )
    assert [row[:2] for row in result] == sorted(
        (injury_type, len(durations)) for injury_type, durations in groups.items()
    )
    for injury_type, n, *estimates in (row for row in result if row[1]):
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in groups[injury_type]
            assert (
                sum(days < estimate for days in groups[injury_type])
                <= (q + 0.005) * n + 1
            )
            assert (
                sum(days <= estimate for days in groups[injury_type])
                >= (q - 0.005) * n - 1
            )


def test_column_profile(spark, tables):
    result = collect_sorted_rows(sketches.approx_column_profile(spark, tables.folder))
    assert len(result) == 13
    for name, n_rows, n_null, approx_distinct, top_value, top_count in result:
        counts = Counter(getattr(row, name) for row in tables.match_logs)
        assert (n_rows, n_null) == (len(tables.match_logs), counts.pop(None, 0))
        assert is_close(approx_distinct, len(counts))
        if counts:
            assert counts[top_value] >= max(1, max(counts.values()) - 0.005 * n_rows)
            assert abs(top_count - counts[top_value]) <= 0.005 * n_rows
        else:
            assert top_value is top_count is None


def test_column_profile_stays_accurate_beyond_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "if(id < 3000, 'often', string(id)) AS skewed", "string(id) AS unique"
    )
    skewed, unique = sketches.profile_text_columns(df).orderBy("column_name").collect()
    assert is_close(skewed.approx_distinct, 197_001) and is_close(
        unique.approx_distinct, 200_000
    )
    assert skewed.top_value == "often" and abs(skewed.top_count - 3000) <= 1000
    assert unique.top_value is not None and unique.top_count <= 1000
