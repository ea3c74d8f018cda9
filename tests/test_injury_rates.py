"""Tests for injury rate ratios, using synthetic aggregates with known results."""

import math

import pytest
from pyspark.sql import Row

from touchline.models.injury_rates import rate_ratios

Cell = Row("season", "position", "age", "n_players", "mins", "n_injuries")


def test_two_season_ratio_and_confidence_interval_match_closed_form():
    cells = [
        Cell("a", "DF", "30+", 5, 1000.0, 10),
        Cell("b", "DF", "30+", 7, 2000.0, 40),
    ]
    cells.append(Cell("b", "GK", "30+", 9, 500.0, 0))
    error_factor = math.exp(1.96 * math.sqrt(1 / 10 + 1 / 40))
    *reference_levels, later_season = rate_ratios(cells)
    assert [row[1:4] for row in reference_levels] == [
        ("30+", 12, 50),
        ("DF", 12, 50),
        ("a", 5, 10),
    ]
    assert {row[4:] for row in reference_levels} == {(1.0, None, None)}
    assert later_season[2:] == pytest.approx(
        (7, 40, 2.0, 2 / error_factor, 2 * error_factor)
    )


def test_season_ratio_is_adjusted_for_age_confounding():
    exposure_mins = {
        ("a", "23-29"): 9000,
        ("a", "30+"): 1000,
        ("b", "23-29"): 1000,
        ("b", "30+"): 9000,
    }
    cells = [
        Cell(
            season, "DF", age, 1, float(mins), mins * (3 if age == "30+" else 1) // 100
        )
        for (season, age), mins in exposure_mins.items()
    ]
    ratios = {level: ratio for _, level, _, _, ratio, *_ in rate_ratios(cells)}
    assert (ratios["b"], ratios["30+"]) == pytest.approx((1.0, 3.0))


@pytest.mark.parametrize("bridge", [[], [Cell("a", "DF", "30+", 1, 90.0, 0)]])
def test_ratios_are_null_without_unique_finite_mle(bridge):
    cells = [
        Cell("a", "DF", "23-29", 1, 90.0, 1),
        Cell("b", "DF", "30+", 1, 90.0, 2),
        *bridge,
    ]
    assert [row[4] for row in rate_ratios(cells)] == [1.0, None, 1.0, 1.0, None]
    assert rate_ratios(bridge) == []
