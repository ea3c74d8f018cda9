"""Test that Elo ratings stay on the executors between monthly iterations."""

from tests.support import assert_rows_equal, make_df
from touchline.models.elo import monthly_ratings
from touchline.session import temporary_settings


def test_ratings_are_never_broadcast(spark):
    matches = [
        ("A", "B", "2024-01-05", "W"),
        ("B", "A", "2024-01-05", "L"),
        ("A", "B", "2024-02-05", "D"),
        ("A", "C", "2024-02-12", "W"),
        ("B", "C", "2024-03-05", "L"),
    ]
    schema = """row_id bigint, saved_at int, team_id string, team string, opponent string,
        match_date string, match_result string"""
    match_logs_df = make_df(
        spark, schema, [(n, 0, match[0], *match) for n, match in enumerate(matches)]
    )

    def elo_delta(score, rating_diff):
        return 20 * (score - 1 / (1 + 10 ** (-rating_diff / 400)))

    with temporary_settings(spark, {"spark.sql.maxBroadcastTableSize": "1b"}):
        assert_rows_equal(
            monthly_ratings(match_logs_df).selectExpr(
                "team", "month(month_start)", "n_matches", "rating"
            ),
            [
                ("A", 1, 1, 1510.0),
                ("B", 1, 1, 1490.0),
                ("A", 2, 2, 1510 + elo_delta(0.5, 20) + elo_delta(1, 10)),
                ("B", 3, 1, 1490 + elo_delta(0, -10)),
            ],
        )
