"""Tests for the shuffles in each iteration of the team strength model."""

import re

from touchline.models import strengths
from touchline.scratch import materialize


def get_exchanges(df):
    """Execute `df` and return its plan's Exchange nodes, excluding those under cached tables."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    exchanges, cache_depth = [], None
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if cache_depth is None or depth <= cache_depth and not node.startswith("=="):
            cache_depth = depth if node.startswith("InMemoryTableScan") else None
            exchanges += [node] if re.match(r"\w*Exchange", node) else []
    return exchanges


def test_iterations_shuffle_only_by_club_id_without_reshuffling_pairings(
    spark, monkeypatch
):
    match_logs = spark.range(400).selectExpr(
        "id AS row_id",
        "0 AS saved_at",
        "'s' AS season",
        "string(id) AS team_id",
        "'2024-01-01' AS match_date",
        "'W' AS match_result",
        "string(id % 20) AS team",
        "string(id % 23) AS opponent",
        "string(id % 5) AS gf",
        "string(id % 3) AS ga",
    )
    exchanges = []

    def record_exchanges(df, purpose):
        if purpose == "strengths":
            exchanges.extend(get_exchanges(df))
        return materialize(df, purpose)

    monkeypatch.setattr(strengths, "materialize", record_exchanges)
    assert strengths.fit_strengths(match_logs).count() == 20
    assert exchanges
    assert [node for node in exchanges if "hashpartitioning(club#" not in node] == []
