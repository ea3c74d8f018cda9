"""Test that the partition count for merging injury intervals scales with the input size."""

import re
from datetime import date

import pytest

from tests.support import make_df, get_executed_plan
from touchline.analytics.injuries import players_out_per_day, spells
from touchline.analytics.workload import summarise_results_by_absences
from touchline.operators import partitions


def results(reports):
    match = {
        "team": "A",
        "team_id": "a",
        "match_date": "2025-06-02",
        "match_result": "W",
    }
    return summarise_results_by_absences(
        reports, make_df(reports.sparkSession, "match_logs", [match])
    )


@pytest.mark.parametrize("report", [results, spells, players_out_per_day])
def test_interval_merge_partitions_scale_with_row_count(spark, monkeypatch, report):
    monkeypatch.setattr(partitions, "_ROWS_PER_TASK", 10, raising=False)
    injuries = [
        {"report_id": n, "club": "A", "player": str(n), "injured_on": date(2025, 6, 1)}
        for n in range(95)
    ]
    plan = get_executed_plan(report(make_df(spark, "injuries", injuries)))
    assert re.search(r"club#\d+, player#\d+, 10\), REPARTITION_BY_NUM", plan)
