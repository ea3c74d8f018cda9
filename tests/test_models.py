"""Tests for holdout metrics, model persistence and target leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import expr

from tests.brute_force.common import (
    get_latest_injuries,
    get_latest_matches,
    get_latest_players,
    get_injury_duration,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows
from touchline.catalog import REPORTS
from touchline.errors import ConvergenceError
from touchline.models import absence_length, injury_risk, match_outcome, player_roles
from touchline.models.strengths import fit_strengths
from touchline.scratch import materialize_with_metrics
from touchline.sources.tables import read_table

SPLIT_DATE = date(2023, 7, 1)


def read_quality_metrics(spark, folder):
    return spark.read.parquet(str(folder / "quality")).first()


@pytest.mark.parametrize(
    "name, sound",
    [
        ("injury_risk_model", "risk BETWEEN 0 AND 1"),
        ("absence_length_model", "predicted_days BETWEEN 0 AND 1e6"),
        (
            "match_outcome_model",
            "least(p_win, p_draw, p_loss) > 0 AND abs(p_win + p_draw + p_loss - 1) < 1e-9",
        ),
        ("player_role_clusters", "cluster_id BETWEEN 0 AND 3"),
    ],
)
def test_every_row_has_valid_prediction(spark, tables, name, sound):
    # Exports collect observed metrics on write; models must still work in that session afterwards.
    materialize_with_metrics(spark.range(1), "observed", "count(*)")
    assert REPORTS[name](spark, tables.folder).where(f"({sound}) IS NOT TRUE").isEmpty()


def test_injury_risk(spark, medium, tmp_path):
    inputs = [
        read_table(spark, medium.folder, name)
        for name in ("player_seasons", "injuries")
    ]
    scored_df = injury_risk.train_risk_model(*inputs, str(tmp_path))
    injured_keys = {(r.season, r.club, r.player) for r in medium.injuries}
    holdout = {
        key: p
        for key, p in get_latest_players(medium).items()
        if p.season >= "2023-2024"
    }
    labels = [
        (*key, (p.season, p.team, p.player) in injured_keys)
        for key, p in holdout.items()
    ]
    assert_rows_equal(scored_df.drop("risk"), labels)

    pdf = scored_df.toPandas()
    pos_scores = pdf.risk[pdf.injured].to_numpy()
    neg_scores = pdf.risk[~pdf.injured].to_numpy()
    auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    assert auc > 0.58 and abs(pdf.risk.mean() - pdf.injured.mean()) < 0.05
    assert read_quality_metrics(spark, tmp_path).area_under_roc == pytest.approx(
        auc, abs=1e-3
    )
    model = LogisticRegressionModel.load(str(tmp_path / "model"))
    rescored_df = injury_risk.score_risk(
        model, injury_risk.build_risk_examples(*inputs)
    )
    assert_rows_equal(
        rescored_df.where("season >= '2023-2024'"), collect_sorted_rows(scored_df)
    )


def test_risk_features_do_not_leak_same_season_injuries_or_minutes(spark, small):
    players, injuries = (
        read_table(spark, small.folder, t) for t in ("player_seasons", "injuries")
    )
    masked_inputs = (
        players.withColumn("mins", expr("if(season < '2023-2024', mins, NULL)")),
        injuries.where("season < '2023-2024'"),
    )
    original_df, masked_df = (
        injury_risk.build_risk_examples(*inputs)
        .where("season = '2023-2024'")
        .drop("injured")
        for inputs in ((players, injuries), masked_inputs)
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(masked_df) != []


def test_match_outcomes(spark, medium, tmp_path):
    match_logs = read_table(spark, medium.folder, "match_logs")
    scored_rows = collect_sorted_rows(
        match_outcome.train_outcome_model(match_logs, str(tmp_path))
    )
    results = [
        (*key, match.match_result) for key, match in get_latest_matches(medium).items()
    ]
    played = [row for row in results if row[2] in ("W", "D", "L")]
    assert [row[:3] for row in scored_rows] == sorted(
        row for row in played if row[1] >= SPLIT_DATE
    )

    train_counts = Counter(result for _, day, result in played if day < SPLIT_DATE)
    log_loss = -np.mean([np.log(row[3 + "WDL".index(row[2])]) for row in scored_rows])
    baseline_loss = -np.mean(
        [np.log(train_counts[row[2]] / train_counts.total()) for row in scored_rows]
    )
    assert log_loss < 0.975 * baseline_loss
    assert read_quality_metrics(spark, tmp_path).log_loss == pytest.approx(log_loss)


def test_outcome_features_do_not_leak_same_day_results(spark, built):
    match_logs = read_table(spark, built.folder, "match_logs")
    should_modify = "match_date >= '2023-07-01' AND match_result IN ('W', 'D')"
    modified_logs = match_logs.withColumns(
        {
            "gf": expr(f"if({should_modify}, '9', gf)"),
            "match_result": expr(f"if({should_modify}, 'L', match_result)"),
        }
    )
    original_df, modified_df = (
        match_outcome.build_outcome_examples(logs)
        .where(f"match_date = '{SPLIT_DATE}'")
        .drop("match_result")
        for logs in (match_logs, modified_logs)
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(modified_df) != []


def test_absence_lengths(spark, medium, tmp_path):
    injuries = read_table(spark, medium.folder, "injuries")
    scored_df = absence_length.train_length_model(injuries, str(tmp_path))
    durations = [
        (injury, get_injury_duration(injury))
        for injury in get_latest_injuries(medium).values()
    ]
    holdout = [
        (injury.report_id, days)
        for injury, days in durations
        if injury.injured_on >= SPLIT_DATE
    ]
    assert_rows_equal(scored_df.drop("predicted_days"), holdout)

    pdf = scored_df.dropna().toPandas()
    train_median = np.median(
        [
            days
            for i, days in durations
            if days is not None and i.returned_on < SPLIT_DATE
        ]
    )
    mae = (pdf.actual_days - pdf.predicted_days).abs().mean()
    assert mae < 0.7 * (pdf.actual_days - train_median).abs().mean()
    assert read_quality_metrics(spark, tmp_path).mean_absolute_error == pytest.approx(
        mae
    )
    unseen_df = make_df(spark, "injury string, age bigint", [("Never seen", 99)])
    predicted_df = absence_length.predict_lengths(
        spark.read.parquet(str(tmp_path / "model")), unseen_df
    )
    assert predicted_df.first().predicted_days == pytest.approx(train_median, abs=1)


def test_player_roles(spark, medium, tmp_path):
    players = read_table(spark, medium.folder, "player_seasons")
    pdf = player_roles.cluster_players(players, str(tmp_path)).toPandas()
    rates = pdf[["goals_90", "assists_90", "cards_90"]]
    scaled = (rates - rates.mean()) / rates.std(ddof=0)
    residuals = scaled - scaled.groupby(pdf.cluster_id).transform("mean")
    assert (residuals**2).to_numpy().mean() < 0.5
    clusters = spark.read.parquet(str(tmp_path / "clusters")).select(
        "cluster_id", "n_players"
    )
    assert_rows_equal(
        clusters, [(i, int((pdf.cluster_id == i).sum())) for i in range(4)]
    )


def test_strengths_converge_when_matches_are_skewed_to_two_teams(spark):
    match_logs = spark.range(30_000).selectExpr(
        "id AS row_id",
        "0 AS saved_at",
        "'s' AS season",
        "string(id) AS team_id",
        "'2024-01-01' AS match_date",
        "'W' AS match_result",
        "if(id < 20000, 'A', 'B') AS team",
        "if(id < 20000, 'B', 'A') AS opponent",
        "if(id < 20000, '1', '2') AS gf",
        "if(id < 20000, '1', '2') AS ga",
    )
    a, b = fit_strengths(match_logs, max_sweeps=40).orderBy("team").collect()
    for team, opponent in ((a, b), (b, a)):
        baseline_goals = team.n_matches * 4 / 3
        assert team.attack == pytest.approx(
            20_010 / (baseline_goals * opponent.defence + 10), rel=1e-6
        )
        assert team.defence == pytest.approx(
            20_010 / (baseline_goals * opponent.attack + 10), rel=1e-6
        )
    with pytest.raises(ConvergenceError):
        fit_strengths(match_logs, max_sweeps=1)
