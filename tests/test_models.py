"""Tests for the models on holdout data. The generated river levels and sensor faults are synthetic."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from stillwell.models.linear import LinearModel
from stillwell.plans import models
from stillwell.plans.models_sql import (
    AUTOCORRELATIONS,
    LEVELS_THREE_HOURS_APART,
    ONSET_CASES,
)
from tests.build import START, clock, make_point, values, write_tables
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables


def area_under_curve(scores, labels):
    n_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def test_forecasts_outperform_persistence_baseline(spark, medium_tables, tmp_path):
    result_df = models.forecast_levels(spark, medium_tables, str(tmp_path))
    assert_same_rows(
        result_df.drop("forecast_level"),
        run_sql(LEVELS_THREE_HOURS_APART, medium_tables),
    )

    pdf = result_df.toArrow().to_pandas()
    mean_abs_errors = [
        (pdf[column] - pdf.actual_level).abs().mean()
        for column in ("forecast_level", "current_level")
    ]
    assert np.isfinite(pdf.forecast_level).all()
    assert mean_abs_errors[0] <= 0.7 * mean_abs_errors[1]
    assert values(spark.read.parquet(f"{tmp_path}/report"))[0][1:] == pytest.approx(
        mean_abs_errors
    )
    assert LinearModel.load(spark, f"{tmp_path}/model").weights["trend"] > 0


def test_onset_probabilities_outperform_threshold_distance_baseline(
    spark, medium_tables, tmp_path
):
    result_df = models.predict_warning_onset(spark, medium_tables, str(tmp_path))
    assert_same_rows(result_df.drop("probability"), run_sql(ONSET_CASES, medium_tables))

    pdf = result_df.toArrow().to_pandas()
    aucs = [
        area_under_curve(scores, pdf.reached)
        for scores in (pdf.probability, pdf.measurement - pdf.level1)
    ]
    assert pdf.probability.between(0, 1).all()
    assert aucs[0] >= 0.75 and aucs[0] > aucs[1]
    assert values(spark.read.parquet(f"{tmp_path}/report"))[0][2:] == pytest.approx(
        aucs, abs=0.005
    )


def synthetic_level(hour, phase):
    """Return a water level in cm with a 40 cm tidal amplitude and a 3 m flood peak around hour 150."""
    return (
        100
        + 40 * math.sin(hour / 2 + phase)
        + 300 * math.exp(-(((hour - 150 - phase) / 7) ** 2))
    )


def make_river_points():
    rng = random.Random(5)
    return [
        make_point(
            f"G{gauge}",
            step / 2,
            round(synthetic_level(step / 2, gauge) + rng.gauss(0, 0.5), 1),
            level1=135.0,
        )
        | {"lon": 7 + gauge / 100, "lat": 51.0}
        for gauge in range(5)
        for step in range(480)
    ]


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (models.forecast_levels, "forecast_level"),
        (models.predict_warning_onset, "probability"),
    ],
)
def test_predictions_are_deterministic_and_do_not_leak_future_data(
    spark, tmp_path, job, prediction
):
    def predict(name, points):
        tables = write_tables(tmp_path / name, point_log=points)
        result_df = job(spark, tables, holdout_start=(START + timedelta(days=5)).date())
        return [
            row
            for row in values(result_df, "hour_start", "station_key", prediction)
            if row[0] < clock(122)
        ]

    altered_points = [
        row | {"measurement": 5000.0} if row["record_time"] >= clock(122) else row
        for row in make_river_points()
    ]
    assert (
        predict("plain", make_river_points())
        == predict("altered", altered_points[::-1])
        != []
    )


@pytest.mark.parametrize("job", [models.forecast_levels, models.predict_warning_onset])
def test_predictions_are_finite_on_edge_case_rows(spark, tmp_path, job):
    tables = write_tables(tmp_path, point_log=make_edge_case_tables()["point_log"])
    result_df = job(spark, tables, holdout_start=(START + timedelta(days=2)).date())
    predictions = values(result_df, result_df.columns[-1])
    assert predictions and np.isfinite(predictions).all()


def test_regimes_are_compact_clusters_of_reference_autocorrelations(
    spark, medium_tables, tmp_path
):
    result_df = models.cluster_station_regimes(spark, medium_tables, str(tmp_path))
    assert_same_rows(result_df.drop("regime"), run_sql(AUTOCORRELATIONS, medium_tables))

    pdf = result_df.toArrow().to_pandas()
    features = pdf[["r6", "r12", "r24"]]
    centroids = features.groupby(pdf.regime).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.regime).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.regime].sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert np.allclose(
        values(spark.read.parquet(f"{tmp_path}/model"), *features), centroids, atol=1e-3
    )


def test_single_station_forms_one_regime(spark, tmp_path):
    tables = write_tables(
        tmp_path, point_log=[row for row in make_river_points() if row["name"] == "G0"]
    )
    assert values(models.cluster_station_regimes(spark, tables), "regime") == [0]


def test_anomaly_scoring_flags_sensor_faults_but_not_floods(spark, tmp_path):
    spike_offsets = {("G0", 30): 80, ("G1", 149): -120, ("G2", 200): 60}
    points, expected = make_river_points(), {}
    for row in points:
        hour = (row["record_time"] - START) / timedelta(hours=1)
        point_key = row["station_key"], row["record_time"]
        if (row["name"], hour) in spike_offsets:
            row["measurement"] += spike_offsets[row["name"], hour]
            expected[point_key] = "spike"
        elif row["name"] == "G3" and 60 <= hour < 70:
            row["measurement"], expected[point_key] = (
                round(synthetic_level(60, 3), 1),
                "frozen",
            )
        elif row["name"] == "G4" and 90 <= hour < 92:
            row["measurement"], expected[point_key] = -999.0, "out_of_range"

    scores_df = models.score_sensor_anomalies(
        spark, write_tables(tmp_path, point_log=points + points[:50])
    )
    pdf = pd.DataFrame(
        values(scores_df, "station_key", "record_time", "suspected_fault")
    )
    assert len(pdf) == len(points)
    assert {
        (key, time.to_pydatetime()): fault
        for key, time, fault in pdf.dropna().to_numpy()
    } == expected
