"""Tests for forecasts: parity with reference implementations, holdout accuracy and data leakage."""

from collections import defaultdict
from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.forecasting import day_ahead, features, hour_ahead, per_carpark, selection
from lotwise.forecasting.models import UNTRAINED, ModelStore, ModelSpec
from lotwise.functions import clock
from lotwise.operators import series
from lotwise.queries import CUTOFF, forecasts, streams
from lotwise.sources.inputs import Inputs
from lotwise.streaming import forecasts as live
from lotwise.streaming.replay import deliver
from tests.support import (
    assert_rows,
    collect_multiset,
    get_data_folder,
    make_df,
    run_sql,
    time,
)

POINTS_SQL = """
    SELECT carpark_id, date_time, 1 - sum(lots_available) / sum(total_lots) AS occupancy
    FROM staged_availability
    WHERE carpark_id IS NOT NULL AND lot_type = 'C' AND total_lots > 0
      AND lots_available BETWEEN 0 AND total_lots
    GROUP BY ALL ORDER BY ALL
"""


@pytest.fixture(scope="module")
def sample():
    return get_data_folder("sf0.001")


def load_histories(folder):
    histories = defaultdict(dict)
    for point in run_sql(POINTS_SQL, folder).to_pylist():
        histories[point["carpark_id"]][point["date_time"]] = point["occupancy"]
    return histories


def load_lagged_pairs(folder, horizon):
    """Return (current, future) occupancy pairs that are ``horizon`` apart, from the cutoff on."""
    return {
        (carpark, ts): (occupancy, history[ts + horizon])
        for carpark, history in load_histories(folder).items()
        for ts, occupancy in history.items()
        if ts >= CUTOFF and ts + horizon in history
    }


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_seasonal_smoothing_matches_python_reference(spark, awkward_folder):
    expected = {}
    for carpark, history in load_histories(awkward_folder).items():
        level = next(iter(history.values()))
        seasonal = defaultdict(float)
        for ts, occupancy in history.items():
            error = occupancy - level - seasonal[ts.time()]
            level += 0.1 * error
            seasonal[ts.time()] += 0.3 * error
        for target in (max(history) + clock.SLOT * step for step in range(1, 7)):
            expected[carpark, target, len(history)] = np.clip(
                level + seasonal[target.time()], 0, 1
            )
    rows = forecasts.seasonal_smoothing_forecast(spark, awkward_folder).collect()
    actual = {
        (row.carpark_id, row.target_time, row.points): row.forecast for row in rows
    }
    assert actual == pytest.approx(expected)


def fit_numpy_ridge(history):
    examples = {
        ts: (1, history[ts - clock.HOUR], history[ts - clock.DAY], occupancy)
        for ts, occupancy in history.items()
        if {ts - clock.HOUR, ts - clock.DAY} <= history.keys()
    }
    train = np.array([example for ts, example in examples.items() if ts < CUTOFF])
    test = np.array([example for ts, example in examples.items() if ts >= CUTOFF])
    if len(train) < 100:
        return None
    x_train, y_train = train[:, :3], train[:, 3]
    weights = np.linalg.solve(
        x_train.T @ x_train + 0.01 * np.eye(3), x_train.T @ y_train
    )
    approx = partial(pytest.approx, rel=1e-7, abs=1e-10)
    rmse = approx(rms(test[:, :3] @ weights - test[:, 3])) if len(test) else None
    return [*map(approx, weights), len(train), len(test), rmse]


def assert_ridge_models(models, histories):
    expected = {
        carpark: fit_numpy_ridge(history) for carpark, history in histories.items()
    }
    fitted = {
        carpark: model for carpark, model in expected.items() if model is not None
    }
    assert {carpark: model for carpark, *model in models.collect()} == fitted


def test_ridge_models_match_numpy(spark, sample):
    assert_ridge_models(
        forecasts.carpark_regression_models(spark, sample), load_histories(sample)
    )


def test_ridge_models_handle_constant_discontinued_and_short_series(spark):
    slot_ranges = {
        "stuck": range(-400, 20),
        "closed": range(-400, -100),
        "young": range(-243, 20),
    }
    rows = [
        (
            CUTOFF + clock.SLOT * step,
            name,
            "C",
            3 if name == "stuck" else step % 7,
            8,
            CUTOFF,
        )
        for name, steps in slot_ranges.items()
        for step in steps
    ]
    histories = {
        name: {r[0]: 1 - r[3] / 8 for r in rows if r[1] == name} for name in slot_ranges
    }
    models = per_carpark.fit_ridge_models(
        make_df(spark, "staged_availability", rows), CUTOFF
    )
    assert_ridge_models(models, histories)


def test_hour_ahead_forecast_beats_persistence_baseline(spark, sample):
    result = forecasts.availability_forecast(spark, sample).toPandas()
    pairs = {
        (row.carpark_id, row.origin_time): (row.current_occupancy, row.actual_occupancy)
        for row in result.itertuples()
    }
    assert pairs == load_lagged_pairs(sample, clock.HOUR)
    assert result.forecast.between(0, 1).all()
    baseline_rmse = rms(result.current_occupancy - result.actual_occupancy)
    assert rms(result.forecast - result.actual_occupancy) < 0.6 * baseline_rmse


def test_risk_model_has_high_auc_and_beats_constant_baseline(spark, sample):
    result = forecasts.full_carpark_risk(spark, sample).toPandas()
    pairs = load_lagged_pairs(sample, clock.HOUR)
    expected = {
        key: future == 1 for key, (current, future) in pairs.items() if current < 1
    }
    assert (
        result.set_index(["carpark_id", "origin_time"]).became_full.to_dict()
        == expected
    )
    pos_scores, neg_scores = (
        result.probability[result.became_full == label].to_numpy()
        for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() > 0.9
    assert rms(result.probability - result.became_full) < result.became_full.std(ddof=0)


def test_day_ahead_interval_coverage_is_near_80_percent(spark, sample, warehouse):
    reports = Inputs(spark, sample).availability
    result = day_ahead.forecast_with_intervals(warehouse, reports, CUTOFF).toPandas()
    pairs = load_lagged_pairs(sample, clock.DAY)
    assert (
        set(zip(result.carpark_id, result.target_time - clock.DAY, strict=True))
        == pairs.keys()
    )
    assert result.forecast.between(result.lower_bound, result.upper_bound).all()

    coverage = result.actual_occupancy.between(
        result.lower_bound, result.upper_bound
    ).mean()
    mean_width = (result.upper_bound - result.lower_bound).mean()
    mae = (result.forecast - result.actual_occupancy).abs().mean()
    assert 0.65 < coverage < 0.92
    assert mean_width < 0.25
    assert mae < np.mean([abs(future - current) for current, future in pairs.values()])
    metrics = spark.read.parquet(
        warehouse.path("reports", "day_ahead_forecasts")
    ).first()
    assert list(metrics) == pytest.approx([len(pairs), coverage, mean_width, mae])


def test_forecasts_use_fallback_without_training_data(spark, warehouse):
    rows = [
        (CUTOFF + offset, "A", "C", 2, 8, CUTOFF)
        for offset in (timedelta(0), clock.HOUR, clock.DAY)
    ]
    reports = make_df(spark, "staged_availability", rows)
    risks = hour_ahead.forecast_full_risk(warehouse, reports, CUTOFF)
    assert_rows(risks, [("A", CUTOFF, False, 0)])
    (row,) = day_ahead.forecast_with_intervals(warehouse, reports, CUTOFF).collect()
    assert (row.lower_bound, row.forecast, row.upper_bound) == (0, 0.75, 1)


class PerturbedFutureData(Inputs):
    """Sample tables with every measurement after ``moment`` altered, to detect data leakage."""

    moment = time("2020-01-03 12:00")

    def read(self, table):
        df = super().read(table)
        # Taking the complement of a lot count preserves its validity, so the same points exist.
        replacements = {
            "lots_available": F.col("total_lots") - F.col("lots_available"),
            "temperature": F.lit(11.0),
            "rainfall": F.lit(11.0),
        }
        is_future = F.col("date_time") > clock.timestamp_lit(self.moment)
        for name in replacements.keys() & df.columns:
            df = df.withColumn(
                name, F.when(is_future, replacements[name]).otherwise(df[name])
            )
        return df


def test_features_do_not_leak_future_data(spark, sample):
    def collect_features(inputs):
        feature_cols = {
            *hour_ahead.WEATHER_SPEC.features,
            *hour_ahead.FULL_RISK_SPEC.features,
        }
        hour_df = hour_ahead.build_weather_examples(inputs, CUTOFF)
        day_df = features.build_day_ahead_examples(series.points(inputs.availability))
        as_of = clock.timestamp_lit(PerturbedFutureData.moment)
        return (
            collect_multiset(
                hour_df.where(hour_df.date_time <= as_of),
                "carpark_id",
                "date_time",
                *sorted(feature_cols),
            ),
            collect_multiset(
                day_df.where(day_df.date_time <= as_of + clock.DAY),
                "date_time",
                *features.DAY_AHEAD_FEATURES,
            ),
        )

    assert collect_features(PerturbedFutureData(spark, sample)) == collect_features(
        Inputs(spark, sample)
    )


@pytest.mark.parametrize("folder", ["awkward", "sf0.01"])
def test_cluster_labels_and_centroid_distances(spark, awkward_folder, folder):
    folder = awkward_folder if folder == "awkward" else get_data_folder(folder)
    points = run_sql(POINTS_SQL, folder).to_pandas()
    profiles = points.pivot_table(
        "occupancy", "carpark_id", points.date_time.dt.hour
    ).dropna()
    result = forecasts.carpark_usage_clusters(spark, folder).toPandas()
    result = result.set_index("carpark_id").sort_index()

    assert list(result.index) == list(profiles.index)
    assert list(result.cluster.unique()) == [0, 1, 2, 3]
    centroid_offsets = profiles - profiles.groupby(result.cluster).transform("mean")
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(centroid_offsets, axis=1), atol=1e-9
    )
    np.testing.assert_allclose(result.mean_occupancy, profiles.mean(axis=1))
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).sum().sum() / 2


def test_selection_replaces_weak_model_with_best_candidate(spark, sample):
    scores = forecasts.forecast_model_selection(spark, sample).toPandas()
    assert len(scores) == 3 * (1 + len(selection.CANDIDATE_SPECS))
    assert set(scores.model[scores.promoted]) == {
        scores.groupby("model").rmse.mean().idxmin()
    }


def test_selection_keeps_serving_model_when_no_candidate_is_better(
    spark, sample, warehouse
):
    strong_spec = selection.CANDIDATE_SPECS[0]
    weak_spec = selection.CALENDAR_ONLY_SPEC
    labelled_df = hour_ahead.build_labelled_examples(
        series.points(Inputs(spark, sample).availability)
    )
    examples = hour_ahead.materialize_training_columns(
        labelled_df, [strong_spec, weak_spec]
    )
    for candidate in (strong_spec, weak_spec):
        selection.select_model(warehouse, examples, [candidate], splits=1)
    serving = ModelStore(warehouse, hour_ahead.OCCUPANCY_MODEL).serving()
    assert (serving.version, serving.recipe) == (1, strong_spec.name)


def test_serving_model_trained_on_holdout_days_has_no_advantage(
    spark, sample, warehouse
):
    spec = selection.CANDIDATE_SPECS[0]
    labelled_df = hour_ahead.build_labelled_examples(
        series.points(Inputs(spark, sample).availability)
    )
    examples = hour_ahead.materialize_training_columns(labelled_df, [spec])
    store = ModelStore(warehouse, hour_ahead.OCCUPANCY_MODEL)
    hour_ahead.train_and_save(store, spec, examples, CUTOFF + clock.WEEK)
    scores = selection.select_model(warehouse, examples, [spec], splits=1)
    rmse_by_model = dict(scores.select("model", "rmse").collect())
    assert rmse_by_model[selection.SERVING] == pytest.approx(
        rmse_by_model[spec.name], rel=1e-9
    )


def test_fallback_is_marked_untrained_and_never_replaces_trained_model(
    spark, warehouse
):
    spec = ModelSpec("line", ("x",), "y")
    store = ModelStore(warehouse, "line")
    examples = spark.range(9).selectExpr("double(id) AS x", "double(id % 4) AS y")
    serving_versions = [
        store.promote(spec.fit(examples.limit(n)), spec, CUTOFF) for n in (0, 9, 0)
    ]
    assert serving_versions == [1, 2, 2]
    assert_rows(
        store.versions.rows().select("version", "recipe"), [(1, UNTRAINED), (2, "line")]
    )


def test_intervals_smoothly_blend_pooled_and_per_carpark_errors(spark):
    errors = (
        [("calm", 0.0)] * 287
        + [("calmer", 0.0)] * 288
        + [("wild", 0.4), ("wild", -0.4)] * 500
    )
    train_df = make_df(spark, "carpark_id string, error double", errors).selectExpr(
        "carpark_id", "0.5 + error AS occupancy", "0.5D AS forecast", "0 AS date_time"
    )
    scored_df = train_df.union(train_df.withColumn("carpark_id", F.lit("new")))
    intervals = day_ahead._with_prediction_intervals(
        scored_df, train_df, coverage=0.8, pooled_cases=144
    )
    upper_bounds = dict(intervals.select("carpark_id", "upper_bound").collect())
    assert upper_bounds["new"] == pytest.approx(0.9)
    assert upper_bounds["calmer"] == pytest.approx(0.5 + 0.4 / 3)
    assert 0 < upper_bounds["calm"] - upper_bounds["calmer"] < 0.001


def run_forecast_stream(spark, folder):
    """Run the forecast stream and validate everything except its accuracy.

    Return the forecast rows and the occupancy history of each carpark.
    """
    histories = load_histories(folder)
    rows = streams.streaming_forecast_scoring(spark, folder).collect()
    assert sorted((*row[:5], row.is_current) for row in rows) == [
        (
            carpark,
            ts,
            ts + step * clock.SLOT,
            1 + (ts >= streams.RETRAIN_AT),
            occupancy,
            ts == latest_ts,
        )
        for carpark, history in sorted(histories.items())
        for latest_ts in [max(history)]
        for ts, occupancy in history.items()
        for step in range(1, 7)
        if ts >= CUTOFF
    ]
    assert all(0 <= row.forecast <= 1 for row in rows)
    return rows, histories


def test_stream_forecasts_next_hour_for_every_point(spark, awkward_folder):
    run_forecast_stream(spark, awkward_folder)


def test_stream_beats_persistence_baseline(spark, sample):
    rows, histories = run_forecast_stream(spark, sample)
    errors = [
        (row.forecast - actual, row.current_occupancy - actual)
        for row in rows
        if (actual := histories[row.carpark_id].get(row.target_time)) is not None
    ]
    model_error, baseline_error = np.linalg.norm(errors, axis=0)
    assert model_error <= 0.8 * baseline_error


def test_stream_matches_batch_scoring_with_latest_model(spark, sample, warehouse):
    inputs = Inputs(spark, sample)
    last_slot = time("2020-01-05 23:50")
    is_last_slot = F.col("date_time") == clock.timestamp_lit(last_slot)
    deliver(
        live.SCORING_JOB,
        warehouse,
        inputs.availability.where(~is_last_slot),
        inputs.rainfall,
    )
    for cutoff in (CUTOFF - clock.WEEK, CUTOFF):
        live.train_live_model(warehouse, cutoff, inputs.carparks, inputs.stations)
    deliver(
        live.SCORING_JOB,
        warehouse,
        inputs.availability.where(is_last_slot),
        inputs.rainfall.limit(0),
    )

    examples = features.build_hour_ahead_examples(
        series.points(inputs.availability)
    ).where(is_last_slot)
    station_assignments = features.assign_stations_as_of(
        inputs.carparks, inputs.stations, CUTOFF
    )
    examples = features.with_local_rain(
        examples,
        station_assignments,
        features.aggregate_rainfall_by_slot(inputs.rainfall),
    )
    scored_df = ModelStore(warehouse, live.LIVE_MODEL).load(2).transform(examples)
    expected = dict(scored_df.select("carpark_id", hour_ahead.forecast()).collect())
    stored_df = (
        warehouse.table(live.NEXT_HOUR_FORECASTS).rows().where("model_version = 2")
    )
    stored_df = stored_df.where(
        F.col("target_time") == clock.timestamp_lit(last_slot + clock.HOUR)
    )
    assert expected
    assert dict(stored_df.select("carpark_id", "forecast").collect()) == pytest.approx(
        expected
    )
