"""Occupancy forecasts. Models are trained on data before the cutoff and tested on data after it."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.forecasting import clusters, day_ahead, hour_ahead, per_carpark, selection
from lotwise.forecasting.models import ModelStore
from lotwise.queries import CUTOFF
from lotwise.sources.inputs import Inputs
from lotwise.warehouse import Warehouse


def forecast_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest naive occupancy baselines (one-hour, one-day and one-week lags) for each carpark."""
    return per_carpark.backtest_baselines(Inputs(spark, data_dir).availability)


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each carpark's next hour using exponential smoothing with daily seasonality."""
    return per_carpark.forecast_with_seasonal_smoothing(
        Inputs(spark, data_dir).availability
    )


def carpark_regression_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store one hour-ahead ridge regression model per carpark, with its test error."""
    models = per_carpark.fit_ridge_models(Inputs(spark, data_dir).availability, CUTOFF)
    return Warehouse.scratch(spark).replace_as("carpark_models", models)


def availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hour-ahead occupancy per carpark from usage, calendar and weather features."""
    examples_df = hour_ahead.build_weather_examples(Inputs(spark, data_dir), CUTOFF)
    return hour_ahead.forecast_occupancy(Warehouse.scratch(spark), examples_df, CUTOFF)


def full_carpark_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a carpark with available lots will be full in an hour."""
    reports = Inputs(spark, data_dir).availability
    return hour_ahead.forecast_full_risk(Warehouse.scratch(spark), reports, CUTOFF)


def day_ahead_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each carpark's occupancy a day ahead, with an 80% prediction interval."""
    reports = Inputs(spark, data_dir).availability
    return day_ahead.forecast_with_intervals(Warehouse.scratch(spark), reports, CUTOFF)


def carpark_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group carparks into four usage clusters by their average daily profile."""
    return clusters.cluster_by_usage(
        Warehouse.scratch(spark), Inputs(spark, data_dir).availability
    )


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a calendar-only model, backtest candidates against it, and promote the best."""
    warehouse = Warehouse.scratch(spark)
    baseline_spec = selection.CALENDAR_ONLY_SPEC
    examples_df = hour_ahead.build_weather_examples(Inputs(spark, data_dir), CUTOFF)
    examples_df = hour_ahead.materialize_training_columns(
        examples_df, [baseline_spec, *selection.CANDIDATE_SPECS]
    )
    store = ModelStore(warehouse, hour_ahead.OCCUPANCY_MODEL)
    hour_ahead.train_and_save(store, baseline_spec, examples_df, CUTOFF)
    return selection.select_model(warehouse, examples_df)
