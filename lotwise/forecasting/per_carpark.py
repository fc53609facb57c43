"""Lightweight per-carpark models. Each function takes staged availability records."""

from datetime import datetime, timedelta
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.analytics.occupancy import build_lagged_pairs
from lotwise.forecasting.features import HORIZON, clip_to_unit_interval
from lotwise.forecasting.models import root_mean_square
from lotwise.functions import clock
from lotwise.functions.clock import SLOTS_PER_DAY
from lotwise.operators import series

BASELINES = {"hour_ago": clock.HOUR, "day_ago": clock.DAY, "week_ago": clock.WEEK}


def backtest_baselines(availability: DataFrame) -> DataFrame:
    """Compute per-carpark MAE and RMSE for the naive lag baselines that any model must beat."""
    method = F.coalesce(
        *(
            F.when(F.col("lag_minutes") == lag // timedelta(minutes=1), name)
            for name, lag in BASELINES.items()
        )
    )
    error = F.col("earlier") - F.col("occupancy")
    metrics = (
        build_lagged_pairs(availability, list(BASELINES.values()))
        .groupBy("carpark_id", "lag_minutes")
        .agg(
            F.count("*").alias("cases"),
            F.avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        )
    )
    return metrics.select("carpark_id", method.alias("method"), "cases", "mae", "rmse")


def fit_ridge_models(
    availability: DataFrame,
    cutoff: datetime,
    penalty: float = 0.01,
    min_train_examples: int = 100,
) -> DataFrame:
    """Regress occupancy on its hour and day lags, training before ``cutoff`` and testing after.

    With three coefficients the normal equations have a closed form, so all carparks are fitted
    by column arithmetic on window sums, reusing the shuffle that computes the lags.
    """
    hour_lag = F.col("hour")
    day_lag = F.col("day")
    occupancy = F.col("occupancy")
    is_train = F.col("date_time") < clock.timestamp_lit(cutoff)
    lag_columns = {
        "hour": series.value_at_offset(occupancy, -clock.HOUR),
        "day": series.value_at_offset(occupancy, -clock.DAY),
    }
    terms = {"one": F.lit(1.0), "hour": hour_lag, "day": day_lag, "now": occupancy}
    carpark_window = Window.partitionBy("carpark_id")
    sums = {
        f"{a}_{b}": F.sum(F.when(is_train, terms[a] * terms[b])).over(carpark_window)
        for a, b in combinations_with_replacement(terms, 2)
    }
    points = series.with_slot_number(series.points(availability))
    examples = points.withColumns(lag_columns).dropna().withColumns(sums)

    penalised_count = F.col("one_one") + penalty

    def reduced_entry(a: str, b: str) -> Column:
        """Return an entry of the normal equations after eliminating the intercept."""
        entry = (
            F.col(f"{a}_{b}") - F.col(f"one_{a}") * F.col(f"one_{b}") / penalised_count
        )
        return entry + penalty if a == b else entry

    hh = reduced_entry("hour", "hour")
    hd = reduced_entry("hour", "day")
    dd = reduced_entry("day", "day")
    determinant = hh * dd - hd * hd
    hour_weight = (
        reduced_entry("hour", "now") * dd - reduced_entry("day", "now") * hd
    ) / determinant
    day_weight = (
        reduced_entry("day", "now") * hh - reduced_entry("hour", "now") * hd
    ) / determinant
    lag_contribution = hour_weight * F.col("one_hour") + day_weight * F.col("one_day")
    intercept = (F.col("one_now") - lag_contribution) / penalised_count

    coefficients = {
        "intercept": intercept,
        "hour_weight": hour_weight,
        "day_weight": day_weight,
    }
    predicted = (
        F.col("intercept")
        + F.col("hour_weight") * hour_lag
        + F.col("day_weight") * day_lag
    )
    return (
        examples.withColumns(coefficients)
        .groupBy("carpark_id", *coefficients)
        .agg(
            F.count_if(is_train).alias("train_cases"),
            F.count_if(~is_train).alias("test_cases"),
            root_mean_square(F.when(~is_train, predicted - occupancy)).alias(
                "test_rmse"
            ),
        )
        .filter(F.col("train_cases") >= min_train_examples)
    )


def forecast_with_seasonal_smoothing(
    availability: DataFrame,
    smoothing_level: float = 0.1,
    smoothing_seasonal: float = 0.3,
) -> DataFrame:
    """Forecast each carpark's next hour by exponential smoothing with additive daily seasonality.

    Each step depends on the previous one, which no built-in aggregate can express. Spark collects
    each carpark's points (at most 144 a day), and NumPy vectorises each step across a batch of
    carparks.
    """
    horizon_steps = np.arange(1, HORIZON // clock.SLOT + 1)

    @F.arrow_udf("array<double>")
    def forecast_batch(histories: pa.Array) -> pa.Array:
        slots, occupancy = (field.to_numpy() for field in histories.flatten().flatten())
        lengths = histories.value_lengths().to_numpy()
        start_idx = np.cumsum(lengths) - lengths
        levels = occupancy[start_idx]
        seasonal = np.zeros((len(lengths), SLOTS_PER_DAY))
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths > step)
            point_idx = start_idx[active] + step
            seasonal_idx = active, slots[point_idx] % SLOTS_PER_DAY
            error = occupancy[point_idx] - levels[active] - seasonal[seasonal_idx]
            levels[active] += smoothing_level * error
            seasonal[seasonal_idx] += smoothing_seasonal * error
        target_slots = (
            slots[start_idx + lengths - 1, None] + horizon_steps
        ) % SLOTS_PER_DAY
        forecasts = levels[:, None] + np.take_along_axis(seasonal, target_slots, axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(lengths) + 1) * len(horizon_steps), forecasts.ravel()
        )

    histories = (
        series.with_slot_number(series.build_partitioned_series(availability))
        .groupBy("carpark_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot_no", "occupancy"))).alias(
                "history"
            )
        )
    )
    smoothed = histories.select(
        "carpark_id",
        F.element_at("history", -1)["slot_no"].alias("last_slot"),
        F.size("history").cast("bigint").alias("points"),
        F.posexplode(forecast_batch("history")).alias("step", "forecast"),
    )
    return smoothed.select(
        "carpark_id",
        clock.period_start(F.col("last_slot") + F.col("step") + 1).alias("target_time"),
        clip_to_unit_interval(F.col("forecast")).alias("forecast"),
        "points",
    )
