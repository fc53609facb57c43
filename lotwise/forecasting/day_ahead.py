"""Day-ahead occupancy forecasts with prediction intervals (80% coverage by default)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.forecasting import features
from lotwise.forecasting.models import ModelSpec, predict
from lotwise.functions import clock
from lotwise.operators import series
from lotwise.operators.rows import scalar_aggregate
from lotwise.runtime import scratch_table
from lotwise.warehouse import Warehouse

DAY_AHEAD_SPEC = ModelSpec(
    "day_ahead", features.DAY_AHEAD_FEATURES, "occupancy", rule_of_thumb="habit"
)


def forecast_with_intervals(
    warehouse: Warehouse,
    availability: DataFrame,
    cutoff: datetime,
    coverage: float = 0.8,
    pooled_cases: int = clock.SLOTS_PER_DAY,
) -> DataFrame:
    """Train on data before ``cutoff``, then store and return the forecasts made at or after it.

    Intervals shrink each carpark's training residual quantiles towards the global quantiles, which
    carry the weight of ``pooled_cases`` examples. Coverage, interval width and MAE are written to
    ``reports/``.
    """
    examples = scratch_table(
        features.build_day_ahead_examples(
            series.repartition_by_carpark(series.points(availability))
        )
    )
    is_train = (F.col("date_time") < clock.timestamp_lit(cutoff)) & F.col("has_habit")
    model = DAY_AHEAD_SPEC.fit(examples.filter(is_train))
    scored = predict(model, examples).withColumn(
        "forecast", features.clip_to_unit_interval(F.col("prediction"))
    )
    scored_test = features.filter_starting_from(scored, cutoff + clock.DAY)
    with_intervals = _with_prediction_intervals(
        scored_test, scored.filter(is_train), coverage, pooled_cases
    )
    forecasts = warehouse.replace_as("day_ahead_forecasts", with_intervals)
    warehouse.replace_as("reports/day_ahead_forecasts", _evaluate_forecasts(forecasts))
    return forecasts


def _with_prediction_intervals(
    scored_test: DataFrame, scored_train: DataFrame, coverage: float, pooled_cases: int
) -> DataFrame:
    forecast = F.col("forecast")
    # Rounding to thousandths leaves at most 2,001 values, which bounds the cost of exact quantiles.
    residual = F.rint((F.col("occupancy") - forecast) * 1000).alias("thousandths")
    histogram = scored_train.groupBy("carpark_id", residual).count()
    quantiles = F.percentile(
        "thousandths", [(1 - coverage) / 2, (1 + coverage) / 2], F.col("count")
    )
    carpark_quantiles = histogram.groupBy("carpark_id").agg(
        quantiles.alias("own_band"), F.sum("count").alias("cases")
    )
    global_quantiles = F.coalesce(
        scalar_aggregate(histogram, quantiles), F.lit([-1000.0, 1000.0])
    )
    carpark_weight = F.col("cases") / (F.col("cases") + pooled_cases)

    def compute_bound(index: int) -> Column:
        adjustment = F.coalesce(
            carpark_weight * (F.col("own_band")[index] - global_quantiles[index]),
            F.lit(0.0),
        )
        return features.clip_to_unit_interval(
            forecast + (global_quantiles[index] + adjustment) / 1000
        )

    lower, upper = compute_bound(0), compute_bound(1)
    return scored_test.join(carpark_quantiles, "carpark_id", "left").select(
        "carpark_id",
        F.col("date_time").alias("target_time"),
        F.col("occupancy").alias("actual_occupancy"),
        forecast,
        F.least(lower, forecast).alias("lower_bound"),
        F.greatest(upper, forecast).alias("upper_bound"),
    )


def _evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    actual = F.col("actual_occupancy")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    return forecasts.agg(
        F.count("*").alias("cases"),
        F.avg(actual.between(lower, upper).cast("double")).alias("coverage"),
        F.avg(upper - lower).alias("mean_width"),
        F.avg(F.abs(F.col("forecast") - actual)).alias("mae"),
    )
