"""Select the hour-ahead serving model by backtesting on rolling time splits."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.forecasting import features, hour_ahead
from lotwise.forecasting.features import CALENDAR_FEATURES, HISTORY_FEATURES
from lotwise.forecasting.models import (
    UNTRAINED,
    ModelStore,
    ModelSpec,
    predict,
    root_mean_square,
)
from lotwise.functions import clock
from lotwise.operators.quality import require_rows
from lotwise.operators.rows import union_all
from lotwise.runtime import checkpoint, run_concurrently
from lotwise.warehouse import Warehouse

SERVING = "serving"

CALENDAR_ONLY_SPEC = ModelSpec("calendar", ("occupancy", *CALENDAR_FEATURES), "change")
CANDIDATE_SPECS = (
    ModelSpec("habits", HISTORY_FEATURES, "change"),
    ModelSpec("habits_and_calendar", (*HISTORY_FEATURES, *CALENDAR_FEATURES), "change"),
    hour_ahead.WEATHER_SPEC,
)


def select_model(
    warehouse: Warehouse,
    examples: DataFrame,
    candidates: Sequence[ModelSpec] = CANDIDATE_SPECS,
    splits: int = 3,
    split_length: timedelta = clock.DAY,
    min_improvement: float = 0.01,
) -> DataFrame:
    """Backtest candidates against the serving model, and promote one that is clearly better.

    Each of the last ``splits`` periods is a test set for models trained on all earlier data. The
    serving model is evaluated as saved, unless its training data overlaps the period, in which
    case its spec is refitted to avoid leakage. Without a serving model, the baseline is a
    no-change forecast. If the best candidate reduces mean RMSE by more than the fraction
    ``min_improvement``, it is retrained on all examples and promoted.

    Returns the stored metrics, one row per model and split.
    """
    store = ModelStore(warehouse, hour_ahead.OCCUPANCY_MODEL)
    latest_time = (
        require_rows(examples, "the set of forecast cases")
        .agg(F.max("date_time"))
        .first()[0]
    )
    test_starts = [
        latest_time + clock.SLOT - split_length * offset
        for offset in range(splits, 0, -1)
    ]
    serving = store.serving()
    serving_model = store.load(serving["version"]) if serving else None

    def get_baseline_model(start: datetime) -> PipelineModel | None:
        if (
            not serving
            or serving["recipe"] == UNTRAINED
            or serving["trained_until"] <= start
        ):
            return serving_model
        specs_by_name = {
            spec.name: spec
            for spec in (CALENDAR_ONLY_SPEC, *CANDIDATE_SPECS, *candidates)
        }
        if serving["recipe"] not in specs_by_name:
            raise ValueError(
                f"a fair backtest needs {serving['recipe']!r} among the candidates"
            )
        return specs_by_name[serving["recipe"]].fit(
            features.filter_labelled_before(examples, start)
        )

    def backtest(spec: ModelSpec | None, start: datetime) -> DataFrame:
        test_examples = features.filter_starting_from(examples, start).filter(
            F.col("date_time") < clock.timestamp_lit(start + split_length)
        )
        model = (
            spec.fit(features.filter_labelled_before(examples, start))
            if spec
            else get_baseline_model(start)
        )
        scored = (
            predict(model, test_examples)
            if model
            else test_examples.withColumn("prediction", F.lit(0.0))
        )
        return scored.select(
            F.lit(spec.name if spec else SERVING).alias("model"),
            clock.timestamp_lit(start).alias("test_start"),
            (hour_ahead.forecast() - F.col("later_occupancy")).alias("error"),
        )

    trials = [
        partial(backtest, *trial) for trial in product([None, *candidates], test_starts)
    ]
    metrics = checkpoint(
        union_all(run_concurrently(warehouse.spark, *trials))
        .groupBy("model", "test_start")
        .agg(
            F.count("*").alias("cases"), root_mean_square(F.col("error")).alias("rmse")
        )
    )

    mean_rmse = dict(metrics.groupBy("model").avg("rmse").collect())
    best_spec = min(candidates, key=lambda spec: mean_rmse[spec.name])
    should_promote = mean_rmse[best_spec.name] < mean_rmse[SERVING] * (
        1 - min_improvement
    )
    if should_promote:
        hour_ahead.train_and_save(
            store, best_spec, examples, latest_time + features.HORIZON + clock.SLOT
        )
    is_promoted = (F.col("model") == best_spec.name) & F.lit(should_promote)
    return warehouse.replace_as(
        "reports/model_selection", metrics.withColumn("promoted", is_promoted)
    )
