"""Hour-ahead forecasts of occupancy and the risk of being full, each from one global model.

Both jobs train on data available before a cutoff, save the model, score the later examples with
the reloaded model, and write evaluation metrics to ``reports/``.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.forecasting import features
from lotwise.forecasting.features import (
    CALENDAR_FEATURES,
    FULLNESS_FEATURES,
    HISTORY_FEATURES,
    LOCAL_WEATHER_FEATURES,
)
from lotwise.forecasting.models import (
    ModelStore,
    ModelSpec,
    logistic,
    predict,
    root_mean_square,
)
from lotwise.operators import series
from lotwise.runtime import scratch_table
from lotwise.sources.inputs import Inputs
from lotwise.warehouse import Warehouse

OCCUPANCY_MODEL = "occupancy"
RISK_MODEL = "full_risk"

WEATHER_SPEC = ModelSpec(
    "habits_and_weather",
    (*HISTORY_FEATURES, *CALENDAR_FEATURES, *LOCAL_WEATHER_FEATURES),
    "change",
)
FULL_RISK_SPEC = ModelSpec(
    "fullness", FULLNESS_FEATURES, "later_full", logistic, rule_of_thumb="usually_full"
)


def build_labelled_examples(points: DataFrame) -> DataFrame:
    """Build hour-ahead examples, keeping only those with a label."""
    return features.build_hour_ahead_examples(points).filter(
        F.col("change").isNotNull()
    )


def build_weather_examples(inputs: Inputs, as_of: datetime) -> DataFrame:
    """Return :func:`build_labelled_examples` with each carpark's local weather features."""
    points = features.with_local_weather(
        series.unpack_point_bundles(series.build_point_bundles(inputs.availability)),
        inputs.temperature,
        inputs.rainfall,
        inputs.carparks,
        inputs.stations,
        as_of,
    )
    return build_labelled_examples(points)


def materialize_training_columns(
    examples: DataFrame, specs: Iterable[ModelSpec]
) -> DataFrame:
    """Materialize the columns that ``specs`` need, to avoid recomputing them on each pass."""
    model_columns = [name for spec in specs for name in (*spec.features, spec.label)]
    column_names = dict.fromkeys(
        ["carpark_id", "date_time", "occupancy", "later_occupancy", *model_columns]
    )
    return scratch_table(examples.select(*column_names))


def train_and_save(
    store: ModelStore, spec: ModelSpec, examples: DataFrame, cutoff: datetime
) -> int:
    """Train on examples labelled before ``cutoff``, promote the model and return its version."""
    return store.promote(
        spec.fit(features.filter_labelled_before(examples, cutoff)), spec, cutoff
    )


def forecast() -> Column:
    """Return the current occupancy plus the predicted change, clipped to [0, 1]."""
    return features.clip_to_unit_interval(
        F.col("occupancy") + F.col("prediction")
    ).alias("forecast")


def forecast_occupancy(
    warehouse: Warehouse, examples: DataFrame, cutoff: datetime
) -> DataFrame:
    """Forecast occupancy for :func:`build_weather_examples` rows at or after ``cutoff``."""
    scored = _train_and_predict(
        ModelStore(warehouse, OCCUPANCY_MODEL), WEATHER_SPEC, examples, cutoff
    )
    forecasts = warehouse.replace_as(
        "occupancy_forecasts",
        scored.select(
            "carpark_id",
            F.col("date_time").alias("origin_time"),
            F.col("occupancy").alias("current_occupancy"),
            F.col("later_occupancy").alias("actual_occupancy"),
            forecast(),
        ),
    )
    actual = F.col("actual_occupancy")
    metrics = forecasts.agg(
        F.count("*").alias("cases"),
        root_mean_square(F.col("forecast") - actual).alias("rmse"),
        root_mean_square(F.col("current_occupancy") - actual).alias("no_change_rmse"),
    )
    warehouse.replace_as("reports/occupancy_forecasts", metrics)
    return forecasts


def forecast_full_risk(
    warehouse: Warehouse, availability: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the probability that a non-full carpark is full in an hour, from ``cutoff`` on."""
    non_full_examples = build_labelled_examples(series.points(availability)).filter(
        F.col("free_lots") > 0
    )
    scored = _train_and_predict(
        ModelStore(warehouse, RISK_MODEL), FULL_RISK_SPEC, non_full_examples, cutoff
    )
    risks = warehouse.replace_as(
        "full_risks",
        scored.select(
            "carpark_id",
            F.col("date_time").alias("origin_time"),
            (F.col("later_full") == 1).alias("became_full"),
            F.col("prediction").alias("probability"),
        ),
    )
    warehouse.replace_as("reports/full_risks", _evaluate_risk_forecasts(risks))
    return risks


def _evaluate_risk_forecasts(risks: DataFrame) -> DataFrame:
    label = F.col("became_full").cast("double")
    # Bin probabilities into 10,000 thresholds to build the ROC curve without sorting all examples.
    threshold = F.rint(F.col("probability") * 10_000).alias("rawPrediction")
    histogram = risks.groupBy(threshold, label.alias("label")).count()
    evaluator = BinaryClassificationEvaluator(weightCol="count", numBins=0)
    auc = None if risks.isEmpty() else evaluator.evaluate(histogram)
    return risks.agg(
        F.count("*").alias("cases"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg((F.col("probability") - label) ** 2).alias("mean_squared_error"),
        F.var_pop(label).alias("constant_mean_squared_error"),
    )


def _train_and_predict(
    store: ModelStore, spec: ModelSpec, examples: DataFrame, cutoff: datetime
) -> DataFrame:
    examples = materialize_training_columns(examples, [spec])
    model = store.load(train_and_save(store, spec, examples, cutoff))
    return predict(model, features.filter_starting_from(examples, cutoff))
