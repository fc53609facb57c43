"""Model specifications and a versioned store for trained models."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotwise.warehouse import TableSpec, Warehouse, columns

# Recorded in place of the spec name for a model that only applies the fallback heuristic.
UNTRAINED = "untrained"

_log = logging.getLogger(__name__)


def ridge() -> Estimator:
    """Create a ridge regression estimator with a small L2 penalty, fitted in a single pass."""
    return GeneralizedLinearRegression(family="gaussian", regParam=1e-4)


def logistic() -> Estimator:
    """Create a logistic regression estimator. Its probabilities need no further calibration."""
    return LogisticRegression(family="binomial", regParam=1e-5, maxIter=25)


@dataclass(frozen=True)
class ModelSpec:
    """A model's training configuration: its ``features``, ``label`` and estimator.

    ``rule_of_thumb`` is a SQL expression for the cold-start fallback prediction, used when there
    is no training data yet.
    """

    name: str
    features: tuple[str, ...]
    label: str
    method: Callable[[], Estimator] = ridge
    rule_of_thumb: str = "0D"

    def fit(self, examples: DataFrame) -> PipelineModel:
        """Fit on all ``examples``. The returned pipeline assembles its own feature vector."""
        if examples.isEmpty():
            _log.warning(
                "%s has nothing to train on and follows its rule of thumb", self.name
            )
            fallback_sql = f"SELECT *, {self.rule_of_thumb} AS prediction FROM __THIS__"
            return PipelineModel([SQLTransformer(statement=fallback_sql)])
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        return Pipeline(stages=[assembler, self.method().setLabelCol(self.label)]).fit(
            examples
        )


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``prediction``: the expected label, or a classifier's positive-class probability."""
    scored = model.transform(examples)
    if "probability" in scored.columns:
        scored = scored.withColumn("prediction", vector_to_array("probability")[1])
    return scored.select(*examples.columns, "prediction")


class ModelStore:
    """Versioned storage for one model. The latest version is the serving model."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse = warehouse
        self._name = name
        schema = columns("version int, recipe string, trained_until timestamp_ntz")
        self.versions = warehouse.table(TableSpec(f"models/{name}/versions", schema))

    def serving(self) -> Row | None:
        """Return the serving model's ``version``, ``recipe`` and ``trained_until``, if any."""
        return self.versions.read().orderBy(F.desc("version")).first()

    def promote(
        self, model: PipelineModel, spec: ModelSpec, trained_until: datetime
    ) -> int:
        """Save a new version and return the serving version number.

        The version is registered last, so a partially saved model is never served. A fallback
        model is registered as :data:`UNTRAINED`, and is skipped if a trained model is serving.
        """
        serving = self.serving()
        spec_name = (
            UNTRAINED if isinstance(model.stages[-1], SQLTransformer) else spec.name
        )
        if spec_name == UNTRAINED and serving and serving["recipe"] != UNTRAINED:
            return serving["version"]
        version = serving["version"] + 1 if serving else 1
        model.write().overwrite().save(self._path(version))
        column_names = list(self.versions.spec.columns)
        self.versions.insert_values(column_names, (version, spec_name, trained_until))
        return version

    def load(self, version: int) -> PipelineModel:
        """Load a saved model version."""
        return PipelineModel.load(self._path(version))

    def _path(self, version: int) -> str:
        return self._warehouse.path("models", self._name, f"v{version}")


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean square of ``error`` (RMSE)."""
    return F.sqrt(F.avg(error * error))
