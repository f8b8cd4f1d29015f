"""Feature engineering and preprocessing as ``pyspark.ml`` stages.

Use them to train any MLlib classifier on raw transactions and save it with the standard writer::

    Pipeline(stages=[TransactionFeatures(), Preprocessing(), GBTClassifier(labelCol="is_high_risk")])
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnscore.operators.features import with_features
from txnscore.operators.metrics import evaluate
from txnscore.operators.preprocessor import Preprocessor
from txnscore.schemas import CATEGORICAL_FEATURES, LABEL_COLUMN, NUMERIC_FEATURES


class TransactionFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds calendar features and per-customer amount statistics."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset)


class PreprocessingModel(
    Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the feature vector produced by a fitted preprocessor."""

    state = Param(
        Params._dummy(),
        "state",
        "the fitted preprocessor, as JSON",
        TypeConverters.toString,
    )

    def __init__(
        self, preprocessor: Preprocessor = Preprocessor(), output_col: str = "features"
    ):
        super().__init__()
        self._set(state=json.dumps(preprocessor.to_record()), outputCol=output_col)

    def to_preprocessor(self) -> Preprocessor:
        return Preprocessor.from_record(json.loads(self.getOrDefault(self.state)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        return (
            self.to_preprocessor()
            .transform(dataset, output_col)
            .withColumn(output_col, array_to_vector(col(output_col)))
        )


class Preprocessing(
    Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits median imputation and scaling for numeric columns, and mode imputation and one-hot encoding for categoricals."""

    numeric = Param(
        Params._dummy(), "numeric", "numeric input columns", TypeConverters.toListString
    )
    categorical = Param(
        Params._dummy(),
        "categorical",
        "text input columns",
        TypeConverters.toListString,
    )

    def __init__(
        self,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        output_col: str = "features",
    ):
        super().__init__()
        self._set(
            numeric=list(numeric), categorical=list(categorical), outputCol=output_col
        )

    def _fit(self, dataset: DataFrame) -> PreprocessingModel:
        preprocessor = Preprocessor.fit(
            dataset,
            self.getOrDefault(self.numeric),
            self.getOrDefault(self.categorical),
        )
        return PreprocessingModel(preprocessor, self.getOutputCol())


def fit_and_evaluate(
    estimator: Estimator,
    train_df: DataFrame,
    test_df: DataFrame,
    params: dict | None = None,
    label: str = LABEL_COLUMN,
) -> tuple[Model, DataFrame]:
    """Fit any probabilistic MLlib classifier or pipeline, and return it with one row of test metrics."""
    model = estimator.fit(train_df, params or {})
    scored_df = model.transform(test_df).withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )
    return model, evaluate(scored_df, [], label)
