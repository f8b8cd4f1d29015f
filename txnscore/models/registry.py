"""Model registry backed by a Parquet table that any engine can read.

Each version stores its stage, its family, the preprocessor that it was trained with, and either
``intercept`` and ``weights`` or ``trees``. A forest's trees may span several rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, try_element_at
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnscore.functions.columns import nested_literal
from txnscore.models.forest import ForestModel
from txnscore.models.logistic import LogisticModel
from txnscore.models.packed_trees import STORED_DDL
from txnscore.operators.preprocessor import PREPROCESSOR_DDL, Preprocessor
from txnscore.sources import filesystem
from txnscore.sources.commits import Commit, CommitLog

Classifier = LogisticModel | ForestModel

PRODUCTION, STAGING, ARCHIVED, UNSTAGED = STAGES = (
    "Production",
    "Staging",
    "Archived",
    "None",
)

_MODEL_DDL = (
    f"model_version bigint, model_stage string, model_family string, {PREPROCESSOR_DDL}, "
    f"intercept double, weights array<double>, feature_count int, part_no int, trees {STORED_DDL}"
)


@dataclass(frozen=True)
class SavedModel:
    """A classifier and its preprocessor, which is empty if it was trained on precomputed feature vectors."""

    version: int
    classifier: Classifier
    preprocessor: Preprocessor


def load_model(
    models: DataFrame,
    version: int | None = None,
    stage: str | None = None,
    family: str | None = None,
) -> SavedModel:
    """Load the latest model version that matches all the given filters."""
    requested = {"model_version": version, "model_stage": stage, "model_family": family}
    conditions = {
        column: value for column, value in requested.items() if value is not None
    }
    matching_df = models
    for column, value in conditions.items():
        matching_df = matching_df.where(col(column) == value)
    latest_row = (
        matching_df.select("model_version").orderBy(desc("model_version")).first()
    )
    if latest_row is None:
        raise LookupError(f"no saved model matches {conditions}")
    return _from_rows(models.where(col("model_version") == latest_row[0]))


def list_model_versions(models: DataFrame) -> list[int]:
    """Return the distinct model versions in ascending order."""
    return sorted(row[0] for row in models.select("model_version").distinct().collect())


class ModelRegistry:
    """An append-only registry of the immutable versions of one named model."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = CommitLog(spark, path)
        self._stages = CommitLog(spark, f"{self._versions.root}/stages")

    def register(
        self, classifier: Classifier, preprocessor: Preprocessor, run_id: int
    ) -> int:
        """Save a model as the next version and return its number. Idempotent: a rerun keeps its original version."""

        def write(commit: Commit) -> None:
            _to_rows(
                self._spark, SavedModel(commit.number, classifier, preprocessor)
            ).write.parquet(commit.path)

        return self._versions.add_once(f"run-{run_id}", write).number

    def promote(self, version: int, stage: str = PRODUCTION) -> None:
        """Transition a version to a stage. Transitions are recorded in a separate commit log."""
        if stage not in STAGES:
            raise ValueError(f"stage must be one of {STAGES}, not {stage!r}")
        if version not in (commit.number for commit in self._versions.commits()):
            raise LookupError(f"{self._versions.root} has no version {version}")
        self._stages.add(f"{version}.{stage}", lambda _: None)

    def table(self) -> DataFrame:
        """Return all versions with their current stages. The path may also be a plain Parquet table of models."""
        commits = self._versions.commits()
        if not commits:
            if not filesystem.find(self._spark, self._versions.root):
                raise FileNotFoundError(f"no saved models at {self._versions.root}")
            return self._spark.read.parquet(self._versions.root)
        stage_map = nested_literal(
            dict(commit.label.split(".") for commit in self._stages.commits()),
            "map<string, string>",
        )
        stage = coalesce(
            try_element_at(stage_map, col("model_version").cast("string")),
            "model_stage",
        )
        models_df = self._spark.read.schema(_MODEL_DDL).parquet(
            *(commit.path for commit in commits)
        )
        return models_df.withColumn("model_stage", stage)

    def load(self, version: int | None = None, stage: str | None = None) -> SavedModel:
        """Load a specific version, the latest in a stage, or by default the latest overall."""
        return load_model(self.table(), version, stage)

    def load_run(self, run_id: int) -> SavedModel:
        """Load the version registered by a training run."""
        run_commits = self._versions.commits(f"run-{run_id}")
        if not run_commits:
            raise LookupError(
                f"run {run_id} registered nothing in {self._versions.root}"
            )
        return self.load(run_commits[0].number)


def _from_rows(model_df: DataFrame) -> SavedModel:
    record = model_df.drop("trees").toArrow().slice(0, 1).to_pylist()[0]
    preprocessor = Preprocessor.from_record(record)
    if record["model_family"] == LogisticModel.family:
        classifier = LogisticModel(record["intercept"], tuple(record["weights"]))
    elif record["model_family"] == ForestModel.family:
        classifier = ForestModel.from_rows(
            model_df, record.get("feature_count") or len(preprocessor.feature_names)
        )
    else:
        raise ValueError(f"unknown model family {record['model_family']!r}")
    return SavedModel(record["model_version"], classifier, preprocessor)


def _to_rows(spark: SparkSession, model: SavedModel) -> DataFrame:
    """Serialize a logistic model as one row, or a forest as one row per tree so no row or task grows with the forest."""
    classifier = model.classifier
    schema = StructType.fromDDL(_MODEL_DDL)
    arrow_schema = to_arrow_schema(schema)
    common_fields = {
        "model_version": model.version,
        "model_stage": UNSTAGED,
        "model_family": classifier.family,
        "feature_count": classifier.feature_count,
        **model.preprocessor.to_record(),
    }
    if isinstance(classifier, LogisticModel):
        family_fields = {
            "intercept": classifier.intercept,
            "weights": classifier.weights,
            "part_no": 0,
            "trees": [],
        }
        return spark.createDataFrame(
            pa.Table.from_pylist([common_fields | family_fields], arrow_schema), schema
        )

    family_fields = {"intercept": 0.0, "weights": []}
    return classifier.to_rows(
        spark.createDataFrame(
            pa.Table.from_pylist([common_fields | family_fields], arrow_schema), schema
        )
    )
