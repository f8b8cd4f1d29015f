"""Resumable end-to-end pipelines from raw CSV lines to scores.

A run writes one commit per stage to its work folder. When restarted with the same folder, it skips
completed stages and reruns the first incomplete one. A new folder starts a new run. Reusing a folder
with different inputs or settings raises an error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnscore.models.examples import Examples
from txnscore.models.logistic import LogisticSettings
from txnscore.models.run_log import new_run_id
from txnscore.models.scoring import score_transactions
from txnscore.models.search import Settings
from txnscore.models.store import SERVING_MODEL, ModelStore, TrainingRun
from txnscore.operators.preprocessor import Preprocessor
from txnscore.operators.splits import filter_labelled
from txnscore.operators.training_table import build_training_table
from txnscore.plans.ingest import TransactionStore, read_lines
from txnscore.plans.prepare import PREPROCESSOR, TRAINING_TABLE
from txnscore.plans.train import FULL_GRID, train_champion
from txnscore.schemas import SCORING_INPUT_SCHEMA
from txnscore.sources.commits import Commit, CommitLog, compute_input_fingerprint
from txnscore.sources.tables import read_table

# Callback that trains on the examples and uses the run to register a serving model.
Fit = Callable[[Examples, TrainingRun], object]


def refit(
    spark: SparkSession, csv_path: str, data_path: str, store_path: str, work_path: str
) -> DataFrame:
    """Ingest, label and preprocess raw CSV, refit logistic regression without tuning, and score new data."""

    def fit(examples: Examples, run: TrainingRun) -> None:
        run.register(SERVING_MODEL, LogisticSettings().fit(examples))

    return _run_stages(
        work_path,
        csv_path,
        data_path,
        ModelStore(spark, store_path),
        fit,
        LogisticSettings(),
    )


def rebuild(
    spark: SparkSession,
    csv_path: str,
    data_path: str,
    store_path: str,
    work_path: str,
    grid: Sequence[Settings] = FULL_GRID,
) -> DataFrame:
    """Ingest, label and preprocess raw CSV, tune both model families, register the champion, and score new data."""
    fit = partial(train_champion, grid=grid)
    return _run_stages(
        work_path, csv_path, data_path, ModelStore(spark, store_path), fit, tuple(grid)
    )


def _run_stages(
    work_path: str,
    csv_path: str,
    data_path: str,
    store: ModelStore,
    fit: Fit,
    settings: object,
) -> DataFrame:
    """Run the pipeline. Each stage reads only the committed output of earlier stages, never in-memory state.

    Training writes to a staging model store, which is then copied into the shared one. An interrupted and
    retried hyperparameter search therefore leaves no partial results in the shared store.
    """
    spark = store.spark
    stages = CommitLog(spark, work_path)
    new_data = read_table(spark, data_path, SCORING_INPUT_SCHEMA)
    run_id = _resolve_run_id(
        stages,
        compute_input_fingerprint(spark, [csv_path, data_path], store.path, settings),
    )

    ingested = stages.add_once("ingest", partial(_ingest, spark, csv_path))
    prepared = stages.add_once("prepare", partial(_prepare, spark, ingested))
    trained = stages.add_once("train", partial(_train, spark, prepared, fit, run_id))
    stages.add_once(
        "register", lambda _: store.adopt(ModelStore(spark, trained.path), run_id)
    )
    scored = stages.add_once("score", partial(_score, new_data, store, run_id))
    return spark.read.parquet(scored.path)


def _resolve_run_id(stages: CommitLog, fingerprint: int) -> int:
    """Get or create the run id in the first commit, so a resumed run finds its own model and is logged only once."""
    commits = stages.commits()
    first_commit = (
        commits[0]
        if commits
        else stages.add(f"run-{new_run_id()}-{fingerprint}", lambda _: None)
    )
    if not first_commit.label.endswith(f"-{fingerprint}"):
        raise ValueError(
            f"{stages.root} belongs to a run with other inputs or settings; give a new work folder"
        )
    return int(first_commit.label.split("-")[1])


def _ingest(spark: SparkSession, csv_path: str, output: Commit) -> None:
    TransactionStore(spark, output.path).load(read_lines(spark, csv_path))


def _prepare(spark: SparkSession, ingested: Commit, output: Commit) -> None:
    training_table, preprocessor = build_training_table(
        TransactionStore(spark, ingested.path).transactions()
    )
    training_table.write.parquet(f"{output.path}/{TRAINING_TABLE}")
    preprocessor.save(spark, f"{output.path}/{PREPROCESSOR}")


def _train(
    spark: SparkSession, prepared: Commit, fit: Fit, run_id: int, output: Commit
) -> None:
    preprocessor = Preprocessor.load(spark, f"{prepared.path}/{PREPROCESSOR}")
    labelled = filter_labelled(spark.read.parquet(f"{prepared.path}/{TRAINING_TABLE}"))
    run = TrainingRun(ModelStore(spark, output.path), preprocessor, run_id)
    fit(Examples(labelled, tuple(preprocessor.feature_names)), run)


def _score(
    transactions: DataFrame, store: ModelStore, run_id: int, output: Commit
) -> None:
    model = store.registry().load_run(run_id)
    scored = score_transactions(transactions, model)
    scored.withColumn("model_family", lit(model.classifier.family)).write.parquet(
        output.path
    )
