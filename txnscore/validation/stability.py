"""Score and label drift over time: population stability index and monthly label transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    count,
    greatest,
    lag,
    lit,
    log,
    log2,
    md5,
    substring,
)

from txnscore.models.registry import SavedModel
from txnscore.models.scoring import (
    with_feature_vector,
    score_transactions,
    score_vectors,
)
from txnscore.operators.customers import rfm_table
from txnscore.operators.features import with_nested_batch_features
from txnscore.operators.joins import lookup_join
from txnscore.operators.kmeans import KMeansSettings
from txnscore.operators.labels import Segmentation
from txnscore.operators.order_statistics import RankIndex, assign_band
from txnscore.operators.snapshots import monthly_rfm
from txnscore.runtime import materialize
from txnscore.schemas import LABEL_COLUMN

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
_MIN_BIN_PROPORTION = 1e-4


def compute_population_stability(
    history: DataFrame, batches: DataFrame, model: SavedModel, num_bins: int = 10
) -> DataFrame:
    """Compute each batch's share of rows per historical score quantile bin and its population stability index (PSI).

    By convention, a PSI below 0.1 means no significant drift, and one above 0.25 calls for retraining.

    Scores depend on batch size because customer totals are computed within each batch. To get a comparable baseline,
    the history is randomly split into 2**k batches, each roughly the size of the incoming batch.
    """
    history_count = history.count()
    if not history_count:
        raise ValueError("the history has no rows to compare the deliveries with")
    split_depth = greatest(
        F.round(log2(history_count / col("rows"))).cast("int"), lit(0)
    )
    sizes_df = materialize(
        batches.groupBy("batch_id")
        .agg(count("*").alias("rows"))
        .withColumn("series", split_depth)
    )
    baseline_df = _score_in_batches(
        history, model, sizes_df.agg(collect_set("series")).first()[0]
    )
    bin_col = assign_band(
        RankIndex(baseline_df).band_edges(num_bins), col("series"), col("value")
    ).alias("band")
    expected_df = materialize(
        baseline_df.groupBy("series", bin_col).agg(
            (count("*") / history_count).alias("history_share")
        )
    )

    scored_df = score_transactions(batches, model, within=["batch_id"]).withColumn(
        "value", col("probability")
    )
    scores_with_size_df = lookup_join(
        scored_df.select("batch_id", "value"),
        sizes_df,
        ["batch_id"],
        rows_per_key="rows",
    )
    actual_counts_df = scores_with_size_df.groupBy("batch_id", bin_col).count()
    row_count = coalesce("count", lit(0))
    shares_df = (
        sizes_df.join(expected_df, "series")
        .join(actual_counts_df, ["batch_id", "band"], "left")
        .select(
            "batch_id",
            "band",
            row_count.alias("row_count"),
            (row_count / col("rows")).alias("share"),
            "history_share",
        )
    )
    actual_share, expected_share = (
        greatest(name, lit(_MIN_BIN_PROPORTION)) for name in ("share", "history_share")
    )
    psi = F.sum(
        (actual_share - expected_share) * log(actual_share / expected_share)
    ).over(Window.partitionBy("batch_id"))
    return shares_df.withColumn("stability_index", psi)


def _score_in_batches(
    history: DataFrame, model: SavedModel, split_depths: Sequence[int]
) -> DataFrame:
    """Score the full history split into 2**k batches, returning one series for each k in ``split_depths``."""
    row_key = concat_ws(
        ":", "customer_id", "transaction_id", col("transaction_date").cast("date")
    )
    hashed_df = history.withColumn(
        "lot", conv(substring(md5(row_key), 1, 12), 16, 10).cast("bigint")
    )
    scored_df = score_vectors(
        with_feature_vector(
            with_nested_batch_features(hashed_df, "lot", split_depths),
            model,
            unrolled=True,
        ),
        model,
    )
    return materialize(
        scored_df.select(
            "series", col("probability").alias("value"), lit(1).alias("weight")
        )
    )


def count_label_transitions(
    transactions: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Count the customers whose label changed or stayed the same between consecutive month ends.

    One segmentation is fitted on the full history and applied to every month, so transitions reflect changes in
    customer behavior rather than in the model. ``was_high_risk`` is null in a customer's first month.
    """
    segmentation = Segmentation.fit(materialize(rfm_table(transactions)), settings)
    previous_label = lag(LABEL_COLUMN).over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    monthly_df = segmentation.apply(monthly_rfm(transactions)).withColumn(
        "was_high_risk", previous_label
    )
    return monthly_df.groupBy("month_start", "was_high_risk", LABEL_COLUMN).agg(
        count("*").alias("customers")
    )
