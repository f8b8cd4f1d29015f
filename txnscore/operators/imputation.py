"""Impute missing values with a column's exact median or mode."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, negative, struct

from txnscore.functions.columns import named
from txnscore.functions.numbers import finite
from txnscore.operators.categories import count_values
from txnscore.operators.order_statistics import RankIndex, as_series


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and non-finite numbers with the median of the column's finite values, if it has any.

    Unlike MLlib's imputer, this averages the two middle values when the count is even.
    """
    quantiles = RankIndex(partial(as_series, df, columns)).quantiles([0.5])
    medians = {columns[index]: median for index, (median,) in quantiles.items()}
    return df.withColumns(
        {
            name: coalesce(finite(named(name)), lit(medians.get(name)))
            for name in columns
        }
    )


def fill_with_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null strings with the column's mode, breaking ties in ascending code point order.

    Only one value per column is collected to the driver, regardless of cardinality.
    """
    most_frequent = F.min(struct(negative("row_count"), "column_value"))["column_value"]
    modes = dict(
        count_values(df, columns).groupBy("column_name").agg(most_frequent).collect()
    )
    return df.withColumns(
        {name: coalesce(named(name), lit(modes.get(name))) for name in columns}
    )
