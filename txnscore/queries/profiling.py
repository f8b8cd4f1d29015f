"""Data profiling queries for the payments table: shape, missing values, distributions and the fraud label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.plans.report import profile
from txnscore.profiling.completeness import (
    missing_counts,
    missing_indicators,
    missing_patterns,
    overview,
    preview,
)
from txnscore.profiling.correlation import correlation_matrix
from txnscore.profiling.density import kernel_density
from txnscore.profiling.distributions import NumericProfile, approximate_summary
from txnscore.profiling.frequencies import class_balance, frequent_values, value_counts
from txnscore.profiling.payments import fraud_by_category, refunds_by_group
from txnscore.queries.preprocessing import build_unpivot_sql
from txnscore.runtime import new_scratch_path
from txnscore.schemas import (
    PAYMENT_CATEGORICAL_FEATURES,
    PAYMENT_KEY,
    PAYMENT_LABEL_COLUMN,
)
from txnscore.sources.tables import load_table, get_table_path
from txnscore.streaming.arrivals import create_table_stream_source
from txnscore.streaming.profiles import read_tracked_profile, track_profile

# The SQL definitions need explicit column lists; the Spark queries select these columns by data type.
_NUMERIC_COLUMNS = (
    "amount",
    "fee",
    "balance_after",
    "settle_seconds",
    "pricing_plan",
    "layout_version",
    "cashback",
    "fraud_result",
)
_TEXT_COLUMNS = (
    "payment_ref",
    "account_ref",
    "started_at",
    *PAYMENT_CATEGORICAL_FEATURES,
    "memo",
)

_NUMERIC_STATS_SQL = f"""
cells AS (
    SELECT *, if(isfinite(cell), cell, NULL) AS x
    FROM ({build_unpivot_sql("(SELECT *, row_number() OVER () AS id FROM wallet_payments)", _NUMERIC_COLUMNS)})),
described AS (
    SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM cells GROUP BY column_name),
fenced AS (
    SELECT *, CASE WHEN x < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN x > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM cells JOIN described USING (column_name) WHERE x IS NOT NULL)
"""
_MISSING_FLAGS_SQL = """
layout AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
               AS data_type
    FROM (DESCRIBE wallet_payments)),
flags AS (
    SELECT row_number() OVER () AS id,
           COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(try_cast(COLUMNS(*) AS DOUBLE)))
    FROM wallet_payments),
gaps AS (
    SELECT * FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE gap)
    JOIN layout USING (column_name))
"""


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the payments table."""
    return preview(_load_payments(spark, data_dir))


PREVIEW_SQL = "SELECT * FROM wallet_payments ORDER BY ALL NULLS LAST LIMIT 5"


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's row count with each column's data type and non-missing count."""
    return overview(_load_payments(spark, data_dir))


OVERVIEW_SQL = f"""
WITH {_MISSING_FLAGS_SQL}
SELECT column_name, column_no, data_type, count(*) AS row_count, count(*) FILTER (NOT gap) AS present
FROM gaps GROUP BY ALL
"""


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of missing values for each column that has any."""
    return missing_counts(overview(_load_payments(spark, data_dir)))


MISSING_COUNTS_SQL = f"""
WITH {_MISSING_FLAGS_SQL}
SELECT column_name, count(*) FILTER (gap) AS missing, avg(gap::INT) AS share
FROM gaps GROUP BY column_name HAVING bool_or(gap)
"""


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of missing columns, using row-level indicators written to Parquet."""
    path = new_scratch_path(spark, "missing-map")
    missing_flags = missing_indicators(_load_payments(spark, data_dir), PAYMENT_KEY)
    missing_flags.write.parquet(path)
    return missing_patterns(
        spark.read.schema(missing_flags.schema).parquet(path).drop(PAYMENT_KEY)
    )


MISSING_PATTERNS_SQL = f"""
WITH {_MISSING_FLAGS_SQL}
SELECT missing_columns, missing_count, count(*) AS row_count
FROM (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (gap), '') AS missing_columns,
             (count(*) FILTER (gap))::INT AS missing_count
      FROM gaps GROUP BY id)
GROUP BY ALL
"""


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return NumericProfile(_load_payments(spark, data_dir)).summary()


NUMERIC_SUMMARY_SQL = f"WITH {_NUMERIC_STATS_SQL} SELECT * FROM described"


def profile_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric summary statistics in a single scan, with approximate quartiles and distinct counts."""
    return approximate_summary(_load_payments(spark, data_dir))


def profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process payments as a stream and return the stored running statistics for the numeric columns."""
    work_dir = new_scratch_path(spark, "running-profile")
    source = create_table_stream_source(data_dir, "wallet_payments")
    schema = _load_payments(spark, data_dir).schema.toDDL()
    track_profile(
        spark, source, schema, f"{work_dir}/profile", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_tracked_profile(spark, f"{work_dir}/profile")


RUNNING_PROFILE_SQL = f"""
WITH {_NUMERIC_STATS_SQL}
SELECT column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL OR isnan(cell)) AS missing,
       count(x) AS value_count, count(*) FILTER (x < 0) AS negatives, avg(x) AS mean, stddev_samp(x) AS std_dev,
       min(x) AS min_value, max(x) AS max_value
FROM cells GROUP BY column_name
"""


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each numeric column, deriving the bin count from the data."""
    return NumericProfile(_load_payments(spark, data_dir)).histogram()


HISTOGRAM_SQL = f"""
WITH {_NUMERIC_STATS_SQL},
layouts AS (
    SELECT column_name, min_value = max_value AS flat, if(flat, min_value - 0.5, min_value) AS origin,
           if(flat, 1, max_value - min_value) AS r,
           if(flat, 1, ceil(greatest(log2(value_count) + 1, least(
               2 * sqrt(value_count), r * pow(value_count, 1 / 3) / nullif(2 * (q3 - q1), 0)))))::INT AS k
    FROM described WHERE value_count > 0),
counted AS (
    SELECT column_name, least(floor((x - origin) * k / r), k - 1)::INT AS bin_no, count(*) AS n
    FROM cells JOIN layouts USING (column_name) WHERE x IS NOT NULL GROUP BY ALL)
SELECT column_name, bin_no, origin + bin_no * r / k AS lower_edge, origin + (bin_no + 1) * r / k AS upper_edge,
       coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM layouts) LEFT JOIN counted USING (column_name, bin_no)
"""


def profile_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) at 200 grid points for each numeric column."""
    return kernel_density(_load_payments(spark, data_dir))


def profile_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binned KDE, accurate to within 1% of peak density, at a cost nearly independent of cardinality."""
    return kernel_density(_load_payments(spark, data_dir), binned=True)


DENSITY_SQL = f"""
WITH {_NUMERIC_STATS_SQL},
grid AS (
    SELECT column_name, point_no::INT AS point_no, min_value + point_no * (max_value - min_value) / 199 AS grid_value,
           std_dev * pow(value_count, -0.2) AS h
    FROM described, range(200) AS points(point_no) WHERE min_value < max_value),
curves AS (
    SELECT column_name, point_no, grid_value, avg(exp(-pow((grid_value - x) / h, 2) / 2) / h / sqrt(2 * pi())) AS y
    FROM grid JOIN cells USING (column_name) GROUP BY ALL)
SELECT column_name, point_no, grid_value, if(y < 1e-30, 0, y) AS density FROM curves
"""


def profile_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each numeric column."""
    return NumericProfile(_load_payments(spark, data_dir)).box_statistics()


BOX_STATISTICS_SQL = f"""
WITH {_NUMERIC_STATS_SQL}
SELECT column_name, q1, median, q3, least(min(x) FILTER (side IS DISTINCT FROM 'low'), q1) AS lower_whisker,
       greatest(max(x) FILTER (side IS DISTINCT FROM 'high'), q3) AS upper_whisker,
       count(*) FILTER (side = 'low') AS low_outliers, count(*) FILTER (side = 'high') AS high_outliers
FROM fenced GROUP BY column_name, q1, median, q3
"""


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside their column's 1.5 * IQR fences, with their payment keys."""
    return NumericProfile(_load_payments(spark, data_dir)).outliers(PAYMENT_KEY)


OUTLIERS_SQL = f"""
WITH {_NUMERIC_STATS_SQL} SELECT column_name, payment_ref, x AS outlier_value, side FROM fenced WHERE side IS NOT NULL
"""


def profile_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    return correlation_matrix(_load_payments(spark, data_dir))


CORRELATION_SQL = f"""
WITH {_NUMERIC_STATS_SQL}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (id) GROUP BY ALL
"""


def profile_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the fraud label."""
    return class_balance(_load_payments(spark, data_dir), PAYMENT_LABEL_COLUMN)


CLASS_BALANCE_SQL = """
SELECT fraud_result, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM wallet_payments WHERE fraud_result IS NOT NULL GROUP BY fraud_result
"""


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and frequency ranks for each string column."""
    return value_counts(_load_payments(spark, data_dir))


VALUE_COUNTS_SQL = f"""
SELECT column_name, cell AS column_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) AS frequency_rank
FROM ({build_unpivot_sql("wallet_payments", _TEXT_COLUMNS)}) WHERE cell IS NOT NULL GROUP BY column_name, cell
"""


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in each string column, such as high-volume accounts."""
    return frequent_values(_load_payments(spark, data_dir))


def refund_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refund counts, amounts and associated fraud by product and channel."""
    return refunds_by_group(_load_payments(spark, data_dir))


REFUNDS_SQL = """
SELECT product_category, channel_id, count(*) FILTER (amount >= 0) AS charges, count(*) FILTER (amount < 0) AS refunds,
       sum(greatest(amount, 0)) AS charge_total, sum(least(amount, 0)) AS refund_total,
       refunds / count(*) AS refund_share, count(*) FILTER (amount >= 0 AND fraud_result = 1) AS fraud_charges,
       count(*) FILTER (amount < 0 AND fraud_result = 1) AS fraud_refunds
FROM wallet_payments WHERE isfinite(amount) GROUP BY product_category, channel_id
"""


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift for each product, channel, currency and country."""
    return fraud_by_category(_load_payments(spark, data_dir))


FRAUD_RATES_SQL = f"""
WITH labelled AS (SELECT * FROM wallet_payments WHERE fraud_result IN (0, 1))
SELECT column_name, cell AS category, count(*) AS row_count, sum(fraud_result)::BIGINT AS frauds,
       avg(fraud_result) AS fraud_rate, fraud_rate / nullif((SELECT avg(fraud_result) FROM labelled), 0) AS lift
FROM ({build_unpivot_sql("labelled", PAYMENT_CATEGORICAL_FEATURES)}) WHERE cell IS NOT NULL GROUP BY column_name, cell
"""


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profile tables and return one summary row per column."""
    return profile(
        spark,
        get_table_path(data_dir, "wallet_payments"),
        PAYMENT_LABEL_COLUMN,
        new_scratch_path(spark, "report"),
    )


COLUMN_SUMMARY_SQL = f"""
SELECT column_name, if(data_type = 'string', 'text', 'numeric') AS kind, row_count, row_count - present AS missing,
       mean, std_dev, min_value, q1, median, q3, max_value,
       if(kind = 'numeric', coalesce(beyond, 0), NULL) AS outliers,
       if(kind = 'text', coalesce(n, 0), NULL) AS distinct_values, top_value,
       if(kind = 'text', coalesce(most, 0), NULL) AS top_count
FROM ({OVERVIEW_SQL})
LEFT JOIN ({NUMERIC_SUMMARY_SQL}) USING (column_name)
LEFT JOIN (SELECT column_name, low_outliers + high_outliers AS beyond FROM ({BOX_STATISTICS_SQL})) USING (column_name)
LEFT JOIN (SELECT column_name, count(*) AS n, arg_min(column_value, frequency_rank) AS top_value, max(row_count) AS most
           FROM ({VALUE_COUNTS_SQL}) GROUP BY column_name) USING (column_name)
"""


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "wallet_payments")
