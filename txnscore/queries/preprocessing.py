"""Imputation, scaling and encoding queries, as individual steps and as a fitted preprocessor."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators.drift import find_unseen_categories
from txnscore.operators.features import with_features
from txnscore.operators.imputation import fill_with_medians, fill_with_modes
from txnscore.operators.preprocessor import (
    Preprocessor,
    fit_transaction_preprocessor,
    numeric_statistics,
    transaction_series,
)
from txnscore.operators.scaling import standardize
from txnscore.operators.training_table import (
    build_design_matrix,
    stored_amount_summaries,
)
from txnscore.plans.prepare import prepare
from txnscore.queries.customers import FEATURES_SQL_TEMPLATE, TRANSACTION_FEATURES_SQL
from txnscore.runtime import new_scratch_path
from txnscore.schemas import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PAYMENT_CATEGORICAL_FEATURES,
    PAYMENT_KEY,
    PAYMENT_LABEL_COLUMN,
    RAW_NUMERIC_FEATURES,
    TRANSACTION_KEYS,
    get_numeric_columns,
)
from txnscore.sources.tables import load_table, get_table_path


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing transaction amount, age and income values with each column's exact median."""
    transactions = load_table(spark, data_dir, "customer_txns")
    return fill_with_medians(
        transactions.select(*TRANSACTION_KEYS, *RAW_NUMERIC_FEATURES),
        RAW_NUMERIC_FEATURES,
    )


MEDIAN_FILLED_SQL = """
WITH numbers AS (
    SELECT customer_id, transaction_id, transaction_date, age::DOUBLE AS age,
           if(isfinite(transaction_amount), transaction_amount, NULL) AS amount,
           if(isfinite(income), income, NULL) AS income
    FROM customer_txns)
SELECT customer_id, transaction_id, transaction_date,
       coalesce(amount, (SELECT median(amount) FROM numbers)) AS transaction_amount,
       coalesce(age, (SELECT median(age) FROM numbers)) AS age,
       coalesce(income, (SELECT median(income) FROM numbers)) AS income
FROM numbers
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the categorical transaction features with each column's mode."""
    transactions = load_table(spark, data_dir, "customer_txns")
    return fill_with_modes(
        transactions.select(*TRANSACTION_KEYS, *CATEGORICAL_FEATURES),
        CATEGORICAL_FEATURES,
    )


_MODE_SQL = "(SELECT {0} FROM {1} WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)"
MODE_FILLED_SQL = f"""
SELECT customer_id, transaction_id, transaction_date,
       {", ".join(f"coalesce({c}, {_MODE_SQL.format(c, 'customer_txns')}) AS {c}" for c in CATEGORICAL_FEATURES)}
FROM customer_txns
"""


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all numeric payment columns except the label to zero mean and unit variance."""
    payments = load_table(spark, data_dir, "wallet_payments")
    numeric_columns = get_numeric_columns(payments, without=[PAYMENT_LABEL_COLUMN])
    return standardize(payments.select(PAYMENT_KEY, *numeric_columns), numeric_columns)


STANDARDIZED_PAYMENTS_SQL = """
WITH doubles AS (
    SELECT payment_ref,
           COLUMNS('^(amount|fee|balance_after|settle_seconds|pricing_plan|layout_version|cashback)$')::DOUBLE
    FROM wallet_payments),
finite AS (
    SELECT payment_ref, if(isfinite(COLUMNS(* EXCLUDE payment_ref)), COLUMNS(* EXCLUDE payment_ref), NULL)
    FROM doubles)
SELECT payment_ref,
       (COLUMNS(* EXCLUDE payment_ref) - avg(COLUMNS(* EXCLUDE payment_ref)) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE payment_ref)) OVER (), 0), 1)
FROM finite
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode payment product, channel, currency and country, with feature names in the column metadata."""
    payments = load_table(spark, data_dir, "wallet_payments")
    encoder = Preprocessor.fit(payments, categorical=PAYMENT_CATEGORICAL_FEATURES)
    return encoder.transform(payments, "indicators").select(PAYMENT_KEY, "indicators")


# SQL templates for unpivoting a table to (position, column_name, cell) and fitting a preprocessor on the result.
UNPIVOT_SQL_TEMPLATE = """
SELECT *, unnest(range({count})) AS position, unnest({names}) AS column_name, unnest([{cells}]) AS cell FROM {table}
"""


def build_unpivot_sql(table: str, columns: tuple[str, ...]) -> str:
    return UNPIVOT_SQL_TEMPLATE.format(
        count=len(columns), names=list(columns), cells=", ".join(columns), table=table
    )


_FITTED_CATEGORIES_SQL = """
SELECT coalesce(list(struct_pack(column_name, most_frequent, categories) ORDER BY position), []) AS category_features
FROM (SELECT position, column_name, first(cell ORDER BY n DESC, cell) AS most_frequent,
             list(cell ORDER BY cell) AS categories
      FROM (SELECT position, column_name, cell, count(*) AS n FROM ({}) WHERE cell IS NOT NULL GROUP BY ALL)
      GROUP BY ALL)
"""
_INDICATORS_SQL = """
flatten([[(category = coalesce(map({names}, [{cells}])[f.column_name], f.most_frequent))::DOUBLE
          FOR category IN f.categories] FOR f IN category_features])
"""
ONE_HOT_PAYMENTS_SQL = f"""
SELECT payment_ref,
       {_INDICATORS_SQL.format(names=list(PAYMENT_CATEGORICAL_FEATURES), cells=", ".join(PAYMENT_CATEGORICAL_FEATURES))} AS indicators
FROM wallet_payments, ({_FITTED_CATEGORIES_SQL.format(build_unpivot_sql("wallet_payments", PAYMENT_CATEGORICAL_FEATURES))})
"""


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on historical transactions, save and reload it, and describe its output features."""
    return _round_trip_preprocessor(spark, data_dir).describe(spark)


def preprocess_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform new transactions into feature vectors using the saved preprocessor fitted on historical data."""
    features_df = with_features(load_table(spark, data_dir, "new_txns"))
    return (
        _round_trip_preprocessor(spark, data_dir)
        .transform(features_df)
        .select("row_id", "features")
    )


def _round_trip_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    transactions = load_table(spark, data_dir, "customer_txns")
    path = new_scratch_path(spark, "preprocessor")
    fit_transaction_preprocessor(
        transactions, stored_amount_summaries(transactions)
    ).save(spark, path)
    return Preprocessor.load(spark, path)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each transaction, with feature names in the column metadata."""
    matrix, _ = build_design_matrix(load_table(spark, data_dir, "customer_txns"))
    return matrix


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the design matrix with its proxy label to CSV, save the preprocessor, and return the matrix."""
    return prepare(
        spark,
        get_table_path(data_dir, "customer_txns"),
        new_scratch_path(spark, "prepared"),
    )


_HISTORY_AND_FIT_SQL = f"""
history AS ({TRANSACTION_FEATURES_SQL}),
filled AS (
    SELECT position, column_name, median(cell) OVER (PARTITION BY position) AS median, coalesce(cell, median) AS x
    FROM ({build_unpivot_sql("history", NUMERIC_FEATURES)})),
numbers AS (
    SELECT position, column_name, median, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM filled WHERE x IS NOT NULL GROUP BY ALL),
fitted AS (
    SELECT (SELECT list(struct_pack(column_name, median, mean, scale) ORDER BY position) FROM numbers)
               AS numeric_features,
           ({_FITTED_CATEGORIES_SQL.format(build_unpivot_sql("history", CATEGORICAL_FEATURES))}) AS category_features)
"""
VECTOR_SQL = f"""
[(coalesce(map({list(NUMERIC_FEATURES)}, [{", ".join(NUMERIC_FEATURES)}])[f.column_name], f.median) - f.mean) / f.scale
 FOR f IN numeric_features]
|| {_INDICATORS_SQL.format(names=list(CATEGORICAL_FEATURES), cells=", ".join(CATEGORICAL_FEATURES))}
"""
FITTED_PREPROCESSOR_SQL = f"""
WITH {_HISTORY_AND_FIT_SQL},
features AS (
    SELECT position, 'num__' || column_name AS feature_name, column_name AS source_column, median, mean, scale
    FROM numbers
    UNION ALL BY NAME
    SELECT 100 + block AS position, 'cat__' || f.column_name || '_' || category AS feature_name,
           f.column_name AS source_column, category, f.most_frequent
    FROM (SELECT block, f, unnest(f.categories) AS category
          FROM (SELECT generate_subscripts(category_features, 1) AS block, unnest(category_features) AS f FROM fitted)))
SELECT (row_number() OVER (ORDER BY position, category) - 1)::INT AS feature_no, * EXCLUDE (position) FROM features
"""
DESIGN_MATRIX_SQL = f"""
WITH {_HISTORY_AND_FIT_SQL}
SELECT customer_id, transaction_id, transaction_date, {VECTOR_SQL} AS features FROM history, fitted
"""
PREPROCESSED_NEW_ROWS_SQL = f"""
WITH {_HISTORY_AND_FIT_SQL}
SELECT row_id, {VECTOR_SQL} AS features
FROM ({FEATURES_SQL_TEMPLATE.format(table="new_txns", keys="customer_id")}), fitted
"""


def fit_preprocessor_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the preprocessor's numeric statistics using approximate medians (relative rank error 0.001)."""
    transactions = load_table(spark, data_dir, "customer_txns")
    get_series = partial(
        transaction_series, transactions, stored_amount_summaries(transactions)
    )
    return numeric_statistics(
        get_series, NUMERIC_FEATURES, transactions, rank_error=0.001
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in new transactions that do not appear in the historical data."""
    return find_unseen_categories(
        load_table(spark, data_dir, "customer_txns"),
        load_table(spark, data_dir, "new_txns"),
    )


UNSEEN_CATEGORIES_SQL = f"""
SELECT column_name, cell AS category, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       count(*) / (SELECT count(*) FROM new_txns) AS share
FROM ({build_unpivot_sql("new_txns", CATEGORICAL_FEATURES)})
ANTI JOIN ({build_unpivot_sql("customer_txns", CATEGORICAL_FEATURES)}) USING (column_name, cell)
WHERE cell IS NOT NULL
GROUP BY column_name, cell
"""
