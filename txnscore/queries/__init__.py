"""Named queries over a directory of Parquet tables, each called as ``query(spark, data_dir)``.

Queries that write data use a new directory under ``spark.checkpoint.dir``.
Where a query has an exact expected result, equivalent DuckDB SQL is defined alongside it and
used as the reference implementation in tests.
"""
