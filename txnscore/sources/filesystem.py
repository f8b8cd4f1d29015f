"""File operations missing from the DataFrame API, for any file system that Spark supports.

Delete, move and overwrite operations are intentionally omitted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

_PARQUET_MAGIC = b"PAR1"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str, last: int | None = None) -> list[str]:
    """List paths matching a glob pattern, sorted by name and optionally limited to the ``last`` N."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    indices = range(len(statuses))
    return [
        statuses[index].getPath().toString()
        for index in (indices[-last:] if last else indices)
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def compute_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata hash that changes when a data file at or under ``path`` is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return (
        files.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )


def is_parquet_path(spark: SparkSession, pattern: str) -> bool:
    """Check whether the first data file at or under a path is Parquet, using magic bytes rather than the extension."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    first_file = _find_first_data_file(fs, fs.globStatus(hadoop_path) or ())
    if first_file is None:
        raise FileNotFoundError(f"no data files at {pattern}")
    stream = fs.open(first_file)
    try:
        return [stream.read() for _ in _PARQUET_MAGIC] == list(_PARQUET_MAGIC)
    finally:
        stream.close()


def _find_first_data_file(fs, statuses):
    for status in statuses:
        path = status.getPath()
        if path.getName().startswith(("_", ".")):
            continue
        data_file = (
            _find_first_data_file(fs, fs.listStatus(path))
            if status.isDirectory()
            else path
        )
        if data_file is not None:
            return data_file
    return None
