"""How operators carry a corpus's columns along, and how they hand its texts to code inside tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from txnscore.llm.arrays import balanced_slices
from txnscore.schemas import require_columns

# What a finding about a text is joined back on. The hash tells apart texts that share an id or have none.
TEXT_KEY = ("doc_id", "text_hash")
TEXT = "row.text"

# A kernel needs a few dozen times the bytes of the texts that it works on.
SLICE_BYTES = 2 << 20
# A batch on its way to Python is held several times over outside the heap, and Spark's default suits short rows.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def nest_rows(docs: DataFrame) -> DataFrame:
    """The ``TEXT_KEY`` of each row, with all its columns in the struct ``row``, safe from name clashes.

    Every operator begins here, so this also gives ``BATCH_SETTING`` a value fit for texts unless the session has one.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, _BATCH_BYTES)
    require_columns(docs, ("doc_id", "text"), "the corpus")
    typed = docs.withColumn("text", col("text").cast("string"))
    return typed.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )


def unnest_rows(table: DataFrame, *results: Column | str) -> DataFrame:
    """Undo :func:`enclosed` and append results, which replace any columns of the same name."""
    taken = {name.lower() for name in table.select(*results).columns}
    carried = [
        name for name in table.schema["row"].dataType.names if name.lower() not in taken
    ]
    return table.select(*(col("row")[name].alias(name) for name in carried), *results)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of up to about ``slice_bytes``, which bounds the memory needed to work on them."""
    yield from balanced_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, slice_bytes
    )
    # A worker outlives its task, and neither Arrow's allocator nor the C library's can use what the other keeps.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    kernel: Callable[..., pa.Array], ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function from a kernel that takes an array of texts, and any others, and gives a value per text."""

    def over_slices(*columns: pa.Array) -> pa.Array:
        parts = text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [kernel(*(column[part] for column in columns)) for part in parts]
        )

    over_slices.__name__ = getattr(kernel, "func", kernel).__name__.lstrip("_")
    return arrow_udf(over_slices, ddl)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class. A worker keeps it from task to task."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
