"""Helpers for adding derived columns to a DataFrame with an arbitrary schema."""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratamart.llm.arrays import slices_by_weight

# Takes Arrow arrays and returns the output columns as arrays or lists.
BatchFunction = Callable[..., Sequence]

SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES = 4 << 20
# Large enough to fit a whole Arrow batch in one slice; a batch may exceed its limit by one row.
MAX_UNSLICED_BATCH_BYTES = ARROW_BATCH_BYTES * 5 // 4
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator so that downstream expressions do not re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(value)))


def filter_on_derived_columns(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns that ``transform`` adds or replaces, and return the original rows."""
    row_column = unique_column_name(df, "row")
    return (
        transform(df.withColumn(row_column, F.struct("*")))
        .where(condition)
        .select(f"{row_column}.*")
    )


def with_text_fields(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    text: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``batch_fn`` from ``text`` and ``extra_cols``.

    Only these inputs leave the JVM. Each call to ``batch_fn`` receives about ``slice_bytes`` of
    text, or one longer text. Null text becomes an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def text_fields(*columns: pa.Array) -> pa.Array:
        batches = _map_slices(batch_fn, columns, arrow_schema, slice_bytes)
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    limit_arrow_batches(df.sparkSession)
    name = unique_column_name(df, "fields")
    result = with_column_once(df, name, text_fields(_sanitize_text(text), *extra_cols))
    return result.withColumns(
        {field: F.col(name)[field] for field in spark_schema.names}
    ).drop(name)


def summarize_texts(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    text: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each slice of texts and return partial counts for the caller to sum.

    Texts are sanitized and sliced as in ``with_text_fields``. ``batch_fn`` may yield its counts in
    chunks if they can be much larger than the input.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _map_slices(batch_fn, batch.columns, arrow_schema, slice_bytes)

    limit_arrow_batches(df.sparkSession)
    inputs = [
        column.alias(f"c{i}")
        for i, column in enumerate([_sanitize_text(text), *extra_cols])
    ]
    return df.select(*inputs).mapInArrow(summarize_batches, spark_schema)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless a limit is already configured."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def _sanitize_text(text: str) -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(text).cast("string")), F.lit(""))


def _map_slices(
    batch_fn: BatchFunction,
    columns: Sequence[pa.Array],
    arrow_schema: pa.Schema,
    slice_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for row_slice in slices_by_weight(
        pc.binary_length(columns[0]).to_numpy() + 1, slice_bytes
    ):
        result = batch_fn(*[column[row_slice] for column in columns])
        for chunk in result if isinstance(result, Generator) else [result]:
            yield pa.record_batch(list(chunk), schema=arrow_schema)
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()
