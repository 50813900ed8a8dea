"""Parsing of CSV extracts: a header, then comma-separated fields with no quoting or escaping.

Files are read as splittable text and parsed with column expressions against a declared schema.
Spark's CSV reader is too permissive for a raw layer: it accepts '2024-1-5' as a date, silently
drops some blank-looking lines, and cannot report which field failed to parse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratamart.operators.joins import join_on
from stratamart.operators.rows import union_by_name
from stratamart.schemas import BIGINT, DATE, INT, TEXT, layout
from stratamart.sources import files
from stratamart.sources.parquet import STREAM_OPTIONS
from stratamart.sources.tables import read_folders

VERDICTS = ACCEPTED, REJECTED, SKIPPED = "accepted", "rejected", "skipped"

# When a file is stored in parts, each part's folder name encodes its line number offset.
PART_OFFSET = "line_offset"

# Block columns are set for every parsed line; the other audit columns only for rejected lines.
_BLOCK_SCHEMA = layout(file_path=TEXT, block_start=BIGINT)
_AUDIT_SCHEMA = layout(
    _BLOCK_SCHEMA, line_in_block=BIGINT, line_text=TEXT, reason=TEXT, bad_column=TEXT
)

# For each data type, the regex a field must match and the rejection reason if parsing fails.
_INTEGER_RULE = (r"\A[+-]?[0-9]+\z", "bad_integer")
_FIELD_RULES = {
    INT: _INTEGER_RULE,
    BIGINT: _INTEGER_RULE,
    DATE: (r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "bad_date"),
}

SMALL_FILE_BYTES = 1 << 20

_ROWS_PER_TASK_ID = 1 << 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines from a file, or recursively from a folder, numbered within each block.

    Large files are read one block per task. Small files are read whole so they can share a task.
    """
    block_size = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_small = F.col("_metadata.file_size") <= min(SMALL_FILE_BYTES, block_size)
    large_files_df = (
        _session_without_file_packing(spark)
        .read.text(path, recursiveFileLookup=True)
        .filter(~is_small)
    )
    small_files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    exploded_lines = F.posexplode(F.split("line_text", "\r\n|\r|\n")).alias(
        "line_in_block", "line_text"
    )
    return (
        _with_file_metadata(small_files_df)
        .select(*_BLOCK_SCHEMA.names, exploded_lines)
        .withColumn("line_in_block", F.col("line_in_block") + 1)
        .unionByName(number_lines(_with_file_metadata(large_files_df)))
    )


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream text lines from files as they arrive in a folder, one block per task."""
    reader = _session_without_file_packing(spark).readStream.options(
        **STREAM_OPTIONS | options
    )
    return _with_file_metadata(reader.text(folder, recursiveFileLookup=True))


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's 1-based position in its block. The input must be read one block per task."""
    position = F.monotonically_increasing_id() % _ROWS_PER_TASK_ID + 1
    return lines_df.withColumn("line_in_block", position)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of ``read_lines`` or ``number_lines`` against ``schema``.

    Every line gets a ``verdict``. Headers and blank lines are skipped, accepted lines populate the
    schema's columns, and rejected lines retain their raw text and the rejection reason.
    """
    fields = F.col("_fields")
    parse_error = F.col("_fault")
    is_header = (F.col("line_in_block") == 1) & (F.col("block_start") == 0)
    verdict = (
        F.when(is_header | _is_blank_line(), SKIPPED)
        .when(parse_error.isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    validated_df = (
        lines_df.withColumn("_fields", F.split("line_text", ","))
        .withColumn("_fault", _first_parse_error(fields, schema))
        .withColumn("verdict", verdict)
    )
    is_accepted = F.col("verdict") == ACCEPTED
    is_rejected = F.col("verdict") == REJECTED
    data_columns = [
        F.when(is_accepted & (F.get(fields, index) != ""), F.get(fields, index))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(schema)
    ]
    audit_columns = [
        F.when(is_rejected, F.col(name)).alias(name.removeprefix("_fault."))
        for name in ("line_in_block", "line_text", "_fault.reason", "_fault.bad_column")
    ]
    return validated_df.select(
        *data_columns, *_BLOCK_SCHEMA.names, *audit_columns, "verdict"
    )


def write_parsed(parsed_df: DataFrame, folder: str) -> None:
    """Write parsed lines partitioned by verdict, in a single pass over the input files."""
    files.write_partitioned(parsed_df, folder, "verdict", VERDICTS)


def verdict_folder(folder: str, verdict: str) -> str:
    """Return the partition folder that ``write_parsed`` uses for ``verdict``."""
    return files.partition_folder(folder, "verdict", verdict)


def read_parsed(
    spark: SparkSession,
    folders: Sequence[str],
    verdict: str,
    schema: StructType = StructType(),
) -> DataFrame:
    """Read the ``verdict`` partition of each folder, in the output format of ``parse_lines``."""
    partition_paths = [verdict_folder(folder, verdict) for folder in folders]
    return read_folders(
        spark, layout(schema, _AUDIT_SCHEMA), partition_paths
    ).withColumn("verdict", F.lit(verdict))


def read_rejected_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read rejected lines from ``folders``, each with its ``line_no`` in the source file.

    A task only knows a line's position within its block, so the offset is computed by counting the
    stored lines of preceding blocks. The count scans only two columns of negligible size.
    """
    lines_by_verdict = {
        verdict: read_parsed(spark, folders, verdict) for verdict in VERDICTS
    }
    running_total = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    blocks_df = (
        union_by_name(lines_by_verdict.values()).groupBy(*_BLOCK_SCHEMA.names).count()
    )
    blocks_df = blocks_df.withColumn("earlier", running_total - F.col("count"))
    part_pattern = f"/{PART_OFFSET}=([0-9]+)/[^/]+$"
    offset = F.coalesce(
        F.regexp_extract("file_path", part_pattern, 1).try_cast(BIGINT), F.lit(0)
    )
    return join_on(
        lines_by_verdict[REJECTED], blocks_df, _BLOCK_SCHEMA.names, "inner"
    ).select(
        F.regexp_replace("file_path", part_pattern, "").alias("file_path"),
        (offset + F.col("earlier") + F.col("line_in_block")).alias("line_no"),
        "line_text",
        "reason",
        "bad_column",
    )


def find_invalid_lines(
    lines_df: DataFrame, source_col: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return the numbered lines that a load would reject, with ``reason`` and ``bad_column``.

    ``source_col`` selects each line's schema; lines from sources not in ``schemas`` are ignored.
    """
    parse_error = F.coalesce(
        *[
            F.when(
                F.col(source_col) == name, _first_parse_error(F.col("_fields"), schema)
            )
            for name, schema in schemas.items()
        ]
    )
    # A filter on the error would be pushed below the split, re-splitting each line once per field.
    exploded_error = F.inline(F.array_compact(F.array(parse_error)))
    data_lines_df = lines_df.filter((F.col("line_no") != 1) & ~_is_blank_line())
    split_df = data_lines_df.withColumn("_fields", F.split("line_text", ","))
    return split_df.select(*lines_df.columns, exploded_error)


def _session_without_file_packing(spark: SparkSession) -> SparkSession:
    """Return a clone of the session that never packs multiple files into one task.

    A row's position in its task then equals its position in its block, so headers can be identified
    by position, regardless of content, without a shuffle or a second pass.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    block_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", block_size)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF("file_path", "block_start", "line_text")


def _is_blank_line() -> Column:
    return F.trim("line_text") == ""


def _first_parse_error(fields: Column, schema: StructType) -> Column:
    """Return the first parse error, checking fields left to right, or null if all are valid."""

    def build_error(reason: str, column: str | None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), F.lit(column).cast(TEXT).alias("bad_column")
        )

    parse_error = F.when(
        F.size(fields) != len(schema), build_error("field_count", None)
    )
    for index, field in enumerate(schema):
        if field.dataType != TEXT:
            pattern, reason = _FIELD_RULES[field.dataType]
            raw_value = F.get(fields, index)
            is_valid = (
                raw_value.rlike(pattern)
                & raw_value.try_cast(field.dataType).isNotNull()
            )
            parse_error = parse_error.when(
                (raw_value != "") & ~is_valid, build_error(reason, field.name)
            )
    return parse_error
