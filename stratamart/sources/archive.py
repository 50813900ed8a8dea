"""Unpack the archive of source CSV files, which stores one table row per text line."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.numbers import integer_divide
from stratamart.schemas import BRONZE
from stratamart.sources import files
from stratamart.sources.csv_extracts import PART_OFFSET

LINES_PER_FILE = 1_000_000


def unpack_archive(
    lines: DataFrame,
    folder: str,
    sources: Collection[str] = tuple(BRONZE),
    lines_per_file: int = LINES_PER_FILE,
) -> str:
    """Write archived lines back to CSV files, in one subfolder of ``folder`` per source.

    Files longer than ``lines_per_file`` are split into parts, each with a header, so no single task
    writes a huge file. Each part's partition path records its line offset, so quarantined records
    still reference line numbers in the original file. Returns ``folder``.
    """
    line_no = F.col("line_no")
    text = F.col("line_text")
    header = F.coalesce(
        *[
            F.when(F.col("source_name") == name, ",".join(BRONZE[name].names))
            for name in sources
        ]
    )
    starts_new_part = (line_no > 1) & ((line_no - 1) % lines_per_file == 0)
    output_text = F.when(starts_new_part, F.concat_ws("\n", header, text)).otherwise(
        text
    )
    offset = F.greatest(
        integer_divide(line_no - 1, lines_per_file) * lines_per_file - 1, F.lit(0)
    )
    partition_columns = ["source_name", "file_id", PART_OFFSET]
    (
        lines.filter(F.col("source_name").isin(*sources))
        .withColumns({PART_OFFSET: offset, "line_text": output_text})
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_columns)
        .text(folder)
    )
    for name in sources:
        files.make_folder(lines.sparkSession, unpacked_source_path(folder, name))
    return folder


def unpacked_source_path(folder: str, source: str) -> str:
    """Return the partition path where ``unpack_archive`` writes the files for ``source``."""
    return files.partition_folder(folder, "source_name", source)
