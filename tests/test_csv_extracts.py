"""Tests for reading CSV extracts. All lines are synthetic; some are deliberately malformed."""

from datetime import date
from pathlib import Path

from stratamart import schemas
from stratamart.session import build_session, new_scratch_folder
from stratamart.sources.archive import unpack_archive, unpacked_source_path
from stratamart.sources.csv_extracts import (
    ACCEPTED,
    parse_lines,
    read_lines,
    read_parsed,
    read_rejected_lines,
    write_parsed,
)
from tests.support import make_df, sorted_rows, settings

SCHEMA = schemas.layout(id=schemas.INT, name=schemas.TEXT, day=schemas.DATE)


def load(spark, path, schema=SCHEMA):
    parsed_dir = new_scratch_folder(spark, "parsed")
    write_parsed(parse_lines(read_lines(spark, str(path)), schema), parsed_dir)
    accepted_df = read_parsed(spark, [parsed_dir], ACCEPTED, schema).select(
        *schema.names
    )
    rejected_df = read_rejected_lines(spark, [parsed_dir]).select(
        "line_no", "reason", "bad_column"
    )
    return sorted_rows(accepted_df), sorted_rows(rejected_df)


def test_preserves_values_and_skips_blank_lines(spark, tmp_path):
    lines = ["any header", '+07," é\t" ,2024-02-29', "", "   ", ",,", "-2147483648, ,"]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    assert load(spark, tmp_path / "a.csv") == (
        [(None, None, None), (-(2**31), " ", None), (7, '" é\t" ', date(2024, 2, 29))],
        [],
    )


def test_leftmost_error_determines_rejection_reason(spark, tmp_path):
    errors_by_line = {
        '1,"a,b",': ("field_count", None),
        "\t": ("field_count", None),
        "x,a,x": ("bad_integer", "id"),
        " 1,a,": ("bad_integer", "id"),
        "1.0,a,": ("bad_integer", "id"),
        "2147483648,a,": ("bad_integer", "id"),
        "1,a,2023-02-29": ("bad_date", "day"),
        "1,a,2023-1-05": ("bad_date", "day"),
        "1,a,0000-01-01": ("bad_date", "day"),
    }
    (tmp_path / "a.csv").write_text("\n".join(["header", *errors_by_line]))
    expected = [
        (line_no, *error)
        for line_no, error in enumerate(errors_by_line.values(), start=2)
    ]
    assert load(spark, tmp_path) == ([], expected)


def test_skips_each_header_when_small_files_share_a_partition(spark, tmp_path):
    for i in range(30):
        header = "" if i % 2 else f"{i},a,"
        (tmp_path / f"{i}.csv").write_text(f"{header}\n{i},a,\n")
    bin_packing_conf = {
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.maxPartitionNum": 2,
    }
    with settings(spark, bin_packing_conf):
        assert load(spark, tmp_path) == ([(i, "a", None) for i in range(30)], [])
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "0"
        assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() <= 3


def test_reads_after_reusing_session_with_core_settings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("header\n1,a,\n")
    reused_session = build_session(settings={"spark.executor.memory": "3g"})
    assert load(reused_session, tmp_path) == ([(1, "a", None)], [])


def test_skips_only_header_when_file_has_multiple_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("".join(f"{i},a,\n" for i in range(500)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        assert (
            read_lines(spark, str(tmp_path)).select("block_start").distinct().count()
            > 10
        )
        assert load(spark, tmp_path) == ([(i, "a", None) for i in range(1, 500)], [])


def test_unpacks_large_archived_file_into_ordered_parts_with_headers(spark, tmp_path):
    lines = [
        (4, line_no, schemas.LOCATIONS, f"{line_no},x") for line_no in range(9, 0, -1)
    ]
    archive_df = make_df(
        spark, schemas.EXTRACT_LINES, lines + [(5, 1, "other", "x")]
    ).repartition(3)
    unpack_archive(archive_df, str(tmp_path), lines_per_file=4)

    unpacked_dir = Path(unpacked_source_path(str(tmp_path), schemas.LOCATIONS))
    assert [
        file.read_text().split() for file in sorted(unpacked_dir.rglob("*.txt"))
    ] == [
        ["1,x", "2,x", "3,x", "4,x"],
        ["cid,cntry", "5,x", "6,x", "7,x", "8,x"],
        ["cid,cntry", "9,x"],
    ]
    accepted, _ = load(spark, unpacked_dir, schemas.BRONZE[schemas.LOCATIONS])
    assert accepted == [(str(line_no), "x") for line_no in range(2, 10)]


def test_preserves_rejected_line_numbers_across_splits_and_part_files(spark, tmp_path):
    bad_line_numbers = [2, 400, 401, 402, 900, 1_000]
    texts = {
        n: "bad" if n in bad_line_numbers else "" if n % 7 == 0 else f"{n},x"
        for n in range(1, 1_001)
    }
    lines = [(1, line_no, schemas.LOCATIONS, text) for line_no, text in texts.items()]
    unpack_archive(
        make_df(spark, schemas.EXTRACT_LINES, lines), str(tmp_path), lines_per_file=400
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        _, rejected = load(spark, tmp_path, schemas.BRONZE[schemas.LOCATIONS])
    assert [line_no for line_no, *_ in rejected] == bad_line_numbers
