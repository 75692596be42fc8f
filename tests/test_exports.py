"""Test parsing and type casting of delimited export files. The malformed lines are synthetic."""

import gzip
from datetime import datetime

import pytest

from tests.odd_tables import HEADER
from tillsight.functions.dates import parse_date
from tillsight.plans.lines import load_export_files
from tillsight.sources import exports
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import LINE_COLUMNS


def parse_and_collect(spark, raw_lines, separator=";"):
    rows = [("file", line_no, text) for line_no, text in enumerate(raw_lines, start=2)]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line_text string"
    )
    return exports.parse_export_lines(lines_df, separator).orderBy("line_no").collect()


def test_fields_are_unquoted_without_trimming(spark):
    (row,) = parse_and_collect(spark, ['C1; 7" A ;"x;""y""";-3;"";0.50;12.0;\r'])
    assert [row[c] for c in LINE_COLUMNS] == [
        "C1",
        ' 7" A ',
        'x;"y"',
        -3,
        None,
        0.5,
        12,
        None,
    ]


def test_reject_reason_is_first_validation_failure(spark):
    expected_reasons = {
        '1;A;"B;x;d;y;z;X': "layout",
        "1;A;B;2;d;1.5;7": "layout",
        "1;A;B;x;d;y;z;X": "quantity",
        "1;A;B;2147483648;d;1.5;7;X": "quantity",
        "1;A;B;2;d;1,5;z;X": "price",
        "1;A;B;2;d;1.5;7.5;X": "customer_id",
    }
    rows = parse_and_collect(spark, expected_reasons)
    assert {row.line_text: row.reject_reason for row in rows} == expected_reasons
    assert {row[name] for row in rows for name in LINE_COLUMNS} == {None}


def test_large_quoted_field_is_not_truncated(spark):
    (row,) = parse_and_collect(spark, ['1;A;"' + 'a;""' * 100_000 + '";2;d;1.5;7;X'])
    assert row.description == 'a;"' * 100_000


@pytest.mark.parametrize("separator", [",", "\t", "|", "^", "]", "\\", "¦"])
def test_custom_separators_are_supported(spark, separator):
    raw_lines = ["1;A;plain;2;d;1.5;7;X", '1;A;"a;b";2;d;1.5;7;X']
    rows = parse_and_collect(
        spark, [text.replace(";", separator) for text in raw_lines], separator
    )
    assert [row.description for row in rows] == ["plain", f"a{separator}b"]


@pytest.mark.parametrize("separator", ["", ";;", '"'])
def test_invalid_separators_are_rejected(spark, separator):
    with pytest.raises(ValueError, match="separator"):
        parse_and_collect(spark, ["a"], separator)


def test_files_are_unioned_with_correct_line_numbers_across_splits(spark, tmp_path):
    data_lines = [f"{line_no};A;CRÈME;2;d;1.5;7;X" for line_no in range(2, 1500)]
    (tmp_path / "unix.csv").write_text("\n".join([HEADER, *data_lines, "", "cut;line"]))
    (tmp_path / "windows.csv").write_bytes(
        "\r\n".join(["\ufeff" + HEADER, *data_lines, ""]).encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, *data_lines]).encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")

    loaded_df = load_export_files(
        Outputs(session), [f"{tmp_path}/*.csv", f"{tmp_path}/packed.csv.gz"]
    )
    accepted = exports.accepted_lines(loaded_df).toPandas()
    assert accepted.groupby("file_name").size().tolist() == [len(data_lines)] * 3
    assert (accepted.line_no.astype(str) == accepted.invoice).all()
    assert set(zip(accepted.description, accepted.country)) == {("CRÈME", "X")}
    (malformed,) = exports.get_malformed_lines(loaded_df).collect()
    assert malformed.file_name.endswith("unix.csv")
    assert malformed[1:] == (1501, "cut;line", "layout")


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "usual.csv").write_text(f"{HEADER}\n1;A;mug;6;d;1.5;13085;X")
    (tmp_path / "other.csv").write_text(
        'Till;"customer_id";Invoice;StockCode;Description;InvoiceDate;Price;Country;QUANTITY\n'
        "9;13085;1;A;mug;d;1.5;X;6"
    )
    loaded_df = load_export_files(Outputs(spark), [f"{tmp_path}/*.csv"]).select(
        *LINE_COLUMNS
    )
    assert loaded_df.collect() == [("1", "A", "mug", 6, "d", 1.5, 13085, "X")] * 2


def test_file_with_missing_column_is_rejected(spark, tmp_path):
    (tmp_path / "short.csv").write_text(HEADER.replace("Price", "Cost"))
    with pytest.raises(ValueError, match="short.csv: a column is missing"):
        load_export_files(Outputs(spark), [str(tmp_path)])


def test_custom_date_formats_are_parsed_as_wall_clock_times(spark):
    rows = [("2023-03-26 02:30",), ("2023-02-30 10:00",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    timestamps = df.select(parse_date(df.t, "yyyy-MM-dd HH:mm")).collect()
    assert timestamps == [(datetime(2023, 3, 26, 2, 30),), (None,), (None,)]
