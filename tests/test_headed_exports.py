"""Test loading exports using each file's header. The malformed files are synthetic."""

from datetime import datetime

import pytest

from tests.odd_tables import BAD_DATES, HEADER
from tests.support import assert_same_rows, run_sql, write_tables
from tillsight.cli import main
from tillsight.functions.dates import parse_exact_date
from tillsight.plans.lines import load_exports_by_header
from tillsight.plans.lines_sql import EXPORTS_BY_HEADER
from tillsight.sources.headed_exports import COLUMN_HEADERS, REQUIRED_HEADERS
from tillsight.sources.outputs import Outputs

# This timestamp falls in the daylight saving time gap of the test session's time zone.
INVOICE_TIMESTAMP = datetime(2023, 3, 26, 2, 30)
LINE = "1;A;mug;6;26.3.2023 2:30;1.5;13085;X"
EXPECTED_VALUES = ("1", "A", "mug", 6, INVOICE_TIMESTAMP, 1.5, 13085, "X")
INVALID_DATES = [
    *filter(None, BAD_DATES),
    *(
        "2023-02-29 10:00:00",
        "2023-03-07 24:00:00",
        "2023-03-07 23:59:60",
        "2023-3-7 10:00:00",
    ),
    *(
        "0000-01-01 10:00:00",
        "1.1.0000 10:00",
        "2023-03-07T10:00:00",
        "+2023-03-07 10:00:00",
    ),
]
FILES = {
    "usual": [HEADER, LINE, "", "\r", LINE],
    "reordered": [
        '\N{BOM}Country;"Customer ID";Till;Price;InvoiceDate;Quantity;'
        "Description;StockCode;Invoice\r",
        "X;13085.0;9;1.5;2023-03-26 02:30:00;6;mug;A;1\r",
    ],
    "repeated_name": [f"{HEADER};Price;", f"{LINE};free;"],
    "bare": [";".join(REQUIRED_HEADERS), "1;A;6;;1.5;13085", LINE],
    "faults": [
        HEADER,
        "1;A;B;x;d;y;z;X",
        "1;A;B;2;d;y;z;X",
        "1;A;B;2;d;1;z;X",
        "1;A;B;2;d;1;7;X",
    ],
    "dates": [HEADER, *(f"1;A;B;2;{date};1;7;X" for date in INVALID_DATES)],
    "misspelt": [
        HEADER.replace("Price", "price").replace("Invoice;", "Invoice ;"),
        LINE,
        '"',
    ],
    "badly_quoted": [f'{HEADER};"Till', f"{LINE};9"],
    "blank_header": ["", LINE],
    "only_a_header": [HEADER.replace("Quantity", "Units")],
}


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory):
    rows = [
        (name, *row)
        for name, lines in FILES.items()
        for row in enumerate(lines, start=1)
    ]
    rows.append(("headless", 2, LINE))
    return write_tables(tmp_path_factory.mktemp("landed"), export_lines=rows)


@pytest.fixture(scope="module")
def loaded(spark, landed_dir):
    return load_exports_by_header(spark, landed_dir, f"{landed_dir}/out")


def collect_file_rows(df, file_name):
    return [
        row[2:]
        for row in df.filter(df.file_name == file_name).orderBy("line_no").collect()
    ]


def test_edge_case_files_match_reference_sql(loaded, landed_dir):
    assert_same_rows(loaded, run_sql(EXPORTS_BY_HEADER, landed_dir))


def test_column_order_date_format_and_extra_columns_do_not_affect_result(loaded):
    assert collect_file_rows(loaded, "usual") == [(*EXPECTED_VALUES, None)] * 2
    assert (
        collect_file_rows(loaded, "reordered")
        == collect_file_rows(loaded, "repeated_name")
        == [(*EXPECTED_VALUES, None)]
    )


def test_optional_columns_may_be_missing_but_field_count_must_match_header(loaded):
    accepted_row = ("1", "A", None, 6, None, 1.5, 13085, None, None)
    assert collect_file_rows(loaded, "bare") == [accepted_row, (*[None] * 8, "layout")]


def test_reject_reason_is_first_validation_failure(loaded):
    reasons = [row[-1] for row in collect_file_rows(loaded, "faults")]
    assert reasons == ["quantity", "price", "customer_id", "date"]
    assert collect_file_rows(loaded, "dates") == [(*[None] * 8, "date")] * len(
        INVALID_DATES
    )
    assert collect_file_rows(loaded, "misspelt") == [(*[None] * 8, "header")] * 2


def test_rejected_files_and_raw_lines_are_saved(spark, loaded, landed_dir):
    outputs = Outputs(spark, f"{landed_dir}/out")
    assert {
        row.file_name: row[1:] for row in outputs.read("refused_files").collect()
    } == {
        "misspelt": (["Invoice", "Price"], 2),
        "badly_quoted": (REQUIRED_HEADERS, 1),
        "blank_header": (REQUIRED_HEADERS, 1),
        "headless": (REQUIRED_HEADERS, 1),
        "only_a_header": (["Quantity"], 0),
    }
    (row,) = outputs.read("typed_lines").filter("file_name = 'headless'").collect()
    assert (row.status, row.reject_reason, row.line_text) == (
        "rejected",
        "header",
        LINE,
    )


def test_text_files_load_with_custom_separator_and_date_formats(
    spark, tmp_path, reports
):
    for name, date in {"us": "3/26/2023 02:30", "iso": "20230326T0230"}.items():
        text = f"{HEADER}\n1;A;mug;6;{date};1.5;13085;X"
        (tmp_path / f"{name}.csv").write_text(text.replace(";", "|"))
    (tmp_path / "other.csv").write_text(f"{HEADER}\n{LINE}")
    path_options = [f"--data={tmp_path}", f"--output={tmp_path}/out", "--files=*.csv"]
    format_options = [
        "--separator=|",
        "--date-formats",
        "M/d/yyyy HH:mm",
        "yyyyMMdd'T'HHmm",
    ]
    main(["run", "load_exports_by_header", *path_options, *format_options])
    accepted_df = (
        Outputs(spark, f"{tmp_path}/out")
        .read("typed_lines")
        .filter("status = 'accepted'")
    )
    assert accepted_df.select(*COLUMN_HEADERS).collect() == [EXPECTED_VALUES] * 2
    assert "other.csv" in reports.text


def test_date_without_time_defaults_to_midnight(spark):
    df = spark.createDataFrame(
        [("20230326",), ("2023032",), ("",), (None,)], "t string"
    )
    timestamps = df.select(parse_exact_date(df.t, "yyyyMMdd")).collect()
    assert timestamps == [(datetime(2023, 3, 26),), (None,), (None,), (None,)]


@pytest.mark.parametrize("date_format", ["d.M.yy", "d MMM yyyy", "HH:mm", "d.M.yyyy d"])
def test_unsupported_date_formats_are_rejected(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        parse_exact_date(spark.range(1).id, date_format)
