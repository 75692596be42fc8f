"""Test cleaning and customer features on small inputs whose results can be verified by hand."""

from datetime import datetime

import pytest

from tests.odd_tables import BAD_DATES, to_feed_rows, make_invoice_line
from tests.support import as_arrow, assert_same_rows, write_tables
from tillsight.operators.cleaning import clean_lines
from tillsight.plans import customers, lines
from tillsight.settings import Settings
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import read_table


def clean_and_collect(spark, rows, **options):
    return clean_lines(
        spark.createDataFrame(as_arrow("invoice_lines", rows)), **options
    ).collect()


def test_cleaning_keeps_only_valid_dates_in_expected_format(spark):
    valid_dates = {
        "7.3.2023 9:05": datetime(2023, 3, 7, 9, 5),
        "29.02.2024 23:59": datetime(2024, 2, 29, 23, 59),
        "26.03.2023 02:30": datetime(2023, 3, 26, 2, 30),
        "10.10.1582 0:00": datetime(1582, 10, 10),
    }
    rows = clean_and_collect(
        spark,
        [make_invoice_line(invoice_date=text) for text in (*valid_dates, *BAD_DATES)],
    )
    assert {row.invoice_date: row.invoice_ts for row in rows} == valid_dates


def test_cleaning_preserves_already_parsed_timestamps(spark):
    raw_df = spark.createDataFrame(
        as_arrow("invoice_lines", [make_invoice_line(invoice_date="2023-03-07 09:05")])
    )
    parsed_df = raw_df.withColumn(
        "invoice_date", raw_df.invoice_date.cast("timestamp_ntz")
    )
    assert clean_lines(parsed_df).first().invoice_ts == datetime(2023, 3, 7, 9, 5)


def test_cleaning_keeps_null_codes_and_drops_noise_codes_case_insensitively(spark):
    code_rows = [
        make_invoice_line(stock_code=code)
        for code in (None, "m", "Post", "POST ", "GIFT")
    ]
    assert {row.stock_code for row in clean_and_collect(spark, code_rows)} == {
        None,
        "POST ",
        "GIFT",
    }
    assert len(clean_and_collect(spark, code_rows, noise_codes=["GIFT"])) == 4
    invoice_rows = [
        make_invoice_line(invoice=invoice_no) for invoice_no in (None, "C5", "c5")
    ]
    assert {row.invoice for row in clean_and_collect(spark, invoice_rows)} == {
        None,
        "c5",
    }


def test_cleaning_reports_its_rules_and_is_idempotent(spark, odd_dir, reports):
    cleaned_df = lines.clean_transactions(spark, odd_dir)
    assert "noise_code" in reports.text
    assert_same_rows(clean_lines(cleaned_df), cleaned_df)


def test_error_message_lists_missing_columns(spark, odd_dir):
    with pytest.raises(ValueError, match="missing columns price, country"):
        clean_lines(
            read_table(spark, odd_dir, "invoice_lines").drop("price", "country")
        )


def test_day_counts_use_elapsed_time_not_calendar_days(spark, tmp_path):
    rows = [
        make_invoice_line("1", invoice_date="01.03.2023 23:50", customer_id=1),
        make_invoice_line("2", invoice_date="02.03.2023 00:10", customer_id=1),
        make_invoice_line("3", invoice_date="01.03.2023 00:00", customer_id=2),
        make_invoice_line("4", invoice_date="04.03.2023 00:00", customer_id=2),
        make_invoice_line("5", invoice_date="10.03.2023 00:05", customer_id=2),
        make_invoice_line(None, invoice_date="05.03.2023 00:05", customer_id=3),
    ]
    features_df = customers.rfmt_features(
        spark, write_tables(tmp_path, invoice_lines=rows)
    )
    assert sorted(map(tuple, features_df.collect())) == [
        (1, 8, 2, 6.0, 0.0),
        (2, 1, 3, 9.0, 4.5),
        (3, 6, 0, 3.0, 6.0),
    ]


def test_upsert_rfmt_handles_min_and_max_dates(spark, tmp_path):
    rows = [
        make_invoice_line("1", invoice_date="1.1.0001 0:00"),
        make_invoice_line("2", invoice_date="31.12.9999 23:59"),
    ]
    data_dir = write_tables(
        tmp_path, invoice_lines=rows[:1], invoice_feed=to_feed_rows(rows)
    )
    (customer,) = customers.upsert_rfmt(spark, data_dir).collect()
    assert (customer.recency, customer.t) == (1, (datetime.max - datetime.min).days)


def test_line_at_cutoff_belongs_to_forecast_window(spark, tmp_path):
    rows = [
        make_invoice_line("1", invoice_date="01.03.2023 12:00", customer_id=1),
        make_invoice_line("2", invoice_date="10.03.2023 12:00", customer_id=1),
        make_invoice_line("3", invoice_date="10.03.2023 11:59", customer_id=2),
        make_invoice_line("4", invoice_date="20.03.2023 12:00", customer_id=3),
    ]
    data_dir = write_tables(tmp_path, invoice_lines=rows)
    settings = Settings(forecast_days=10)
    targets_df = customers.repurchase_targets_at_cutoff(spark, data_dir, settings)
    assert sorted(map(tuple, targets_df.collect())) == [
        (1, 9, 1, 3.0, 1),
        (2, 0, 1, 3.0, 0),
    ]

    customers.temporal_split(spark, data_dir, f"{tmp_path}/out", settings)
    saved_df = Outputs(spark, f"{tmp_path}/out").read("lines_by_period")
    assert {
        row.invoice for row in saved_df.filter("period_name = 'forecast'").collect()
    } == {"2", "4"}


@pytest.mark.parametrize(
    "name", ["forecast_days", "n_clusters", "test_share", "graph_neighbours"]
)
def test_invalid_settings_are_rejected(name):
    with pytest.raises(ValueError, match=name):
        Settings(**{name: 0})
