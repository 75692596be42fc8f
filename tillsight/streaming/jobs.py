"""Streaming jobs for export lines, the live invoice feed and scored outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import timestamp_ntz_literal
from tillsight.functions.numeric import stable_sum
from tillsight.operators import metrics, rfmt
from tillsight.operators.cleaning import clean_lines, valid_lines
from tillsight.operators.copies import distinct_rows
from tillsight.operators.incremental import CustomerStore, filter_to_changed_days
from tillsight.operators.scaling import Scaler
from tillsight.operators.segments import SEGMENT_KEY, SegmentLookup
from tillsight.plans.evaluation import EXPERIMENT_KEYS
from tillsight.plans.inputs import read_segment_assignments, read_profile_centres
from tillsight.runtime import checkpoint_dataframe, ensure_parallelism
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import exports
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import (
    LINE_COLUMNS,
    read_table_for_shuffle,
    read_table,
    read_table_stream,
)
from tillsight.sources.versioned import AppendTable, KeyedTable
from tillsight.streaming.runner import run_stream


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest export lines as they arrive, quarantine malformed ones and return line counts per file.

    Parsed lines are written to the ``status=accepted`` partition of ``ingested_lines``. Malformed
    lines are written to ``status=rejected`` with their raw text and reject reason.
    """
    outputs = Outputs(spark, output_dir)
    lines_table = AppendTable(
        spark, outputs.path("ingested_lines"), partition_by=["status"]
    )
    counts_table = AppendTable(spark, outputs.path("line_counts"))

    def ingest_batch(batch_df: DataFrame, version: int) -> None:
        parsed_df = exports.parse_export_lines(
            ensure_parallelism(batch_df, "file_name", "line_no")
        )
        counts_table.append(
            exports.count_lines_per_file(lines_table.append(parsed_df, version)),
            version,
        )

    run_stream(
        read_table_stream(spark, data_dir, "export_lines"),
        ingest_batch,
        counts_table,
        interval,
    )
    counts_df = counts_table.read()
    return counts_df.groupBy("file_name").agg(
        *(F.sum(c).alias(c) for c in counts_df.columns[1:])
    )


def stream_clean_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean and deduplicate the live feed into a table of purchase lines.

    Applies the same rules as ``clean_transactions``. Redelivered lines are dropped no matter how
    late they arrive.
    """
    table = AppendTable(spark, Outputs(spark, output_dir).path("clean_feed_lines"))
    lines_df = clean_lines(read_table_stream(spark, data_dir, "invoice_feed"))
    run_stream(lines_df, table.append, table, interval)
    return table.read()


def stream_rfmt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each customer's recency, frequency, spend and purchase interval from the feed.

    The table stores only aggregates of each customer's own lines. Any new purchase can change
    recency for all customers, so it is computed at read time.
    """
    feed_df = read_table_stream(spark, data_dir, "invoice_feed")
    lines_df = rfmt.with_total_price(clean_lines(feed_df)).drop("invoice")
    # Streaming aggregations do not support distinct counts, so union in one row per invoice to count.
    invoices_df = distinct_rows(valid_lines(feed_df).select("customer_id", "invoice"))
    totals_df = (
        lines_df.unionByName(invoices_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
            F.count("invoice").alias("frequency"),
            stable_sum(F.col("total_price")).alias("monetary"),
        )
    )
    table = KeyedTable(
        spark, Outputs(spark, output_dir).path("feed_customers"), ["customer_id"]
    )
    run_stream(totals_df, table.upsert, table, interval)
    customers_df = rfmt.with_recency_and_interval(table.read())
    return customers_df.select("customer_id", "first_ts", "last_ts", *rfmt.FEATURES)


def stream_segment_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each customer's nearest stored cluster centre, using a scaler fitted once on the exports.

    Recency changes even without a purchase, so each micro-batch reassigns all customers and upserts
    the changed assignments.
    """
    outputs = Outputs(spark, output_dir)
    customer_store = CustomerStore(spark, outputs.path("assignment_store"))
    customer_store.initialise(read_table_for_shuffle(spark, data_dir, "invoice_lines"))
    if not outputs.has("assignment_scaler"):
        fitted_scaler = Scaler.fit(customer_store.features(), rfmt.FEATURES)
        outputs.save("assignment_scaler", fitted_scaler.to_frame(spark))
    scaler = Scaler.from_frame(outputs.read("assignment_scaler"))
    centres = read_profile_centres(spark, data_dir)
    table = KeyedTable(spark, outputs.path("segment_assignments"), ["customer_id"])

    def update_assignments(batch_df: DataFrame, version: int) -> None:
        # Skip committed batches: a replay would compare against its own output and find no changes.
        if version in table.versions():
            return
        customer_store.update(batch_df)
        scaled_df = scaler.transform(customer_store.features()).filter(
            F.lit(scaler.has_seen_rows)
        )
        changes_df = centres.assign(scaled_df).select(
            "customer_id", "centre_id", "distance"
        )
        if table.exists():
            changes_df = changes_df.join(table.read(), changes_df.columns, "left_anti")
        table.upsert(changes_df, version)

    feed_df = read_table_stream(spark, data_dir, "invoice_feed").select(*LINE_COLUMNS)
    run_stream(feed_df, update_assignments, table, interval)
    return table.read()


def stream_segment_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update daily revenue per customer segment from the feed.

    Lines are pre-aggregated by customer and day so that large accounts do not skew the segment join.
    Totals are then recomputed for each day affected by a micro-batch, reading only the matching
    month partitions of the stored aggregates.
    """
    outputs = Outputs(spark, output_dir)
    keys = ["month", "invoice_day", "customer_id"]
    customer_days_table = KeyedTable(
        spark, outputs.path("customer_days"), keys, partition_by=["month"]
    )
    revenue_table = KeyedTable(
        spark, outputs.path("segment_revenue_by_day"), ["invoice_day"]
    )
    segment_lookup = SegmentLookup(read_segment_assignments(spark, data_dir))

    def update_daily_revenue(changes_df: DataFrame, version: int) -> None:
        month = F.year("invoice_day") * 100 + F.month("invoice_day")
        changes_df = checkpoint_dataframe(changes_df.withColumn("month", month))
        customer_days_table.upsert(changes_df.hint("rebalance", "month"), version)
        totals_df = (
            segment_lookup.in_every_scheme(
                filter_to_changed_days(customer_days_table.read(), changes_df)
            )
            .groupBy("invoice_day", *SEGMENT_KEY)
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.count("*").alias("n_customers"),
                stable_sum(F.col("revenue")).alias("revenue"),
            )
        )
        revenue_table.upsert(totals_df, version)

    lines_df = rfmt.with_total_price(
        clean_lines(read_table_stream(spark, data_dir, "invoice_feed"))
    )
    invoice_day = F.col("invoice_ts").cast("date").alias("invoice_day")
    customer_days_df = lines_df.groupBy(invoice_day, "customer_id").agg(
        F.count("*").alias("n_lines"), stable_sum(F.col("total_price")).alias("revenue")
    )
    run_stream(customer_days_df, update_daily_revenue, revenue_table, interval)
    return revenue_table.read()


def stream_repurchase_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label known customers as returning when the feed shows a purchase in the forecast window.

    Returns one row per customer in the exports. ``first_return_ts`` is their first purchase within
    ``forecast_days`` after the latest exported line, based on invoice time rather than arrival time.
    """
    outputs = Outputs(spark, output_dir)
    if not outputs.has("known_customers"):
        history_df = valid_lines(read_table(spark, data_dir, "invoice_lines"))
        last_purchase_df = history_df.groupBy("customer_id").agg(
            F.max("invoice_ts").alias("last_ts")
        )
        outputs.save("known_customers", last_purchase_df)
    known_customers_df = outputs.read("known_customers")
    table = KeyedTable(spark, outputs.path("repurchase_labels"), ["customer_id"])
    if not table.exists():
        default_label_exprs = [
            "0 AS will_return",
            "cast(NULL AS timestamp_ntz) AS first_return_ts",
        ]
        table.upsert(
            known_customers_df.selectExpr("customer_id", *default_label_exprs),
            version=0,
        )

    def upsert_labels(returning_df: DataFrame, version: int) -> None:
        table.upsert(
            returning_df.join(known_customers_df, "customer_id", "left_semi"), version
        )

    feed_df = valid_lines(read_table_stream(spark, data_dir, "invoice_feed"))
    start_ts = timestamp_ntz_literal(
        rfmt.get_max_timestamp(known_customers_df, "last_ts")
    )
    run_stream(
        rfmt.get_returning_customers(feed_df, start_ts, settings.forecast_days),
        upsert_labels,
        table,
        interval,
    )
    return table.read()


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the confusion counts and F1 score of each logged experiment as outcomes arrive.

    Returns one row per scheme, model type and class-balancing setting, pooled across segments.
    Duplicate outcomes are counted once.
    """
    predictions_df = metrics.get_valid_predictions(
        read_table_stream(spark, data_dir, "score_log")
    )
    metrics_df = metrics.with_threshold_metrics(
        metrics.confusion_counts(predictions_df, EXPERIMENT_KEYS)
    )
    table = KeyedTable(
        spark, Outputs(spark, output_dir).path("model_metrics"), EXPERIMENT_KEYS
    )
    run_stream(metrics_df, table.upsert, table, interval)
    return table.read()
