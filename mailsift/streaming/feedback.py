"""Streaming accuracy metrics that compare the classifier's verdicts with user reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.functions.rates import CONFUSION_COLUMNS
from mailsift.operators.bounded import create_literal_df
from mailsift.operators.changes import deduplicate_by_key
from mailsift.operators.joins import join_lookup
from mailsift.operators.metrics import confusion_counts
from mailsift.operators.vectors import signed
from mailsift.operators.verdicts import with_verdicts
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.keyed import KeyedTable, refresh_summary
from mailsift.sources.tables import STOP_FILE, MailData
from mailsift.sources.versions import VersionedTable
from mailsift.streaming.runner import consume_stream, load_or_train_model

ACCURACY_SCHEMA = "day date, tp bigint, fp bigint, fn bigint, tn bigint"


def stream_report_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    within_hours: int = 168,
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain daily confusion counts for incoming mail, using each message's latest on-time report as ground truth.

    Verdicts and ground-truth labels are upserted into tables keyed by message ID. A report is buffered only until its
    message arrives. When a later report changes a label, the previous contribution to the counts is retracted. Every
    step is idempotent, so the streaming query itself is stateless.
    """
    data = MailData(spark, data_dir, stop_file)
    output_dir = resolve_output_dir(spark, output)
    model = load_or_train_model(data, output_dir, signed(width))
    verdicts = KeyedTable(
        spark, f"{output_dir}/verdicts", ["message_id"], order=["received_at"]
    )
    ground_truth = KeyedTable(
        spark,
        f"{output_dir}/truths",
        ["message_id"],
        order=["reported_at", "report_id"],
    )
    unmatched = VersionedTable(spark, f"{output_dir}/unmatched_reports")
    accuracy = VersionedTable(spark, f"{output_dir}/accuracy")
    messages = data.stream("inbox_mail", files_per_batch).select(
        "message_id", "received_at", "contents"
    )
    reports = data.stream("user_reports", files_per_batch).filter("is_spam IS NOT NULL")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_messages = deduplicate_by_key(
            batch_df.filter("report_id IS NULL").select(*messages.columns), "message_id"
        )
        verdicts.merge(
            with_verdicts(new_messages, model, data.stop_list).drop("margin")
        )

        pending_reports = batch_df.filter("report_id IS NOT NULL").select(
            *reports.columns
        )
        if unmatched.latest() is not None:
            pending_reports = pending_reports.unionByName(unmatched.read())
        pending_reports = materialize(pending_reports.distinct())
        reports_with_verdicts = materialize(
            join_lookup(pending_reports, verdicts.find(pending_reports), ["message_id"])
        )

        ground_truth.merge(
            _filter_on_time_outcomes(reports_with_verdicts, within_hours)
        )
        refresh_summary(
            accuracy,
            ground_truth,
            lambda df: confusion_counts(df, "day"),
            CONFUSION_COLUMNS,
        )
        unmatched.publish(
            reports_with_verdicts.filter("verdict IS NULL").select(*reports.columns)
        )

    consume_stream(
        messages.unionByName(reports, allowMissingColumns=True),
        process_batch,
        output_dir,
        every,
    )
    return (
        create_literal_df(spark, ACCURACY_SCHEMA, [])
        if accuracy.latest() is None
        else accuracy.read()
    )


def _filter_on_time_outcomes(
    reports_with_verdicts: DataFrame, within_hours: int
) -> DataFrame:
    is_on_time = f"reported_at BETWEEN received_at AND received_at + INTERVAL {within_hours} HOURS"
    return reports_with_verdicts.filter(
        f"verdict != 'unscored' AND {is_on_time}"
    ).selectExpr(
        "message_id",
        "reported_at",
        "report_id",
        "date(received_at) AS day",
        "int(is_spam) AS label",
        "int(verdict = 'spam') AS prediction",
    )
