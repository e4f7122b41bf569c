"""Streaming jobs for incoming mail. Each processes a message exactly once, despite late or duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.bounded import create_literal_df
from mailsift.operators.changes import deduplicate_by_key
from mailsift.operators.joins import semi_join
from mailsift.operators.terms import count_terms, to_documents
from mailsift.operators.vectors import signed
from mailsift.operators.verdicts import with_verdicts
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.keyed import BatchTotals
from mailsift.sources.tables import STOP_FILE, MailData
from mailsift.sources.versions import VersionedTable
from mailsift.streaming.runner import consume_stream, load_or_train_model

VERDICTS_SCHEMA = "message_id bigint, verdict string, margin double"
RATES_SCHEMA = "mailbox_id bigint, day date, messages bigint, spam bigint, late bigint"
USAGE_SCHEMA = (
    "term string, messages bigint, occurrences bigint, first_day date, last_day date"
)


def stream_score_inbox(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_file: str | None = STOP_FILE,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Classify incoming mail with the exact-term model and append each message's verdict to a table."""
    data = MailData(spark, data_dir, stop_file)
    output_dir = resolve_output_dir(spark, output)
    model = load_or_train_model(data, output_dir, None)
    verdicts = VersionedTable(spark, f"{output_dir}/verdicts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        verdicts.write(batch_id, with_verdicts(batch_df, model, data.stop_list))

    messages = data.stream("inbox_mail", files_per_batch).select(
        "message_id", "contents"
    )
    consume_stream(
        deduplicate_by_key(messages, "message_id"), process_batch, output_dir, every
    )
    return _stored_or_empty(spark, verdicts.read_all(), VERDICTS_SCHEMA)


def stream_spam_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_hours: int = 24,
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain running counts of messages, spam and late deliveries per mailbox and send date."""
    data = MailData(spark, data_dir, stop_file)
    output_dir = resolve_output_dir(spark, output)
    model = load_or_train_model(data, output_dir, signed(width))
    aggregations = dict.fromkeys(("messages", "spam", "late"), "sum")
    totals = BatchTotals(
        spark, f"{output_dir}/spam_rate", ["mailbox_id", "day"], aggregations
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_day = with_verdicts(batch_df, model, data.stop_list).groupBy(
            "mailbox_id", F.expr("date(sent_at) AS day")
        )
        counts = by_day.agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(verdict = 'spam') AS spam"),
            F.expr(
                f"count_if(received_at > sent_at + INTERVAL {late_after_hours} HOURS) AS late"
            ),
        )
        totals.add(batch_id, counts)

    messages = data.stream("inbox_mail", files_per_batch).filter(
        "mailbox_id IS NOT NULL AND sent_at IS NOT NULL"
    )
    consume_stream(
        deduplicate_by_key(messages, "message_id"), process_batch, output_dir, every
    )
    return _stored_or_empty(spark, totals.read(), RATES_SCHEMA).withColumn(
        "spam_rate", F.expr("spam / messages")
    )


def stream_new_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_file: str | None = STOP_FILE,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Track out-of-vocabulary terms in incoming mail to detect vocabulary drift from the training corpus."""
    data = MailData(spark, data_dir, stop_file)
    output_dir = resolve_output_dir(spark, output)
    vocabulary = load_or_train_model(data, output_dir, None).features.selectExpr(
        "feature AS term"
    )
    aggregations = {
        "messages": "sum",
        "occurrences": "sum",
        "first_day": "min",
        "last_day": "max",
    }
    totals = BatchTotals(spark, f"{output_dir}/new_terms", ["term"], aggregations)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_term = count_terms(to_documents(batch_df, data.stop_list)).groupBy("term")
        term_stats = materialize(
            by_term.agg(
                F.expr("count(*) AS messages"),
                F.expr("sum(cnt) AS occurrences"),
                F.expr("min(day) AS first_day"),
                F.expr("max(day) AS last_day"),
            )
        )
        # Drop known terms after aggregating, so even the most frequent term is one row and cannot skew the join.
        totals.add(
            batch_id,
            term_stats.join(
                semi_join(vocabulary, term_stats.select("term")), "term", "left_anti"
            ),
        )

    messages = data.stream("inbox_mail", files_per_batch).selectExpr(
        "message_id", "date(received_at) AS day", "contents"
    )
    consume_stream(
        deduplicate_by_key(messages, "message_id"), process_batch, output_dir, every
    )
    return _stored_or_empty(spark, totals.read(), USAGE_SCHEMA)


def _stored_or_empty(
    spark: SparkSession, stored_df: DataFrame | None, schema: str
) -> DataFrame:
    return create_literal_df(spark, schema, []) if stored_df is None else stored_df
