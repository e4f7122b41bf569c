"""Streaming jobs match their batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import time

import pytest

from mailsift.sources.keyed import KeyedTable
from mailsift.sources.tables import MailData
from mailsift.sources.versions import read_published
from mailsift.streaming.feedback import stream_report_metrics
from mailsift.streaming.inbox import (
    stream_new_terms,
    stream_score_inbox,
    stream_spam_rate,
)
from mailsift.streaming.training import stream_train_model
from tests.compare import assert_rows_equal
from tests.corpora import write_table, write_tables

STREAMED_TABLES = ("inbox_mail", "user_reports", "file_changes")
NUM_DELIVERIES = 3

parametrize_streaming_jobs = pytest.mark.parametrize(
    "job",
    [
        stream_score_inbox,
        stream_spam_rate,
        stream_new_terms,
        stream_train_model,
        stream_report_metrics,
    ],
)


@pytest.fixture
def deliver(messy_tables, tmp_path):
    """Provide a function that adds a file of sampled rows to each streamed table and returns the data directory."""
    data_dir = tmp_path / "data"
    for name in messy_tables.keys() - STREAMED_TABLES:
        write_table(name, messy_tables[name], data_dir / f"{name}.parquet")

    def write_batch(batch_index):
        for name in STREAMED_TABLES:
            shuffled_rows = random.Random(3).sample(
                messy_tables[name], len(messy_tables[name])
            )
            staging_path = data_dir / f"{name}.parquet" / "_incomplete"
            write_table(name, shuffled_rows[batch_index::NUM_DELIVERIES], staging_path)
            staging_path.rename(staging_path.with_name(f"{batch_index}.parquet"))
        return str(data_dir)

    return write_batch


def write_tables_with_stop_words(tables, stop_words, data_dir):
    return write_tables(
        {
            **tables,
            "stop_lines": [*tables["stop_lines"], ("basic", 99, " ".join(stop_words))],
        },
        data_dir,
    )


def test_duplicate_stop_words_do_not_count_towards_inline_limit(
    spark, messy_tables, messy_data, tmp_path
):
    data_with_duplicates = write_tables_with_stop_words(
        messy_tables, ["the"] * 20_001, tmp_path
    )
    assert (
        MailData(spark, data_with_duplicates).stop_list
        == MailData(spark, messy_data).stop_list
    )


def test_matching_keeps_one_row_per_message_and_only_unmatched_reports(
    spark, messy_tables, messy_data, tmp_path
):
    stream_report_metrics(spark, messy_data, output=str(tmp_path))
    verdicts = KeyedTable(
        spark, f"{tmp_path}/verdicts", ["message_id"], ["received_at"]
    ).read()
    assert_rows_equal(
        verdicts.select("message_id"), {row[:1] for row in messy_tables["inbox_mail"]}
    )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/unmatched_reports").select("report_id"),
        [(1000,)],
    )
    assert not (tmp_path / "checkpoint" / "state").exists()


@pytest.mark.parametrize("job", [stream_train_model, stream_spam_rate])
def test_rejects_restart_with_different_settings(spark, messy_data, tmp_path, job):
    job(spark, messy_data, output=str(tmp_path))
    with pytest.raises(ValueError, match="other stop words"):
        job(spark, messy_data, stop_file="short", output=str(tmp_path))
    with pytest.raises(ValueError, match="other hashings"):
        job(spark, messy_data, width=64, output=str(tmp_path))
