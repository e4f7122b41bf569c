"""Persisted outputs: idempotent reruns, recovery from partial writes, and upserts."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import NaiveBayes

from mailsift.operators.bounded import create_literal_df
from mailsift.plans import corpus, features, inbox, training
from mailsift.session import CHECKPOINT_DIR_KEY, resolve_output_dir, get_checkpoint_dir
from mailsift.sources import keyed
from mailsift.sources.corpus_store import CorpusStore
from mailsift.sources.keyed import KeyedTable, refresh_summary
from mailsift.sources.tables import MailData
from mailsift.sources.versions import VersionedTable, publish, read_published
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows


def make_readings_df(spark, *rows):
    return create_literal_df(spark, "key string, time int, kind string", rows)


def count_kinds(rows):
    return rows.groupBy("kind").count()


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert Path(resolve_output_dir(spark)).parent == Path(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def mock_session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_checkpoint_dir(master):
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_creates_and_reuses_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_checkpoint_dir("local[*]")
    assert {get_checkpoint_dir(session), get_checkpoint_dir(session)} == {
        str(path) for path in tmp_path.iterdir()
    }
    assert len(list(tmp_path.iterdir())) == 1


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "table [1]")
    publish(spark.range(3), path)
    with pytest.raises(PySparkException):
        publish(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id"),
            path,
        )
    assert read_published(spark, path).count() == 3
    publish(spark.range(5), path)
    assert read_published(spark, path).count() == 5


def test_writing_same_version_is_idempotent(spark, tmp_path):
    log = VersionedTable(spark, str(tmp_path))
    for version in (0, 1, 1):
        log.write(version, spark.range(version, version + 1))
    assert_rows_equal(log.read_all(), [(0,), (1,)])


def test_key_lookup_on_large_table_prunes_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["time"])
    table.create(
        make_readings_df(spark, *((f"k{i}", 0, "x") for i in range(100))),
        expected_bytes=8 * keyed.BUCKET_BYTES,
    )
    assert table.read().count() == 100

    # Corrupt the files that do not contain the key, so that any attempt to read them fails.
    other_files = [
        file
        for file in tmp_path.rglob("part-*")
        if "k7" not in pq.read_table(file)["key"].to_pylist()
    ]
    for file in other_files:
        file.write_bytes(b"not parquet")
    assert len(other_files) == 7
    table.merge(make_readings_df(spark, ("k7", 1, "y")))
    assert [collect_rows(df) for df in table.changes(0, 1)] == [
        [("k7", 0, "x")],
        [("k7", 1, "y")],
    ]
    assert table.find(make_readings_df(spark)).isEmpty()


def test_large_bucket_is_written_by_multiple_tasks(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = spark.range(16_000, numPartitions=8).selectExpr(
        "string(id) AS key", "0 AS time", "md5(string(id)) AS kind"
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], ["time"])
    table.create(df, expected_bytes=2 * keyed.BUCKET_BYTES)

    keys_per_file = [
        pq.read_table(file)["key"].to_pylist() for file in tmp_path.rglob("part-*")
    ]
    assert max(map(len, keys_per_file)) <= 16_000 / 6
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sorted(int(key) for keys in keys_per_file for key in keys) == list(
        range(16_000)
    )
    lookup_df = df.filter("key LIKE '%000'")
    assert_rows_equal(table.find(lookup_df), collect_rows(lookup_df))


def test_upserts_and_summary_stay_correct_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPACTION_INTERVAL", 2)
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 2000)
    table = KeyedTable(spark, f"{tmp_path}/table", ["key"], ["time"])
    summary = VersionedTable(spark, f"{tmp_path}/summary")
    table.merge(make_readings_df(spark, ("a", 5, "x"), ("a", 4, "y"), ("b", 1, "y")))
    refresh_summary(summary, table, count_kinds, ["count"])
    table.merge(make_readings_df(spark, ("a", 3, "late"), ("c", 1, "x")))
    table.merge(make_readings_df(spark, ("c", 1, "x")))
    assert table.version() == 1
    table.merge(make_readings_df(spark, ("b", 2, "z")))
    table.merge(make_readings_df(spark, ("c", 2, "z")))
    refresh_summary(summary, table, count_kinds, ["count"])

    assert len(list(tmp_path.glob("table/copies/*"))) == 2
    assert_rows_equal(table.read(), [("a", 5, "x"), ("b", 2, "z"), ("c", 2, "z")])
    assert_rows_equal(table.read(1), [("a", 5, "x"), ("b", 1, "y"), ("c", 1, "x")])
    assert_rows_equal(summary.read(), [("x", 1), ("z", 2)])


@pytest.mark.parametrize("job", [corpus.merge_file_changes, training.update_model])
def test_reapplying_changes_writes_no_new_files(spark, messy_data, tmp_path, job):
    job(spark, messy_data, output=str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    assert_matches_sql(job(spark, messy_data, output=str(tmp_path)), job, messy_data)
    assert set(tmp_path.rglob("*")) == files_before


def test_interrupted_merge_preserves_previous_corpus(spark, messy_data, tmp_path):
    corpus.merge_file_changes(spark, messy_data, output=str(tmp_path))
    (success_marker,) = tmp_path.glob("corpus_store/upserts/*/_SUCCESS")
    success_marker.unlink()
    stored_df = CorpusStore(spark, f"{tmp_path}/corpus_store").files().drop("change_id")
    assert_rows_equal(
        stored_df, collect_rows(MailData(spark, messy_data).table("mail_files"))
    )

    merged_df = corpus.merge_file_changes(spark, messy_data, output=str(tmp_path))
    assert_matches_sql(merged_df, corpus.merge_file_changes, messy_data)


def test_scoring_with_saved_model_partitions_mail_by_verdict(
    spark, messy_data, tmp_path
):
    training.nb_train_lexicon(spark, messy_data, output=f"{tmp_path}/trained")
    inbox.score_inbox(
        spark, messy_data, model_path=f"{tmp_path}/trained/model", output=str(tmp_path)
    )
    partition_dirs = {path.name for path in tmp_path.glob("sorted_mail/*/verdict=*")}
    assert partition_dirs == {"verdict=spam", "verdict=ham", "verdict=unscored"}
    stored_df = read_published(spark, f"{tmp_path}/sorted_mail").drop(
        "verdict", "margin"
    )
    assert_rows_equal(
        stored_df,
        collect_rows(MailData(spark, messy_data).table("inbox_mail").distinct()),
    )


def test_scoring_selects_saved_model_by_width(
    spark, messy_tables, messy_data, tmp_path
):
    training.nb_train(spark, messy_data, widths=[8, 64], output=str(tmp_path))
    verdicts = inbox.score_inbox(
        spark, messy_data, model_path=f"{tmp_path}/model", width=64
    )
    assert_rows_equal(
        verdicts.select("message_id"), {row[:1] for row in messy_tables["inbox_mail"]}
    )
    with pytest.raises(ValueError, match="no model of width 10000"):
        inbox.score_inbox(spark, messy_data, model_path=f"{tmp_path}/model")


def test_spark_ml_trains_directly_on_stored_examples(spark, messy_data, tmp_path):
    features.ml_examples(spark, messy_data, output=str(tmp_path))
    examples = spark.read.parquet(VersionedTable(spark, f"{tmp_path}/train").folder())
    assert NaiveBayes().fit(examples).numFeatures == 10000
