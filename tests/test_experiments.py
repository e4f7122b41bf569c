"""End-to-end experiment tests on synthetic emails, covering reports, input validation and reruns."""

import pytest

from mailsift.cli import build_parser, main
from mailsift.operators.terms import to_documents
from mailsift.operators.validation import experiment
from mailsift.operators.vectors import build_hashings, to_examples
from mailsift.plans import (
    corpus,
    cross_validation,
    experiments,
    features,
    inbox,
    preprocessing,
    tuning,
)
from mailsift.sources.folders import read_corpus, read_folds
from tests import corpora
from tests.compare import assert_rows_equal, collect_rows

STOP_WORDS = "the is this on are for"
MAILS = {
    "part1/spmsga1.txt": "Win cash prizes! WIN now",
    "part1/1-1msg1.txt": "The syntax papers are due",
    "part2/spmsgb1.txt": "Free cash offers, free prize",
    "part2/2-1msg1.txt": "This paper is on syntax trees",
    "part2/1-1msg1.txt": "Conference papers now",
    "part3/spmsgc1.txt": "free conference offer",
    "part3/3-1msg1.txt": "Cash prize for the best paper",
    "part3/3-2msg1.txt": "the, the!",
    "part4/spmsgd1.txt": "win free cash",
    "part4/4-1msg1.txt": "syntax conference",
    "part4/4-2msg1.txt": "",
}


def write_files(root, files):
    for path, contents in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            contents if isinstance(contents, bytes) else contents.encode()
        )
    return str(root)


def snapshot_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture
def root(tmp_path):
    return write_files(tmp_path / "mail", MAILS)


def test_files_are_ingested_unchanged(spark, tmp_path):
    included_files = {
        "007/a b+c%20d": "\ufeffline one\r\n\r\n\tzwölf 🙂\n",
        "007/spmsg.gz": "not compressed",
        "007/Re: [what?] *": "wildcards and a colon",
        "k=v spmsg/SPMSG": " ",
        "é/a b+c%20d": "\n",
    }
    ignored_files = {
        "in_root": "x",
        "007/deeper/x": "x",
        "007/empty": "",
        "007/.hidden": "x",
        "_tmp/x": "x",
    }
    root = write_files(
        tmp_path / "odd [root] {1}",
        {**included_files, **ignored_files, "007/latin": b"caf\xe9"},
    )

    corpus_df = corpus.ingest_folders(spark, root + "/", output=str(tmp_path / "out"))
    expected = [
        (*path.split("/"), int("/spmsg" in path), text)
        for path, text in included_files.items()
    ]
    assert_rows_equal(corpus_df, [*expected, ("007", "latin", 0, "caf\ufffd")])
    assert len(list((tmp_path / "out").glob("corpus/*/fold=*"))) == 3


@pytest.mark.parametrize(
    ("mode", "refit", "summary", "test"),
    [
        ("lexicon", False, (3, 1, 0, 3), (0, 0, 1, 1)),
        ("lexicon", True, (3, 1, 0, 3), (1, 0, 0, 1)),
        ("signed", False, (1, 2, 2, 2), (0, 1, 1, 0)),
        ("unsigned", False, (2, 1, 1, 3), (0, 1, 1, 0)),
        ("unsigned", True, (2, 1, 1, 3), (1, 1, 0, 0)),
    ],
)
def test_confusion_counts_on_small_corpus(spark, root, mode, refit, summary, test):
    documents_df = to_documents(read_corpus(spark, root), STOP_WORDS.split())
    hashings = build_hashings(mode, [8])
    results_df = experiment(
        to_examples(documents_df, hashings),
        read_folds(spark, root),
        "part1",
        hashings,
        refit,
    )
    pooled_df = results_df.filter("stage != 'validation'").select(
        "stage", "tp", "fp", "fn", "tn"
    )
    assert_rows_equal(pooled_df, [("summary", *summary), ("test", *test)])


def test_report_marks_lexicon_features_and_validation_excludes_test_fold(
    spark, root, tmp_path
):
    def collect_lines(stage):
        return collect_rows(
            report_df.filter(report_df.stage == stage)
            .orderBy("fold")
            .select("width", "line")
        )

    report_df = experiments.experiment_on_folders(spark, root, mode="lexicon")
    validation_lines = collect_lines("validation")
    test_lines = collect_lines("test")
    assert len(validation_lines) == 3 and all(
        width is None and line.startswith("L\t\t") for width, line in validation_lines
    )

    write_files(
        tmp_path / "mail",
        {"part1/spmsg_new.txt": "syntax paper conference zeugma " * 50},
    )
    report_df = experiments.experiment_on_folders(spark, root, mode="lexicon")
    assert collect_lines("validation") == validation_lines
    assert collect_lines("test") != test_lines


def test_results_match_across_stored_corpus_representations(spark, root, tmp_path):
    tables = {
        "mail_files": [(path, 1, None, text) for path, text in MAILS.items()],
        "stop_lines": [("basic", 1, STOP_WORDS)],
    }
    data_dir = corpora.write_tables(tables, tmp_path / "data")
    output = write_files(tmp_path, {"stop.txt": STOP_WORDS})
    corpus.ingest_folders(spark, root, output=output)
    preprocessing.bag_of_words(spark, data_dir, output=output)
    features.multi_width_features(spark, data_dir, widths=[8, 16], output=output)

    settings = {"widths": [8], "test_fold": "part1"}
    expected = collect_rows(experiments.run_experiment(spark, data_dir, **settings))
    settings["stop_file"] = f"{output}/stop.txt"
    for table in ("corpus", "bags", "vectors"):
        assert_rows_equal(
            experiments.experiment_on_stored(spark, f"{output}/{table}", **settings),
            expected,
        )
    with pytest.raises(ValueError, match="lacks unsigned vectors"):
        experiments.experiment_on_stored(
            spark, f"{output}/vectors", mode="unsigned", **settings
        )


def test_sample_data_matches_known_results(spark, sample_data):
    summary_counts = [
        (5, 11, 42, 309),
        (4, 8, 43, 312),
        (7, 4, 40, 316),
        (6, 5, 41, 315),
        (4, 4, 43, 316),
    ]
    test_counts = [
        (2, 7, 2, 21),
        (3, 7, 1, 21),
        (1, 4, 3, 24),
        (2, 3, 2, 25),
        (1, 2, 3, 26),
    ]
    expected = [
        (stage, width, *counts)
        for stage, results in (("summary", summary_counts), ("test", test_counts))
        for width, counts in zip((100, 300, 1000, 3000, 10000), results)
    ]
    assert_rows_equal(experiments.table_experiment(spark, sample_data), expected)


def test_cli_appends_report_in_sections(spark, root, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("mailsift.cli.build_session", lambda: spark)
    write_files(tmp_path, {"stop.txt": STOP_WORDS.replace(" ", "\r\n", 2)})
    (tmp_path / "mail" / "an empty+fold").mkdir()
    options = [
        "--stop-file",
        f"{tmp_path}/stop.txt",
        "--test-index",
        "1",
        "--widths",
        "100",
        "8",
    ]
    main(["experiment_on_folders", root, *options, "--output", f"{tmp_path}/out"])

    assert "an empty+fold" in capsys.readouterr().out
    (report_path,) = tmp_path.glob("out/report/*/part-*")
    sections = [
        section.split("\n") for section in report_path.read_text().strip().split("\n\n")
    ]
    validation_headers = [
        f"# validation {fold}"
        for fold in ("an empty%2Bfold", "part2", "part3", "part4")
    ]
    assert [section[0] for section in sections] == [
        *validation_headers,
        "# summary all",
        "# test part1",
    ]
    assert all(
        [line.split("\t")[0] for line in section[1:]] == ["width", "8", "100"]
        for section in sections
    )
    assert sections[-2][2] == "8\t1\t1\t2\t2\t2\t0.333\t0.333\t0.333\t0.429"


def test_cli_parses_options_using_job_parameter_types():
    arguments = [
        "run_experiment",
        "data",
        "--stop-file",
        "None",
        "--refit",
        "--widths",
        "8",
    ]
    options = build_parser().parse_args([*arguments, "--output", "out"])
    assert (options.stop_file, options.refit, options.widths, options.test_fold) == (
        None,
        True,
        [8],
        "set1",
    )


def test_cli_requires_output_for_jobs_that_write(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["nb_train", "data"])
    assert "required: --output" in capsys.readouterr().err


def test_rejects_missing_paths_and_invalid_test_folds(spark, root, messy_data):
    with pytest.raises(FileNotFoundError):
        experiments.experiment_on_folders(spark, root + "/missing")
    with pytest.raises(FileNotFoundError):
        experiments.experiment_on_folders(spark, root, stop_file=root + "/missing")
    for index in (-1, 4):
        with pytest.raises(ValueError, match="out of range"):
            experiments.experiment_on_folders(spark, root, test_index=index)
    with pytest.raises(ValueError, match="out of range"):
        corpus.holdout_split(spark, messy_data, test_index=10)
    with pytest.raises(ValueError, match="unknown test fold"):
        experiments.run_experiment(spark, messy_data, test_fold="missing")


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        (experiments.run_experiment, "at least 3 folds"),
        (corpus.leave_one_fold_out, "at least 3 folds"),
        (cross_validation.cross_validate_lexicon, "at least 3 folds"),
        (tuning.nested_cross_validation, "at least 3 folds"),
        (inbox.self_training, "both spam and ham"),
    ],
)
def test_rejects_corpus_with_two_ham_only_folds(spark, tmp_path, job, complaint):
    data_dir = corpora.write_tables(
        {"mail_files": [("set1/a", 1, None, "paper"), ("set2/a", 1, None, "tree")]},
        tmp_path,
    )
    with pytest.raises(ValueError, match=complaint):
        job(spark, data_dir)


def test_append_preserves_previous_runs(spark, messy_data, tmp_path):
    def append_run():
        return collect_rows(
            experiments.append_results(
                spark, messy_data, test_folds=["set2"], output=str(tmp_path)
            )
        )

    first_run_rows = append_run()
    mtimes_before = snapshot_mtimes(tmp_path)
    assert sorted(append_run()) == sorted(first_run_rows * 2)
    assert mtimes_before.items() < snapshot_mtimes(tmp_path).items()
