"""Small test datasets. All mail, paths and reports are synthetic and include deliberate data quality issues."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mailsift.sources.tables import SCHEMAS

Tables = dict[str, list[tuple]]

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

SPAM_WORDS = ["win", "cash", "Prizes", "FREE", "offer", "now", "casinos", "bonus"]
HAM_WORDS = [
    "syntax",
    "papers",
    "due",
    "Conference",
    "trees",
    "minutes",
    "CLASS",
    "agenda",
]
COMMON_WORDS = [
    "the",
    "This",
    "this",
    "is",
    "it's",
    "café",
    "a_b",
    "42",
    "\u212aelvin",
    *(f"w{i}" for i in range(150)),
]

JANUARY = datetime(2024, 1, 1)


def write_table(name: str, rows: list[tuple], path: Path) -> None:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(tables: Tables, data_dir: Path) -> str:
    """Write all input tables to ``data_dir`` and return its path. Missing tables are written as empty."""
    for name in SCHEMAS:
        write_table(name, tables.get(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_text(rng: random.Random, is_spam: bool) -> str:
    class_words, other_class_words = (
        (SPAM_WORDS, HAM_WORDS) if is_spam else (HAM_WORDS, SPAM_WORDS)
    )
    words = rng.choices(class_words, k=rng.randint(0, 4)) + rng.choices(
        other_class_words, k=rng.randint(0, 2)
    )
    words += rng.choices(
        COMMON_WORDS,
        [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)],
        k=rng.randint(2, 14),
    )
    rng.shuffle(words)
    return "".join(
        word + rng.choice([" ", ", ", "\r\n", "\t", "!\u00a0"]) for word in words
    )


def _generate_mail_files(rng: random.Random) -> list[tuple]:
    files = []
    for fold in ["set1", "set2", "set10", "Set3", "007", "all", ' a=b%20+\t"c" ', ""]:
        for index in range(12):
            is_spam = rng.random() < 0.4
            modified_at = rng.choice(
                [
                    None,
                    *(
                        datetime(2023, month, 1) - timedelta(seconds=1)
                        for month in (1, 2, 3, 7)
                    ),
                ]
            )
            name = f"{'spmsg' if is_spam else 'msg'}{index}.txt"
            mailbox_id = rng.choice([0, 0, 0, 1, 2, index + 10, None])
            files.append(
                (
                    f"{fold}/{name}",
                    mailbox_id,
                    modified_at,
                    _generate_text(rng, is_spam),
                )
            )
    edge_case_files = {
        "spmsg_in_root.txt": "win cash",
        "set1/old/spmsg_nested.txt": "win cash",
        "deep/only/nested.txt": "agenda",
        "set1/null.txt": None,
        "set1/empty.txt": "",
        "set1/blank.txt": " \r\n\t",
        "set1/foreign.txt": "привет 你好 🙂",
        "set1/stopped.txt": "the, the is",
        "set1/unknown.txt": "xylophone zeugma",
        "set1/SPMSG_upper.txt": "win win",
        "set1/": "nameless papers",
        "set2/spmsg_s.txt": "s S",
        "set2/spmsg_flood.txt": "cash " * 700 + "x" * 5000,
        "set2/spmsg_copy.txt": "FREE bonus now",
        "set10/spmsg_copy.txt": "FREE bonus now",
        "set10/misnamed.txt": "FREE bonus offer cash " * 30,
        "no spmsg/1.txt": "syntax trees",
        "zz termless/1.txt": "the",
    }
    return files + [
        (path, 1, datetime(2023, 3, 1), text) for path, text in edge_case_files.items()
    ]


def _generate_file_changes(rng: random.Random, paths: list[str]) -> list[tuple]:
    target_paths = rng.sample(paths, 8) + [
        "set2/spmsg_new.txt",
        "fresh/new.txt",
        "new_in_root.txt",
        "SET1/msg1.txt",
    ]
    changes = []
    for change_id in range(40):
        path = rng.choice(target_paths)
        is_removal = rng.random() < 0.3
        text = (
            None
            if is_removal or rng.random() < 0.1
            else _generate_text(rng, "spmsg" in path) + f" edit{change_id}"
        )
        changed_at = JANUARY + timedelta(
            days=rng.randint(-400, 3) if change_id % 9 == 0 else rng.randint(0, 3)
        )
        changes.append(
            (change_id, path, is_removal, rng.choice([1, None]), changed_at, text)
        )
    return changes + rng.sample(changes, 6)


def _generate_inbox_mail(rng: random.Random) -> list[tuple]:
    edge_case_texts = [
        None,
        "",
        "the is",
        "qwertz",
        "s qwertz qwertz",
        "cash " * 900,
        "agenda " * 900,
    ]
    messages = []
    for message_id, text in enumerate(
        edge_case_texts
        + [_generate_text(rng, i % 2 == 0) + f" novel{i % 7}" for i in range(50)],
        -3,
    ):
        received_at = JANUARY + timedelta(
            days=rng.choice([0, 1, 2, 5]), seconds=rng.choice([0, 40_000, 86_399])
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(hours=-5),
            ]
        )
        sent_at = None if rng.random() < 0.1 else received_at - delay
        messages.append(
            (message_id, rng.choice([0, 1, 99, None]), sent_at, received_at, text)
        )
    return messages + rng.sample(messages, 10) + messages[10:11] * 30


def _generate_user_reports(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    reports = [(1000, 12345, JANUARY, True)]
    for report_id in range(120):
        message_id, _, _, received_at, _ = rng.choice(messages)
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=3),
                week,
                week + microsecond,
                -microsecond,
                timedelta(days=-2),
            ]
        )
        reports.append(
            (
                report_id,
                message_id,
                received_at + delay,
                rng.choice([True, True, False, False, None]),
            )
        )
    return reports + rng.sample(reports, 15)


def messy() -> Tables:
    """Generate all tables with nulls, duplicates, ties, misplaced files, unusual fold names and a fold without terms."""
    rng = random.Random(7)
    files = _generate_mail_files(rng)
    messages = _generate_inbox_mail(rng)
    stop_files = {
        "basic": ["the is", "this", "Conference"],
        "short": ["s"],
        "wide": ["the", "", "it's.", "# café w1"],
    }
    return {
        "mail_files": files,
        "file_changes": _generate_file_changes(rng, [path for path, *_ in files]),
        "inbox_mail": messages,
        "user_reports": _generate_user_reports(rng, messages),
        "stop_lines": [
            (name, i, line)
            for name, lines in stop_files.items()
            for i, line in enumerate(lines, 1)
        ],
        "word_list": list(
            enumerate(
                ["cash", None, "Win", "win", "", "cash", "papers", "paper", "due "]
            )
        ),
        "run_requests": [
            (1, "basic", None, "signed", 16),
            (2, "basic", 0, "signed", 16),
            (3, None, 9, "unsigned", 1),
            (4, "wide", 3, "lexicon", -5),
            (5, "wide", 6, "lexicon", None),
            (6, "basic", 2, "signed", 16),
            (7, "lost", 99, "Signed", 0),
            (8, "lost", 99, "signed", None),
            (9, "lost", 99, "signed", 8),
            (10, "short", -1, "unsigned", 8),
            (11, "short", 10, "lexicon", 8),
            (12, None, None, None, None),
            (13, "short", 1, "signed", 2**31 - 1),
        ],
        "documents": [
            (i, None if i % 17 == 0 else _generate_text(rng, i % 3 == 0))
            for i in range(-25, 60)
            if i % 10 != 9
        ],
        "labels": [
            (i, 1, {0: None, 1: 2}.get(i % 13, int(i % 3 == 0))) for i in range(-20, 70)
        ],
    }


def make_edge_case_tables() -> dict[str, Tables]:
    """Return degenerate variants of the messy tables, such as a single class or an empty training or test set."""
    tables = messy()

    def filter_files(predicate) -> Tables:
        return {
            **tables,
            "mail_files": [row for row in tables["mail_files"] if predicate(row[0])],
        }

    def nullify_contents(predicate) -> Tables:
        return {
            **tables,
            "mail_files": [
                (*row[:3], None) if predicate(row[0]) else row
                for row in tables["mail_files"]
            ],
        }

    return {
        "only_ham": filter_files(lambda path: "spmsg" not in path.rpartition("/")[2]),
        "only_spam": filter_files(lambda path: "spmsg" in path.rpartition("/")[2]),
        "spam_in_one_fold": filter_files(
            lambda path: path.startswith("set2/")
            or "spmsg" not in path.rpartition("/")[2]
        ),
        "no_test_documents": nullify_contents(lambda path: path.startswith("set1/")),
        "no_training_documents": nullify_contents(
            lambda path: not path.startswith("set1/")
        ),
        "one_training_fold": nullify_contents(
            lambda path: not path.startswith(("set1/", "set2/"))
        ),
        "nothing_but_paths": {
            "mail_files": nullify_contents(lambda path: True)["mail_files"]
        },
    }
