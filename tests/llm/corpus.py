"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter

from pyspark.sql import functions as F

from mailsift.operators.bounded import create_literal_df

SYLLABLES = ("ka", "to", "mi", "ren", "sul", "é", "Ba", "on", "ix", "ßu", "lo", "pre")

CONFLICTING_COLUMNS = (
    "rank",
    "version",
    "row",
    "key",
    "size",
    "keep",
    "chunk",
    "home",
    "nth",
    "pool",
    "start",
    "with.dot",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\x0b\x0c\r\n ",
    "a",
    "one two",
    "12345 67890 ...",
    "no break and\x1cother\x85spaces 　 too",
    "ÉCOLE Straße İstanbul Kelvin ΟΔΟΣ é ́x",
    "漢字だけで空白のない文章" * 12,
    "🙂 " * 40,
    "nul\x00inside and\r\nwindows\r\nwindows\r\n",
    "x" * 3000,
    "ha " * 300,
    "it's  two spaces  <|endoftext|> and<|endoftext|><|startoftext|>\n\n  <b>tags</b> | #1 $2 50% & *",
]


def generate_text(seed, n_words, line_words=12, syllables=SYLLABLES):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{edit}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def awkward():
    """Return (doc_id, text) rows covering edge cases.

    Includes each edge-case text twice, exact and near duplicates, shared passages, duplicate rows and null IDs.
    """
    originals = [generate_text(seed, 40 + 25 * seed) for seed in range(8)]
    passage = generate_text("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *EDGE_CASE_TEXTS,
        originals[0],
        originals[1].upper(),
        f"  {originals[2]}\t",
    ]
    texts += [
        apply_random_edits(originals[seed % 8], seed, 1 + seed % 7)
        for seed in range(40)
    ]
    texts += [
        f"{generate_text(100 + seed, 30)}\n{passage}\n{generate_text(200 + seed, seed)}"
        for seed in range(12)
    ]
    texts += ["\n".join(["the same line, many times"] * 150 + ["short", "short"])] * 2
    doc_ids = random.Random(0).sample(range(-50, 500), len(texts) - 1) + [2**62]
    rows = list(zip(doc_ids, texts))
    return [
        *rows,
        rows[18],
        rows[18],
        (rows[19][0], originals[5]),
        (None, originals[4]),
        (None, generate_text("lone", 70)),
    ]


def make_df(spark, rows, schema="doc_id long, text string"):
    return create_literal_df(spark, schema, rows).repartition(3)


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' internal columns. They must pass through unchanged."""
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_same_rows(actual_df, expected_rows):
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        map(tuple, expected_rows)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
