import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailsift.llm.packing import PackingConfig, assign, pack_documents, to_sequences
from mailsift.llm.queries import PACKING_TOKENIZER
from mailsift.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    awkward,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)

SMALL_PACKING = PackingConfig(capacity=256, break_even=256, pool_bytes=50_000)


def run_packing(docs, config=SMALL_PACKING):
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), config)


def reassemble_token_ids(segments, key_fn, offset_col):
    """Concatenate the token IDs for each key, asserting that its segments are contiguous."""
    ids_by_key = defaultdict(bytes)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        assert (
            4 * segment[offset_col] == len(ids_by_key[key_fn(segment)])
            and 4 * segment.length == len(segment.ids) > 0
        )
        ids_by_key[key_fn(segment)] += segment.ids
    return ids_by_key


def test_documents_round_trip_through_nearly_full_sequences(spark):
    rows = [*awkward(), (1000, generate_text(0, 20_000))]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    result = run_packing(with_conflicting_columns(make_df(spark, rows)))
    segments = result.collect()

    documents = reassemble_token_ids(
        segments, lambda segment: (segment.doc_id, segment.copy), "start"
    )
    expected_ids = (
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    )
    expected = Counter(
        (doc_id, np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, expected_ids)
    )
    assert Counter((doc_id, ids) for (doc_id, _), ids in documents.items()) == expected
    assert all(
        4 * segment.doc_tokens == len(documents[segment.doc_id, segment.copy])
        for segment in segments
    )

    sequences = reassemble_token_ids(
        segments, lambda segment: segment.sequence_id, "offset"
    )
    padding = [SMALL_PACKING.capacity - len(ids) // 4 for ids in sequences.values()]
    assert min(padding) == 0 and sum(padding) < SMALL_PACKING.capacity * len(
        {sequence_id >> 32 for sequence_id in sequences}
    )
    assert_same_rows(
        to_sequences(result, SMALL_PACKING).select("sequence_id", "ids"),
        sequences.items(),
    )
    assert_same_rows(run_packing(make_df(spark, rows[::-1]).repartition(5)), segments)


@pytest.mark.parametrize("seed", range(20))
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    lengths = [
        min(int(rng.lognormvariate(4, 1)) + 1, SMALL_PACKING.capacity)
        for _ in range(60)
    ]
    sequences = [[] for _ in range(-(-sum(lengths) // SMALL_PACKING.capacity))]
    expected = []
    for item in sorted(range(60), key=lambda item: -lengths[item]):
        n_assigned = 0
        while remaining := lengths[item] - n_assigned:
            used = [sum(segment_lengths) for segment_lengths in sequences]
            candidates = [
                i
                for i in range(len(used))
                if used[i] + remaining <= SMALL_PACKING.capacity
            ]
            target = min(
                candidates,
                key=lambda i: sum(map(SMALL_PACKING.cost, sequences[i])),
                default=used.index(min(used)),
            )
            sequences[target].append(
                min(remaining, SMALL_PACKING.capacity - used[target])
            )
            expected.append(
                (item, n_assigned, sequences[target][-1], target, used[target])
            )
            n_assigned += sequences[target][-1]
    assert list(assign(lengths, SMALL_PACKING)) == expected


def test_costs_are_balanced():
    costs = Counter()
    for _, _, length, sequence, _ in assign([128] * 10 + [8] * 160, SMALL_PACKING):
        costs[sequence] += SMALL_PACKING.cost(length)
    assert len(costs) == 10 and statistics.pstdev(costs.values()) == 0


def test_packs_duplicate_rows_exceeding_pool_size(spark):
    segments = run_packing(
        make_df(spark, [(1, "a b")] * 5000), PackingConfig(capacity=6)
    ).collect()
    assert (
        len(reassemble_token_ids(segments, lambda segment: segment.copy, "start"))
        == 5000
    )
    assert {
        len(ids)
        for ids in reassemble_token_ids(
            segments, lambda segment: segment.sequence_id, "offset"
        ).values()
    } == {24}


def test_empty_table_and_null_text(spark):
    assert run_packing(make_df(spark, [])).collect() == []
    assert_same_rows(
        run_packing(make_df(spark, [(None, None)])),
        [(None, 0, 0, 1, 1, 0, 0, b"\2\0\0\0")],
    )
