import os
import random
import tracemalloc

import numpy as np
import pytest

from mailsift.llm.induced_sort import sorted_suffixes
from mailsift.llm.spill import Spill, SpillableArray
from tests.llm.corpus import generate_text


def make_tape(spill, data):
    symbols = np.frombuffer(data, np.uint8)
    return SpillableArray(
        spill,
        (
            symbols[start : start + 64].astype(np.int16)
            for start in range(0, len(data), 64)
        ),
    )


def naive_suffix_array_with_lcp(data):
    suffix_array = sorted(range(len(data)), key=lambda pos: data[pos:], reverse=True)
    return [
        [pos, len(os.path.commonprefix([data[pos:], data[prev_pos:]]))]
        for pos, prev_pos in zip(suffix_array, [len(data), *suffix_array])
    ]


def repetitive(seed):
    rng = random.Random(seed)
    alphabet_size = rng.choice([2, 3, 5, 30])
    parts = [
        bytes(rng.choices(range(alphabet_size), k=rng.randint(1, 9)))
        * rng.choice([1, 1, 2, 12])
        for _ in range(5)
    ]
    return b"".join(rng.choices(parts, k=rng.randint(1, 20)))


@pytest.mark.parametrize("memory_bytes", [2**13, 2**16, 2**26])
def test_suffix_array_and_lcp_match_naive_sort(tmp_path, memory_bytes):
    monotonic_runs = bytes([*range(40), *range(40, 0, -1)]) * 3
    for data in [
        b"",
        b"a",
        b"a" * 50,
        b"ab" * 50,
        b"mississippi",
        b"\0\xff\0",
        monotonic_runs,
        *map(repetitive, range(20)),
    ]:
        with Spill(str(tmp_path), memory_bytes) as spill:
            assert [
                row
                for batch in sorted_suffixes(make_tape(spill, data))
                for row in batch.tolist()
            ] == naive_suffix_array_with_lcp(data)


def test_memory_stays_bounded_when_queues_spill_to_disk(tmp_path):
    (tmp_path / "another's file").touch()
    data = (generate_text(0, 12_000) * 2).encode()
    memory_budget = 2**21
    n_suffixes = 0
    prev_pos = len(data)
    tracemalloc.start()
    with Spill(tmp_path.as_uri(), memory_budget) as spill:
        for batch in sorted_suffixes(make_tape(spill, data)):
            for pos, lcp in batch[: 1 if n_suffixes else 0].tolist():
                assert (
                    data[pos:] < data[prev_pos:]
                    and len(os.path.commonprefix([data[pos:], data[prev_pos:]])) == lcp
                )
            prev_pos, n_suffixes = batch[-1, 0], n_suffixes + len(batch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        n_suffixes == len(data)
        and peak_bytes < 3 * memory_budget
        and spill.written_bytes > 6 * memory_budget
    )
    assert os.listdir(tmp_path) == ["another's file"]
