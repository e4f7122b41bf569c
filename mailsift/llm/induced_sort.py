"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is *L-type* if it is larger than
the next suffix and *S-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one.
Given the sorted LMS suffixes, an ascending pass sorts the L-type suffixes and a descending pass sorts the S-type ones:
each suffix popped from the priority queue pushes its predecessor. The LMS suffixes are sorted by assigning
lexicographic names to the LMS substrings and recursing on the reduced string of names.

Each suffix is stored as a tuple that caches its preceding symbols, so the passes reread the text only for unusually
long L-type or S-type stretches. Tuples are processed in batches; anything outside the current batch may spill to disk.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from mailsift.llm.arrays import changes, stable_argsort
from mailsift.llm.spill import (
    OUT_OF_BOUNDS,
    SpillablePriorityQueue,
    SpillableDeque,
    SpillableArray,
    rebatch,
)

# Tuple column indices. KEY is twice the first symbol (negated in the descending pass), plus 1 for a pass's seeds.
# LCP is the common prefix length with the previous suffix in the pass. RUN is the run length of the first symbol.
KEY, POSITION, LCP, RUN, BEFORE = range(5)
CARRIED, LOOK_AHEAD, UNKNOWN = 6, 5, -2
LANES, MIN_LANE = 8, 16_384


def sorted_suffixes(
    text: SpillableArray, splitters: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield batches of (position, LCP with the previous suffix) in descending suffix order.

    ``splitters`` are symbols that partition the suffixes into small buckets. If omitted, they are computed from a
    symbol histogram, which requires a small alphabet.
    """
    if len(text) == 0:
        return
    if splitters is None:
        alphabet_size = max(int(symbols.max()) for _, symbols in text.batches()) + 1
        counts = sum(
            np.bincount(symbols, minlength=alphabet_size)
            for _, symbols in text.batches()
        )
        splitters = np.searchsorted(
            np.cumsum(counts),
            np.arange(0, len(text), _bucket_size(text, len(text))),
            "right",
        )
    sorted_batches = _induced_sort(text, splitters, _sort_lms_suffixes(text, splitters))
    yield from rebatch(
        (rows[:, [POSITION, LCP]] for rows in sorted_batches), text.spill.batch
    )


def _sort_lms_suffixes(
    text: SpillableArray, splitters: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the LMS suffix tuples in ascending order, with their LCP values."""
    spill, block_ends = text.spill, []

    def scan_lms_positions() -> Iterator[np.ndarray]:
        for positions, _ in _find_lms_runs(text):
            block_ends.append((positions[-1] + 1, len(positions)))
            yield positions

    lms_positions = SpillableArray(spill, scan_lms_positions())
    if len(lms_positions) == 0:
        return
    reduced, name_splitters, all_unique = _name_lms_substrings(
        text, splitters, len(lms_positions), [end for end, _ in block_ends]
    )

    # Compute each LMS suffix's rank and its LCP, measured in names, with the previous and next suffix in sorted order.
    by_index = SpillablePriorityQueue(
        spill, np.cumsum([count for _, count in block_ends])
    )
    for ranked in (
        _rank_suffixes_of_unique_symbols(reduced)
        if all_unique
        else _rank_suffixes(reduced, name_splitters)
    ):
        by_index.push(_sort_by_key(ranked.astype(_index_dtype(text))))

    # Prefetch the symbols after the shared names in text order, then compare adjacent suffixes in rank order.
    by_rank = SpillablePriorityQueue(
        spill, range(spill.batch, len(lms_positions) + spill.batch, spill.batch)
    )
    for (positions, run_lengths), bucket in zip(
        _find_lms_runs(text), by_index.lanes, strict=True
    ):
        index, rank, lcp_prev, lcp_next = _sort_by_key(bucket.pop_oldest()).T
        prefix_ends = lms_positions.at(index + lcp_prev), lms_positions.at(
            index + lcp_next
        )
        lookahead = [
            text.at(start[:, None] + np.arange(LOOK_AHEAD, dtype=start.dtype))
            for start in prefix_ends
        ]
        by_rank.push(
            _sort_by_key(
                np.column_stack(
                    [
                        rank,
                        *lookahead,
                        _build_seed_tuples(
                            text, positions, run_lengths, prefix_ends[0] - positions
                        ),
                    ]
                )
            )
        )

    previous = np.full(
        (1, 1 + 2 * LOOK_AHEAD + BEFORE + CARRIED), UNKNOWN, _index_dtype(text)
    )
    for bucket in by_rank.lanes:
        records = np.concatenate([previous, _sort_by_key(bucket.pop_oldest())])
        _, lookahead_prev, lookahead_next, rows = np.split(
            records, [1, 1 + LOOK_AHEAD, 1 + 2 * LOOK_AHEAD], axis=1
        )
        pending, matches = (
            np.arange(1, len(rows)),
            lookahead_prev[1:] == lookahead_next[:-1],
        )
        while len(pending):
            all_match = matches.all(axis=1)
            rows[pending, LCP] += np.where(
                all_match, matches.shape[1], matches.argmin(axis=1)
            )
            pending = pending[all_match]
            width = min(
                4 * matches.shape[1], LOOK_AHEAD * spill.batch // max(len(pending), 1)
            )
            offsets = rows[pending, LCP, None] + np.arange(width)
            symbols, prev_symbols = (
                text.at(rows[idx, POSITION, None] + offsets)
                for idx in (pending, pending - 1)
            )
            matches = symbols == prev_symbols
        previous = records[-1:]
        yield rows[1:]


def _find_lms_runs(text: SpillableArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and lengths of single-symbol runs that lie between two larger symbols, in text order."""
    starts = np.zeros(1, _index_dtype(text))
    run_symbols = np.array([OUT_OF_BOUNDS], np.int16)
    for offset, symbols in text.batches():
        boundaries = np.flatnonzero(
            symbols != np.concatenate([run_symbols[-1:], symbols[:-1]])
        )
        starts = np.concatenate([starts[-2:], offset + boundaries], dtype=starts.dtype)
        run_symbols = np.concatenate([run_symbols[-2:], symbols[boundaries]])
        lms_idx = 1 + np.flatnonzero(
            (run_symbols[:-2] > run_symbols[1:-1])
            & (run_symbols[1:-1] < run_symbols[2:])
        )
        if len(lms_idx):
            yield starts[lms_idx], starts[lms_idx + 1] - starts[lms_idx]


def _name_lms_substrings(
    text: SpillableArray, splitters: np.ndarray, n_lms: int, block_ends: list[int]
) -> tuple[SpillableArray, np.ndarray, bool]:
    """Return the reduced string of LMS substring names, its splitters, and whether all names are unique.

    LMS suffixes with the same first symbol are seeded with an effectively infinite LCP, which propagates only to
    equal substrings.
    """
    infinite_lcp = np.iinfo(_index_dtype(text)).max // 2
    seeds = (
        _sort_by_key(_build_seed_tuples(text, positions, run_lengths, infinite_lcp))
        for positions, run_lengths in _find_lms_runs(text)
    )
    by_position = SpillablePriorityQueue(text.spill, block_ends)
    bucket_size = _bucket_size(text, n_lms)
    last_name = n_lms
    n_named = 0
    min_lcps = np.zeros(1, np.int32)
    name_splitters = []
    for rows in rebatch(_induced_sort(text, splitters, seeds), text.spill.batch):
        lms_idx = np.flatnonzero(
            (rows[:, KEY] & 1 == 0) & (2 * rows[:, BEFORE] > -rows[:, KEY])
        )
        min_lcps = _segment_minima(
            np.concatenate([min_lcps[-1:], rows[:, LCP]]), lms_idx + 1
        )
        names = last_name - np.cumsum(min_lcps[:-1] < infinite_lcp, dtype=rows.dtype)
        by_position.push(
            _sort_by_key(np.column_stack([rows[lms_idx, POSITION], names]))
        )
        name_splitters.extend(names[-n_named % bucket_size :: bucket_size].tolist())
        last_name = int(names.min(initial=last_name))
        n_named = n_named + len(names)
    reduced = SpillableArray(
        text.spill,
        (_sort_by_key(bucket.pop_oldest())[:, 1] for bucket in by_position.lanes),
    )
    return reduced, np.array(name_splitters), last_name == 0


def _rank_suffixes(text: SpillableArray, splitters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of (position, rank, LCP with the next smaller suffix, LCP with the next larger suffix)."""
    rank = len(text)
    buffer = np.zeros((0, 2), np.int32)
    for batch in sorted_suffixes(text, splitters):
        buffer = np.concatenate([buffer[-1:], batch])
        yield np.column_stack(
            [
                buffer[:-1, 0],
                rank - np.arange(1, len(buffer)),
                buffer[1:, 1],
                buffer[:-1, 1],
            ]
        )
        rank -= len(buffer) - 1
    yield np.array([[buffer[-1, 0], 0, 0, buffer[-1, 1]]])


def _rank_suffixes_of_unique_symbols(text: SpillableArray) -> Iterator[np.ndarray]:
    for offset, names in text.batches():
        yield np.column_stack(
            [
                offset + np.arange(len(names)),
                names,
                np.zeros((len(names), 2), names.dtype),
            ]
        )


def _induced_sort(
    text: SpillableArray, splitters: np.ndarray, lms_seeds: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield all tuples in descending order. Each splitter has one bucket for induced suffixes and one for seeds."""
    asc_queue, desc_queue = (
        SpillablePriorityQueue(
            text.spill,
            [*np.unique(2 * sign * splitters[:, None] + np.arange(3)), 2**62],
        )
        for sign in (1, -1)
    )
    last_suffix = _build_seed_tuples(
        text, np.array([len(text) - 1], _index_dtype(text)), 1, 0
    )
    last_suffix[:, KEY] -= 1
    asc_queue.push(last_suffix)
    for rows in lms_seeds:
        asc_queue.push(rows)

    l_suffixes = SpillableDeque(text.spill)
    lcps = np.zeros(1, np.int32)
    for rows in _induction_pass(text, asc_queue, 1):
        l_suffixes.append(rows.compress(rows[:, KEY] & 1 == 0, axis=0))
    while l_suffixes:
        rows = l_suffixes.pop_newest()[::-1]
        lcps = np.concatenate([lcps[-1:], rows[:, LCP]])
        rows[:, KEY], rows[:, LCP] = 1 - rows[:, KEY], lcps[:-1]
        desc_queue.push(rows)
    yield from _induction_pass(text, desc_queue, -1)


def _induction_pass(
    text: SpillableArray, queue: SpillablePriorityQueue, sign: int
) -> Iterator[np.ndarray]:
    """Drain the queue in order, pushing each suffix's predecessor if it sorts later in this pass.

    The LCP of two predecessors with the same first symbol is one plus the minimum LCP between their successors.
    ``keys`` and ``min_lcps`` track, across batches, the last push of each symbol and the minimum LCPs since then.
    """
    previous = None
    keys = np.zeros(0, np.int32)
    min_lcps = np.zeros(1, np.int32)
    for bucket, upper_bound, key_span in zip(
        queue.lanes, queue.bounds, np.diff(queue.bounds, prepend=-(2**62)), strict=True
    ):
        while bucket:
            if key_span == 1:
                rows = bucket.pop_oldest(text.spill.batch)
                inducing_idx = np.flatnonzero(_can_induce(rows, sign))
            else:
                rows = _induce_within_bucket(
                    text, _sort_by_key(bucket.pop_oldest()), sign, upper_bound
                )
                inducing_idx = np.flatnonzero(
                    _can_induce(rows, sign)
                    & (2 * sign * rows[:, BEFORE] >= upper_bound)
                )
            boundaries = np.flatnonzero(changes(rows[:, KEY]))[1:]
            rows[boundaries, LCP] = _boundary_lcp(
                rows[boundaries - 1], rows[boundaries], 0
            )
            rows[:1, LCP] = (
                0
                if previous is None
                else _boundary_lcp(previous, rows[:1], rows[0, LCP])
            )
            previous, n_prev_keys = rows[-1:], len(keys)

            segment_ends = np.concatenate(
                [np.arange(n_prev_keys), n_prev_keys + 1 + inducing_idx]
            )
            min_lcps = _segment_minima(
                np.concatenate([min_lcps, rows[:, LCP]]), segment_ends
            )
            keys = np.concatenate([keys, 2 * sign * rows[inducing_idx, BEFORE]])
            if len(inducing_idx):
                order = stable_argsort(keys)
                is_first = changes(keys[order])
                repeat_idx = np.flatnonzero(~is_first)
                lcps = np.ones(len(keys), rows.dtype)
                lcps[repeat_idx] += _range_minima(
                    min_lcps, order[repeat_idx - 1] + 1, order[repeat_idx]
                )
                is_new = order >= n_prev_keys
                induced = _predecessors(
                    text,
                    rows.take(inducing_idx[order[is_new] - n_prev_keys], axis=0),
                    sign,
                )
                induced[:, LCP] = lcps[is_new]
                queue.push(induced)

                last_idx = order[np.roll(is_first, -1)]
                last_idx = np.sort(
                    last_idx[last_idx >= np.flatnonzero(min_lcps == 0).max(initial=0)]
                )
                keys = keys[last_idx]
                min_lcps = _segment_minima(min_lcps, last_idx)
            yield rows


def _induce_within_bucket(
    text: SpillableArray, rows: np.ndarray, sign: int, upper_bound: int
) -> np.ndarray:
    """Return a multi-symbol bucket in final order, including the few tuples induced into the same bucket."""
    layers = [rows]
    successors = [np.arange(len(rows))]
    offset = 0
    while len(
        inducing_idx := np.flatnonzero(
            _can_induce(layers[-1], sign)
            & (2 * sign * layers[-1][:, BEFORE] < upper_bound)
        )
    ):
        successors.append(offset + inducing_idx)
        offset += len(layers[-1])
        layers.append(_predecessors(text, layers[-1][inducing_idx], sign))
    if len(layers) == 1:
        return rows
    all_rows = np.concatenate(layers)
    successor = np.concatenate(successors)

    # Induced tuples with equal keys start tied, after the queued ones. Break ties by prefix doubling over successors.
    keys = all_rows[:, KEY].copy()
    rank = np.empty_like(successor)
    jump = successor.copy()
    order = stable_argsort(keys)
    rank[order] = np.arange(len(all_rows))
    tied = induced_idx = order[order >= len(rows)]
    rank[induced_idx] = rank[induced_idx[_run_starts(keys[induced_idx])]]
    while len(tied):
        rank_pairs = rank[tied] * len(all_rows) + rank[jump[tied]]
        pair_order = np.argsort(rank_pairs)
        tied = tied[pair_order]
        starts = _run_starts(rank_pairs[pair_order])
        rank[tied] += starts - _run_starts(rank[tied])
        jump[tied] = jump[jump[tied]]
        tied = tied[np.bincount(starts)[starts] > 1]
    order[rank] = np.arange(len(all_rows))

    # For the LCP, follow the successors of each induced tuple and its neighbour until keys differ or either is queued.
    left_idx = order[rank[induced_idx] - 1]
    right_idx = induced_idx.copy()
    n_matched = np.zeros(len(induced_idx), np.int64)
    active = np.arange(len(induced_idx))
    while len(active):
        left, right = left_idx[active], right_idx[active]
        active = active[
            (np.minimum(left, right) >= len(rows)) & (keys[left] == keys[right])
        ]
        left_idx[active], right_idx[active] = (
            successor[left_idx[active]],
            successor[right_idx[active]],
        )
        n_matched[active] += 1
    same_key_lcp = np.ones(len(induced_idx), np.int64)
    both_queued = (left_idx < right_idx) & (right_idx < len(rows))
    same_key_lcp[both_queued] = _range_minima(
        rows[:, LCP], left_idx[both_queued] + 1, right_idx[both_queued]
    )
    all_rows[induced_idx, LCP] = n_matched + _boundary_lcp(
        all_rows.take(left_idx, axis=0), all_rows.take(right_idx, axis=0), same_key_lcp
    )
    return all_rows.take(order, axis=0)


def _build_seed_tuples(
    text: SpillableArray,
    positions: np.ndarray,
    run_lengths: np.ndarray | int,
    lcps: np.ndarray | int,
) -> np.ndarray:
    """Build the seed tuples for the ascending pass."""
    rows = np.empty((len(positions), BEFORE + CARRIED), positions.dtype)
    rows[:, RUN:] = text.at(
        positions[:, None] - np.arange(CARRIED + 1, dtype=positions.dtype)
    )
    rows[:, KEY] = 2 * rows[:, RUN] + 1
    rows[:, POSITION], rows[:, LCP], rows[:, RUN] = positions, lcps, run_lengths
    return rows


def _can_induce(rows: np.ndarray, sign: int) -> np.ndarray:
    prev_symbols = np.ascontiguousarray(rows[:, BEFORE])
    return (prev_symbols != OUT_OF_BOUNDS) & (2 * sign * prev_symbols >= rows[:, KEY])


def _predecessors(text: SpillableArray, rows: np.ndarray, sign: int) -> np.ndarray:
    # Shifting the flattened array by one element shifts the cached symbols of all rows at once.
    result = np.empty(rows.shape, rows.dtype)
    result.ravel()[:-1] = rows.ravel()[1:]
    keys = 2 * sign * rows[:, BEFORE]
    result[:, KEY], result[:, POSITION], result[:, -1] = (
        keys,
        rows[:, POSITION] - 1,
        UNKNOWN,
    )
    result[:, RUN] = 1 + rows[:, RUN] * (keys == rows[:, KEY])
    if len(cache_misses := np.flatnonzero(result[:, BEFORE] == UNKNOWN)):
        result[cache_misses, BEFORE:] = text.at(
            result[cache_misses, POSITION, None] - np.arange(1, CARRIED + 1)
        )
    return result


def _boundary_lcp(
    left: np.ndarray, right: np.ndarray, same_key_lcp: np.ndarray | int
) -> np.ndarray:
    """Return the LCP of suffix pairs across a key boundary, or ``same_key_lcp`` where the keys are equal.

    For an L-type and an S-type suffix with the same first symbol, it is the shorter run length. It is 0 if the first
    symbols differ.
    """
    cross_key_lcp = np.minimum(left[:, RUN], right[:, RUN]) * (
        left[:, KEY] >> 1 == right[:, KEY] >> 1
    )
    return np.where(left[:, KEY] == right[:, KEY], same_key_lcp, cross_key_lcp)


def _segment_minima(values: np.ndarray, segment_ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each segment (ends are inclusive), followed by the minimum of the remaining values."""
    padded = np.concatenate(
        [values, np.array([np.iinfo(values.dtype).max], values.dtype)]
    )
    return np.minimum.reduceat(padded, np.concatenate([[0], segment_ends + 1]))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        np.minimum(
            table[level, : -(1 << level)],
            table[level, 1 << level :],
            out=table[level + 1, : -(1 << level)],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(values)) * changes(values))


def _sort_by_key(rows: np.ndarray) -> np.ndarray:
    return rows.take(stable_argsort(rows[:, KEY]), axis=0)


def _bucket_size(text: SpillableArray, count: int) -> int:
    return min(max(count // LANES, MIN_LANE), text.spill.batch)


def _index_dtype(text: SpillableArray) -> type:
    return np.int32 if len(text) < 2**29 else np.int64
