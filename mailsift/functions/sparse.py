"""Sparse vector operations on Arrow batches.

Spark cannot group within an array or index into a broadcast one. With built-in functions, both require exploding to
one row per vector entry and aggregating by email, which is several times slower and adds a shuffle.

Intermediate arrays are many times larger than the input batch, and workers retain their peak memory. Hashing and
scoring therefore process each batch in slices, yielding one slice's result before starting the next.
"""

import hashlib
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VECTORS_TYPE = "array<struct<signed: boolean, width: int, features: array<int>, counts: array<int>>>"

ENTRIES_PER_SLICE = 2**16


def hashed_vectors(terms: Column | str, hashings: Sequence[tuple[int, bool]]) -> Column:
    """Hash terms into one sparse vector per ``(width, signed)`` config, with sorted feature indices and no zeros.

    Buckets and signs match :mod:`mailsift.functions.hashing`. Each distinct term is hashed once per slice,
    regardless of the number of widths.
    """
    configs = [(width, signed) for width, signed in hashings]

    @F.arrow_udf(VECTORS_TYPE)
    def hash_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for (mails,) in _slice_batches((batch,) for batch in batches):
            yield _hash_mails(mails, configs)

    return hash_terms(terms)


def hashed_vectors_by_choice(
    terms: Column | str, choice_col: str, hashings: Sequence[Sequence[tuple[int, bool]]]
) -> Column:
    """Like :func:`hashed_vectors`, using ``hashings[n]`` where ``choice_col`` is n. All choices share one worker."""
    config_groups = [
        [(width, signed) for width, signed in configs] for configs in hashings
    ]

    @F.arrow_udf(f"array<{VECTORS_TYPE}>")
    def hash_terms(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for mails, choices in _slice_batches(batches):
            row_indices, group_ids = np.arange(len(mails)), choices.to_numpy(
                zero_copy_only=False
            )
            masked_mails = (
                mails.take(pa.array(row_indices, mask=group_ids != i))
                for i in range(len(config_groups))
            )
            yield _zip_columns(
                [
                    _hash_mails(masked, configs)
                    for masked, configs in zip(masked_mails, config_groups)
                ]
            )

    return hash_terms(terms, choice_col)[F.col(choice_col)]


def _slice_batches(batches: Iterable[Sequence[pa.Array]]) -> Iterator[list[pa.Array]]:
    """Yield slices with at most ``ENTRIES_PER_SLICE`` entries in the first column. A larger row gets its own slice."""
    for columns in batches:
        offsets = np.concatenate(
            [[0], np.cumsum(columns[0].value_lengths().fill_null(0).to_numpy())]
        )
        start = 0
        while start < len(columns[0]):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        offsets, offsets[start] + ENTRIES_PER_SLICE, "right"
                    )
                )
                - 1,
            )
            yield [column[start:stop] for column in columns]
            start = stop
        pa.default_memory_pool().release_unused()


def _hash_mails(mails: pa.Array, configs: Sequence[tuple[int, bool]]) -> pa.Array:
    encoded = mails.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    digests = b"".join(
        [
            hashlib.md5(term.encode(), usedforsecurity=False).digest()
            for term in vocabulary
        ]
    )
    hashes = (np.frombuffer(digests, ">u8")[::2] >> 4).astype(np.int64)
    sign_bits = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) & 1
    row_indices = mails.value_parent_indices().to_numpy()
    term_indices = encoded.indices.to_numpy()

    num_rows, vectors = len(mails), []
    for width, signed in configs:
        codes = (hashes % width << 1) | (sign_bits if signed else 1)
        config_columns = [
            pa.repeat(signed, num_rows),
            pa.repeat(pa.scalar(width, pa.int32()), num_rows),
        ]
        columns = [
            *config_columns,
            *_sum_buckets(row_indices, codes[term_indices], num_rows),
        ]
        vectors.append(
            pa.StructArray.from_arrays(
                columns, ["signed", "width", "features", "counts"]
            )
        )
    return _zip_columns(vectors)


def _zip_columns(columns: Sequence[pa.Array]) -> pa.Array:
    """Zip the columns into one list of values per row."""
    num_rows = len(columns[0])
    row_major = (
        np.arange(len(columns) * num_rows).reshape(len(columns), num_rows).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * len(columns),
        pa.concat_arrays(columns).take(row_major),
    )


def _sum_buckets(
    owners: np.ndarray, codes: np.ndarray, size: int
) -> tuple[pa.Array, pa.Array]:
    """Sum the signs by row index (``owners``) and bucket. A code is a bucket followed by a sign bit, set for +1."""
    keys = np.sort(owners << 32 | codes)
    group_keys = keys >> 1
    starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
    sums = np.abs(np.add.reduceat((keys & 1) * 2 - 1, starts))
    group_keys, sums = group_keys[starts[sums > 0]], sums[sums > 0]
    offsets = np.searchsorted(group_keys, np.arange(size + 1) << 31)
    buckets = group_keys & (2**31 - 1)
    return tuple(
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (buckets, sums)
    )


def dot_products(
    features: Column | str,
    counts: Column | str,
    starts: Column | str,
    weights: Broadcast,
) -> Column:
    """Compute the sparse vector's dot product with each dense vector at the offsets ``starts`` in ``weights``."""

    def score_slice(features: pa.Array, counts: pa.Array, starts: pa.Array) -> pa.Array:
        row_indices = features.value_parent_indices().to_numpy()
        feature_ids = features.flatten().to_numpy()
        values = counts.flatten().to_numpy()
        flat_starts = starts.flatten().to_numpy()
        num_models = starts.value_lengths().fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(num_models)])

        products = np.empty(len(flat_starts))
        for model_index in range(num_models.max(initial=0)):
            slots = offsets[:-1] + model_index
            has_model = num_models > model_index
            coefs = weights.value.take(
                flat_starts.take(slots, mode="clip")[row_indices] + feature_ids,
                mode="clip",
            )
            products[slots[has_model]] = np.bincount(
                row_indices, coefs * values, len(features)
            )[has_model]
        return pa.ListArray.from_arrays(offsets, products)

    @F.arrow_udf("array<double>")
    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in _slice_batches(batches):
            yield score_slice(*columns)

    return score_batches(features, counts, starts)


def make_hinge_loss_mapper(
    weights: Broadcast,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that computes per-partition sums of the squared hinge loss for each model.

    Each row of ``weights`` is a model, with the intercept last. A model holds out the examples whose ``split`` equals
    its index. Its output cells contain the gradient, the loss and the number of training examples.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(weights.value), weights.value.shape[1] + 2))
        for batch in batches:
            row_indices = batch["features"].value_parent_indices().to_numpy()
            signs = 2 * batch["label"].to_numpy() - 1
            feature_ids, values = (
                batch[name].flatten().to_numpy() for name in ("features", "counts")
            )
            # Cast once up front; NumPy would otherwise convert both arrays on every use, for every model.
            feature_ids = feature_ids.astype(np.intp)
            values = values.astype(np.float64)
            for split, model in enumerate(weights.value):
                train_mask = batch["split"].to_numpy() != split
                margins = model[-1] + np.bincount(
                    row_indices, model[feature_ids] * values, len(batch)
                )
                hinge_losses = np.maximum(1 - signs * margins, 0) * train_mask
                margin_grads = -2 * signs * hinge_losses
                sums[split, :-3] += np.bincount(
                    feature_ids, margin_grads[row_indices] * values, len(model) - 1
                )
                sums[split, -3:] += (
                    margin_grads.sum(),
                    hinge_losses @ hinge_losses,
                    train_mask.sum(),
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    return aggregate_partition
