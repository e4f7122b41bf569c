"""A toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Moderation confirms toxic texts but rarely labels clean ones. Unlabelled text is a mixture of both classes, so the loss
on clean text can be estimated as the loss on unlabelled text minus the class prior times the loss on toxic text. A
flexible model drives this estimate below zero by overfitting, which the non-negative risk estimator prevents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import concat_ranges, iter_slices
from mailsift.llm.columns import hash_uniform, valid_utf8_text
from mailsift.session import materialize

# Word prefixes of these lengths are terms alongside whole words, so that inflected forms share features.
STEM_CHARS = range(4, 9)

# Cap on term frequency per text, so that one repeated ambiguous word cannot dominate the score.
MAX_COUNT = 3


@dataclass(frozen=True)
class TrainingConfig:
    """The model is fitted on a hash-based sample of up to about ``max_toxic`` and ``max_unlabelled`` texts.

    It uses up to ``max_terms`` terms, each at least ``min_lift`` times as common in toxic texts as in clean ones and
    with a G statistic of at least ``min_evidence``. ``decay`` is the L2 regularisation strength for their weights.
    Each step drops a fraction ``dropout`` of the terms, so that terms that usually co-occur are also predictive alone.
    """

    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    max_terms: int = 5_000
    min_lift: float = 8.0
    min_evidence: float = 8.0
    decay: float = 0.02
    dropout: float = 0.3
    steps: int = 400
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model that scores a text as the sigmoid of ``bias`` plus the weights of its terms."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def fit(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the ``text`` column of both inputs; ``prior`` is the fraction of unlabelled texts that are toxic.

    Null texts are treated as empty, and each input is deduplicated. If either input is empty, the prior is 0 or 1, or
    no term discriminates between the inputs, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    toxic_sample = _sample_texts(toxic, config.max_toxic).withColumn(
        "confirmed", F.lit(True)
    )
    unlabelled_sample = _sample_texts(unlabelled, config.max_unlabelled).withColumn(
        "confirmed", F.lit(False)
    )
    sample = materialize(toxic_sample.unionByName(unlabelled_sample))
    n_toxic, n_unlabelled = sample.selectExpr(
        "count_if(confirmed)", "count_if(NOT confirmed)"
    ).first()
    has_both_classes = n_toxic and n_unlabelled and 0 < prior < 1
    terms = (
        _select_discriminative_terms(sample, n_toxic, n_unlabelled, prior, config)
        if has_both_classes
        else []
    )
    if not terms:
        return ToxicityModel([], np.zeros(0), _logit(prior))

    @F.arrow_udf("array<int>")
    def encode_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_term_ids(texts[rows], pa.array(terms, pa.string()))[0]
                for rows in iter_slices(texts)
            ]
        )

    by_pattern = sample.select(
        encode_terms("text").alias("terms"), "confirmed"
    ).groupBy("terms")
    patterns = by_pattern.agg(
        F.expr("count_if(confirmed) toxic"),
        F.expr("count_if(NOT confirmed) unlabelled"),
    )
    sorted_patterns = patterns.coalesce(1).sortWithinPartitions("terms").toArrow()
    return ToxicityModel(
        terms, *_minimise_risk(sorted_patterns, len(terms), prior, config)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, which ranges from 0 to 1 and is higher for toxic texts. Needs no shuffle.

    Scores ignore term position and are not normalised by text length. Null and empty texts score the same as any text
    with no vocabulary terms. Ids are not read, so null ids and duplicate rows pass through.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vocabulary = pa.array(model.terms, pa.string())
        margins = np.full(len(texts), model.bias)
        for rows in iter_slices(texts):
            doc_terms, _ = _extract_term_ids(texts[rows], vocabulary)
            row_indices = doc_terms.value_parent_indices().to_numpy()
            term_ids = doc_terms.flatten().to_numpy()
            margins[rows] += np.bincount(
                row_indices, model.weights[term_ids], len(doc_terms)
            )
        return pa.array(_sigmoid(margins))

    return docs.withColumn("score", score(valid_utf8_text()))


def _sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    fraction = sample_size / max(docs.count(), 1)
    texts = docs.select(valid_utf8_text().alias("text"))
    return texts.filter(hash_uniform("text") < fraction).distinct()


def _extract_term_ids(
    texts: pa.Array, vocabulary: pa.Array | None, most: int = MAX_COUNT
) -> tuple[pa.ListArray, pa.Array]:
    """Return each text's term ids, up to ``most`` times each, and the vocabulary (built from the texts if None)."""
    tokenized = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokenized.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+", " "
    )
    parts = pc.ascii_split_whitespace(normalized)
    words = parts.flatten()
    word_parents = parts.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()

    terms = [words.filter(lengths > 0)]
    term_parents = [word_parents[lengths > 0]]
    for prefix_length in STEM_CHARS:
        terms.append(
            pc.utf8_replace_slice(
                words.filter(lengths >= prefix_length), prefix_length, 2**31 - 1, "-"
            )
        )
        term_parents.append(word_parents[lengths >= prefix_length])
    terms = pa.concat_arrays(terms)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    terms_by_token = _group_term_ids(
        np.concatenate(term_parents)[term_ids >= 0],
        term_ids[term_ids >= 0],
        len(parts),
        most,
    )

    token_indices = encoded_tokens.indices.to_numpy()
    counts = terms_by_token.value_lengths().to_numpy()[token_indices]
    flat_term_ids = terms_by_token.values.to_numpy()[
        concat_ranges(terms_by_token.offsets.to_numpy()[token_indices], counts)
    ]
    return (
        _group_term_ids(
            np.repeat(tokenized.value_parent_indices().to_numpy(), counts),
            flat_term_ids,
            len(texts),
            most,
        ),
        vocabulary,
    )


def _group_term_ids(
    row_indices: np.ndarray, term_ids: np.ndarray, n_rows: int, most: int
) -> pa.ListArray:
    """Group term ids by row index into ``n_rows`` lists, keeping each id up to ``most`` times per list."""
    pairs = np.sort(row_indices.astype(np.int64) << 32 | term_ids)
    pairs = np.concatenate([pairs[:most], pairs[most:][pairs[most:] != pairs[:-most]]])
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs, np.arange(n_rows + 1) << 32), pairs.astype(np.int32)
    )


def _select_discriminative_terms(
    sample: DataFrame,
    n_toxic: int,
    n_unlabelled: int,
    prior: float,
    config: TrainingConfig,
) -> list[str]:
    def count_doc_frequencies(batches):
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                doc_terms, vocabulary = _extract_term_ids(
                    batch["text"][rows], None, most=1
                )
                toxic = np.bincount(
                    doc_terms.filter(batch["confirmed"][rows]).flatten(),
                    minlength=len(vocabulary),
                )
                total = np.bincount(doc_terms.flatten(), minlength=len(vocabulary))
                yield pa.record_batch(
                    {"term": vocabulary, "toxic": toxic, "unlabelled": total - toxic}
                )

    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "term string, toxic long, unlabelled long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")
    )
    toxic = F.col("toxic")
    unlabelled = F.col("unlabelled")
    toxic_rate = toxic / n_toxic
    unlabelled_rate = unlabelled / n_unlabelled
    clean_rate = (unlabelled_rate - toxic_rate * prior) / (1 - prior)
    pooled_rate = (toxic + unlabelled) / (n_toxic + n_unlabelled)
    g_statistic = 2 * (
        toxic * F.log(toxic_rate / pooled_rate)
        + F.zeroifnull(unlabelled * F.log(unlabelled_rate / pooled_rate))
    )
    candidates = counts.filter(
        (toxic_rate >= clean_rate * config.min_lift)
        & (g_statistic >= config.min_evidence)
    )
    return [
        row.term
        for row in candidates.orderBy(g_statistic.desc(), "term").take(config.max_terms)
    ]


def _minimise_risk(
    patterns: pa.Table, n_terms: int, prior: float, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam, using the sigmoid loss.

    Weights are clipped at 0, so that one word cannot offset the toxicity of another.
    """
    pattern_terms = patterns["terms"].combine_chunks()
    row_indices = pattern_terms.value_parent_indices().to_numpy()
    term_ids = pattern_terms.flatten().to_numpy()
    toxic = patterns["toxic"].to_numpy()
    unlabelled = patterns["unlabelled"].to_numpy()
    toxic_weights = prior * toxic / toxic.sum()
    clean_weights = unlabelled / unlabelled.sum() - toxic_weights
    decay = config.decay * prior / toxic.sum()
    rng = np.random.default_rng(0)

    params, first_moment, second_moment = np.zeros((3, n_terms + 1))
    for step in range(1, config.steps + 1):
        keep_mask = rng.random(n_terms) >= config.dropout
        scores = _sigmoid(
            params[-1]
            + np.bincount(
                row_indices, (params[:-1] * keep_mask)[term_ids], len(pattern_terms)
            )
        )
        # A negative risk estimate on clean text must be wrong, so take a gradient ascent step on it instead.
        margin_grads = (
            (
                clean_weights - toxic_weights
                if clean_weights @ scores >= 0
                else -clean_weights
            )
            * scores
            * (1 - scores)
        )
        gradient = np.append(
            np.bincount(term_ids, margin_grads[row_indices], n_terms) * keep_mask
            + decay * params[:-1],
            margin_grads.sum(),
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-9), 1 - 1e-9)
    return float(np.log(probability / (1 - probability)))
