"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic texts but rarely labels clean ones, and unlabelled text is partly toxic.
Given the toxic fraction ``prior``, the risk on clean text can still be estimated as the risk on the
unlabelled text minus ``prior`` times that on the toxic examples. An overfitted model drives this
estimate below zero, so training constrains it to be non-negative (Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator", 2017).

Terms are words and their prefixes, which cover inflected forms. Spark aggregates term statistics
over the training texts and selects the terms that are significantly more common in toxic ones.
numpy then fits a logistic regression on the selected terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, pmod, xxhash64

from starsouk.llm.batches import (
    list_array,
    map_texts,
    lengths_to_offsets,
    struct_array,
    text_slices,
)
from starsouk.llm.characters import (
    WORD_BOUNDARY,
    GOLDEN_GAMMA,
    letter_code_points,
    mix64,
)
from starsouk.llm.corpus import repartition_if_small
from starsouk.operators.joins import broadcast_if_small
from starsouk.storage.scratch import materialize, staging

MAX_TOXIC_EXAMPLES = 10_000
MAX_UNLABELLED_EXAMPLES = 30_000
MAX_TERMS = 1000
THRESHOLD = 0.5

_STEM_LENGTHS = (3, 7)
_POSITION_MULTIPLIERS = mix64(
    np.arange(1, 65, dtype=np.uint64) * GOLDEN_GAMMA
) | np.uint64(1)
_COUNT_CHUNK_BYTES = 2**20
_SATURATION_TERMS = 500
_MIN_TOXIC_TEXTS = 2
_MIN_Z_SCORE = 2.5
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.5
_SPARSITY_PENALTY = 0.01


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and word prefix in the texts, and the per-text offsets."""
    code_points, offsets = letter_code_points(texts.to_pylist())
    is_boundary = code_points == WORD_BOUNDARY
    boundaries = np.flatnonzero(is_boundary)
    # Index of the boundary before each letter's word; a trailing boundary is part of that word.
    starts = np.append(0, boundaries[:-1].repeat(np.diff(boundaries)))
    positions = np.arange(len(code_points)) - starts
    sums = np.cumsum(code_points * _POSITION_MULTIPLIERS.take(positions, mode="wrap"))
    is_stem = (positions >= _STEM_LENGTHS[0]) & (positions <= _STEM_LENGTHS[1])
    ends = np.flatnonzero(is_stem | is_boundary & (positions > 1))
    return (sums[ends] - sums[starts[ends]]).view(np.int64), np.searchsorted(
        ends, offsets
    )


def _compute_term_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, their values from 0 to 1, and the per-text offsets.

    A value is a saturating term frequency, normalized by text length so that incidental matches
    do not make a long clean text score as toxic.
    """
    terms, offsets = _hash_terms(texts)
    unique_terms, counts = zip(*map(np.unique_counts, np.split(terms, offsets[1:-1])))
    sizes = list(map(len, unique_terms))
    counts = np.concatenate(counts)
    values = counts / (counts + 1 + np.diff(offsets).repeat(sizes) / _SATURATION_TERMS)
    return np.concatenate(unique_terms), values, lengths_to_offsets(sizes)


def _sum_per_term(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (True, False):
            texts = batch["text"].filter(np.asarray(batch["toxic"]) == is_toxic)
            for chunk in text_slices(texts, _COUNT_CHUNK_BYTES):
                terms, values, _ = _compute_term_values(chunk)
                unique_terms, inverse = np.unique(terms, return_inverse=True)
                sums = [
                    np.bincount(inverse, values**power).astype(float)
                    for power in (0, 1, 2)
                ]
                columns = [unique_terms, np.full(len(unique_terms), is_toxic), *sums]
                yield pa.record_batch(
                    columns, ["term", "toxic", "texts", "total", "squares"]
                )


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_unlabelled: int, limit: int
) -> np.ndarray:
    """Select the top terms by the z-score of their mean value in toxic versus unlabelled texts."""
    schema = "term bigint, toxic boolean, texts double, total double, squares double"
    term_stats = (
        examples.mapInArrow(_sum_per_term, schema)
        .groupBy("term")
        .agg(
            expr("sum(IF(toxic, texts, 0)) AS toxic_texts"),
            expr(f"sum(IF(toxic, total, 0)) / {n_toxic} AS toxic_mean"),
            expr(f"sum(IF(toxic, 0, total)) / {n_unlabelled} AS mean"),
            expr(f"(1 + sum(IF(toxic, 0, squares))) / {n_unlabelled} AS mean_square"),
        )
    )
    z_score = expr(
        f"(toxic_mean - mean) / sqrt((mean_square - mean * mean) / {n_toxic})"
    )
    top_terms = (
        term_stats.filter(
            (col("toxic_texts") >= _MIN_TOXIC_TEXTS) & (z_score > _MIN_Z_SCORE)
        )
        .orderBy(F.round(z_score, 6).desc(), "term")
        .limit(limit)
    )
    return np.sort(
        np.array([term for (term,) in top_terms.select("term").collect()], np.int64)
    )


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Return a sparse vector per text: ``vocabulary`` indices as ``columns``, with ``values``."""
    terms, values, offsets = _compute_term_values(texts)
    columns = np.searchsorted(vocabulary, terms)
    matches = np.flatnonzero(np.append(vocabulary, 0)[columns] == terms)
    row_offsets = np.searchsorted(matches, offsets)
    return struct_array(
        columns=list_array(row_offsets, columns[matches].astype(np.int32)),
        values=list_array(row_offsets, values[matches].astype(np.float32)),
    )


def _to_coo_arrays(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the output of :func:`_extract_features` to COO row, column and value arrays."""
    columns, values = features.flatten()
    rows = columns.value_parent_indices()
    return rows.to_numpy(), columns.flatten().to_numpy(), values.flatten().to_numpy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def risk_gradient(logits: np.ndarray, is_toxic: np.ndarray, prior: float) -> np.ndarray:
    """Return the gradient of the non-negative risk under logistic loss with respect to each logit.

    If the estimated risk on clean text is negative, return the negated gradient of that estimate
    instead, so that a descent step raises it.
    """
    toxic_weights = is_toxic * prior / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights
    scores = _sigmoid(logits)
    if np.sum(clean_weights * np.logaddexp(0, logits)) < 0:
        return -clean_weights * scores
    return clean_weights * scores + toxic_weights * (scores - 1)


def _fit_weights(
    features: pa.Array, is_toxic: np.ndarray, n_terms: int, prior: float
) -> np.ndarray:
    """Return non-negative term weights, then the bias, fitted by Adam with learning rate decay."""
    rows, columns, values = _to_coo_arrays(features)
    weights = np.append(np.zeros(n_terms), _log_odds(prior))
    l1_penalty = _SPARSITY_PENALTY * prior / is_toxic.sum()
    first_moment = second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = (
            np.bincount(rows, values * weights[columns], len(is_toxic)) + weights[-1]
        )
        logit_grads = risk_gradient(logits, is_toxic, prior)
        term_grads = np.bincount(columns, values * logit_grads[rows], n_terms)
        gradient = np.append(term_grads + l1_penalty, logit_grads.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step))
        # A lower bound on the denominator keeps rare terms from updating as fast as frequent ones.
        direction = first_moment / (1 - 0.9**step) / (scale + 0.1 * scale.max() + 1e-12)
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _log_odds(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))


def _sample_texts(docs: DataFrame, limit: int) -> DataFrame:
    """Sample about ``limit`` rows by a hash of ``doc_id`` and return their distinct texts."""
    is_sampled = pmod(xxhash64("doc_id"), lit(max(docs.count(), 1))) < limit
    texts = docs.filter(is_sampled).select(coalesce("text", lit("")).alias("text"))
    return repartition_if_small(materialize(texts.distinct()))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model whose ``weights`` are aligned with the sorted ``terms``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic.

        Long texts are not truncated. A text without any known term, such as a null or empty
        text, gets the model's minimum score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = _to_coo_arrays(_extract_features(texts, self.terms))
            weighted_sums = np.bincount(
                rows, values * self.weights[columns], len(texts)
            )
            return pa.array(_sigmoid(weighted_sums + self.bias))

        return map_texts(text, "double", lambda: score_batch)


@staging()
def learn_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC_EXAMPLES,
    max_unlabelled: int = MAX_UNLABELLED_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model, where ``prior`` is the toxic fraction of the distinct unlabelled texts.

    Training samples about ``max_toxic`` and ``max_unlabelled`` rows, and collects at most
    ``max_terms`` features per row to the driver. Both DataFrames need ``text`` and ``doc_id``,
    which is used only for sampling. Null texts are treated as empty, and texts are deduplicated so
    that a heavily repeated one does not dominate. If either DataFrame is empty, the model gives
    every text the prior as its score.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior must be a share, not {prior}")
    samples = [
        _sample_texts(toxic, max_toxic).withColumn("toxic", lit(True)),
        _sample_texts(unlabelled, max_unlabelled).withColumn("toxic", lit(False)),
    ]
    n_toxic, n_unlabelled = (sample.count() for sample in samples)
    if not n_toxic or not n_unlabelled:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), _log_odds(prior))

    examples = samples[0].union(samples[1])
    terms = _select_discriminative_terms(examples, n_toxic, n_unlabelled, max_terms)
    schema = "columns array<int>, values array<float>"
    features = map_texts(
        "text", schema, lambda: lambda texts: _extract_features(texts, terms)
    )
    table = examples.select("toxic", features.alias("features")).toArrow()
    weights = _fit_weights(
        table["features"].combine_chunks(), table["toxic"].to_numpy(), len(terms), prior
    )
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Run :func:`learn_toxicity` using ``(doc_id, toxic)`` labels of randomly sampled documents.

    Documents labelled 1 are the toxic examples, and all documents form the unlabelled set. Labels
    of 0 are used only to estimate the prior; null labels are ignored.
    """
    binary_labels = labels.selectExpr("doc_id", "int(toxic = 1) AS mark")
    labelled = docs.select("doc_id", xxhash64("text").alias("content")).join(
        binary_labels, "doc_id"
    )
    per_text = labelled.groupBy("content").agg(avg("mark").alias("mark"))
    prior = per_text.agg(avg("mark")).first()[0] or 0.0
    toxic_ids = broadcast_if_small(labels.filter("toxic = 1").select("doc_id"))
    return learn_toxicity(docs.join(toxic_ids, "doc_id", "left_semi"), docs, prior)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores strictly below the threshold.

    Only ``text`` is read, and no column is added or modified. Duplicate rows are treated alike,
    and empty input gives empty output.
    """
    return docs.filter(model.score("text") < threshold)
