"""Quality classifier using a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata.

Each feature has a weight and a latent vector, and pairwise interactions are the dot products of those vectors. Their sum
equals half the difference between the squared sum and the sum of squares, so scoring is linear in the number of features.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scorefold.llm.frames import (
    with_columns_evaluated_once,
    limit_arrow_batch_bytes,
    stash_input_columns,
    restore_input_columns,
)
from scorefold.llm.training import (
    SPARSE_VECTOR_SCHEMA,
    SparseVector,
    hash_to_unit_interval,
    iter_shuffled_indices,
    collect_examples,
    sample_documents,
    to_arrow_sparse_vectors,
    count_occurrences,
    l2_normalise,
)
from scorefold.llm.words import iter_utf8_texts, iter_word_blocks

_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&<>^~=@",
        "|/\\",
    )
]
# Size of each feature group, in the order the groups appear in the feature vector.
_STATISTICS = len(_BYTE_CLASSES) + 7
_METADATA = 2**10
_WORDS = 2**16


def _compute_text_statistics(
    text: bytes, word_hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the square roots of the byte-class and word/line repetition ratios, followed by log-scaled lengths."""
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = text.split(b"\n")
    n_bytes = max(len(text), 1)
    n_words = max(len(word_hashes), 1)
    ratios = [histogram[byte_class].sum() / n_bytes for byte_class in _BYTE_CLASSES]
    ratios += [
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        (len(word_hashes) - len(word_counts)) / n_words,
        (word_counts.max(initial=1) - 1) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    return np.concatenate(
        [np.sqrt(ratios), np.log([n_words, n_bytes / n_words, n_words / len(lines)])]
    )


def _extract_features(text: bytes, metadata: Sequence[int]) -> SparseVector:
    hash_blocks = [
        np.fromiter(map(crc32, block), np.uint32, len(block))
        for block in iter_word_blocks(text.lower())
    ]
    word_hashes = np.concatenate([np.empty(0, np.uint32), *hash_blocks])
    word_buckets, word_counts = count_occurrences(
        block % _WORDS for block in hash_blocks
    )
    metadata_buckets = np.array(sorted(set(metadata)), np.int64)
    indices = np.concatenate(
        [
            np.arange(_STATISTICS),
            _STATISTICS + metadata_buckets,
            _STATISTICS + _METADATA + word_buckets,
        ]
    )
    values = [
        _compute_text_statistics(text, word_hashes, word_counts),
        np.ones(len(metadata_buckets)),
        l2_normalise(1 + np.log(word_counts)),
    ]
    return indices, np.concatenate(values)


def _hash_metadata(docs: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash each metadata column to a feature bucket. Numbers are binned on a log scale, and null is its own category."""

    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))
        return F.pmod(F.xxhash64(F.lit(name), value), F.lit(_METADATA))

    return F.array(*map(hash_column, column_names)).cast("array<long>")


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model whose size depends only on the number of hashed features and the rank.

    Attributes:
        metadata: The input columns used in addition to the text.
        centre: The mean of each text statistic over the training examples.
        spread: The scale that each statistic is divided by after centring.
        bias: The intercept in logit space, as a one-element array.
        weights: The linear weight of each feature.
        factors: The latent vector of each feature.
    """

    metadata: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def standardised(self, values: np.ndarray) -> np.ndarray:
        """Return the feature values with the leading text statistics standardised and clipped to limit outliers."""
        n_statistics = len(self.centre)
        return np.concatenate(
            [
                np.clip((values[:n_statistics] - self.centre) / self.spread, -4, 4),
                values[n_statistics:],
            ]
        )

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the predicted probability of label 1, given standardised features."""
        scaled_factors = self.factors[indices] * values[:, None]
        interaction_term = (
            np.square(scaled_factors.sum(axis=0)).sum()
            - np.square(scaled_factors).sum()
        ) / 2
        return (
            float(
                1
                + np.tanh(
                    (self.bias[0] + self.weights[indices] @ values + interaction_term)
                    / 2
                )
            )
            / 2
        )


def fit_factorisation_machine(
    model: FactorisationMachine,
    vectors: Sequence[SparseVector],
    labels: Sequence[int],
    l2: float,
    learning_rate: float = 0.1,
) -> None:
    """Fit the model's parameters in place, using AdaGrad to minimise the logistic loss."""
    parameters = (model.bias, model.weights, model.factors)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for example_index in iter_shuffled_indices(
        len(vectors), passes=2, min_updates=2_000
    ):
        indices = vectors[example_index][0]
        values = model.standardised(vectors[example_index][1])
        error = model.probability(indices, values) - labels[example_index]
        factors = model.factors[indices]
        scaled_factors = factors * values[:, None]
        gradients = (
            error,
            error * values + l2 * model.weights[indices],
            error * values[:, None] * (scaled_factors.sum(axis=0) - scaled_factors)
            + l2 * factors,
        )
        for parameter, accumulator, rows, gradient in zip(
            parameters, accumulators, (0, indices, indices), gradients
        ):
            accumulator[rows] = sum_of_squares = accumulator[rows] + gradient * gradient
            parameter[rows] -= learning_rate * gradient / np.sqrt(sum_of_squares)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    l2: float = 1e-3,
) -> FactorisationMachine:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, a ``quality`` of 0 or 1).

    Other label values, null ids and labels with no matching document are skipped. Duplicate rows count as separate
    examples. With no training examples, the model scores every document 0.5.

    Args:
        metadata: Additional columns of ``docs`` to use as features. All other columns are ignored.
        max_examples: The maximum number of training examples, sampled uniformly from the labelled documents.
        rank: The dimension of each feature's latent vector.
    """
    limit_arrow_batch_bytes(docs.sparkSession)

    @F.arrow_udf(SPARSE_VECTOR_SCHEMA)
    def extract_features_udf(texts: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
        return to_arrow_sparse_vectors(
            list(
                map(
                    _extract_features,
                    iter_utf8_texts(texts),
                    metadata_buckets.to_pylist(),
                )
            )
        )

    docs = docs.select(
        "doc_id",
        F.col("text").cast("string"),
        _hash_metadata(docs, metadata).alias("facts"),
    )
    labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = sample_documents(
        docs, labels, hash_to_unit_interval(F.col("doc_id")), max_examples
    )
    vectors, targets = collect_examples(
        sample, extract_features_udf("text", "facts"), max_examples
    )

    statistics = np.array(
        [values[:_STATISTICS] for _, values in vectors] or [np.zeros(_STATISTICS)],
        np.float64,
    )
    n_features = _STATISTICS + _METADATA + _WORDS
    factors = np.random.default_rng(0).normal(
        0, 0.01 if vectors else 0, (n_features, rank)
    )
    scale = np.maximum(statistics.std(axis=0), 0.1)
    model = FactorisationMachine(
        tuple(metadata),
        statistics.mean(axis=0),
        scale,
        np.zeros(1),
        np.zeros(n_features),
        factors,
    )
    fit_factorisation_machine(model, vectors, targets, l2)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add a ``score`` from 0 to 1 based on the full ``text`` and metadata, and ``predicted``, 1 if ``score`` >= 0.5.

    No shuffle is required. Null text is scored as an empty string, and rows with null metadata are scored normally.
    Each row is scored independently, including duplicates, and empty input produces empty output. Other columns pass
    through unless their names collide with an output column.
    """
    limit_arrow_batch_bytes(docs.sparkSession)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
        vectors = map(
            _extract_features, iter_utf8_texts(texts), metadata_buckets.to_pylist()
        )
        return pa.array(
            [
                model.probability(indices, model.standardised(values))
                for indices, values in vectors
            ],
            pa.float64(),
        )

    df = stash_input_columns(
        docs,
        text=F.col("text").cast("string"),
        facts=_hash_metadata(docs, model.metadata),
    )
    df = with_columns_evaluated_once(df, score=score_udf("text", "facts"))
    return restore_input_columns(
        df, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )
