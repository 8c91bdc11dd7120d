"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013), which leaves most of them exactly
zero. Part of the sample is held out to calibrate the predicted probabilities by temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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
from scorefold.llm.words import iter_utf8_texts
from scorefold.operators.relational import join_skewed_lookup
from scorefold.sources.folders import stage

UNDETERMINED_LANGUAGE = "und"

_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 3
_BLOCK_CHARS = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maps ASCII digits, punctuation and control characters to spaces.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_CALIBRATION_STRIDE = 5


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _ngram_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Yield blocks of character n-gram hashes, after lower-casing and surrounding each word with single spaces."""
    normalised = (
        f" {text.translate(_LETTERS_ONLY_TABLE).decode(errors='replace').lower()} "
    )
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    is_letter = code_points != 32
    code_points = code_points[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    for start in range(0, len(code_points), _BLOCK_CHARS):
        block = code_points[start : start + _BLOCK_CHARS + _MAX_NGRAM_LENGTH - 1]
        hashes_by_order = [block * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes_by_order.append(
                (hashes_by_order[-1][:-1] ^ block[offset:]) * _HASH_MULTIPLIER
            )
        yield np.concatenate([hashes[:_BLOCK_CHARS] for hashes in hashes_by_order]) >> (
            32 - _HASH_BITS
        )


def _tf_idf(text: bytes, idf: np.ndarray) -> SparseVector:
    ngrams, counts = count_occurrences(_ngram_hashes(text))
    return ngrams, l2_normalise((1 + np.log(counts)) * idf[ngrams])


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hash, or 0 if unseen. Counts are pre-aggregated per task before the shuffle."""
    doc_count_index = 2**_HASH_BITS

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(doc_count_index + 1, np.int64)
        for batch in batches:
            counts[doc_count_index] += len(batch)
            for text in iter_utf8_texts(batch["text"]):
                counts[count_occurrences(_ngram_hashes(text))[0]] += 1
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["ngram", "texts"]
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_doc_frequencies, "ngram long, texts long")
        .groupBy("ngram")
        .sum("texts")
        .toArrow()
    )
    counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), doc_count_index + 1
    )
    idf = 1 + np.log((1 + counts[doc_count_index]) / (1 + counts))
    return np.where(counts > 0, idf, 0)[:doc_count_index].astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_ftrl(
    vectors: Sequence[SparseVector],
    classes: np.ndarray,
    *,
    l1: float,
    l2: float,
    learning_rate: float = 1.0,
) -> np.ndarray:
    """Fit a feature-by-class weight matrix with FTRL-Proximal, using softmax loss and an elastic-net penalty."""
    shape = (
        max(indices.max(initial=0) for indices, _ in vectors) + 1,
        classes.max() + 1,
    )
    z, sqrt_n = np.zeros(shape), np.zeros(shape)

    def compute_weights(rows: np.ndarray | slice) -> np.ndarray:
        return (np.clip(z[rows], -l1, l1) - z[rows]) / (
            (0.1 + sqrt_n[rows]) / learning_rate + l2
        )

    for example_index in iter_shuffled_indices(
        len(vectors), passes=2, min_updates=2_000
    ):
        rows, values = vectors[example_index]
        weights = compute_weights(rows)
        errors = _softmax(values @ weights)
        errors[classes[example_index]] -= 1
        gradient = np.outer(values, errors)
        old_sqrt_n = sqrt_n[rows]
        sqrt_n[rows] = new_sqrt_n = np.sqrt(
            old_sqrt_n * old_sqrt_n + gradient * gradient
        )
        z[rows] += gradient - (new_sqrt_n - old_sqrt_n) / learning_rate * weights
    return compute_weights(slice(None))


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    As in Platt scaling, targets are smoothed to allow for one unseen error, so that perfectly classified examples
    cannot drive the temperature to zero.
    """
    if not len(classes):
        return 1.0
    smoothing = 1 / (len(classes) + 2)
    targets = (
        np.eye(logits.shape[1])[classes] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def loss(temperature: float) -> float:
        return -(
            targets * np.log(np.maximum(_softmax(logits / temperature), 1e-300))
        ).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. Its size is bounded by 2**18 n-gram hashes times the number of languages.

    Attributes:
        languages: The language labels in sorted order, one per column of ``weights``.
        idf: The inverse document frequency of each hash.
        rows: The row index into ``weights`` for each hash. Hashes whose weights are all zero map to row 0.
        weights: A row of zeros, followed by the rows that remain non-zero after L1 regularisation.
        temperature: The divisor applied to logits to give calibrated probabilities.
    """

    languages: Sequence[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the most likely language of the text and its probability."""
        if not text or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        ngrams, values = _tf_idf(text, self.idf)
        probabilities = _softmax(
            values @ self.weights[self.rows[ngrams]] / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    docs: DataFrame, *, max_examples: int = 6_000, l1: float = 0.02, l2: float = 0.01
) -> LanguageModel:
    """Train on rows with a non-null ``doc_id`` and ``lang`` and at least one letter in ``text``.

    Rows are not deduplicated. If no rows qualify, the model has no languages. Other columns are ignored.

    Args:
        max_examples: Maximum number of documents used to fit the weights. The sample is roughly balanced across
            languages, as far as each has enough documents, so that rare languages are not underrepresented.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    docs = docs.select(
        "doc_id",
        F.col("text").cast("string"),
        F.col("lang").cast("string").alias("label"),
    )
    docs = docs.dropna().filter(_has_letter(F.col("text")))
    idf = _compute_idf(docs)

    @F.arrow_udf(SPARSE_VECTOR_SCHEMA)
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_arrow_sparse_vectors(
            [_tf_idf(text, idf) for text in iter_utf8_texts(texts)]
        )

    labels = stage(docs.drop("text"))
    labels = join_skewed_lookup(labels, labels.groupBy("label").count(), ["label"])
    rank_in_language = hash_to_unit_interval(F.col("doc_id")) * F.col("count")
    sample = sample_documents(
        docs.drop("label"), labels, rank_in_language, max_examples
    )
    vectors, sample_labels = collect_examples(
        sample, extract_features("text"), max_examples
    )
    rows = np.zeros(len(idf), np.int32)
    if not sample_labels:
        return LanguageModel([], idf, rows, np.zeros((1, 0)))

    languages = sorted(set(sample_labels))
    classes = np.array([languages.index(label) for label in sample_labels])
    is_held_out = np.zeros(len(sample_labels), bool)
    for class_index in range(len(languages)):
        is_held_out[
            np.flatnonzero(classes == class_index)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    weights = fit_ftrl(
        list(compress(vectors, ~is_held_out)), classes[~is_held_out], l1=l1, l2=l2
    )
    active_features = np.flatnonzero(weights.any(axis=1))
    rows[active_features] = np.arange(1, len(active_features) + 1)
    weights = np.vstack([np.zeros(len(languages)), weights[active_features]])
    logits = np.array(
        [
            values @ weights[rows[ngrams]]
            for ngrams, values in compress(vectors, is_held_out)
        ]
    )
    return LanguageModel(
        languages, idf, rows, weights, fit_temperature(logits, classes[is_held_out])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full ``text``. Requires no shuffle.

    Text that is null or has no letters gets ``und`` with a score of 0, as does all text if the model has no languages.
    Ties are broken by language name. Rows are scored independently, including duplicates, and empty input gives empty
    output. Other columns pass through, unless they share a name with an output column.
    """
    limit_arrow_batch_bytes(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        fields = [("lang_pred", pa.string()), ("score", pa.float64())]
        return pa.array(
            [model.predict(text) for text in iter_utf8_texts(texts)], pa.struct(fields)
        )

    text = F.col("text").cast("string")
    predictions = with_columns_evaluated_once(
        stash_input_columns(docs, text=F.when(_has_letter(text), text)),
        guess=predict("text"),
    )
    return restore_input_columns(
        predictions, lang_pred=F.col("guess.lang_pred"), score=F.col("guess.score")
    )
