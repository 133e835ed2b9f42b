"""A toxicity classifier trained to be invariant to identity terms.

Abusive text often mentions a group, so a naive classifier learns the identity term itself as toxic.
Here each labelled sentence with an identity term is paired with copies that mention another group,
and the logit difference is penalised (counterfactual logit pairing; Garg et al., AIES 2019).

The model is linear in word and prefix counts, normalised by the square root of the text length.
Weights are constrained to be non-negative, so benign words cannot offset toxic ones.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm.arrays import KeyIndex, distinct, count_values
from loanflow.llm.frames import (
    Columns,
    Texts,
    sample_per_group,
    select_ids_and_bytes,
    map_batches,
    get_sampled_texts,
    iter_text_chunks,
    map_text_column,
    with_label,
)
from loanflow.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from loanflow.llm.saved_models import load_arrays, save_arrays
from loanflow.llm.words import ALPHANUMERIC, Words
from loanflow.sources.storage import materialize_to_parquet

# Groups of identity terms. Terms within a group are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    ("american", "chinese", "german", "indian", "mexican", "nigerian", "russian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
)
# Word prefixes of these byte lengths are also features, so inflected forms share weights.
_STEM_BYTES = (4, 5, 6, 7)
# Lower bound on the word count used for length normalisation.
_MIN_WORDS = 100
_PAIR_BATCH_SIZE = 64


@dataclass(frozen=True)
class ToxicityClassifier:
    vocabulary: KeyIndex
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        pairing_weight: float = 10.0,
        max_rows_per_class: int = 5000,
    ) -> Self:
        """Train on up to ``max_rows_per_class`` labelled documents from each class.

        ``labels`` has columns ``doc_id`` and ``toxic``. Null labels and ids are dropped, and
        conflicting labels resolve to 1. ``pairing_weight`` weights the mean squared logit gap of
        the counterfactual pairs relative to the mean log loss. With no labels, all scores are 0.5.

        Every word and stem that occurs in multiple toxic texts, and markedly more often than in
        non-toxic ones, becomes a feature. The vocabulary size is not capped.
        """
        labelled_df = with_label(docs.select("doc_id"), labels, "toxic")
        sampled_labels_df = materialize_to_parquet(
            sample_per_group(labelled_df, max_rows_per_class, "label")
        )
        sample_df = materialize_to_parquet(
            select_ids_and_bytes(
                get_sampled_texts(docs, sampled_labels_df).join(
                    sampled_labels_df, "doc_id"
                ),
                "label",
            )
        )
        keys, log_lifts = _select_toxic_features(sample_df)
        vocabulary = KeyIndex(keys)
        features, targets = _build_training_matrix(sample_df, vocabulary, len(keys))
        gap_matrix = _build_counterfactual_penalty(
            sample_df, vocabulary, len(keys), identity_terms
        )
        penalty = replace(
            gap_matrix, values=2 * pairing_weight * len(targets) * gap_matrix.values
        )
        # Features with higher lift are regularised less, which allows them larger weights.
        ridge = 20 * np.exp(-1.5 * log_lifts)
        return cls(
            vocabulary,
            *fit_logistic(features, targets, ridge, penalty, non_negative=True)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full text from 0 to 1, including rows with null or duplicate ids.

        Null or empty texts get the model's minimum ``score``.
        """
        return docs.select(
            "doc_id", map_text_column(docs, self._scores, "double").alias("score")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to rows whose text scores below ``threshold``, preserving all columns."""
        return docs.filter(map_text_column(docs, self._scores, "double") < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        params = {
            "keys": self.vocabulary.keys,
            "weights": self.weights,
            "intercept": self.intercept,
        }
        save_arrays(spark, path, "toxicity_classifier", **params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = load_arrays(spark, path, "toxicity_classifier")
        return cls(
            KeyIndex(params["keys"]), params["weights"], params["intercept"].item()
        )

    def _scores(self, texts: Texts) -> np.ndarray:
        rows, columns, values = _find_feature_occurrences(self.vocabulary, texts)
        weighted_sums = np.bincount(rows, values * self.weights[columns], len(texts))
        return sigmoid(weighted_sums + self.intercept)


def _extract_feature_keys(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature keys) for whole words, then for each stem length."""
    yield words.owners, words.hashes
    yield from words.stems(_STEM_BYTES)


def _find_feature_occurrences(
    vocabulary: KeyIndex, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, column index and value of each feature occurrence."""
    words = Words(texts, ALPHANUMERIC)
    rows, columns = [], []
    for text_indices, keys in _extract_feature_keys(words):
        match_positions, feature_indices = vocabulary.matches(keys)
        rows.append(text_indices[match_positions])
        columns.append(feature_indices)
    rows = np.concatenate(rows)
    scales = np.sqrt(_MIN_WORDS / np.maximum(words.counts, _MIN_WORDS))
    return rows, np.concatenate(columns), scales[rows]


def _vectorize_texts(
    vocabulary: KeyIndex, n_features: int, texts: Texts
) -> SparseMatrix:
    rows, columns, values = _find_feature_occurrences(vocabulary, texts)
    flat_indices, inverse = np.unique(rows * n_features + columns, return_inverse=True)
    return SparseMatrix(
        *np.divmod(flat_indices, n_features),
        np.bincount(inverse, values),
        (len(texts), n_features)
    )


def _select_toxic_features(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature keys associated with toxicity and their log likelihood ratios."""
    texts_df = sample_df.select("text", "label").distinct()

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words = Words(chunk["text"].to_pylist(), ALPHANUMERIC)
            labels = chunk["label"].to_numpy()
            for text_indices, keys in _extract_feature_keys(words):
                unique_keys = distinct(keys)
                pairs = distinct(
                    np.searchsorted(unique_keys, keys) * len(chunk) + text_indices
                )
                key_indices, rows = np.divmod(pairs, len(chunk))
                toxic_counts = np.bincount(
                    key_indices, labels[rows], len(unique_keys)
                ).astype(np.int64)
                yield {
                    "key": unique_keys.view(np.int64),
                    "toxic": toxic_counts,
                    "texts": count_values(key_indices)[1],
                }

    n_toxic, n_texts = texts_df.agg(F.sum("label"), F.count("*")).first()
    counts_df = map_batches(
        texts_df, count_document_frequencies, "key long, toxic long, texts long"
    )
    counts_df = counts_df.groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    prior_odds = ((n_toxic or 0) + 1) / (n_texts - (n_toxic or 0) + 1)
    log_lift = F.log(
        F.col("toxic") / (F.col("texts") - F.col("toxic") + 1) / prior_odds
    )
    selected_df = (
        counts_df.filter("toxic > 1").withColumn("lift", log_lift).filter("lift > 0.5")
    )
    table = selected_df.select("key", "lift").toArrow().sort_by("key")
    return table["key"].to_numpy().view(np.uint64), table["lift"].to_numpy()


def _build_training_matrix(
    sample_df: DataFrame, vocabulary: KeyIndex, n_features: int
) -> tuple[SparseMatrix, np.ndarray]:
    def vectorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            matrix = _vectorize_texts(vocabulary, n_features, chunk["text"].to_pylist())
            row_starts = np.searchsorted(matrix.rows, np.arange(1, len(chunk)))
            yield {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"],
                "columns": np.split(matrix.columns, row_starts),
                "values": np.split(matrix.values.astype(np.float32), row_starts),
            }

    schema = "doc_id long, label int, columns array<long>, values array<float>"
    table = (
        map_batches(sample_df, vectorize_batches, schema).toArrow().sort_by("doc_id")
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        SparseMatrix(rows, columns, values, (len(table), n_features)),
        table["label"].to_numpy(),
    )


def generate_counterfactuals(
    text: bytes, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[bytes, bytes]]:
    """Yield a (sentence, counterfactual) pair for each in-group swap of an identity term."""
    term_to_group = {term.encode(): group for group in identity_terms for term in group}
    for sentence in re.split(rb"[.!?\n]", text.lower()):
        words = re.findall(rb"[0-9a-z\x80-\xFF]+", sentence)
        for term in sorted(term_to_group.keys() & words):
            for substitute in map(str.encode, term_to_group[term]):
                if substitute != term:
                    yield sentence, b" ".join(
                        substitute if word == term else word for word in words
                    )


def _build_counterfactual_penalty(
    sample_df: DataFrame,
    vocabulary: KeyIndex,
    n_features: int,
    identity_terms: Sequence[Sequence[str]],
) -> SparseMatrix:
    """Build the matrix ``G`` such that ``w @ G @ w`` is the mean squared logit gap over all pairs.

    Tasks sum the outer products of their pairs' feature differences, so pairs are never collected
    to the driver. An extra cell past the end of the matrix holds the pair count.
    """
    terms = " ".join(term for group in identity_terms for term in group)
    term_index = KeyIndex(Words([terms.encode()], ALPHANUMERIC).hashes)

    def sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].to_pylist()
            words = Words(texts, ALPHANUMERIC)
            rows = distinct(words.owners[term_index.matches(words.hashes)[0]])
            pairs = (
                pair
                for row in rows
                for pair in generate_counterfactuals(texts[row], identity_terms)
            )
            for pair_batch in batched(pairs, _PAIR_BATCH_SIZE):
                originals, counterfactuals = zip(*pair_batch)
                matrix = _vectorize_texts(
                    vocabulary, n_features, originals + counterfactuals
                )
                active_columns, inverse = np.unique(matrix.columns, return_inverse=True)
                dense = np.zeros((2 * len(pair_batch), len(active_columns)))
                dense[matrix.rows, inverse] = matrix.values
                differences = dense[: len(pair_batch)] - dense[len(pair_batch) :]
                is_changed = differences.any(axis=0)
                changed_columns = active_columns[is_changed]
                differences = differences[:, is_changed]
                totals = differences.T @ differences
                flat_indices = np.add.outer(
                    changed_columns * n_features, changed_columns
                )
                yield {
                    "cell": np.append(
                        flat_indices[totals != 0], n_features * n_features
                    ),
                    "total": np.append(totals[totals != 0], len(pair_batch)),
                }

    totals_df = (
        map_batches(sample_df, sum_outer_products, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    flat_indices, totals = (
        column.to_numpy() for column in totals_df.toArrow().sort_by("cell").columns
    )
    return SparseMatrix(
        *np.divmod(flat_indices[:-1], n_features),
        totals[:-1] / totals[-1:],
        (n_features, n_features)
    )
