"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labellers vote on every document. Expectation-maximisation (Dawid and Skene, 1979) uses
their agreement to estimate each one's vote distribution on good and bad documents. The posterior
labels train a linear model over hashed features, which also scores texts where no labeller fires.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.functions.arrays import array_literal
from loanflow.llm.arrays import mix64
from loanflow.llm.frames import (
    Columns,
    Texts,
    sample_per_group,
    map_texts,
    get_sampled_texts,
)
from loanflow.llm.logistic import fit_logistic, sigmoid
from loanflow.llm.saved_models import load_arrays, save_arrays
from loanflow.llm.text_statistics import (
    in_repeated_window,
    ratio,
    compute_text_statistics,
)
from loanflow.llm.words import NON_SPACE, Words
from loanflow.sources.storage import materialize_to_parquet

BAD, ABSTAIN, GOOD = 0, 1, 2
# Vote patterns are counted in Spark and collected to the driver. This caps them at 3 ** 12.
MAX_LABELLERS = 12
_SHAPE_SLOTS = _WORD_SLOTS = 512
# Character class per byte: "a" for lowercase and non-ASCII, "A" for uppercase, "0" for digits.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[128:] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


def vote(is_bad: Column, is_good: Column | None = None) -> Column:
    """Build a labeller expression that abstains unless one of its conditions holds."""
    vote_expr = F.when(is_bad, BAD)
    return (vote_expr if is_good is None else vote_expr.when(is_good, GOOD)).otherwise(
        ABSTAIN
    )


def default_labellers() -> dict[str, Column]:
    """Return language-agnostic heuristics over the ``compute_text_statistics`` columns.

    Each type of low-quality text triggers several of them.
    """
    word_count = F.col("n_words")
    sentence_end_ratio = ratio("sentence_ends_per_word")
    symbol_ratio = ratio("symbols_per_word")
    letter_ratio = ratio("letter_share")
    repeat_ratio = ratio("repeat_word_share")
    word_length = ratio("word_length")
    return {
        "length": vote(word_count < 30, word_count >= 100),
        "sentences": vote(F.col("n_sentence_ends") < 3),
        "punctuation": vote(~sentence_end_ratio.between(0.005, 0.5)),
        "symbols": vote(symbol_ratio > 0.1, symbol_ratio < 0.01),
        "letters": vote(letter_ratio < 0.88, letter_ratio > 0.92),
        "shouting": vote(ratio("capital_share") > 0.3),
        "word_length": vote(~word_length.between(3, 10)),
        "repeated_words": vote(repeat_ratio > 0.5, repeat_ratio < 0.2),
        "vocabulary": vote(ratio("unique_word_share") < 0.1),
        "repeated_lines": vote(ratio("dup_line_share") > 0.5),
    }


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene label model.

    ``rates[c, j, v]`` is the probability that labeller ``j`` votes ``v`` given class ``c``, where
    class 1 is good.
    """

    names: list[str]
    good_share: float
    rates: np.ndarray

    @classmethod
    def fit(cls, votes_df: DataFrame, max_iter: int = 200) -> Self:
        """Fit on all rows of ``votes_df``, which has one column per labeller."""
        if len(votes_df.columns) > MAX_LABELLERS:
            raise ValueError(f"There may be {MAX_LABELLERS} labellers at most")
        table = (
            votes_df.groupBy(*votes_df.columns)
            .count()
            .orderBy(*votes_df.columns)
            .toArrow()
        )
        *columns, counts = (column.to_numpy() for column in table.columns)
        one_hot_votes = np.stack(columns, axis=1)[:, :, None] == np.arange(3)
        # Initialise so that each BAD vote lowers P(good), which prevents label switching.
        p_good = 0.98 * 0.25 ** one_hot_votes[:, :, BAD].sum(axis=1)
        for _ in range(max_iter):
            weights = np.stack([1 - p_good, p_good]) * counts
            rates = np.tensordot(weights, one_hot_votes, 1) + 0.5
            rates /= rates.sum(axis=2, keepdims=True)
            model = cls(
                votes_df.columns,
                float((weights[1].sum() + 1) / (counts.sum() + 2)),
                rates,
            )
            logits = model._prior_logit + (one_hot_votes * model._evidence).sum(
                axis=(1, 2)
            )
            prev_p_good, p_good = p_good, sigmoid(logits)
            if np.allclose(prev_p_good, p_good, atol=1e-6):
                break
        return model

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_bad, joint_good = (
            self.rates * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        incorrect = joint_bad[:, GOOD] + joint_good[:, BAD]
        return dict(zip(self.names, (correct / (correct + incorrect)).tolist()))

    @property
    def _prior_logit(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def _evidence(self) -> np.ndarray:
        return np.log(self.rates[1] / self.rates[0])

    def posterior(self) -> Column:
        """Return the posterior probability of the good class, given the vote columns."""
        terms = (
            F.get(array_literal(log_ratios.tolist(), "double"), F.col(name))
            for name, log_ratios in zip(self.names, self._evidence)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self._prior_logit))))


@dataclass(frozen=True)
class QualityScorer:
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Mapping[str, Column] | None = None,
        max_rows_per_class: int = 4000,
    ) -> Self:
        """Weakly label all documents, then train on up to ``max_rows_per_class`` from each class.

        Build ``labellers`` with ``vote`` over the ``compute_text_statistics`` columns. Rows with a
        null id contribute to the label model but are excluded from the scorer's training sample.
        """
        labellers = labellers or default_labellers()
        vote_columns = (labeller.alias(name) for name, labeller in labellers.items())
        votes_df = materialize_to_parquet(
            compute_text_statistics(docs).select("doc_id", *vote_columns)
        )
        label_model = LabelModel.fit(votes_df.drop("doc_id"))
        labelled_df = votes_df.select(
            "doc_id", label_model.posterior().alias("posterior")
        ).dropna()
        labelled_df = labelled_df.withColumn("label", F.col("posterior") >= 0.5)
        sample_df = materialize_to_parquet(
            sample_per_group(labelled_df, max_rows_per_class, "label")
        )
        targets_df = sample_df.groupBy("doc_id").agg(
            F.avg("posterior").alias("posterior")
        )
        vectors_df = map_texts(
            get_sampled_texts(docs, sample_df), _vectorize_texts, "vector array<float>"
        )
        table = vectors_df.join(targets_df, "doc_id").toArrow().sort_by("doc_id")
        matrix = table["vector"].combine_chunks().flatten().to_numpy()
        matrix = matrix.reshape(-1, _SHAPE_SLOTS + _WORD_SLOTS)
        return cls(
            label_model, *fit_logistic(matrix, table["posterior"].to_numpy(), ridge=0.1)
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return a ``score`` from 0 to 1 and a ``kept`` flag (``score >= threshold``) per row.

        Texts that are null or have no words score 0. Rows with null or duplicate ids are included.
        """

        def score_batch(texts: Texts) -> Columns:
            features = compute_hashed_features(texts)
            logits = (features * self.weights).sum(axis=1) + self.intercept
            return {"score": np.where(features.any(axis=1), sigmoid(logits), 0.0)}

        scored_df = map_texts(docs, score_batch, "score double")
        return scored_df.withColumn("kept", F.col("score") >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        params = vars(self.label_model) | {
            "weights": self.weights,
            "intercept": self.intercept,
        }
        save_arrays(spark, path, "quality_scorer", **params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = load_arrays(spark, path, "quality_scorer")
        label_model = LabelModel(
            params["names"].tolist(), params["good_share"].item(), params["rates"]
        )
        return cls(label_model, params["weights"], params["intercept"].item())


def compute_hashed_features(texts: Texts) -> np.ndarray:
    """Return the square-root relative frequencies of hashed words and word shapes for each text.

    A shape encodes the classes of the first and last characters, the length, and whether the word
    is in a repeated window. One further feature encodes the order of magnitude of the word count.
    """
    words = Words(texts, NON_SPACE, lower_case=False)
    data = np.frombuffer(words.data, np.uint8)
    shapes = _BYTE_CLASS[data[words.starts]] << 8 | _BYTE_CLASS[data[words.ends - 1]]
    shapes = shapes << 2 | np.minimum((words.ends - words.starts) // 4, 3).view(
        np.uint64
    )
    shapes = shapes << 1 | in_repeated_window(words, 3)
    n_features = _SHAPE_SLOTS + _WORD_SLOTS
    buckets = np.stack(
        [mix64(shapes) % _SHAPE_SLOTS, _SHAPE_SLOTS + words.hashes % _WORD_SLOTS]
    )
    flat_indices = (words.owners * n_features + buckets.view(np.int64)).reshape(-1)
    counts = np.bincount(flat_indices, minlength=len(texts) * n_features).reshape(
        -1, n_features
    )
    features = np.sqrt(counts / np.maximum(words.counts, 1)[:, None], dtype=np.float32)
    non_empty_rows = np.flatnonzero(words.counts)
    magnitudes = np.minimum(np.log2(words.counts[non_empty_rows]), 8).astype(np.uint64)
    features[non_empty_rows, mix64(magnitudes) % _SHAPE_SLOTS] += 1
    return features


def _vectorize_texts(texts: Texts) -> Columns:
    return {"vector": pa.array(list(compute_hashed_features(texts)))}
